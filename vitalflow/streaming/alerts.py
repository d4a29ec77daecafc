"""Continuous alerts on subjects whose shock index stays high."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow import presets, schemas
from vitalflow.operators import monitoring
from vitalflow.plans import days, layers
from vitalflow.workspace import stored

READINGS = "subject_id bigint, charttime timestamp_ntz, shock_index double"
ALERTS = "subject_id bigint, alert_start timestamp_ntz, alert_end timestamp_ntz, n_readings bigint, median_index double"


def start_shock_alerts(spark: SparkSession, silver_path: str, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the alerts at ``root`` up to date with the rows appended to the silver table.

    No watermark: a late row changes its reading whenever it arrives.  Each
    micro-batch emits the changed readings as a whole and upserts them by day; then
    the alerts of their subjects are found anew and replace the old ones, so late
    rows may begin, extend, join, split or remove alerts.  Replaying a batch after a
    restart leads to the same readings and alerts.
    """
    silver = spark.readStream.schema(schemas.SILVER).parquet(silver_path).where(~F.col("is_outlier"))

    def mean(concept: int):
        return F.avg(F.when(F.col("concept_id") == concept, F.col("value")))

    both = silver.where(F.col("concept_id").isin(presets.HEART_RATE_CONCEPT_ID, presets.SBP_CONCEPT_ID))
    readings = both.groupBy("subject_id", "charttime").agg(
        mean(presets.HEART_RATE_CONCEPT_ID).alias("rate"), mean(presets.SBP_CONCEPT_ID).alias("pressure"))

    def update(batch: DataFrame, batch_id: int) -> None:
        changed = stored(batch.where("rate is not null and pressure is not null and subject_id is not null and charttime is not null")
                         .select("subject_id", "charttime", F.try_divide("rate", "pressure").alias("shock_index")), "shock_readings")
        known = days.upsert_days(spark, f"{root}/readings", changed, READINGS, ("subject_id", "charttime"), ("shock_index",),
                                 "charttime", unique=True)
        subjects = changed.select("subject_id").distinct()
        version, _ = layers.current_version(spark, f"{root}/alerts")
        kept = layers.read_current(spark, f"{root}/alerts", ALERTS).join(subjects, "subject_id", "left_anti")
        found = monitoring.shock_alerts(known.join(subjects, "subject_id", "left_semi"))
        layers.write_next_version(kept.unionByName(found), f"{root}/alerts", version + 1)

    writer = readings.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_shock_alerts(spark: SparkSession, silver_path: str, root: str, checkpoint: str) -> DataFrame:
    """Take in everything available now and return the alerts."""
    start_shock_alerts(spark, silver_path, root, checkpoint).awaitTermination()
    return layers.read_current(spark, f"{root}/alerts", ALERTS)
