"""Continuous silver standardisation and hourly means over the silver stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow import schemas
from vitalflow.operators import standardize
from vitalflow.plans import days
from vitalflow.sources.tables import read_layer

HOURLY = ("subject_id bigint, concept_id bigint, time_window timestamp_ntz, n_rows bigint, "
          "sum_value double, mean_value double")
HOURLY_KEY = ("subject_id", "concept_id", "time_window")


def start_silver(spark: SparkSession, bronze_path: str, mapping: DataFrame, limits: DataFrame,
                 silver_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Standardise rows appended to the bronze table into the silver table.

    The file sink commits each micro-batch with its own log, so every bronze
    row yields its silver row exactly once, also across a restart.
    """
    bronze = spark.readStream.schema(schemas.BRONZE_STORED).parquet(bronze_path) \
        .select(*schemas.column_names(schemas.BRONZE))
    silver = standardize.standardize(bronze, mapping, limits)
    writer = silver.writeStream.format("parquet").option("path", silver_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_silver(spark: SparkSession, bronze_path: str, mapping: DataFrame, limits: DataFrame,
               silver_path: str, checkpoint: str) -> DataFrame:
    """Standardise everything available now and return the silver table."""
    start_silver(spark, bronze_path, mapping, limits, silver_path, checkpoint).awaitTermination()
    return read_layer(spark, silver_path, schemas.SILVER)


def start_hourly_means(spark: SparkSession, silver_path: str, table_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep hourly row counts and means per subject and concept up to date.

    No watermark: a late row updates its hour whenever it arrives.  Each
    micro-batch emits the changed hours (update mode) and upserts them into a
    table split by day, of which only the days with changes are written again;
    replaying a batch replaces the same keys again.
    """
    silver = spark.readStream.schema(schemas.SILVER).parquet(silver_path)
    hours = silver.groupBy("subject_id", "concept_id",
                           F.window("charttime", "1 hour").start.alias("time_window")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("sum_value"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("mean_value", F.col("sum_value") / F.col("n_rows"))
        days.upsert_days(spark, table_root, changed, HOURLY, HOURLY_KEY, ("n_rows", "sum_value", "mean_value"),
                         "time_window", unique=True)

    writer = hours.writeStream.outputMode("update").foreachBatch(upsert_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_hourly_means(spark: SparkSession, silver_path: str, table_root: str, checkpoint: str) -> DataFrame:
    """Aggregate everything available now and return the hourly table."""
    start_hourly_means(spark, silver_path, table_root, checkpoint).awaitTermination()
    return days.read_days(spark, table_root, HOURLY).select(
        "subject_id", "concept_id", "time_window", "n_rows", "mean_value")
