"""Monitoring of single organs: low blood pressure, acute kidney injury."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros

#: A mean pressure below this is low, and a reading holds for so long at most.
LOW_MAP = 65.0
HOLD_HOURS = 2


def hypotension_burden(pressures: DataFrame, heart_rates: DataFrame) -> DataFrame:
    """How long and how deeply the mean pressure of each stay was low, with the heart rate meanwhile.

    Both inputs have ``subject_id``, ``stay_id``, ``charttime`` and ``value``.  A
    pressure holds until the stay's next one, for ``HOLD_HOURS`` at most.  Heart
    rates are placed on the same time line, so each sees the pressure that holds
    without a join; a window holds the readings of one stay.
    """
    keys = ["subject_id", "stay_id"]
    hold = HOLD_HOURS * MICROS_PER_HOUR
    known = pressures.where("subject_id is not null and stay_id is not null and charttime is not null")
    readings = known.groupBy(*keys, epoch_micros(F.col("charttime")).alias("at")).agg(F.avg("value").alias("map"))
    stay = Window.partitionBy(*keys).orderBy("at")
    gap = F.lead("at").over(stay) - F.col("at")
    low = F.col("map") < LOW_MAP
    continued = F.coalesce(F.lag(low).over(stay) & (F.col("at") - F.lag("at").over(stay) <= hold), F.lit(False))
    readings = readings.withColumns({"held": F.when(gap.isNull(), 0).otherwise(F.least(gap, F.lit(hold))), "low": low,
                                     "starts": (low & ~continued).cast("int")})
    readings = readings.withColumn("spell", F.sum("starts").over(stay))

    beats = heart_rates.select(*keys, epoch_micros(F.col("charttime")).alias("at"), F.col("value").alias("rate"))
    # at the same instant the pressure comes first
    line = Window.partitionBy(*keys).orderBy("at", F.col("rate").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    until = F.last(F.when(F.col("map").isNotNull(), F.when(F.col("low"), F.col("at") + F.col("held")).otherwise(F.col("at"))), True)
    both = readings.select(*keys, "at", "map", "low", "held").unionByName(beats, allowMissingColumns=True)
    meanwhile = both.withColumn("until", until.over(line)).where("rate is not null and at < until") \
        .groupBy(*keys).agg(F.median("rate").alias("low_heart_rate"))

    hours = F.col("held") / MICROS_PER_HOUR
    spells = readings.groupBy(*keys, "spell").agg(
        F.sum(hours).alias("all"), F.sum(F.when(F.col("low"), hours).otherwise(0.0)).alias("low"),
        F.sum(F.when(F.col("low"), (LOW_MAP - F.col("map")) * hours).otherwise(0.0)).alias("deficit"),
        F.sum(F.col("map") * hours).alias("weighted"))
    burden = spells.groupBy(*keys).agg(
        F.sum("all").alias("monitored_hours"), F.sum("low").alias("low_hours"), F.max("low").alias("longest_low_hours"),
        F.sum("deficit").alias("deficit"), F.try_divide(F.sum("weighted"), F.sum("all")).alias("mean_map"))
    return burden.join(meanwhile, keys, "left")


def kidney_injury_stages(creatinine: DataFrame) -> DataFrame:
    """Stage of acute kidney injury at every creatinine measurement (``subject_id``, ``charttime``, ``value``).

    The value is held against the subject's lowest ones of the last seven days and
    48 hours, as decimal numbers, so that 1.4 is 0.3 above 1.1.
    """
    value = F.col("creatinine").cast("decimal(20,6)")
    rows = creatinine.groupBy("subject_id", "charttime").agg(F.max("value").alias("creatinine")) \
        .withColumns({"_at": epoch_micros(F.col("charttime")), "_value": value})
    subject = Window.partitionBy("subject_id").orderBy("_at")

    def least(days: int):
        return F.min("_value").over(subject.rangeBetween(-days * MICROS_PER_DAY, 0))

    rows = rows.withColumns({"_week": least(7), "_two_days": least(2)})
    risen = (F.col("_value") * 2 >= F.col("_week") * 3) | (F.col("_value") - F.col("_two_days") >= F.lit("0.3").cast("decimal(2,1)"))
    stage = F.when((F.col("_value") >= F.col("_week") * 3) | (risen & (F.col("_value") >= 4)), 3) \
        .when(F.col("_value") >= F.col("_week") * 2, 2).when(risen, 1).otherwise(0)
    rows = rows.withColumn("stage", stage)
    before = F.coalesce(F.lag("stage").over(subject), F.lit(0))
    long_ago = F.coalesce(F.col("_at") - F.lag("_at").over(subject) > 7 * MICROS_PER_DAY, F.lit(True))
    new = (F.col("stage") > 0) & ((before == 0) | long_ago)
    return rows.withColumn("new_injury", new).select(
        "subject_id", "charttime", "creatinine", F.col("_week").cast("double").alias("baseline"), "stage", "new_injury")


#: A shock index above this is high; a run of so many high readings, at most so far apart, is an alert.
HIGH_INDEX = 1.0
ALERT_READINGS = 3
ALERT_GAP_HOURS = 2


def shock_alerts(readings: DataFrame) -> DataFrame:
    """Longest runs of successive readings with a high shock index, from ``subject_id``, ``charttime`` and ``shock_index``.

    A reading that is not high ends a run.  A run that has not ended is reported as
    well, so an alert is known as soon as it has enough readings.
    """
    subject = Window.partitionBy("subject_id").orderBy("charttime")
    high = F.coalesce(F.col("shock_index") > HIGH_INDEX, F.lit(False))
    gap = epoch_micros(F.col("charttime")) - F.lag(epoch_micros(F.col("charttime"))).over(subject)
    goes_on = F.coalesce(F.lag(high).over(subject) & (gap <= ALERT_GAP_HOURS * MICROS_PER_HOUR), F.lit(False))
    rows = readings.withColumns({"_high": high, "_starts": (~goes_on).cast("int")})
    runs = rows.withColumn("_run", F.sum("_starts").over(subject)).where("_high").groupBy("subject_id", "_run").agg(
        F.min("charttime").alias("alert_start"), F.max("charttime").alias("alert_end"),
        F.count(F.lit(1)).alias("n_readings"), F.median("shock_index").alias("median_index"))
    return runs.where(F.col("n_readings") >= ALERT_READINGS).drop("_run")
