"""The research table of intensive-care stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import MICROS_PER_HOUR, epoch_micros, floor_time

READMISSION = "INTERVAL 30 DAYS"


def stay_spans(chartevents: DataFrame, inputevents: DataFrame, outputevents: DataFrame) -> DataFrame:
    """First and last time and lowest admission of every stay, and whether it was given a vasopressor."""
    pressor = F.col("itemid").isin(*presets.VASOPRESSOR_ITEMS) & (F.col("statusdescription") != "Rewritten")
    parts = [df.select("subject_id", "stay_id", "hadm_id", F.col(begin).alias("begin"), F.col(end).alias("end"), given.alias("given"))
             for df, begin, end, given in ((chartevents, "charttime", "charttime", F.lit(False)),
                                           (outputevents, "charttime", "charttime", F.lit(False)),
                                           (inputevents, "starttime", "endtime", pressor))]
    rows = reduce(DataFrame.unionByName, parts).where("subject_id is not null and stay_id is not null")
    return rows.groupBy("subject_id", "stay_id").agg(
        F.min("hadm_id").alias("hadm_id"), F.min(F.least("begin", "end")).alias("stay_start"),
        F.max(F.greatest("begin", "end")).alias("stay_end"), F.max("given").alias("vasopressor"))


def readmissions(admissions: DataFrame) -> DataFrame:
    """Type of every admission, and whether its subject comes back within 30 days of its end (NULL without an end)."""
    each = admissions.dropDuplicates(["hadm_id"])
    later = each.select("subject_id", F.col("hadm_id").alias("_next"), F.col("admittime").alias("_at"))
    back = each.join(later, "subject_id").where(
        (F.col("_next") != F.col("hadm_id")) & (F.col("_at") > F.col("dischtime"))
        & (F.col("_at") <= F.col("dischtime") + F.expr(READMISSION))).select("hadm_id").distinct().withColumn("_back", F.lit(True))
    again = F.when(F.col("dischtime").isNotNull(), F.coalesce("_back", F.lit(False)))
    return each.join(back, "hadm_id", "left").select("hadm_id", "admission_type", again.alias("readmitted_30d"))


def stay_cohort(stays: DataFrame, patients: DataFrame, admissions: DataFrame, scores: DataFrame,
                ventilation: DataFrame) -> DataFrame:
    """One row per stay of :func:`stay_spans` with patient, admission, organ failure and ventilation.

    ``scores`` and ``ventilation`` hold one row per subject and hour.  They meet the
    stays of their subject day by day, so a subject's rows spread over tasks.
    """
    keys = ["subject_id", "stay_id"]
    spans = stays.withColumn("_first", floor_time(F.col("stay_start"), "1 hour")).withColumn("_last", F.col("stay_end"))
    days = spans.select(*keys, "_first", "_last", F.explode(
        F.sequence(F.to_date("stay_start"), F.to_date("stay_end"))).alias("_day"))
    hours = scores.select("subject_id", "time_window", "sofa_score").join(
        ventilation.select("subject_id", "time_window", "ventilation"), ["subject_id", "time_window"], "full")
    inside = hours.withColumn("_day", F.to_date("time_window")).join(days, ["subject_id", "_day"]).where(
        F.col("time_window").between(F.col("_first"), F.col("_last")))
    early = F.col("time_window") < F.col("_first") + F.expr("INTERVAL 24 HOURS")
    course = inside.groupBy(*keys).agg(
        F.max(F.when(early, F.col("sofa_score"))).alias("first_day_sofa"), F.max("sofa_score").alias("max_sofa"),
        F.count_if(F.col("ventilation") == 1).alias("ventilated_hours"))
    length = (epoch_micros(F.col("stay_end")) - epoch_micros(F.col("stay_start"))) / MICROS_PER_HOUR
    age = F.col("anchor_age") + F.year("stay_start") - F.col("anchor_year")
    people = patients.select("subject_id", "gender", "anchor_age", "anchor_year")
    return stays.join(people, "subject_id", "left").join(readmissions(admissions), "hadm_id", "left").join(course, keys, "left").select(
        *keys, "hadm_id", "gender", age.cast("int").alias("age"), "admission_type", "stay_start", "stay_end",
        length.alias("los_hours"), "first_day_sofa", "max_sofa",
        F.coalesce("ventilated_hours", F.lit(0)).cast("bigint").alias("ventilated_hours"), "vasopressor", "readmitted_30d")
