"""Courses of treatment: ventilation episodes, fluid balance, vital signs around drug starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import MICROS_PER_HOUR, epoch_micros, floor_time


def ventilation_episodes(ventilation: DataFrame, ratios: DataFrame, max_gap_hours: int = 4) -> DataFrame:
    """One row per episode of mechanical ventilation.

    ``ventilation`` flags each subject's hours with 1 or 0; ``ratios`` holds the
    oxygenation ratio ``pf_ratio`` of the same hours.  Ventilated hours at most
    ``max_gap_hours`` apart belong together.  Windows run over the ventilated
    hours of one subject, whose number the time span bounds.
    """
    hours = ventilation.where(F.col("ventilation") == 1).select("subject_id", "time_window") \
        .join(ratios.select("subject_id", "time_window", "pf_ratio"), ["subject_id", "time_window"], "left")
    course = Window.partitionBy("subject_id").orderBy("time_window")
    gap = epoch_micros(F.col("time_window")) - F.lag(epoch_micros(F.col("time_window"))).over(course)
    begins = F.when(gap <= max_gap_hours * MICROS_PER_HOUR, 0).otherwise(1)
    numbered = hours.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(course))
    measured = F.when(F.col("pf_ratio").isNotNull(), F.col("time_window"))
    end = F.max("time_window") + F.expr("INTERVAL 1 HOUR")
    episodes = numbered.groupBy("subject_id", "_episode").agg(
        F.min("time_window").alias("episode_start"), end.alias("episode_end"),
        F.count(F.lit(1)).alias("ventilated_hours"), F.min_by("pf_ratio", measured).alias("first_pf"),
        F.max_by("pf_ratio", measured).alias("last_pf"), F.min("pf_ratio").alias("min_pf"))
    length = epoch_micros(F.col("episode_end")) - epoch_micros(F.col("episode_start"))
    return episodes.select("subject_id", "episode_start", "episode_end", "ventilated_hours",
                           (length / MICROS_PER_HOUR).alias("duration_hours"), "first_pf", "last_pf", "min_pf")


def daily_intake(inputevents: DataFrame) -> DataFrame:
    """Millilitres given per infusion segment and calendar day, spread evenly over the segment.

    Re-entered (``Rewritten``) segments are left out.  A segment without length
    counts on its first day.
    """
    given = inputevents.where((F.lower("amountuom") == "ml") & (F.col("statusdescription") != "Rewritten"))
    lasts = F.col("endtime") > F.col("starttime")
    last_moment = F.when(lasts, F.col("endtime") - F.expr("INTERVAL 1 MICROSECOND")).otherwise(F.col("starttime"))
    days = given.select("subject_id", "stay_id", "amount", "starttime", "endtime", lasts.alias("lasts"), F.explode(
        F.sequence(F.to_date("starttime"), F.to_date(last_moment))).alias("day"))
    midnight, next_midnight = (F.date_add("day", k).cast("timestamp_ntz") for k in (0, 1))
    inside = epoch_micros(F.least("endtime", next_midnight)) - epoch_micros(F.greatest("starttime", midnight))
    share = inside / (epoch_micros(F.col("endtime")) - epoch_micros(F.col("starttime")))
    return days.select("subject_id", "stay_id", "day",
                       F.when(F.col("lasts"), F.col("amount") * share).otherwise(F.col("amount")).alias("intake_ml"))


def daily_output(outputevents: DataFrame, limits: DataFrame) -> DataFrame:
    """Millilitres of every output row with its calendar day; implausible urine is left out."""
    urine = limits.where(F.col("concept_id") == presets.URINE_CONCEPT_ID).agg(
        F.min("min_value").alias("_least"), F.max("max_value").alias("_most"))
    rows = outputevents.where(F.lower("valueuom") == "ml").crossJoin(F.broadcast(urine))
    implausible = F.col("itemid").isin(*presets.OUTPUT_ITEMS) & (
        (F.col("value") < F.col("_least")) | (F.col("value") > F.col("_most")))
    return rows.where(~F.coalesce(implausible, F.lit(False))).select(
        "subject_id", "stay_id", F.to_date("charttime").alias("day"), F.col("value").alias("output_ml"))


def fluid_balance_daily(inputevents: DataFrame, outputevents: DataFrame, limits: DataFrame,
                        pressures: DataFrame) -> DataFrame:
    """Intake, output and running balance per stay and calendar day, with the day's mean arterial pressure.

    ``pressures`` holds the standardised mean-pressure rows; outliers do not count.
    """
    keys = ["subject_id", "stay_id", "day"]
    moved = daily_intake(inputevents).unionByName(daily_output(outputevents, limits), allowMissingColumns=True)
    total = moved.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("intake_ml", "output_ml")])
    so_far = Window.partitionBy("subject_id", "stay_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balanced = total.withColumn("balance_ml", F.col("intake_ml") - F.col("output_ml")) \
        .withColumn("cumulative_ml", F.sum("balance_ml").over(so_far))
    mean_map = pressures.where(~F.col("is_outlier")).groupBy(
        "subject_id", "stay_id", F.to_date("charttime").alias("day")).agg(F.avg("value").alias("mean_map"))
    return balanced.join(mean_map, keys, "left").select(
        *keys, "intake_ml", "output_ml", "balance_ml", "cumulative_ml", "mean_map")


def infusion_starts(inputevents: DataFrame, items=presets.INPUT_ITEMS) -> DataFrame:
    """Distinct starts of infusions; a segment that continues an earlier one of the same drug is no start."""
    keys = ["subject_id", "stay_id", "itemid"]
    segments = inputevents.where(F.col("itemid").isin(*items) & (F.col("statusdescription") != "Rewritten")) \
        .groupBy(*keys, "starttime").agg(F.max("endtime").alias("endtime"))
    before = Window.partitionBy(*keys).orderBy("starttime").rowsBetween(Window.unboundedPreceding, -1)
    running_until = F.max("endtime").over(before)
    return segments.withColumn("_until", running_until).where(
        F.col("_until").isNull() | (F.col("_until") < F.col("starttime"))).select(*keys, "starttime")


def drug_effect_on_vitals(inputevents: DataFrame, vitals: DataFrame) -> DataFrame:
    """Mean vital signs in the hour before and after infusion starts, per drug and concept.

    Each start meets only the vital signs of the three clock hours around it, so
    subject and hour are the join key and no subject's rows meet in one task.
    Starts with values on one side only do not count.
    """
    hours = F.sequence(floor_time(F.col("starttime"), "1 hour") - F.expr("INTERVAL 1 HOUR"),
                       floor_time(F.col("starttime"), "1 hour") + F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    starts = infusion_starts(inputevents).withColumn("_hour", F.explode(hours))
    signs = vitals.where(~F.col("is_outlier")).select(
        "subject_id", "concept_id", "charttime", "value", floor_time(F.col("charttime"), "1 hour").alias("_hour"))
    after = F.col("charttime") >= F.col("starttime")
    near = (F.col("charttime") >= F.col("starttime") - F.expr("INTERVAL 1 HOUR")) & (
        F.col("charttime") < F.col("starttime") + F.expr("INTERVAL 1 HOUR"))
    each = starts.join(signs, ["subject_id", "_hour"]).where(near).groupBy(
        "subject_id", "stay_id", "itemid", "starttime", "concept_id").agg(
        F.avg(F.when(~after, F.col("value"))).alias("before"), F.avg(F.when(after, F.col("value"))).alias("after"))
    return each.where("before IS NOT NULL AND after IS NOT NULL").groupBy("itemid", "concept_id").agg(
        F.count(F.lit(1)).alias("n_starts"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after")) \
        .withColumn("mean_change", F.col("mean_after") - F.col("mean_before"))
