"""Risk of a high SOFA score on the next day, learned from the days before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.workspace import stored

ORGANS = ("respiratory", "coagulation", "liver", "cardiovascular", "cns", "renal")
FEATURES = ("highest", "mean", "last", "highest_so_far", "days_so_far", *ORGANS)
HIGH_RISK = presets.RISK_CLASSES[0][0]
#: Every subject whose id this divides is held out from learning.
HELD_OUT = 5


def next_day_examples(scores: DataFrame) -> DataFrame:
    """One row per subject and day that has scores on the next day too, with features and ``label``.

    Features only look at hours up to the day's end.  ``label`` is 1 if the next
    day's highest score is in the high-risk class.
    """
    daily = scores.groupBy("subject_id", F.to_date("time_window").alias("day")).agg(
        F.max("sofa_score").alias("highest"), F.avg("sofa_score").alias("mean"),
        F.max_by("sofa_score", "time_window").alias("last"),
        *[F.coalesce(F.max(f"sofa_{organ}"), F.lit(0)).alias(organ) for organ in ORGANS])
    course = Window.partitionBy("subject_id").orderBy("day")
    so_far = course.rowsBetween(Window.unboundedPreceding, 0)
    known = daily.withColumns({
        "highest_so_far": F.max("highest").over(so_far), "days_so_far": F.count(F.lit(1)).over(so_far),
        "_next": F.lead("day").over(course), "_next_highest": F.lead("highest").over(course)})
    return known.where(F.col("_next") == F.date_add("day", 1)).select(
        "subject_id", "day", (F.col("_next_highest") >= HIGH_RISK).cast("int").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES])


def next_day_risk(scores: DataFrame) -> DataFrame:
    """Probability of a high-risk next day for every example of the held-out subjects.

    A logistic regression learns from all other subjects.  If their examples share
    one label, that label is the probability; without any example it is 0.5.
    """
    examples = stored(next_day_examples(scores), "next_day_examples")
    held_out = F.col("subject_id") % HELD_OUT == 0
    learning = examples.where(~held_out)
    least, most = learning.agg(F.min("label"), F.max("label")).first()
    columns = ["subject_id", "day", "label"]
    if least is None or least == most:
        return examples.where(held_out).select(*columns, F.lit(0.5 if least is None else float(least)).alias("probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(learning))
    scored = model.transform(vectors.transform(examples.where(held_out)))
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability"))
