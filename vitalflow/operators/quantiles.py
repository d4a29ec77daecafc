"""Exact medians of whole columns without funnelling their values through one task.

Spark's exact ``percentile`` merges one map of all distinct values of a group
in a single task, which for a whole-table median is the whole column.
:func:`column_medians` instead selects the middle ranks in two passes per
group: a mergeable sketch splits the values into about ``buckets`` rank
ranges, a tiny table of per-range counts locates the ranges holding the
middle ranks, and only the distinct values of those ranges are ranked
exactly.  The result is exact; the sketch only decides where to look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions.columns import q


def grouped_medians(values: DataFrame, group: str, value: str, buckets: int = 1024,
                    accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``group``: ``(group, median)``.

    NULL values are skipped; with an even count the two middle values are
    averaged; a group without values is absent.  Meant for few groups (the
    per-group sketches are broadcast).
    """
    rows = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")) \
        .where(F.col("v").isNotNull())
    hist = rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    probs = [i / buckets for i in range(1, buckets)]
    # One row per group with at most ``buckets`` numbers, shipped to every task.
    bounds = rows.groupBy("g").agg(F.percentile_approx("v", probs, accuracy).alias("bounds"))
    hist = hist.join(F.broadcast(bounds), "g", "inner").select(
        "g", "v", "n", F.size(F.filter("bounds", lambda x: x < F.col("v"))).alias("b"))
    counts = hist.groupBy("g", "b").agg(F.sum("n").alias("c"))
    before = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("g")
    counts = counts.withColumn("start", F.coalesce(F.sum("c").over(before), F.lit(0))) \
        .withColumn("total", F.sum("c").over(everything)) \
        .withColumn("lo", F.floor((F.col("total") - 1) / 2)) \
        .withColumn("hi", F.ceil((F.col("total") - 1) / 2))

    def holds(rank, first, last):
        return (F.col(rank) >= F.col(first)) & (F.col(rank) <= F.col(last))

    counts = counts.withColumn("end", F.col("start") + F.col("c") - 1)
    wanted = counts.where(holds("lo", "start", "end") | holds("hi", "start", "end")) \
        .select("g", "b", "start", "lo", "hi")
    cand = hist.join(F.broadcast(wanted), ["g", "b"], "inner")
    within = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    cand = cand.withColumn("first", F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))) \
        .withColumn("last", F.col("first") + F.col("n") - 1)
    picked = cand.where(holds("lo", "first", "last") | holds("hi", "first", "last"))
    return picked.groupBy("g").agg(
        ((F.max(F.when(holds("lo", "first", "last"), F.col("v")))
          + F.max(F.when(holds("hi", "first", "last"), F.col("v")))) / 2).alias("median")) \
        .withColumnRenamed("g", group)


def column_medians(df: DataFrame, columns, buckets: int = 1024) -> DataFrame:
    """Exact whole-table median of each column: ``(column_name, median)``."""
    long = df.select(*[q(c).cast("double").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    return grouped_medians(long, "column_name", "value", buckets)


def table_medians_row(df: DataFrame, columns, buckets: int = 1024) -> DataFrame:
    """One row with the exact whole-table median of every column, named ``_median_<i>``."""
    meds = column_medians(df, columns, buckets)
    return meds.agg(*[F.max(F.when(F.col("column_name") == F.lit(c), F.col("median"))).alias(f"_median_{i}")
                      for i, c in enumerate(columns)])
