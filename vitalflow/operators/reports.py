"""Data-quality and analysis reports, each a DataFrame.

Only small summaries are computed; no report collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import q
from vitalflow.operators.quantiles import grouped_medians


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every named table, repeated rows counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def admissions_per_patient(admissions: DataFrame) -> DataFrame:
    """Admission rows per subject, busiest first."""
    return admissions.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_admissions")) \
        .orderBy(F.desc("n_admissions"), "subject_id")


def join_admissions(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Every admission with its patient's demographics (inner join on subject)."""
    return admissions.join(patients, "subject_id", "inner").select(
        "subject_id", "gender", "anchor_age", "anchor_year", "hadm_id", "admittime",
        "dischtime", "admission_type")


def distinct_concepts(silver: DataFrame) -> DataFrame:
    """Concepts present with their row and distinct-subject counts."""
    return silver.groupBy("concept_id").agg(
        F.min("concept_name").alias("concept_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("subject_id").alias("n_subjects"))


def concept_coverage(spark: SparkSession, silver: DataFrame,
                     categories=presets.CONCEPT_CATEGORIES) -> DataFrame:
    """Each expected concept, by category, marked present or absent in ``silver``."""
    expected = spark.createDataFrame(
        [(cat, name) for cat, names in categories for name in names],
        "category string, concept_name string")
    present = silver.where(F.col("concept_name").isin(
        [n for _, names in categories for n in names])).select("concept_name").distinct() \
        .withColumn("_seen", F.lit(True))
    return F.broadcast(expected).join(present, "concept_name", "left").select(
        "category", "concept_name", F.col("_seen").isNotNull().alias("present"))


def outlier_rate_by_concept(silver: DataFrame) -> DataFrame:
    """Share of outlier rows per concept and source table."""
    out = silver.groupBy("concept_id", "source_table").agg(
        F.min("concept_name").alias("concept_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_outlier")).alias("n_outliers"))
    return out.withColumn("outlier_fraction", F.col("n_outliers") / F.col("n_rows"))


def item_value_profile_approx(bronze: DataFrame, accuracy: int = 10000,
                              rsd: float = 0.01) -> DataFrame:
    """Per item and source: exact counts, approximate 1/50/99% quantiles and reach.

    Quantiles use Spark's mergeable quantile sketch (rank error about
    ``1/accuracy``), distinct subjects a HyperLogLog++ sketch with relative
    standard deviation ``rsd``; both aggregate map-side, so a hot item costs
    no more than any other.
    """
    pct = F.percentile_approx("valuenum", [0.01, 0.5, 0.99], accuracy)
    out = bronze.groupBy("itemid", "source_table").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("valuenum").alias("n_numeric"),
        pct.alias("_p"),
        F.approx_count_distinct("subject_id", rsd).alias("approx_subjects"))
    return out.select("itemid", "source_table", "n_rows", "n_numeric",
                      F.col("_p")[0].alias("p01"), F.col("_p")[1].alias("p50"),
                      F.col("_p")[2].alias("p99"), "approx_subjects")


def daily_concept_distribution_approx(silver: DataFrame, accuracy: int = 10000,
                                      rsd: float = 0.01) -> DataFrame:
    """Per concept and calendar day: row count, approximate deciles 1/5/9 and reach."""
    day = F.window("charttime", "1 day").start.cast("date")
    pct = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = silver.groupBy("concept_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), pct.alias("_p"),
        F.approx_count_distinct("subject_id", rsd).alias("approx_subjects"))
    return out.select("concept_id", "day", "n_rows", F.col("_p")[0].alias("p10"),
                      F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"), "approx_subjects")


def first_n_per_item(bronze: DataFrame, n: int = 10, order_first: str = "charttime") -> DataFrame:
    """The ``n`` earliest rows of every item, numbered ``rn``.

    Ties on time fall to the other columns in table order, ascending, NULLs
    first.  The planner turns the rank filter into a per-partition group
    limit before the shuffle, so a hot item ships only ``n`` rows per task.
    """
    others = [c for c in bronze.columns if c != order_first]
    w = Window.partitionBy("itemid").orderBy(F.col(order_first).asc_nulls_first(),
                                             *[F.col(c).asc_nulls_first() for c in others])
    return bronze.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def preview_rows(df: DataFrame, order, n: int = 10) -> DataFrame:
    """First ``n`` rows by ``order`` then the remaining columns, ascending, NULLs first."""
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *rest]]).limit(n)


def describe_measures(df: DataFrame, group: str, measures) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max.

    One row per group value and measure; statistics skip NULLs, and a
    measure without values has count 0 and NULL statistics.
    """
    long = df.select(group, *[q(m).cast("double").alias(m) for m in measures]) \
        .unpivot([group], list(measures), "measure", "value")
    quart = F.percentile("value", [0.25, 0.5, 0.75])
    out = long.groupBy(group, "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        quart.alias("_q"), F.max("value").alias("max"))
    return out.select(group, "measure", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: non-NULL count, min, max, mean and exact median.

    The medians are selected without gathering a whole column in one task
    (see :mod:`vitalflow.operators.quantiles`).
    """
    long = df.select(*[q(c).cast("double").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n_values"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.avg("value").alias("mean"))
    medians = grouped_medians(long, "column_name", "value")
    return stats.join(medians, "column_name", "left")


def plausibility_report(scored: DataFrame, maxima=presets.PLAUSIBILITY_MAXIMA,
                        gcs: str = "gcs_total", gcs_range=presets.GCS_RANGE) -> DataFrame:
    """Empty input, coma scale outside its range, and maxima above set limits."""
    lo, hi = gcs_range
    aggs = [F.count(F.lit(1)).cast("double").alias("n"),
            F.count_if((q(gcs) < lo) | (q(gcs) > hi)).cast("double").alias("bad_gcs")]
    aggs += [F.max(q(c)).cast("double").alias(f"max_{i}") for i, (c, _) in enumerate(maxima)]
    one = scored.agg(*aggs)
    checks = [F.struct(F.lit("row_count").alias("check_name"), F.lit("all").alias("column_name"),
                       F.col("n").alias("observed"), F.lit(0.0).alias("limit_value"),
                       (F.col("n") == 0).alias("flagged")),
              F.struct(F.lit("out_of_range").alias("check_name"), F.lit(gcs).alias("column_name"),
                       F.col("bad_gcs").alias("observed"), F.lit(0.0).alias("limit_value"),
                       (F.col("bad_gcs") > 0).alias("flagged"))]
    for i, (c, limit) in enumerate(maxima):
        m = F.col(f"max_{i}")
        checks.append(F.struct(F.lit("max_above").alias("check_name"), F.lit(c).alias("column_name"),
                               m.alias("observed"), F.lit(float(limit)).alias("limit_value"),
                               F.coalesce(m > F.lit(limit), F.lit(False)).alias("flagged")))
    return one.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def high_score_audit(scored: DataFrame, limit: int = presets.HIGH_SCORE_LIMIT, n: int = 5,
                     total: str = "sofa_score") -> DataFrame:
    """The first ``n`` rows with a total above ``limit``, with the count of all such rows."""
    high = scored.where(q(total) > limit)
    count = high.select(F.count(F.lit(1))).scalar()
    first = high.orderBy("subject_id", "time_window").limit(n)
    return first.select("subject_id", "time_window", q(total).alias(total),
                        count.alias(f"n_above_{limit}"))


def score_histogram(scores: DataFrame, group: str = "method", total: str = "sofa_score") -> DataFrame:
    """Rows per group and non-NULL total score."""
    return scores.where(q(total).isNotNull()).groupBy(group, total).agg(
        F.count(F.lit(1)).alias("n_rows"))


def top_subject(scored: DataFrame, key: str = "subject_id") -> DataFrame:
    """The key with the most rows; ties go to the smallest key."""
    return scored.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")) \
        .orderBy(F.desc("n_rows"), key).limit(1)


def subject_timeline(scores: DataFrame, top: DataFrame, key: str = "subject_id",
                     group: str = "method", time: str = "time_window") -> DataFrame:
    """Rows of the chosen key only, by group then time (a semi join to one row)."""
    picked = scores.join(F.broadcast(top.select(key)), key, "left_semi")
    return picked.select(*scores.columns).orderBy(group, time)
