"""Reshaping: long to wide, time windows, wide back to long, daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import floor_time, q

def exact_mean(c):
    """Mean summed in 38-digit decimals: correctly rounded and independent of row order."""
    return F.avg(c.cast("decimal(38,18)")).cast("double")


_AGGREGATES = {
    "mean": F.avg,
    "exact_mean": exact_mean,
    "median": F.median,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
}


def pivot_wide(long: DataFrame, keys=("subject_id",), time: str = "charttime",
               concepts=presets.CONCEPT_COLUMNS, concept_col: str = "concept_id",
               value_col: str = "value", keep_null_keys: bool = False) -> DataFrame:
    """One row per key and instant, one column per concept: the mean of its values.

    Same-instant duplicates are averaged, each repeated row counted.  Columns
    come from the fixed ``concepts`` list, so a concept absent from the input
    is an all-NULL column.  Rows with a NULL key or time are dropped unless
    ``keep_null_keys``.  Written as one conditional aggregate per concept, so
    the plan is a single partial-then-final aggregation.
    """
    keys = list(keys)
    rows = long
    if not keep_null_keys:
        cond = F.col(time).isNotNull()
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        rows = rows.where(cond)
    cid = F.col(concept_col)
    aggs = [F.avg(F.when(cid == F.lit(concept_id), F.col(value_col))).alias(name)
            for name, concept_id in concepts]
    return rows.groupBy(*keys, time).agg(*aggs)


def _window_columns(values: dict[str, Column], functions) -> list[Column]:
    """One aggregate per named value; ``functions`` as in :func:`window_aggregate`."""
    aggs = []
    for name, value in values.items():
        fn = functions.get(name, "mean") if isinstance(functions, dict) else functions
        if fn not in _AGGREGATES:
            raise ValueError(f"unknown aggregation {fn!r}")
        aggs.append(_AGGREGATES[fn](value).cast("double").alias(name))
    return aggs


def window_concepts(long: DataFrame, keys=("subject_id",), time: str = "charttime",
                    size: str = "1 hour", functions="mean", offset: str | None = None,
                    concepts=presets.CONCEPT_COLUMNS, concept_col: str = "concept_id",
                    value_col: str = "value", out_time: str = "time_window") -> DataFrame:
    """What :func:`window_aggregate` makes of :func:`pivot_wide`, without a wide row for every instant.

    Same-instant duplicates are averaged as long rows, and only windows become
    wide.  Rows need a key and a time.
    """
    instants = long.groupBy(*keys, time, concept_col).agg(F.avg(value_col).alias(value_col))
    values = {name: F.when(F.col(concept_col) == F.lit(concept_id), F.col(value_col)) for name, concept_id in concepts}
    return instants.groupBy(*keys, floor_time(F.col(time), size, offset).alias(out_time)).agg(*_window_columns(values, functions))


def window_aggregate(wide: DataFrame, keys=("subject_id",), time: str = "charttime",
                     size: str = "1 hour", functions="mean", offset: str | None = None,
                     columns=presets.CONCEPT_NAMES, out_time: str = "time_window") -> DataFrame:
    """Floor time to epoch-aligned windows of ``size`` and aggregate every column.

    ``functions`` is one of mean, exact_mean, median, min, max, sum for every
    column, or a dict naming one per column.  ``exact_mean`` costs more but
    gives the same value whatever the row order, which matters when a mean
    is compared with band edges.  Aggregates skip NULLs; only windows holding
    at least one input row appear.  An unknown function name is rejected.
    """
    keys = list(keys)
    aggs = _window_columns({c: q(c) for c in columns}, functions)
    rows = wide.where(F.col(time).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys, floor_time(F.col(time), size, offset).alias(out_time)).agg(*aggs)


def unpivot_long(wide: DataFrame, mapping: DataFrame, keys=("subject_id",),
                 time: str = "time_window", concepts=presets.CONCEPT_COLUMNS) -> DataFrame:
    """Wide concept columns back to long rows ``(keys, window_start, concept_id, concept_name, value)``.

    NULL values give no row.  Concept names come from the mapping dimension.
    """
    keys = list(keys)
    names = [n for n, _ in concepts if n in wide.columns]
    long = wide.unpivot(keys + [time], names, "_column", "value").where(F.col("value").isNotNull())
    ids = F.create_map(*[x for n, cid in concepts if n in names for x in (F.lit(n), F.lit(cid))])
    long = long.withColumn("concept_id", ids[F.col("_column")].cast("bigint"))
    concept_names = (mapping.groupBy(
        F.col("target_concept_id").cast("bigint").alias("concept_id")).agg(
        F.min("target_concept_name").alias("concept_name")))
    return long.join(concept_names, "concept_id", "left").select(
        *keys, F.col(time).alias("window_start"), "concept_id", "concept_name", "value")


def daily_stats(long: DataFrame, keys=("subject_id",), time: str = "window_start",
                label: str = "1 day") -> DataFrame:
    """Per key, calendar day and concept: min, max, mean, median, sample deviation, count.

    One aggregation pass; the day comes from an epoch-aligned window, so it
    does not depend on the session time zone.
    """
    keys = list(keys)
    day = F.window(F.col(time), "1 day")
    grouped = long.groupBy(*keys, day.alias("_day"), "concept_id")
    out = grouped.agg(
        F.min("concept_name").alias("concept_name"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.median("value").alias("median_value"),
        F.stddev_samp("value").alias("std_dev"),
        F.count("value").alias("count"),
    )
    return out.select(
        *keys, F.col("_day.start").alias("window_start"), F.col("_day.end").alias("window_end"),
        "concept_id", "concept_name", "min_value", "max_value", "mean_value", "median_value",
        "std_dev", "count", F.lit(label).alias("aggregation_window"))


def join_window_range(rows: DataFrame, intervals: DataFrame, key: str = "subject_id",
                      time: str = "charttime", start: str = "admittime",
                      end: str = "dischtime") -> DataFrame:
    """Pair each row with every interval of its key that holds its time, half-open.

    An equi-join on the key with a residual range predicate; a NULL end
    matches nothing.  Rows without a match give no row.
    """
    return rows.join(intervals, (rows[key] == intervals[key]) & (rows[time] >= intervals[start])
                     & (rows[time] < intervals[end]), "inner")
