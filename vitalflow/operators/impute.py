"""Gap filling of windowed frames: carry forward/backward, as-of, statistics, constants.

Carrying uses a two-level scan so that no single key ever lands whole in one
task: rows are first filled inside short time segments of a key (one day by
default), then a small table with the last (or first) value of every segment
is scanned per key and joined back to fill what the segment could not.  The
segment table has one row per key and segment, bounded by the time span, not
by the number of rows.  Without keys, segments are single times, and their
table is scanned in several levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import floor_time, pao2_from_spo2, q
from vitalflow.operators.quantiles import table_medians_row
from vitalflow.workspace import checkpointed

SEGMENT = "_segment"
_SEG = SEGMENT


def _with_segment(df: DataFrame, time: str, segment: str | None, keyed: bool) -> DataFrame:
    """Add the segment column; a keyed frame that already has one keeps it.

    A ``_segment`` column made upstream (calendar day of the rows) lets the
    fill reuse the partitioning the frame already has.
    """
    if keyed and segment and SEGMENT in df.columns:
        return df
    seg = floor_time(F.col(time), segment) if segment else F.col(time)
    return df.withColumn(_SEG, seg)


def _order_struct(order) -> Column:
    return F.struct(*[F.col(c) for c in order])


#: Levels above single days in an ungrouped scan: spans of 4096 days, and all spans that timestamps can have.
LEVELS = 2


def _carried_in(edges: DataFrame, n: int, forward: bool, levels: int = LEVELS) -> DataFrame:
    """``_carry_<i>`` for every ``_key_seg``: the last value of ``_edge_<i>`` in the segments before it.

    A prefix scan in levels: segments are scanned within their ``_span``, and what
    precedes a span comes from scanning the spans within the next wider ones.  So a
    task sees the segments of one span, never all of them.
    """
    order = F.col("_key_seg") if forward else F.col("_key_seg").desc()
    before = Window.partitionBy("_span").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = edges.select("_key_seg", "_span", *[
        F.last(f"_edge_{i}", ignorenulls=True).over(before).alias(f"_carry_{i}") for i in range(n)])
    if not levels:
        return inside.drop("_span")
    pick = F.max_by if forward else F.min_by
    spans = edges.groupBy("_span").agg(*[
        pick(f"_edge_{i}", F.when(F.col(f"_edge_{i}").isNotNull(), F.col("_key_seg"))).alias(f"_edge_{i}") for i in range(n)])
    spans = spans.withColumnRenamed("_span", "_key_seg").withColumn("_span", F.shiftright("_key_seg", 12))
    above = _carried_in(spans, n, forward, levels - 1).select(
        F.col("_key_seg").alias("_span"), *[F.col(f"_carry_{i}").alias(f"_above_{i}") for i in range(n)])
    return inside.join(above, "_span", "left").select("_key_seg", *[
        F.coalesce(f"_carry_{i}", f"_above_{i}").alias(f"_carry_{i}") for i in range(n)])


def _carry(df: DataFrame, cols, keys, time: str, tiebreak, segment, direction: str,
           peers: bool) -> DataFrame:
    keys, cols = list(keys), list(cols)
    order = [time, *tiebreak]
    d = _with_segment(df, time, segment, bool(keys))
    forward = direction == "forward"
    ordered = [F.col(c) for c in order] if forward else [F.col(c).desc() for c in order]
    part = Window.partitionBy(*keys, _SEG)
    if peers:
        w1 = part.orderBy(F.col(time) if forward else F.col(time).desc()).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)
    else:
        w1 = part.orderBy(*ordered).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pick = F.max_by if forward else F.min_by
    locals_ = {}
    for c in cols:
        if peers:
            locals_[c] = pick(q(c), F.when(q(c).isNotNull(), _order_struct(order))).over(w1)
        else:
            locals_[c] = F.last(q(c), ignorenulls=True).over(w1)
    filled = d.withColumns({f"_local_{i}": locals_[c] for i, c in enumerate(cols)})

    # The segment's edge value is the local fill at its last (first) row; taking
    # it from the filled rows keeps one shuffle of the input for both branches.
    summary = filled.groupBy(*keys, _SEG).agg(*[
        pick(F.col(f"_local_{i}"), _order_struct(order)).alias(f"_edge_{i}") for i in range(len(cols))])
    if keys:
        w2 = Window.partitionBy(*keys).orderBy(F.col(_SEG) if forward else F.col(_SEG).desc()) \
            .rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(*[F.col(k).alias(f"_key_{j}") for j, k in enumerate(keys)],
                                 F.col(_SEG).alias("_key_seg"), *[
            F.last(f"_edge_{i}", ignorenulls=True).over(w2).alias(f"_carry_{i}") for i in range(len(cols))])
    else:
        day = F.datediff(F.col("_key_seg"), F.lit("0001-01-01").cast("date"))
        # dealt out once, the edges serve every level of the scan
        edges = summary.withColumnRenamed(_SEG, "_key_seg").withColumn("_span", day).repartition("_span")
        carried = _carried_in(edges, len(cols), forward)
    same = [F.col(k).eqNullSafe(F.col(f"_key_{j}")) for j, k in enumerate(keys)]
    joined = filled.join(carried, same + [F.col(_SEG) == F.col("_key_seg")], "left")
    out = joined.withColumns({
        c: F.coalesce(q(c), F.col(f"_local_{i}"), F.col(f"_carry_{i}")) for i, c in enumerate(cols)})
    return out.select(*df.columns)


def impute_locf(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",),
                time: str = "time_window", tiebreak=(), segment: str | None = "1 day") -> DataFrame:
    """Carry each key's last observed value forward, without age limit.

    Leading gaps stay NULL; observed values never change; no row is added.
    With no ``keys`` the table is one group (segmented by time value).
    """
    return _carry(df, cols, keys, time, tiebreak, segment if keys else None, "forward", False)


def impute_nocb(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",),
                time: str = "time_window", tiebreak=(), segment: str | None = "1 day") -> DataFrame:
    """Carry each key's next observed value backward; trailing gaps stay NULL."""
    return _carry(df, cols, keys, time, tiebreak, segment if keys else None, "backward", False)


def impute_asof(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",),
                time: str = "time_window", tiebreak=(), segment: str | None = "1 day") -> DataFrame:
    """Fill with the latest value at the same time or earlier.

    Same-time rows count as earlier; among them the one last by ``tiebreak``
    wins.  Equals :func:`impute_locf` when times are unique per key.
    """
    return _carry(df, cols, keys, time, tiebreak, segment if keys else None, "forward", True)


def _fill_with_table_stat(df: DataFrame, filled: DataFrame, cols, stat) -> DataFrame:
    """Fill ``filled`` from one row of whole-table statistics of ``df``, broadcast to every task.

    Medians come from :func:`vitalflow.operators.quantiles.table_medians_row`,
    so no single task ever holds a whole column.
    """
    cols = list(cols)
    if stat is F.median:
        row = table_medians_row(df, cols)
    else:
        row = df.agg(*[stat(q(c)).alias(f"_median_{i}") for i, c in enumerate(cols)])
    row = row.withColumn("_one", F.lit(1))
    joined = filled.withColumn("_one", F.lit(1)).join(F.broadcast(row), "_one", "inner")
    return joined.withColumns({c: F.coalesce(q(c), F.col(f"_median_{i}"))
                               for i, c in enumerate(cols)}).select(*filled.columns)


def _fill_with_group_stat(df: DataFrame, cols, keys, stat) -> DataFrame:
    keys, cols = list(keys), list(cols)
    if not keys:
        return _fill_with_table_stat(df, df, cols, stat)
    stats = df.groupBy(*keys).agg(*[stat(q(c)).alias(f"_stat_{i}") for i, c in enumerate(cols)])
    joined = df.join(stats, keys, "left")
    return joined.withColumns({c: F.coalesce(q(c), F.col(f"_stat_{i}"))
                               for i, c in enumerate(cols)}).select(*df.columns)


def impute_mean(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",)) -> DataFrame:
    """Fill with the key's mean of the column, future rows included.

    The statistic is a grouped aggregate joined back on the key, so a hot key
    is pre-aggregated map-side instead of buffered in one window task.
    """
    return _fill_with_group_stat(df, cols, keys, F.avg)


def impute_median(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",)) -> DataFrame:
    """Fill with the key's exact median of the column (mean of the two middle values)."""
    return _fill_with_group_stat(df, cols, keys, F.median)


def impute_constant(df: DataFrame, value: float = 0.0, cols=presets.CONCEPT_NAMES) -> DataFrame:
    """Fill every gap with ``value``."""
    return df.withColumns({c: F.coalesce(q(c), F.lit(float(value))) for c in cols})


def impute_zero(df: DataFrame, cols=presets.CONCEPT_NAMES) -> DataFrame:
    """Fill every gap with 0."""
    return impute_constant(df, 0.0, cols)


def impute_remaining(df: DataFrame, cols=presets.CONCEPT_NAMES, keys=("subject_id",),
                     stat=F.median) -> DataFrame:
    """Two passes: the key's statistic, then the table-wide statistic for what is left.

    The table-wide values form one row, computed without gathering a whole
    column in one task and broadcast to every task.  The input is read by
    several branches, so it is checkpointed once first.
    """
    df = checkpointed(df)
    first = _fill_with_group_stat(df, cols, keys, stat)
    return _fill_with_table_stat(df, first, cols, stat)


def impute_gcs_from_subscores(df: DataFrame, total="gcs_total",
                              parts=("gcs_eye", "gcs_verbal", "gcs_motor")) -> DataFrame:
    """A missing coma-scale total becomes the sum of its three sub-scores when all exist."""
    s = q(parts[0]) + q(parts[1]) + q(parts[2])
    return df.withColumn(total, F.coalesce(q(total), s))


def impute_pao2_from_spo2(df: DataFrame, pao2="pao2", spo2="spo2") -> DataFrame:
    """A missing PaO2 becomes the estimate from SpO2 (see :func:`pao2_from_spo2`)."""
    return df.withColumn(pao2, F.coalesce(q(pao2), pao2_from_spo2(q(spo2))))


def impute_tiered(df: DataFrame, keys=("subject_id",), time: str = "time_window",
                  forward=presets.TIERED_FORWARD, defaults=presets.TIERED_DEFAULTS) -> DataFrame:
    """Three levels: estimates from related measures, forward fill, clinical defaults."""
    level1 = impute_pao2_from_spo2(impute_gcs_from_subscores(df))
    level2 = impute_locf(level1, [c for c in forward if c in df.columns], keys, time)
    return level2.withColumns({c: F.coalesce(q(c), F.lit(float(v)))
                               for c, v in defaults.items() if c in df.columns})


METHODS = {
    "locf": impute_locf,
    "nocb": impute_nocb,
    "last": impute_asof,
    "mean": impute_mean,
    "median": impute_median,
    "zero": impute_zero,
}


def impute(df: DataFrame, method: str, cols=presets.CONCEPT_NAMES, keys=("subject_id",),
           time: str = "time_window", constant: float = 0.0) -> DataFrame:
    """Dispatch on a method name; an unknown name is rejected."""
    if method == "constant":
        return impute_constant(df, constant, cols)
    if method == "zero":
        return impute_zero(df, cols)
    if method in ("mean", "median"):
        return METHODS[method](df, cols, keys)
    if method in METHODS:
        return METHODS[method](df, cols, keys, time)
    raise ValueError(f"unknown imputation method {method!r}")
