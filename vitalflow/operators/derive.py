"""Derived measures: formula columns, ventilation flag, trailing urine, stay hours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import MICROS_PER_DAY, epoch_micros, floor_time, parse_number, q


@dataclass(frozen=True)
class Formula:
    """A derived column: a Spark SQL expression over other columns.

    ``required`` lists the input columns; when one is absent from the frame
    the formula is skipped (and reported by :func:`derive_columns`).
    """

    name: str
    expression: str
    required: tuple = ()


MAP_DERIVED = Formula("map_derived", "(sbp + 2 * dbp) / 3", ("sbp", "dbp"))
SHOCK_INDEX = Formula("shock_index", "try_divide(heart_rate, sbp)", ("heart_rate", "sbp"))
PF_RATIO = Formula("pf_ratio", "try_divide(pao2, fio2)", ("pao2", "fio2"))
PF_ROOM_AIR = Formula("pf_room_air", "try_divide(pao2, 0.21)", ("pao2",))
# With the charted oxygen fraction (or percentage), and room air only without one.
PF_MEASURED = Formula(
    "pf_measured", "pao2 / CASE WHEN fio2 > 1 THEN fio2 / 100 WHEN fio2 > 0 THEN fio2 ELSE 0.21D END", ("pao2", "fio2"))
STANDARD_FORMULAS = (MAP_DERIVED, SHOCK_INDEX, PF_RATIO, PF_ROOM_AIR)


def derive_columns(df: DataFrame, formulas=STANDARD_FORMULAS, strict: bool = False) -> DataFrame:
    """Add formula columns in order; later formulas see earlier ones.

    A name clash overwrites the column.  A formula whose inputs are absent is
    skipped, or raises under ``strict``.  Division by zero gives NULL.
    """
    out = df
    for f in formulas:
        missing = [c for c in f.required if c not in out.columns]
        if missing:
            if strict:
                raise ValueError(f"formula {f.name} lacks columns {missing}")
            continue
        out = out.withColumn(f.name, F.expr(f.expression).cast("double"))
    return out


def coerce_numeric(df: DataFrame, column: str = "value", out: str = "value_numeric") -> DataFrame:
    """Add ``out``: ``column`` trimmed and read as a finite decimal number, NULL otherwise."""
    return df.withColumn(out, parse_number(F.col(column)))


def charted_ventilation(windows: DataFrame, bronze: DataFrame, keys=("subject_id",),
                        time: str = "time_window", size: str = "1 hour",
                        status: str = "vent_status",
                        mode_item: int = presets.VENTILATOR_MODE_ITEM,
                        offset: str | None = None) -> DataFrame:
    """``ventilation`` as charted in each window: 1 on, 0 off, NULL when nothing was charted.

    On means a ventilation status above 0 or a charted ventilator mode.

    Charted modes are text, so they come from bronze: the distinct windows of
    non-blank mode rows (same ``size`` and ``offset`` as the frame) are joined
    to the frame (a left join on key and time).
    """
    keys = list(keys)
    modes = bronze.where((F.col("itemid") == F.lit(mode_item)) & F.col("value").isNotNull()
                         & (F.trim(F.col("value")) != F.lit(""))) \
        .select(*keys, floor_time(F.col("charttime"), size, offset).alias(time)).distinct() \
        .withColumn("_mode", F.lit(True))
    joined = windows.join(modes, [*keys, time], "left")
    flag = F.when((q(status) > 0) | F.col("_mode").isNotNull(), 1).when(q(status).isNotNull(), 0)
    return joined.withColumn("ventilation", flag.cast("int")).drop("_mode")


def derive_ventilation(windows: DataFrame, bronze: DataFrame, **options) -> DataFrame:
    """1 when ventilation was charted as on in the window itself, else 0.

    ``options`` are those of :func:`charted_ventilation`.
    """
    charted = charted_ventilation(windows, bronze, **options)
    return charted.withColumn("ventilation", F.coalesce("ventilation", F.lit(0)))


def trailing_sum(rows: DataFrame, value: str = "value", keys=("subject_id",),
                 time: str = "charttime", span_micros: int = MICROS_PER_DAY,
                 out: str = "urine_24h") -> DataFrame:
    """Sum of ``value`` over the key's rows with time in ``(t - span, t]``.

    Each row also goes into the next span-sized segment, so every segment
    holds its own rows plus the previous segment's; a range window per key
    and segment then sees every row it needs, and no task ever holds more
    than two segments of one key.  Repeated and same-time rows all count.
    """
    keys = list(keys)
    us = epoch_micros(F.col(time))
    seg = F.floor(F.col("_us") / F.lit(span_micros))
    places = F.array(F.struct(seg.alias("_seg"), F.lit(True).alias("_row")),
                     F.struct((seg + 1).alias("_seg"), F.lit(False).alias("_row")))
    both = rows.withColumn("_us", us).select("*", F.inline(places))
    w = Window.partitionBy(*keys, "_seg").orderBy("_us").rangeBetween(-(span_micros - 1), 0)
    summed = both.withColumn(out, F.sum(F.col(value)).over(w))
    return summed.where(F.col("_row")).drop("_us", "_seg", "_row")


def urine_24h(silver: DataFrame, concept_id: int = presets.URINE_CONCEPT_ID) -> DataFrame:
    """Trailing 24-hour urine output at every urine row, repeated rows kept."""
    urine = silver.where(F.col("concept_id") == F.lit(concept_id)).select("subject_id", "charttime", "value")
    return trailing_sum(urine)


def window_trailing_sum(windows: DataFrame, rows: DataFrame, size: str = "1 hour",
                        offset: str | None = None, value: str = "value", keys=("subject_id",),
                        time: str = "time_window", out: str = "urine_24h") -> DataFrame:
    """Add to every window the sum of ``value`` over the 24 hours up to the window's end.

    ``rows`` are single readings with a ``charttime``.  A window needs no
    reading of its own.  Without any reading in those 24 hours the sum is NULL:
    output that nobody measured is unknown, not zero.
    """
    keys = list(keys)
    read = rows.where(F.col(value).isNotNull()).groupBy(
        *keys, floor_time(F.col("charttime"), size, offset).alias(time)).agg(F.sum(value).alias("_amount"))
    asked = windows.select(*keys, time, F.lit(None).cast("double").alias("_amount"), F.lit(True).alias("_asked"))
    both = read.withColumn("_asked", F.lit(False)).unionByName(asked)
    sums = trailing_sum(both, "_amount", keys, time, out=out).where("_asked").select(*keys, time, out)
    return windows.join(sums, [*keys, time], "left")


def los_hours(windows: DataFrame, keys=("subject_id",), time: str = "time_window",
              out: str = "los_hours") -> DataFrame:
    """Hours since the key's first window (0 for the first).

    The first time is a grouped minimum joined back on the key.
    """
    keys = list(keys)
    first = windows.groupBy(*keys).agg(F.min(time).alias("_first"))
    joined = windows.join(first, keys, "left")
    hours = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col(time)).cast("double") / F.lit(3.6e9)
    return joined.withColumn(out, hours).drop("_first")


def long_derived(imputed_long: DataFrame) -> DataFrame:
    """Mean arterial pressure and shock index as long rows of the derived table.

    One conditional aggregate per subject and window collects SBP, DBP and
    heart rate with presence counts, in place of self-joins.  MAP needs both
    pressures; shock index needs heart rate and SBP above 0.
    """
    cid = F.col("concept_id")

    def pick(concept: int, name: str):
        return [F.max(F.when(cid == F.lit(concept), F.col("value"))).alias(name),
                F.count(F.when(cid == F.lit(concept), F.lit(1))).alias(f"n_{name}")]

    wide = imputed_long.where(cid.isin(presets.SBP_CONCEPT_ID, presets.DBP_CONCEPT_ID,
                                       presets.HEART_RATE_CONCEPT_ID)) \
        .groupBy("subject_id", "window_start").agg(
            *pick(presets.SBP_CONCEPT_ID, "sbp"), *pick(presets.DBP_CONCEPT_ID, "dbp"),
            *pick(presets.HEART_RATE_CONCEPT_ID, "hr"))
    map_id, map_name, map_unit, map_method = presets.MAP_CONCEPT
    si_id, si_name, si_unit, si_method = presets.SHOCK_INDEX_CONCEPT
    mean_pressure = wide.where((F.col("n_sbp") > 0) & (F.col("n_dbp") > 0)).select(
        "subject_id", "window_start", F.lit(map_id).cast("bigint").alias("concept_id"),
        F.lit(map_name).alias("concept_name"),
        ((F.col("sbp") + F.lit(2) * F.col("dbp")) / F.lit(3)).alias("value"),
        F.lit(map_unit).alias("unit"), F.lit(True).alias("is_derived"),
        F.lit(map_method).alias("derivation_method"))
    shock = wide.where((F.col("n_hr") > 0) & (F.col("n_sbp") > 0) & (F.col("sbp") > 0)).select(
        "subject_id", "window_start", F.lit(si_id).cast("bigint").alias("concept_id"),
        F.lit(si_name).alias("concept_name"),
        (F.col("hr") / F.col("sbp")).alias("value"),
        F.lit(si_unit).cast("string").alias("unit"), F.lit(True).alias("is_derived"),
        F.lit(si_method).alias("derivation_method"))
    return mean_pressure.unionByName(shock)
