"""Silver standardisation: concept mapping, unit conversion, outlier flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import presets, schemas

SILVER_COLUMNS = schemas.column_names(schemas.SILVER)


@dataclass(frozen=True)
class UnitRule:
    """Convert ``value`` of one item recorded in ``unit`` to ``target_unit``.

    The converted value is ``(value + shift) * multiply / divide``.
    """

    itemid: int
    unit: str
    target_unit: str
    shift: float
    multiply: float
    divide: float = 1.0


# Fahrenheit body temperature to Celsius: (v - 32) * 5 / 9.
FAHRENHEIT_TO_CELSIUS = UnitRule(presets.FAHRENHEIT_ITEM, presets.FAHRENHEIT_UNIT, "°C", -32.0, 5.0, 9.0)


def convert_units(itemid: Column, unit: Column, value: Column, rules=(FAHRENHEIT_TO_CELSIUS,)):
    """``(value, unit)`` after the first matching rule; unchanged otherwise.

    A rule matches only when both item and unit are equal exactly (case and
    spaces matter).
    """
    new_value, new_unit = value, unit
    for rule in reversed(rules):
        hit = (itemid == F.lit(rule.itemid)) & (unit == F.lit(rule.unit))
        converted = (value + F.lit(rule.shift)) * F.lit(rule.multiply) / F.lit(rule.divide)
        new_value = F.when(hit, converted).otherwise(new_value)
        new_unit = F.when(hit, F.lit(rule.target_unit)).otherwise(new_unit)
    return new_value, new_unit


def outlier_flag(value: Column, lo: Column, hi: Column) -> Column:
    """True strictly outside ``[lo, hi]``; false without a range or without a value."""
    return F.coalesce((value < lo) | (value > hi), F.lit(False))


def standardize(bronze: DataFrame, mapping: DataFrame, limits: DataFrame,
                rules=(FAHRENHEIT_TO_CELSIUS,)) -> DataFrame:
    """Bronze rows with a number, mapped to standard concepts, converted and flagged.

    Unmapped items vanish (inner join); concepts without limits are never
    outliers (left join).  ``is_error`` is carried from bronze, not filtered.
    """
    m = (mapping.select(
        F.col("source_itemid").cast("bigint").alias("itemid"),
        F.col("target_concept_id").cast("bigint").alias("concept_id"),
        F.col("target_concept_name").alias("concept_name")))
    lim = (limits.select(
        F.col("concept_id").cast("bigint"), "min_value", "max_value"))
    rows = bronze.where(F.col("valuenum").isNotNull()).join(m, "itemid", "inner")
    rows = rows.join(lim, "concept_id", "left")
    value, unit = convert_units(F.col("itemid"), F.col("valueuom"), F.col("valuenum"), rules)
    return rows.select(
        "subject_id", "hadm_id", "stay_id", "charttime", "concept_id", "concept_name",
        value.alias("value"), unit.alias("unit"),
        F.col("error").alias("is_error"),
        outlier_flag(value, F.col("min_value"), F.col("max_value")).alias("is_outlier"),
        F.col("itemid").alias("source_itemid"),
        "source_table",
    )


def row_fates(events: DataFrame, labels: DataFrame, items, value: str, unit: str, mapping: DataFrame,
              limits: DataFrame) -> DataFrame:
    """Rows of a raw source by item and by what becomes of them on their way to clean standard rows.

    ``labels`` is the dictionary of the source and ``items`` the list it is loaded by.
    Each row counts under the first reason that applies: not loaded, no number,
    unmapped, outlier; or it arrives clean.
    """
    rows = events.select("itemid", F.col(value).cast("double").alias("_value"), F.col(unit).alias("_unit"))
    concepts = mapping.select(F.col("source_itemid").alias("itemid"), F.col("target_concept_id").alias("_concept"))
    ranges = limits.select(F.col("concept_id").alias("_concept"), "min_value", "max_value")
    known = labels.select("itemid", "label", F.lit(True).alias("_known"))
    rows = rows.join(known, "itemid", "left").join(concepts, "itemid", "left").join(ranges, "_concept", "left")
    converted, _ = convert_units(F.col("itemid"), F.col("_unit"), F.col("_value"))
    loaded = F.col("itemid").isin(list(items)) & F.coalesce("_known", F.lit(False))
    fate = F.when(~loaded, "not_loaded").when(F.col("_value").isNull(), "no_number").when(F.col("_concept").isNull(), "unmapped") \
        .when(outlier_flag(converted, F.col("min_value"), F.col("max_value")), "outlier").otherwise("clean")
    return rows.withColumn("_fate", fate).groupBy("itemid").agg(
        F.min("label").alias("label"), F.count(F.lit(1)).alias("n_source"),
        *[F.count_if(F.col("_fate") == f).alias(f"n_{f}") for f in ("not_loaded", "no_number", "unmapped", "outlier", "clean")])


def select_clean_concepts(silver: DataFrame, names=presets.CLEAN_CONCEPT_NAMES) -> DataFrame:
    """Non-outlier rows of the named concepts (exact, case-sensitive names)."""
    return silver.where((F.col("is_outlier") == F.lit(False)) & F.col("concept_name").isin(list(names)))


def oxygen_fractions(silver: DataFrame) -> DataFrame:
    """Inspired oxygen charted as a percentage (above 1, up to 100) turned into a fraction."""
    value = F.col("value")
    percent = (F.col("concept_id") == presets.FIO2_CONCEPT_ID) & (value > 1) & (value <= 100)
    return silver.withColumn("value", F.when(percent, value / 100).otherwise(value))


def mask_outliers(silver: DataFrame, limits: DataFrame,
                  exclude_concepts=(presets.SODIUM_CONCEPT_ID,)) -> DataFrame:
    """Set values outside their concept's valid range to NULL, keeping every row.

    The valid ranges are the limit rows minus ``exclude_concepts``; concepts
    without a range keep their value.
    """
    ranges = (limits.where(~F.col("concept_id").isin(list(exclude_concepts))).select(
        F.col("concept_id").cast("bigint"),
        F.col("min_value").alias("_lo"), F.col("max_value").alias("_hi")))
    joined = silver.join(ranges, "concept_id", "left")
    masked = F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")),
                    F.lit(None).cast("double")).otherwise(F.col("value"))
    return joined.select(*[masked.alias("value") if c == "value" else F.col(c) for c in silver.columns])
