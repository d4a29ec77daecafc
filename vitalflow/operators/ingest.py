"""Bronze extraction: filter raw sources to listed items, label them, stack them.

Each raw source has its own shape; an :class:`Extract` says how its columns
land in the long bronze layout.  The dictionary join is an inner join, so an
item missing from the dictionary vanishes, as does any item off the list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import presets, schemas

BRONZE_COLUMNS = schemas.column_names(schemas.BRONZE)


@dataclass(frozen=True)
class Extract:
    """How one raw source maps onto the bronze columns."""

    source_table: str
    items: tuple
    time_column: str = "charttime"
    storetime: bool = True
    stay: bool = True
    value_column: str = "value"
    valuenum_column: str = "valuenum"
    unit_column: str = "valueuom"
    value_as_text: bool = False
    error: str | None = None  # "lab_flag" or "rewritten"


CHART = Extract("chartevents", presets.CHART_ITEMS)
LAB = Extract("labevents", presets.LAB_ITEMS, stay=False, error="lab_flag")
INPUT = Extract("inputevents", presets.INPUT_ITEMS, time_column="starttime", storetime=False,
                value_column="amount", valuenum_column="amount", unit_column="amountuom",
                value_as_text=True, error="rewritten")
OUTPUT = Extract("outputevents", presets.OUTPUT_ITEMS, value_column="value",
                 valuenum_column="value", value_as_text=True)


def _error_flag(events: DataFrame, kind: str | None) -> Column:
    if kind == "lab_flag":
        return events["flag"] == F.lit("abnormal")
    if kind == "rewritten":
        return events["statusdescription"] == F.lit("Rewritten")
    return F.lit(False)


def extract(events: DataFrame, dictionary: DataFrame, spec: Extract) -> DataFrame:
    """Rows of ``events`` whose item is on ``spec.items`` and in ``dictionary``, in bronze layout."""
    items = list(spec.items)
    kept = events.where(F.col("itemid").isin(items))
    labels = (
        dictionary.where(F.col("itemid").isin(items)).select("itemid", F.col("label").alias("parameter_name")))
    joined = kept.join(labels, "itemid", "inner")
    value = F.col(spec.value_column)
    return joined.select(
        F.col("subject_id").cast("bigint"),
        F.col("hadm_id").cast("bigint"),
        (F.col("stay_id") if spec.stay else F.lit(None)).cast("bigint").alias("stay_id"),
        F.col(spec.time_column).alias("charttime"),
        (F.col("storetime") if spec.storetime else F.lit(None)).cast("timestamp_ntz").alias("storetime"),
        F.col("itemid").cast("bigint"),
        F.col("parameter_name"),
        (value.cast("string") if spec.value_as_text else value).alias("value"),
        F.col(spec.valuenum_column).cast("double").alias("valuenum"),
        F.col(spec.unit_column).alias("valueuom"),
        F.lit(False).alias("warning"),
        _error_flag(joined, spec.error).alias("error"),
        F.lit(spec.source_table).alias("source_table"),
    )


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Stack per-source extracts by column name, keeping every row."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
