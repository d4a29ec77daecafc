"""Reading source and layer tables (whole-table scans and caller SQL)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalflow import schemas


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema.

    The schema is declared, never inferred; Parquet column pruning and filter
    pushdown apply as usual.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    spec = schemas.SOURCE_SCHEMAS.get(name)
    reader = spark.read.schema(spec) if spec else spark.read
    return reader.parquet(path)


def read_layer(spark: SparkSession, path: str, spec: str) -> DataFrame:
    """Read a stored layer table with its declared schema (an empty table reads as no rows)."""
    return spark.read.schema(spec).parquet(path)


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (possibly with no rows)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return True
        raise


def scan_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame] | None = None,
             args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over named DataFrames registered as temporary views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)
