"""Bulk load of raw CSV (or gzipped CSV) exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def ingest_csv(spark: SparkSession, source: str, schema: str, typed_path: str,
               quarantine_path: str, name: str) -> DataFrame:
    """Read ``source`` with a declared schema, write good rows typed, quarantine the rest.

    The header row is never data, and must name the columns in their order; text is kept byte for byte (no trimming).
    A row that does not parse goes to ``quarantine_path`` with its raw text.
    Returns ``(table_name, rows_read, rows_rejected)`` counted from what was
    written.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT} string").option("header", True).option("enforceSchema", False) \
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("multiLine", True).option("escape", '"') \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    raw = reader.csv(source)
    data_cols = [c for c in raw.columns if c != CORRUPT]
    raw.where(F.col(CORRUPT).isNull()).select(*data_cols).write.mode("overwrite").parquet(typed_path)
    raw.where(F.col(CORRUPT).isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    good = spark.read.schema(schema).parquet(typed_path).agg(F.count(F.lit(1)).alias("ok"))
    rejected = spark.read.schema(f"{schema}, {CORRUPT} string").parquet(quarantine_path) \
        .select(F.count(F.lit(1))).scalar()
    return good.select(F.lit(name).alias("table_name"), (F.col("ok") + rejected).alias("rows_read"),
                       rejected.alias("rows_rejected"))
