"""Relational databases over JDBC: partitioned reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.sources.sinks import MODES


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table`` (or ``(SELECT ...) AS t``) over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries instead of one connection.
    """
    opts = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=opts)
    return spark.read.jdbc(url, table, properties=opts)


def write_jdbc(df: DataFrame, url: str, table: str, if_exists: str = "replace",
               properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; ``if_exists`` is replace, append or fail."""
    if if_exists not in MODES:
        raise ValueError(f"if_exists must be one of {sorted(MODES)}")
    df.write.jdbc(url, table, mode=MODES[if_exists], properties=dict(properties or {}))
