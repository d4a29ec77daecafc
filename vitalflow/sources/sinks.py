"""Writing results: layer tables, new versions of keyed tables, CSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, if_exists: str = "replace", partition_by=()) -> None:
    """Write ``df`` as a Parquet table; ``if_exists`` is replace, append or fail.

    Spark publishes the files of a write one by one at its end, so a write
    stopped there can leave some of them; :func:`publish` adds rows all at once.
    """
    if if_exists not in MODES:
        raise ValueError(f"if_exists must be one of {sorted(MODES)}")
    writer = df.write.mode(MODES[if_exists])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, table_path: str, partition_by=()) -> None:
    """Add ``df`` to a table as one new ``load=<id>`` folder that appears all at once.

    The files are written under ``_pending``, which Spark's readers skip, batch
    and streaming alike, and the finished folder is then renamed into place.  The
    store must rename a folder in one step, as HDFS and local disks do.  What a
    stopped write leaves under ``_pending`` is never read.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex
    pending = f"{table_path.rstrip('/')}/_pending/load={load}"
    write_table(df, pending, "fail", partition_by)
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(pending).getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.rename(path(pending), path(f"{table_path.rstrip('/')}/load={load}")):
        raise OSError(f"could not publish {pending}")


def export_csv(df: DataFrame, path: str, partition_by=()) -> None:
    """CSV with a header row, no index column, empty fields for NULL, ISO timestamps."""
    writer = df.write.mode("errorifexists").option("header", True) \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export of :func:`export_csv` back with a declared schema."""
    return spark.read.schema(schema).option("header", True) \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def rows_per_group(df: DataFrame, group: str, out: str = "rows_written") -> DataFrame:
    """Row count per group value."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias(out))
