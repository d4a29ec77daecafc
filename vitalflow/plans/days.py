"""Keyed tables split by calendar day, so that a change rewrites only the days it touches.

Every write adds one folder under ``loads``, with the rows of each day in a
folder of their own.  A commit record, itself a small versioned table under
``record``, names for every day the load that holds it.  Readers follow the newest
record: rows become visible all at once with it, and what a stopped upsert leaves
behind is in no record.  One job at a time may change a table.

The record has one row per day, so the time span bounds it, not the number of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.operators import keyed
from vitalflow.plans import layers

RECORD = "day string, load string"
_DAY = "_day"
#: Day of rows without a time.
NO_DAY = "none"


def current_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """The load that holds each day of the table at ``root``."""
    return {r.day: r.load for r in layers.read_current(spark, f"{root}/record", RECORD).collect()}


def read_days(spark: SparkSession, root: str, spec: str, loads: dict[str, str] | None = None) -> DataFrame:
    """The rows of the given days, by default of all days in the newest record."""
    loads = current_loads(spark, root) if loads is None else loads
    paths = [f"{root}/loads/{load}/{_DAY}={day}" for day, load in sorted(loads.items())]
    return spark.read.schema(spec).parquet(*paths) if paths else spark.createDataFrame([], spec)


def _write_load(df: DataFrame, root: str, time_col: str) -> dict[str, str]:
    """Store ``df`` as a new load and tell which days it has; each day is written by one task."""
    spark, load = df.sparkSession, uuid.uuid4().hex
    day = F.coalesce(F.to_date(time_col).cast("string"), F.lit(NO_DAY))
    path = f"{root}/loads/{load}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # no reader sees the load before it is in a record, so tasks may move their files into place themselves
    df.withColumn(_DAY, day).repartition(parts, _DAY).write.partitionBy(_DAY) \
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(path)
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{_DAY}=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders) or []
    return {f.getPath().getName().removeprefix(f"{_DAY}="): load for f in found}


def upsert_days(spark: SparkSession, root: str, incoming: DataFrame, spec: str, keys, update_cols, time_col: str,
                unique: bool = False) -> DataFrame:
    """Apply ``incoming`` to the table at ``root`` and return the table.

    The batch is stored first.  Days that the table does not have yet are taken
    over as they were stored; only days on both sides are merged and written
    again.  ``time_col`` has to be one of ``keys``, so a key never leaves its day.
    A repeated key fails the upsert and leaves the table unchanged; ``unique`` skips
    that check for batches that cannot repeat one, such as grouped results.
    """
    if time_col not in keys:
        raise ValueError(f"{time_col} is not one of the keys")
    new = _write_load(incoming.select(*schemas.column_names(spec)), root, time_col)
    if not unique:
        keyed.assert_unique(read_days(spark, root, spec, new), keys)
    version, _ = layers.current_version(spark, f"{root}/record")
    held = current_loads(spark, root)
    both = held.keys() & new.keys()
    if both:
        target, batch = (read_days(spark, root, spec, {d: side[d] for d in both}) for side in (held, new))
        new |= _write_load(keyed.upsert(target, batch, keys, update_cols), root, time_col)
    record = spark.createDataFrame(sorted((held | new).items()), RECORD).coalesce(1)
    layers.write_next_version(record, f"{root}/record", version + 1)
    return read_days(spark, root, spec, held | new)
