"""Layer jobs: bronze incremental load, silver standardisation, seeded dimensions.

Every job reads whole tables and writes one table per layer.  Paths are
arguments; :mod:`vitalflow.plans.queries` picks them under the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.operators import ingest, keyed, standardize
from vitalflow.sources import sinks
from vitalflow.sources.tables import layer_exists, read_layer, read_source
from vitalflow.workspace import checkpointed

EXTRACTS = {
    "chartevents": (ingest.CHART, "d_items"),
    "labevents": (ingest.LAB, "d_labitems"),
    "inputevents": (ingest.INPUT, "d_items"),
    "outputevents": (ingest.OUTPUT, "d_items"),
}


def extract_source(spark: SparkSession, folder: str, source: str, events: DataFrame | None = None) -> DataFrame:
    """Bronze-shaped rows of one raw source table in ``folder``, or of its rows ``events`` if given."""
    spec, dictionary = EXTRACTS[source]
    events = read_source(spark, folder, source) if events is None else events
    return ingest.extract(events, read_source(spark, folder, dictionary), spec)


def bronze_batch(spark: SparkSession, folder: str, sources=tuple(EXTRACTS), given: dict[str, DataFrame] | None = None) -> DataFrame:
    """All listed sources stacked in bronze layout, repeated rows kept; ``given`` frames stand for their source."""
    return ingest.union_sources([extract_source(spark, folder, s, (given or {}).get(s)) for s in sources])


def concept_rows(spark: SparkSession, folder: str, *concept_ids: int) -> DataFrame:
    """Silver rows of the given concepts, read only from the sources that list their items.

    The items come from the small concept mapping, so the filter reaches the scans.
    """
    mapping = read_source(spark, folder, "parameter_mapping")
    items = [r.source_itemid for r in mapping.where(F.col("target_concept_id").isin(*concept_ids))
             .select("source_itemid").distinct().collect()]
    sources = [s for s, (spec, _) in EXTRACTS.items() if set(spec.items) & set(items)] or list(EXTRACTS)
    return silver_rows(bronze_batch(spark, folder, sources).where(F.col("itemid").isin(items)), spark, folder)


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """For every item of every source, how many rows reach silver clean and why the others do not."""
    mapping, limits = (read_source(spark, folder, t) for t in ("parameter_mapping", "physiological_limits"))
    parts = [standardize.row_fates(read_source(spark, folder, source), read_source(spark, folder, dictionary), spec.items,
                                   spec.valuenum_column, spec.unit_column, mapping, limits)
             .select(F.lit(source).alias("source_table"), "*") for source, (spec, dictionary) in EXTRACTS.items()]
    return ingest.union_sources(parts)


def chart_month(ts: Column) -> Column:
    """First day of the month of a timestamp, the bronze partition value."""
    return F.trunc(F.to_date(ts), "month")


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """All published loads of the stored bronze table, with its declared columns."""
    stored = spark.read.schema(schemas.BRONZE_STORED).parquet(table_path)
    return stored.select(*ingest.BRONZE_COLUMNS)


def create_bronze(spark: SparkSession, table_path: str) -> None:
    """Create the bronze table without rows, if it is absent."""
    if not layer_exists(spark, table_path):
        spark.createDataFrame([], schemas.BRONZE_STORED).write.mode("ignore") \
            .partitionBy(*schemas.BRONZE_PARTITIONS).parquet(table_path)


def load_bronze(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Append to the bronze table the rows of ``batch`` whose load key is new.

    Creates the table if absent.  The table is partitioned by source and
    month, and the guard reads only the key columns of the partitions the
    batch touches (the batch's months form a small set, bounded by the time
    span), so an incremental load does not shuffle the whole history.  Rows are
    gathered by source and month before the write, so the number of files
    follows the size of the data.

    A load becomes visible as a whole (:func:`vitalflow.sources.sinks.publish`):
    one that was stopped midway leaves nothing that readers or the guard see,
    and its restart loads every row.
    """
    batch = batch.select(*ingest.BRONZE_COLUMNS).withColumn("chart_month", chart_month(F.col("charttime")))
    create_bronze(spark, table_path)
    touched = batch.select(*schemas.BRONZE_PARTITIONS).distinct().collect()
    stored = spark.read.schema(schemas.BRONZE_STORED).parquet(table_path).where(
        F.col("source_table").isin(sorted({r.source_table for r in touched}))
        & F.col("chart_month").isin(sorted({r.chart_month for r in touched})))
    keys = [*schemas.BRONZE_LOAD_KEY, "chart_month"]
    fresh = batch.join(stored.select(*keys), keys, "left_anti")
    fresh = fresh.select(*ingest.BRONZE_COLUMNS, "chart_month").hint("rebalance", *schemas.BRONZE_PARTITIONS)
    sinks.publish(fresh, table_path, schemas.BRONZE_PARTITIONS)


def refresh_bronze(spark: SparkSession, folder: str, table_path: str,
                   sources=tuple(EXTRACTS)) -> DataFrame:
    """Load the listed raw sources of ``folder`` into bronze in one unit of work."""
    load_bronze(spark, bronze_batch(spark, folder, sources), table_path)
    return read_bronze(spark, table_path)


def silver_rows(bronze: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows of ``bronze`` with the mapping and limits stored in ``folder``."""
    return standardize.standardize(bronze, read_source(spark, folder, "parameter_mapping"),
                                   read_source(spark, folder, "physiological_limits"))


def refresh_silver(spark: SparkSession, bronze_path: str, folder: str, silver_path: str) -> DataFrame:
    """Rebuild the silver table from the stored bronze table; a re-run replaces it."""
    bronze = read_bronze(spark, bronze_path)
    sinks.write_table(silver_rows(bronze, spark, folder), silver_path, "replace")
    return read_layer(spark, silver_path, schemas.SILVER)


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version stored under ``root`` (0 and None when none).

    Versions live in ``version=<n>/attempt=<id>`` folders.  Spark marks a write
    as complete by a ``_SUCCESS`` file after all data files are in place, so a
    version that was stopped while being published does not count.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [f.getPath().getParent() for f in found]
    versions = [(int(f.getParent().getName().removeprefix("version=")), f.toString()) for f in folders]
    return max(versions, default=(0, None))


def read_current(spark: SparkSession, root: str, spec: str) -> DataFrame:
    """The newest version of a versioned table (no rows when none exists)."""
    _, folder = current_version(spark, root)
    return read_layer(spark, folder, spec) if folder else spark.createDataFrame([], spec)


def write_next_version(df: DataFrame, root: str, version: int) -> None:
    """Store ``df`` as version ``version`` in a fresh attempt folder."""
    sinks.write_table(df, f"{root}/version={version}/attempt={uuid.uuid4().hex}", "fail")


def upsert_version(spark: SparkSession, root: str, incoming: DataFrame, spec: str, keys,
                   update_cols) -> DataFrame:
    """Apply ``incoming`` to the newest version and store the result as the next one.

    A batch with a repeated key fails before anything is written.  The batch
    is checkpointed first, so the key check and the merge read it once.
    """
    incoming = checkpointed(incoming)
    keyed.assert_unique(incoming, keys)
    n, _ = current_version(spark, root)
    columns = schemas.column_names(spec)
    if n == 0:
        merged = incoming.select(*columns)
    else:
        current = read_current(spark, root, spec)
        merged = keyed.upsert(current, incoming.select(*columns), keys, update_cols)
    write_next_version(merged, root, n + 1)
    return read_current(spark, root, spec)


def seed_dimensions(spark: SparkSession, mapping: DataFrame, limits: DataFrame, store: str) -> DataFrame:
    """Upsert the concept mapping and the limits into the stored silver dimensions.

    Mapping rows are keyed by ``source_itemid``, limits by ``concept_id``; all
    other columns of an existing key are replaced and stored keys missing
    from the seed stay.  Repeated seed keys fail the job before any write.
    """
    keyed.assert_unique(mapping, ["source_itemid"])
    keyed.assert_unique(limits, ["concept_id"])
    m_cols = [c for c in schemas.column_names(schemas.PARAMETER_MAPPING) if c != "source_itemid"]
    l_cols = [c for c in schemas.column_names(schemas.PHYSIOLOGICAL_LIMITS) if c != "concept_id"]
    out = upsert_version(spark, f"{store}/parameter_mapping", mapping, schemas.PARAMETER_MAPPING,
                         ["source_itemid"], m_cols)
    upsert_version(spark, f"{store}/physiological_limits", limits, schemas.PHYSIOLOGICAL_LIMITS,
                   ["concept_id"], l_cols)
    return out
