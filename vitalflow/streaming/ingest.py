"""Continuous bronze ingest of the four event sources.

Each source is a folder of Parquet files read as an append-only stream.  A
micro-batch is shaped exactly as a batch load and appended with the same
load guard, so a batch replayed after a restart finds its keys stored and
adds nothing; Spark's checkpoint keeps the source progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalflow import schemas
from vitalflow.operators import ingest
from vitalflow.plans import layers


def source_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Parquet files of source ``name`` in ``folder`` as an append-only stream."""
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_bronze_ingest(spark: SparkSession, streams: dict[str, DataFrame],
                        dictionaries: dict[str, DataFrame], table_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of ``streams`` (source name -> stream) into the bronze table."""
    shaped = []
    for name, stream in streams.items():
        spec, dict_name = layers.EXTRACTS[name]
        shaped.append(ingest.extract(stream, dictionaries[dict_name], spec))
    batch_stream = ingest.union_sources(shaped)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        layers.load_bronze(spark, batch, table_path)

    writer = batch_stream.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_bronze_ingest(spark: SparkSession, streams: dict[str, DataFrame],
                      dictionaries: dict[str, DataFrame], table_path: str, checkpoint: str) -> DataFrame:
    """Ingest everything available now, then return the bronze table, without rows if nothing has arrived yet."""
    layers.create_bronze(spark, table_path)
    start_bronze_ingest(spark, streams, dictionaries, table_path, checkpoint).awaitTermination()
    return layers.read_bronze(spark, table_path)
