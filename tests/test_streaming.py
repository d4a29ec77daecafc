"""Streams in several batches with a restart end where one batch load ends."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.plans import layers, queries
from vitalflow.sources.tables import read_source
from vitalflow.streaming import alerts
from vitalflow.streaming import ingest as stream_ingest
from vitalflow.streaming import silver as stream_silver

START = dt.datetime(2180, 1, 1)
SOURCES = ("chartevents", "labevents", "inputevents", "outputevents")


def split_sources(spark, small, root, part):
    for s in SOURCES:
        df = read_source(spark, small, s).withColumn("_h", F.abs(F.hash(*read_source(spark, small, s).columns)) % 2)
        df.where(F.col("_h") == part).drop("_h").write.mode("append").parquet(f"{root}/{s}")


def run(spark, small, root):
    streams = {s: stream_ingest.source_stream(spark, f"{root}/{s}", s) for s in SOURCES}
    dictionaries = {d: read_source(spark, small, d) for d in ("d_items", "d_labitems")}
    return stream_ingest.run_bronze_ingest(spark, streams, dictionaries, f"{root}/bronze", f"{root}/progress")


def test_stream_bronze_with_restart(spark, small, scratch):
    split_sources(spark, small, scratch, 0)
    run(spark, small, scratch)
    split_sources(spark, small, scratch, 1)
    out = run(spark, small, scratch)
    expected = layers.bronze_batch(spark, small)
    keys = list(schemas.BRONZE_LOAD_KEY)
    assert out.select(*keys).distinct().count() == expected.select(*keys).distinct().count()
    assert out.exceptAll(expected).count() == 0
    unique = expected.groupBy(*keys).count().where("count = 1").drop("count")
    assert out.join(unique, keys, "left_semi").count() == unique.count()
    again = run(spark, small, scratch)
    assert again.count() == out.count()


def test_stream_bronze_reads_folders_of_files(spark, scratch):
    # Made-up heart rates, in two files of one source; the other sources have no rows.
    charted = [(1, 10, 100, START + dt.timedelta(hours=h), None, 220045, "80", 80.0, "bpm") for h in range(4)]
    rows = {"chartevents": charted, "d_items": [(220045, "Heart Rate", "chartevents", "bpm")]}
    for s in (*SOURCES, "d_items", "d_labitems"):
        spark.createDataFrame(rows.get(s, []), schemas.SOURCE_SCHEMAS[s]).repartition(2).write.parquet(f"{scratch}/{s}.parquet")
    out = queries.stream_bronze_ingest(spark, scratch)
    assert sorted(r.charttime for r in out.collect()) == [row[3] for row in charted]


def test_stream_bronze_before_any_file(spark, scratch):
    streams = {s: stream_ingest.source_stream(spark, tempfile.mkdtemp(dir=scratch), s) for s in SOURCES}
    dictionaries = {d: spark.createDataFrame([], schemas.SOURCE_SCHEMAS[d]) for d in ("d_items", "d_labitems")}
    assert stream_ingest.run_bronze_ingest(spark, streams, dictionaries, f"{scratch}/bronze", f"{scratch}/progress").count() == 0


def test_stream_silver_once_per_row(spark, small, scratch):
    bronze_path = f"{scratch}/bronze"
    layers.refresh_bronze(spark, small, bronze_path, sources=("chartevents",))
    mapping = read_source(spark, small, "parameter_mapping")
    limits = read_source(spark, small, "physiological_limits")
    stream_silver.run_silver(spark, bronze_path, mapping, limits, f"{scratch}/silver", f"{scratch}/p")
    layers.refresh_bronze(spark, small, bronze_path)
    out = stream_silver.run_silver(spark, bronze_path, mapping, limits, f"{scratch}/silver", f"{scratch}/p")
    expected = layers.silver_rows(layers.bronze_batch(spark, small), spark, small)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_stream_hourly_late_rows_update(spark, small, scratch):
    silver = layers.silver_rows(layers.bronze_batch(spark, small), spark, small)
    late = silver.where(F.col("charttime") < F.lit("2181-01-01").cast("timestamp_ntz"))
    early = silver.where(F.col("charttime") >= F.lit("2181-01-01").cast("timestamp_ntz"))
    early.write.mode("append").parquet(f"{scratch}/silver")
    stream_silver.run_hourly_means(spark, f"{scratch}/silver", f"{scratch}/hours", f"{scratch}/p")
    late.write.mode("append").parquet(f"{scratch}/silver")
    out = stream_silver.run_hourly_means(spark, f"{scratch}/silver", f"{scratch}/hours", f"{scratch}/p")
    expected = silver.groupBy("subject_id", "concept_id", F.window("charttime", "1 hour").start.alias("time_window")) \
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean_value"))
    got = {(r.subject_id, r.concept_id, r.time_window): (r.n_rows, round(r.mean_value, 6)) for r in out.collect()}
    want = {(r.subject_id, r.concept_id, r.time_window): (r.n_rows, round(r.mean_value, 6)) for r in expected.collect()}
    assert got == want
    assert schemas.column_names(stream_silver.HOURLY)[:4] == ["subject_id", "concept_id", "time_window", "n_rows"]


def test_late_rows_correct_alerts(spark, scratch):
    # Made-up readings: four high ones an hour apart, of which the third arrives late, then a low one between two of them.
    def append(rows):
        full = [(1, None, None, START + dt.timedelta(hours=h), c, "x", v, None, False, False, 1, "chartevents")
                for h, rate in rows for c, v in ((3027598, rate), (3004249, 100.0))]
        spark.createDataFrame(full, schemas.SILVER).coalesce(1).write.mode("append").parquet(f"{scratch}/silver")
        found = alerts.run_shock_alerts(spark, f"{scratch}/silver", f"{scratch}/gold", f"{scratch}/p").collect()
        return [((r.alert_start - START).total_seconds() / 3600, (r.alert_end - START).total_seconds() / 3600, r.n_readings, r.median_index)
                for r in sorted(found, key=lambda r: r.alert_start)]

    assert append([(0, 110.0), (1, 120.0), (4, 130.0)]) == []
    assert append([(2.5, 150.0)]) == [(0, 4, 4, 1.25)]
    assert append([(5, 140.0), (6, 140.0), (7, 140.0)]) == [(0, 7, 7, 1.4)]
    assert append([(3, 90.0)]) == [(0, 2.5, 3, 1.2), (4, 7, 4, 1.4)]
    assert append([(1, 60.0)]) == [(4, 7, 4, 1.4)]
