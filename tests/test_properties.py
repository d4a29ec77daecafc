"""Laws: loads are idempotent, fills keep observations, ids are stable and unique."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.operators import impute, keyed
from vitalflow.plans import gold, layers, queries
from vitalflow.sources.tables import read_source


# Every observation row built in this module is made up for the tests.
def test_bronze_reload_adds_nothing(spark, small, scratch):
    path = f"{scratch}/bronze"
    first = layers.refresh_bronze(spark, small, path).count()
    assert first == layers.bronze_batch(spark, small).count()
    assert layers.refresh_bronze(spark, small, path).count() == first


def test_bronze_late_rows_only_new_keys(spark, small, scratch):
    path = f"{scratch}/bronze"
    layers.refresh_bronze(spark, small, path)
    before = layers.read_bronze(spark, path).count()
    chart = read_source(spark, small, "chartevents")
    late = chart.limit(3).withColumn("charttime", F.col("charttime") - F.expr("INTERVAL 400 DAYS"))
    corrected = chart.where(F.col("itemid") == 220045).limit(2).withColumn("valuenum", F.lit(1.0))
    dictionary = read_source(spark, small, "d_items")
    from vitalflow.operators import ingest
    batch = ingest.extract(late.unionByName(corrected), dictionary, ingest.CHART)
    new_keys = batch.join(layers.read_bronze(spark, path), list(schemas.BRONZE_LOAD_KEY), "left_anti").count()
    layers.load_bronze(spark, batch, path)
    assert layers.read_bronze(spark, path).count() == before + new_keys
    assert new_keys == batch.where(F.col("itemid") != 220045).count() or new_keys <= 3


def test_repeated_rows_in_one_batch_all_survive(spark, scratch):
    row = (1, 2, 3, dt.datetime(2180, 1, 1), None, 220045, "Pulse rate", "80", 80.0, "bpm", False, False,
           "chartevents")
    batch = spark.createDataFrame([row, row], schemas.BRONZE)
    path = f"{scratch}/bronze"
    layers.load_bronze(spark, batch, path)
    layers.load_bronze(spark, batch, path)
    assert layers.read_bronze(spark, path).count() == 2


def test_fills_keep_observed_values_and_rows(spark, small):
    hourly = gold.hourly_frame(layers.silver_rows(layers.bronze_batch(spark, small), spark, small)).cache()
    cols = [c for c in hourly.columns if c not in ("subject_id", "time_window")]
    for method in ("locf", "nocb", "last", "mean", "median"):
        filled = impute.impute(hourly, method)
        assert filled.count() == hourly.count()
        joined = hourly.alias("a").join(filled.alias("b"), ["subject_id", "time_window"])
        changed = joined.where(" OR ".join(f"(a.{c} IS NOT NULL AND a.{c} <> b.{c})" for c in cols)).count()
        assert changed == 0, method


def test_locf_equals_asof_on_unique_times(spark, small):
    hourly = queries._hourly(spark, small)
    a = impute.impute_locf(hourly).exceptAll(impute.impute_asof(hourly)).count()
    assert a == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = queries.impute_locf(spark, small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = queries.impute_locf(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many) and set(one) == set(many)


def test_row_ids_unique_and_stable(spark, small):
    bronze = layers.bronze_batch(spark, small)
    extra = bronze.where("source_table = 'inputevents'")
    doubled = bronze.unionByName(extra).unionByName(extra)
    a = keyed.assign_row_ids(doubled.repartition(3)).cache()
    b = keyed.assign_row_ids(doubled.repartition(7, "itemid")).cache()
    assert a.select("id").distinct().count() == a.count() == doubled.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_row_ids_of_a_hot_group_of_copies(spark):
    row = (1, None, None, dt.datetime(2180, 1, 1), None, 220045, "Pulse rate", "80", 80.0, "bpm", False,
           False, "chartevents")
    copies = spark.createDataFrame([row] * 300, schemas.BRONZE).repartition(6)
    ids = keyed.assign_row_ids(copies)
    assert ids.select("id").distinct().count() == 300


def test_row_ids_that_collide_are_resolved(spark, monkeypatch):
    # made up for the test: 700 rows with 900 copies of some, in no more than 4,096 ids
    monkeypatch.setattr(keyed, "COPIES", 100)
    rows = spark.range(700).selectExpr("id as a", "if(id % 3 = 0, null, concat('t', id)) as b")
    df = rows.unionByName(rows.where("a = 5").crossJoin(spark.range(900)).select("a", "b"))
    one, two = (keyed.assign_row_ids(df.repartition(n), bits=12).collect() for n in (2, 5))
    assert len({r.id for r in one}) == len(one) == 1600 and all(-2048 <= r.id < 2048 for r in one)
    assert sorted(one, key=str) == sorted(two, key=str)
    assert Counter((r.a, r.b) for r in one) == Counter((r.a, r.b) for r in df.collect())


@pytest.mark.parametrize("fill", [impute.impute_locf, impute.impute_nocb])
def test_ungrouped_carrying_over_far_apart_times(spark, fill):
    rnd = random.Random(5)
    # made up for the test: few values, spread over minutes, days, years and centuries
    spans = [rnd.uniform(0, 3600 * 24 * 10**k) for k in range(6) for _ in range(40)]
    times = sorted(dt.datetime(1900, 1, 1) + dt.timedelta(seconds=int(s)) for s in spans)
    rows = [(k, t, float(k) if rnd.random() < 0.05 else None) for k, t in enumerate(times)]
    df = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, x double")
    got = [r.x for r in fill(df, cols=["x"], keys=(), tiebreak=("subject_id",)).orderBy("subject_id").collect()]
    expected, last = [], None
    for _, _, x in rows if fill is impute.impute_locf else reversed(rows):
        last = x if x is not None else last
        expected.append(last)
    assert got == (expected if fill is impute.impute_locf else expected[::-1])


def test_seeding_twice_equals_seed(spark, small, scratch):
    mapping = read_source(spark, small, "parameter_mapping")
    limits = read_source(spark, small, "physiological_limits")
    layers.seed_dimensions(spark, mapping, limits, scratch)
    out = layers.seed_dimensions(spark, mapping, limits, scratch)
    assert out.exceptAll(mapping).count() == 0 and mapping.exceptAll(out).count() == 0
    try:
        layers.seed_dimensions(spark, mapping.unionByName(mapping.limit(1)), limits, scratch)
        raised = False
    except keyed.DuplicateKeyError:
        raised = True
    assert raised
    stored = layers.read_current(spark, f"{scratch}/parameter_mapping", schemas.PARAMETER_MAPPING)
    assert stored.exceptAll(mapping).count() == 0 and stored.count() == mapping.count()


def test_layered_refresh_is_repeatable(spark, small, scratch):
    first = set(queries.refresh_layers(spark, small, scratch).collect())
    second = queries.refresh_layers(spark, small, scratch).collect()
    assert first == set(second) and len(first) == len(second)
    assert layers.read_bronze(spark, f"{scratch}/bronze/clinical_parameters").count() == \
        layers.bronze_batch(spark, small).count()


def test_results_do_not_depend_on_session_time_zone(spark, small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        east = queries.gold_daily_stats(spark, small).collect()
        ids_east = keyed.assign_row_ids(layers.bronze_batch(spark, small)).select("id").collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        west = queries.gold_daily_stats(spark, small).collect()
        ids_west = keyed.assign_row_ids(layers.bronze_batch(spark, small)).select("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(east) == len(west) and set(east) == set(west)
    assert sorted(r.id for r in ids_east) == sorted(r.id for r in ids_west)
