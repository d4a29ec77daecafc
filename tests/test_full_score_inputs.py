"""The recommended score from raw event rows, and loads that are stopped midway."""

import datetime as dt

from pyspark.sql import functions as F

from vitalflow import presets, schemas
from vitalflow.plans import gold, layers, queries

START = dt.datetime(2180, 1, 1)
CONCEPTS = dict(presets.CONCEPT_COLUMNS)


# Every observation row built in this module is made up for the tests.
def hour(n):
    return START + dt.timedelta(hours=n)


def silver(spark, rows):
    """Silver rows from ``(hour, concept column, value)``."""
    full = [(1, 2, 3, hour(h), CONCEPTS[name], name, value, None, False, False, 0, "chartevents")
            for h, name, value in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def full_score(spark, rows, infusions=()):
    infusions = spark.createDataFrame(
        [(1, 2, 3, hour(a), hour(b), item, 1.0, "mg", rate, unit, weight, "FinishedRunning")
         for a, b, item, rate, unit, weight in infusions], schemas.INPUTEVENTS)
    out = gold.sofa_full_hourly(silver(spark, rows), spark.createDataFrame([], schemas.BRONZE), infusions)
    return {int((r.time_window - START).total_seconds() // 3600): r for r in out.collect()}


def test_hours_without_urine_row_have_the_last_day_of_urine(spark):
    rows = [(h, "heart_rate", 80.0) for h in range(0, 60)] + [(2, "urine", 100.0), (10, "urine", 50.0)]
    got = full_score(spark, rows)
    assert got[1].urine_24h is None
    assert (got[2].urine_24h, got[9].urine_24h, got[10].urine_24h, got[25].urine_24h) == (100, 100, 150, 150)
    assert (got[26].urine_24h, got[33].urine_24h, got[34].urine_24h) == (50, 50, None)
    assert (got[23].sofa_renal, got[24].sofa_renal, got[26].sofa_renal, got[34].sofa_renal) == (None, 4, 4, None)


def test_ventilation_holds_until_charted_off(spark):
    rows = [(h, "heart_rate", 80.0) for h in range(0, 60)]
    rows += [(0, "pao2", 60.0), (0, "fio2", 0.8), (1, "vent_status", 5.0), (5, "vent_status", 0.0),
             (8, "vent_status", 5.0)]
    got = full_score(spark, rows)
    assert [got[h].ventilation for h in (0, 1, 4, 5, 7, 8, 32, 33)] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert (got[0].sofa_respiratory, got[4].sofa_respiratory) == (2, 4)


def test_dose_rates_are_converted_by_unit_and_weight(spark):
    rows = [(h, "heart_rate", 80.0) for h in range(0, 8)]
    got = full_score(spark, rows, [(0, 1, 221906, 8.0, "mcg/min", 80.0), (1, 2, 221906, 0.3, "mg/hour", 50.0),
                                   (2, 3, 221906, 0.2, "mcg/kg/min", None), (3, 4, 221906, 8.0, "mcg/min", None),
                                   (4, 5, 221906, 8.0, None, 80.0)])
    rates = [got[h].norepinephrine_rate for h in range(5)]
    assert [r and round(r, 6) for r in rates] == [0.1, 0.1, 0.2, None, None]


def test_low_cuff_pressure_scores_before_the_default(spark):
    rows = [(2, "sbp", 70.0), (2, "dbp", 40.0)]
    limits = spark.createDataFrame([], schemas.PHYSIOLOGICAL_LIMITS)
    out = gold.concept_run(silver(spark, rows), spark.createDataFrame([], schemas.BRONZE), limits,
                           spark.createDataFrame([], schemas.INPUTEVENTS)).collect()
    assert [(r.map_measured, r.sofa_cardiovascular) for r in out] == [(50.0, 1)]


def test_stopped_load_is_invisible_and_its_restart_complete(spark, small, scratch):
    path = f"{scratch}/bronze"
    layers.refresh_bronze(spark, small, path, sources=("labevents",))
    part = layers.bronze_batch(spark, small, ("outputevents",)).limit(5)
    part = part.withColumn("chart_month", layers.chart_month(F.col("charttime")))
    part.write.partitionBy(*schemas.BRONZE_PARTITIONS).parquet(f"{path}/_pending/load=stopped")
    seen = layers.read_bronze(spark, path)
    assert seen.where("source_table = 'outputevents'").count() == 0
    stored = layers.refresh_bronze(spark, small, path)
    assert stored.exceptAll(layers.bronze_batch(spark, small)).count() == 0
    assert stored.count() == layers.bronze_batch(spark, small).count()


def test_scores_stored_again_add_no_keys(spark, small, scratch):
    first = queries.refresh_clinical_scores(spark, small, scratch).count()
    assert first > 0
    assert queries.refresh_clinical_scores(spark, small, scratch).count() == first


def test_urine_is_read_from_its_own_source(spark, small):
    rows = layers.concept_rows(spark, small, presets.URINE_CONCEPT_ID)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "outputevents.parquet" in plan and "chartevents.parquet" not in plan
    every = queries._silver(spark, small).where(F.col("concept_id") == presets.URINE_CONCEPT_ID)
    assert rows.exceptAll(every).count() == every.exceptAll(rows).count() == 0
