"""Plan checks: no Python UDFs, broadcast dimensions, pruned and pushed-down scans."""

import re

import pytest

from vitalflow import workspace
from vitalflow.operators import keyed
from vitalflow.plans import gold, layers, queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    return text.split("== Initial Plan ==")[0]


def shuffles(text):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", text))


def test_silver_plan_broadcasts_dimensions_and_uses_no_python(spark, small):
    text = plan_text(queries._silver(spark, small))
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_are_pruned_and_filters_pushed(spark, small):
    text = plan_text(layers.extract_source(spark, small, "chartevents"))
    assert "In(itemid" in text
    hourly = plan_text(gold.hourly_frame(queries._silver(spark, small)))
    chart_scan = [line for line in hourly.split("\n") if "chartevents.parquet" in line][0]
    read_schema = chart_scan.split("ReadSchema: ")[1]
    assert "storetime" not in read_schema and "value:" not in read_schema


def test_forward_fill_plan_has_no_python_and_few_shuffles(spark, small):
    frame = gold.forward_fill_frame(queries._silver(spark, small))
    text = final_plan(frame)
    assert "Python" not in text
    assert shuffles(text) <= 5
    assert "ReusedExchange" in text


def test_pivot_and_window_aggregate_before_shuffling(spark, small):
    text = final_plan(gold.hourly_frame(queries._silver(spark, small)))
    assert "partial_avg" in text
    assert shuffles(text) <= 2


def test_hot_subject_is_spread_over_days(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from vitalflow.operators import impute
    # Made-up hourly frame: one subject holds most rows, over many days.
    t0 = dt.datetime(2180, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=h), float(h) if h % 7 == 0 else None) for h in range(24 * 60)]
    rows += [(s, t0 + dt.timedelta(hours=s), 1.0) for s in range(2, 40)]
    hourly = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, x double")
    hourly = hourly.withColumn(impute.SEGMENT, F.window("time_window", "1 day").start) \
        .repartition("subject_id", impute.SEGMENT)
    filled = impute.impute_locf(hourly, cols=["x"])
    text = final_plan(filled)
    assert shuffles(text.split("BroadcastExchange")[0]) <= 1
    assert re.search(r"windowspecdefinition\(subject_id#\d+L, _segment#\d+", text)
    assert re.search(r"hashpartitioning\(subject_id#\d+L, _segment#\d+", text)
    got = {r.time_window: r.x for r in filled.where("subject_id = 1").collect()}
    assert got[t0 + dt.timedelta(hours=13)] == 7.0 and got[t0 + dt.timedelta(hours=24 * 59 + 1)] is not None


def scans(text, table):
    return len(re.findall(rf"Scan parquet[^\n]*/{table}\.parquet", text))


@pytest.mark.parametrize("job", [queries.sofa_full, queries.gold_concept_run])
def test_the_full_score_scans_each_source_once(spark, small, job, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(plan_text(df))
        return workspace.stored(df, name)

    monkeypatch.setattr(queries, "stored", stored)
    plans.append(plan_text(job(spark, small)))
    for source in queries.SOURCES:
        assert sum(scans(text, source) for text in plans) == 1, source


def test_row_ids_scan_each_source_once(spark, small, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(plan_text(df))
        return workspace.stored(df, name)

    monkeypatch.setattr(keyed, "stored", stored)
    plans.append(plan_text(queries.assign_row_ids(spark, small)))
    for source in queries.SOURCES:
        assert sum(scans(text, source) for text in plans) == 1, source


def test_ungrouped_carrying_has_no_window_over_all_rows(spark, small):
    text = final_plan(queries.impute_locf_ungrouped(spark, small))
    assert "Window" in text and "SinglePartition" not in text
    assert not re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC)", text)
