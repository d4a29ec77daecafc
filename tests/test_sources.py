"""Scans, caller SQL and sinks: declared schemas, write modes, CSV round trips."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from vitalflow import schemas
from vitalflow.sources import sinks
from vitalflow.sources.tables import read_source, scan_sql


def test_read_source_uses_declared_types(spark, small):
    df = read_source(spark, small, "chartevents")
    assert [f.name for f in df.schema.fields] == schemas.column_names(schemas.CHARTEVENTS)
    assert dict(df.dtypes)["charttime"] == "timestamp_ntz"


def test_scan_sql_over_named_tables(spark, small):
    out = scan_sql(spark, "SELECT itemid, count(*) AS n FROM ce WHERE itemid = :item GROUP BY itemid",
                   {"ce": read_source(spark, small, "chartevents")}, args={"item": 220045}).collect()
    assert len(out) == 1 and out[0].itemid == 220045 and out[0].n > 0


def test_write_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    path = f"{scratch}/t"
    sinks.write_table(df, path, "replace")
    sinks.write_table(df, path, "append")
    assert spark.read.parquet(path).count() == 2
    sinks.write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(AnalysisException):
        sinks.write_table(df, path, "fail")
    with pytest.raises(ValueError):
        sinks.write_table(df, path, "upsert")


def test_csv_export_round_trip(spark, scratch):
    # Made-up score rows, including NULLs, for the export check.
    rows = [("a", 1, dt.datetime(2180, 1, 1, 8), 3, None, 1, 0, 0, None, 2),
            ("a", 2, dt.datetime(2180, 1, 1, 9, 30, 0, 123456), None, 1, 1, 0, 0, None, 2),
            ("b", 1, dt.datetime(2180, 1, 2), 0, 0, 0, 0, 0, 0, 0)]
    cols = ("method string, subject_id bigint, time_window timestamp_ntz, sofa_score int, "
            "sofa_respiratory int, sofa_coagulation int, sofa_liver int, sofa_cardiovascular int, "
            "sofa_cns int, sofa_renal int")
    df = spark.createDataFrame(rows, cols)
    path = f"{scratch}/csv"
    sinks.export_csv(df, path, partition_by=("method",))
    back = sinks.read_csv_export(spark, path, "subject_id bigint, time_window timestamp_ntz, sofa_score int, "
                                 "sofa_respiratory int, sofa_coagulation int, sofa_liver int, "
                                 "sofa_cardiovascular int, sofa_cns int, sofa_renal int, method string")
    assert back.select(*df.columns).exceptAll(df).count() == 0 and back.count() == 3
    text = spark.read.text(f"{path}/method=a").collect()
    assert text[0].value.startswith("subject_id,time_window,sofa_score")
    assert sum(1 for r in text if r.value.startswith("subject_id")) == len(
        [f for f in spark.read.text(f"{path}/method=a").inputFiles()])
