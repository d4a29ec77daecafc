"""Hand-derived examples for band edges, NULLs, ties and the preset quirks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalflow import presets, schemas
from vitalflow.functions.columns import pao2_from_spo2, parse_number
from vitalflow.operators import derive, impute, keyed, reshape, score, standardize
from vitalflow.plans import gold

# Every observation row built in this module is made up for the tests.
T0 = dt.datetime(2180, 1, 1, 8, 0)


def ts(hours=0.0, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


MAPPING = [
    (223762, "Temperature F", 45771331, "Temperature", "Measurement", "SNOMED"),
    (220179, "Cuff systolic", 3004249, "Systolic blood pressure", "Measurement", "LOINC"),
    (221906, "Noradrenaline", 1321341, "Norepinephrine", "Drug", "RxNorm"),
    (223835, "Inspired oxygen", 42869590, "Oxygen/Gas total [Pure volume fraction] Inhaled gas",
     "Measurement", "LOINC"),
    (50912, "Creatinine", 3016723, "Creatinine", "Measurement", "LOINC"),
]
LIMITS = [
    (45771331, "Temperature", 30.0, 45.0),
    (3004249, "Systolic blood pressure", 50.0, 250.0),
    (42869590, "Oxygen/Gas total [Pure volume fraction] Inhaled gas", 0.21, 1.0),
    (3016723, "Creatinine", 0.2, 15.0),
]


def bronze_row(itemid, valuenum, unit, source="chartevents", subject=1, t=None):
    return (subject, 10, 100, t or T0, None, itemid, "p", None if valuenum is None else str(valuenum),
            valuenum, unit, False, False, source)


def test_standardisation_examples(spark):
    rows = [bronze_row(223762, 212.0, "°F", t=ts(0)), bronze_row(223762, 86.0, "°F", t=ts(1)),
            bronze_row(223762, 98.6, "°C", t=ts(2)), bronze_row(220179, 250.0, "mmHg", t=ts(3)),
            bronze_row(220179, 251.0, "mmHg", t=ts(4)), bronze_row(221906, 999.0, "mg", t=ts(5)),
            bronze_row(223835, 40.0, None, t=ts(6)), bronze_row(220045, 80.0, "bpm", t=ts(7)),
            bronze_row(50912, None, "mg/dL", "labevents", t=ts(8))]
    bronze = spark.createDataFrame(rows, schemas.BRONZE)
    silver = standardize.standardize(bronze, spark.createDataFrame(MAPPING, schemas.PARAMETER_MAPPING),
                                     spark.createDataFrame(LIMITS, schemas.PHYSIOLOGICAL_LIMITS))
    got = {(r.charttime, r.source_itemid): (r.value, r.unit, r.is_outlier) for r in silver.collect()}
    assert got == {
        (ts(0), 223762): (100.0, "°C", True),
        (ts(1), 223762): (30.0, "°C", False),
        (ts(2), 223762): (98.6, "°C", True),
        (ts(3), 220179): (250.0, "mmHg", False),
        (ts(4), 220179): (251.0, "mmHg", True),
        (ts(5), 221906): (999.0, "mg", False),
        (ts(6), 223835): (40.0, None, True),
    }


def long_rows(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, charttime timestamp_ntz, concept_id bigint, value double")


@pytest.mark.parametrize("fn,expected", [("mean", 125.0), ("median", 125.0), ("min", 110.0), ("max", 140.0)])
def test_pivot_then_window(spark, fn, expected):
    long = long_rows(spark, [(1, ts(0), 3004249, 100.0), (1, ts(0), 3004249, 120.0),
                             (1, ts(0, 30), 3004249, 140.0)])
    wide = reshape.pivot_wide(long)
    assert sorted(r.sbp for r in wide.collect()) == [110.0, 140.0]
    out = reshape.window_aggregate(wide, functions=fn).collect()
    assert len(out) == 1
    assert out[0].time_window == ts(0) and out[0].sbp == expected
    assert out[0].dbp is None


def test_shifted_windows_cross_midnight(spark):
    long = long_rows(spark, [(1, ts(15), 3004249, 100.0), (1, ts(15), 3004249, 120.0), (1, ts(16, 30), 3004249, 140.0),
                             (1, ts(17), 3004249, 90.0), (1, ts(17), 3012888, 60.0), (2, ts(1), 999, 1.0), (None, ts(1), 3004249, 1.0)])
    options = {"size": "4 hours", "offset": "1 hour", "functions": {"sbp": "sum", "dbp": "max"}}
    out = gold.hourly_frame(long, **options).drop(gold.SEGMENT)
    got = {(r.subject_id, r.time_window): (r.sbp, r.dbp) for r in out.collect()}
    assert got == {(1, ts(13)): (250.0, None), (1, ts(17)): (90.0, 60.0), (2, ts(1)): (None, None)}
    plain = reshape.window_aggregate(reshape.pivot_wide(long), **options)
    assert sorted(map(str, out.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_partitions_that_grow_wide_are_not_merged(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    long = long_rows(spark, [(s, ts(h), 3004249, 100.0) for s in range(20) for h in range(20)])
    assert parts > 1 and gold.hourly_frame(long).rdd.getNumPartitions() == parts


def frame(spark, values, subject=1):
    rows = [(subject, ts(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, x double")


SERIES = [None, 2.0, None, 10.0, 3.0, None]


@pytest.mark.parametrize("method,expected", [
    ("locf", [None, 2, 2, 10, 3, 3]),
    ("last", [None, 2, 2, 10, 3, 3]),
    ("nocb", [2, 2, 10, 10, 3, None]),
    ("mean", [5, 2, 5, 10, 3, 5]),
    ("median", [3, 2, 3, 10, 3, 3]),
    ("zero", [0, 2, 0, 10, 3, 0]),
    ("constant", [-1, 2, -1, 10, 3, -1]),
])
def test_imputation_table(spark, method, expected):
    df = frame(spark, SERIES).unionByName(frame(spark, [7.0, None], subject=2))
    out = impute.impute(df, method, cols=["x"], constant=-1.0)
    got = [r.x for r in out.where("subject_id = 1").orderBy("time_window").collect()]
    assert got == [None if e is None else float(e) for e in expected]


def test_fills_cross_segments_and_never_subjects(spark):
    rows = [(1, ts(0), 1.0), (1, ts(30), None), (1, ts(100), None), (2, ts(1), None), (2, ts(50), 4.0)]
    df = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, x double")
    fwd = {(r.subject_id, r.time_window): r.x for r in impute.impute_locf(df, cols=["x"]).collect()}
    assert fwd[(1, ts(30))] == 1.0 and fwd[(1, ts(100))] == 1.0 and fwd[(2, ts(1))] is None
    back = {(r.subject_id, r.time_window): r.x for r in impute.impute_nocb(df, cols=["x"]).collect()}
    assert back[(2, ts(1))] == 4.0 and back[(1, ts(30))] is None


def test_asof_takes_same_time_rows_and_locf_does_not(spark):
    rows = [(1, ts(0), 0, 1.0), (1, ts(1), 1, None), (1, ts(1), 2, 7.0)]
    df = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, seq int, x double")
    asof = impute.impute_asof(df, cols=["x"], tiebreak=("seq",))
    assert [r.x for r in asof.orderBy("seq").collect()] == [1.0, 7.0, 7.0]
    locf = impute.impute_locf(df, cols=["x"], tiebreak=("seq",))
    assert [r.x for r in locf.orderBy("seq").collect()] == [1.0, 1.0, 7.0]


def test_ungrouped_fill_crosses_subjects(spark):
    rows = [(2, ts(0), 5.0), (1, ts(1), None), (3, ts(0), None)]
    df = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, x double")
    out = {r.subject_id: r.x for r in impute.impute_locf(df, cols=["x"], keys=(), tiebreak=("subject_id",)).collect()}
    assert out == {2: 5.0, 1: 5.0, 3: 5.0}


def test_remaining_uses_table_median(spark):
    df = frame(spark, [1.0, 3.0]).unionByName(frame(spark, [None, None], subject=2)) \
        .unionByName(frame(spark, [10.0], subject=3))
    out = {(r.subject_id, r.time_window): r.x for r in impute.impute_remaining(df, cols=["x"]).collect()}
    assert out[(2, ts(0))] == 3.0 and out[(1, ts(0))] == 1.0


CASES = {
    "healthy": dict(pao2=95.0, platelets=250.0, bilirubin=0.8, map_measured=85.0, gcs_total=15.0, creatinine=0.9),
    "edges": dict(pao2=70.0, platelets=150.0, bilirubin=1.2, map_measured=70.0, gcs_total=14.0, creatinine=2.0),
    "critical": dict(pao2=20.0, platelets=10.0, bilirubin=15.0, map_measured=50.0, gcs_total=3.0, creatinine=6.0),
    "null": dict(pao2=None, platelets=None, bilirubin=None, map_measured=None, gcs_total=None, creatinine=None),
    "bad_gcs": dict(pao2=95.0, platelets=250.0, bilirubin=0.8, map_measured=85.0, gcs_total=16.0, creatinine=0.9),
}


def case_frame(spark):
    cols = ["pao2", "platelets", "bilirubin", "map_measured", "gcs_total", "creatinine"]
    rows = [(i, ts(0), *[CASES[c][k] for k in cols]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "subject_id bigint, time_window timestamp_ntz, "
                               + ", ".join(f"{c} double" for c in cols))
    return df.withColumn("map_derived", F.col("map_measured")) \
        .withColumn("pf_room_air", F.col("pao2") / F.lit(0.21))


@pytest.mark.parametrize("spec,expected", [
    (presets.SOFA_DEFAULT, [0, 2, 18, 0, 0]),
    (presets.SOFA_FORWARD_FILL, [0, 2, 20, 0, None]),
    (presets.SOFA_LAST_VALUE, [21, 13, 0, 21, None]),
])
def test_score_totals(spark, spec, expected):
    out = score.score_frame(case_frame(spark), spec).orderBy("subject_id").collect()
    assert [r.sofa_score for r in out] == expected


def test_malformed_and_missing_components_are_null(spark):
    out = score.score_frame(case_frame(spark), presets.SOFA_FORWARD_FILL).collect()
    assert all(r.sofa_cardiovascular is None for r in out)
    out = score.score_frame(case_frame(spark), presets.SOFA_DEFAULT).collect()
    assert all(r.sofa_respiratory is None for r in out)


def test_component_invalid_everywhere_leaves_the_total(spark):
    df = case_frame(spark).where("subject_id = 4")
    out = score.score_frame(df, presets.SOFA_FORWARD_FILL).collect()[0]
    assert out.sofa_cns is None and out.sofa_score == 0


def test_sofa_long_inclusive_bands(spark):
    keys = (1, ts(0))
    imputed = spark.createDataFrame([
        (*keys, presets.PF_RATIO_CONCEPT_ID, "pf", 70 / 0.21), (*keys, 3024128, "b", 1.2),
        (*keys, 3007461, "p", 150.0), (*keys, 3016723, "c", 2.0), (*keys, 3007194, "g", 14.0)],
        "subject_id bigint, window_start timestamp_ntz, concept_id bigint, concept_name string, value double")
    derived = spark.createDataFrame([(*keys, 37168599, "Mean arterial pressure", 70.0, "mmHg", True, "m")],
                                    schemas.DERIVED_PARAMETERS)
    row = score.sofa_long(imputed, derived).collect()[0]
    assert row.score_value == 5 and row.score_category == "Low risk"
    assert row.score_components.liver.score == 1 and row.score_components.renal.score == 2
    assert score.sofa_long(imputed.where("concept_id <> 3007194"), derived).count() == 0


def test_daily_stats_example(spark):
    rows = [(1, ts(i), 3004249, "Systolic blood pressure", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])]
    df = spark.createDataFrame(rows, "subject_id bigint, window_start timestamp_ntz, concept_id bigint, "
                               "concept_name string, value double")
    r = reshape.daily_stats(df).collect()[0]
    assert (r.min_value, r.max_value, r.mean_value, r.median_value, r["count"]) == (1.0, 4.0, 2.5, 2.5, 4)
    assert r.std_dev == pytest.approx(1.290994, abs=1e-6)
    assert r.window_start == dt.datetime(2180, 1, 1) and r.window_end == dt.datetime(2180, 1, 2)
    single = reshape.daily_stats(df.limit(1)).collect()[0]
    assert single.std_dev is None


def test_long_derived_map_and_shock_index(spark):
    rows = [(1, ts(0), 3004249, "s", 120.0), (1, ts(0), 3012888, "d", 60.0), (1, ts(0), 3027598, "h", 90.0),
            (2, ts(0), 3004249, "s", 0.0), (2, ts(0), 3027598, "h", 90.0)]
    df = spark.createDataFrame(rows, "subject_id bigint, window_start timestamp_ntz, concept_id bigint, "
                               "concept_name string, value double")
    got = {(r.subject_id, r.concept_id): r.value for r in derive.long_derived(df).collect()}
    assert got == {(1, 37168599): 80.0, (1, 4141365): 0.75}


def test_upsert_null_overwrites_and_name_stays(spark):
    target = spark.createDataFrame([(1, ts(0), 5, "kept", 1.0, "u", True, "m")], schemas.DERIVED_PARAMETERS)
    batch = spark.createDataFrame([(1, ts(0), 5, "changed", None, "u", True, "m"),
                                   (2, ts(0), 5, "new", 2.0, None, True, "m")], schemas.DERIVED_PARAMETERS)
    out = {r.subject_id: r for r in keyed.upsert(target, batch, schemas.DERIVED_KEY, schemas.DERIVED_UPDATE).collect()}
    assert out[1].value is None and out[1].concept_name == "kept"
    assert out[2].concept_name == "new" and out[2].value == 2.0
    with pytest.raises(keyed.DuplicateKeyError):
        keyed.assert_unique(batch.unionByName(batch), schemas.DERIVED_KEY)


def test_number_parsing(spark):
    # Made-up entries of a lab text column, including typical junk.
    texts = [" 1.0 ", "120", "<0.1", "HEMOLYZED", "12O", " ", "CMV/ASSIST", None, "-3e2", ".5", "1e", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.n for r in df.select(parse_number(F.col("v")).alias("n")).collect()]
    assert got == [1.0, 120.0, None, None, None, None, None, None, -300.0, 0.5, None, None]


def test_pao2_estimate(spark):
    df = spark.createDataFrame([(90.0,), (96.0,), (100.0,), (0.0,), (None,)], "spo2 double")
    got = [r.p for r in df.select(pao2_from_spo2(F.col("spo2")).alias("p")).collect()]
    assert got[0] == pytest.approx(58.66, abs=0.01)
    assert got[1] == pytest.approx(81.90, abs=0.01)
    assert got[2] == pytest.approx(131.94, abs=0.01)
    assert got[3] is None and got[4] is None


def test_trailing_urine_window(spark):
    rows = [(1, ts(0), 100.0), (1, ts(23.99), 50.0), (1, ts(24), 10.0), (1, ts(24), 5.0), (1, ts(48), 1.0),
            (2, ts(1), 7.0)]
    df = spark.createDataFrame(rows, "subject_id bigint, charttime timestamp_ntz, value double")
    got = sorted((r.subject_id, r.charttime, r.value, r.urine_24h) for r in derive.trailing_sum(df).collect())
    assert got == [(1, ts(0), 100.0, 100.0), (1, ts(23.99), 50.0, 150.0), (1, ts(24), 5.0, 65.0),
                   (1, ts(24), 10.0, 65.0), (1, ts(48), 1.0, 1.0), (2, ts(1), 7.0, 7.0)]


def test_gold_config_steps_switch_off(spark):
    from vitalflow.plans import gold
    long = long_rows(spark, [(1, ts(0), 3004249, 100.0), (1, ts(0), 3004249, 120.0),
                             (1, ts(2), 3012888, 60.0)])
    cfg = gold.GoldConfig(score=False, formulas=(derive.MAP_DERIVED,))
    out = gold.run_gold(long, cfg).orderBy("time_window").collect()
    assert [(r.sbp, r.dbp, r.map_derived) for r in out] == [(110.0, None, None), (110.0, 60.0, 230.0 / 3)]
    raw = gold.run_gold(long, gold.GoldConfig(pivot=False, aggregate=False, impute=False, score=False))
    assert raw.count() == 3
    scored = gold.run_gold(long, gold.GoldConfig(score_spec=presets.SOFA_DEFAULT)).collect()
    assert all(r.sofa_score is not None for r in scored)


def test_numbers_lose_white_space_and_must_be_finite(spark):
    texts = ["\t12", "3.5\n", " 1e2 ", "1e999", "-1e999", "1 2", "", None]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12.0, 3.5, 100.0, None, None, None, None, None]


def test_row_ids_tell_where_a_value_is_missing(spark):
    rows = [(1, None, None), (None, 1, None), (None, None, 1), (1, None, None)]
    ids = keyed.assign_row_ids(spark.createDataFrame(rows, "a long, b long, c long")).collect()
    assert len({r.id for r in ids}) == 4


def test_oxygen_percentages_become_fractions(spark):
    rows = [(42869590, 40.0), (42869590, 0.5), (42869590, 1.0), (42869590, 400.0), (1, 40.0)]
    out = standardize.oxygen_fractions(spark.createDataFrame(rows, "concept_id long, value double")).collect()
    assert [r.value for r in out] == [0.4, 0.5, 1.0, 400.0, 40.0]


def test_a_version_without_its_mark_is_not_current(spark, scratch):
    from pathlib import Path

    from vitalflow.plans import layers
    spark.range(100).write.parquet(f"{scratch}/version=1/attempt=a")
    spark.range(3).write.parquet(f"{scratch}/version=2/attempt=b")
    Path(scratch, "version=2/attempt=b/_SUCCESS").unlink()
    assert layers.read_current(spark, scratch, "id long").count() == 100
