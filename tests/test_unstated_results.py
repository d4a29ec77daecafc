"""Jobs without reference SQL, checked against exact or brute-force versions."""

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from vitalflow.operators import score
from vitalflow.plans import queries


# Every observation row built in this module is made up for the tests.
def _rank_ok(values, v, q, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    target = q * n
    return v in values and lo - slack * n - 1 <= target <= hi + slack * n + 1


def test_item_profile_against_exact(spark, small):
    out = {(r.itemid, r.source_table): r for r in queries.item_value_profile_approx(spark, small).collect()}
    bronze = queries._bronze(spark, small)
    groups = {}
    for r in bronze.select("itemid", "source_table", "valuenum", "subject_id").collect():
        groups.setdefault((r.itemid, r.source_table), []).append(r)
    assert set(out) == set(groups)
    for key, rows in groups.items():
        got = out[key]
        nums = [r.valuenum for r in rows if r.valuenum is not None]
        assert got.n_rows == len(rows) and got.n_numeric == len(nums)
        if nums:
            for v, q in ((got.p01, 0.01), (got.p50, 0.5), (got.p99, 0.99)):
                assert _rank_ok(nums, v, q), (key, q)
        else:
            assert got.p50 is None
        exact = len({r.subject_id for r in rows})
        assert abs(got.approx_subjects - exact) <= max(1, 0.05 * exact)


def test_daily_distribution_against_exact(spark, small):
    out = queries.daily_concept_distribution_approx(spark, small).collect()
    clean = queries._clean(spark, small).select("concept_id", "charttime", "value", "subject_id").collect()
    groups = {}
    for r in clean:
        groups.setdefault((r.concept_id, r.charttime.date()), []).append(r)
    assert len(out) == len(groups)
    for r in out:
        rows = groups[(r.concept_id, r.day)]
        vals = [x.value for x in rows]
        assert r.n_rows == len(rows)
        for v, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert _rank_ok(vals, v, q)
        exact = len({x.subject_id for x in rows})
        assert abs(r.approx_subjects - exact) <= max(1, 0.05 * exact)


def _band(v, edges, worst, up):
    """Brute-force inclusive bands: ``edges`` in order, ``up`` means higher is better."""
    for pts, e in enumerate(edges):
        if (v >= e) if up else (v < e):
            return pts
    return worst


def brute_sofa(r):
    fio2 = None if r["fio2"] is None else (r["fio2"] / 100 if r["fio2"] > 1 else r["fio2"])
    pf = None if r["pao2"] is None or not fio2 else r["pao2"] / fio2
    vent = r["ventilation"] == 1
    if pf is None:
        resp = None
    elif pf < 100 and vent:
        resp = 4
    elif pf < 200 and vent:
        resp = 3
    else:
        resp = 2 if pf < 300 else 1 if pf < 400 else 0
    dop, dob = r["dopamine_rate"] or 0, r["dobutamine_rate"] or 0
    epi, nor = r["epinephrine_rate"] or 0, r["norepinephrine_rate"] or 0
    mapv = r["map_measured"] if r["map_measured"] is not None else r["map_derived"]
    if dop > 15 or epi > 0.1 or nor > 0.1:
        cardio = 4
    elif dop > 5 or epi > 0 or nor > 0:
        cardio = 3
    elif dop > 0 or dob > 0:
        cardio = 2
    elif mapv is not None and mapv < 70:
        cardio = 1
    else:
        cardio = None if mapv is None else 0
    liver = None if r["bilirubin"] is None else _band(r["bilirubin"], [1.2, 2.0, 6.0, 12.0], 4, False)
    coag = None if r["platelets"] is None else _band(r["platelets"], [150, 100, 50, 20], 4, True)
    g = r["gcs_total"]
    if g is None or g < 3 or g > 15:
        cns = None
    else:
        cns = 0 if g == 15 else 1 if g >= 13 else 2 if g >= 10 else 3 if g >= 6 else 4
    renal = None if r["creatinine"] is None else _band(r["creatinine"], [1.2, 2.0, 3.5, 5.0], 4, False)
    if r["urine_24h"] is not None and r["los_hours"] >= 24:
        u = 4 if r["urine_24h"] < 200 else 3 if r["urine_24h"] < 500 else None
        if u is not None:
            renal = u if renal is None else max(renal, u)
    comps = [resp, coag, liver, cardio, cns, renal]
    return comps, sum(c or 0 for c in comps)


def test_sofa_full_against_brute_force(spark):
    rnd = random.Random(7)
    names = ["pao2", "fio2", "ventilation", "platelets", "bilirubin", "map_measured", "map_derived",
             "dopamine_rate", "dobutamine_rate", "epinephrine_rate", "norepinephrine_rate", "gcs_total",
             "creatinine", "urine_24h", "los_hours"]
    choices = {
        "pao2": [None, 55.0, 80.0, 100.0], "fio2": [None, 0.0, 0.21, 0.5, 40.0, 100.0], "ventilation": [0, 1],
        "platelets": [None, 10.0, 20.0, 50.0, 99.9, 150.0], "bilirubin": [None, 1.1, 1.2, 6.0, 12.0],
        "map_measured": [None, 64.0, 70.0], "map_derived": [None, 69.9, 80.0],
        "dopamine_rate": [None, 0.0, 5.0, 5.1, 15.1], "dobutamine_rate": [None, 0.0, 2.0],
        "epinephrine_rate": [None, 0.05, 0.1, 0.11], "norepinephrine_rate": [None, 0.0, 0.2],
        "gcs_total": [None, 2.0, 3.0, 9.0, 13.0, 15.0, 16.0], "creatinine": [None, 1.1, 2.0, 3.5, 5.0],
        "urine_24h": [None, 150.0, 450.0, 900.0], "los_hours": [0.0, 23.0, 24.0, 72.0],
    }
    rows = [dict(zip(names, [rnd.choice(choices[n]) for n in names])) for _ in range(400)]
    schema = ", ".join(f"{n} {'int' if n == 'ventilation' else 'double'}" for n in names)
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema) \
        .withColumn("i", F.monotonically_increasing_id())
    got = score.sofa_full(df).orderBy("i").collect()
    for r, g in zip(rows, got):
        comps, total = brute_sofa(r)
        assert [g.sofa_respiratory, g.sofa_coagulation, g.sofa_liver, g.sofa_cardiovascular, g.sofa_cns,
                g.sofa_renal] == comps, r
        assert g.sofa_score == total


def test_concept_run_windows_and_fill(spark, small):
    out = queries.gold_concept_run(spark, small).cache()
    assert out.count() == out.select("subject_id", "time_window").distinct().count()
    starts = {r.time_window.hour for r in out.select("time_window").distinct().collect()}
    assert starts <= {1, 5, 9, 13, 17, 21}
    filled = out.where("sbp IS NULL OR gcs_total IS NULL OR platelets IS NULL OR urine IS NULL").count()
    assert filled == 0
    assert out.where("sofa_score < 0 OR sofa_score > 24").count() == 0
    first = out.groupBy("subject_id").agg(F.min("los_hours").alias("m")).where("m <> 0").count()
    assert first == 0


def test_sofa_full_hourly_rows_match_hourly_frame(spark, small):
    out = queries.sofa_full(spark, small)
    hourly = queries._hourly(spark, small)
    assert out.count() == hourly.count()
    assert out.select("subject_id", "time_window").exceptAll(hourly.select("subject_id", "time_window")).count() == 0
    assert out.where(F.col("time_window") < F.lit(dt.datetime(2100, 1, 1))).count() == 0


def test_concept_run_flags_charted_modes_in_shifted_windows(spark, small):
    from vitalflow.operators import derive, reshape
    from vitalflow import presets
    bronze = queries._bronze(spark, small)
    wide = reshape.pivot_wide(queries._silver(spark, small))
    windows = reshape.window_aggregate(wide, size="4 hours", offset="1 hour",
                                       functions=presets.PER_CONCEPT_FUNCTIONS)
    flagged = derive.derive_ventilation(windows, bronze, size="4 hours", offset="1 hour")
    modes = bronze.where("itemid = 224688 AND value IS NOT NULL AND trim(value) <> ''").select(
        "subject_id", F.window("charttime", "4 hours", startTime="1 hour").start.alias("time_window")).distinct()
    hits = flagged.join(modes, ["subject_id", "time_window"], "left_semi")
    assert hits.count() > 0 and hits.where("ventilation <> 1").count() == 0
