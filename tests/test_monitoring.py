"""Low blood pressure, kidney injury, inverted scores and the stay cohort, worked through by hand."""

import datetime as dt

import pytest

from vitalflow import presets, schemas
from vitalflow.operators import cohort, monitoring, score

START = dt.datetime(2180, 1, 1)
ROWS = "subject_id bigint, stay_id bigint, charttime timestamp_ntz, value double"


# Every observation row built in this module is made up for the tests.
def hour(n):
    return START + dt.timedelta(hours=n)


def test_burden_of_low_pressure(spark):
    maps = [(0, 60.0), (1, 55.0), (1, 57.0), (2, 70.0), (3, 64.0), (8, 50.0), (8.5, 80.0)]
    pressures = [(1, 1, hour(h), v) for h, v in maps] + [(1, 2, hour(0), 50.0), (2, None, hour(0), 50.0)]
    beats = [(1, 1, hour(h), v) for h, v in ((0, 100.0), (1.5, 110.0), (2, 70.0), (4.9, 130.0), (5, 60.0), (8.5, 61.0), (0, 90.0))]
    got = {(r.subject_id, r.stay_id): tuple(r)[2:] for r in monitoring.hypotension_burden(
        spark.createDataFrame(pressures, ROWS), spark.createDataFrame(beats, ROWS)).collect()}
    # held: 60 and 56 for an hour each, 70 for one, 64 for two at most, 50 for half an hour, the last for none
    assert got == {(1, 1): (5.5, 4.5, 2.0, 5 + 9 + 2 + 7.5, pytest.approx((60 + 56 + 70 + 128 + 25) / 5.5), 105.0),
                   (1, 2): (0.0, 0.0, 0.0, 0.0, None, None)}


def test_stages_of_kidney_injury(spark):
    values = [(0, 1.1), (10, 1.4), (10, 1.2), (60, 1.39), (100, 2.2), (120, 3.3), (400, 4.0), (410, 4.3), (420, 4.0), (700, 8.0)]
    rows = spark.createDataFrame([(1, hour(h), v) for h, v in values], "subject_id bigint, charttime timestamp_ntz, value double")
    got = [tuple(r)[2:] for r in monitoring.kidney_injury_stages(rows).orderBy("charttime").collect()]
    assert got == [(1.1, 1.1, 0, False), (1.4, 1.1, 1, True), (1.39, 1.1, 0, False), (2.2, 1.1, 2, True), (3.3, 1.1, 3, False),
                   (4.0, 4.0, 0, False), (4.3, 4.0, 3, True), (4.0, 4.0, 0, False), (8.0, 8.0, 0, False)]


def test_scores_that_run_the_wrong_way(spark):
    rows = [(450.0, 4, 1.0, 0), (350.0, 0, 3.0, 2), (50.0, 0, 2.0, 1), (None, 4, 9.0, None)]
    df = spark.createDataFrame(rows, "pf double, sofa_respiratory int, bili double, sofa_liver int")
    got = score.direction_warnings(df, "m", {"respiratory": "pf", "liver": "bili", "renal": "absent"}).collect()
    assert sorted(map(tuple, got)) == [("m", "liver", 3, 0, 2, 0, False), ("m", "respiratory", 3, 4, 0, 2, True)]


def test_inverted_lists_are_warned_of(spark):
    assert all(c.inverted for c in presets.SOFA_LAST_VALUE.components if c.name != "cardiovascular")
    assert not any(c.inverted for c in presets.SOFA_DEFAULT.components)
    df = spark.createDataFrame([(450.0,), (50.0,)], "pf_room_air double")
    with pytest.warns(UserWarning, match="respiratory"):
        score.score_frame(df, presets.SOFA_LAST_VALUE)


def test_cohort_of_stays(spark):
    chart = spark.createDataFrame([(1, 12, 5, hour(1.5), None, 9, None, 1.0, None), (1, 11, 5, hour(50), None, 9, None, 1.0, None),
                                   (2, None, 6, hour(3), None, 9, None, 1.0, None), (3, 1, None, hour(3), None, 9, None, 1.0, None)],
                                  schemas.CHARTEVENTS)
    given = [(1, 11, 5, hour(2), hour(60), item, 1.0, "mg", None, None, None, status)
             for item, status in ((221906, "Stopped"), (1, "Stopped"))] + [
        (2, None, 6, hour(2), hour(4), 221906, 1.0, "mg", None, None, None, "Rewritten")]
    stays = cohort.stay_spans(chart, spark.createDataFrame(given, schemas.INPUTEVENTS), spark.createDataFrame([], schemas.OUTPUTEVENTS))
    people = spark.createDataFrame([(1, "F", 70, 2179)], schemas.PATIENTS)
    admitted = [(1, 11, hour(0), hour(70), "URGENT"), (1, 11, hour(0), hour(70), "URGENT"), (1, 13, hour(24 * 30 + 70), None, "URGENT"),
                (1, 12, hour(0), hour(1), "URGENT")]
    hours = [(1, hour(h), h, int(h < 30)) for h in range(0, 70)]
    scores = spark.createDataFrame(hours, "subject_id bigint, time_window timestamp_ntz, sofa_score int, ventilation int")
    table = cohort.stay_cohort(stays, people, spark.createDataFrame(admitted, schemas.ADMISSIONS), scores, scores)
    assert sorted(map(tuple, table.collect())) == [
        (1, 5, 11, "F", 71, "URGENT", hour(1.5), hour(60), 58.5, 24, 60, 29, True, True),
        (2, 6, None, None, None, None, hour(2), hour(4), 2.0, None, None, 0, False, None)]
