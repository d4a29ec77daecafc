"""Ventilation episodes, fluid spread over days, and the next-day risk model."""

import datetime as dt

from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.operators import care, risk

START = dt.datetime(2180, 1, 1)


# Every observation row built in this module is made up for the tests.
def hour(n):
    return START + dt.timedelta(hours=n)


def test_ventilated_hours_form_episodes(spark):
    on = {1: [0, 1, 5, 10], 2: [3]}
    flags = [(s, hour(h), int(h in hours)) for s, hours in on.items() for h in range(12)]
    ratios = [(1, hour(1), 200.0), (1, hour(2), 50.0), (1, hour(5), 300.0), (1, hour(10), None)]
    got = care.ventilation_episodes(
        spark.createDataFrame(flags, "subject_id bigint, time_window timestamp_ntz, ventilation int"),
        spark.createDataFrame(ratios, "subject_id bigint, time_window timestamp_ntz, pf_ratio double"))
    assert sorted(map(tuple, got.collect())) == [
        (1, hour(0), hour(6), 3, 6.0, 200.0, 300.0, 200.0), (1, hour(10), hour(11), 1, 1.0, None, None, None),
        (2, hour(3), hour(4), 1, 1.0, None, None, None)]


def test_infusions_are_spread_over_days(spark):
    rows = [(1, 2, 3, hour(a), hour(b), 9, amount, unit, None, None, None, status) for a, b, amount, unit, status in (
        (18, 54, 360.0, "mL", "FinishedRunning"), (0, 24, 10.0, "ML", "Stopped"), (30, 30, 5.0, "ml", "Paused"),
        (0, 24, 99.0, "mL", "Rewritten"), (0, 24, 99.0, "mg", "Stopped"))]
    got = care.daily_intake(spark.createDataFrame(rows, schemas.INPUTEVENTS)).groupBy("day").agg(F.sum("intake_ml"))
    assert {r[0].day: r[1] for r in got.collect()} == {1: 70.0, 2: 245.0, 3: 60.0}


def scores(spark, level):
    """Scores of 60 subjects over eight days; ``level`` gives the score of a subject's day."""
    rows = [(s, hour(24 * d + h), level(s, d), *[0] * 6) for s in range(60) for d in range(8) for h in (3, 9)]
    organs = ", ".join(f"sofa_{organ} int" for organ in risk.ORGANS)
    return spark.createDataFrame(rows, f"subject_id bigint, time_window timestamp_ntz, sofa_score int, {organs}")


def test_risk_of_held_out_subjects(spark):
    got = risk.next_day_risk(scores(spark, lambda s, d: 2 + s % 7 + (d * (s % 3)) // 2)).collect()
    assert {r.subject_id for r in got} == set(range(0, 60, 5)) and len(got) == 12 * 7
    share = sum(r.label for r in got) / len(got)
    error = sum((r.probability - r.label) ** 2 for r in got) / len(got)
    assert 0 < share < 1 and error < 0.5 * share * (1 - share)


def test_risk_with_one_label(spark):
    got = risk.next_day_risk(scores(spark, lambda s, d: 3)).collect()
    assert {(r.label, r.probability) for r in got} == {(0, 0.0)}
    assert risk.next_day_risk(scores(spark, lambda s, d: 3).limit(0)).count() == 0
