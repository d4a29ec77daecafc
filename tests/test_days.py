"""Tables split by day: an upsert rewrites the days it touches and is seen whole or not at all."""

import datetime as dt

import pytest

from vitalflow.operators import keyed
from vitalflow.plans import days, layers

SPEC = "k bigint, at timestamp_ntz, v double"


def noon(day):
    return dt.datetime(2180, 1, day, 12)


@pytest.fixture()
def upsert(spark, scratch):
    def run(rows, **options):
        batch = spark.createDataFrame(rows, SPEC)
        return {(r.k, r.at): r.v for r in days.upsert_days(spark, scratch, batch, SPEC, ("k", "at"), ("v",), "at", **options).collect()}

    return run


def test_only_touched_days_are_written_again(spark, scratch, upsert):
    rows = {(k, noon(d)): float(k) for k in range(3) for d in range(1, 6)}
    assert upsert([(*key, v) for key, v in rows.items()]) == rows
    before = days.current_loads(spark, scratch)
    files = set(days.read_days(spark, scratch, SPEC).inputFiles())
    changed = {(0, noon(2)): None, (7, noon(2)): 1.0, (7, noon(9)): 2.0}
    assert upsert([(*key, v) for key, v in changed.items()]) == rows | changed
    after = days.current_loads(spark, scratch)
    assert {d for d in after if after[d] != before.get(d)} == {"2180-01-02", "2180-01-09"}
    left = {f for f in files if "2180-01-02" not in f}
    assert left < set(days.read_days(spark, scratch, SPEC).inputFiles())


def test_a_stopped_upsert_is_invisible(spark, scratch, upsert, monkeypatch):
    rows = {(1, noon(1)): 1.0, (1, noon(2)): 2.0}
    upsert([(*key, v) for key, v in rows.items()])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(layers, "write_next_version", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert([(1, noon(1), 5.0), (2, noon(3), 5.0)])
    assert {(r.k, r.at): r.v for r in days.read_days(spark, scratch, SPEC).collect()} == rows
    assert upsert([(1, noon(1), 6.0)]) == rows | {(1, noon(1)): 6.0}


def test_repeated_keys_change_nothing(spark, scratch, upsert):
    upsert([(1, noon(1), 1.0)])
    with pytest.raises(keyed.DuplicateKeyError):
        upsert([(1, noon(1), 2.0), (1, noon(1), 3.0)])
    assert days.read_days(spark, scratch, SPEC).count() == 1
    assert upsert([]) == {(1, noon(1)): 1.0}
    with pytest.raises(ValueError):
        days.upsert_days(spark, scratch, spark.createDataFrame([], SPEC), SPEC, ("k",), ("v",), "at")


def test_rows_without_a_time_have_a_day_of_their_own(upsert):
    assert upsert([(1, None, 1.0), (1, noon(1), 2.0)]) == {(1, None): 1.0, (1, noon(1)): 2.0}


