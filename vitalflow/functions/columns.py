"""Column-level helpers: quoting, time floors, numeric parsing, formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts)


def floor_time(ts: Column, size: str, offset: str | None = None) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``ts``.

    Keeps ``timestamp_ntz``, so results never depend on the session time zone.
    """
    w = F.window(ts, size, startTime=offset) if offset else F.window(ts, size)
    return w.start


def parse_number(text: Column) -> Column:
    """``text`` read as a finite decimal number without surrounding white space; NULL otherwise."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def pao2_from_spo2(spo2: Column) -> Column:
    """Arterial oxygen tension estimated from pulse oximetry (inverted dissociation curve).

    With ``s = min(spo2 / 100, 0.99)``, ``a = 11700 / (1/s - 1)`` and
    ``b = sqrt(50^3 + a^2)``, the estimate is ``cbrt(b + a) - cbrt(b - a)``.
    Saturation at or below zero, and NULL, give NULL.
    """
    s = F.least(spo2 / F.lit(100.0), F.lit(0.99))
    a = F.lit(11700.0) / (F.lit(1.0) / s - F.lit(1.0))
    b = F.sqrt(F.lit(125000.0) + a * a)
    return F.when(spo2 > 0, F.cbrt(b + a) - F.cbrt(b - a))


def threshold_points(value: Column, thresholds, scores, direction: str,
                     valid_range=None) -> Column:
    """Points of one score component.

    Points start at ``scores[0]``; each threshold that matches, in list order,
    overwrites them with the next score, so the last match wins.  A NULL value
    matches nothing.  Outside ``valid_range`` the points are NULL.
    """
    if direction not in ("below", "above"):
        raise ValueError(f"unknown direction {direction!r}")
    expr = None
    for i in reversed(range(len(thresholds))):
        cond = value < F.lit(thresholds[i]) if direction == "below" else value > F.lit(thresholds[i])
        expr = F.when(cond, F.lit(scores[i + 1])) if expr is None else expr.when(cond, F.lit(scores[i + 1]))
    points = F.lit(scores[0]) if expr is None else expr.otherwise(F.lit(scores[0]))
    points = points.cast("int")
    if valid_range is not None:
        lo, hi = valid_range
        points = F.when((value < lo) | (value > hi), F.lit(None).cast("int")).otherwise(points)
    return points


def band_points(value: Column, bands, worst: int) -> Column:
    """Inclusive bands checked in order: ``bands`` is ``[(condition_fn, points), ...]``.

    A value matching no band, NULL included, gets ``worst``.
    """
    expr = None
    for cond_fn, pts in bands:
        cond = cond_fn(value)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return expr.otherwise(F.lit(worst)).cast("int")


def risk_class(total: Column, classes) -> Column:
    """Label of a total from ``(lower_bound, label)`` pairs checked from the top."""
    expr = None
    for bound, label in classes[:-1]:
        cond = total >= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(classes[-1][1]))
