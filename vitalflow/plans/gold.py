"""Gold jobs: pivot -> time window -> impute -> derive -> score, per preset.

Each preset is one lazy DataFrame plan up to scoring.  Scoring looks at the
whole frame once (see :func:`vitalflow.operators.score.score_frame`), so the
frame is stored in the shared folder first and evaluated only once.
The four compatibility presets keep the behaviour of four legacy score
configurations exactly, quirks included; :func:`concept_run` with
:func:`vitalflow.operators.score.sofa_full` is the score to recommend.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import floor_time
from vitalflow.operators import derive, impute, reshape, score, standardize
from vitalflow.workspace import stored

SCORE_COLUMNS = ["sofa_score", "sofa_respiratory", "sofa_coagulation", "sofa_liver",
                 "sofa_cardiovascular", "sofa_cns", "sofa_renal"]


@dataclass(frozen=True)
class GoldConfig:
    """One gold run: which steps run and how.

    Each of pivot, aggregate, impute, derive and score can be switched off;
    a switched-off step passes its input through unchanged.  ``columns`` names
    the concepts that the run needs; the others are left out of the windows,
    the filling and the stored frame.
    """

    keys: tuple = ("subject_id",)
    columns: tuple = presets.CONCEPT_NAMES
    pivot: bool = True
    aggregate: bool = True
    window: str = "1 hour"
    window_function: object = "mean"
    window_offset: str | None = None
    impute: bool = True
    impute_method: str = "locf"
    impute_constant: float = 0.0
    derive: bool = True
    formulas: tuple = ()
    score: bool = True
    score_spec: presets.ScoreSpec = field(default=presets.SOFA_DEFAULT)


def run_gold(silver: DataFrame, config: GoldConfig) -> DataFrame:
    """Pivot, aggregate, impute, derive and score ``silver`` as ``config`` says.

    The steps form one lazy plan; before scoring, the frame is stored so the
    whole-frame checks of scoring do not compute it again.
    """
    keys = config.keys
    frame, time = silver, "charttime"
    if config.pivot and config.aggregate:
        frame = hourly_frame(silver, functions=config.window_function, size=config.window, keys=keys,
                             offset=config.window_offset)
        time = "time_window"
    else:
        if config.pivot:
            frame = reshape.pivot_wide(frame, keys=keys)
        if config.aggregate:
            frame = reshape.window_aggregate(frame, keys=keys, time=time, size=config.window,
                                             functions=config.window_function, offset=config.window_offset)
            time = "time_window"
    frame = frame.drop(*set(presets.CONCEPT_NAMES).difference(config.columns))
    if config.impute:
        frame = impute.impute(frame, config.impute_method, cols=config.columns, keys=keys, time=time,
                              constant=config.impute_constant)
    if config.derive and config.formulas:
        frame = derive.derive_columns(frame, config.formulas)
    if config.score:
        frame = score.score_frame(stored(frame, "gold_frame"), config.score_spec)
    return frame


SEGMENT = impute.SEGMENT


def hourly_frame(silver: DataFrame, functions="mean", size: str = "1 hour",
                 keys=("subject_id",), offset: str | None = None) -> DataFrame:
    """Average the long rows of each instant, then aggregate into windows with one column per concept.

    The rows are shuffled once, by key and day (the ``_segment`` column, kept in
    the result; days start at ``offset``).  All aggregations and the segment pass of
    carrying group by key, day and finer columns, so they reuse that one
    partitioning, and a subject with very many rows is spread over its days.
    ``size`` must divide one day.

    Tasks widen the rows that they read, so small shuffled partitions are not
    merged: the memory of a task would follow the wide rows.
    """
    keys = list(keys)
    cond = F.col("charttime").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    parts = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = silver.select(*keys, "charttime", "concept_id", "value").where(cond) \
        .withColumn(SEGMENT, floor_time(F.col("charttime"), "1 day", offset)).repartition(parts, *keys, SEGMENT)
    return reshape.window_concepts(rows, keys=[*keys, SEGMENT], size=size, functions=functions, offset=offset)


STAY_KEYS = ("subject_id", "hadm_id", "stay_id")

LABS = ("platelets", "bilirubin", "creatinine")

# The compatibility presets as gold-run configurations.
DEFAULT = GoldConfig(columns=("map_measured", "gcs_total", *LABS), score_spec=presets.SOFA_DEFAULT)
FORWARD_FILL = GoldConfig(columns=("sbp", "dbp", "pao2", "gcs_total", *LABS),
                          formulas=(derive.MAP_DERIVED, derive.PF_ROOM_AIR), score_spec=presets.SOFA_FORWARD_FILL)
MEDIAN = GoldConfig(keys=STAY_KEYS, columns=("sbp", "dbp", "gcs_total"), window="1 day", window_function="median",
                    impute_method="median", formulas=(derive.MAP_DERIVED,), score_spec=presets.SOFA_MEDIAN)
LAST_VALUE = GoldConfig(columns=("map_measured", "pao2", "gcs_total", *LABS), window="1 day",
                        window_function="exact_mean", impute_method="last", formulas=(derive.PF_ROOM_AIR,),
                        score_spec=presets.SOFA_LAST_VALUE)


def _result(scored: DataFrame, columns) -> DataFrame:
    return scored.select(*columns, *SCORE_COLUMNS)


def run_default(silver: DataFrame) -> DataFrame:
    """Hourly means, carry forward per subject, five components (no respiratory input)."""
    return _result(run_gold(silver, DEFAULT), ["subject_id", "time_window", "map_measured",
                                               "bilirubin", "platelets", "creatinine", "gcs_total"])


def forward_fill_frame(silver: DataFrame) -> DataFrame:
    """Hourly means, carry forward per subject, then the standard formula columns."""
    return run_gold(silver, GoldConfig(formulas=derive.STANDARD_FORMULAS, score=False))


def run_forward_fill(silver: DataFrame) -> DataFrame:
    """Hourly SOFA with room-air oxygenation ratio and derived mean pressure."""
    return _result(run_gold(silver, FORWARD_FILL),
                   ["subject_id", "time_window", "pf_room_air", "map_derived", "platelets",
                    "bilirubin", "creatinine", "gcs_total"])


def run_median(silver: DataFrame) -> DataFrame:
    """Daily medians per ICU stay, median fill per stay; only cns has an input.

    Keyed by stay, rows without admission or stay (hence all labs) drop out
    at the pivot.
    """
    return _result(run_gold(silver, MEDIAN), [*STAY_KEYS, "time_window", "gcs_total", "map_derived"])


def run_last_value(silver: DataFrame) -> DataFrame:
    """Daily means, as-of fill per subject, reversed lists (the inverted score).

    Daily means are summed exactly, so a mean on a band edge is scored the
    same whatever the order of its rows.
    """
    return _result(run_gold(silver, LAST_VALUE),
                   ["subject_id", "time_window", "pf_room_air", "map_measured", "platelets",
                    "bilirubin", "creatinine", "gcs_total"])


COMPARISON_METHODS = (
    ("forward_fill", run_forward_fill),
    ("median", run_median),
    ("last_value", run_last_value),
)


def compare_methods(clean: DataFrame) -> DataFrame:
    """Three presets on one input, stacked with a method label.

    The caller passes ``clean`` already stored, so the three runs read it
    once each from storage rather than recomputing it.
    """
    parts = [run(clean).select(F.lit(name).alias("method"), "subject_id", "time_window",
                               *SCORE_COLUMNS) for name, run in COMPARISON_METHODS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Column of each score component in the results of the presets.
DERIVED_INPUTS, MEASURED_INPUTS = ({
    "respiratory": "pf_room_air", "coagulation": "platelets", "liver": "bilirubin", "cardiovascular": pressure,
    "cns": "gcs_total", "renal": "creatinine"} for pressure in ("map_derived", "map_measured"))


def skip_report(silver: DataFrame) -> DataFrame:
    """What each of the four presets skipped, from its result."""
    parts = [
        score.skip_report(run_default(silver), "default", MEASURED_INPUTS, presets.SOFA_DEFAULT,
                          unreadable=("map_derived", "shock_index", "pf_ratio")),
        score.skip_report(run_forward_fill(silver), "forward_fill", DERIVED_INPUTS, presets.SOFA_FORWARD_FILL,
                          ("pf_room_air", "map_derived")),
        score.skip_report(run_median(silver), "median", DERIVED_INPUTS, presets.SOFA_MEDIAN, ("pf_room_air", "map_derived")),
        score.skip_report(run_last_value(silver), "last_value", MEASURED_INPUTS, presets.SOFA_LAST_VALUE, ("pf_room_air",)),
    ]
    return reduce(DataFrame.unionByName, parts)


def direction_warnings(silver: DataFrame) -> DataFrame:
    """Components of the four presets that give worse values fewer points than better ones."""
    runs = (("default", run_default, MEASURED_INPUTS), ("forward_fill", run_forward_fill, DERIVED_INPUTS),
            ("median", run_median, DERIVED_INPUTS), ("last_value", run_last_value, MEASURED_INPUTS))
    return reduce(DataFrame.unionByName, [score.direction_warnings(run(silver), name, inputs) for name, run, inputs in runs])


def dose_rate() -> Column:
    """Infusion rate in µg/kg/min from ``rate``, ``rateuom`` and ``patientweight``.

    Understands mcg or mg, per minute or hour, with or without body weight.  Other
    or missing units, and a missing weight where one is needed, give NULL.
    """
    unit = F.lower(F.trim("rateuom"))
    mass, per_kg, time = (F.regexp_extract(unit, "^(mcg|mg)(/kg)?/(min|hour|hr|h)$", k) for k in (1, 2, 3))
    micrograms = F.when(mass == "mg", 1000.0).when(mass == "mcg", 1.0)
    minutes = F.when(time == "min", 1.0).otherwise(60.0)
    kilograms = F.when(per_kg == "/kg", 1.0).when(F.col("patientweight") > 0, F.col("patientweight"))
    return F.col("rate") * micrograms / minutes / kilograms


def vasopressor_rates(inputevents: DataFrame, size: str = "4 hours", offset: str | None = "1 hour",
                      keys=("subject_id",)) -> DataFrame:
    """Highest dose rate (µg/kg/min) of each vasopressor per key and window.

    An infusion segment counts in every window it overlaps; the windows of a
    segment are generated from its start and end, so the work grows with
    infusion length, never with the number of other rows.
    """
    drugs = {"norepinephrine_rate": 221906, "epinephrine_rate": 221289,
             "dopamine_rate": 221662, "dobutamine_rate": 221668}
    rows = inputevents.where(F.col("itemid").isin(list(drugs.values()))
                             & (F.col("statusdescription") != F.lit("Rewritten")))
    rows = rows.withColumn("_rate", dose_rate()).where(F.col("_rate").isNotNull())
    last = F.greatest(F.col("starttime"), F.col("endtime") - F.expr("INTERVAL 1 MICROSECOND"))
    step = F.expr(f"INTERVAL {size.split()[0]} HOURS")
    rows = rows.withColumn("_first", floor_time(F.col("starttime"), size, offset)).withColumn("_last", last)
    exploded = rows.withColumn("time_window", F.explode(F.sequence("_first", "_last", step)))
    return exploded.groupBy(*keys, "time_window").agg(*[
        F.max(F.when(F.col("itemid") == item, F.col("_rate"))).alias(name) for name, item in drugs.items()])


#: The window in which ventilation was last charted, carried along with its state.
CHARTED_AT = "_ventilation_charted"


def _charted_ventilation(windows: DataFrame, bronze: DataFrame, **options) -> DataFrame:
    charted = derive.charted_ventilation(windows, bronze, **options)
    return charted.withColumn(CHARTED_AT, F.when(F.col("ventilation").isNotNull(), F.col("time_window")))


def _carried_ventilation(filled: DataFrame) -> DataFrame:
    """Ventilation stays on until charted off, or until nothing was charted for a day (the patient has left)."""
    recent = F.col("time_window") - F.col(CHARTED_AT) <= F.expr("INTERVAL 24 HOURS")
    state = F.when(recent & (F.col("ventilation") == 1), 1).otherwise(0)
    return filled.withColumn("ventilation", state).drop(CHARTED_AT)


def concept_run(silver: DataFrame, bronze: DataFrame, limits: DataFrame,
                inputevents: DataFrame) -> DataFrame:
    """Per-concept run ending in full SOFA.

    Oxygen percentages become fractions, outliers are masked, four-hour windows
    shifted by one hour take one declared function per concept, ventilation is
    read before imputation, and imputation is tiered.  A missing mean pressure is
    first derived from the cuff pressures, so a default never hides a low one.
    Then 24-hour urine, hours of stay and vasopressor rates feed
    :func:`vitalflow.operators.score.sofa_full`.
    """
    grid = {"size": "4 hours", "offset": "1 hour"}
    masked = standardize.mask_outliers(standardize.oxygen_fractions(silver), limits)
    windows = hourly_frame(masked, functions=presets.PER_CONCEPT_FUNCTIONS, **grid)
    windows = derive.derive_columns(_charted_ventilation(windows, bronze, **grid), [derive.MAP_DERIVED])
    windows = windows.withColumn("map_measured", F.coalesce("map_measured", "map_derived"))
    filled = impute.impute_tiered(windows, forward=(*presets.TIERED_FORWARD, "ventilation", CHARTED_AT))
    frame = derive.derive_columns(_carried_ventilation(filled), [derive.MAP_DERIVED, derive.PF_RATIO])
    frame = derive.window_trailing_sum(derive.los_hours(frame), _urine(masked), **grid)
    frame = frame.join(vasopressor_rates(inputevents, **grid), ["subject_id", "time_window"], "left")
    return score.sofa_full(frame.drop(SEGMENT))


def _urine(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("concept_id") == presets.URINE_CONCEPT_ID).select("subject_id", "charttime", "value")


def sofa_full_hourly(silver: DataFrame, bronze: DataFrame, inputevents: DataFrame) -> DataFrame:
    """Full SOFA per subject and hour on the carried-forward hourly frame."""
    frame = _charted_ventilation(hourly_frame(silver), bronze)
    frame = _carried_ventilation(impute.impute_locf(frame, (*presets.CONCEPT_NAMES, "ventilation", CHARTED_AT)))
    frame = derive.derive_columns(frame, [derive.MAP_DERIVED, derive.PF_RATIO])
    frame = derive.window_trailing_sum(derive.los_hours(frame), _urine(silver))
    frame = frame.join(vasopressor_rates(inputevents, size="1 hour", offset=None),
                       ["subject_id", "time_window"], "left")
    out = score.sofa_full(frame)
    return out.select("subject_id", "time_window", "pao2", "fio2", "pf_ratio", "ventilation", "platelets",
                      "bilirubin", "map_measured", "map_derived", "norepinephrine_rate",
                      "epinephrine_rate", "dopamine_rate", "dobutamine_rate", "gcs_total",
                      "creatinine", "urine_24h", "los_hours", *SCORE_COLUMNS)
