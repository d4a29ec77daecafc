"""Threshold scores: per-component points, composite totals, the long SOFA table.

:func:`score_frame` scores a wide frame from a :class:`~vitalflow.presets.ScoreSpec`.
Two conditions depend on the whole table: a component whose column has no
value in any row is skipped (its column stays NULL), and a component whose
points are NULL in every row is left out of the total.  Both come from one
small aggregate over the frame, which therefore should be stored or cached
by the caller before scoring.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow import presets
from vitalflow.functions.columns import band_points, q, risk_class, threshold_points


def component_points(df: DataFrame, comp: presets.Component) -> Column:
    """Points of one component on ``df``'s column."""
    return threshold_points(q(comp.column), comp.thresholds, comp.scores, comp.direction,
                            comp.valid_range)


def score_frame(df: DataFrame, spec: presets.ScoreSpec, strict: bool = False) -> DataFrame:
    """Add ``<name>_<component>`` points and the capped ``<name>_score`` total to ``df``.

    A component is skipped when its column is absent, its lists are
    malformed (``len(scores) != len(thresholds) + 1``) or its column has no
    value in the whole table; under ``strict`` a skip raises instead.  Lists
    that give worse values fewer points are used as they are, with a warning.
    """
    usable, problems = [], []
    for comp in spec.components:
        if comp.column not in df.columns:
            problems.append(f"{comp.name}: column {comp.column} absent")
        elif not comp.well_formed:
            problems.append(f"{comp.name}: {len(comp.thresholds)} thresholds, {len(comp.scores)} scores")
        else:
            usable.append(comp)
    if strict and problems:
        raise ValueError("; ".join(problems))

    for comp in usable:
        if comp.inverted:
            warnings.warn(f"{spec.name}: {comp.name} gives some worse values fewer points than better ones", stacklevel=2)

    checks = []
    for i, comp in enumerate(usable):
        checks.append(F.count(q(comp.column)).alias(f"v{i}"))
        checks.append(F.count(component_points(df, comp)).alias(f"p{i}"))
    stats = df.agg(*checks).first() if checks else None

    points, in_total = {}, []
    for i, comp in enumerate(usable):
        if stats[f"v{i}"] == 0:
            if strict:
                raise ValueError(f"{comp.name}: column {comp.column} has no value")
            continue
        points[comp.name] = component_points(df, comp)
        if stats[f"p{i}"] > 0:
            in_total.append(comp.name)

    total = F.lit(0)
    for name in in_total:
        total = total + points[name]
    capped = F.when(total > F.lit(spec.cap), F.lit(spec.cap)).otherwise(total).cast("int")
    new = {f"{spec.name}_score": capped}
    for name in spec.component_order:
        new[f"{spec.name}_{name}"] = points.get(name, F.lit(None).cast("int"))
    return df.withColumns(new)


def skip_report(result: DataFrame, method: str, inputs: dict[str, str], spec: presets.ScoreSpec, formulas=(),
                unreadable=()) -> DataFrame:
    """Which components and formulas a run skipped, why, and how many rows had a value to work on.

    ``result`` is the run's result and ``inputs`` names each component's column in
    it; an absent column has no values.  ``formulas`` are the derived columns of
    the run, ``unreadable`` those whose text the preset cannot read.
    """
    malformed = {c.name for c in spec.components if not c.well_formed}
    items = [("component", name, column, "malformed list" if name in malformed else None)
             for name, column in inputs.items()]
    items += [("formula", name, name, None) for name in formulas]
    items += [("formula", name, name, "unreadable formula") for name in unreadable]
    counts = result.agg(F.count(F.lit(1)).alias("n_rows"), *[
        (F.count(q(column)) if column in result.columns else F.lit(0).cast("bigint")).alias(f"v{k}")
        for k, (_, _, column, _) in enumerate(items)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(item).alias("item"), F.col(f"v{k}").alias("n_values"),
                 F.lit(reason).cast("string").alias("known"))
        for k, (kind, item, _, reason) in enumerate(items)])).alias("r")
    reason = F.coalesce("r.known", F.when(F.col("r.n_values") == 0, "no values"))
    return counts.select("n_rows", rows).select(
        F.lit(method).alias("method"), "r.kind", "r.item", "n_rows", "r.n_values",
        reason.isNotNull().alias("skipped"), reason.alias("reason"))


def direction_warnings(result: DataFrame, method: str, inputs: dict[str, str], name: str = "sofa") -> DataFrame:
    """Components of a run that give worse values fewer points than better ones, with the rows affected.

    ``inputs`` names each component's column in ``result``.  A row is affected if
    some more points went to a better value, so the best value of each number of
    points decides, and no rows are compared with each other.  Components
    without any row that has both a value and points are left out.
    """
    parts = []
    for component, column in inputs.items():
        if column in result.columns:
            good = -q(column) if component in presets.HIGHER_IS_WORSE else q(column)
            parts.append(F.struct(F.lit(component).alias("component"), good.alias("good"), q(f"{name}_{component}").alias("points")))
    rows = result.select(F.explode(F.array(*parts)).alias("r")).select("r.*").where("good is not null and points is not null")
    levels = rows.groupBy("component", "points").agg(F.max("good").alias("best"))
    more = Window.partitionBy("component").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    bounds = levels.withColumn("bound", F.max("best").over(more)).select("component", "points", "bound")
    counts = rows.join(F.broadcast(bounds), ["component", "points"]).groupBy("component").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max_by("points", "good").alias("points_best"),
        F.min_by("points", "good").alias("points_worst"), F.count_if(F.col("good") < F.col("bound")).alias("n_inverted"))
    return counts.select(F.lit(method).alias("method"), "component", "n_rows", "points_best", "points_worst", "n_inverted",
                         (F.col("n_inverted") > 0).alias("inverted"))


# Inclusive SOFA bands of the long table: (condition, points) checked in order;
# anything else, NULL included, gets the worst band.
RESPIRATORY_BANDS = ((lambda v: v >= 400, 0), (lambda v: v >= 300, 1), (lambda v: v >= 200, 2),
                     (lambda v: v >= 100, 3))
CARDIOVASCULAR_BANDS = ((lambda v: v >= 70, 0), (lambda v: v >= 65, 1))
LIVER_BANDS = ((lambda v: v < 1.2, 0), (lambda v: v < 2.0, 1), (lambda v: v < 6.0, 2),
               (lambda v: v < 12.0, 3))
COAGULATION_BANDS = ((lambda v: v >= 150, 0), (lambda v: v >= 100, 1), (lambda v: v >= 50, 2),
                     (lambda v: v >= 20, 3))
RENAL_BANDS = ((lambda v: v < 1.2, 0), (lambda v: v < 2.0, 1), (lambda v: v < 3.5, 2),
               (lambda v: v < 5.0, 3))
NEUROLOGICAL_BANDS = ((lambda v: v == 15, 0), (lambda v: v >= 13, 1), (lambda v: v >= 10, 2),
                      (lambda v: v >= 6, 3))

LONG_COMPONENTS = (
    ("respiratory", presets.PF_RATIO_CONCEPT_ID, RESPIRATORY_BANDS, 4, "imputed"),
    ("cardiovascular", presets.MAP_CONCEPT[0], CARDIOVASCULAR_BANDS, 2, "derived"),
    ("liver", 3024128, LIVER_BANDS, 4, "imputed"),
    ("coagulation", 3007461, COAGULATION_BANDS, 4, "imputed"),
    ("renal", 3016723, RENAL_BANDS, 4, "imputed"),
    ("neurological", 3007194, NEUROLOGICAL_BANDS, 4, "imputed"),
)


def sofa_long(imputed_long: DataFrame, derived: DataFrame) -> DataFrame:
    """SOFA rows of the clinical score table from long inputs, inclusive bands.

    A window needs a row for all six components; one grouped pass collects
    each component's value and a presence count (in place of a six-way join),
    then keeps windows where every count is positive.  A NULL value falls to
    the worst band.  Components are a nested struct of ``{score, value}``.
    """
    imputed = imputed_long.select("subject_id", "window_start", "concept_id", "value")
    derived_rows = derived.select("subject_id", "window_start", "concept_id", "value") \
        .withColumn("_src", F.lit("derived"))
    rows = imputed.withColumn("_src", F.lit("imputed")).unionByName(derived_rows)
    wanted = F.lit(False)
    for _, cid, _, _, src in LONG_COMPONENTS:
        wanted = wanted | ((F.col("concept_id") == F.lit(cid)) & (F.col("_src") == F.lit(src)))
    aggs = []
    for name, cid, _, _, src in LONG_COMPONENTS:
        hit = (F.col("concept_id") == F.lit(cid)) & (F.col("_src") == F.lit(src))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"{name}_value"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"{name}_n"))
    wide = rows.where(wanted).groupBy("subject_id", "window_start").agg(*aggs)
    present = F.lit(True)
    for name, *_ in LONG_COMPONENTS:
        present = present & (F.col(f"{name}_n") > 0)
    wide = wide.where(present)
    parts, total = {}, None
    for name, _, bands, worst, _ in LONG_COMPONENTS:
        pts = band_points(F.col(f"{name}_value"), bands, worst)
        parts[name] = F.struct(pts.alias("score"), F.col(f"{name}_value").alias("value"))
        total = pts if total is None else total + pts
    return wide.select(
        "subject_id", "window_start",
        F.lit(presets.SOFA_SCORE_ID).cast("bigint").alias("score_id"),
        F.lit(presets.SOFA_SCORE_NAME).alias("score_name"),
        total.cast("int").alias("score_value"),
        risk_class(total, presets.RISK_CLASSES).alias("score_category"),
        F.struct(*[parts[n].alias(n) for n, *_ in LONG_COMPONENTS]).alias("score_components"))


def components_json(scores: DataFrame, column: str = "score_components") -> DataFrame:
    """The nested component struct as JSON text, NULL fields written out."""
    return scores.withColumn(column, F.to_json(F.col(column), {"ignoreNullFields": "false"}))


def sofa_full(df: DataFrame, ventilated: str = "ventilation", urine_24h: str = "urine_24h",
              stay_hours: str = "los_hours") -> DataFrame:
    """Full six-organ SOFA with ventilation, vasopressor dose rates and 24-hour urine.

    Bands follow the published score: respiratory 3 and 4 need ventilation;
    cardiovascular uses MAP and dose rates in µg/kg/min (``dopamine_rate``,
    ``dobutamine_rate``, ``epinephrine_rate``, ``norepinephrine_rate``);
    renal is at least 3 below 500 ml of urine a day and 4 below 200, applied
    only to measured urine after 24 hours of stay.  Inspired oxygen above 1 is
    read as a percentage.  A component without input is NULL and the total
    sums the available ones.
    """
    fio2 = F.when(F.col("fio2") > 1, F.col("fio2") / 100.0).otherwise(F.col("fio2"))
    pf = F.try_divide(F.col("pao2"), F.when(fio2 > 0, fio2))
    vent = F.coalesce(F.col(ventilated) == 1, F.lit(False))
    resp = (F.when(pf.isNull(), F.lit(None))
            .when((pf < 100) & vent, 4).when((pf < 200) & vent, 3)
            .when(pf < 300, 2).when(pf < 400, 1).otherwise(0))
    dop = F.coalesce(F.col("dopamine_rate"), F.lit(0.0))
    dob = F.coalesce(F.col("dobutamine_rate"), F.lit(0.0))
    epi = F.coalesce(F.col("epinephrine_rate"), F.lit(0.0))
    nor = F.coalesce(F.col("norepinephrine_rate"), F.lit(0.0))
    mapv = F.coalesce(F.col("map_measured"), F.col("map_derived")) if "map_derived" in df.columns \
        else F.col("map_measured")
    cardio = (F.when((dop > 15) | (epi > 0.1) | (nor > 0.1), 4)
              .when((dop > 5) | (epi > 0) | (nor > 0), 3)
              .when((dop > 0) | (dob > 0), 2)
              .when(mapv < 70, 1)
              .when(mapv.isNull(), F.lit(None)).otherwise(0))
    bili = F.col("bilirubin")
    liver = F.when(bili.isNull(), F.lit(None)).otherwise(band_points(bili, LIVER_BANDS, 4))
    plt = F.col("platelets")
    coag = F.when(plt.isNull(), F.lit(None)).otherwise(band_points(plt, COAGULATION_BANDS, 4))
    gcs = F.col("gcs_total")
    cns = F.when(gcs.isNull() | (gcs < 3) | (gcs > 15), F.lit(None)) \
        .otherwise(band_points(gcs, NEUROLOGICAL_BANDS, 4))
    crea = F.col("creatinine")
    renal_crea = F.when(crea.isNull(), F.lit(None)).otherwise(band_points(crea, RENAL_BANDS, 4))
    urine_ok = F.col(urine_24h).isNotNull() & (F.col(stay_hours) >= 24)
    renal_urine = F.when(urine_ok & (F.col(urine_24h) < 200), 4) \
        .when(urine_ok & (F.col(urine_24h) < 500), 3)
    renal = F.greatest(renal_crea, renal_urine)
    comps = {"respiratory": resp, "coagulation": coag, "liver": liver,
             "cardiovascular": cardio, "cns": cns, "renal": renal}
    total = None
    for c in comps.values():
        c0 = F.coalesce(c.cast("int"), F.lit(0))
        total = c0 if total is None else total + c0
    out = df.withColumns({f"sofa_{k}": v.cast("int") for k, v in comps.items()})
    return out.withColumn("sofa_score", total.cast("int"))
