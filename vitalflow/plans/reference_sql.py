"""Reference SQL: what the jobs compute, stated as plain SQL over the raw tables.

Each constant is one query in the DuckDB dialect over views named like the
source tables.  They are written the direct way (joins, window functions,
one statement per result) and serve as independent statements of the
expected results in tests; the Spark jobs use different plans.
"""

from __future__ import annotations

from vitalflow import presets

_NAMES = presets.CONCEPT_NAMES


def _in(items) -> str:
    return ", ".join(str(i) for i in items)


def _with(**ctes) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items()) + "\n"


BRONZE_ROWS = f"""
SELECT c.subject_id, c.hadm_id, c.stay_id, c.charttime, c.storetime, c.itemid,
       d.label AS parameter_name, c.value, c.valuenum, c.valueuom,
       FALSE AS warning, FALSE AS error, 'chartevents' AS source_table
FROM chartevents c JOIN d_items d ON c.itemid = d.itemid
WHERE c.itemid IN ({_in(presets.CHART_ITEMS)})
UNION ALL
SELECT l.subject_id, l.hadm_id, CAST(NULL AS BIGINT), l.charttime, l.storetime, l.itemid,
       d.label, l.value, l.valuenum, l.valueuom, FALSE, l.flag = 'abnormal', 'labevents'
FROM labevents l JOIN d_labitems d ON l.itemid = d.itemid
WHERE l.itemid IN ({_in(presets.LAB_ITEMS)})
UNION ALL
SELECT i.subject_id, i.hadm_id, i.stay_id, i.starttime, CAST(NULL AS TIMESTAMP), i.itemid,
       d.label, CAST(i.amount AS VARCHAR), i.amount, i.amountuom, FALSE,
       i.statusdescription = 'Rewritten', 'inputevents'
FROM inputevents i JOIN d_items d ON i.itemid = d.itemid
WHERE i.itemid IN ({_in(presets.INPUT_ITEMS)})
UNION ALL
SELECT o.subject_id, o.hadm_id, o.stay_id, o.charttime, o.storetime, o.itemid,
       d.label, CAST(o.value AS VARCHAR), o.value, o.valueuom, FALSE, FALSE, 'outputevents'
FROM outputevents o JOIN d_items d ON o.itemid = d.itemid
WHERE o.itemid IN ({_in(presets.OUTPUT_ITEMS)})
"""

_CONVERTED = "CASE WHEN b.itemid = 223762 AND b.valueuom = '°F' THEN (b.valuenum - 32) * 5 / 9 ELSE b.valuenum END"

SILVER_ROWS = f"""
SELECT b.subject_id, b.hadm_id, b.stay_id, b.charttime,
       m.target_concept_id AS concept_id, m.target_concept_name AS concept_name,
       {_CONVERTED} AS value,
       CASE WHEN b.itemid = 223762 AND b.valueuom = '°F' THEN '°C' ELSE b.valueuom END AS unit,
       b.error AS is_error,
       COALESCE({_CONVERTED} < l.min_value OR {_CONVERTED} > l.max_value, FALSE) AS is_outlier,
       b.itemid AS source_itemid, b.source_table
FROM bronze b
JOIN parameter_mapping m ON b.itemid = m.source_itemid
LEFT JOIN physiological_limits l ON l.concept_id = m.target_concept_id
WHERE b.valuenum IS NOT NULL
"""

CLEAN_ROWS = f"""
SELECT * FROM silver
WHERE is_outlier = FALSE AND concept_name IN ({", ".join("'" + n + "'" for n in presets.CLEAN_CONCEPT_NAMES)})
"""

_PIVOT_COLUMNS = ",\n       ".join(
    f"AVG(value) FILTER (WHERE concept_id = {cid}) AS {name}" for name, cid in presets.CONCEPT_COLUMNS)

WIDE_ROWS = f"""
SELECT subject_id, charttime,
       {_PIVOT_COLUMNS}
FROM silver
WHERE subject_id IS NOT NULL AND charttime IS NOT NULL
GROUP BY subject_id, charttime
"""


def _window_rows(fn: str, bucket: str = "date_trunc('hour', charttime)", exact: bool = False) -> str:
    if exact:
        cols = ",\n       ".join(f"CAST({fn}(CAST({n} AS DECIMAL(38,18))) AS DOUBLE) AS {n}" for n in _NAMES)
    else:
        cols = ",\n       ".join(f"CAST({fn}({n}) AS DOUBLE) AS {n}" for n in _NAMES)
    return f"""
SELECT subject_id, {bucket} AS time_window,
       {cols}
FROM wide
GROUP BY subject_id, {bucket}
"""


HOURLY_ROWS = _window_rows("AVG")

_BASE = dict(bronze=BRONZE_ROWS, silver=SILVER_ROWS)
_WIDE = dict(_BASE, wide=WIDE_ROWS)
_HOURLY = dict(_WIDE, hourly=HOURLY_ROWS)


def _fill(expr_of) -> str:
    cols = ",\n       ".join(f"{expr_of(n)} AS {n}" for n in _NAMES)
    return f"SELECT subject_id, time_window,\n       {cols}\nFROM hourly"


_W_SUBJECT = "PARTITION BY subject_id ORDER BY time_window"
LOCF_ROWS = _fill(lambda n: f"COALESCE({n}, last_value({n} IGNORE NULLS) OVER ({_W_SUBJECT} "
                            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")
_LOCF = dict(_HOURLY, locf=LOCF_ROWS)

_DERIVED_COLUMNS = """(sbp + 2 * dbp) / 3 AS map_derived,
       CASE WHEN sbp = 0 THEN NULL ELSE heart_rate / sbp END AS shock_index,
       CASE WHEN fio2 = 0 THEN NULL ELSE pao2 / fio2 END AS pf_ratio,
       pao2 / CAST(0.21 AS DOUBLE) AS pf_room_air"""

DERIVED_ROWS = f"SELECT *, {_DERIVED_COLUMNS} FROM locf"

_UNPIVOT_PARTS = "\nUNION ALL\n".join(
    f"SELECT subject_id, time_window AS window_start, CAST({cid} AS BIGINT) AS concept_id, {n} AS value "
    f"FROM locf WHERE {n} IS NOT NULL" for n, cid in presets.CONCEPT_COLUMNS)

IMPUTED_LONG_ROWS = f"""
SELECT u.subject_id, u.window_start, u.concept_id, m.concept_name, u.value
FROM ({_UNPIVOT_PARTS}) u
LEFT JOIN (SELECT target_concept_id AS concept_id, MIN(target_concept_name) AS concept_name
           FROM parameter_mapping GROUP BY target_concept_id) m ON u.concept_id = m.concept_id
"""


def _points(col: str, thresholds, scores, direction: str, valid=None) -> str:
    op = "<" if direction == "below" else ">"
    whens = " ".join(f"WHEN {col} {op} {t} THEN {scores[i + 1]}"
                     for i, t in reversed(list(enumerate(thresholds))))
    expr = f"CASE {whens} ELSE {scores[0]} END"
    if valid:
        expr = f"CASE WHEN {col} < {valid[0]} OR {col} > {valid[1]} THEN NULL ELSE {expr} END"
    return expr


def _score_sql(frame: str, spec: presets.ScoreSpec, columns) -> str:
    """Score ``frame``: skipped components are NULL; table-wide checks as subqueries."""
    comps = {c.name: c for c in spec.components}
    parts, total_terms = {}, []
    for name in spec.component_order:
        c = comps.get(name)
        if c is None or not c.well_formed or c.column not in _frame_columns(frame):
            parts[name] = "CAST(NULL AS INTEGER)"
            continue
        pts = _points(c.column, c.thresholds, c.scores, c.direction, c.valid_range)
        has_values = f"(SELECT COUNT({c.column}) FROM {frame}) > 0"
        has_points = f"(SELECT COUNT({pts}) FROM {frame}) > 0"
        parts[name] = f"CASE WHEN {has_values} THEN {pts} END"
        total_terms.append(f"CASE WHEN {has_values} AND {has_points} THEN {pts} ELSE 0 END")
    total = " + ".join(total_terms) if total_terms else "0"
    comp_cols = ",\n       ".join(f"CAST({parts[n]} AS INTEGER) AS sofa_{n}" for n in spec.component_order)
    return f"""
SELECT {", ".join(columns)},
       CAST(CASE WHEN {total} > {spec.cap} THEN {spec.cap} ELSE {total} END AS INTEGER) AS sofa_score,
       {comp_cols}
FROM {frame}
"""


_FRAME_COLUMNS = {
    "locf": set(_NAMES),
    "derived": set(_NAMES) | {"map_derived", "shock_index", "pf_ratio", "pf_room_air"},
    "median_frame": set(_NAMES) | {"map_derived"},
    "last_frame": set(_NAMES) | {"pf_room_air"},
}


def _frame_columns(frame: str) -> set:
    return _FRAME_COLUMNS[frame]


SCORE_COLUMNS = ["sofa_score", "sofa_respiratory", "sofa_coagulation", "sofa_liver",
                 "sofa_cardiovascular", "sofa_cns", "sofa_renal"]


def _order(columns, extra=SCORE_COLUMNS) -> str:
    return f"SELECT {', '.join([*columns, *extra])} FROM scored"


FORWARD_FILL_COLUMNS = ["subject_id", "time_window", "pf_room_air", "map_derived", "platelets",
                        "bilirubin", "creatinine", "gcs_total"]
DEFAULT_COLUMNS = ["subject_id", "time_window", "map_measured", "bilirubin", "platelets",
                   "creatinine", "gcs_total"]
LAST_VALUE_COLUMNS = ["subject_id", "time_window", "pf_room_air", "map_measured", "platelets",
                      "bilirubin", "creatinine", "gcs_total"]
MEDIAN_COLUMNS = ["subject_id", "hadm_id", "stay_id", "time_window", "gcs_total", "map_derived"]


def _forward_fill_ctes(silver_name: str = "silver") -> dict:
    ctes = dict(_BASE)
    ctes["wide"] = WIDE_ROWS.replace("FROM silver", f"FROM {silver_name}")
    ctes["hourly"] = HOURLY_ROWS
    ctes["locf"] = LOCF_ROWS
    ctes["derived"] = DERIVED_ROWS
    return ctes


def _stay_ctes(silver_name: str = "silver") -> dict:
    cols = ",\n       ".join(f"AVG(value) FILTER (WHERE concept_id = {cid}) AS {n}"
                             for n, cid in presets.CONCEPT_COLUMNS)
    wide = f"""SELECT subject_id, hadm_id, stay_id, charttime,
       {cols}
FROM {silver_name}
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND stay_id IS NOT NULL AND charttime IS NOT NULL
GROUP BY subject_id, hadm_id, stay_id, charttime"""
    med = ",\n       ".join(f"CAST(MEDIAN({n}) AS DOUBLE) AS {n}" for n in _NAMES)
    daily = f"""SELECT subject_id, hadm_id, stay_id, date_trunc('day', charttime) AS time_window,
       {med}
FROM stay_wide GROUP BY subject_id, hadm_id, stay_id, date_trunc('day', charttime)"""
    fill = ",\n       ".join(
        f"COALESCE({n}, MEDIAN({n}) OVER (PARTITION BY subject_id, hadm_id, stay_id)) AS {n}" for n in _NAMES)
    filled = f"SELECT subject_id, hadm_id, stay_id, time_window,\n       {fill}\nFROM stay_daily"
    frame = "SELECT *, (sbp + 2 * dbp) / 3 AS map_derived FROM stay_filled"
    return dict(stay_wide=wide, stay_daily=daily, stay_filled=filled, median_frame=frame)


def _last_value_ctes(silver_name: str = "silver") -> dict:
    ctes = {"wide": WIDE_ROWS.replace("FROM silver", f"FROM {silver_name}"),
            "daily": _window_rows("AVG", "date_trunc('day', charttime)", exact=True)}
    asof = ",\n       ".join(
        f"COALESCE({n}, last_value({n} IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY time_window "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))" + f" AS {n}" for n in _NAMES)
    ctes["asof_daily"] = f"SELECT subject_id, time_window,\n       {asof}\nFROM daily"
    ctes["last_frame"] = "SELECT *, pao2 / CAST(0.21 AS DOUBLE) AS pf_room_air FROM asof_daily"
    return ctes


def _fill_query(expr_of) -> str:
    return _with(**_HOURLY) + _fill(expr_of)


def _tiered_query() -> str:
    l1 = []
    for n in _NAMES:
        if n == "gcs_total":
            l1.append("COALESCE(gcs_total, gcs_eye + gcs_verbal + gcs_motor) AS gcs_total")
        elif n == "pao2":
            l1.append(f"COALESCE(pao2, {_PAO2_EST}) AS pao2")
        else:
            l1.append(n)
    level1 = "SELECT subject_id, time_window, " + ", ".join(l1) + " FROM hourly"
    out = []
    for n in _NAMES:
        e = n
        if n in presets.TIERED_FORWARD:
            e = (f"COALESCE({n}, last_value({n} IGNORE NULLS) OVER ({_W_SUBJECT} "
                 "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")
        if n in presets.TIERED_DEFAULTS:
            e = f"COALESCE({e}, CAST({presets.TIERED_DEFAULTS[n]} AS DOUBLE))"
        out.append(f"{e} AS {n}")
    return _with(**_HOURLY, level1=level1) + "SELECT subject_id, time_window, " + ", ".join(out) + " FROM level1"


_S = "LEAST(spo2 / 100, CAST(0.99 AS DOUBLE))"
_A = f"(11700 / (1 / {_S} - 1))"
_B = f"SQRT(125000 + {_A} * {_A})"
_PAO2_EST = f"CASE WHEN spo2 > 0 THEN CBRT({_B} + {_A}) - CBRT({_B} - {_A}) END"


def _compare_ctes() -> dict:
    ctes = dict(_BASE, clean=CLEAN_ROWS)
    ff = _forward_fill_ctes("clean")
    ctes.update({k: v for k, v in ff.items() if k not in ("bronze", "silver")})
    ctes["ff_scored"] = _score_sql("derived", presets.SOFA_FORWARD_FILL, ["subject_id", "time_window"])
    ctes.update(_stay_ctes("clean"))
    ctes["median_scored"] = _score_sql("median_frame", presets.SOFA_MEDIAN, ["subject_id", "time_window"])
    lv = _last_value_ctes("clean")
    ctes["lv_wide"] = lv.pop("wide")
    lv["daily"] = lv["daily"].replace("FROM wide", "FROM lv_wide")
    ctes.update(lv)
    ctes["lv_scored"] = _score_sql("last_frame", presets.SOFA_LAST_VALUE, ["subject_id", "time_window"])
    cols = ", ".join(["subject_id", "time_window", *SCORE_COLUMNS])
    ctes["compared"] = (f"SELECT 'forward_fill' AS method, {cols} FROM ff_scored UNION ALL "
                        f"SELECT 'median', {cols} FROM median_scored UNION ALL "
                        f"SELECT 'last_value', {cols} FROM lv_scored")
    return ctes


def _describe() -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT method, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM compared" for m in SCORE_COLUMNS)
    return _with(**_compare_ctes(), measures=parts) + """
SELECT method, measure, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS q25, QUANTILE_CONT(v, 0.5) AS q50, QUANTILE_CONT(v, 0.75) AS q75,
       MAX(v) AS max
FROM measures GROUP BY method, measure
"""


def _ff_scored_query(tail: str) -> str:
    ctes = _forward_fill_ctes()
    ctes["scored"] = _score_sql("derived", presets.SOFA_FORWARD_FILL, FORWARD_FILL_COLUMNS[:2] + FORWARD_FILL_COLUMNS[2:])
    return _with(**ctes) + tail


def _profile() -> str:
    cols = [*FORWARD_FILL_COLUMNS[2:], *SCORE_COLUMNS]
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM scored" for c in cols)
    return _ff_scored_query(f"""
SELECT column_name, COUNT(v) AS n_values, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean,
       MEDIAN(v) AS median
FROM ({parts}) GROUP BY column_name
""")


def _plausibility() -> str:
    maxima = " UNION ALL ".join(
        f"SELECT 'max_above', '{c}', (SELECT CAST(MAX({c}) AS DOUBLE) FROM scored), CAST({lim} AS DOUBLE), "
        f"COALESCE((SELECT MAX({c}) FROM scored) > {lim}, FALSE)" for c, lim in presets.PLAUSIBILITY_MAXIMA)
    return _ff_scored_query(f"""
SELECT 'row_count' AS check_name, 'all' AS column_name, CAST((SELECT COUNT(*) FROM scored) AS DOUBLE) AS observed,
       CAST(0 AS DOUBLE) AS limit_value, (SELECT COUNT(*) FROM scored) = 0 AS flagged
UNION ALL
SELECT 'out_of_range', 'gcs_total',
       CAST((SELECT COUNT(*) FROM scored WHERE gcs_total < 3 OR gcs_total > 15) AS DOUBLE), CAST(0 AS DOUBLE),
       (SELECT COUNT(*) FROM scored WHERE gcs_total < 3 OR gcs_total > 15) > 0
UNION ALL
{maxima}
""")


def _default_query() -> str:
    ctes = dict(_LOCF)
    ctes["scored"] = _score_sql("locf", presets.SOFA_DEFAULT, DEFAULT_COLUMNS)
    return _with(**ctes) + _order(DEFAULT_COLUMNS)


def _median_query() -> str:
    ctes = dict(_BASE, **_stay_ctes())
    ctes["scored"] = _score_sql("median_frame", presets.SOFA_MEDIAN, MEDIAN_COLUMNS)
    return _with(**ctes) + _order(MEDIAN_COLUMNS)


def _last_value_query() -> str:
    ctes = dict(_BASE, **_last_value_ctes())
    ctes["scored"] = _score_sql("last_frame", presets.SOFA_LAST_VALUE, LAST_VALUE_COLUMNS)
    return _with(**ctes) + _order(LAST_VALUE_COLUMNS)


BRONZE_REFRESH_ALL = _with(**{"b0": BRONZE_ROWS}) + "SELECT * FROM b0"


def _bronze_one(source: str) -> str:
    return _with(b0=BRONZE_ROWS) + f"SELECT * FROM b0 WHERE source_table = '{source}'"


BRONZE_LOAD_CHARTEVENTS = _bronze_one("chartevents")
BRONZE_LOAD_LABEVENTS = _bronze_one("labevents")
BRONZE_LOAD_INPUTEVENTS = _bronze_one("inputevents")
BRONZE_LOAD_OUTPUTEVENTS = _bronze_one("outputevents")
SILVER_STANDARDIZE = _with(**_BASE) + "SELECT * FROM silver"
SELECT_CLEAN_CONCEPTS = _with(**_BASE, clean=CLEAN_ROWS) + "SELECT * FROM clean"
PIVOT_WIDE = _with(**_WIDE) + "SELECT * FROM wide"
WINDOW_MEAN = _with(**_HOURLY) + "SELECT * FROM hourly"
WINDOW_MEDIAN = _with(**_WIDE, w=_window_rows("MEDIAN")) + "SELECT * FROM w"
WINDOW_MIN = _with(**_WIDE, w=_window_rows("MIN")) + "SELECT * FROM w"
WINDOW_MAX = _with(**_WIDE, w=_window_rows("MAX")) + "SELECT * FROM w"

_PER_CONCEPT_SQL = {"mean": "AVG", "min": "MIN", "max": "MAX", "sum": "SUM", "median": "MEDIAN"}
_BUCKET4 = "time_bucket(INTERVAL '4 hours', charttime, TIMESTAMP '1970-01-01 01:00:00')"
WINDOW_PER_CONCEPT = _with(**_WIDE) + "SELECT subject_id, " + _BUCKET4 + " AS time_window, " + ", ".join(
    f"CAST({_PER_CONCEPT_SQL[presets.PER_CONCEPT_FUNCTIONS[n]]}({n}) AS DOUBLE) AS {n}" for n in _NAMES) \
    + f" FROM wide GROUP BY subject_id, {_BUCKET4}"

IMPUTE_LOCF = _with(**_LOCF) + "SELECT * FROM locf"
IMPUTE_ASOF = _fill_query(lambda n: f"COALESCE({n}, last_value({n} IGNORE NULLS) OVER ({_W_SUBJECT} "
                                    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")
IMPUTE_NOCB = _fill_query(lambda n: f"COALESCE({n}, first_value({n} IGNORE NULLS) OVER ({_W_SUBJECT} "
                                    "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))")
IMPUTE_MEAN = _fill_query(lambda n: f"COALESCE({n}, AVG({n}) OVER (PARTITION BY subject_id))")
IMPUTE_MEDIAN = _fill_query(lambda n: f"COALESCE({n}, MEDIAN({n}) OVER (PARTITION BY subject_id))")
IMPUTE_ZERO = _fill_query(lambda n: f"COALESCE({n}, CAST(0 AS DOUBLE))")
IMPUTE_CONSTANT = _fill_query(lambda n: f"COALESCE({n}, CAST(-1 AS DOUBLE))")
IMPUTE_REMAINING = _fill_query(
    lambda n: f"COALESCE({n}, MEDIAN({n}) OVER (PARTITION BY subject_id), MEDIAN({n}) OVER ())")
IMPUTE_LOCF_UNGROUPED = _fill_query(
    lambda n: f"COALESCE({n}, last_value({n} IGNORE NULLS) OVER (ORDER BY time_window, subject_id "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")
IMPUTE_TIERED = _tiered_query()
IMPUTE_GCS_FROM_SUBSCORES = _with(**_HOURLY) + \
    "SELECT subject_id, time_window, COALESCE(gcs_total, gcs_eye + gcs_verbal + gcs_motor) AS gcs_total FROM hourly"
IMPUTE_PAO2_FROM_SPO2 = _with(**_HOURLY) + \
    f"SELECT subject_id, time_window, COALESCE(pao2, {_PAO2_EST}) AS pao2 FROM hourly"
DERIVE_COLUMNS = _with(**_LOCF) + DERIVED_ROWS
LOS_HOURS = _with(**_HOURLY) + """SELECT subject_id, time_window,
  CAST(date_diff('microsecond', MIN(time_window) OVER (PARTITION BY subject_id), time_window) AS DOUBLE) / 3600000000 AS los_hours
FROM hourly"""
DERIVE_VENTILATION = _with(**_HOURLY) + """SELECT h.subject_id, h.time_window,
  CASE WHEN h.vent_status > 0 OR EXISTS (
      SELECT 1 FROM bronze b WHERE b.itemid = 224688 AND b.subject_id = h.subject_id
        AND date_trunc('hour', b.charttime) = h.time_window AND b.value IS NOT NULL AND trim(b.value) <> '')
  THEN 1 ELSE 0 END AS ventilation
FROM hourly h"""
URINE_24H = _with(**_BASE) + """SELECT u.subject_id, u.charttime, u.value,
  (SELECT SUM(v.value) FROM silver v WHERE v.concept_id = 3014315 AND v.subject_id = u.subject_id
     AND v.charttime > u.charttime - INTERVAL 24 HOURS AND v.charttime <= u.charttime) AS urine_24h
FROM silver u WHERE u.concept_id = 3014315"""
UNPIVOT_LONG = _with(**_LOCF) + IMPUTED_LONG_ROWS

GOLD_DERIVED_PARAMETERS = _with(**_LOCF, imputed=IMPUTED_LONG_ROWS) + """
SELECT s.subject_id, s.window_start, CAST(37168599 AS BIGINT) AS concept_id,
       'Mean arterial pressure' AS concept_name, (s.value + 2 * d.value) / 3 AS value, 'mmHg' AS unit,
       TRUE AS is_derived, 'MAP = (SBP + 2*DBP) / 3' AS derivation_method
FROM imputed s JOIN imputed d ON s.subject_id = d.subject_id AND s.window_start = d.window_start
WHERE s.concept_id = 3004249 AND d.concept_id = 3012888
UNION ALL
SELECT h.subject_id, h.window_start, CAST(4141365 AS BIGINT), 'Shock index', h.value / s.value,
       CAST(NULL AS VARCHAR), TRUE, 'Shock index = Heart rate / Systolic blood pressure'
FROM imputed h JOIN imputed s ON h.subject_id = s.subject_id AND h.window_start = s.window_start
WHERE h.concept_id = 3027598 AND s.concept_id = 3004249 AND s.value > 0
"""

GOLD_DAILY_STATS = _with(**_LOCF, imputed=IMPUTED_LONG_ROWS) + """
SELECT subject_id, date_trunc('day', window_start) AS window_start,
       date_trunc('day', window_start) + INTERVAL 1 DAY AS window_end, concept_id,
       MIN(concept_name) AS concept_name, MIN(value) AS min_value, MAX(value) AS max_value,
       AVG(value) AS mean_value, MEDIAN(value) AS median_value, STDDEV_SAMP(value) AS std_dev,
       COUNT(value) AS count, '1 day' AS aggregation_window
FROM imputed GROUP BY subject_id, date_trunc('day', window_start), concept_id
"""

GOLD_RUN_FORWARD_FILL = _ff_scored_query(_order(FORWARD_FILL_COLUMNS))
GOLD_RUN_DEFAULT = _default_query()
GOLD_RUN_MEDIAN = _median_query()
GOLD_RUN_LAST_VALUE = _last_value_query()
LAYERED_REFRESH = GOLD_RUN_DEFAULT
COMPARE_METHODS = _with(**_compare_ctes()) + "SELECT * FROM compared"
DESCRIBE_SCORES = _describe()
SCORE_HISTOGRAM = _with(**_compare_ctes()) + \
    "SELECT method, sofa_score, COUNT(*) AS n_rows FROM compared WHERE sofa_score IS NOT NULL GROUP BY method, sofa_score"
TOP_SUBJECT = _ff_scored_query(
    "SELECT subject_id, COUNT(*) AS n_rows FROM scored GROUP BY subject_id ORDER BY n_rows DESC, subject_id LIMIT 1")
SUBJECT_TIMELINE = _with(**_compare_ctes()) + """SELECT * FROM compared WHERE subject_id = (
  SELECT subject_id FROM ff_scored GROUP BY subject_id ORDER BY COUNT(*) DESC, subject_id LIMIT 1)
ORDER BY method, time_window"""
PROFILE_COLUMNS = _profile()
PLAUSIBILITY_REPORT = _plausibility()
HIGH_SCORE_AUDIT = _ff_scored_query("""SELECT subject_id, time_window, sofa_score,
  (SELECT COUNT(*) FROM scored WHERE sofa_score > 15) AS n_above_15
FROM scored WHERE sofa_score > 15 ORDER BY subject_id, time_window LIMIT 5""")
EXPORT_RESULTS_CSV = _with(**_compare_ctes()) + \
    "SELECT method, COUNT(*) AS rows_written FROM compared GROUP BY method"

VALIDATE_BRONZE_CONSTRAINTS = _with(b=BRONZE_ROWS) + """
SELECT 'not_null' AS rule, 'subject_id' AS column_name, COUNT(*) FILTER (WHERE subject_id IS NULL) AS violations FROM b
UNION ALL SELECT 'not_null', 'charttime', COUNT(*) FILTER (WHERE charttime IS NULL) FROM b
UNION ALL SELECT 'not_null', 'itemid', COUNT(*) FILTER (WHERE itemid IS NULL) FROM b
UNION ALL SELECT 'not_null', 'parameter_name', COUNT(*) FILTER (WHERE parameter_name IS NULL) FROM b
UNION ALL SELECT 'not_null', 'source_table', COUNT(*) FILTER (WHERE source_table IS NULL) FROM b
UNION ALL SELECT 'max_length', 'parameter_name', COUNT(*) FILTER (WHERE length(parameter_name) > 255) FROM b
UNION ALL SELECT 'max_length', 'valueuom', COUNT(*) FILTER (WHERE length(valueuom) > 50) FROM b
UNION ALL SELECT 'max_length', 'source_table', COUNT(*) FILTER (WHERE length(source_table) > 50) FROM b
UNION ALL SELECT 'duplicate_load_key', 'subject_id,charttime,itemid,source_table',
  (SELECT COUNT(*) FROM b) - (SELECT COUNT(*) FROM (SELECT DISTINCT subject_id, charttime, itemid, source_table FROM b))
"""
FIRST_N_PER_ITEM = _with(b=BRONZE_ROWS) + """SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY itemid ORDER BY charttime NULLS FIRST, subject_id NULLS FIRST,
      hadm_id NULLS FIRST, stay_id NULLS FIRST, storetime NULLS FIRST, parameter_name NULLS FIRST,
      value NULLS FIRST, valuenum NULLS FIRST, valueuom NULLS FIRST, warning NULLS FIRST, error NULLS FIRST,
      source_table NULLS FIRST) AS INTEGER) AS rn FROM b) WHERE rn <= 10"""
COERCE_NUMERIC = _with(b=BRONZE_ROWS) + r"""SELECT subject_id, charttime, itemid, source_table, value, valuenum,
  CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(value) AS DOUBLE) END AS value_numeric
FROM b"""
SILVER_SEED_DIMENSIONS = "SELECT * FROM parameter_mapping"
MASK_OUTLIERS = _with(**_BASE) + """SELECT s.subject_id, s.hadm_id, s.stay_id, s.charttime, s.concept_id, s.concept_name,
  CASE WHEN l.concept_id IS NOT NULL AND (s.value < l.min_value OR s.value > l.max_value) THEN NULL ELSE s.value END AS value,
  s.unit, s.is_error, s.is_outlier, s.source_itemid, s.source_table
FROM silver s LEFT JOIN physiological_limits l ON s.concept_id = l.concept_id AND l.concept_id <> 3019550"""
DISTINCT_CONCEPTS = _with(**_BASE, clean=CLEAN_ROWS) + """SELECT concept_id, MIN(concept_name) AS concept_name,
  COUNT(*) AS n_rows, COUNT(DISTINCT subject_id) AS n_subjects FROM clean GROUP BY concept_id"""
CONCEPT_COVERAGE = _with(**_BASE, clean=CLEAN_ROWS) + "SELECT e.category, e.concept_name, EXISTS (SELECT 1 FROM clean c WHERE c.concept_name = e.concept_name) AS present FROM (VALUES " + \
    ", ".join(f"('{cat}', '{n}')" for cat, names in presets.CONCEPT_CATEGORIES for n in names) + \
    ") e(category, concept_name)"
OUTLIER_RATE_BY_CONCEPT = _with(**_BASE) + """SELECT concept_id, source_table, MIN(concept_name) AS concept_name,
  COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE is_outlier) AS n_outliers,
  CAST(COUNT(*) FILTER (WHERE is_outlier) AS DOUBLE) / COUNT(*) AS outlier_fraction
FROM silver GROUP BY concept_id, source_table"""
COUNT_ROWS = _with(**_BASE) + """
SELECT 'patients' AS table_name, COUNT(*) AS row_count FROM patients
UNION ALL SELECT 'admissions', COUNT(*) FROM admissions
UNION ALL SELECT 'chartevents', COUNT(*) FROM chartevents
UNION ALL SELECT 'labevents', COUNT(*) FROM labevents
UNION ALL SELECT 'inputevents', COUNT(*) FROM inputevents
UNION ALL SELECT 'outputevents', COUNT(*) FROM outputevents
UNION ALL SELECT 'bronze', COUNT(*) FROM bronze
UNION ALL SELECT 'silver', COUNT(*) FROM silver"""
JOIN_WINDOW_RANGE = _with(**_BASE) + """SELECT s.subject_id, s.charttime, s.concept_id, s.value, s.source_table,
  s.hadm_id, a.hadm_id AS window_hadm_id, a.admittime, a.dischtime
FROM silver s JOIN admissions a ON s.subject_id = a.subject_id AND a.admittime <= s.charttime AND s.charttime < a.dischtime"""
JOIN_ADMISSIONS = """SELECT a.subject_id, p.gender, p.anchor_age, p.anchor_year, a.hadm_id, a.admittime, a.dischtime,
  a.admission_type FROM admissions a JOIN patients p ON a.subject_id = p.subject_id"""
ADMISSIONS_PER_PATIENT = """SELECT subject_id, COUNT(*) AS n_admissions FROM admissions GROUP BY subject_id
ORDER BY n_admissions DESC, subject_id"""
PREVIEW_ROWS = _with(**_BASE) + """SELECT * FROM silver ORDER BY subject_id NULLS FIRST, charttime NULLS FIRST,
  concept_id NULLS FIRST, hadm_id NULLS FIRST, stay_id NULLS FIRST, concept_name NULLS FIRST, value NULLS FIRST,
  unit NULLS FIRST, is_error NULLS FIRST, is_outlier NULLS FIRST, source_itemid NULLS FIRST,
  source_table NULLS FIRST LIMIT 10"""

FLUID_BALANCE_DAILY = _with(**_BASE) + f""", given AS (
SELECT subject_id, stay_id, amount, starttime, endtime, CAST(starttime AS DATE) + CAST(k AS INTEGER) AS day
FROM inputevents, range(0, 4000) days(k)
WHERE lower(amountuom) = 'ml' AND statusdescription <> 'Rewritten'
  AND (k = 0 OR CAST(starttime AS DATE) + CAST(k AS INTEGER) < endtime)
), moved AS (
SELECT subject_id, stay_id, day, CASE WHEN endtime > starttime THEN amount
  * (epoch_us(LEAST(endtime, CAST(day + 1 AS TIMESTAMP))) - epoch_us(GREATEST(starttime, CAST(day AS TIMESTAMP))))
  / (epoch_us(endtime) - epoch_us(starttime)) ELSE amount END AS intake, 0 AS output FROM given
UNION ALL
SELECT subject_id, stay_id, CAST(charttime AS DATE), 0, value FROM outputevents
WHERE lower(valueuom) = 'ml' AND NOT (itemid IN ({_in(presets.OUTPUT_ITEMS)}) AND EXISTS (
  SELECT 1 FROM physiological_limits WHERE concept_id = {presets.URINE_CONCEPT_ID}
  AND value NOT BETWEEN min_value AND max_value))
), daily AS (
SELECT subject_id, stay_id, day, SUM(intake) AS intake_ml, SUM(output) AS output_ml FROM moved GROUP BY ALL
)
SELECT *, intake_ml - output_ml AS balance_ml,
  SUM(intake_ml - output_ml) OVER (PARTITION BY subject_id, stay_id ORDER BY day) AS cumulative_ml,
  (SELECT AVG(s.value) FROM silver s WHERE s.concept_id = {presets.MAP_CONCEPT[0]} AND NOT s.is_outlier
   AND s.subject_id = d.subject_id AND s.stay_id = d.stay_id AND CAST(s.charttime AS DATE) = d.day) AS mean_map
FROM daily d"""

DRUG_EFFECT_ON_VITALS = _with(**_BASE) + f""", segments AS (
SELECT * FROM inputevents WHERE itemid IN ({_in(presets.INPUT_ITEMS)}) AND statusdescription <> 'Rewritten'
), starts AS (
SELECT DISTINCT subject_id, stay_id, itemid, starttime FROM segments s WHERE NOT EXISTS (
  SELECT 1 FROM segments e WHERE e.subject_id = s.subject_id AND e.stay_id = s.stay_id AND e.itemid = s.itemid
  AND e.starttime < s.starttime AND e.endtime >= s.starttime)
), each_start AS (
SELECT t.stay_id, t.itemid, t.starttime, v.concept_id,
  AVG(v.value) FILTER (v.charttime < t.starttime) AS before, AVG(v.value) FILTER (v.charttime >= t.starttime) AS after
FROM starts t JOIN silver v ON v.subject_id = t.subject_id AND v.charttime >= t.starttime - INTERVAL 1 HOUR
  AND v.charttime < t.starttime + INTERVAL 1 HOUR
WHERE NOT v.is_outlier AND v.concept_id IN ({_in(presets.VITAL_CONCEPT_IDS)})
GROUP BY t.subject_id, t.stay_id, t.itemid, t.starttime, v.concept_id
)
SELECT itemid, concept_id, COUNT(*) AS n_starts, AVG(before) AS mean_before, AVG(after) AS mean_after,
  AVG(after) - AVG(before) AS mean_change
FROM each_start WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY itemid, concept_id"""


def _skipped(method: str, result: str, *items: tuple) -> str:
    """Rows of the skip report for one run: kind, item, its column in the result if any, and a known reason."""
    rows = "\nUNION ALL\n".join(
        f"SELECT '{kind}' AS kind, '{item}' AS item, COUNT(*) AS n_rows, {f'COUNT({column})' if column else '0'} AS n_values, "
        f"{f'{reason!r}' if reason else 'NULL'} AS known FROM result" for kind, item, column, reason in items)
    return f"""SELECT '{method}' AS method, kind, item, n_rows, n_values, known IS NOT NULL OR n_values = 0 AS skipped,
  COALESCE(known, CASE WHEN n_values = 0 THEN 'no values' END) AS reason
FROM (WITH result AS ({result}) {rows})"""


_LAB_PARTS = tuple(("component", item, column, None) for item, column in (
    ("coagulation", "platelets"), ("liver", "bilirubin"), ("renal", "creatinine"), ("cns", "gcs_total")))
SCORE_SKIP_REPORT = "\nUNION ALL\n".join((
    _skipped("default", GOLD_RUN_DEFAULT, *_LAB_PARTS, ("component", "respiratory", None, None),
             ("component", "cardiovascular", "map_measured", None),
             *[("formula", f, None, "unreadable formula") for f in ("map_derived", "shock_index", "pf_ratio")]),
    _skipped("forward_fill", GOLD_RUN_FORWARD_FILL, *_LAB_PARTS, ("component", "respiratory", "pf_room_air", None),
             ("component", "cardiovascular", "map_derived", "malformed list"),
             ("formula", "pf_room_air", "pf_room_air", None), ("formula", "map_derived", "map_derived", None)),
    _skipped("median", GOLD_RUN_MEDIAN, *[(k, i, None, r) for k, i, _, r in _LAB_PARTS[:3]], _LAB_PARTS[3],
             ("component", "respiratory", None, None), ("component", "cardiovascular", "map_derived", "malformed list"),
             ("formula", "pf_room_air", None, None), ("formula", "map_derived", "map_derived", None)),
    _skipped("last_value", GOLD_RUN_LAST_VALUE, *_LAB_PARTS, ("component", "respiratory", "pf_room_air", None),
             ("component", "cardiovascular", "map_measured", None), ("formula", "pf_room_air", "pf_room_air", None))))

_RUNS = (("default", GOLD_RUN_DEFAULT, "map_measured"), ("forward_fill", GOLD_RUN_FORWARD_FILL, "map_derived"),
         ("median", GOLD_RUN_MEDIAN, None), ("last_value", GOLD_RUN_LAST_VALUE, "map_measured"))


def _values_and_points(method: str, result: str, pressure: str | None) -> str:
    """Value, counted up as it gets better, and points of every component of one run."""
    columns = {"cns": "gcs_total"} if pressure is None else {
        "cns": "gcs_total", "coagulation": "platelets", "liver": "-bilirubin", "renal": "-creatinine", "cardiovascular": pressure}
    if method in ("forward_fill", "last_value"):
        columns["respiratory"] = "pf_room_air"
    rows = " UNION ALL ".join(f"SELECT '{name}' AS component, {value} AS good, sofa_{name} AS points FROM result"
                              for name, value in columns.items())
    return f"SELECT '{method}' AS method, * FROM (WITH result AS ({result}) {rows}) WHERE good IS NOT NULL AND points IS NOT NULL"


SCORE_DIRECTION_WARNINGS = "WITH r AS (" + "\nUNION ALL\n".join(_values_and_points(*run) for run in _RUNS) + """),
levels AS (SELECT DISTINCT method, component, good, points FROM r)
SELECT method, component, COUNT(*) AS n_rows, arg_max(points, good) AS points_best, arg_min(points, good) AS points_worst,
  COUNT(*) FILTER (WHERE beaten) AS n_inverted, COUNT(*) FILTER (WHERE beaten) > 0 AS inverted
FROM (SELECT r.*, EXISTS (SELECT 1 FROM levels l WHERE l.method = r.method AND l.component = r.component
                          AND l.good > r.good AND l.points > r.points) AS beaten FROM r)
GROUP BY method, component"""

HYPOTENSION_BURDEN = _with(**_BASE) + f""", readings AS (
SELECT subject_id, stay_id, charttime AS t, AVG(value) AS v FROM silver
WHERE concept_id = {presets.MAP_CONCEPT[0]} AND NOT is_outlier AND stay_id IS NOT NULL GROUP BY ALL
), held AS (
SELECT *, CASE WHEN LEAD(t) OVER w IS NULL THEN 0 ELSE LEAST(epoch_us(LEAD(t) OVER w) - epoch_us(t), 7200000000) / 3600000000 END AS h,
  COALESCE(v < 65 AND LAG(v) OVER w < 65 AND t - LAG(t) OVER w <= INTERVAL 2 HOUR, FALSE) AS goes_on
FROM readings WINDOW w AS (PARTITION BY subject_id, stay_id ORDER BY t)
), numbered AS (
SELECT *, COUNT(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY subject_id, stay_id ORDER BY t) AS spell FROM held
), spells AS (
SELECT subject_id, stay_id, SUM(h) AS h FROM numbered WHERE v < 65 GROUP BY subject_id, stay_id, spell
)
SELECT subject_id, stay_id, SUM(h) AS monitored_hours, COALESCE(SUM(h) FILTER (WHERE v < 65), 0) AS low_hours,
  COALESCE((SELECT MAX(s.h) FROM spells s WHERE s.subject_id = n.subject_id AND s.stay_id = n.stay_id), 0) AS longest_low_hours,
  COALESCE(SUM((65 - v) * h) FILTER (WHERE v < 65), 0) AS deficit, CASE WHEN SUM(h) > 0 THEN SUM(v * h) / SUM(h) END AS mean_map,
  (SELECT median(r.value) FROM silver r JOIN held l ON l.subject_id = r.subject_id AND l.stay_id = r.stay_id
   WHERE r.concept_id = {presets.HEART_RATE_CONCEPT_ID} AND l.v < 65 AND r.charttime >= l.t
   AND epoch_us(r.charttime) < epoch_us(l.t) + l.h * 3600000000
   AND r.subject_id = n.subject_id AND r.stay_id = n.stay_id) AS low_heart_rate
FROM numbered n GROUP BY subject_id, stay_id"""

KIDNEY_INJURY_STAGES = _with(**_BASE) + f""", c AS (
SELECT subject_id, charttime, MAX(value) AS creatinine, CAST(MAX(value) AS DECIMAL(18,4)) AS v FROM silver
WHERE concept_id = {presets.CREATININE_CONCEPT_ID} AND NOT is_outlier GROUP BY ALL
), lows AS (
SELECT a.subject_id, a.charttime, a.creatinine, a.v, MIN(b.v) AS week,
  MIN(b.v) FILTER (WHERE b.charttime >= a.charttime - INTERVAL 48 HOUR) AS days
FROM c a JOIN c b ON a.subject_id = b.subject_id AND b.charttime BETWEEN a.charttime - INTERVAL 7 DAY AND a.charttime GROUP BY ALL
), staged AS (
SELECT *, CASE WHEN v >= 3 * week OR (v >= 4 AND (v >= 1.5 * week OR v - days >= 0.3)) THEN 3 WHEN v >= 2 * week THEN 2
  WHEN v >= 1.5 * week OR v - days >= 0.3 THEN 1 ELSE 0 END AS stage FROM lows
)
SELECT subject_id, charttime, creatinine, CAST(week AS DOUBLE) AS baseline, stage,
  stage > 0 AND (LAG(stage) OVER w IS NULL OR LAG(stage) OVER w = 0 OR charttime - LAG(charttime) OVER w > INTERVAL 7 DAY) AS new_injury
FROM staged WINDOW w AS (PARTITION BY subject_id ORDER BY charttime)"""


def _fates(source: str, dictionary: str, items, value: str, unit: str) -> str:
    return f"""SELECT '{source}' AS source_table, e.itemid, d.label, CASE
  WHEN e.itemid NOT IN ({_in(items)}) OR d.itemid IS NULL THEN 'not_loaded' WHEN e.{value} IS NULL THEN 'no_number'
  WHEN m.source_itemid IS NULL THEN 'unmapped'
  WHEN CASE WHEN e.itemid = 223762 AND e.{unit} = '°F' THEN (e.{value} - 32) * 5 / 9 ELSE e.{value} END
       NOT BETWEEN l.min_value AND l.max_value THEN 'outlier' ELSE 'clean' END AS fate
FROM {source} e LEFT JOIN {dictionary} d ON d.itemid = e.itemid LEFT JOIN parameter_mapping m ON m.source_itemid = e.itemid
LEFT JOIN physiological_limits l ON l.concept_id = m.target_concept_id"""


LAYER_RECONCILIATION = "WITH f AS (" + "\nUNION ALL\n".join((
    _fates("chartevents", "d_items", presets.CHART_ITEMS, "valuenum", "valueuom"),
    _fates("labevents", "d_labitems", presets.LAB_ITEMS, "valuenum", "valueuom"),
    _fates("inputevents", "d_items", presets.INPUT_ITEMS, "amount", "amountuom"),
    _fates("outputevents", "d_items", presets.OUTPUT_ITEMS, "value", "valueuom"))) + """)
SELECT source_table, itemid, label, COUNT(*) AS n_source,
  """ + ", ".join(f"COUNT(*) FILTER (WHERE fate = '{f}') AS n_{f}" for f in ("not_loaded", "no_number", "unmapped", "outlier", "clean")) + """
FROM f GROUP BY source_table, itemid, label"""

# Query name -> reference SQL of its result.
BY_QUERY = {
    "bronze_load_chartevents": BRONZE_LOAD_CHARTEVENTS,
    "bronze_load_labevents": BRONZE_LOAD_LABEVENTS,
    "bronze_load_inputevents": BRONZE_LOAD_INPUTEVENTS,
    "bronze_load_outputevents": BRONZE_LOAD_OUTPUTEVENTS,
    "bronze_refresh_all": BRONZE_REFRESH_ALL,
    "validate_bronze_constraints": VALIDATE_BRONZE_CONSTRAINTS,
    "first_n_per_item": FIRST_N_PER_ITEM,
    "coerce_numeric": COERCE_NUMERIC,
    "silver_seed_dimensions": SILVER_SEED_DIMENSIONS,
    "silver_standardize": SILVER_STANDARDIZE,
    "select_clean_concepts": SELECT_CLEAN_CONCEPTS,
    "mask_outliers": MASK_OUTLIERS,
    "preview_rows": PREVIEW_ROWS,
    "distinct_concepts": DISTINCT_CONCEPTS,
    "concept_coverage": CONCEPT_COVERAGE,
    "outlier_rate_by_concept": OUTLIER_RATE_BY_CONCEPT,
    "count_rows": COUNT_ROWS,
    "join_window_range": JOIN_WINDOW_RANGE,
    "pivot_wide": PIVOT_WIDE,
    "window_mean": WINDOW_MEAN,
    "window_median": WINDOW_MEDIAN,
    "window_min": WINDOW_MIN,
    "window_max": WINDOW_MAX,
    "window_per_concept": WINDOW_PER_CONCEPT,
    "impute_locf": IMPUTE_LOCF,
    "impute_nocb": IMPUTE_NOCB,
    "impute_asof": IMPUTE_ASOF,
    "impute_mean": IMPUTE_MEAN,
    "impute_median": IMPUTE_MEDIAN,
    "impute_zero": IMPUTE_ZERO,
    "impute_constant": IMPUTE_CONSTANT,
    "impute_remaining": IMPUTE_REMAINING,
    "impute_locf_ungrouped": IMPUTE_LOCF_UNGROUPED,
    "impute_tiered": IMPUTE_TIERED,
    "impute_gcs_from_subscores": IMPUTE_GCS_FROM_SUBSCORES,
    "impute_pao2_from_spo2": IMPUTE_PAO2_FROM_SPO2,
    "derive_columns": DERIVE_COLUMNS,
    "derive_ventilation": DERIVE_VENTILATION,
    "urine_24h": URINE_24H,
    "los_hours": LOS_HOURS,
    "unpivot_long": UNPIVOT_LONG,
    "gold_derived_parameters": GOLD_DERIVED_PARAMETERS,
    "gold_daily_stats": GOLD_DAILY_STATS,
    "gold_run_default": GOLD_RUN_DEFAULT,
    "gold_run_forward_fill": GOLD_RUN_FORWARD_FILL,
    "gold_run_median": GOLD_RUN_MEDIAN,
    "gold_run_last_value": GOLD_RUN_LAST_VALUE,
    "layered_refresh": LAYERED_REFRESH,
    "compare_methods": COMPARE_METHODS,
    "describe_scores": DESCRIBE_SCORES,
    "score_histogram": SCORE_HISTOGRAM,
    "top_subject": TOP_SUBJECT,
    "subject_timeline": SUBJECT_TIMELINE,
    "profile_columns": PROFILE_COLUMNS,
    "plausibility_report": PLAUSIBILITY_REPORT,
    "high_score_audit": HIGH_SCORE_AUDIT,
    "export_results_csv": EXPORT_RESULTS_CSV,
    "join_admissions": JOIN_ADMISSIONS,
    "admissions_per_patient": ADMISSIONS_PER_PATIENT,
    "score_skip_report": SCORE_SKIP_REPORT,
    "fluid_balance_daily": FLUID_BALANCE_DAILY,
    "drug_effect_on_vitals": DRUG_EFFECT_ON_VITALS,
    "score_direction_warnings": SCORE_DIRECTION_WARNINGS,
    "hypotension_burden": HYPOTENSION_BURDEN,
    "kidney_injury_stages": KIDNEY_INJURY_STAGES,
    "layer_reconciliation": LAYER_RECONCILIATION,
}

STREAM_BRONZE_INGEST = BRONZE_REFRESH_ALL
STREAM_SILVER_STANDARDIZE = SILVER_STANDARDIZE
STREAM_HOURLY_VITALS = _with(**_BASE) + """SELECT subject_id, concept_id, date_trunc('hour', charttime) AS time_window,
  COUNT(*) AS n_rows, AVG(value) AS mean_value
FROM silver GROUP BY subject_id, concept_id, date_trunc('hour', charttime)"""
STREAM_SHOCK_ALERTS = _with(**_BASE) + f""", sides AS (
SELECT subject_id, charttime, concept_id, AVG(value) AS v FROM silver
WHERE NOT is_outlier AND concept_id IN ({presets.HEART_RATE_CONCEPT_ID}, {presets.SBP_CONCEPT_ID}) GROUP BY ALL
), readings AS (
SELECT h.subject_id, h.charttime, h.v / s.v AS i FROM sides h JOIN sides s ON h.subject_id = s.subject_id AND h.charttime = s.charttime
WHERE h.concept_id = {presets.HEART_RATE_CONCEPT_ID} AND s.concept_id = {presets.SBP_CONCEPT_ID}
), high AS (
SELECT *, NOT COALESCE(LAG(i) OVER w > 1 AND charttime - LAG(charttime) OVER w <= INTERVAL 2 HOUR, FALSE) AS starts
FROM readings WINDOW w AS (PARTITION BY subject_id ORDER BY charttime)
), runs AS (
SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY subject_id ORDER BY charttime) AS run FROM high
)
SELECT subject_id, MIN(charttime) AS alert_start, MAX(charttime) AS alert_end, COUNT(*) AS n_readings, median(i) AS median_index
FROM runs WHERE i > 1 GROUP BY subject_id, run HAVING COUNT(*) >= 3"""
BY_QUERY.update({
    "stream_shock_alerts": STREAM_SHOCK_ALERTS,
    "stream_silver_standardize": STREAM_SILVER_STANDARDIZE,
    "stream_hourly_vitals": STREAM_HOURLY_VITALS,
})

_SOFA_INPUTS = dict(_LOCF, imputed=IMPUTED_LONG_ROWS)
SOFA_LONG = _with(**_SOFA_INPUTS) + """,
pf AS (SELECT subject_id, time_window AS window_start, pao2 / CASE WHEN fio2 > 1 THEN fio2 / 100 WHEN fio2 > 0 THEN fio2 ELSE CAST(0.21 AS DOUBLE) END AS value
       FROM locf WHERE pao2 IS NOT NULL),
mp AS (SELECT s.subject_id, s.window_start, (s.value + 2 * d.value) / 3 AS value FROM imputed s JOIN imputed d
       ON s.subject_id = d.subject_id AND s.window_start = d.window_start WHERE s.concept_id = 3004249 AND d.concept_id = 3012888),
rc AS (SELECT subject_id, window_start, value, CASE WHEN value >= 400 THEN 0 WHEN value >= 300 THEN 1 WHEN value >= 200 THEN 2 WHEN value >= 100 THEN 3 ELSE 4 END AS score FROM pf),
cc AS (SELECT subject_id, window_start, value, CASE WHEN value >= 70 THEN 0 WHEN value >= 65 THEN 1 ELSE 2 END AS score FROM mp),
lc AS (SELECT subject_id, window_start, value, CASE WHEN value < 1.2 THEN 0 WHEN value < 2.0 THEN 1 WHEN value < 6.0 THEN 2 WHEN value < 12.0 THEN 3 ELSE 4 END AS score FROM imputed WHERE concept_id = 3024128),
coc AS (SELECT subject_id, window_start, value, CASE WHEN value >= 150 THEN 0 WHEN value >= 100 THEN 1 WHEN value >= 50 THEN 2 WHEN value >= 20 THEN 3 ELSE 4 END AS score FROM imputed WHERE concept_id = 3007461),
rec AS (SELECT subject_id, window_start, value, CASE WHEN value < 1.2 THEN 0 WHEN value < 2.0 THEN 1 WHEN value < 3.5 THEN 2 WHEN value < 5.0 THEN 3 ELSE 4 END AS score FROM imputed WHERE concept_id = 3016723),
nc AS (SELECT subject_id, window_start, value, CASE WHEN value = 15 THEN 0 WHEN value >= 13 THEN 1 WHEN value >= 10 THEN 2 WHEN value >= 6 THEN 3 ELSE 4 END AS score FROM imputed WHERE concept_id = 3007194)
SELECT rc.subject_id, rc.window_start, CAST(4296653 AS BIGINT) AS score_id,
       'Sequential Organ Failure Assessment Score' AS score_name,
       CAST(rc.score + cc.score + lc.score + coc.score + rec.score + nc.score AS INTEGER) AS score_value,
       CASE WHEN rc.score + cc.score + lc.score + coc.score + rec.score + nc.score >= 10 THEN 'High risk'
            WHEN rc.score + cc.score + lc.score + coc.score + rec.score + nc.score >= 6 THEN 'Medium risk'
            ELSE 'Low risk' END AS score_category,
       CAST(to_json({'respiratory': {'score': rc.score, 'value': rc.value},
                     'cardiovascular': {'score': cc.score, 'value': cc.value},
                     'liver': {'score': lc.score, 'value': lc.value},
                     'coagulation': {'score': coc.score, 'value': coc.value},
                     'renal': {'score': rec.score, 'value': rec.value},
                     'neurological': {'score': nc.score, 'value': nc.value}}) AS VARCHAR) AS score_components
FROM rc JOIN cc ON rc.subject_id = cc.subject_id AND rc.window_start = cc.window_start
JOIN lc ON rc.subject_id = lc.subject_id AND rc.window_start = lc.window_start
JOIN coc ON rc.subject_id = coc.subject_id AND rc.window_start = coc.window_start
JOIN rec ON rc.subject_id = rec.subject_id AND rc.window_start = rec.window_start
JOIN nc ON rc.subject_id = nc.subject_id AND rc.window_start = nc.window_start
"""
BY_QUERY["sofa_long"] = SOFA_LONG
