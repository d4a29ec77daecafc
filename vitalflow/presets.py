"""Clinical constants: extraction allowlists, the concept vocabulary, score tables.

Everything here is plain data.  Operators take these values as arguments, so a
caller can pass their own lists instead; the values below are sample content,
not a validated clinical vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# --- Bronze extraction allowlists (item ids kept from each raw source) -------

# Charted vital signs and ventilator settings.
CHART_ITEMS = (
    220045, 220050, 220179, 220180, 223761, 223762, 220210, 220277, 220339, 227428,
    220074, 220739, 223900, 223901, 224688, 224690, 224687, 224684, 224685, 224696,
    223835, 224695, 224738, 224700,
)
# Laboratory results.
LAB_ITEMS = (
    50912, 50971, 50983, 50885, 50883, 51006, 50802, 50821, 50818, 50820,
    50809, 50811, 51222, 51300, 51301, 51265, 50878, 50861, 51250, 51139,
    51288, 51116, 51196, 51275,
)
# Vasopressor, sedative and anaesthetic infusions.
INPUT_ITEMS = (
    221906, 221289, 221662, 221668, 221828, 221744, 222315, 221749, 222168, 221712,
    221372, 221261,
)
# Urine output (catheter, void, other route).
OUTPUT_ITEMS = (226559, 226560, 226561)

# --- Concept vocabulary of the wide frame ------------------------------------

# Wide-frame column name -> standard concept id, in column order.
CONCEPT_COLUMNS = (
    ("heart_rate", 3027598),
    ("sbp", 3004249),
    ("dbp", 3012888),
    ("map_measured", 37168599),
    ("spo2", 4020553),
    ("temperature", 45771331),
    ("resp_rate", 4313591),
    ("gcs_total", 3007194),
    ("gcs_verbal", 3009094),
    ("gcs_motor", 3008223),
    ("gcs_eye", 3016335),
    ("vent_status", 4224130),
    ("creatinine", 3016723),
    ("bilirubin", 3024128),
    ("pao2", 3027801),
    ("platelets", 3007461),
    ("sodium", 3019550),
    ("fio2", 42869590),
    ("urine", 3014315),
    ("norepinephrine", 1321341),
    ("dopamine", 1337860),
    ("dobutamine", 1337720),
    ("epinephrine", 1343916),
)
CONCEPT_NAMES = tuple(name for name, _ in CONCEPT_COLUMNS)

URINE_CONCEPT_ID = 3014315
FIO2_CONCEPT_ID = 42869590
SODIUM_CONCEPT_ID = 3019550
VENTILATOR_MODE_ITEM = 224688
VASOPRESSOR_ITEMS = (221906, 221289, 221662, 221668, 222315, 221261)
CREATININE_CONCEPT_ID = 3016723

# Fahrenheit temperature item converted to Celsius in the silver layer.
FAHRENHEIT_ITEM = 223762
FAHRENHEIT_UNIT = "°F"

# The 19 concept names the score analysis reads (exact, case-sensitive).
CLEAN_CONCEPT_NAMES = (
    "Respiratory rate",
    "Oxygen saturation measurement",
    "Systolic blood pressure",
    "Diastolic blood pressure",
    "Mean arterial pressure",
    "Temperature",
    "Glasgow Coma Scale total",
    "Glasgow Coma Scale verbal response",
    "Glasgow Coma Scale motor response",
    "Glasgow Coma Scale eye opening",
    "Ventilator mode",
    "Ventilation status",
    "Platelets",
    "Bilirubin.total",
    "Creatinine",
    "Sodium",
    "Oxygen [Partial pressure] in Arterial blood",
    "Oxygen/Gas total [Pure volume fraction] Inhaled gas",
    "Urine output",
)

# Expected concepts of the coverage check, by category label.
CONCEPT_CATEGORIES = (
    ("Vitalparameter", (
        "Respiratory rate", "Oxygen saturation measurement", "Systolic blood pressure",
        "Diastolic blood pressure", "Mean arterial pressure", "Temperature",
    )),
    ("Neurologische Parameter", (
        "Glasgow Coma Scale total", "Glasgow Coma Scale verbal response",
        "Glasgow Coma Scale motor response", "Glasgow Coma Scale eye opening",
    )),
    ("Beatmungsparameter", (
        "Ventilator mode", "Ventilation status",
        "Oxygen/Gas total [Pure volume fraction] Inhaled gas",
    )),
    ("Laborwerte", (
        "Platelets", "Bilirubin.total", "Creatinine", "Sodium",
        "Oxygen [Partial pressure] in Arterial blood",
    )),
    ("Ausscheidungen", ("Urine output",)),
)

# --- Per-concept run ------------------------------------------------------------

# Window function per concept for the four-hour per-concept aggregation.
PER_CONCEPT_FUNCTIONS = {
    "heart_rate": "mean", "sbp": "mean", "dbp": "mean", "map_measured": "mean",
    "spo2": "mean", "temperature": "mean", "resp_rate": "mean", "sodium": "mean",
    "fio2": "mean",
    "gcs_total": "min", "gcs_verbal": "min", "gcs_motor": "min", "gcs_eye": "min",
    "pao2": "min", "platelets": "min",
    "vent_status": "max", "creatinine": "max", "bilirubin": "max",
    "norepinephrine": "max", "dopamine": "max", "dobutamine": "max", "epinephrine": "max",
    "urine": "sum",
}

# Columns carried forward at the second level of tiered imputation.
TIERED_FORWARD = (
    "sbp", "dbp", "map_measured", "spo2", "temperature", "resp_rate", "gcs_total",
    "creatinine", "bilirubin", "pao2", "platelets", "fio2",
)
# Clinical defaults used at the third level of tiered imputation.
TIERED_DEFAULTS = {
    "sbp": 120.0, "dbp": 70.0, "map_measured": 85.0, "spo2": 96.0, "temperature": 37.0,
    "resp_rate": 16.0, "gcs_total": 15.0, "creatinine": 1.0, "bilirubin": 0.8,
    "pao2": 90.0, "platelets": 200.0, "fio2": 0.21, "urine": 0.0,
    "norepinephrine": 0.0, "dopamine": 0.0, "dobutamine": 0.0, "epinephrine": 0.0,
}

# --- Derived long parameters ---------------------------------------------------

MAP_CONCEPT = (37168599, "Mean arterial pressure", "mmHg", "MAP = (SBP + 2*DBP) / 3")
SHOCK_INDEX_CONCEPT = (4141365, "Shock index", None,
                       "Shock index = Heart rate / Systolic blood pressure")
HEART_RATE_CONCEPT_ID = 3027598
SBP_CONCEPT_ID = 3004249
DBP_CONCEPT_ID = 3012888
# Heart rate, systolic, diastolic and mean pressure, oxygen saturation, respiratory rate.
VITAL_CONCEPT_IDS = (3027598, 3004249, 3012888, 37168599, 4020553, 4313591)

# --- Threshold scores ------------------------------------------------------------


#: Components whose higher values are worse; lower values are worse for the others.
HIGHER_IS_WORSE = ("liver", "renal")


@dataclass(frozen=True)
class Component:
    """One score component: points from thresholds on one column.

    ``direction`` is ``"below"`` (value < threshold matches) or ``"above"``
    (value > threshold matches).  Points start at ``scores[0]``; each matching
    threshold ``i``, in list order, overwrites them with ``scores[i + 1]``, so
    the last match wins and a NULL value keeps ``scores[0]``.  When
    ``valid_range`` is set, a value outside it gives NULL points.
    """

    name: str
    column: str
    thresholds: tuple
    scores: tuple
    direction: str
    valid_range: tuple | None = None

    @property
    def well_formed(self) -> bool:
        return len(self.scores) == len(self.thresholds) + 1

    def points(self, value: float) -> int:
        """Points of a value inside the valid range."""
        found = self.scores[0]
        for threshold, score in zip(self.thresholds, self.scores[1:]):
            if value < threshold if self.direction == "below" else value > threshold:
                found = score
        return found

    @property
    def inverted(self) -> bool:
        """Whether some worse value gets fewer points than a better one."""
        edges = sorted(self.thresholds)
        values = [edges[0] - 1, *((a + b) / 2 for a, b in zip(edges, edges[1:])), *edges, edges[-1] + 1]
        points = [self.points(v) for v in sorted(values, reverse=self.name not in HIGHER_IS_WORSE)]
        return any(b < a for a, b in zip(points, points[1:]))


@dataclass(frozen=True)
class ScoreSpec:
    """A composite score: component points summed and capped."""

    name: str
    components: tuple
    cap: int = 24
    component_order: tuple = field(default=(
        "respiratory", "coagulation", "liver", "cardiovascular", "cns", "renal"))


GCS_RANGE = (3.0, 15.0)

# Default preset as it effectively runs: its frame has no oxygenation ratio
# column, so respiratory is never scored.
SOFA_DEFAULT = ScoreSpec("sofa", (
    Component("respiratory", "pf_ratio", (400, 300, 200, 100), (0, 1, 2, 3, 4), "below"),
    Component("cardiovascular", "map_measured", (70, 65), (0, 1, 2), "below"),
    Component("liver", "bilirubin", (1.2, 2.0, 6.0, 12.0), (0, 1, 2, 3, 4), "above"),
    Component("coagulation", "platelets", (150, 100, 50, 20), (0, 1, 2, 3, 4), "below"),
    Component("renal", "creatinine", (1.2, 2.0, 3.5, 5.0), (0, 1, 2, 3, 4), "above"),
    Component("cns", "gcs_total", (15, 13, 10, 6), (0, 1, 2, 3, 4), "below"),
))

# Forward-fill preset: room-air oxygenation ratio; cardiovascular list malformed.
SOFA_FORWARD_FILL = ScoreSpec("sofa", (
    Component("respiratory", "pf_room_air", (400, 300, 200, 100), (0, 1, 2, 3, 4), "below"),
    Component("coagulation", "platelets", (150, 100, 50, 20), (0, 1, 2, 3, 4), "below"),
    Component("liver", "bilirubin", (1.2, 2.0, 6.0, 12.0), (0, 1, 2, 3, 4), "above"),
    Component("cardiovascular", "map_derived", (70, 65), (0, 1, 2, 3, 4), "below"),
    Component("cns", "gcs_total", (14, 12, 9, 5), (0, 1, 2, 3, 4), "below", GCS_RANGE),
    Component("renal", "creatinine", (1.2, 2.0, 3.5, 5.0), (0, 1, 2, 3, 4), "above"),
))

# Median preset: only cns has an input column; cardiovascular list malformed.
SOFA_MEDIAN = ScoreSpec("sofa", (
    Component("respiratory", "pf_room_air", (400, 300, 200, 100), (0, 1, 2, 3, 4), "below"),
    Component("coagulation", "platelets", (150, 100, 50, 20), (0, 1, 2, 3, 4), "below"),
    Component("liver", "bilirubin", (1.2, 2.0, 6.0, 12.0), (0, 1, 2, 3, 4), "above"),
    Component("cardiovascular", "map_derived", (70, 65), (0, 1, 2, 3, 4), "below"),
    Component("cns", "gcs_total", (14, 12, 9, 5), (0, 1, 2, 3, 4), "below", GCS_RANGE),
    Component("renal", "creatinine", (1.2, 2.0, 3.5, 5.0), (0, 1, 2, 3, 4), "above"),
))

# Last-value preset with reversed lists: last-match-wins inverts the score.
SOFA_LAST_VALUE = ScoreSpec("sofa", (
    Component("respiratory", "pf_room_air", (100, 200, 300, 400), (4, 3, 2, 1, 0), "below"),
    Component("coagulation", "platelets", (20, 50, 100, 150), (4, 3, 2, 1, 0), "below"),
    Component("liver", "bilirubin", (12, 6, 2, 1.2), (4, 3, 2, 1, 0), "above"),
    Component("cardiovascular", "map_measured", (70,), (1, 0), "below"),
    Component("cns", "gcs_total", (6, 9, 12, 14), (4, 3, 2, 1, 0), "below", GCS_RANGE),
    Component("renal", "creatinine", (5, 3.5, 2, 1.2), (4, 3, 2, 1, 0), "above"),
))

# Long-table SOFA with inclusive bands (score id and name of the gold table).
SOFA_SCORE_ID = 4296653
SOFA_SCORE_NAME = "Sequential Organ Failure Assessment Score"
PF_RATIO_CONCEPT_ID = 3050453

# Risk classes of a total score: (lower bound, label), checked from the top.
RISK_CLASSES = ((10, "High risk"), (6, "Medium risk"), (0, "Low risk"))

# Plausibility limits reported on a forward-fill score run: column -> maximum.
PLAUSIBILITY_MAXIMA = (
    ("pf_room_air", 1000.0),
    ("platelets", 1000.0),
    ("bilirubin", 50.0),
    ("map_derived", 200.0),
    ("creatinine", 20.0),
)
HIGH_SCORE_LIMIT = 15
