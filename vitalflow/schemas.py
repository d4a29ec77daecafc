"""Declared schemas of the raw sources and of the layer tables.

Schemas are DDL column lists, accepted as they are by ``spark.read.schema``,
``spark.createDataFrame`` and ``readStream.schema``.
"""

from __future__ import annotations


def ddl(spec: str) -> str:
    """A ``name type, ...`` column list, kept as text."""
    return spec


def column_names(spec: str) -> list[str]:
    """Top-level column names of a DDL column list."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(spec + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(spec[start:i].strip().split()[0])
            start = i + 1
    return names


PATIENTS = ddl("subject_id bigint, gender string, anchor_age int, anchor_year int")
ADMISSIONS = ddl(
    "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
    "admission_type string")
CHARTEVENTS = ddl(
    "subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz, "
    "storetime timestamp_ntz, itemid bigint, value string, valuenum double, valueuom string")
LABEVENTS = ddl(
    "subject_id bigint, hadm_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, "
    "itemid bigint, value string, valuenum double, valueuom string, flag string")
INPUTEVENTS = ddl(
    "subject_id bigint, hadm_id bigint, stay_id bigint, starttime timestamp_ntz, "
    "endtime timestamp_ntz, itemid bigint, amount double, amountuom string, rate double, "
    "rateuom string, patientweight double, statusdescription string")
OUTPUTEVENTS = ddl(
    "subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz, "
    "storetime timestamp_ntz, itemid bigint, value double, valueuom string")
D_ITEMS = ddl("itemid bigint, label string, linksto string, unitname string")
D_LABITEMS = ddl("itemid bigint, label string, fluid string, category string")
PARAMETER_MAPPING = ddl(
    "source_itemid bigint, source_parameter_name string, target_concept_id bigint, "
    "target_concept_name string, target_domain_id string, target_vocabulary_id string")
PHYSIOLOGICAL_LIMITS = ddl(
    "concept_id bigint, concept_name string, min_value double, max_value double")

SOURCE_SCHEMAS = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "inputevents": INPUTEVENTS,
    "outputevents": OUTPUTEVENTS,
    "d_items": D_ITEMS,
    "d_labitems": D_LABITEMS,
    "parameter_mapping": PARAMETER_MAPPING,
    "physiological_limits": PHYSIOLOGICAL_LIMITS,
}

# Bronze: one long row per source event, text and numeric value side by side.
BRONZE = ddl(
    "subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz, "
    "storetime timestamp_ntz, itemid bigint, parameter_name string, value string, "
    "valuenum double, valueuom string, warning boolean, error boolean, source_table string")
BRONZE_LOAD_KEY = ("subject_id", "charttime", "itemid", "source_table")
# The stored bronze table has one folder per load, partitioned by source and month of charttime.
BRONZE_PARTITIONS = ("source_table", "chart_month")
BRONZE_STORED = BRONZE + ", chart_month date, load string"

# Silver: standard concepts with converted values and an outlier flag.
SILVER = ddl(
    "subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz, "
    "concept_id bigint, concept_name string, value double, unit string, is_error boolean, "
    "is_outlier boolean, source_itemid bigint, source_table string")

# Gold long tables.
DERIVED_PARAMETERS = ddl(
    "subject_id bigint, window_start timestamp_ntz, concept_id bigint, concept_name string, "
    "value double, unit string, is_derived boolean, derivation_method string")
DERIVED_KEY = ("subject_id", "window_start", "concept_id")
DERIVED_UPDATE = ("value", "unit", "is_derived", "derivation_method")

TEMPORAL_AGGREGATIONS = ddl(
    "subject_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
    "concept_id bigint, concept_name string, min_value double, max_value double, "
    "mean_value double, median_value double, std_dev double, count bigint, "
    "aggregation_window string")
TEMPORAL_KEY = ("subject_id", "window_start", "concept_id", "aggregation_window")
TEMPORAL_UPDATE = ("window_end", "concept_name", "min_value", "max_value", "mean_value",
                   "median_value", "std_dev", "count")

_COMPONENT = "struct<score:int,value:double>"
CLINICAL_SCORES = ddl(
    "subject_id bigint, window_start timestamp_ntz, score_id bigint, score_name string, "
    "score_value int, score_category string, score_components struct<"
    f"respiratory:{_COMPONENT},cardiovascular:{_COMPONENT},liver:{_COMPONENT},"
    f"coagulation:{_COMPONENT},renal:{_COMPONENT},neurological:{_COMPONENT}>")
CLINICAL_SCORES_KEY = ("subject_id", "window_start", "score_id")
CLINICAL_SCORES_UPDATE = ("score_value", "score_category", "score_components")
