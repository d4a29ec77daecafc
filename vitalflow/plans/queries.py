"""Registered jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw sources as ``<name>.parquet``.  Jobs that maintain
a layer table write it under a fresh run folder inside the shared
checkpoint folder (see :mod:`vitalflow.workspace`) and return what was
stored.  Jobs without a table of their own derive their inputs lazily, so
Catalyst sees one plan from the Parquet scans to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import presets, schemas
from vitalflow.functions.columns import floor_time
from vitalflow.operators import care, cohort, derive, impute, keyed, monitoring, reports, reshape, risk, standardize
from vitalflow.operators import score as scoring
from vitalflow.plans import days, gold, layers
from vitalflow.sources import csv_ingest, sinks
from vitalflow.sources.tables import read_layer, read_source
from vitalflow.workspace import checkpointed, new_run_folder, stored

SOURCES = ("chartevents", "labevents", "inputevents", "outputevents")


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze table as one run into an empty table leaves it (no anti-join needed)."""
    return layers.bronze_batch(spark, folder)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.silver_rows(_bronze(spark, folder), spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return standardize.select_clean_concepts(_silver(spark, folder))


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per subject, with the day segment column used by the fills."""
    return gold.hourly_frame(_silver(spark, folder))


def _public(df: DataFrame) -> DataFrame:
    """Drop the internal day segment column from a result."""
    return df.drop(gold.SEGMENT)


# --- bronze -------------------------------------------------------------------


def _load_one(spark: SparkSession, folder: str, source: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'bronze_' + source)}/bronze/clinical_parameters"
    return layers.refresh_bronze(spark, folder, path, sources=(source,))


def bronze_load_chartevents(spark: SparkSession, folder: str) -> DataFrame:
    """Charted vital signs and ventilator rows of 24 items appended to bronze."""
    return _load_one(spark, folder, "chartevents")


def bronze_load_labevents(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory rows of 24 items appended to bronze, abnormal flag as error."""
    return _load_one(spark, folder, "labevents")


def bronze_load_inputevents(spark: SparkSession, folder: str) -> DataFrame:
    """Infusion rows of 12 drugs appended to bronze, rewritten rows as errors."""
    return _load_one(spark, folder, "inputevents")


def bronze_load_outputevents(spark: SparkSession, folder: str) -> DataFrame:
    """Urine output rows of three items appended to bronze."""
    return _load_one(spark, folder, "outputevents")


def bronze_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """All four sources loaded into bronze in one write."""
    path = f"{new_run_folder(spark, 'bronze_refresh')}/bronze/clinical_parameters"
    return layers.refresh_bronze(spark, folder, path)


def validate_bronze_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, length and load-key uniqueness violations of bronze, per rule."""
    return keyed.check_constraints(
        _bronze(spark, folder),
        not_null=("subject_id", "charttime", "itemid", "parameter_name", "source_table"),
        max_length=(("parameter_name", 255), ("valueuom", 50), ("source_table", 50)),
        unique_key=schemas.BRONZE_LOAD_KEY)


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with a content-derived surrogate id."""
    return keyed.assign_row_ids(_bronze(spark, folder))


def first_n_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Ten earliest bronze rows of every item."""
    return reports.first_n_per_item(_bronze(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze text values read as numbers where they are numbers."""
    b = derive.coerce_numeric(_bronze(spark, folder))
    return b.select("subject_id", "charttime", "itemid", "source_table", "value", "valuenum",
                    "value_numeric")


def item_value_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value distribution and reach of every bronze item."""
    return reports.item_value_profile_approx(_bronze(spark, folder))


# --- silver -------------------------------------------------------------------


def silver_seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the mapping and limit dimensions twice into an empty store; the mapping."""
    store = f"{new_run_folder(spark, 'silver_seed')}/silver"
    mapping = read_source(spark, folder, "parameter_mapping")
    limits = read_source(spark, folder, "physiological_limits")
    layers.seed_dimensions(spark, mapping, limits, store)
    return layers.seed_dimensions(spark, mapping, limits, store)


def silver_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze refreshed, then standardised into the stored silver table."""
    root = new_run_folder(spark, "silver_standardize")
    bronze_path = f"{root}/bronze/clinical_parameters"
    layers.refresh_bronze(spark, folder, bronze_path)
    return layers.refresh_silver(spark, bronze_path, folder, f"{root}/silver/standardized_parameters")


def select_clean_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-outlier silver rows of the 19 analysis concepts."""
    return _clean(spark, folder)


def mask_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with out-of-range values blanked."""
    return standardize.mask_outliers(_silver(spark, folder), read_source(spark, folder, "physiological_limits"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First ten silver rows by subject, time and concept."""
    return reports.preview_rows(_silver(spark, folder), ["subject_id", "charttime", "concept_id"])


def distinct_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts present in the cleaned rows with row and subject counts."""
    return reports.distinct_concepts(_clean(spark, folder))


def concept_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Expected concepts by category, present or absent in the cleaned rows."""
    return reports.concept_coverage(spark, _clean(spark, folder))


def outlier_rate_by_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier share per concept and source table."""
    return reports.outlier_rate_by_concept(_silver(spark, folder))


def daily_concept_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily population distribution of each cleaned concept."""
    return reports.daily_concept_distribution_approx(_clean(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source table and of the bronze and silver layers."""
    tables = {n: read_source(spark, folder, n) for n in ("patients", "admissions", *SOURCES)}
    tables["bronze"] = _bronze(spark, folder)
    tables["silver"] = _silver(spark, folder)
    return reports.count_rows(tables)


def join_window_range(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows attributed to the admissions whose interval holds their time."""
    silver = _silver(spark, folder).select("subject_id", "charttime", "concept_id", "value",
                                           "source_table", "hadm_id")
    adm = read_source(spark, folder, "admissions").select(
        F.col("subject_id").alias("_subject"), F.col("hadm_id").alias("window_hadm_id"),
        "admittime", "dischtime")
    joined = reshape.join_window_range(silver, adm.withColumnRenamed("_subject", "subject_id"))
    return joined.select(silver["subject_id"], "charttime", "concept_id", "value", "source_table",
                         silver["hadm_id"], "window_hadm_id", "admittime", "dischtime")


# --- wide frames and imputation --------------------------------------------------


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject and instant, one column per concept."""
    return reshape.pivot_wide(_silver(spark, folder))


def _window(spark: SparkSession, folder: str, fn: str) -> DataFrame:
    return _public(gold.hourly_frame(_silver(spark, folder), functions=fn))


def window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean of every concept per subject."""
    return _window(spark, folder, "mean")


def window_median(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly median of every concept per subject."""
    return _window(spark, folder, "median")


def window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly minimum of every concept per subject."""
    return _window(spark, folder, "min")


def window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly maximum of every concept per subject."""
    return _window(spark, folder, "max")


def window_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Four-hour windows from 01:00, one declared function per concept."""
    return _public(gold.hourly_frame(_silver(spark, folder), size="4 hours", offset="1 hour",
                                     functions=presets.PER_CONCEPT_FUNCTIONS))


def impute_locf(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame with each subject's last value carried forward."""
    return _public(impute.impute_locf(_hourly(spark, folder)))


def impute_nocb(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame with each subject's next value carried backward."""
    return _public(impute.impute_nocb(_hourly(spark, folder)))


def impute_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame filled with the latest value at or before each time."""
    return _public(impute.impute_asof(_hourly(spark, folder)))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame filled with each subject's mean."""
    return _public(impute.impute_mean(_hourly(spark, folder)))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame filled with each subject's exact median."""
    return _public(impute.impute_median(_hourly(spark, folder)))


def impute_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame with every gap set to 0."""
    return _public(impute.impute_zero(_hourly(spark, folder)))


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly frame with every gap set to -1."""
    return _public(impute.impute_constant(_hourly(spark, folder), -1.0))


def impute_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Subject median first, then the table-wide median."""
    return _public(impute.impute_remaining(_hourly(spark, folder)))


def impute_locf_ungrouped(spark: SparkSession, folder: str) -> DataFrame:
    """Carry forward over the whole hourly frame as one group, by time then subject."""
    return _public(impute.impute_locf(_hourly(spark, folder), keys=(), tiebreak=("subject_id",)))


def impute_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates, then forward fill, then clinical defaults."""
    return _public(impute.impute_tiered(_hourly(spark, folder)))


def impute_gcs_from_subscores(spark: SparkSession, folder: str) -> DataFrame:
    """Coma-scale total completed from its sub-scores."""
    return _public(impute.impute_gcs_from_subscores(_hourly(spark, folder)).select(
        "subject_id", "time_window", "gcs_total"))


def impute_pao2_from_spo2(spark: SparkSession, folder: str) -> DataFrame:
    """PaO2 estimated from SpO2 where it is missing."""
    return _public(impute.impute_pao2_from_spo2(_hourly(spark, folder)).select(
        "subject_id", "time_window", "pao2"))


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Carried-forward hourly frame plus derived pressure, shock index and ratios."""
    return _public(derive.derive_columns(impute.impute_locf(_hourly(spark, folder))))


def derive_ventilation(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ventilation flag from status or charted ventilator mode."""
    out = derive.derive_ventilation(_hourly(spark, folder), _bronze(spark, folder))
    return out.select("subject_id", "time_window", "ventilation")


def urine_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour urine output at every urine row."""
    return derive.urine_24h(layers.concept_rows(spark, folder, presets.URINE_CONCEPT_ID))


def los_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours since each subject's first hourly window."""
    return _public(derive.los_hours(_hourly(spark, folder)).select("subject_id", "time_window", "los_hours"))


def unpivot_long(spark: SparkSession, folder: str) -> DataFrame:
    """The carried-forward hourly frame as long imputed-parameter rows."""
    return _public(reshape.unpivot_long(impute.impute_locf(_hourly(spark, folder)),
                                read_source(spark, folder, "parameter_mapping")))


def _imputed_long(spark: SparkSession, folder: str) -> DataFrame:
    return unpivot_long(spark, folder)


# --- gold tables ------------------------------------------------------------------


DERIVED_INPUTS = tuple((n, c) for n, c in presets.CONCEPT_COLUMNS
                       if c in (presets.SBP_CONCEPT_ID, presets.DBP_CONCEPT_ID, presets.HEART_RATE_CONCEPT_ID))


def refresh_derived_parameters(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Upsert MAP and shock index rows into the derived-parameter table at ``root``.

    Only the three input concepts are turned into long rows; the others
    would be dropped by the pairing anyway.
    """
    frame = impute.impute_locf(_hourly(spark, folder))
    long = reshape.unpivot_long(frame, read_source(spark, folder, "parameter_mapping"),
                                concepts=DERIVED_INPUTS)
    rows = derive.long_derived(long)
    return days.upsert_days(spark, root, rows, schemas.DERIVED_PARAMETERS, schemas.DERIVED_KEY,
                            schemas.DERIVED_UPDATE, "window_start", unique=True)


def gold_derived_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """MAP and shock index rows upserted into the derived-parameter table."""
    root = f"{new_run_folder(spark, 'gold_derived')}/gold/derived_parameters"
    return refresh_derived_parameters(spark, folder, root)


def upsert_derived_parameters(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Apply a batch to the derived-parameter table: new keys inserted, values updated."""
    return days.upsert_days(spark, root, incoming, schemas.DERIVED_PARAMETERS, schemas.DERIVED_KEY,
                            schemas.DERIVED_UPDATE, "window_start")


def gold_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics per subject and concept upserted into the aggregation table."""
    root = f"{new_run_folder(spark, 'gold_daily')}/gold/temporal_aggregations"
    rows = reshape.daily_stats(_imputed_long(spark, folder))
    return days.upsert_days(spark, root, rows, schemas.TEMPORAL_AGGREGATIONS, schemas.TEMPORAL_KEY,
                            schemas.TEMPORAL_UPDATE, "window_start", unique=True)


def sofa_long(spark: SparkSession, folder: str) -> DataFrame:
    """SOFA rows upserted into the clinical score table, with a risk class and JSON components."""
    root = f"{new_run_folder(spark, 'sofa_long')}/gold/clinical_scores"
    return scoring.components_json(refresh_clinical_scores(spark, folder, root))


def refresh_clinical_scores(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Upsert the SOFA rows of ``folder`` into the score table at ``root``; a re-run adds no keys."""
    imputed = checkpointed(derive.derive_columns(impute.impute_locf(_hourly(spark, folder)),
                                                 [derive.PF_MEASURED]))
    mapping = read_source(spark, folder, "parameter_mapping")
    long = reshape.unpivot_long(imputed, mapping)
    pf = imputed.where(F.col("pf_measured").isNotNull()).select(
        "subject_id", F.col("time_window").alias("window_start"),
        F.lit(presets.PF_RATIO_CONCEPT_ID).cast("bigint").alias("concept_id"),
        F.lit("PaO2/FiO2 ratio").alias("concept_name"), F.col("pf_measured").alias("value"))
    scores = scoring.sofa_long(long.unionByName(pf), derive.long_derived(long))
    return days.upsert_days(spark, root, scores, schemas.CLINICAL_SCORES, schemas.CLINICAL_SCORES_KEY,
                            schemas.CLINICAL_SCORES_UPDATE, "window_start", unique=True)


def _gold_result(spark: SparkSession, job: str, frame: DataFrame, spec: str) -> DataFrame:
    path = f"{new_run_folder(spark, job)}/gold/{job}"
    sinks.write_table(frame, path, "replace")
    return spark.read.schema(spec).parquet(path)


DEFAULT_RESULT = ("subject_id bigint, time_window timestamp_ntz, map_measured double, "
                  "bilirubin double, platelets double, creatinine double, gcs_total double, "
                  "sofa_score int, sofa_respiratory int, sofa_coagulation int, sofa_liver int, "
                  "sofa_cardiovascular int, sofa_cns int, sofa_renal int")
FORWARD_FILL_RESULT = ("subject_id bigint, time_window timestamp_ntz, pf_room_air double, "
                       "map_derived double, platelets double, bilirubin double, creatinine double, "
                       "gcs_total double, sofa_score int, sofa_respiratory int, "
                       "sofa_coagulation int, sofa_liver int, sofa_cardiovascular int, "
                       "sofa_cns int, sofa_renal int")
MEDIAN_RESULT = ("subject_id bigint, hadm_id bigint, stay_id bigint, time_window timestamp_ntz, "
                 "gcs_total double, map_derived double, sofa_score int, sofa_respiratory int, "
                 "sofa_coagulation int, sofa_liver int, sofa_cardiovascular int, sofa_cns int, "
                 "sofa_renal int")
LAST_VALUE_RESULT = ("subject_id bigint, time_window timestamp_ntz, pf_room_air double, "
                     "map_measured double, platelets double, bilirubin double, creatinine double, "
                     "gcs_total double, sofa_score int, sofa_respiratory int, "
                     "sofa_coagulation int, sofa_liver int, sofa_cardiovascular int, "
                     "sofa_cns int, sofa_renal int")


def gold_run_default(spark: SparkSession, folder: str) -> DataFrame:
    """Default preset: hourly means, carry forward, five components."""
    return _gold_result(spark, "sofa_default", gold.run_default(_silver(spark, folder)), DEFAULT_RESULT)


def gold_run_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill preset: hourly SOFA with room-air ratio and derived MAP."""
    return _gold_result(spark, "sofa_forward_fill", gold.run_forward_fill(_silver(spark, folder)),
                        FORWARD_FILL_RESULT)


def gold_run_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median preset: daily per ICU stay, median fill; only cns scored."""
    return _gold_result(spark, "sofa_alternative", gold.run_median(_silver(spark, folder)), MEDIAN_RESULT)


def gold_run_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """Last-value preset: daily means, as-of fill, inverted lists."""
    return _gold_result(spark, "sofa_last_value", gold.run_last_value(_silver(spark, folder)),
                        LAST_VALUE_RESULT)


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and default gold refreshed in order, each stored."""
    root = new_run_folder(spark, "layered_refresh")
    return refresh_layers(spark, folder, root)


def refresh_layers(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """One refresh of all layers under ``root``; re-running it leaves them unchanged."""
    bronze_path = f"{root}/bronze/clinical_parameters"
    silver_path = f"{root}/silver/standardized_parameters"
    gold_path = f"{root}/gold/sofa_default"
    layers.refresh_bronze(spark, folder, bronze_path)
    silver = layers.refresh_silver(spark, bronze_path, folder, silver_path)
    sinks.write_table(gold.run_default(silver), gold_path, "replace")
    return spark.read.schema(DEFAULT_RESULT).parquet(gold_path)


def _score_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver rows, charted ventilator modes in bronze layout and infusions for the full score.

    The score reads its inputs several times, so what it needs of each source is
    taken from it in one scan and stored.  Text is kept for ventilator modes only.
    """
    infusions = read_source(spark, folder, "inputevents").where(F.col("itemid").isin(*presets.INPUT_ITEMS))
    infusions = stored(infusions, "score_infusions")
    bronze = layers.bronze_batch(spark, folder, given={"inputevents": infusions})
    kept = {"subject_id", "charttime", "itemid", "valuenum", "valueuom"}
    text = F.when(F.col("itemid") == presets.VENTILATOR_MODE_ITEM, F.col("value"))
    slim = bronze.select(*[F.col(f.name) if f.name in kept else (text if f.name == "value" else F.lit(None).cast(f.dataType)).alias(f.name)
                           for f in bronze.schema])
    slim = stored(slim.where("valuenum is not null or value is not null"), "score_readings")
    return layers.silver_rows(slim, spark, folder), slim.where(F.col("itemid") == presets.VENTILATOR_MODE_ITEM), infusions


def gold_concept_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per-concept run: masked outliers, 4-hour windows, tiered fill, full SOFA."""
    silver, modes, infusions = _score_inputs(spark, folder)
    return gold.concept_run(silver, modes, read_source(spark, folder, "physiological_limits"), infusions)


def sofa_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full six-organ SOFA per subject and hour, the score to recommend.

    Oxygen percentages become fractions, then implausible values are masked, so a
    mistyped entry cannot score.
    """
    silver, modes, infusions = _score_inputs(spark, folder)
    silver = standardize.mask_outliers(standardize.oxygen_fractions(silver), read_source(spark, folder, "physiological_limits"))
    return gold.sofa_full_hourly(silver, modes, infusions)


# --- comparison of methods and reports ------------------------------------------------


def compare_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Three presets on the cleaned rows, stored once and read by all three."""
    path = f"{new_run_folder(spark, 'compare_methods')}/clean"
    sinks.write_table(_clean(spark, folder), path, "replace")
    clean = read_layer(spark, path, schemas.SILVER)
    return gold.compare_methods(clean)


def score_skip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Components and formulas that each preset skipped, with the reason."""
    return gold.skip_report(stored(_silver(spark, folder), "skip_report_silver"))


def score_direction_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Score components that give worse values fewer points than better ones, per preset."""
    return gold.direction_warnings(stored(_silver(spark, folder), "direction_warnings_silver"))


def describe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of totals and components per method."""
    return reports.describe_measures(compare_methods(spark, folder), "method", gold.SCORE_COLUMNS)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How often each total occurs per method."""
    return reports.score_histogram(compare_methods(spark, folder))


def top_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Subject with the most hourly score rows: one for each hour with an observation."""
    rows = _silver(spark, folder).where("subject_id is not null and charttime is not null")
    return reports.top_subject(rows.select("subject_id", floor_time(F.col("charttime"), "1 hour")).distinct())


def subject_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest subject's scores over time under each method."""
    return reports.subject_timeline(compare_methods(spark, folder), top_subject(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean and median of derived values, inputs and scores."""
    cols = ["pf_room_air", "map_derived", "platelets", "bilirubin", "creatinine", "gcs_total",
            *gold.SCORE_COLUMNS]
    return reports.profile_columns(gold.run_forward_fill(_silver(spark, folder)), cols)


def plausibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Empty input, invalid coma scale and implausible maxima of the score run."""
    return reports.plausibility_report(gold.run_forward_fill(_silver(spark, folder)))


def high_score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals above 15: their count and the first five rows."""
    return reports.high_score_audit(gold.run_forward_fill(_silver(spark, folder)))


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Each method's scores written as CSV with a header; rows written per method."""
    path = f"{new_run_folder(spark, 'export_csv')}/scores"
    sinks.export_csv(compare_methods(spark, folder), path, partition_by=("method",))
    back = sinks.read_csv_export(spark, path, EXPORT_SCHEMA)
    return sinks.rows_per_group(back, "method")


EXPORT_SCHEMA = ("subject_id bigint, time_window timestamp_ntz, sofa_score int, "
                 "sofa_respiratory int, sofa_coagulation int, sofa_liver int, "
                 "sofa_cardiovascular int, sofa_cns int, sofa_renal int, method string")


def join_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions with their patient's demographics."""
    return reports.join_admissions(read_source(spark, folder, "patients"),
                                   read_source(spark, folder, "admissions"))


def admissions_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per patient, busiest first."""
    return reports.admissions_per_patient(read_source(spark, folder, "admissions"))


# --- courses of treatment ---------------------------------------------------------------


def ventilation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's ventilation episodes with the course of the oxygenation ratio."""
    return care.ventilation_episodes(derive_ventilation(spark, folder), sofa_full(spark, folder))


def fluid_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fluid intake, output and running balance of every intensive-care stay."""
    inputs, outputs, limits = (read_source(spark, folder, t)
                               for t in ("inputevents", "outputevents", "physiological_limits"))
    return care.fluid_balance_daily(inputs, outputs, limits,
                                    layers.concept_rows(spark, folder, presets.MAP_CONCEPT[0]))


def drug_effect_on_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Vital signs in the hour before and after infusion starts, per drug."""
    vitals = layers.concept_rows(spark, folder, *presets.VITAL_CONCEPT_IDS)
    return care.drug_effect_on_vitals(read_source(spark, folder, "inputevents"), vitals)


def hypotension_burden(spark: SparkSession, folder: str) -> DataFrame:
    """How long and how deeply each stay's mean arterial pressure was low, with the heart rate meanwhile."""
    rows = layers.concept_rows(spark, folder, presets.MAP_CONCEPT[0], presets.HEART_RATE_CONCEPT_ID)
    pressures = rows.where((F.col("concept_id") == presets.MAP_CONCEPT[0]) & ~F.col("is_outlier"))
    return monitoring.hypotension_burden(pressures, rows.where(F.col("concept_id") == presets.HEART_RATE_CONCEPT_ID))


def kidney_injury_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage of acute kidney injury at every creatinine measurement."""
    return monitoring.kidney_injury_stages(layers.concept_rows(spark, folder, presets.CREATININE_CONCEPT_ID).where("not is_outlier"))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of every source row on its way through the layers, per source and item."""
    return layers.reconciliation(spark, folder)


COHORT = ("subject_id bigint, stay_id bigint, hadm_id bigint, gender string, age int, admission_type string, "
          "stay_start timestamp_ntz, stay_end timestamp_ntz, los_hours double, first_day_sofa int, max_sofa int, "
          "ventilated_hours bigint, vasopressor boolean, readmitted_30d boolean")


def icu_stay_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The research table of intensive-care stays, written as a gold table."""
    stays = cohort.stay_spans(*(read_source(spark, folder, t) for t in ("chartevents", "inputevents", "outputevents")))
    people = [read_source(spark, folder, t) for t in ("patients", "admissions")]
    table = cohort.stay_cohort(stays, *people, sofa_full(spark, folder), derive_ventilation(spark, folder))
    return _gold_result(spark, "icu_stay_cohort", table, COHORT)


def next_day_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted probability that a held-out subject's next day brings a high-risk score."""
    return risk.next_day_risk(sofa_full(spark, folder))


# --- streaming ------------------------------------------------------------------------


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The four sources ingested as streams into bronze, until no file is left."""
    from vitalflow.streaming import ingest as stream_ingest

    root = new_run_folder(spark, "stream_bronze")
    # a stream takes a single file only by a pattern; this one finds a file as well as a folder of files
    streams = {s: stream_ingest.source_stream(spark, f"{folder.rstrip('/')}/{{{s}.parquet}}", s) for s in SOURCES}
    dictionaries = {d: read_source(spark, folder, d) for d in ("d_items", "d_labitems")}
    return stream_ingest.run_bronze_ingest(spark, streams, dictionaries,
                                           f"{root}/bronze/clinical_parameters", f"{root}/_progress")


def stream_silver_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze refreshed, then standardised as a stream into the silver table."""
    from vitalflow.streaming import silver as stream_silver

    root = new_run_folder(spark, "stream_silver")
    bronze_path = f"{root}/bronze/clinical_parameters"
    layers.refresh_bronze(spark, folder, bronze_path)
    return stream_silver.run_silver(spark, bronze_path, read_source(spark, folder, "parameter_mapping"),
                                    read_source(spark, folder, "physiological_limits"),
                                    f"{root}/silver/standardized_parameters", f"{root}/_progress")


def stream_hourly_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per subject and concept kept up to date from the silver stream."""
    from vitalflow.streaming import silver as stream_silver

    root = new_run_folder(spark, "stream_hourly")
    bronze_path = f"{root}/bronze/clinical_parameters"
    silver_path = f"{root}/silver/standardized_parameters"
    layers.refresh_bronze(spark, folder, bronze_path)
    layers.refresh_silver(spark, bronze_path, folder, silver_path)
    return stream_silver.run_hourly_means(spark, silver_path, f"{root}/gold/hourly_vitals",
                                          f"{root}/_progress")


def stream_shock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on subjects whose shock index stays above 1, kept up to date from the silver stream."""
    from vitalflow.streaming import alerts

    root = new_run_folder(spark, "stream_alerts")
    bronze_path, silver_path = f"{root}/bronze/clinical_parameters", f"{root}/silver/standardized_parameters"
    layers.refresh_bronze(spark, folder, bronze_path)
    layers.refresh_silver(spark, bronze_path, folder, silver_path)
    return alerts.run_shock_alerts(spark, silver_path, f"{root}/gold/shock_alerts", f"{root}/_progress")


# --- raw CSV loads ----------------------------------------------------------------------

CSV_TABLES = ("patients", "admissions", "chartevents", "labevents", "inputevents", "outputevents",
              "d_items", "d_labitems")


def ingest_csv_folder(spark: SparkSession, csv_root: str, out_root: str, tables=CSV_TABLES) -> DataFrame:
    """Load ``<csv_root>/<table>`` CSV exports into typed tables under ``out_root``.

    Returns ``(table_name, rows_read, rows_rejected)`` per table; unparsable
    rows go to ``<out_root>/_rejected/<table>``.
    """
    parts = [csv_ingest.ingest_csv(spark, f"{csv_root}/{t}", schemas.SOURCE_SCHEMAS[t],
                                   f"{out_root}/{t}", f"{out_root}/_rejected/{t}", t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
