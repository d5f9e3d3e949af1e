"""Runnable jobs: each takes a SparkSession and the folder of raw Parquet tables.

These are the entry points a scheduler or notebook calls.  Each reads only the tables it
needs from `data_dir` (one `<table>.parquet` per raw table) and returns a DataFrame; jobs
that publish tables also take a target folder.  Parameters default to the values used for
routine reporting (measurement date 2025-12-31).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremetrics import DEFAULT_AS_OF
from caremetrics.functions import codes
from caremetrics.functions.dates import as_date, date_lit, ntz_lit, year_bounds, years_before
from caremetrics.functions.text import starts_with_any
from caremetrics.operators.ordering import with_global_position
from caremetrics.plans import (
    approximate, claims, deidentify, enrollment, events, evidence, identity, lineage, loading, marts, measures,
    population, prediction, providers, quality, quarantine, record_merge, refresh, reports, staging, utilization,
    value_sets,
)
from caremetrics.session import scratch_path
from caremetrics.sources.store import TableStore
from caremetrics.sources.tables import RawTables


def _measures(t: RawTables, as_of) -> measures.MeasureTables:
    return measures.build_measures(t.patients, t.encounters, t.diagnoses, t.procedures,
                                   t.lab_results, as_of)


# --- staging and marts -------------------------------------------------------------------

def stg_patients(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.stg_patients(RawTables(spark, data_dir).patients, as_date(as_of))


def stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_encounters(RawTables(spark, data_dir).encounters)


def stg_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_diagnoses(RawTables(spark, data_dir).diagnoses)


def dim_patients(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.dim_patients(RawTables(spark, data_dir).patients, as_date(as_of))


def fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_encounters(RawTables(spark, data_dir).encounters)


# --- evidence ------------------------------------------------------------------------------

def diabetes_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.diabetes_cohort(RawTables(spark, data_dir).diagnoses)


def a1c_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.a1c_lab_values(RawTables(spark, data_dir).lab_results)


def latest_a1c_per_patient(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return evidence.latest_a1c_per_patient(RawTables(spark, data_dir).lab_results, as_date(as_of)) \
        .drop("a1c_decimal")


def screening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return evidence.screening_history(RawTables(spark, data_dir).procedures)


def surgical_encounter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return evidence.surgical_encounter_flags(t.encounters, t.procedures)


def inpatient_death_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return evidence.inpatient_death_flags(t.encounters, t.diagnoses)


# --- measures ------------------------------------------------------------------------------

def _published(spark: SparkSession, table: str, df: DataFrame, target: str | None) -> DataFrame:
    """Write `df` as the new version of a stored table and read that back."""
    store = TableStore(spark, target or scratch_path(spark, "measures"))
    store.replace(table, df)
    return store.read(table)


def hedis_diabetes_a1c(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       target: str | None = None) -> DataFrame:
    t = RawTables(spark, data_dir)
    return _published(spark, "hedis_diabetes_a1c", measures.hedis_diabetes_a1c(
        t.patients, t.diagnoses, t.lab_results, as_date(as_of)), target)


def hedis_breast_cancer_screening(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                  target: str | None = None) -> DataFrame:
    t = RawTables(spark, data_dir)
    return _published(spark, "hedis_breast_cancer_screening", measures.hedis_breast_cancer_screening(
        t.patients, t.procedures, as_date(as_of)), target)


def hvbp_psi04(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    t = RawTables(spark, data_dir)
    return _published(spark, "hvbp_psi04", measures.hvbp_psi04(
        t.encounters, t.procedures, t.diagnoses, as_date(as_of)), target)


def colorectal_cancer_screening(spark: SparkSession, patients: DataFrame, procedures: DataFrame, as_of=DEFAULT_AS_OF,
                                target: str | None = None) -> DataFrame:
    """The colorectal screening measure over given tables, written as its measure table and read back."""
    return _published(spark, "hedis_colorectal_cancer_screening", measures.hedis_colorectal_cancer_screening(
        patients, procedures, as_date(as_of)), target)


# Default conditions of the user-defined measure: women of cervical screening age, aged 40+.
CUSTOM_DENOMINATOR = "is_cervical_screening_eligible"
CUSTOM_NUMERATOR = "age_years >= 40"


def custom_measure(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   denominator=CUSTOM_DENOMINATOR, numerator=CUSTOM_NUMERATOR) -> DataFrame:
    return measures.custom_measure(RawTables(spark, data_dir).patients, as_date(as_of),
                                   denominator, numerator)


# --- reports -------------------------------------------------------------------------------

def measure_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    return reports.measure_summary(_measures(RawTables(spark, data_dir), as_of), as_of)


def measure_patient_details(spark: SparkSession, data_dir: str, measure_id: str = "HEDIS-DM-A1C",
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    measures.measure_info(measure_id)
    t = RawTables(spark, data_dir)
    return reports.measure_patient_details(_measures(t, as_of), t.patients, measure_id, as_of)


def measure_detail_report(spark: SparkSession, data_dir: str, measure_id: str = "HEDIS-DM-A1C",
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    measures.measure_info(measure_id)
    t = RawTables(spark, data_dir)
    return reports.measure_detail_report(_measures(t, as_of), t.patients, measure_id, as_of)


def patient_lookup(spark: SparkSession, data_dir: str, patient_id: str | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """One patient's diabetes and screening results; by default of the patient with most of them."""
    results = reports.patient_results(_measures(RawTables(spark, data_dir), as_date(as_of)))
    if patient_id is None:
        per_patient = results.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
        first = per_patient.orderBy(F.col("n").desc(), "patient_id").first()
        patient_id = first.patient_id if first else ""
    return reports.patient_lookup(results, patient_id)


# --- data quality --------------------------------------------------------------------------

def _summary_with_counts(t: RawTables, as_of) -> DataFrame:
    return reports.measure_summary(_measures(t, as_of), as_of, with_row_count=True)


def _as_stored(spark: SparkSession, data_dir: str) -> RawTables:
    """Tables that also carry columns in the type they are stored in, where it is not the declared one."""
    return RawTables(spark, data_dir, keep_stored=True)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_not_null(_as_stored(spark, data_dir).all())


def dq_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_non_empty(_as_stored(spark, data_dir).all())


def dq_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_value_range(_as_stored(spark, data_dir).encounters)


def dq_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_code_format(_as_stored(spark, data_dir).diagnoses)


def dq_birth_date_range(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.dq_birth_date_range(_as_stored(spark, data_dir).patients, as_date(as_of))


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_unique_keys(_as_stored(spark, data_dir).all())


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_foreign_keys(_as_stored(spark, data_dir).all())


def dq_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_column_domains(_as_stored(spark, data_dir).all())


def dq_column_types(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _as_stored(spark, data_dir)
    return quality.dq_column_types(t.patients, t.encounters, as_date(as_of))


def dq_measure_invariants(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    return quality.dq_measure_invariants(_summary_with_counts(_as_stored(spark, data_dir), as_of))


def orphan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _as_stored(spark, data_dir)
    return quality.orphan_encounters(t.encounters, t.patients)


def dq_suite(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    t = _as_stored(spark, data_dir)
    return quality.dq_suite(t.all(), _summary_with_counts(t, as_of), as_of)


def dq_violation_samples(spark: SparkSession, data_dir: str, n: int = 10,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.dq_violation_samples(_as_stored(spark, data_dir).all(), as_date(as_of), n)


# --- claims, enrolment, utilization and events ----------------------------------------------

def claim_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return claims.claim_line_reconciliation(t.claims, t.claim_line_items)


def claim_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.claim_resubmissions(RawTables(spark, data_dir).claims)


def claims_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.claims_monthly_summary(RawTables(spark, data_dir).claims)


def diabetes_cohort_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return claims.diabetes_cohort_all_sources(t.diagnoses, t.claims, t.claim_line_items)


def active_enrollment_on_date(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enrollment.active_enrollment_on_date(RawTables(spark, data_dir).payer_rosters, as_date(as_of))


def enrollment_spans_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.enrollment_spans_merged(RawTables(spark, data_dir).payer_rosters)


def enrollment_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment.enrollment_overlap_conflicts(RawTables(spark, data_dir).payer_rosters)


def patient_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.patient_encounter_summary(RawTables(spark, data_dir).encounters)


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.daily_inpatient_census(RawTables(spark, data_dir).encounters)


def length_of_stay_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.length_of_stay_by_facility(RawTables(spark, data_dir).encounters)


def inpatient_readmissions(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return utilization.inpatient_readmissions(RawTables(spark, data_dir).encounters, days)


def patient_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.patient_event_timeline(RawTables(spark, data_dir).all())


def late_arriving_rows(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return events.late_arriving_rows(RawTables(spark, data_dir).all(), days)


def lab_result_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.lab_result_parse_quality(RawTables(spark, data_dir).lab_results)


def diagnosis_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.diagnosis_category_counts(RawTables(spark, data_dir).diagnoses)


def medication_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.medication_patient_summary(RawTables(spark, data_dir).medications)


# --- population reporting --------------------------------------------------------------------

def measure_rates_by_stratum(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = RawTables(spark, data_dir)
    return population.measure_rates_by_stratum(_measures(t, as_date(as_of)), t.patients)


def measure_rates_by_payer(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = RawTables(spark, data_dir)
    return population.measure_rates_by_payer(_measures(t, as_date(as_of)), t.payer_rosters, as_date(as_of))


def psi04_rates_by_facility(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = RawTables(spark, data_dir)
    return population.psi04_rates_by_facility(_measures(t, as_date(as_of)), t.encounters)


def care_gap_list(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return population.care_gap_list(_measures(RawTables(spark, data_dir), as_date(as_of)))


def measure_trend_yearly(spark: SparkSession, data_dir: str, first_year: int = 2019,
                         last_year: int = 2025) -> DataFrame:
    t = RawTables(spark, data_dir)
    return population.measure_trend_yearly(t.patients, t.encounters, t.diagnoses, t.procedures,
                                           t.lab_results, first_year, last_year)


def measure_result_diff(spark: SparkSession, data_dir: str, as_of_a="2024-12-31",
                        as_of_b=DEFAULT_AS_OF) -> DataFrame:
    t = RawTables(spark, data_dir)
    return population.measure_result_diff(_measures(t, as_date(as_of_a)), _measures(t, as_date(as_of_b)))


# --- loading, publishing and end-to-end runs ----------------------------------------------------
# Jobs that publish tables write them under a fresh folder of the session's shared
# checkpoint location unless a target folder is given.

def extract_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    store = TableStore(spark, target or scratch_path(spark, "extract-load"))
    return loading.extract_load(spark, data_dir, store)


def dedupe_raw_extracts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    store = TableStore(spark, target or scratch_path(spark, "dedupe"))
    return loading.dedupe_raw_extracts(RawTables(spark, data_dir).all(), store)


def refresh_measures(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     target: str | None = None) -> DataFrame:
    store = TableStore(spark, target or scratch_path(spark, "refresh"))
    return refresh.refresh_measures(spark, RawTables(spark, data_dir).all(), as_date(as_of), store)


def report_json_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    as_of = as_date(as_of)
    t = RawTables(spark, data_dir)
    out = out_dir or scratch_path(spark, "reports")
    return refresh.report_json_export(spark, _measures(t, as_of), t.patients, as_of, out) \
        .drop("position")


def quality_measure_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    return refresh.quality_measure_run(spark, data_dir, as_date(as_of),
                                       out_dir or scratch_path(spark, "run"))


DEFAULT_CUTOFF = "2026-01-15 00:00:00"


def as_was_measure_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return refresh.as_was_measure_summary(RawTables(spark, data_dir).all(), as_date(as_of), cutoff)


# --- approximate statistics, record linkage and predictions ---------------------------------------

def approx_distinct_patients_by_facility_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_patients_by_facility_month(RawTables(spark, data_dir).encounters)


def approx_a1c_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_a1c_quantiles(RawTables(spark, data_dir).lab_results)


def approx_top_diagnosis_codes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    return approximate.approx_top_diagnosis_codes(RawTables(spark, data_dir).diagnoses, top)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.patient_identity_clusters(RawTables(spark, data_dir).patients)


def a1c_control_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return prediction.a1c_control_prediction(t.patients, t.diagnoses, t.lab_results)


def screening_gap_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return prediction.screening_gap_prediction(t.patients, t.procedures, t.encounters)


def patient_measure_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every patient's diabetes and screening results with their evidence (empty list when
    the patient is in neither measure)."""
    t = RawTables(spark, data_dir)
    return reports.patient_measure_profile(_measures(t, as_date(as_of)), t.patients.select("patient_id"))


# --- building blocks as jobs over whole tables ---------------------------------------------

def source_scan(spark: SparkSession, data_dir: str, table: str = "patients") -> DataFrame:
    """A raw table read by name, in its declared columns."""
    return RawTables(spark, data_dir).get(table)


def code_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses whose raw code starts with a diabetes prefix (case-sensitive)."""
    d = RawTables(spark, data_dir).diagnoses
    return d.where(starts_with_any(F.col("diagnosis_code"), codes.DIABETES_PREFIXES))


def value_set_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedures whose code is exactly a mammography code."""
    return RawTables(spark, data_dir).procedures.where(F.col("procedure_code").isin(*codes.MAMMOGRAPHY_CODES))


def lab_test_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows with code exactly A1C or a name containing 'hemoglobin a1c' in any case."""
    return RawTables(spark, data_dir).lab_results.where(evidence.is_a1c_lab())


def calendar_year_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lab results dated within the calendar year of the measurement date."""
    start, end = year_bounds(as_of)
    labs = RawTables(spark, data_dir).lab_results
    return labs.where((F.col("result_date") >= ntz_lit(start)) & (F.col("result_date") < ntz_lit(end)))


def lookback_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Encounters admitted at or after midnight `years` years before the measurement date."""
    enc = RawTables(spark, data_dir).encounters
    return enc.where(F.col("admission_date") >= ntz_lit(years_before(as_of, years)))


def eligible_population(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients eligible for breast cancer screening, stamped with denominator and date."""
    dim = marts.dim_patients(RawTables(spark, data_dir).patients, as_date(as_of))
    return (dim.where(F.col("is_breast_cancer_screening_eligible"))
            .withColumn("denominator", F.lit(1).cast("int"))
            .withColumn("measurement_date", date_lit(as_date(as_of))))


def cohort_membership_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with `in_diabetes_cohort`."""
    t = RawTables(spark, data_dir)
    return evidence.with_cohort_membership(t.patients.select("patient_id", "mrn"),
                                           evidence.diabetes_cohort(t.diagnoses), "in_diabetes_cohort")


def screening_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with the latest mammography time and count (NULL without any)."""
    t = RawTables(spark, data_dir)
    return t.patients.select("patient_id", "mrn").join(evidence.screening_history(t.procedures),
                                                       "patient_id", "left")


def latest_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest encounter by admission time."""
    return evidence.latest_encounter_per_patient(RawTables(spark, data_dir).encounters)


def measure_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per measure: total denominator and numerator (zeros when empty) and its row count."""
    return measure_rate(spark, data_dir, as_of).drop("rate")


def measure_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per measure: totals and the rate rounded half up to two places."""
    built = _measures(RawTables(spark, data_dir), as_date(as_of))
    frames = [reports.measure_rate(built.by_id(m.measure_id)).select(F.lit(m.measure_id).alias("measure_id"), "*")
              for m in measures.MEASURES]
    return reduce(DataFrame.unionByName, frames)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest non-NULL birth date."""
    return RawTables(spark, data_dir).patients.agg(F.min("date_of_birth").alias("min_birth_date"),
                                                   F.max("date_of_birth").alias("max_birth_date"))


def measure_union(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All three measure tables stacked, tagged with measure id and name; evidence columns
    absent from a measure are NULL."""
    built = _measures(RawTables(spark, data_dir), as_date(as_of))
    tagged = {m.measure_id: built.by_id(m.measure_id).drop("measure_id", "measure_name")
              .withColumn("measure_name", F.lit(m.measure_name)) for m in measures.MEASURES}
    return reports.measure_union(tagged)


def sort_by_name(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The patient dimension numbered by full name, then patient id."""
    dim = marts.dim_patients(RawTables(spark, data_dir).patients, as_date(as_of)).select(
        "patient_id", "mrn", "full_name", "age_years")
    return with_global_position(dim, [F.col("full_name").asc_nulls_last(), F.col("patient_id").asc_nulls_last()])


def materialize_view(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the staged patients as a session view and read it back through the catalog."""
    store = TableStore(spark, scratch_path(spark, "views"))
    store.create_view("stg_patients", staging.stg_patients(RawTables(spark, data_dir).patients, as_date(as_of)))
    return spark.table("stg_patients")


def materialize_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """Publish the patient dimension as a table version and read it back."""
    store = TableStore(spark, target or scratch_path(spark, "tables"))
    store.replace("dim_patients", marts.dim_patients(RawTables(spark, data_dir).patients, as_date(as_of)))
    return store.read("dim_patients")


def load_with_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the rows that keep the schema's constraints and quarantine the others; returns what they break."""
    tables = RawTables(spark, data_dir, keep_stored=True).all()
    return quarantine.load_with_quarantine(tables, TableStore(spark, target or scratch_path(spark, "load")))


def measure_evidence_lineage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every source row behind the rows of the three measure tables."""
    t = RawTables(spark, data_dir)
    return lineage.measure_evidence_lineage(t.patients, t.encounters, t.diagnoses, t.procedures, t.lab_results, as_date(as_of))


def payer_cost_per_member_month(spark: SparkSession, data_dir: str, first="2019-01-01", last="2025-12-31") -> DataFrame:
    """Members, claims and amount paid per member for each payer, from the month of `first` to that of `last`."""
    t = RawTables(spark, data_dir)
    return claims.payer_cost_per_member_month(t.claims, t.payer_rosters, as_date(first), as_date(last))


def patient_record_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge duplicate patient records, move their events, and count both."""
    return record_merge.patient_record_merge(RawTables(spark, data_dir).all(), TableStore(spark, target or scratch_path(spark, "merge")))


def deidentified_extract(spark: SparkSession, data_dir: str, secret: str = "secret", as_of=DEFAULT_AS_OF,
                         target: str | None = None) -> DataFrame:
    """Publish all raw tables without names, real ids and real dates; returns the encounters.

    Anyone with the secret can recognise known ids, so give one of your own.
    """
    store = TableStore(spark, target or scratch_path(spark, "deidentified"))
    deidentify.deidentified_extract(RawTables(spark, data_dir).all(), store, secret, as_date(as_of))
    return store.read("encounters")


def provider_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Diabetes and screening results per provider; each patient's provider is published first."""
    t = RawTables(spark, data_dir)
    attributed = _published(spark, "patient_providers", providers.patient_providers(t.encounters, as_of), target)
    built = _measures(t, as_date(as_of))
    return providers.provider_scorecard({m.measure_id: built.by_id(m.measure_id) for m in measures.MEASURES if m.subject == "patient_id"},
                                        attributed)


def continuous_enrollment(spark: SparkSession, data_dir: str, year: int = 2025, gap_days: int = 45) -> DataFrame:
    return enrollment.continuous_enrollment(RawTables(spark, data_dir).payer_rosters, year, gap_days)


def value_set_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that a measure overlooks for their case, blanks or dots, and what it loses by them."""
    return value_sets.value_set_near_misses(RawTables(spark, data_dir).all())
