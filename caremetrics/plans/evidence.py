"""Evidence for the measures: cohorts, lab values, screening history and stay flags.

Each function reduces an event table to at most one row per subject before it is joined to
a population, so joins never multiply rows and the shuffles carry aggregates, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import ntz_lit, stay_days, year_bounds
from caremetrics.functions.text import plain_number, plain_number_decimal, starts_with_any
from caremetrics.operators.existence import distinct_keys
from caremetrics.operators.latest import latest_per_key


def diabetes_cohort(diagnoses: DataFrame, prefixes=codes.DIABETES_PREFIXES) -> DataFrame:
    """Distinct non-NULL patient ids with a code starting with a diabetes prefix, any date."""
    hits = diagnoses.where(starts_with_any(F.col("diagnosis_code"), prefixes))
    return distinct_keys(hits, "patient_id")


def is_a1c_lab() -> F.Column:
    return ((F.col("lab_code") == F.lit(codes.A1C_LAB_CODE))
            | F.col("lab_name").ilike(f"%{codes.A1C_LAB_NAME_FRAGMENT}%"))


def a1c_lab_values(lab_results: DataFrame) -> DataFrame:
    """A1c rows (repeats kept) with `a1c_value`, the number when the text is plain digits."""
    return (lab_results.where(is_a1c_lab())
            .select("lab_result_id", "patient_id", "lab_code", "lab_name", "result_value",
                    "result_date", plain_number(F.col("result_value")).alias("a1c_value")))


def latest_a1c_per_patient(lab_results: DataFrame, as_of) -> DataFrame:
    """Each patient's latest A1c row in the calendar year of `as_of`, usable or not.

    Ties on result_date go to the greater lab_result_id.  The latest row wins even when its
    text is not a number; an earlier good value is not used.  Also returns `a1c_decimal`,
    the exact value used for threshold comparisons.
    """
    start, end = year_bounds(as_of)
    rows = (lab_results
            .where((F.col("result_date") >= ntz_lit(start)) & (F.col("result_date") < ntz_lit(end)))
            .where(F.col("patient_id").isNotNull() & is_a1c_lab())
            .select("patient_id", "result_date", "lab_result_id", "result_value"))
    latest = latest_per_key(rows, ["patient_id"], ["result_date", "lab_result_id"], ["result_value"])
    return latest.select(
        "patient_id", "lab_result_id", "result_date", "result_value",
        plain_number(F.col("result_value")).alias("a1c_value"),
        plain_number_decimal(F.col("result_value")).alias("a1c_decimal"))


def screening_history(procedures: DataFrame, value_set=codes.MAMMOGRAPHY_CODES) -> DataFrame:
    """Per patient: latest screening time and all-time count of distinct screening rows.

    Copies of one procedure row count once; undated rows count but give no date.
    """
    rows = (procedures
            .where(F.col("procedure_code").isin(*value_set) & F.col("patient_id").isNotNull())
            .select("procedure_id", "patient_id", "procedure_date")
            .dropDuplicates(["procedure_id", "patient_id", "procedure_date"]))
    return (rows.groupBy("patient_id")
                .agg(F.max("procedure_date").alias("last_screening_date"),
                     F.count(F.lit(1)).alias("screening_count")))


def surgical_encounters(procedures: DataFrame, value_set=codes.SURGICAL_CODES) -> DataFrame:
    """Distinct encounter ids with at least one surgical procedure, whatever its date."""
    return distinct_keys(procedures.where(F.col("procedure_code").isin(*value_set)), "encounter_id")


def death_proxy_encounters(diagnoses: DataFrame, value_set=codes.DEATH_PROXY_CODES) -> DataFrame:
    """Distinct encounter ids carrying a death-proxy diagnosis, whatever its date."""
    return distinct_keys(diagnoses.where(F.col("diagnosis_code").isin(*value_set)), "encounter_id")


def death_condition(has_death_dx: F.Column) -> F.Column:
    """Discharged Inpatient stay of strictly more than one day with a death-proxy diagnosis."""
    stay = stay_days(F.col("admission_date"), F.col("discharge_date"))
    return F.coalesce(
        (F.col("encounter_type") == F.lit(codes.INPATIENT))
        & F.col("discharge_date").isNotNull() & (stay > 1.0) & has_death_dx,
        F.lit(False))


def surgical_encounter_flags(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """One row per distinct encounter id with `has_surgical_procedure`."""
    enc = distinct_keys(encounters, "encounter_id")
    marks = surgical_encounters(procedures).withColumn("_hit", F.lit(True))
    return (enc.join(marks, "encounter_id", "left")
               .select("encounter_id",
                       F.coalesce(F.col("_hit"), F.lit(False)).alias("has_surgical_procedure")))


def inpatient_death_flags(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One row per distinct encounter id with `is_death`, never NULL."""
    enc = (encounters.where(F.col("encounter_id").isNotNull())
           .select("encounter_id", "encounter_type", "admission_date", "discharge_date")
           .dropDuplicates(["encounter_id"]))
    marks = death_proxy_encounters(diagnoses).withColumn("_dx", F.lit(True))
    return (enc.join(marks, "encounter_id", "left")
               .select("encounter_id", death_condition(F.coalesce(F.col("_dx"), F.lit(False)))
                       .alias("is_death")))


def with_cohort_membership(patients: DataFrame, cohort: DataFrame, flag: str = "in_cohort") -> DataFrame:
    """Every patient with a flag for membership of a distinct cohort (a left join on the key)."""
    marks = cohort.select("patient_id").distinct().withColumn(flag, F.lit(True))
    return (patients.join(marks, "patient_id", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def latest_encounter_per_patient(encounters: DataFrame) -> DataFrame:
    """Each patient's latest admission; ties go to the greater encounter id."""
    rows = encounters.where(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull())
    return latest_per_key(rows, ["patient_id"], ["admission_date", "encounter_id"],
                          ["encounter_type", "facility_id", "discharge_date"])
