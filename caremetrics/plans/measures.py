"""Quality measures: one row per eligible subject with a 0/1 numerator.

Eligibility is applied as a filter on the rule itself and first, so it reaches the scan
and every later join works on the eligible population only.  Evidence is reduced to one
row per subject before the join (see `evidence`), so the joins are one-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import as_date, date_lit, ntz_lit, stay_days, years_before
from caremetrics.plans import evidence
from caremetrics.plans.marts import dim_patients


@dataclass(frozen=True)
class MeasureInfo:
    measure_id: str
    measure_name: str
    subject: str  # patient_id or encounter_id


DIABETES_A1C = MeasureInfo("HEDIS-DM-A1C", "Diabetes Care - Hemoglobin A1c", "patient_id")
BREAST_CANCER_SCREENING = MeasureInfo("HEDIS-BCS", "Breast Cancer Screening", "patient_id")
SURGICAL_DEATHS = MeasureInfo("HVBP-PSI-04", "Death among surgical inpatients", "encounter_id")

# Report order of the measures.
MEASURES = (DIABETES_A1C, BREAST_CANCER_SCREENING, SURGICAL_DEATHS)
BY_ID = {m.measure_id: m for m in MEASURES}

# The surgical death measure table labels itself with this shorter id.
PSI04_TABLE_ID = "PSI-04"

A1C_CONTROL_THRESHOLD = 8.0


def measure_info(measure_id: str) -> MeasureInfo:
    try:
        return BY_ID[measure_id]
    except KeyError:
        raise ValueError(f"unknown measure id {measure_id!r}; expected one of {list(BY_ID)}") from None


def birth_date_prefilter(as_of, min_age: int, max_age: int) -> Column:
    """A birth-date range containing every patient aged min_age to max_age on `as_of`.

    It is a little wider than the exact age rule (one day on each side) and is applied
    before it, so the Parquet scan can skip rows by birth date; the exact rule follows.
    """
    latest = years_before(as_of, min_age) + timedelta(days=1)
    earliest = years_before(as_of, max_age + 1) - timedelta(days=1)
    dob = F.col("date_of_birth")
    return (dob >= date_lit(earliest)) & (dob <= date_lit(latest))


def _eligible_base(patients: DataFrame, dim: DataFrame | None, as_of, min_age: int, max_age: int) -> DataFrame:
    """The patient dimension restricted by birth date: computed from `patients`, or a
    published dimension for the same measurement date when one is given."""
    prefilter = birth_date_prefilter(as_of, min_age, max_age)
    if dim is None:
        return dim_patients(patients.where(prefilter), as_of)
    return dim.where(prefilter)


def _one(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def hedis_diabetes_a1c(patients: DataFrame, diagnoses: DataFrame, lab_results: DataFrame,
                       as_of, min_age: int = 18, max_age: int = 75,
                       threshold: float = A1C_CONTROL_THRESHOLD, dim: DataFrame | None = None) -> DataFrame:
    """Diabetic patients aged 18 to 75 whose latest A1c of the year is under 8.0."""
    eligible = (_eligible_base(patients, dim, as_of, min_age, max_age)
                .where(F.col("age_years").between(min_age, max_age))
                .join(evidence.diabetes_cohort(diagnoses), "patient_id", "left_semi"))
    latest = evidence.latest_a1c_per_patient(lab_results, as_of)
    joined = eligible.join(latest, "patient_id", "left")
    return joined.select(
        "patient_id", "mrn", "full_name", "date_of_birth", "age_years",
        F.lit(1).cast("int").alias("denominator"),
        _one(F.coalesce(F.col("a1c_decimal") < F.lit(threshold), F.lit(False))).alias("numerator"),
        F.col("a1c_value").alias("most_recent_a1c"),
        F.col("result_date").alias("most_recent_a1c_date"),
        date_lit(as_of).alias("measurement_date"))


def hedis_breast_cancer_screening(patients: DataFrame, procedures: DataFrame, as_of,
                                  min_age: int = 50, max_age: int = 74,
                                  lookback_years: int = 2, dim: DataFrame | None = None) -> DataFrame:
    """Women aged 50 to 74 with a mammography at or after two years before `as_of`.

    The evidence covers all time; the lookback applies to the latest screening only.
    """
    cutoff = ntz_lit(years_before(as_of, lookback_years))
    eligible = (_eligible_base(patients, dim, as_of, min_age, max_age)
                .where((F.col("gender") == F.lit(codes.FEMALE))
                       & F.col("age_years").between(min_age, max_age)))
    joined = eligible.join(evidence.screening_history(procedures), "patient_id", "left")
    return joined.select(
        "patient_id", "mrn", "full_name", "date_of_birth", "age_years", "gender",
        F.lit(1).cast("int").alias("denominator"),
        _one(F.coalesce(F.col("last_screening_date") >= cutoff, F.lit(False))).alias("numerator"),
        "last_screening_date", "screening_count",
        date_lit(as_of).alias("measurement_date"))


def hedis_colorectal_cancer_screening(patients: DataFrame, procedures: DataFrame, as_of, min_age: int = 50, max_age: int = 75,
                                      tests=codes.COLORECTAL_TESTS) -> DataFrame:
    """Patients aged 50 to 75 with a colorectal cancer test that is still valid on `as_of`.

    Each kind of test is valid for its own time, so the latest of every kind is looked at.
    """
    eligible = _eligible_base(patients, None, as_of, min_age, max_age).where(F.col("age_years").between(min_age, max_age))
    done = (procedures.where(F.col("procedure_code").isin([code for code, _ in tests.values()]) & F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(*(F.max(F.when(F.col("procedure_code") == code, F.col("procedure_date"))).alias(f"last_{test}")
                                         for test, (code, _) in tests.items())))
    valid = F.greatest(F.lit(False), *(F.coalesce(F.col(f"last_{test}") >= ntz_lit(years_before(as_of, years)), F.lit(False))
                                       for test, (_, years) in tests.items()))
    return eligible.join(done, "patient_id", "left").select(
        "patient_id", "mrn", "full_name", "date_of_birth", "age_years", F.lit(1).cast("int").alias("denominator"),
        _one(valid).alias("numerator"), *(f"last_{test}" for test in tests), date_lit(as_of).alias("measurement_date"))


def hvbp_psi04(encounters: DataFrame, procedures: DataFrame, diagnoses: DataFrame, as_of,
               lookback_years: int = 1) -> DataFrame:
    """Inpatient stays admitted within a year before `as_of` with surgery; numerator is death.

    Procedures and diagnoses match on encounter_id alone; their dates are ignored.
    """
    cutoff = ntz_lit(years_before(as_of, lookback_years))
    stays = (encounters
             .where((F.col("encounter_type") == F.lit(codes.INPATIENT))
                    & (F.col("admission_date") >= cutoff))
             .select("encounter_id", "patient_id", "encounter_type", "admission_date", "discharge_date")
             .dropDuplicates(["encounter_id"]))
    surgical = stays.join(evidence.surgical_encounters(procedures), "encounter_id", "left_semi")
    marks = evidence.death_proxy_encounters(diagnoses).withColumn("_dx", F.lit(True))
    joined = surgical.join(marks, "encounter_id", "left")
    is_death = evidence.death_condition(F.coalesce(F.col("_dx"), F.lit(False)))
    return joined.select(
        "patient_id", "encounter_id", "admission_date", "discharge_date",
        stay_days(F.col("admission_date"), F.col("discharge_date")).alias("length_of_stay_days"),
        F.lit(1).cast("int").alias("denominator"),
        _one(is_death).alias("numerator"),
        F.lit(True).alias("has_surgical_procedure"),
        is_death.alias("is_death"),
        F.lit(PSI04_TABLE_ID).alias("measure_id"),
        F.lit(SURGICAL_DEATHS.measure_name).alias("measure_name"),
        date_lit(as_of).alias("measurement_date"))


def custom_measure(patients: DataFrame, as_of, denominator: Column | str,
                   numerator: Column | str) -> DataFrame:
    """A user-defined measure from two boolean conditions over the patient dimension.

    Conditions may be Columns or SQL expression text; a NULL result counts as false.
    """
    den = F.expr(denominator) if isinstance(denominator, str) else denominator
    num = F.expr(numerator) if isinstance(numerator, str) else numerator
    dim = dim_patients(patients, as_of)
    return (dim.where(F.coalesce(den, F.lit(False)))
               .select("patient_id", "mrn", "full_name",
                       F.lit(1).cast("int").alias("denominator"),
                       _one(F.coalesce(num, F.lit(False))).alias("numerator")))


@dataclass
class MeasureTables:
    """The three measure tables for one measurement date."""
    diabetes_a1c: DataFrame
    breast_cancer_screening: DataFrame
    surgical_deaths: DataFrame

    def by_id(self, measure_id: str) -> DataFrame:
        info = measure_info(measure_id)
        return {DIABETES_A1C: self.diabetes_a1c,
                BREAST_CANCER_SCREENING: self.breast_cancer_screening,
                SURGICAL_DEATHS: self.surgical_deaths}[info]


def build_measures(patients: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                   procedures: DataFrame, lab_results: DataFrame, as_of,
                   dim: DataFrame | None = None) -> MeasureTables:
    """The three measure tables; `dim` may be a published patient dimension for `as_of`."""
    as_of = as_date(as_of)
    return MeasureTables(
        hedis_diabetes_a1c(patients, diagnoses, lab_results, as_of, dim=dim),
        hedis_breast_cancer_screening(patients, procedures, as_of, dim=dim),
        hvbp_psi04(encounters, procedures, diagnoses, as_of))
