"""Marts: the patient dimension and the encounter fact, with eligibility and stay flags.

Every flag is wrapped in coalesce(..., false), so a NULL age, gender, type or stay gives
false rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.plans.staging import stg_encounters, stg_patients


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _age_between(lo: int, hi: int) -> Column:
    return F.col("age_years").between(lo, hi)


def patient_flags() -> dict[str, Column]:
    female = F.col("gender") == F.lit(codes.FEMALE)
    return {
        "is_adult": _flag(_age_between(18, 75)),
        "is_colorectal_screening_age": _flag(_age_between(50, 75)),
        "is_cervical_screening_age": _flag(_age_between(21, 64)),
        "is_breast_cancer_screening_age": _flag(_age_between(50, 74)),
        "is_cervical_screening_eligible": _flag(female & _age_between(21, 64)),
        "is_breast_cancer_screening_eligible": _flag(female & _age_between(50, 74)),
    }


def dim_patients(patients: DataFrame, as_of) -> DataFrame:
    """Staged patients plus six age and gender flags."""
    return dim_from_staged(stg_patients(patients, as_of))


def dim_from_staged(staged: DataFrame) -> DataFrame:
    """The patient dimension from already staged patients (with age_years and full_name)."""
    return staged.withColumns(patient_flags())


def encounter_flags() -> dict[str, Column]:
    t = F.col("encounter_type")
    stay = F.col("length_of_stay_days")
    return {
        "is_inpatient_encounter": _flag(t.isin(codes.INPATIENT, codes.EMERGENCY)),
        "is_outpatient_encounter": _flag(t == F.lit(codes.OUTPATIENT)),
        "is_extended_stay": _flag(stay > 30),
        "is_short_stay": _flag((t == F.lit(codes.INPATIENT)) & (stay <= 4)),
        "is_same_day_ed_discharge": _flag(
            (t == F.lit(codes.EMERGENCY))
            & (F.to_date("admission_date") == F.to_date("discharge_date"))),
    }


def fact_encounters(encounters: DataFrame) -> DataFrame:
    """Staged encounters plus five setting and stay flags."""
    return stg_encounters(encounters).withColumns(encounter_flags())
