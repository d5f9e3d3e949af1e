"""Staging models: raw rows kept as they are, plus derived columns.

Staging keeps every raw row, repeats included; deduplication happens where a model's grain
requires it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import age_in_years, stay_days
from caremetrics.functions.text import full_name, starts_with_any


def stg_patients(patients: DataFrame, as_of) -> DataFrame:
    """Patients plus `age_years` on `as_of` and `full_name`."""
    return patients.withColumns({
        "age_years": age_in_years(F.col("date_of_birth"), as_of),
        "full_name": full_name(F.col("first_name"), F.col("last_name")),
    })


def stg_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters plus fractional `length_of_stay_days`."""
    return encounters.withColumn(
        "length_of_stay_days", stay_days(F.col("admission_date"), F.col("discharge_date")))


def diagnosis_category(code):
    """Category of a raw ICD-10 code; first match wins, anything else is 'Other'."""
    return (F.when(starts_with_any(code, codes.DIABETES_PREFIXES), F.lit("Diabetes"))
             .when(starts_with_any(code, codes.HYPERTENSION_PREFIXES), F.lit("Hypertension"))
             .when(code.startswith(codes.CANCER_PREFIX)
                   & ~code.startswith(codes.CANCER_EXCLUDED_PREFIX), F.lit("Cancer"))
             .when(code.startswith(codes.MENTAL_HEALTH_PREFIX), F.lit("Mental Health"))
             .otherwise(F.lit("Other")))


def stg_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnoses plus `diagnosis_category` from code prefixes."""
    return diagnoses.withColumn("diagnosis_category", diagnosis_category(F.col("diagnosis_code")))
