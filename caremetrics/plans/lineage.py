"""The source rows behind every row of the measure tables, for audit.

Rows that put a subject into a measure have the role `denominator`, rows that were looked at for
its result have the role `numerator`, whether or not the result is 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.text import starts_with_any
from caremetrics.plans import evidence, measures
from caremetrics.session import checkpoint_dir
from caremetrics.sources.schemas import spec

DENOMINATOR, NUMERATOR = "denominator", "numerator"


def measure_evidence_lineage(patients: DataFrame, encounters: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                             lab_results: DataFrame, as_of) -> DataFrame:
    """(measure_id, subject_id, role, table_name, row_id, created_at), each source row once per subject and role.

    Events are filtered to the measure's codes before they meet its subjects, and each
    subject is in one row there, so no join multiplies rows.
    """
    checkpoint_dir(patients.sparkSession)
    built = measures.build_measures(patients, encounters, diagnoses, procedures, lab_results, as_of)
    latest_labs = evidence.latest_a1c_per_patient(lab_results, as_of).select("patient_id", "lab_result_id")
    labs = lab_results.where(evidence.is_a1c_lab()).join(latest_labs, ["patient_id", "lab_result_id"], "left_semi")
    code, performed = F.col("diagnosis_code"), F.col("procedure_code")
    sources = [
        (measures.DIABETES_A1C, DENOMINATOR, "patients", patients),
        (measures.DIABETES_A1C, DENOMINATOR, "diagnoses", diagnoses.where(starts_with_any(code, codes.DIABETES_PREFIXES))),
        (measures.DIABETES_A1C, NUMERATOR, "lab_results", labs),
        (measures.BREAST_CANCER_SCREENING, DENOMINATOR, "patients", patients),
        (measures.BREAST_CANCER_SCREENING, NUMERATOR, "patient_procedures", procedures.where(performed.isin(*codes.MAMMOGRAPHY_CODES))),
        (measures.SURGICAL_DEATHS, DENOMINATOR, "encounters", encounters),
        (measures.SURGICAL_DEATHS, DENOMINATOR, "patient_procedures", procedures.where(performed.isin(*codes.SURGICAL_CODES))),
        (measures.SURGICAL_DEATHS, NUMERATOR, "diagnoses", diagnoses.where(code.isin(*codes.DEATH_PROXY_CODES))),
    ]
    subjects = {m: built.by_id(m.measure_id).select(F.col(m.subject).alias("subject_id")).distinct().checkpoint()
                for m in measures.MEASURES}
    rows = [df.select(F.col(m.subject).alias("subject_id"), F.lit(m.measure_id).alias("measure_id"), F.lit(role).alias("role"),
                      F.lit(table).alias("table_name"), F.col(spec(table).key).alias("row_id"), "created_at")
            .join(subjects[m], "subject_id", "left_semi") for m, role, table, df in sources]
    return (reduce(DataFrame.unionByName, rows).distinct()
            .select("measure_id", "subject_id", "role", "table_name", "row_id", "created_at"))
