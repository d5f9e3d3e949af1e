"""Reports over measure tables: summary, subject details, nested detail report, profiles.

Totals are global aggregates per measure (each is one row even for an empty measure) and
are unioned afterwards; a group-by after the union would drop an empty measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions.dates import date_lit
from caremetrics.functions.rates import rate_percent
from caremetrics.operators.ordering import with_global_position
from caremetrics.plans.marts import dim_patients
from caremetrics.plans.measures import (
    BREAST_CANCER_SCREENING, DIABETES_A1C, MEASURES, SURGICAL_DEATHS, MeasureTables, measure_info,
)


def measure_totals(measure: DataFrame) -> DataFrame:
    """Global sums of both indicators and the row count; one row of zeros when empty."""
    return measure.agg(
        F.coalesce(F.sum("denominator"), F.lit(0)).cast("long").alias("denominator"),
        F.coalesce(F.sum("numerator"), F.lit(0)).cast("long").alias("numerator"),
        F.count(F.lit(1)).alias("row_count"))


def measure_rate(measure: DataFrame) -> DataFrame:
    """Totals plus `rate`, the percentage rounded half up to 2 places."""
    t = measure_totals(measure)
    return t.withColumn("rate", rate_percent(F.col("numerator"), F.col("denominator")))


def measure_union(tagged: dict[str, DataFrame]) -> DataFrame:
    """Stack results of several measures tagged with `measure_id`; columns may differ."""
    frames = [df.withColumn("measure_id", F.lit(mid)) for mid, df in tagged.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def measure_summary(tables: MeasureTables, as_of, with_row_count: bool = False) -> DataFrame:
    """One row per measure in report order, empty measures included as zeros.

    With `with_row_count`, also the number of rows of each measure table.
    """
    rows = []
    for position, info in enumerate(MEASURES, start=1):
        rows.append(measure_rate(tables.by_id(info.measure_id)).select(
            F.lit(position).cast("int").alias("position"),
            F.lit(info.measure_id).alias("measure_id"),
            F.lit(info.measure_name).alias("measure_name"),
            "denominator", "numerator", "rate",
            date_lit(as_of).alias("measurement_date"), "row_count"))
    out = reduce(DataFrame.unionByName, rows)
    return out if with_row_count else out.drop("row_count")


def _subject_rows(tables: MeasureTables, patients: DataFrame, measure_id: str, as_of) -> DataFrame:
    info = measure_info(measure_id)
    m = tables.by_id(measure_id)
    if info is SURGICAL_DEATHS:
        people = dim_patients(patients, as_of).select("patient_id", "mrn", "full_name", "age_years")
        m = m.select("patient_id", "encounter_id", "denominator", "numerator", "measurement_date") \
             .join(people, "patient_id", "left")
    else:
        m = m.withColumn("encounter_id", F.lit(None).cast("string"))
    return m.select("patient_id", "encounter_id", "mrn", "full_name", "age_years",
                    "denominator", "numerator", "measurement_date")


def detail_order(collation: str | None = None) -> list:
    """Name ascending, then patient id, then encounter id, NULLs last.

    Names compare by binary code point unless a collation is given (for example
    "UNICODE", which sorts 'de Vries' next to 'De Vries' rather than after 'Zed').
    """
    name = F.col("full_name") if collation is None else F.collate(F.col("full_name"), collation)
    return [name.asc_nulls_last(), F.col("patient_id").asc_nulls_last(),
            F.col("encounter_id").asc_nulls_last()]


def measure_patient_details(tables: MeasureTables, patients: DataFrame, measure_id: str,
                            as_of, collation: str | None = None) -> DataFrame:
    """A measure's subjects with identity and indicators, positioned by name, then ids."""
    rows = _subject_rows(tables, patients, measure_id, as_of)
    positioned = with_global_position(rows, detail_order(collation))
    return positioned.select(
        F.lit(measure_id).alias("measure_id"), "position", "patient_id", "encounter_id", "mrn",
        "full_name", "age_years", "denominator", "numerator", "measurement_date")


DETAIL_FIELDS = ("position", "patient_id", "encounter_id", "mrn", "full_name", "age_years",
                 "denominator", "numerator", "measurement_date")


def measure_detail_report(tables: MeasureTables, patients: DataFrame, measure_id: str,
                          as_of) -> DataFrame:
    """One row: totals and rate, with all subject rows nested in position order.

    The nested list holds the whole population in one value, by design of this report;
    `measure_patient_details` is the form to use for large populations.
    """
    info = measure_info(measure_id)
    details = measure_patient_details(tables, patients, measure_id, as_of)
    nested = details.agg(
        F.coalesce(F.sum("denominator"), F.lit(0)).cast("long").alias("total_denominator"),
        F.coalesce(F.sum("numerator"), F.lit(0)).cast("long").alias("total_numerator"),
        F.sort_array(F.collect_list(F.struct(*DETAIL_FIELDS))).alias("patient_details"))
    return nested.select(
        F.lit(info.measure_id).alias("measure_id"), F.lit(info.measure_name).alias("measure_name"),
        "total_denominator", "total_numerator",
        rate_percent(F.col("total_numerator"), F.col("total_denominator")).alias("overall_rate"),
        "patient_details")


def patient_measure_profile(tables: MeasureTables, patient_ids: DataFrame) -> DataFrame:
    """Each requested patient's diabetes and screening results with their evidence.

    `patient_ids` holds one column `patient_id`; a patient in neither measure gets an empty
    list.  The surgical death measure is encounter-level and is left out.
    """
    a1c = tables.diabetes_a1c.select(
        "patient_id", "denominator", "numerator",
        F.struct(F.col("most_recent_a1c"), F.col("most_recent_a1c_date"),
                 F.lit(None).cast("timestamp_ntz").alias("last_screening_date"),
                 F.lit(None).cast("long").alias("screening_count")).alias("additional_info"))
    bcs = tables.breast_cancer_screening.select(
        "patient_id", "denominator", "numerator",
        F.struct(F.lit(None).cast("double").alias("most_recent_a1c"),
                 F.lit(None).cast("timestamp_ntz").alias("most_recent_a1c_date"),
                 F.col("last_screening_date"), F.col("screening_count")).alias("additional_info"))
    stacked = measure_union({DIABETES_A1C.measure_id: a1c,
                             BREAST_CANCER_SCREENING.measure_id: bcs})
    names = F.when(F.col("measure_id") == DIABETES_A1C.measure_id, DIABETES_A1C.measure_name) \
             .otherwise(BREAST_CANCER_SCREENING.measure_name)
    per_patient = (stacked.join(patient_ids.select("patient_id").distinct(), "patient_id", "left_semi")
                   .groupBy("patient_id")
                   .agg(F.sort_array(F.collect_list(F.struct(
                       "measure_id", names.alias("measure_name"), "denominator", "numerator",
                       "additional_info"))).alias("measures")))
    return (patient_ids.select("patient_id").distinct()
            .join(per_patient, "patient_id", "left")
            .withColumn("measures", F.coalesce(
                F.col("measures"), F.array().cast(per_patient.schema["measures"].dataType))))


def patient_results(tables: MeasureTables) -> DataFrame:
    """Each patient's rows of the diabetes and screening measures with their evidence."""
    evidence = {DIABETES_A1C: ["most_recent_a1c", "most_recent_a1c_date"],
                BREAST_CANCER_SCREENING: ["last_screening_date", "screening_count"]}
    rows = [tables.by_id(info.measure_id).select(
        "patient_id", F.lit(info.measure_id).alias("measure_id"), F.lit(info.measure_name).alias("measure_name"),
        "denominator", "numerator", *columns) for info, columns in evidence.items()]
    return rows[0].unionByName(rows[1], allowMissingColumns=True)


def patient_lookup(measure: DataFrame, patient_id: str) -> DataFrame:
    """One patient's rows of a measure table, selected by a bound value (never SQL text)."""
    return measure.where(F.col("patient_id") == F.lit(patient_id))
