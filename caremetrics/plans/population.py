"""Population reporting over measure tables: strata, payers, facilities, gaps, trends, diffs."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import age_in_years_on, ntz_lit, years_before
from caremetrics.functions.rates import rate_percent
from caremetrics.functions.text import plain_number_decimal
from caremetrics.operators.latest import latest_per_key
from caremetrics.plans import evidence
from caremetrics.plans.enrollment import covering
from caremetrics.plans.measures import (
    A1C_CONTROL_THRESHOLD, BREAST_CANCER_SCREENING, DIABETES_A1C, MEASURES, SURGICAL_DEATHS, MeasureTables,
)

STRATIFIERS = ("race", "ethnicity", "gender")


def _rated(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.sum("denominator").cast("long").alias("denominator"),
                 F.sum("numerator").cast("long").alias("numerator"))
            .withColumn("rate", rate_percent(F.col("numerator"), F.col("denominator"))))


def _patient_measures(tables: MeasureTables) -> DataFrame:
    cols = ["patient_id", "denominator", "numerator"]
    return (tables.diabetes_a1c.select(F.lit(DIABETES_A1C.measure_id).alias("measure_id"), *cols)
            .unionByName(tables.breast_cancer_screening.select(
                F.lit(BREAST_CANCER_SCREENING.measure_id).alias("measure_id"), *cols)))


def measure_rates_by_stratum(tables: MeasureTables, patients: DataFrame) -> DataFrame:
    """Rates of the two patient measures by race, ethnicity and gender (raw values)."""
    people = patients.select("patient_id", *STRATIFIERS)
    rows = _patient_measures(tables).join(people, "patient_id", "left")
    pairs = F.array(*[F.struct(F.lit(s).alias("stratifier"), F.col(s).alias("stratum_value"))
                      for s in STRATIFIERS])
    stacked = rows.select("measure_id", "denominator", "numerator", F.inline(pairs))
    return _rated(stacked, ["measure_id", "stratifier", "stratum_value"])


def measure_rates_by_payer(tables: MeasureTables, rosters: DataFrame, as_of) -> DataFrame:
    """Rates per payer of enrolment on `as_of`; patients with no payer count under NULL."""
    members = covering(rosters, as_of).select("patient_id", "payer_id").distinct()
    rows = _patient_measures(tables).join(members, "patient_id", "left")
    return _rated(rows, ["measure_id", "payer_id"])


def psi04_rates_by_facility(tables: MeasureTables, encounters: DataFrame) -> DataFrame:
    facilities = encounters.select("encounter_id", "facility_id").dropDuplicates(["encounter_id"])
    rows = tables.surgical_deaths.select("encounter_id", "denominator", "numerator") \
        .join(facilities, "encounter_id", "left")
    return _rated(rows, ["facility_id"])


def care_gap_list(tables: MeasureTables) -> DataFrame:
    """Patients in a denominator who miss the numerator, with the reason and last evidence."""
    a1c = tables.diabetes_a1c.where(F.col("numerator") == 0).select(
        F.lit(DIABETES_A1C.measure_id).alias("measure_id"), "patient_id", "mrn", "full_name",
        F.when(F.col("most_recent_a1c_date").isNull(), "no_test")
         .when(F.col("most_recent_a1c").isNull(), "unusable_result")
         .otherwise("not_controlled").alias("gap_reason"),
        F.col("most_recent_a1c_date").alias("last_evidence_date"))
    bcs = tables.breast_cancer_screening.where(F.col("numerator") == 0).select(
        F.lit(BREAST_CANCER_SCREENING.measure_id).alias("measure_id"), "patient_id", "mrn", "full_name",
        F.when(F.col("screening_count").isNull(), "never_screened").otherwise("overdue").alias("gap_reason"),
        F.col("last_screening_date").alias("last_evidence_date"))
    return a1c.unionByName(bcs)


def measure_trend_yearly(patients, encounters, diagnoses, procedures, lab_results,
                         first_year: int = 2019, last_year: int = 2025) -> DataFrame:
    """The measure summary scored on 31 December of every year in the range, in one pass.

    Each event table is read once: latest A1c rows are found per (patient, calendar year),
    the screening history and the surgical stays do not depend on the date, and only the
    patient and stay populations are expanded over the years (a fixed, small factor) to
    apply each year's age bands and lookbacks.  The result equals scoring every year with
    the single-date measures.
    """
    years = list(range(first_year, last_year + 1))
    year_col = F.explode(F.array(*[F.lit(y) for y in years])).alias("measurement_year")
    as_of = F.make_date(F.col("measurement_year"), F.lit(12), F.lit(31))

    # Diabetes A1c control.
    yearly_patients = patients.select("patient_id", "date_of_birth", "gender", year_col) \
        .withColumn("age_years", age_in_years_on(F.col("date_of_birth"), as_of))
    diabetic = (yearly_patients.where(F.col("age_years").between(18, 75))
                .join(evidence.diabetes_cohort(diagnoses), "patient_id", "left_semi"))
    start, stop = ntz_lit(date(first_year, 1, 1)), ntz_lit(date(last_year + 1, 1, 1))
    a1c_rows = (lab_results.where((F.col("result_date") >= start) & (F.col("result_date") < stop))
                .where(F.col("patient_id").isNotNull() & evidence.is_a1c_lab())
                .select("patient_id", F.year("result_date").alias("measurement_year"),
                        "result_date", "lab_result_id", "result_value"))
    latest = latest_per_key(a1c_rows, ["patient_id", "measurement_year"],
                            ["result_date", "lab_result_id"], ["result_value"])
    a1c = (diabetic.join(latest, ["patient_id", "measurement_year"], "left")
           .select("measurement_year", F.lit(DIABETES_A1C.measure_id).alias("measure_id"),
                   F.coalesce(plain_number_decimal(F.col("result_value")) < F.lit(A1C_CONTROL_THRESHOLD),
                              F.lit(False)).cast("int").alias("numerator")))

    # Breast cancer screening: the history is all time, only the lookback moves.
    women = yearly_patients.where((F.col("gender") == F.lit(codes.FEMALE)) & F.col("age_years").between(50, 74))
    lookback = F.make_timestamp_ntz(F.col("measurement_year") - 2, F.lit(12), F.lit(31),
                                    F.lit(0), F.lit(0), F.lit(0))
    bcs = (women.join(evidence.screening_history(procedures), "patient_id", "left")
           .select("measurement_year", F.lit(BREAST_CANCER_SCREENING.measure_id).alias("measure_id"),
                   F.coalesce(F.col("last_screening_date") >= lookback, F.lit(False)).cast("int")
                    .alias("numerator")))

    # Surgical deaths: each surgical stay counts in every year whose lookback it meets.
    earliest = ntz_lit(years_before(date(first_year, 12, 31), 1))
    stays = (encounters.where((F.col("encounter_type") == F.lit(codes.INPATIENT))
                              & (F.col("admission_date") >= earliest))
             .select("encounter_id", "encounter_type", "admission_date", "discharge_date")
             .dropDuplicates(["encounter_id"])
             .join(evidence.surgical_encounters(procedures), "encounter_id", "left_semi"))
    marks = evidence.death_proxy_encounters(diagnoses).withColumn("_dx", F.lit(True))
    cutoff = F.make_timestamp_ntz(F.col("measurement_year") - 1, F.lit(12), F.lit(31),
                                  F.lit(0), F.lit(0), F.lit(0))
    psi = (stays.join(marks, "encounter_id", "left")
           .select(year_col, "admission_date",
                   evidence.death_condition(F.coalesce(F.col("_dx"), F.lit(False))).cast("int").alias("numerator"))
           .where(F.col("admission_date") >= cutoff)
           .select("measurement_year", F.lit(SURGICAL_DEATHS.measure_id).alias("measure_id"), "numerator"))

    totals = (a1c.unionByName(bcs).unionByName(psi)
              .groupBy("measurement_year", "measure_id")
              .agg(F.count(F.lit(1)).alias("denominator"), F.sum("numerator").alias("numerator")))
    spark = patients.sparkSession
    grid = spark.createDataFrame([(y, m.measure_id) for y in years for m in MEASURES],
                                 "measurement_year int, measure_id string")
    return (grid.join(totals, ["measurement_year", "measure_id"], "left")
            .select(F.col("measurement_year").cast("int"), "measure_id",
                    F.coalesce(F.col("denominator"), F.lit(0)).cast("long").alias("denominator"),
                    F.coalesce(F.col("numerator"), F.lit(0)).cast("long").alias("numerator"))
            .withColumn("rate", rate_percent(F.col("numerator"), F.col("denominator"))))


def _subjects(tables: MeasureTables) -> DataFrame:
    frames = []
    for info in MEASURES:
        frames.append(tables.by_id(info.measure_id).select(
            F.lit(info.measure_id).alias("measure_id"),
            F.col(info.subject).alias("subject_id"), "numerator"))
    return reduce(DataFrame.unionByName, frames)


def measure_result_diff(tables_a: MeasureTables, tables_b: MeasureTables) -> DataFrame:
    """Subjects whose membership or numerator differs between two measurement dates."""
    a = _subjects(tables_a).withColumnRenamed("numerator", "numerator_a").withColumn("in_a", F.lit(True))
    b = _subjects(tables_b).withColumnRenamed("numerator", "numerator_b").withColumn("in_b", F.lit(True))
    j = a.join(b, ["measure_id", "subject_id"], "full")
    in_a = F.coalesce("in_a", F.lit(False))
    in_b = F.coalesce("in_b", F.lit(False))
    changed = (in_a != in_b) | ~F.col("numerator_a").eqNullSafe(F.col("numerator_b"))
    return j.where(changed).select("measure_id", "subject_id", in_a.alias("in_a"), in_b.alias("in_b"),
                                   F.col("numerator_a").cast("int"), F.col("numerator_b").cast("int"))
