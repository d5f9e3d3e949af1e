"""Utilization: per-patient encounter summaries, daily census and length-of-stay statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import date_lit, stay_days
from caremetrics.operators.joins import join_null_safe
from caremetrics.operators.next_event import join_next_event
from caremetrics.operators.stats import exact_median

# Sums, means and medians of stays are rounded to this many decimal places of a day
# (about 86 microseconds), so the result does not depend on the order of summation.
STAY_DECIMALS = 9

CENSUS_FIRST_DAY = date(2019, 1, 1)
CENSUS_LAST_DAY = date(2025, 12, 31)


def distinct_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter id (rows sharing an id are copies of one delivery)."""
    return encounters.dropDuplicates(["encounter_id"])


def patient_encounter_summary(encounters: DataFrame) -> DataFrame:
    e = distinct_encounters(encounters.where(F.col("patient_id").isNotNull()))
    t = F.col("encounter_type")
    stay = stay_days(F.col("admission_date"), F.col("discharge_date"))
    counted_stay = F.when((t == codes.INPATIENT) & (stay >= 0), stay)
    return e.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(t == codes.INPATIENT).alias("inpatient_count"),
        F.count_if(t == codes.EMERGENCY).alias("emergency_count"),
        F.min("admission_date").alias("first_admission"),
        F.max("admission_date").alias("last_admission"),
        F.round(F.coalesce(F.sum(counted_stay), F.lit(0.0)), STAY_DECIMALS).cast("double").alias("inpatient_days"))


def daily_inpatient_census(encounters: DataFrame, first_day=CENSUS_FIRST_DAY,
                           last_day=CENSUS_LAST_DAY) -> DataFrame:
    """Inpatients in house per facility and day, from a running sum of admissions and exits.

    Each stay contributes +1 on its admission day and -1 on the day after its discharge
    (clamped to the reporting window), so the work grows with the number of stays and the
    number of output days, never with stay lengths.
    """
    first, last = date_lit(first_day), date_lit(last_day)
    stays = (distinct_encounters(encounters.where(F.col("encounter_type") == codes.INPATIENT))
             .where(F.col("admission_date").isNotNull())
             .where(F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date")))
             .select("facility_id", F.to_date("admission_date").alias("_in"),
                     F.date_add(F.to_date("discharge_date"), 1).alias("_out")))
    stays = stays.where((F.col("_in") <= last) & (F.col("_out").isNull() | (F.col("_out") > first)))
    deltas = (stays.select("facility_id", F.greatest("_in", first).alias("_day"), F.lit(1).alias("_d"))
              .unionByName(stays.where(F.col("_out").isNotNull() & (F.col("_out") <= last))
                           .select("facility_id", F.col("_out").alias("_day"), F.lit(-1).alias("_d"))))
    per_day = deltas.groupBy("facility_id", "_day").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy("facility_id").orderBy("_day")
    levels = per_day.select(
        "facility_id", "_day",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("census"),
        F.coalesce(F.date_sub(F.lead("_day").over(w), 1), last).alias("_until"))
    return (levels.where(F.col("census") > 0)
            .select(F.explode(F.sequence("_day", "_until")).alias("census_date"),
                    "facility_id", F.col("census").cast("long")))


def length_of_stay_by_facility(encounters: DataFrame) -> DataFrame:
    e = distinct_encounters(encounters).withColumn(
        "_stay", stay_days(F.col("admission_date"), F.col("discharge_date")))
    keys = ["facility_id", "encounter_type"]
    stats = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounter_count"), F.count("_stay").alias("stay_count"),
        F.avg("_stay").alias("mean_stay_days"), F.max("_stay").alias("max_stay_days"))
    med = exact_median(e, keys, "_stay", "median_stay_days")
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "encounter_count", "stay_count",
        F.round("mean_stay_days", STAY_DECIMALS).cast("double").alias("mean_stay_days"),
        F.col("max_stay_days").cast("double"),
        F.round("median_stay_days", STAY_DECIMALS).cast("double").alias("median_stay_days"))


def inpatient_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Discharged inpatient stays with the patient's next inpatient admission.

    The next admission is the earliest of another stay at or after the discharge, at any
    facility.  `readmitted` says whether it came within `days` times 24 hours.
    """
    stays = distinct_encounters(encounters.where(
        (F.col("encounter_type") == codes.INPATIENT) & F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()))
    discharged = (stays.where(F.col("discharge_date") >= F.col("admission_date"))
                  .select("encounter_id", "patient_id", "facility_id", "discharge_date"))
    followed = join_next_event(discharged, F.col("discharge_date"), stays, ["patient_id"], "admission_date", "encounter_id",
                               own_id=F.col("encounter_id"))
    latest = F.col("discharge_date") + F.make_dt_interval(F.lit(days))
    return followed.select(
        "encounter_id", "patient_id", "facility_id", "discharge_date", F.col("next.encounter_id").alias("next_encounter_id"),
        F.col("next.admission_date").alias("next_admission_date"),
        F.coalesce(F.col("next.admission_date") <= latest, F.lit(False)).alias("readmitted"))
