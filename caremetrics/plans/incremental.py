"""Refreshing stored measure tables from newly arrived rows only.

Every measure row depends only on its own subject's rows: a patient's demographics,
diagnoses, labs and procedures for the two patient measures, a stay's encounter,
procedure and diagnosis rows for the surgical death measure.  So when new rows arrive,
only the subjects they mention are recomputed, from all of their rows, and those rows
replace the subjects' old rows in the stored tables.  Everything else is kept as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.functions.rates import rate_percent
from caremetrics.operators.existence import distinct_keys
from caremetrics.plans import measures
from caremetrics.sources.store import TableStore

MEASURE_TABLES = (
    (measures.DIABETES_A1C, "hedis_diabetes_a1c"),
    (measures.BREAST_CANCER_SCREENING, "hedis_breast_cancer_screening"),
    (measures.SURGICAL_DEATHS, "hvbp_psi04"),
)

REPORT_SCHEMA = T.StructType([
    T.StructField("measure_id", T.StringType()), T.StructField("subjects_recomputed", T.LongType()),
    T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType()),
    T.StructField("denominator", T.LongType()), T.StructField("numerator", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])


def _keys(frames: list[DataFrame], key: str) -> DataFrame:
    return distinct_keys(reduce(DataFrame.unionByName, [f.select(key) for f in frames]), key)


def affected_patients(delta: dict[str, DataFrame]) -> DataFrame:
    return _keys([delta[t] for t in ("patients", "diagnoses", "lab_results", "patient_procedures")], "patient_id")


def affected_encounters(delta: dict[str, DataFrame]) -> DataFrame:
    return _keys([delta[t] for t in ("encounters", "diagnoses", "patient_procedures")], "encounter_id")


def refresh_incrementally(raw: dict[str, DataFrame], delta: dict[str, DataFrame],
                          stored: measures.MeasureTables, as_of) -> tuple[measures.MeasureTables, dict]:
    """Stored measure tables brought up to date with `delta`, the rows new since they were built.

    `raw` holds all rows, old and new.  Returns the refreshed tables and, per measure, the
    affected-subject frame.
    """
    pats = affected_patients(delta)
    encs = affected_encounters(delta)
    p = {t: raw[t].join(pats, "patient_id", "left_semi")
         for t in ("patients", "diagnoses", "lab_results", "patient_procedures")}
    e = {t: raw[t].join(encs, "encounter_id", "left_semi")
         for t in ("encounters", "diagnoses", "patient_procedures")}
    fresh = measures.MeasureTables(
        measures.hedis_diabetes_a1c(p["patients"], p["diagnoses"], p["lab_results"], as_of),
        measures.hedis_breast_cancer_screening(p["patients"], p["patient_procedures"], as_of),
        measures.hvbp_psi04(e["encounters"], e["patient_procedures"], e["diagnoses"], as_of))
    affected = {measures.DIABETES_A1C: pats, measures.BREAST_CANCER_SCREENING: pats,
                measures.SURGICAL_DEATHS: encs}
    merged = {}
    for info, _ in MEASURE_TABLES:
        key = info.subject
        keys = affected[info]
        table = stored.by_id(info.measure_id)
        keep = table.join(keys, key, "left_anti").select(*table.columns)
        merged[info] = keep.unionByName(fresh.by_id(info.measure_id))
    return (measures.MeasureTables(merged[measures.DIABETES_A1C],
                                   merged[measures.BREAST_CANCER_SCREENING],
                                   merged[measures.SURGICAL_DEATHS]), affected)


def incremental_measure_refresh(raw: dict[str, DataFrame], delta: dict[str, DataFrame],
                                store: TableStore, as_of) -> DataFrame:
    """Refresh the measure tables published in `store` and publish the new versions.

    Returns one row per measure: subjects recomputed, rows before and after, and the
    refreshed totals and rate.
    """
    spark = store.spark
    stored = measures.MeasureTables(*[store.read(name) for _, name in MEASURE_TABLES])
    refreshed, affected = refresh_incrementally(raw, delta, stored, as_of)
    rows = []
    for info, name in MEASURE_TABLES:
        before = stored.by_id(info.measure_id).count()
        version = store.replace(name, refreshed.by_id(info.measure_id))
        table = spark.read.parquet(version)
        totals = table.agg(F.count(F.lit(1)).alias("n"),
                           F.coalesce(F.sum("denominator"), F.lit(0)).alias("d"),
                           F.coalesce(F.sum("numerator"), F.lit(0)).alias("m")).first()
        rows.append((info.measure_id, affected[info].count(), before, totals.n, totals.d, totals.m))
    report = spark.createDataFrame(
        [r + (None,) for r in rows], REPORT_SCHEMA)
    return report.withColumn("rate", rate_percent(F.col("numerator"), F.col("denominator")))
