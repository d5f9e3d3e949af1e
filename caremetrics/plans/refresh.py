"""Rebuilding the model layers, exporting reports and the scheduled end-to-end run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.functions.dates import as_date, ntz_lit
from caremetrics.plans import measures, quality, reports
from caremetrics.plans.loading import extract_load, stored_tables
from caremetrics.plans.marts import dim_from_staged, fact_encounters
from caremetrics.plans.staging import stg_diagnoses, stg_encounters, stg_patients
from caremetrics.sources.store import TableStore

REFRESH_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

SUMMARY_JSON_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("measure_id", T.StringType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("denominator", T.LongType()),
    T.StructField("numerator", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("measurement_date", T.DateType()),
])

# JSON text forms: ISO dates and ISO 8601 local date-times; NULL fields written as null.
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def refresh_measures(spark: SparkSession, raw: dict[str, DataFrame], as_of, store: TableStore) -> DataFrame:
    """Rebuild staging views, marts and measure tables for `as_of`, in layer order.

    Staging models are published as views; marts and measures are written in full as new
    table versions, so a rerun (also after a stop part-way) yields the same tables and a
    table being read is never overwritten.  Returns (position, model, layer, row_count).
    """
    as_of = as_date(as_of)
    report = []

    def record(model, layer, count):
        report.append((len(report) + 1, model, layer, int(count)))

    views = {
        "stg_patients": stg_patients(raw["patients"], as_of),
        "stg_encounters": stg_encounters(raw["encounters"]),
        "stg_diagnoses": stg_diagnoses(raw["diagnoses"]),
    }
    for name, df in views.items():
        store.create_view(name, df)
        record(name, "staging", spark.table(name).count())

    marts = {"dim_patients": dim_from_staged(spark.table("stg_patients")),
             "fact_encounters": fact_encounters(raw["encounters"])}
    for name, df in marts.items():
        version = store.replace(name, df)
        record(name, "marts", spark.read.parquet(version).count())

    # Measures read the marts just published and the staged diagnoses, layer on layer.
    built = measures.build_measures(raw["patients"], store.read("fact_encounters"),
                                    spark.table("stg_diagnoses"), raw["patient_procedures"],
                                    raw["lab_results"], as_of, dim=store.read("dim_patients"))
    for name, df in (("hedis_diabetes_a1c", built.diabetes_a1c),
                     ("hedis_breast_cancer_screening", built.breast_cancer_screening),
                     ("hvbp_psi04", built.surgical_deaths)):
        version = store.replace(name, df)
        record(name, "measures", spark.read.parquet(version).count())
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def stored_measures(store: TableStore) -> measures.MeasureTables:
    return measures.MeasureTables(store.read("hedis_diabetes_a1c"),
                                  store.read("hedis_breast_cancer_screening"),
                                  store.read("hvbp_psi04"))


def report_json_export(spark: SparkSession, tables: measures.MeasureTables, patients: DataFrame,
                       as_of, out_dir: str) -> DataFrame:
    """Write the summary and one detail report per measure as JSON lines; read the summary back."""
    as_of = as_date(as_of)
    out = out_dir.rstrip("/")
    summary = reports.measure_summary(tables, as_of)
    summary.write.options(**JSON_OPTIONS).mode("errorifexists").json(f"{out}/measure_summary")
    for info in measures.MEASURES:
        detail = reports.measure_detail_report(tables, patients, info.measure_id, as_of)
        detail.write.options(**JSON_OPTIONS).mode("errorifexists").json(
            f"{out}/measure_detail_report/measure_id={info.measure_id}")
    return spark.read.schema(SUMMARY_JSON_SCHEMA).options(**JSON_OPTIONS).json(f"{out}/measure_summary")


def quality_measure_run(spark: SparkSession, extract_dir: str, as_of, out_dir: str) -> DataFrame:
    """Load, validate, rebuild and publish, in that order; returns the measure summary.

    Validation failures are written to the data-quality report and do not stop the run or
    drop rows.  Each step publishes new versions, so a rerun or a restart after a stop
    produces the same tables and reports.
    """
    as_of = as_date(as_of)
    out = out_dir.rstrip("/")
    store = TableStore(spark, f"{out}/tables")
    extract_load(spark, extract_dir, store)
    raw = stored_tables(store)
    built = measures.build_measures(raw["patients"], raw["encounters"], raw["diagnoses"],
                                    raw["patient_procedures"], raw["lab_results"], as_of)
    counts = reports.measure_summary(built, as_of, with_row_count=True)
    suite = quality.dq_suite(raw, counts, as_of)
    store.replace("dq_report", suite)
    refresh_measures(spark, raw, as_of, store)
    published = stored_measures(store)
    run_id = f"{out}/reports/as_of={as_of.isoformat()}"
    report_json_export(spark, published, store.read("patients"), as_of, f"{run_id}/run-{_stamp()}")
    return reports.measure_summary(published, as_of)


def as_was_measure_summary(raw: dict[str, DataFrame], as_of, cutoff) -> DataFrame:
    """The measure summary computed only from rows loaded at or before `cutoff`."""
    as_of = as_date(as_of)
    cut = ntz_lit(cutoff)
    known = {name: df.where(F.col("created_at") <= cut) for name, df in raw.items()}
    built = measures.build_measures(known["patients"], known["encounters"], known["diagnoses"],
                                    known["patient_procedures"], known["lab_results"], as_of)
    return reports.measure_summary(built, as_of).withColumn("known_as_of", cut)


def _stamp() -> str:
    return datetime.now().strftime("%Y%m%dT%H%M%S%f")
