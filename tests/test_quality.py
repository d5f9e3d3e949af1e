"""Data-quality checks pass on clean rows and fail on faults seeded here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from caremetrics import jobs
from caremetrics.plans import quality
from caremetrics.sources.schemas import DIAGNOSES, ENCOUNTERS, PATIENTS, TABLES
from caremetrics.sources.tables import read_table

UUID = "123e4567-e89b-42d3-a456-42661417400{}"


def test_checks_pass_then_fail(spark):
    good = [(UUID.format(i), f"M{i}", "A", "B", date(1980, 1, 1), "Male", None, None, None, None) for i in range(3)]
    patients = spark.createDataFrame(good, PATIENTS.schema)
    faulty = spark.createDataFrame(good + [
        (UUID.format(1), "M1", None, "B", date(1899, 12, 31), "Male", None, None, None, None),   # repeated id, mrn
        ("not-a-uuid", "M9", "A", "x" * 101, date(2030, 1, 1), "Male", None, None, None, None),
    ], PATIENTS.schema)
    ok = {(r.check_name, r.column_name): r.violation_count
          for r in quality.run_row_checks(patients, quality.row_level_checks("patients", patients, date(2025, 12, 31))).collect()}
    assert all(v == 0 for v in ok.values())
    bad = {(r.check_name, r.column_name): r.violation_count
           for r in quality.run_row_checks(faulty, quality.row_level_checks("patients", faulty, date(2025, 12, 31))).collect()}
    assert bad[("not_null", "first_name")] == 1
    assert bad[("birth_date_range", "date_of_birth")] == 2
    assert bad[("max_length", "last_name")] == 1
    assert bad[("uuid_form", "patient_id")] == 1
    unique = {r.column_name: r for r in quality.key_checks(
        {"patients": faulty}, foreign_keys=(), unique=[("patients", "patient_id"), ("patients", "mrn")], orphans=False).collect()}
    assert all((r.row_count, r.violation_count, r.duplicate_keys, r.success) == (5, 1, 1, False) for r in unique.values())


def test_foreign_keys_let_null_pass_but_orphans_report_it(spark):
    patients = spark.createDataFrame([(UUID.format(0), "M", None, None, None, None, None, None, None, None)],
                                     PATIENTS.schema)
    enc = spark.createDataFrame([
        ("e1", UUID.format(0), None, None, None, None, None, None, None),
        ("e2", None, None, None, None, None, None, None, None),
        ("e3", "ghost", None, None, None, None, None, None, None),
        ("e3", "ghost", None, None, None, None, None, None, None),
    ], ENCOUNTERS.schema)
    found = {r.check_name: r for r in quality.key_checks(
        {"encounters": enc, "patients": patients}, unique=(),
        foreign_keys=[("encounters", "patient_id", "patients", "patient_id")]).collect()}
    assert (found["foreign_key"].violation_count, found["foreign_key"].orphan_keys) == (2, 1)
    assert found["orphan_parent"].violation_count == 2
    orphans = {r.patient_id: r.encounter_count for r in quality.orphan_encounters(enc, patients).collect()}
    assert orphans == {None: 1, "ghost": 2}


def test_code_format_tolerates_one_trailing_newline(spark):
    rows = [(f"d{i}", None, None, code, None, None, None)
            for i, code in enumerate(["E11.9", "E11.9\n", "e11.9", "E11 9", "", None, "E11.9\n\n"])]
    r = quality.dq_code_format(spark.createDataFrame(rows, DIAGNOSES.schema)).first()
    assert r.violation_count == 4


def test_violation_samples_are_smallest_keys(spark, sf01):
    from caremetrics.sources.tables import RawTables
    samples = quality.dq_violation_samples(RawTables(spark, sf01).all(), date(2025, 12, 31), n=3).collect()
    by_check = {}
    for r in samples:
        by_check.setdefault((r.table_name, r.check_name, r.column_name), []).append((r.rank, r.sample_key))
    assert by_check
    for values in by_check.values():
        values.sort()
        assert [rank for rank, _ in values] == list(range(1, len(values) + 1))
        keys = [k for _, k in values]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))


def test_wrongly_typed_columns_are_reported(spark, sf001, tmp_path):
    """Dates stored as text and payments stored wider than declared, both made up here."""
    for t in TABLES:
        df = read_table(spark, sf001, t.name)
        if t.name == "encounters":
            df = df.withColumn("admission_date", F.when(F.col("facility_id") == "FAC001", "not a date")
                               .otherwise(F.col("admission_date").cast("string")))
        if t.name == "claims":
            df = df.withColumn("total_paid", F.lit("123456789.00").cast("decimal(12,2)"))
        df.write.parquet(f"{tmp_path}/{t.name}.parquet")
    encounters, claims = (read_table(spark, sf001, t).count() for t in ("encounters", "claims"))
    types = {(r.table_name, r.column_name): r for r in jobs.dq_column_types(spark, str(tmp_path)).collect()}
    assert types["encounters", "admission_date"].violation_count == encounters
    assert types["patients", "mrn"].success
    domains = {(r.table_name, r.column_name, r.check_name): r for r in jobs.dq_column_domains(spark, str(tmp_path)).collect()}
    assert domains["claims", "total_paid", "decimal_fits"].violation_count == claims
    suite = {(r.table_name, r.column_name, r.check_name): r.violation_count for r in jobs.dq_suite(spark, str(tmp_path)).collect()}
    assert suite["encounters", "admission_date", "column_type"] == encounters
    assert suite["claims", "total_paid", "decimal_fits"] == claims


def test_an_empty_table_is_reported(spark):
    tables = {t.name: spark.createDataFrame([], t.schema) for t in TABLES}
    rows = quality.dq_non_empty(tables).collect()
    assert len(rows) == len(TABLES) and all((r.row_count, r.violation_count, r.success) == (0, 1, False) for r in rows)
