"""Extract ingest, conforming, publishing and merging round trips."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime


from caremetrics.plans.loading import extract_load, upsert_by_key
from caremetrics.sources.extracts import conform, read_csv_extract, write_csv_extract
from caremetrics.sources.schemas import LAB_RESULTS, PATIENTS
from caremetrics.sources.store import TableStore


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="caremetrics-io-")


def test_csv_binds_by_header_and_keeps_odd_text(spark):
    # Made-up lab rows with awkward text: padding, an embedded newline and quotes.
    rows = [("l1", "p1", "A1C", " padded ", 'line1\nline2 "q"', datetime(2025, 1, 2, 3, 4, 5, 678901), "", None),
            ("l2", None, "GLUC", "Glucose", "7.1", None, "ref", None)]
    df = spark.createDataFrame(rows, LAB_RESULTS.schema).drop("created_at")
    path = os.path.join(_fresh(), "labs")
    write_csv_extract(df.select(*df.columns[::-1]), path)
    back = {r.lab_result_id: r for r in read_csv_extract(spark, path, "lab_results", "2026-01-01 00:00:00").collect()}
    assert back["l1"].lab_name == " padded " and back["l1"].result_value == 'line1\nline2 "q"'
    assert back["l1"].result_date == datetime(2025, 1, 2, 3, 4, 5, 678901)
    assert back["l1"].reference_range is None
    assert back["l2"].patient_id is None and back["l2"].created_at == datetime(2026, 1, 1)


def test_conform_fills_defaults(spark):
    df = spark.createDataFrame([("m", "Ann")] * 3, "mrn string, first_name string")
    out = conform(df, "patients", "2026-01-01 00:00:00")
    assert out.columns == PATIENTS.column_names
    rows = out.collect()
    assert len({r.patient_id for r in rows}) == 3
    assert all(r.created_at == datetime(2026, 1, 1) and r.last_name is None for r in rows)


def test_store_versions_and_append(spark):
    store = TableStore(spark, _fresh())
    store.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    store.replace("t", spark.createDataFrame([(2, "b")], "x int, y string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]
    store.append("t", spark.createDataFrame([("c", 3)], "y string, x int"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(2, "b"), (3, "c")]
    assert len(store.versions("t")) == 2


def test_upsert_prefers_newer_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", None, "old"), ("c", 5, "old")], "k string, v int, s string")
    batch = spark.createDataFrame([("a", 2, "new"), ("b", 0, "new"), ("c", 5, "new"), ("d", 1, "new")],
                                  "k string, v int, s string")
    once = upsert_by_key(target, batch, "k", "v")
    twice = upsert_by_key(once, batch, "k", "v")
    expected = [("a", 2, "new"), ("b", 0, "new"), ("c", 5, "old"), ("d", 1, "new")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_extract_load_reruns_identically(spark, sf001):
    store = TableStore(spark, _fresh())
    first = extract_load(spark, sf001, store).collect()
    tables_first = {r.table_name: store.read(r.table_name) for r in first}
    second = extract_load(spark, sf001, store).collect()
    assert first == second
    for name, df in tables_first.items():
        assert df.exceptAll(store.read(name)).count() == 0
        raw = spark.read.parquet(f"{sf001}/{name}.parquet")
        assert raw.exceptAll(store.read(name).select(*raw.columns)).count() == 0


def test_extract_load_skips_missing(spark):
    empty = _fresh()
    report = extract_load(spark, empty, TableStore(spark, _fresh())).collect()
    assert {r.status for r in report} == {"skipped"} and all(r.row_count is None for r in report)
    assert [r.position for r in report] == list(range(1, 10))


def test_cascading_replace_empties_dependants(spark):
    from caremetrics.sources.schemas import referring_tables
    store = TableStore(spark, _fresh())
    for name in ("patients", "encounters", "diagnoses", "claims", "claim_line_items"):
        store.replace(name, spark.createDataFrame([(1,)], "x int"))
    emptied = store.replace_cascade("encounters", spark.createDataFrame([(2,)], "x int"), referring_tables())
    assert emptied == ["diagnoses"]
    assert store.read("diagnoses").count() == 0 and store.read("claims").count() == 1
    emptied = store.replace_cascade("patients", spark.createDataFrame([(3,)], "x int"), referring_tables())
    assert set(emptied) == {"encounters", "diagnoses", "claims", "claim_line_items"}
    assert [r.x for r in store.read("patients").collect()] == [3]


def test_reload_replaces_and_optionally_cascades(spark, sf001):
    from caremetrics.plans.loading import reload_table
    from caremetrics.sources.tables import read_table
    store = TableStore(spark, _fresh())
    for name in ("patients", "encounters", "diagnoses"):
        reload_table(store, name, read_table(spark, sf001, name))
    patients = read_table(spark, sf001, "patients")
    assert reload_table(store, "patients", patients) == []
    assert store.read("patients").count() == patients.count()
    assert store.read("encounters").count() > 0
    assert reload_table(store, "patients", patients, cascade=True) == ["encounters", "diagnoses"]
    assert store.read("encounters").count() == 0 and store.read("diagnoses").count() == 0
    assert store.read("patients").exceptAll(patients).count() == 0


def test_generated_ids_are_distinct_version_4(spark, sf001):
    from caremetrics.sources.tables import read_table
    enc = read_table(spark, sf001, "encounters")
    rows = conform(enc.drop("encounter_id", "facility_id", "created_at"), "encounters", "2026-01-01 00:00:00")
    ids = [r.encounter_id for r in rows.select("encounter_id").collect()]
    assert len(ids) == enc.count() == len(set(ids))
    import re
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(i) for i in ids)
    kept = ["patient_id", "encounter_type", "admission_date", "discharge_date", "provider_id", "primary_diagnosis_code"]
    assert rows.select(*kept).exceptAll(enc.select(*kept)).count() == 0
    assert rows.where("facility_id IS NOT NULL OR created_at != TIMESTAMP_NTZ '2026-01-01 00:00:00'").count() == 0


def test_append_keeps_every_delivered_row(spark, sf001):
    from caremetrics.plans.loading import append_extract
    from caremetrics.sources.tables import read_table
    labs = read_table(spark, sf001, "lab_results")
    store = TableStore(spark, _fresh())
    store.replace("lab_results", labs)
    n = labs.count()
    assert append_extract(store, "lab_results", labs.limit(0)).count() == n
    batch = labs.where("lab_code = 'GLUC'")
    b = batch.count()
    append_extract(store, "lab_results", batch.select(*batch.columns[::-1]))
    assert append_extract(store, "lab_results", batch).count() == n + 2 * b


def test_refresh_publishes_the_same_measure_rows(spark, sf01):
    from caremetrics import jobs
    from caremetrics.plans.refresh import refresh_measures
    from caremetrics.sources.tables import RawTables
    store = TableStore(spark, _fresh())
    report = refresh_measures(spark, RawTables(spark, sf01).all(), "2025-12-31", store).collect()
    assert [r.model for r in report][-3:] == ["hedis_diabetes_a1c", "hedis_breast_cancer_screening", "hvbp_psi04"]
    key = lambda r: [(v is None, str(v)) for v in r]
    for name in ("hedis_diabetes_a1c", "hedis_breast_cancer_screening", "hvbp_psi04"):
        published = sorted(map(tuple, store.read(name).collect()), key=key)
        direct = sorted(map(tuple, getattr(jobs, name)(spark, sf01).collect()), key=key)
        assert published == direct, name


def test_json_export_writes_nulls_and_iso_dates(spark, sf001):
    import glob
    import json
    from caremetrics import jobs
    out = os.path.join(_fresh(), "reports")
    summary = jobs.report_json_export(spark, sf001, out_dir=out).collect()
    assert [r.measure_id for r in sorted(summary, key=lambda r: r.measure_id)] == \
        ["HEDIS-BCS", "HEDIS-DM-A1C", "HVBP-PSI-04"]
    lines = [json.loads(line) for f in glob.glob(f"{out}/measure_summary/*.json") for line in open(f)]
    assert all(r["measurement_date"] == "2025-12-31" for r in lines) and len(lines) == 3
    details = [line for f in glob.glob(f"{out}/measure_detail_report/*/*.json") for line in open(f)]
    assert len(details) == 3
    a1c = next(json.loads(d) for d in details if '"HEDIS-DM-A1C"' in d)
    assert a1c["patient_details"] and all("encounter_id" in p and p["encounter_id"] is None
                                          for p in a1c["patient_details"])
    assert [p["position"] for p in a1c["patient_details"]] == list(range(1, len(a1c["patient_details"]) + 1))


def test_end_to_end_run_twice_gives_the_same_results(spark, sf001):
    from caremetrics.plans.refresh import quality_measure_run
    out = os.path.join(_fresh(), "run")
    first = sorted(map(tuple, quality_measure_run(spark, sf001, "2025-12-31", out).collect()))
    store = TableStore(spark, f"{out}/tables")
    tables = {name: sorted(map(tuple, store.read(name).collect()), key=str)
              for name in ("hedis_diabetes_a1c", "dq_report", "patients")}
    second = sorted(map(tuple, quality_measure_run(spark, sf001, "2025-12-31", out).collect()))
    assert first == second and len(first) == 3
    for name, rows in tables.items():
        assert sorted(map(tuple, store.read(name).collect()), key=str) == rows, name
    assert len(store.versions("patients")) == 2
