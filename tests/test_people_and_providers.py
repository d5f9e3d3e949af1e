"""Merged and de-identified records, provider attribution, enrolment gaps, code near misses and FHIR bundles."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter

from pyspark.sql import functions as F

from caremetrics import jobs
from caremetrics.plans import deidentify, enrollment, measures, providers, value_sets
from caremetrics.plans.record_merge import EVENT_TABLES, MERGED_IDS
from caremetrics.sources.fhir import PATIENT_ID, RECORD_NUMBER, read_observations
from caremetrics.sources.schemas import TABLES
from caremetrics.sources.store import TableStore
from caremetrics.sources.tables import read_table
from tests.conftest import made_up

DAY = dt.datetime(2024, 5, 1)


def test_no_event_is_lost_when_records_merge(spark, odd_dir, tmp_path):
    merged = jobs.patient_record_merge(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    ids = {r.patient_id: r.merged_into for r in store.read(MERGED_IDS).collect()}
    assert merged.agg(F.sum("record_count")).first()[0] == len(ids) > merged.count()
    for s in EVENT_TABLES:
        given = Counter(ids.get(r.patient_id, r.patient_id) for r in read_table(spark, odd_dir, s.name).distinct().collect())
        assert Counter(r.patient_id for r in store.read(s.name).collect()) == given


def digest(value):
    return value and hashlib.sha256(f"made-up key{value}".encode()).hexdigest()


def test_published_tables_join_and_keep_intervals(spark, odd_dir, tmp_path):
    jobs.deidentified_extract(spark, odd_dir, "made-up key", target=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    shifts = {}
    claimants = {r.claim_id: r.patient_id for r in read_table(spark, odd_dir, "claims").collect()}
    for s in TABLES:
        given = {digest(r[s.key]): r for r in read_table(spark, odd_dir, s.name).collect()}
        rows = store.read(s.name).collect()
        assert len(rows) == read_table(spark, odd_dir, s.name).distinct().count()
        for r in rows:
            old = given[r[s.key]]
            patient = old.patient_id if "patient_id" in s.column_names else claimants.get(old.claim_id)
            for name, type_ in s.columns:
                if name.endswith("_id") or name in ("mrn", "claim_number"):
                    assert r[name] == digest(old[name])
                elif name in ("first_name", "last_name") or patient is None and type_.typeName() in ("date", "timestamp_ntz"):
                    assert r[name] is None
                elif type_.typeName() in ("date", "timestamp_ntz"):
                    if old[name] is not None and r[name] is not None:
                        moved = old[name] - r[name]
                        assert shifts.setdefault(patient, moved) == moved and moved == dt.timedelta(moved.days) and 1 <= moved.days <= 365
                    else:
                        assert r[name] is None and (old[name] is None or name == "date_of_birth" and old[name].year < 1937)
                else:
                    assert r[name] == old[name]
    assert len(set(shifts.values())) > 100


def test_all_shifts_are_about_equally_frequent(spark):
    days = spark.range(73_000).select(deidentify.days_back(F.col("id").cast("string"), "made-up key").alias("days")).groupBy("days").count().collect()
    assert {r.days for r in days} == set(range(1, 366)) and all(120 < r["count"] < 290 for r in days)


def test_birth_dates_of_the_oldest_go(spark):
    born = [dt.date(1936, 1, 2), dt.date(1935, 12, 31), None]
    patients = made_up(spark, "patients", [{"patient_id": str(i), "mrn": "x", "date_of_birth": b} for i, b in enumerate(born)])
    rows = deidentify.deidentified(patients, TABLES[0], F.col("patient_id"), "made-up key", dt.date(2025, 12, 31)).collect()
    assert {r.patient_id for r in rows if r.date_of_birth} == {digest("0")}


def test_patients_go_to_the_provider_seen_most(spark):
    def visit(i, patient, provider, day, kind="Outpatient"):
        return {"encounter_id": i, "patient_id": patient, "provider_id": provider, "admission_date": dt.datetime(2024, 6, day), "encounter_type": kind}
    rows = [visit("1", "a", "x", 1), visit("2", "a", "x", 2), visit("3", "a", "y", 9), visit("3", "a", "y", 9), visit("4", "b", "x", 1), visit("5", "b", "y", 2),
            visit("6", "c", "y", 1), visit("7", "c", "x", 1), visit("8", "d", "x", 1, "Inpatient"), visit("9", "e", None, 1)]
    found = providers.patient_providers(made_up(spark, "encounters", rows), "2025-12-31")
    assert {tuple(r) for r in found.collect()} == {("a", "x"), ("b", "y"), ("c", "x")}
    results = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 1, 0), ("z", 1, 1)], "patient_id string, denominator int, numerator int")
    card = providers.provider_scorecard({"M": results}, found)
    assert {(r.provider_id, r.denominator, r.numerator, r.rate, r.provider_rank) for r in card.collect()} == {
        ("x", 2, 1, 50.0, 2), ("y", 1, 1, 100.0, 1), (None, 1, 1, 100.0, None)}


def test_one_short_gap_is_allowed(spark):
    date = dt.date
    spans = {"whole": [(date(2020, 1, 1), None)], "late": [(date(2025, 2, 15), None)], "too late": [(date(2025, 2, 16), None)],
             "two gaps": [(date(2025, 1, 2), date(2025, 3, 1)), (date(2025, 3, 3), None)], "ended": [(date(2024, 1, 1), date(2025, 12, 30))],
             "touching": [(date(2024, 1, 1), date(2025, 3, 1)), (date(2025, 3, 2), date(2026, 1, 1))], "before": [(date(2024, 1, 1), date(2024, 12, 31))]}
    rows = [{"roster_id": f"{p}{i}", "patient_id": p, "effective_date": a, "termination_date": b} for p, s in spans.items() for i, (a, b) in enumerate(s)]
    found = enrollment.continuous_enrollment(made_up(spark, "payer_rosters", rows), 2025)
    assert {r.patient_id: tuple(r)[2:] for r in found.collect()} == {
        "whole": (365, 0, 0, True), "late": (320, 1, 45, True), "too late": (319, 1, 46, False), "two gaps": (363, 2, 1, False),
        "ended": (364, 1, 1, False), "touching": (365, 0, 0, True)}


def test_outdated_test_hides_no_valid_one(spark):
    patients = made_up(spark, "patients", [{"patient_id": p, "mrn": p, "date_of_birth": dt.date(1965, 1, 1)} for p in "abc"])
    done = [("a", "45378", 2010), ("a", "82274", 2025), ("b", "45378", 2016), ("b", "45330", 2019), ("c", "82274", 2024)]
    procedures = made_up(spark, "patient_procedures", [{"procedure_id": str(i), "patient_id": p, "procedure_code": c, "procedure_date": dt.datetime(y, 6, 1)}
                                                       for i, (p, c, y) in enumerate(done)])
    rows = measures.hedis_colorectal_cancer_screening(patients, procedures, "2025-12-31").collect()
    assert {r.patient_id: r.numerator for r in rows} == {"a": 1, "b": 1, "c": 0}


def test_differently_written_codes(spark):
    codes = [("e11.9", "p1"), ("e11.9", "p2"), ("E11.9", "p2"), ("e11.9", None), (" E1.4", "p3"), ("É11", "p3"), ("z78.1\n", "p3"), ("E119", "p4")]
    rows = [{"diagnosis_id": str(i), "diagnosis_code": c, "patient_id": p, "encounter_id": p} for i, (c, p) in enumerate(codes)]
    df = made_up(spark, "diagnoses", rows + rows[:1])
    assert {tuple(r) for v in value_sets.VALUE_SETS[:2] for r in value_sets.near_misses(df, v).collect()} == {
        ("diabetes", "e11.9", 3, 2, 1), ("diabetes", " E1.4", 1, 1, 1), ("death_proxy", "z78.1\n", 1, 1, 1)}


def bundle(*resources) -> str:
    return json.dumps({"resourceType": "Bundle", "entry": [{"fullUrl": url, "resource": r} for url, r in resources]})


def observation(id_: str, **fields) -> tuple:
    return None, {"resourceType": "Observation", "identifier": [{"value": id_}], **fields}


def test_references_stay_within_their_bundle(spark, tmp_path):
    """Made-up bundles in which one url names different patients."""
    def patient(id_):
        return "urn:1", {"resourceType": "Patient", "identifier": [{"system": RECORD_NUMBER, "value": f"MRN {id_}"}, {"system": PATIENT_ID, "value": id_}]}
    subject = {"subject": {"reference": "urn:1"}}
    lines = [
        bundle(observation("o1", **subject, valueQuantity={"value": 12345}, issued="2024-05-01T01:30:00.5+02:00", note=[1]), patient("p1")),
        bundle(patient("p2"), observation("o2", **subject, valueString=" >14 ", effectiveDateTime="2024-05-01"), ("urn:2", {"resourceType": "Device"})),
        bundle(observation("o3", subject={"identifier": {"value": "p9"}}), observation("o4", subject={"reference": "urn:7"})),
        '{"resourceType": "Patient"}', "no JSON", '{"resourceType": "Bundle"}']
    (tmp_path / "a.json").write_text("\n".join(lines).replace("12345", "7.20"))
    found = {r.lab_result_id: r for r in read_observations(spark, str(tmp_path)).collect()}
    assert {i: (r.patient_id, r.mrn, r.result_value) for i, r in found.items()} == {
        "o1": ("p1", "MRN p1", "7.20"), "o2": ("p2", "MRN p2", " >14 "), "o3": ("p9", None, None), "o4": (None, None, None)}
    assert (found["o1"].created_at, found["o2"].result_date) == (dt.datetime(2024, 4, 30, 23, 30, 0, 500_000), DAY)
