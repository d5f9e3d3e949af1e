"""Measure rules on hand-built rows covering the boundary cases."""

from __future__ import annotations

from datetime import date, datetime

from caremetrics.plans import reports
from caremetrics.plans.measures import (
    build_measures, hedis_breast_cancer_screening, hedis_diabetes_a1c, hvbp_psi04,
)
from caremetrics.plans.reports import measure_summary
from caremetrics.sources.schemas import DIAGNOSES, ENCOUNTERS, LAB_RESULTS, PATIENTS, PROCEDURES

AS_OF = date(2025, 12, 31)


def patient(pid, dob, gender="Female", first="A", last="B"):
    return (pid, f"MRN-{pid}", first, last, dob, gender, None, None, None, None)


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def test_a1c_latest_row_wins_even_when_unusable(spark):
    patients = frame(spark, PATIENTS, [patient("p1", date(1970, 1, 1)), patient("p2", date(1970, 1, 1)),
                                       patient("p3", date(1970, 1, 1)), patient("p4", date(2010, 1, 1)),
                                       patient("p5", date(1970, 1, 1))])
    dx = frame(spark, DIAGNOSES, [(f"d{i}", None, p, "E11.9", None, None, None)
                                  for i, p in enumerate(["p1", "p2", "p3", "p4", "p5"])])
    labs = frame(spark, LAB_RESULTS, [
        ("l1", "p1", "A1C", None, "7.0", datetime(2025, 3, 1), None, None),
        ("l2", "p1", "A1C", None, "pending", datetime(2025, 6, 1), None, None),   # later, unusable
        ("l3", "p2", "HBA1C", "hemoglobin A1C", "7.999", datetime(2025, 1, 1), None, None),
        ("l4", "p3", "A1C", None, "8.0", datetime(2025, 5, 1), None, None),
        ("l5", "p3", "A1C", None, "7.5", datetime(2026, 1, 1), None, None),       # next year
        ("l6", "p5", "A1C", None, "9.0", datetime(2025, 4, 1), None, None),
        ("l7", "p5", "A1C", None, "6.0", datetime(2025, 4, 1), None, None),       # tie, greater id
    ])
    got = {r.patient_id: r for r in hedis_diabetes_a1c(patients, dx, labs, AS_OF).collect()}
    assert set(got) == {"p1", "p2", "p3", "p5"}          # p4 is too young
    assert (got["p1"].numerator, got["p1"].most_recent_a1c) == (0, None)
    assert got["p1"].most_recent_a1c_date == datetime(2025, 6, 1)
    assert got["p2"].numerator == 1
    assert got["p3"].numerator == 0
    assert (got["p5"].numerator, got["p5"].most_recent_a1c) == (1, 6.0)


def test_screening_lookback_and_missing_history(spark):
    patients = frame(spark, PATIENTS, [patient("a", date(1960, 1, 1)), patient("b", date(1960, 1, 1)),
                                       patient("c", date(1960, 1, 1)), patient("d", date(1960, 1, 1)),
                                       patient("e", date(1960, 1, 1), gender="female"),
                                       patient("f", date(1960, 1, 1))])
    procs = frame(spark, PROCEDURES, [
        ("x1", None, "a", "77067", datetime(2023, 12, 31), None, None),            # at the cutoff
        ("x2", None, "b", "G0202", datetime(2023, 12, 30, 23, 59, 59), None, None),
        ("x3", None, "c", "77065", datetime(2027, 1, 1), None, None),              # future counts
        ("x4", None, "d", "77066", None, None, None),                              # undated
        ("x4", None, "d", "77066", None, None, None),                              # exact copy
        ("x5", None, "f", "g0202", datetime(2025, 1, 1), None, None),              # lower case
    ])
    got = {r.patient_id: r for r in hedis_breast_cancer_screening(patients, procs, AS_OF).collect()}
    assert set(got) == {"a", "b", "c", "d", "f"}
    assert [got[k].numerator for k in "abcdf"] == [1, 0, 1, 0, 0]
    assert (got["d"].screening_count, got["d"].last_screening_date) == (1, None)
    assert (got["f"].screening_count, got["f"].last_screening_date) == (None, None)


def test_surgical_deaths(spark):
    enc = frame(spark, ENCOUNTERS, [
        ("e1", "p", "Inpatient", datetime(2025, 3, 1), datetime(2025, 3, 2), None, None, None, None),       # 24h
        ("e2", "p", "Inpatient", datetime(2025, 3, 1), datetime(2025, 3, 2, 1), None, None, None, None),    # 25h
        ("e3", "p", "Inpatient", datetime(2025, 3, 1), None, None, None, None, None),                       # open
        ("e4", "p", "Emergency", datetime(2025, 3, 1), datetime(2025, 3, 5), None, None, None, None),
        ("e5", "p", "Inpatient", datetime(2024, 12, 30), datetime(2025, 1, 5), None, None, None, None),     # too early
        ("e2", "p", "Inpatient", datetime(2025, 3, 1), datetime(2025, 3, 2, 1), None, None, None, None),    # copy
    ])
    procs = frame(spark, PROCEDURES, [(f"s{i}", e, "p", "10060", None, None, None)
                                      for i, e in enumerate(["e1", "e2", "e2", "e3", "e4", "e5"])])
    dx = frame(spark, DIAGNOSES, [(f"d{i}", e, "p", "R99", None, None, None) for i, e in enumerate(["e1", "e2", "e3"])])
    got = {r.encounter_id: r.numerator for r in hvbp_psi04(enc, procs, dx, AS_OF).collect()}
    assert got == {"e1": 0, "e2": 1, "e3": 0}


def test_empty_measures_report_zeros(spark):
    empty = {s.name: frame(spark, s, []) for s in (PATIENTS, ENCOUNTERS, DIAGNOSES, PROCEDURES, LAB_RESULTS)}
    t = build_measures(empty["patients"], empty["encounters"], empty["diagnoses"],
                       empty["patient_procedures"], empty["lab_results"], AS_OF)
    rows = measure_summary(t, AS_OF).orderBy("position").collect()
    assert [(r.measure_id, r.denominator, r.numerator, r.rate) for r in rows] == [
        ("HEDIS-DM-A1C", 0, 0, 0.0), ("HEDIS-BCS", 0, 0, 0.0), ("HVBP-PSI-04", 0, 0, 0.0)]


def test_profile_lists_both_measures_or_nothing(spark, sf01):
    from caremetrics import jobs
    profile = jobs.patient_measure_profile(spark, sf01)
    patients = spark.read.parquet(f"{sf01}/patients.parquet")
    assert profile.count() == patients.count()
    in_a1c = {r.patient_id for r in jobs.hedis_diabetes_a1c(spark, sf01).collect()}
    in_bcs = {r.patient_id for r in jobs.hedis_breast_cancer_screening(spark, sf01).collect()}
    for r in profile.collect():
        ids = sorted(m.measure_id for m in r.measures)
        expected = sorted(([("HEDIS-DM-A1C")] if r.patient_id in in_a1c else [])
                          + (["HEDIS-BCS"] if r.patient_id in in_bcs else []))
        assert ids == expected


def test_patient_lookup_binds_the_id(spark, sf01):
    from caremetrics import jobs
    from caremetrics.plans.reports import patient_lookup
    m = jobs.hedis_breast_cancer_screening(spark, sf01)
    some = m.select("patient_id").orderBy("patient_id").first().patient_id
    assert [r.patient_id for r in patient_lookup(m, some).collect()] == [some]
    # A made-up id shaped like an injection attempt; bound as a value it matches nothing.
    assert patient_lookup(m, "x' OR '1'='1").count() == 0


def test_detail_positions_follow_binary_or_unicode_name_order(spark):
    from caremetrics.plans.measures import MeasureTables
    from caremetrics.plans.reports import measure_patient_details
    rows = [(f"p{i}", f"M{i}", name, date(1960, 1, 1), 65, 1, 0, None, None, AS_OF)
            for i, name in enumerate(["Zed Ax", "de Vries", "Ada B", " Lead", "Émile C"])]
    a1c = spark.createDataFrame(rows, "patient_id string, mrn string, full_name string, date_of_birth date, "
                                      "age_years int, denominator int, numerator int, most_recent_a1c double, "
                                      "most_recent_a1c_date timestamp_ntz, measurement_date date")
    tables = MeasureTables(a1c, a1c.limit(0), a1c.limit(0))
    patients = frame(spark, PATIENTS, [])
    binary = [r.full_name for r in measure_patient_details(tables, patients, "HEDIS-DM-A1C", AS_OF)
              .orderBy("position").collect()]
    assert binary == [" Lead", "Ada B", "Zed Ax", "de Vries", "Émile C"]
    uni = [r.full_name for r in measure_patient_details(tables, patients, "HEDIS-DM-A1C", AS_OF, "UNICODE")
           .orderBy("position").collect()]
    assert uni.index("de Vries") < uni.index("Zed Ax") and uni.index("Émile C") < uni.index("Zed Ax")


def test_measure_tables_are_published(spark, sf001, tmp_path):
    from caremetrics import jobs
    from caremetrics.sources.store import TableStore
    for job in (jobs.hedis_diabetes_a1c, jobs.hedis_breast_cancer_screening, jobs.hvbp_psi04):
        rows = job(spark, sf001, target=str(tmp_path)).count()
        assert TableStore(spark, str(tmp_path)).read(job.__name__).count() == rows


def test_default_lookup_takes_the_patient_with_most_results(spark, sf01):
    from caremetrics import jobs
    rows = jobs.patient_lookup(spark, sf01).collect()
    assert len({r.patient_id for r in rows}) == 1 and len({r.measure_id for r in rows}) == len(rows) >= 1
    assert jobs.patient_lookup(spark, sf01, "nobody").count() == 0


def test_stacked_measures_keep_their_own_columns(spark):
    diabetes = spark.createDataFrame([("p1", 1, 7.5), ("p2", 0, None)], "patient_id string, numerator int, most_recent_a1c double")
    deaths = spark.createDataFrame([(0, "e1")], "numerator int, encounter_id string")
    stacked = reports.measure_union({"DM": diabetes, "PSI": deaths})
    assert stacked.columns == ["patient_id", "numerator", "most_recent_a1c", "measure_id", "encounter_id"]
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(
        [("p1", 1, 7.5, "DM", None), ("p2", 0, None, "DM", None), (None, 0, None, "PSI", "e1")], key=str)
