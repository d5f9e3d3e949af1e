"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation, and the
measure filters reach the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from caremetrics import jobs
from caremetrics.plans.measures import build_measures
from caremetrics.sources.store import TableStore
from caremetrics.sources.tables import RawTables

# Jobs that write tables or run streams as part of building their result.
SIDE_EFFECTS = {"extract_load", "dedupe_raw_extracts", "refresh_measures", "report_json_export",
                "quality_measure_run", "a1c_control_prediction", "screening_gap_prediction",
                "patient_identity_clusters"}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _job_names():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name not in SIDE_EFFECTS:
                names.append(name)
    return sorted(names)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _job_names())
def test_no_cartesian_or_python_evaluation(spark, sf001, name, monkeypatch):
    plans, replace = [], TableStore.replace

    def recorded(store, table, df):
        # What a job returns after publishing is only a scan of the table.
        plans.append(_plan(df))
        return replace(store, table, df)
    monkeypatch.setattr(TableStore, "replace", recorded)
    plans.append(_plan(getattr(jobs, name)(spark, sf001)))
    for op in FORBIDDEN:
        assert not any(op in plan for plan in plans), f"{name} plans {op}"


def test_measure_filters_reach_the_scans(spark, sf001):
    t = RawTables(spark, sf001)
    built = build_measures(t.patients, t.encounters, t.diagnoses, t.procedures, t.lab_results, "2025-12-31")
    plan = _plan(built.diabetes_a1c)
    assert "StringStartsWith(diagnosis_code,E10)" in plan
    assert "GreaterThanOrEqual(result_date,2025-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(date_of_birth," in plan
    assert "In(procedure_code, [77065,77066,77067,G0202,G0204])" in _plan(built.breast_cancer_screening)
    assert "EqualTo(encounter_type,Inpatient)" in _plan(built.surgical_deaths)


def test_evidence_is_aggregated_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_a1c_per_patient(spark, sf001))
    assert "partial_max" in plan and "Window" not in plan
