"""Loads under constraints, and stored tables that are merged in part."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caremetrics import jobs
from caremetrics.plans.quarantine import QUARANTINE, load_with_quarantine
from caremetrics.sources.partitioned import PART, STAGED, PartitionedTable, hash_part
from caremetrics.sources.schemas import TABLES
from caremetrics.sources.store import TableStore
from tests.conftest import made_up

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def small(spark):
    """A patient whose record number an older one holds, and a chain of rows that refers to that patient."""
    rows = {s.name: [] for s in TABLES}
    rows["patients"] = [
        {"patient_id": "p1", "mrn": "A", "created_at": DAY}, {"patient_id": "p1", "mrn": "A", "created_at": DAY},
        {"patient_id": "p2", "mrn": "A"}, {"patient_id": "p3", "mrn": "B", "created_at": DAY, "last_name": "x" * 101},
        {"patient_id": "p5", "mrn": "C", "created_at": DAY}, {"patient_id": "p4", "mrn": "C", "created_at": DAY}]
    rows["encounters"] = [{"encounter_id": "e1", "patient_id": "p1"}, {"encounter_id": "e2", "patient_id": "p2"},
                          {"encounter_id": "e3"}, {"encounter_id": "e4", "patient_id": "P1"}]
    rows["diagnoses"] = [{"diagnosis_id": "d1", "encounter_id": "e2", "patient_id": "p1", "diagnosis_code": "E" * 21},
                         {"diagnosis_id": "d2", "encounter_id": "e3", "patient_id": "p4"}]
    rows["claims"] = [{"claim_id": "c1", "patient_id": "p5"}]
    rows["claim_line_items"] = [{"line_item_id": "l1", "claim_id": "c1"}, {"line_item_id": "l2"}]
    return {name: made_up(spark, name, r) for name, r in rows.items()}


def test_rejection_reaches_all_descendants(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    broken = {tuple(r) for r in load_with_quarantine(small, store).collect()}
    assert broken == {
        ("patients", "p2", "mrn", "unique_key"), ("patients", "p3", "last_name", "max_length"),
        ("patients", "p5", "mrn", "unique_key"), ("encounters", "e2", "patient_id", "foreign_key"),
        ("encounters", "e4", "patient_id", "foreign_key"), ("diagnoses", "d1", "encounter_id", "foreign_key"),
        ("diagnoses", "d1", "diagnosis_code", "max_length"), ("claims", "c1", "patient_id", "foreign_key"),
        ("claim_line_items", "l1", "claim_id", "foreign_key")}
    assert sorted(r.patient_id for r in store.read("patients").collect()) == ["p1", "p4"]
    assert store.read(QUARANTINE + "patients").where("patient_id = 'p3'").first().last_name == "x" * 101


def test_accepted_tables_load_again_without_rejects(spark, odd_dir, tmp_path):
    first = TableStore(spark, str(tmp_path / "first"))
    report = jobs.load_with_quarantine(spark, odd_dir, first.root)
    assert report.count() > 0
    again = TableStore(spark, str(tmp_path / "again"))
    assert load_with_quarantine({s.name: first.read(s.name, s.schema) for s in TABLES}, again).count() == 0
    for s in TABLES:
        rejected = first.read(QUARANTINE + s.name)
        given = spark.read.parquet(f"{odd_dir}/{s.name}.parquet").select(*s.column_names).distinct()
        assert given.exceptAll(first.read(s.name)).exceptAll(rejected.select(*s.column_names)).count() == 0
        assert first.read(s.name).count() + rejected.count() == given.count()
        assert again.read(s.name).exceptAll(first.read(s.name)).count() == 0


def files(table: PartitionedTable) -> dict[str, str]:
    """File of each partition."""
    return {p.parent.name.removeprefix(f"{PART}="): p.name for p in Path(table.path).glob(f"{PART}=*/*.parquet")}


def test_small_batch_rewrites_one_partition(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id long, version int, value string", ["id"], ["version"], hash_part(["id"], 8))
    rows = spark.range(200).selectExpr("id", "1 AS version", "'old' AS value")
    assert table.read().count() == 0
    assert table.merge(rows) == sorted(map(str, range(8)))
    before = files(table)
    batch = spark.createDataFrame([(7, 2, "new"), (7, 1, "older"), (None, 9, "no key")], "id long, version int, value string")
    changed = table.merge(batch)
    assert len(changed) == 1
    after = files(table)
    assert {part for part in after if after[part] != before[part]} == set(changed)
    assert table.merge(batch) == [] and files(table) == after
    assert {(r.value, r.n) for r in table.read().groupBy("value").agg(F.count("*").alias("n")).collect()} == {("old", 199), ("new", 1)}


def test_rows_move_between_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id long, version int, month string", ["id"], ["version"],
                             F.coalesce("month", F.lit("undated")), part_of_key=False)
    schema = "id long, version int, month string"
    table.merge(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, None)], schema))
    assert table.merge(spark.createDataFrame([(1, 2, "b"), (2, 1, "c"), (3, 0, "c")], schema)) == ["a", "b"]
    assert sorted(map(tuple, table.read(with_part=True).collect())) == [(1, 2, "b", "b"), (2, 1, "b", "b"), (3, 1, None, "undated")]


def test_interrupted_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), "id long, version int", ["id"], ["version"], hash_part(["id"], 2))
    table.merge(spark.createDataFrame([(i, 1) for i in range(9)], "id long, version int"))

    def stopped(_):
        raise RuntimeError("made-up loss of the driver")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(table, "_put_in_place", stopped)
        table.merge(spark.createDataFrame([(1, 2)], "id long, version int"))
    assert table.read().where("version = 2").count() == 0
    assert table.merge(spark.createDataFrame([(1, 2)], "id long, version int")) == []
    assert [r.id for r in table.read().where("version = 2").collect()] == [1]
    assert table.read().count() == 9 and len(list((tmp_path / STAGED).iterdir())) == 1
