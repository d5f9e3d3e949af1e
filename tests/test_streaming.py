"""Streaming jobs agree with the batch answers and resume after a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from caremetrics.plans.evidence import is_a1c_lab
from caremetrics.operators.latest import latest_per_key
from caremetrics.sources.tables import read_table
from caremetrics.streaming import jobs as streaming
from caremetrics.streaming import sinks


def _split(spark, df, folder, parts=3):
    ordered = df.withColumn("_b", F.abs(F.hash("lab_result_id")) % parts)
    for b in range(parts):
        ordered.where(F.col("_b") == b).drop("_b").write.parquet(f"{folder}/b{b}")
    return f"{folder}/*/*.parquet"


def test_latest_a1c_stream_resumes_and_matches_batch(spark, sf001):
    labs = read_table(spark, sf001, "lab_results")
    base = tempfile.mkdtemp(prefix="stream-")
    first = labs.where(F.col("created_at") < F.lit("2023-01-01").cast("timestamp_ntz"))
    rest = labs.exceptAll(first)
    _split(spark, first, f"{base}/in")
    files = f"{base}/in/*/*.parquet"
    streaming.streaming_latest_a1c(spark, files, f"{base}/ck", f"{base}/sink")
    _split(spark, rest, f"{base}/in2")
    # Restart on the same checkpoint: only the new files are processed.
    got = streaming.streaming_latest_a1c(spark, f"{base}/in*/*/*.parquet", f"{base}/ck", f"{base}/sink")
    rows = labs.where(is_a1c_lab() & F.col("patient_id").isNotNull() & F.col("result_date").isNotNull())
    expected = latest_per_key(rows, ["patient_id"], ["result_date", "lab_result_id"], ["result_value"])
    assert got.select("patient_id", "lab_result_id").exceptAll(expected.select("patient_id", "lab_result_id")).count() == 0
    assert got.count() == expected.count()


def test_dedupe_stream_holds_each_id_once(spark, sf001):
    labs = read_table(spark, sf001, "lab_results")
    base = tempfile.mkdtemp(prefix="stream-")
    files = _split(spark, labs, f"{base}/in")
    got = streaming.lab_results_stream_dedupe(spark, files, f"{base}/ck", f"{base}/sink")
    assert got.count() == labs.select("lab_result_id").distinct().count()
    assert got.exceptAll(labs.distinct()).count() == 0


def _two_phase(spark, df, key, run, base):
    """Feed `df` in two deliveries, restarting the job in between on one checkpoint."""
    early = F.abs(F.hash(key)) % 2 == 0
    df.where(early).write.parquet(f"{base}/in1/b0")
    run(f"{base}/in1/*/*.parquet")
    df.where(~early).write.parquet(f"{base}/in2/b0")
    return run(f"{base}/in*/*/*.parquet")


def test_admissions_stream_restarts_and_counts_each_encounter_once(spark, sf001):
    enc = read_table(spark, sf001, "encounters")
    base = tempfile.mkdtemp(prefix="stream-")
    got = _two_phase(spark, enc, "encounter_id",
                     lambda files: streaming.streaming_admissions_hourly(spark, files, f"{base}/ck", f"{base}/sink"),
                     base)
    distinct = enc.dropDuplicates(["encounter_id"])
    expected = distinct.groupBy(F.date_trunc("hour", "admission_date").cast("timestamp_ntz").alias("window_start"),
                                "facility_id").agg(F.count(F.lit(1)).alias("admissions"))
    rows = {(r.window_start, r.facility_id): r for r in got.collect()}
    assert len(rows) == expected.count()
    for r in expected.collect():
        g = rows[(r.window_start, r.facility_id)]
        assert g.admissions == r.admissions == g.inpatient + g.emergency + g.outpatient + g.other


def test_claim_status_stream_is_order_free(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    base = tempfile.mkdtemp(prefix="stream-")
    got = _two_phase(spark, claims, "claim_id",
                     lambda files: streaming.streaming_claims_status_upsert(spark, files, f"{base}/ck", f"{base}/sink"),
                     base)
    expected = latest_per_key(claims.where(F.col("claim_number").isNotNull()), ["claim_number"],
                              ["created_at", "claim_id"], ["status"])
    assert sorted((r.claim_number, r.claim_id) for r in got.collect()) == \
        sorted((r.claim_number, r.claim_id) for r in expected.collect())


def test_dq_counter_stream_does_not_recount_after_restart(spark, sf001):
    dx = read_table(spark, sf001, "diagnoses")
    base = tempfile.mkdtemp(prefix="stream-")
    got = _two_phase(spark, dx, "diagnosis_id",
                     lambda files: streaming.streaming_dq_counts(spark, files, f"{base}/ck", f"{base}/sink"),
                     base).first()
    assert got.rows_seen == dx.count()
    assert got.distinct_ids == dx.select("diagnosis_id").distinct().count()
    assert got.null_code == dx.where(F.col("diagnosis_code").isNull()).count()


def test_dedupe_stream_restart_neither_loses_nor_repeats(spark, sf001):
    labs = read_table(spark, sf001, "lab_results")
    base = tempfile.mkdtemp(prefix="stream-")
    got = _two_phase(spark, labs.unionByName(labs.limit(50)), "lab_result_id",
                     lambda files: streaming.lab_results_stream_dedupe(spark, files, f"{base}/ck", f"{base}/sink"),
                     base)
    assert got.count() == labs.select("lab_result_id").distinct().count()
    assert got.select("lab_result_id").distinct().count() == got.count()


def test_change_log_opens_few_folders_after_many_epochs(spark, monkeypatch):
    schema = "id long, seen long"
    log = sinks.ChangeLog(spark, tempfile.mkdtemp(prefix="log-"), spark.createDataFrame([], schema).schema, ["id"], ["seen"],
                          snapshot_every=3)
    state = {}
    for epoch in range(12):
        changes = [(epoch % 4, epoch), (None, epoch)]
        state |= dict(changes)
        for _ in range(2):  # the second write is a replay
            log.write(spark.createDataFrame(changes, schema), epoch)
    opened, committed = [], sinks._committed_attempts

    def counted(session, folder):
        opened.append(folder)
        return committed(session, folder)
    monkeypatch.setattr(sinks, "_committed_attempts", counted)
    assert {r.id: r.seen for r in log.read().collect()} == state
    assert len(opened) <= 4
