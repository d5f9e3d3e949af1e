"""Operators against brute-force answers on rows built here, including a hot group."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from caremetrics.operators.latest import latest_per_key
from caremetrics.operators.ordering import with_global_position, with_group_position
from caremetrics.operators.stats import exact_median
from caremetrics.plans.approximate import approx_distinct_patients_by_facility_month
from caremetrics.plans.enrollment import enrollment_overlap_conflicts, enrollment_spans_merged
from caremetrics.plans.identity import patient_identity_clusters


def test_latest_per_key_breaks_ties_by_id(spark):
    df = spark.createDataFrame(
        [("p", 1, "a", "x"), ("p", 2, "b", "y"), ("p", 2, "c", "z"), ("q", None, "d", "w"), ("q", 0, "e", "v")],
        "k string, t int, id string, v string")
    got = {r.k: (r.t, r.id, r.v) for r in latest_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {"p": (2, "c", "z"), "q": (0, "e", "v")}


def test_exact_median_matches_statistics_with_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(25_000)]
    rows += [(f"g{i % 40}", rng.random() * 100) for i in range(2_000)]
    rows += [(None, 3.0), (None, 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", accuracy=500).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert abs(got[g] - statistics.median(vals)) < 1e-9, g


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "hot", "hot", "hot", None]), rng.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    glob = with_global_position(df, [F.col("v"), F.col("id")], "pos", partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[2]))
    assert [r.id for r in sorted(glob, key=lambda r: r.pos)] == [r[2] for r in expected]
    assert sorted(r.pos for r in glob) == list(range(1, len(rows) + 1))
    grp = with_group_position(df, ["g"], [F.col("v"), F.col("id")], "seq", partitions=7).collect()
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        by_group.setdefault(r[0], []).append(r[2])
    for r in grp:
        assert by_group[r.g][r.seq - 1] == r.id


def _roster_rows(n, rng):
    rows = []
    base = date(2019, 1, 1)
    for i in range(n):
        start = base + timedelta(days=rng.randint(0, 2000))
        end = None if rng.random() < 0.3 else start + timedelta(days=rng.randint(-20, 700))
        patient = "hot" if rng.random() < 0.4 else f"p{rng.randint(0, 30)}"
        rows.append((f"r{i:04d}", patient, f"PY{rng.randint(1, 3)}", "Payer", "m", start, end, "HMO", None))
    rows.append(("r9999", None, "PY1", None, None, base, None, None, None))
    rows.append(rows[0])
    return rows


ROSTER_SCHEMA = ("roster_id string, patient_id string, payer_id string, payer_name string, member_id string, "
                 "effective_date date, termination_date date, plan_type string, created_at timestamp_ntz")


def test_overlap_conflicts_match_all_pairs(spark):
    rng = random.Random(11)
    rows = _roster_rows(300, rng)
    got = {tuple(r) for r in enrollment_overlap_conflicts(spark.createDataFrame(rows, ROSTER_SCHEMA)).collect()}
    far = date(9999, 12, 31)
    spans = {r[0]: r for r in rows if r[1] is not None and (r[6] is None or r[6] >= r[5])}
    expected = set()
    ids = sorted(spans)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            ra, rb = spans[a], spans[b]
            if ra[1] != rb[1] or ra[2] == rb[2]:
                continue
            ea, eb = ra[6] or far, rb[6] or far
            if ra[5] <= eb and rb[5] <= ea:
                end = min(ea, eb)
                expected.add((a, b, ra[1], ra[2], rb[2], max(ra[5], rb[5]), None if end == far else end))
    assert got == expected


def test_merged_spans_never_touch(spark):
    rng = random.Random(5)
    rows = _roster_rows(300, rng)
    merged = enrollment_spans_merged(spark.createDataFrame(rows, ROSTER_SCHEMA)).collect()
    far = date(9999, 12, 31)
    by_key = {}
    for r in merged:
        by_key.setdefault((r.patient_id, r.payer_id), []).append((r.span_start, r.span_end or far))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert s2 > e1 + timedelta(days=1)
    clean = {r[0] for r in rows if r[1] is not None and (r[6] is None or r[6] >= r[5])}
    assert sum(r.span_count for r in merged) == len(clean)


def test_identity_clusters_match_union_find(spark):
    rng = random.Random(9)
    people = []
    for i in range(400):
        mrn = f"M{rng.randint(0, 300)}"
        first = rng.choice(["Ann", "ann ", "Bo", None])
        last = rng.choice(["Lee", "LEE", "Kim"])
        dob = rng.choice([date(1980, 1, 1), date(1990, 5, 5), None])
        people.append((f"id{i:04d}", mrn, first, last, dob, "F", None, None, None, None))
    df = spark.createDataFrame(people, "patient_id string, mrn string, first_name string, last_name string, "
                                       "date_of_birth date, gender string, race string, ethnicity string, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in patient_identity_clusters(df).collect()}
    parent = {p[0]: p[0] for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for p in people:
        keys = [("m", p[1])]
        if p[2] is not None and p[3] is not None and p[4] is not None:
            keys.append(("n", p[4], p[2].strip().lower(), p[3].strip().lower()))
        for k in keys:
            if k in owners:
                union(owners[k], p[0])
            else:
                owners[k] = p[0]
    roots = {p[0]: find(p[0]) for p in people}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    members = {}
    for p, r in roots.items():
        members.setdefault(r, []).append(p)
    for p, r in roots.items():
        assert got[p] == (min(members[r]), sizes[r])


def test_skew_aware_join_matches_plain_join(spark):
    from caremetrics.operators.skew import join_skew_aware
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 37}", i) for i in range(300)] + [(None, 1), ("lonely", 2)]
    left = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("k1", "a"), ("k2", "b"), (None, "n")], "k string, r string")
    for how in ("inner", "left"):
        got = sorted(map(tuple, join_skew_aware(left, right, "k", how, hot_rows=100).select("k", "v", "r").collect()),
                     key=str)
        want = sorted(map(tuple, left.join(right, "k", how).select("k", "v", "r").collect()), key=str)
        assert got == want


def test_identity_clusters_with_a_hot_cluster(spark):
    people = [(f"id{i:04d}", "SHARED" if i % 3 == 0 else f"M{i}", None, None, None, None, None, None, None, None)
              for i in range(300)]
    df = spark.createDataFrame(people, "patient_id string, mrn string, first_name string, last_name string, "
                                       "date_of_birth date, gender string, race string, ethnicity string, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz")
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in patient_identity_clusters(df, hot_rows=50).collect()}
    assert got["id0003"] == ("id0000", 100) and got["id0001"] == ("id0001", 1)
    assert len(got) == 300


PEOPLE = ("patient_id string, mrn string, first_name string, last_name string, date_of_birth date, gender string, "
          "race string, ethnicity string, created_at timestamp_ntz, updated_at timestamp_ntz")


def test_a_long_chain_of_records_is_one_cluster(spark):
    """Records linked in turn by record number and by name, made up here."""
    born = date(1980, 1, 1)
    people = [(f"id{i:04d}", f"M{i // 2}", "A", f"N{(i + 1) // 2}", born, None, None, None, None, None)
              for i in range(500)]
    rows = patient_identity_clusters(spark.createDataFrame(people, PEOPLE)).collect()
    assert len(rows) == 500 and {(r.cluster_id, r.cluster_size) for r in rows} == {("id0000", 500)}


def test_a_real_end_on_the_last_day_is_kept(spark):
    first, last = date(2020, 1, 1), date(9999, 12, 31)
    rows = [("a", "p", "X", None, None, first, last, None, None), ("b", "p", "Y", None, None, first, None, None, None),
            ("c", "p", "Z", None, None, first, None, None, None)]
    got = {(r.roster_id_a, r.roster_id_b): r.overlap_end
           for r in enrollment_overlap_conflicts(spark.createDataFrame(rows, ROSTER_SCHEMA)).collect()}
    assert got == {("a", "b"): last, ("a", "c"): last, ("b", "c"): None}


def test_median_of_a_group_with_one_common_value(spark):
    values = [5.0] * 3000 + [float(i) for i in range(2500)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    assert exact_median(df, ["g"], "v", "m", accuracy=200).first().m == statistics.median(values)


def test_distinct_patients_per_facility_and_month(spark):
    rows = [("F1", f"p{i % 3000}", datetime(2024, 5, 1 + i % 28)) for i in range(9000)]
    rows += [("F1", "p1", None), ("F1", "p1", None), (None, None, datetime(2024, 5, 3))]
    df = spark.createDataFrame(rows, "facility_id string, patient_id string, admission_date timestamp_ntz")
    got = {(r.month, r.facility_id): (r.patients_estimate, r.encounters)
           for r in approx_distinct_patients_by_facility_month(df).collect()}
    assert got == {(date(2024, 5, 1), "F1"): (3000.0, 9000), (None, "F1"): (1.0, 2), (date(2024, 5, 1), None): (0.0, 1)}
