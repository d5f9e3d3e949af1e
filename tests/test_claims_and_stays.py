"""Next admissions, claim files, payers' members and overlapping spans, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caremetrics.operators.next_event import join_next_event
from caremetrics.plans import approximate, claims, enrollment, utilization
from caremetrics.sources.x12 import read_service_lines
from tests.conftest import made_up

DAY = dt.datetime(2024, 1, 1)


def test_next_admission_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    stays = []
    for i in range(900):  # one patient holds most stays
        start = DAY + dt.timedelta(hours=rng.randrange(0, 4000, 6))
        end = rng.choice([None, start, start + dt.timedelta(hours=6 * rng.randint(-3, 60))])
        stays.append((f"e{i:03}", "busy" if i < 800 else f"p{i % 30}", start, end))
    df = made_up(spark, "encounters", [dict(zip(("encounter_id", "patient_id", "admission_date", "discharge_date"), s),
                                            encounter_type="Inpatient") for s in stays + stays[:50]])
    expected = set()
    for e, p, start, end in stays:
        if end and end >= start:
            later = min(((s2, e2) for e2, p2, s2, _ in stays if p2 == p and e2 != e and s2 >= end), default=(None, None))
            expected.add((e, later[1], later[0], bool(later[0]) and later[0] <= end + dt.timedelta(days=2)))
    found = utilization.inpatient_readmissions(df, days=2).collect()
    assert {(r.encounter_id, r.next_encounter_id, r.next_admission_date, r.readmitted) for r in found} == expected
    assert len(found) == len(expected)


def test_next_event_of_rows_without_key_or_time(spark):
    events = spark.createDataFrame([("a", DAY, 1), (None, DAY, 2), ("a", None, 3)], "k string, t timestamp_ntz, id int")
    rows = spark.createDataFrame([("a", DAY, "x"), (None, DAY, "y"), ("a", None, "z"), ("b", DAY, "w"), ("a", DAY + dt.timedelta(1), "v")],
                                 "k string, at timestamp_ntz, t string")
    found = join_next_event(rows, F.col("at"), events, ["k"], "t", "id")
    assert found.columns == ["k", "at", "t", "next"]
    assert {r["t"]: r.next and r.next.id for r in found.collect()} == {"x": 1, "y": 2, "z": None, "w": None, "v": None}


def claim_file(claims_: int) -> str:
    """One made-up interchange in one line of text; claim n has n % 4 service lines."""
    isa = "ISA*00*" + " " * 10 + "*00*" + " " * 10 + "*ZZ*" + "A".ljust(15) + "*ZZ*" + "B".ljust(15) + "*240101*0000*^*00501*000000001*0*P*:"
    text = isa + "~GS*HC*A*B*20240101*0000*1*X*005010X222A1~ST*837*0001~"
    for n in range(claims_):
        text += f"CLM*claim{n}*{n}.5***11:B:1~DTP*472*D8*19990101~HI*ABK:E119~"
        text += "".join(f"LX*{i + 1}~SV1*HC:9921{i}:25*{i}.25*UN*{i}***1~" + (f"DTP*472*D8*2024010{i + 1}~" if i else "")
                        + f"REF*6R*line{n}-{i}~" for i in range(n % 4))
    return text + "SE*9*0001~GE*1*1~IEA*1*000000001~"


def test_large_claim_file_is_split_and_keeps_lines_with_claims(spark, tmp_path):
    (tmp_path / "claims.837").write_text(claim_file(3000))
    (tmp_path / "empty.837").write_text(claim_file(0))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        lines = read_service_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == sum(n % 4 for n in range(3000))
    for r in rows:
        n, i = map(int, r.line_item_id.removeprefix("line").split("-"))
        assert (r.claim_id, float(r.claim_charges), r.line_number, r.procedure_code, r.units, float(r.total_charge)) == (
            f"claim{n}", n + 0.5, i + 1, f"9921{i}", i, i + 0.25)
        assert r.service_date == (dt.date(2024, 1, i + 1) if i else None)


def test_line_breaks_and_unreadable_values(spark, tmp_path):
    text = claim_file(0).replace("SE*", "CLM**abc~LX*one~SV1*HC: 99 *1,5*UN*~DTP*472*D8*20241399~SE*").replace("~", "~\n")
    (tmp_path / "claims.837").write_text(text)
    assert [tuple(r) for r in read_service_lines(spark, str(tmp_path), "~\n").collect()] == [
        (None, None, None, None, " 99 ", None, None, None)]


def test_overlapping_spans_count_a_claim_once_per_payer(spark):
    date = dt.date
    spans = [("p1", "A", date(2023, 11, 20), date(2024, 1, 10)), ("p1", "A", date(2024, 1, 5), date(2024, 1, 20)), ("p1", "B", date(2024, 1, 1), None),
             ("p2", "A", date(2024, 1, 31), date(2024, 1, 31)), ("p2", None, date(2024, 2, 29), None), ("p3", "A", date(2024, 1, 9), date(2024, 1, 8)),
             (None, "A", date(2024, 1, 1), None), ("p4", "A", None, None)]
    rosters = made_up(spark, "payer_rosters", [dict(zip(("patient_id", "payer_id", "effective_date", "termination_date"), s), roster_id=str(i))
                                               for i, s in enumerate(spans)])
    paid = [("c1", "p1", date(2024, 1, 7), 10), ("c1", "p1", date(2024, 1, 7), 10), ("c2", "p1", date(2024, 1, 21), -4), ("c3", "p2", date(2024, 1, 30), 9),
            ("c4", "p2", date(2024, 1, 31), None), ("c5", "p1", None, 7), ("c6", None, date(2024, 1, 7), 7)]
    rows = made_up(spark, "claims", [{"claim_id": c, "patient_id": p, "service_date": d, "total_paid": None if x is None else Decimal(x)}
                                     for c, p, d, x in paid])
    found = claims.payer_cost_per_member_month(rows, rosters, date(2024, 1, 1), date(2024, 2, 1)).collect()
    assert {(r.payer_id, r.month.month, r.members, r.claim_count, float(r.total_paid), r.paid_per_member) for r in found} == {
        ("A", 1, 2, 2, 10.0, 5.0), ("B", 1, 1, 2, 6.0, 6.0), ("B", 2, 1, 0, 0.0, 0.0), (None, 2, 1, 0, 0.0, 0.0)}


def test_spans_of_one_payer_never_meet(spark, monkeypatch):
    """2,000 open spans at one payer, and one span at another in the middle of them."""
    start = dt.date(2020, 1, 1)
    rows = [{"roster_id": f"r{i:04}", "patient_id": "p", "payer_id": "A", "effective_date": start + dt.timedelta(i % 500)} for i in range(2000)]
    alone = enrollment.enrollment_overlap_conflicts(made_up(spark, "payer_rosters", [r | {"patient_id": "q"} for r in rows]))
    assert alone.count() == 0
    rows.append({"roster_id": "x", "patient_id": "p", "payer_id": None, "effective_date": start + dt.timedelta(10),
                 "termination_date": start + dt.timedelta(20)})
    joined = []
    join = enrollment.join_null_safe

    def counted(left, right, keys, *args, **kwargs):
        result = join(left, right, keys, *args, **kwargs)
        joined.append(result.count())
        return result
    monkeypatch.setattr(enrollment, "join_null_safe", counted)
    pairs = enrollment.enrollment_overlap_conflicts(made_up(spark, "payer_rosters", rows))
    assert pairs.count() == 4 * 21 and max(joined) <= 2001


def test_every_code_of_two_percent_is_listed(spark):
    codes = [f"A{i:02}" for i in range(30) for _ in range(30)] + [f"B{i:02}" for i in range(100)]
    df = made_up(spark, "diagnoses", [{"diagnosis_id": str(i), "diagnosis_code": c, "diagnosis_date": DAY} for i, c in enumerate(codes)])
    rows = approximate.approx_top_diagnosis_codes(df).collect()
    assert sorted(r.diagnosis_code for r in rows) == [f"A{i:02}" for i in range(30)]
    assert sorted(r["rank"] for r in rows) == list(range(1, 31))


@pytest.mark.parametrize("values,expected", [(["7.0", "7.5", "8.0", "x", None], {0.5: 7.5})])
def test_quantiles_of_plain_numbers(spark, values, expected):
    df = made_up(spark, "lab_results", [{"lab_result_id": str(i), "lab_code": "A1C", "result_value": v, "result_date": DAY}
                                        for i, v in enumerate(values)])
    rows = {r.quantile if "quantile" in r else r[1]: r for r in approximate.approx_a1c_quantiles(df).collect()}
    assert {q: rows[q].value for q in expected} == expected and {r.value_count for r in rows.values()} == {3}
