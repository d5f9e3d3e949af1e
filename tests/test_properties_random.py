"""Randomised checks of the rate rounding and the age rule against plain Python."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caremetrics.functions.dates import age_in_years, age_in_years_on
from caremetrics.functions.rates import rate_percent


def python_rate(n: int, d: int) -> float:
    if d <= 0:
        return 0.0
    return float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def python_age(birth: date, as_of: date) -> int:
    """Whole years toward zero; a 29 February birthday is reached on 1 March in other years."""
    def reached(day: date, born: date) -> bool:
        return (day.month, day.day) >= (born.month, born.day)
    if birth <= as_of:
        return as_of.year - birth.year - (0 if reached(as_of, birth) else 1)
    return -(birth.year - as_of.year - (0 if reached(birth, as_of) else 1))


pairs = st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)).map(lambda t: (min(t), t[1])),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_rate_matches_decimal_half_up(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rate_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [python_rate(n, d) for n, d in rows]


dates = st.dates(min_value=date(1890, 1, 1), max_value=date(2040, 12, 31))
leap_days = st.integers(1896, 2036).filter(lambda y: y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) \
    .map(lambda y: date(y, 2, 29))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(dates, leap_days), st.one_of(dates, leap_days)), min_size=1, max_size=80))
def test_age_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "b date, a date")
    got = [r[0] for r in df.select(age_in_years_on(F.col("b"), F.col("a"))).collect()]
    assert got == [python_age(b, a) for b, a in rows]
    as_of = rows[0][1]
    got_lit = [r[0] for r in df.select(age_in_years(F.col("b"), as_of)).collect()]
    assert got_lit == [python_age(b, as_of) for b, _ in rows]


def test_python_age_reference_cases():
    assert python_age(date(2000, 2, 29), date(2023, 2, 28)) == 22
    assert python_age(date(2000, 2, 29), date(2023, 3, 1)) == 23
    assert python_age(date(2026, 6, 1), date(2025, 12, 31)) == 0
    assert python_age(date(2027, 1, 5), date(2025, 12, 31)) == -1
    assert python_age(date(2000, 1, 1), date(2000, 1, 1) + timedelta(days=366)) == 1
