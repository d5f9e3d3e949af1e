"""Column expressions on small rows built here, including the awkward cases."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from caremetrics.functions.dates import age_in_years, stay_days, years_before
from caremetrics.functions.rates import rate_percent
from caremetrics.functions.text import full_name, plain_number
from caremetrics.plans.staging import diagnosis_category


def test_age_counts_whole_years_and_leap_birthdays(spark):
    rows = [(date(2000, 2, 29), date(2023, 2, 28), 22), (date(2000, 2, 29), date(2023, 3, 1), 23),
            (date(2000, 2, 29), date(2024, 2, 29), 24), (date(1950, 12, 31), date(2025, 12, 31), 75),
            (date(1950, 12, 31), date(2025, 12, 30), 74), (date(2026, 6, 1), date(2025, 12, 31), 0),
            (date(2027, 1, 5), date(2025, 12, 31), -1), (None, date(2025, 12, 31), None)]
    for birth, as_of, expected in rows:
        df = spark.createDataFrame([(birth,)], "b date")
        assert df.select(age_in_years(F.col("b"), as_of)).first()[0] == expected, (birth, as_of)


def test_full_name_keeps_parts_and_spaces(spark):
    df = spark.createDataFrame([(None, "Last"), ("First", None), (None, None), (" Ann ", "Lee")],
                               "f string, l string")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("l"))).collect()]
    assert got == [" Last", "First ", " ", " Ann  Lee"]


def test_plain_number_accepts_only_digits_with_optional_fraction(spark):
    good = {"7": 7.0, "7.": 7.0, "07.20": 7.2, "7.999": 7.999, "7.245": 7.245}
    bad = [".5", "-1", "7.2%", ">14", "1e1", " 7.1", "7.1\n", "", "pending", None]
    df = spark.createDataFrame([(k,) for k in list(good) + bad], "v string")
    got = dict(df.select("v", plain_number(F.col("v"))).collect())
    for k, v in good.items():
        assert got[k] == v
    for k in bad:
        assert got[k] is None


def test_diagnosis_categories(spark):
    cases = {"E14.9": "Diabetes", "I15.0": "Hypertension", "C50.9": "Cancer", "F32": "Mental Health",
             "E15": "Other", "I14": "Other", "C91.0": "Other", "e11.9": "Other", " E11.9": "Other",
             None: "Other", "E119": "Diabetes"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = dict(df.select("c", diagnosis_category(F.col("c"))).collect())
    assert got == cases


def test_stay_is_fractional_and_signed(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 5, 0, 0)),
         (datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 12, 0)),
         (datetime(2024, 1, 2, 0, 0), datetime(2024, 1, 1, 0, 0)),
         (datetime(2024, 1, 1, 0, 0), None)], "a timestamp_ntz, d timestamp_ntz")
    got = [r[0] for r in df.select(stay_days(F.col("a"), F.col("d"))).collect()]
    assert got == [4.0, 0.5, -1.0, None]


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (2, 3), (1, 1), (None, None)], "n long, d long")
    got = [r[0] for r in df.select(rate_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [14.38, 0.0, 66.67, 100.0, 0.0]


def test_years_before_clamps_leap_day():
    assert years_before(date(2024, 2, 29), 2) == date(2022, 2, 28)
    assert years_before(date(2025, 12, 31), 1) == date(2024, 12, 31)
