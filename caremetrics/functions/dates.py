"""Date and time expressions.

Timestamps are TIMESTAMP_NTZ (wall-clock time without zone), so differences are exact
microsecond arithmetic with no daylight-saving shift.  Period bounds are computed once in
Python from the measurement date and enter plans as typed literals, which Catalyst folds
and pushes into Parquet scans.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def date_lit(d) -> Column:
    d = as_date(d)
    return F.expr(f"DATE '{d.isoformat()}'")


def ntz_lit(ts) -> Column:
    """A TIMESTAMP_NTZ literal (never converted through the session time zone)."""
    ts = as_datetime(ts)
    return F.expr(f"TIMESTAMP_NTZ '{ts:%Y-%m-%d %H:%M:%S.%f}'")


def years_before(d, years: int) -> date:
    """Calendar date `years` years before `d`; 29 February becomes 28 February."""
    d = as_date(d)
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


def year_bounds(d) -> tuple[datetime, datetime]:
    """Midnight of 1 January of d's year, and of the next year."""
    d = as_date(d)
    return datetime(d.year, 1, 1), datetime(d.year + 1, 1, 1)


def age_in_years(birth: Column, as_of) -> Column:
    """Signed whole years from `birth` to `as_of`, counted toward zero.

    A birthday is reached on its month and day; 29 February is reached on 1 March in other
    years.  A NULL birth date gives NULL.
    """
    d = as_date(as_of)
    as_of_md = d.month * 100 + d.day
    birth_md = F.month(birth) * 100 + F.dayofmonth(birth)
    diff = F.lit(d.year) - F.year(birth)
    return (
        F.when(birth.isNull(), F.lit(None))
        .when((birth <= date_lit(d)) & (F.lit(as_of_md) < birth_md), diff - 1)
        .when((birth > date_lit(d)) & (F.lit(as_of_md) > birth_md), diff + 1)
        .otherwise(diff)
        .cast("int")
    )


def age_in_years_on(birth: Column, as_of: Column) -> Column:
    """`age_in_years` with the measurement date given as a DATE column."""
    as_of_md = F.month(as_of) * 100 + F.dayofmonth(as_of)
    birth_md = F.month(birth) * 100 + F.dayofmonth(birth)
    diff = F.year(as_of) - F.year(birth)
    return (
        F.when(birth.isNull() | as_of.isNull(), F.lit(None))
        .when((birth <= as_of) & (as_of_md < birth_md), diff - 1)
        .when((birth > as_of) & (as_of_md > birth_md), diff + 1)
        .otherwise(diff)
        .cast("int")
    )


def stay_days(start: Column, end: Column) -> Column:
    """Fractional days from start to end; NULL if either is NULL, negative if reversed."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)).cast("double")


def day_start(d: Column) -> Column:
    """Midnight of a DATE column as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
