"""Existence flags: a mark semi-join that never multiplies rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of `key` (a partial-then-final aggregate)."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def with_exists_flag(left: DataFrame, right: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean `flag`: some row of `right` has the same non-NULL `key`.

    The right side is reduced to distinct keys first, so a left row gains exactly one
    column and is never repeated, however many matches it has.
    """
    marks = distinct_keys(right, key).withColumn(flag, F.lit(True))
    return (left.join(marks, on=key, how="left")
                .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def keep_existing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of `left` whose key appears in `right` (left semi join)."""
    return left.join(distinct_keys(right, key), on=key, how="left_semi")
