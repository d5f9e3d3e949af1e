"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL (grouping keys, where NULL is a group).

    The right side's keys are renamed first, so frames derived from one another can be
    joined without ambiguous references; the output carries the left side's keys.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def small_enough_to_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether `df` has at most `max_rows` rows (counted, so the bound is proven)."""
    return df.limit(max_rows + 1).count() <= max_rows
