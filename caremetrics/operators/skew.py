"""Equi-joins that stay balanced when a few keys hold most of the rows.

Rows of the left side whose key is hot (counted, so it is known which keys are large)
join a broadcast copy of the right side's rows for those keys; all other rows join by
the usual shuffle, where no key can hold more than the threshold.  The set of hot keys is
bounded: at most total_rows / threshold keys can exceed the threshold, and the count is
checked before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.joins import small_enough_to_broadcast

DEFAULT_HOT_ROWS = 1_000_000
# Largest hot-key side that is broadcast; beyond it the join falls back to a shuffle,
# which Spark's adaptive skew handling can still split.
BROADCAST_LIMIT = 100_000


def join_skew_aware(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                    hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """`left.join(right, key, how)` for a left side that may hold very large key groups.

    `how` is "inner" or "left".  The right side should hold few rows per key.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > hot_rows).select(key)
    hot_right = right.join(hot, key, "left_semi")
    if not small_enough_to_broadcast(hot_right, BROADCAST_LIMIT):
        return left.join(right, key, how)
    hot_keys = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    marked = left.join(hot_keys, key, "left")
    hot_part = marked.where(F.col("_hot")).drop("_hot").join(F.broadcast(hot_right), key, how)
    cold_part = marked.where(F.col("_hot").isNull()).drop("_hot").join(right, key, how)
    return hot_part.unionByName(cold_part)
