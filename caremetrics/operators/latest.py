"""Latest row per key, as an aggregate rather than a window.

`max(struct(order..., values...))` is a declarative aggregate: Spark computes a partial
maximum in every map task before the shuffle, so a key holding a large share of the rows
(for example a lab quality-control patient) still sends one row per task across the
network, and no task has to hold a whole key group.  A window with row_number would send
every row of the hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, compared left to right.

    Later order columns break ties of earlier ones (e.g. time, then id as text).  Rows whose
    first order column is NULL lose to any dated row.  Returns keys, order and values.
    """
    keys, order = list(keys), list(order)
    values = [v for v in values if v not in keys and v not in order]
    packed = F.struct(*[F.col(c) for c in order + values])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + values]))
