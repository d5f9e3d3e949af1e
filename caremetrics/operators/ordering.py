"""Dense 1-based positions in an order, globally or within groups, without a one-task window.

A window with no partition (row_number over order by) sends every row to one task, and a
window partitioned by a key sends a whole hot key to one task.  Here rows are
range-partitioned on (group, order), so a large group spreads over several partitions,
and sorted in parallel.  Each row is tagged with its partition and its index inside it,
and the tagged frame is checkpointed so every later pass sees the same partitions.  Only
one row per (partition, group) is aggregated to compute offsets, and the offsets are
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.operators.joins import join_null_safe
from caremetrics.session import checkpoint_dir

# Rows that one task numbers with ease.
HOT_ROWS = 1_000_000


def _tagged(df: DataFrame, sort_cols: Sequence[Column], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    # Without a number of partitions, Spark sizes them by the data.
    ranges = [partitions, *sort_cols] if partitions else sort_cols
    pid = F.spark_partition_id().cast("long")
    return (df.repartitionByRange(*ranges).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
              .checkpoint(eager=True))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add `name`: 1-based position of each row in `order` (ties broken arbitrarily).

    The per-partition counts are a table with one row per partition, so broadcasting them
    is bounded by the partition count.
    """
    tagged = _tagged(df, order, partitions)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
                  .drop("_pid", "_local", "_offset"))


def with_group_position(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                        name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add `name`: 1-based position of each row in `order` within its group."""
    groups = list(groups)
    tagged = _tagged(df, [F.col(g).asc_nulls_first() for g in groups] + list(order), partitions)
    pieces = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_local").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_pid")
    offsets = pieces.select("_pid", *groups, "_first",
                            (F.sum("_n").over(w) - F.col("_n")).alias("_offset"))
    joined = join_null_safe(tagged, offsets, ["_pid", *groups])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1)
                              .cast("long"))
                  .drop("_pid", "_local", "_first", "_offset"))


def with_group_position_by_size(df: DataFrame, group: str, order: Sequence[Column], name: str = "seq",
                                hot_rows: int = HOT_ROWS) -> DataFrame:
    """`with_group_position` for many groups of which few are large; equal rows of `df` count once.

    Groups of up to `hot_rows` rows are deduplicated and numbered by a window, all in one
    shuffle.  Only larger ones, which are counted first, are spread over several tasks.
    """
    hot = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows).select(group).checkpoint()
    found = not hot.isEmpty()
    ordinary = df.join(hot, group, "left_anti") if found else df
    # A shuffle by the group also brings equal rows together.
    numbered = (ordinary.repartition(group).distinct()
                .withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")))
    if not found:
        return numbered
    return numbered.unionByName(with_group_position(df.join(hot, group, "left_semi").distinct(), [group], order, name))
