"""Balanced shards of a corpus that keep equal texts together.

Groups of equal texts are handed out by longest processing time: sorted by size, each goes
to the shard that holds the fewest bytes so far, kept in a heap.

There may be billions of groups, but groups of one size are interchangeable.  So the heap is run
over the sizes and their numbers of groups, and says how many groups of each size every
shard takes; the groups of a size are then numbered and dealt by number.  Different sizes
are few: d of them need at least d * d / 2 bytes of text.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.ordering import with_group_position
from caremetrics.operators.skew import join_skew_aware
from caremetrics.session import checkpoint_dir


def _level(loads: list[int], bytes_: int) -> int:
    """The load up to which `bytes_` would fill the shards if they could be divided at will."""
    loads = sorted(loads)
    for lowest in range(1, len(loads) + 1):
        level = (bytes_ + sum(loads[:lowest])) // lowest
        if lowest == len(loads) or level <= loads[lowest]:
            return level
    return 0


def longest_first(groups: dict[int, int], shards: int) -> dict[int, list[int]]:
    """How many of the groups of each size every shard takes: the largest first, each to the least loaded shard."""
    heap = [(0, s) for s in range(shards)]
    taken = {}
    for size in sorted(groups, reverse=True):
        given = [0] * shards
        if groups[size] > 2 * shards:
            # No shard stays more than one group below the level, so up to there groups go at once.
            level = _level([load for load, _ in heap], size * groups[size]) - size
            for load, shard in heap:
                given[shard] = max(0, (level - load) // size)
            heap = [(load + given[shard] * size, shard) for load, shard in heap]
            heapq.heapify(heap)
        for _ in range(groups[size] - sum(given)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            given[shard] += 1
        taken[size] = given
    return taken


def assign_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of `df`.

    `size` is the text's UTF-8 bytes plus 1; NULL counts as empty for it, and has no
    checksum.  Equal texts share a shard, NULL texts too.  `slot` numbers the rows of a
    shard from 0 in order of id, ties in any order.  NULL and repeated ids are allowed;
    other columns of `df` are not read.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    text = F.col(text_col)
    rows = df.select(F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                     F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")).checkpoint()
    groups = with_group_position(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")), ["bytes"], [F.col("text_hash")], "number")
    sizes = {r.bytes: r.n for r in groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Last number of each shard among the groups of a size.
    table = spark.createDataFrame([(size, list(accumulate(given))) for size, given in longest_first(sizes, shards).items()],
                                  "bytes long, last array<long>")
    shard = F.size(F.filter("last", lambda n: n < F.col("number")))
    placed = groups.join(table, "bytes").select("text_hash", shard.alias("shard"))
    placed_rows = join_skew_aware(rows, placed, "text_hash").select("id", "size", "text_crc32", "shard")
    numbered = with_group_position(placed_rows, ["shard"], [F.col("id")], "slot")
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                           (F.col("slot") - 1).alias("slot"))


def write_shards(df: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of `df` as Parquet under `path`, one folder `shard=N` per shard.

    Ids must be unique and not NULL.
    """
    shards = assigned.select(id_col, "shard")
    df.drop("shard").join(shards, id_col).write.partitionBy("shard").parquet(path)
