"""Near-duplicate documents by SimHash and covering bit masks.

A document's fingerprint has one bit per hash bit, set when more than half of its word
shingles have that bit set, so texts that share most shingles differ in few bits.  Two
documents are linked when their fingerprints differ in at most `radius` bits; a group is
everything reachable over such links.

Linked fingerprints are found through masks.  Every bit position gets a non-zero vector of
radius + 1 bits, and there is one mask for every non-zero vector v: it keeps the positions
whose vector has an odd overlap with v.  For any `radius` positions some v overlaps all of
their vectors evenly, so that mask hides all the differing bits and both fingerprints fall
into the same bucket: no link within the radius can be missed.

A bucket that holds more than `BUCKET_LIMIT` different fingerprints is split by masks of
the same kind over the bits it leaves free, until its parts are small enough to compare.
Nothing is dropped: a bucket with eleven free bits cannot exceed the limit.
(The limit must be at least 2 ** radius, where every member is linked to every other.)
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.components import connected_components
from caremetrics.operators.joins import join_null_safe
from caremetrics.session import checkpoint_dir

BITS = 64
SEED = 42
# Fingerprints compared with each other in one bucket; a bound on a task's memory.
BUCKET_LIMIT = 2048
# Shingles whose bits are counted at once, a bound on memory for very long texts.
SHINGLE_BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    total = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, total, SHINGLE_BLOCK):
        last = min(first + SHINGLE_BLOCK, total)
        spans = zip(ends[first:last], ends[first + width:last + width])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e - 1], SEED) for s, e in spans),
                             dtype="<u8", count=last - first)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """`simhash` of a string column."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return fingerprint(text.cast("binary"))


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over `positions` of which at least one hides any `radius` of them.

    The unit vectors come first, so more than `radius` positions are never all hidden.
    """
    vectors = sorted(range(1, 1 << (radius + 1)), key=int.bit_count)
    return [sum(1 << p for i, p in enumerate(positions)
                if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _finer_masks(mask: int, radius: int) -> list[int]:
    """`mask` joined with each covering mask over the bits it leaves free, as signed numbers."""
    free = [p for p in range(BITS) if not mask >> p & 1]
    joined = (mask % (1 << BITS) | finer for finer in covering_masks(free, radius))
    return [m - (m >> (BITS - 1) << BITS) for m in joined]


def _bucket_leaders(radius: int):
    """For each fingerprint of a bucket, the position of a member it is connected to."""
    def leaders_of(prints: np.ndarray) -> np.ndarray:
        leader = np.full(len(prints), -1)
        for seed in range(len(prints)):
            if leader[seed] >= 0:
                continue
            leader[seed], queue = seed, [seed]
            while queue:
                open_ = np.flatnonzero(leader < 0)
                near = open_[np.bitwise_count(prints[open_] ^ prints[queue.pop()]) <= radius]
                leader[near] = seed
                queue.extend(near)
        return leader

    @F.pandas_udf("array<int>")
    def leaders(buckets: pd.Series) -> pd.Series:
        return pd.Series([leaders_of(np.asarray(b, dtype="int64").view("uint64")) for b in buckets])
    return leaders


def _small_buckets(prints: DataFrame, radius: int, limit: int) -> Iterator[DataFrame]:
    """Buckets of 2 to `limit` fingerprints that together hold every pair within the radius."""
    finer = F.array(*map(F.lit, _finer_masks(0, radius)))
    while True:
        rows = (prints.select("fingerprint", F.explode(finer).alias("mask"))
                .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = (rows.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size"))
                 .where("size > 1").checkpoint())
        sized = rows.join(sizes, ["mask", "bits"])
        yield (sized.where(F.col("size") <= limit).groupBy("mask", "bits")
               .agg(F.collect_list("fingerprint").alias("members")))
        large = sizes.where(F.col("size") > limit)
        masks = [(r.mask, _finer_masks(r.mask, radius)) for r in large.select("mask").distinct().collect()]
        if not masks:
            return
        # One row per mask in use: at most (2^(radius+1) - 1)^2 rows.
        table = prints.sparkSession.createDataFrame(masks, "mask long, finer array<long>")
        prints = sized.where(F.col("size") > limit).join(F.broadcast(table), "mask")
        finer = F.col("finer")


def _linked_fingerprints(prints: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """(fingerprint, group) for every fingerprint of `prints`; the group is its smallest fingerprint."""
    distinct = prints.select("fingerprint").distinct().checkpoint()
    leaders = _bucket_leaders(radius)
    links = [bucket.withColumn("leaders", leaders("members"))
             .select("members", F.posexplode("leaders").alias("member", "leader"))
             .select(F.expr("members[member]").alias("a"), F.expr("members[leader]").alias("b"))
             for bucket in _small_buckets(distinct, radius, bucket_limit)]
    components = connected_components(reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "fingerprint")
    return distinct.join(components, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def _first_of_groups(prints: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """(group, first): the least `order` of each group, found per fingerprint before the join."""
    return (prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
            .groupBy("group").agg(F.min("first").alias("first")))


def near_duplicate_groups(df: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text", bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `df`.

    `component_id` is the smallest id reachable over links, the row's own included.  Words
    are separated by ASCII white space and compared without regard to the case of A-Z.  A
    shorter text than one shingle is one shingle; NULL, empty and blank texts have
    fingerprint 0 and are linked like any others.  Rows without an id link others too; their
    group has the smallest id of its other rows, or NULL without any.  Repeated ids are
    allowed; other columns of `df` are not read.
    """
    checkpoint_dir(df.sparkSession)
    prints = df.select(F.col(id_col).alias("id"),
                       simhash_column(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    linked = _linked_fingerprints(prints, radius, bucket_limit)
    named = (linked.join(_first_of_groups(prints, linked, F.col("id")), "group")
             .select("fingerprint", F.col("first").alias("component_id")).checkpoint())
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id",
                       text_col: str = "text", bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """`df` with one row of each near-duplicate group, that of the smallest id.

    Rows are told apart by id and text, so different texts under one id, or without an id,
    stay apart; a row delivered repeatedly stays once.  Rows with an id come before those
    without.
    """
    checkpoint_dir(df.sparkSession)
    text = F.xxhash64(text_col)
    place = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("text"))
    prints = df.select(F.col(id_col).alias("id"), text.alias("text"),
                       simhash_column(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    first = _first_of_groups(prints, _linked_fingerprints(prints, radius, bucket_limit), place).select("first.id", "first.text")
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    return join_null_safe(rows, first, ["id", "text"]).dropDuplicates(["id", "text"]).select("row.*")
