"""Document fingerprints: the k smallest hashes of a text's word shingles.

The k smallest hashes of a set are a fair sample of it, and those of a union follow from
the parts, so fingerprints of parts merge exactly.  Two fingerprints tell how many distinct
shingles each text has, which share of all shingles both have (resemblance), and which share
of one text's shingles the other has (containment).  Texts with fewer than k distinct
shingles are compared exactly; otherwise the standard error of a resemblance r is
sqrt(r (1 - r) / k), at most 0.032 for the default k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.llm.expressions import let

SHINGLE_WORDS = 5
SIZE = 256
# Hashes keep 63 bits, so that they sort alike as signed and unsigned numbers.
HASH_RANGE = float(1 << 63)
# An odd number with mixed bits, which spreads every bit of a hash over the higher ones.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def smallest_hashes(text: bytes | None, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's shingles, the `size` smallest.

    Words are hashed one by one, and the hash of a shingle is mixed from those of its words in order.
    """
    words = (text or b"").split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for place in range(width):
        mixed = (mixed ^ hashes[place:place + len(mixed)]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return np.unique((mixed >> np.uint64(1)).view(np.int64))[:size]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """Fingerprint of a string column, an array of longs.

    A text shorter than one shingle is one shingle; NULL, empty and blank texts have an
    empty fingerprint.
    """
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [smallest_hashes(t.as_py(), shingle_words, size) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
    return hashes(text.cast("binary"))


def distinct_shingles(print_: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles of the text."""
    n = F.size(print_)
    return F.when(n < size, n.cast("double")).otherwise((size - 1) * HASH_RANGE / F.element_at(print_, -1))


def _smallest_of_both(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty texts."""
    both = F.array_intersect(a, b)
    share = let(_smallest_of_both(a, b, size), lambda s: F.size(F.array_intersect(s, both)) / F.size(s))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of `a` that `b` has too; 1 for an empty `a`.

    Judged by the hashes of `a` up to the largest one that `b`'s fingerprint could hold.
    """
    reach = F.when(F.size(b) < size, F.lit((1 << 63) - 1)).otherwise(F.element_at(b, -1))
    seen = F.filter(a, lambda h: h <= reach)
    return F.when(F.size(a) == 0, 1.0).when(F.size(seen) == 0, 0.0).otherwise(
        F.size(F.array_intersect(seen, b)) / F.size(seen))


def to_text(print_: Column) -> Column:
    """A fingerprint as text: its hashes as decimal numbers, joined by spaces; empty for an empty one."""
    return F.array_join(print_.cast("array<string>"), " ")


def merge_fingerprints(df: DataFrame, keys: list[str], print_col: str = "fingerprint",
                       size: int = SIZE) -> DataFrame:
    """(keys, fingerprint): the fingerprint of all texts of each group together.

    Spark ranks within tasks before it shuffles, so a task sends at most `size` hashes of a
    group, however large the group is.
    """
    hashes = df.select(F.struct(*keys).alias("keys"), F.explode_outer(print_col).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy("keys").orderBy(F.col("hash").asc_nulls_last()))
    return (hashes.withColumn("rank", rank).where(F.col("rank") <= size)
            .groupBy("keys").agg(F.sort_array(F.collect_list("hash")).alias(print_col)).select("keys.*", print_col))
