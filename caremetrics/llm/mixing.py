"""Mixing the sources of a corpus to target weights.

Words are summed per source, and every source gets a target: its weight's share of all
words, but no more than a few times what it holds.  What a source cannot take goes to the
others by weight.  Target over size is the source's repetition rate.  Of a document the mix
takes floor(rate) copies, and one more with a probability equal to the rest, drawn from a
hash of the document, so a rerun takes the same copies.

Independent draws would leave a small source several percent off its target.  Each source
is therefore drawn under a number of seeds at once, in one aggregate, and keeps the seed
whose words come nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.joins import join_null_safe, small_enough_to_broadcast
from caremetrics.session import checkpoint_dir

# Most copies of a document, and so the most that a source can grow by.
MAX_REPEATS = 3
SEEDS = 32
# Sources whose rates are broadcast; more of them are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_sizes(df: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, size, key) for every row of `df`: its words, and the hash that its draws start from."""
    checkpoint_dir(df.sparkSession)
    return df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
                     F.xxhash64(id_col, text_col).alias("key")).checkpoint()


def _drawn(key: Column, seed: Column, rate: Column) -> Column:
    """Copies of a document: the whole part of `rate`, and one more as often as the rest says."""
    uniform = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for every source of `sizes`.

    `weights` has one row (source, weight) per source; a source without a positive weight has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(totals, weights.select("source", F.col("weight").cast("double").alias("weight")), ["source"], "left")
    sources = weighted.select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
                              (F.lit(max_repeats) * F.col("source_size")).alias("most")).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # Sources that reach their limit at the present level leave the rest to the others.
        reached = F.col("weight") * level >= F.col("most")
        now_full, taken, open_weight = sources.agg(
            F.count_if(reached), F.sum(F.when(reached & (F.col("weight") > 0), F.col("most"))), F.sum(F.when(~reached, F.col("weight")))).first()
        if now_full == full or not open_weight:
            break
        full, level = now_full, (total - (taken or 0)) / open_weight
    return sources.select("source", "source_size", F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"))


def source_rates(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """`source_targets` with the repetition rate of each source and the seed of its draws."""
    targets = source_targets(sizes, weights, max_repeats)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    drawn = [F.sum(F.col("size") * _drawn(F.col("key"), F.lit(s), F.col("rate"))).alias(f"drawn_{s}") for s in range(seeds)]
    trials = with_rates(sizes, rates).groupBy("source", "source_size", "target", "rate").agg(*drawn)
    misses = F.array(*(F.struct(F.abs(F.col(f"drawn_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(seeds)))
    return trials.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")).checkpoint()


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """`rows` (source, ...) with the columns of their source's row in `rates`."""
    return join_null_safe(rows, rates, ["source"], broadcast_right=small_enough_to_broadcast(rates, BROADCAST_SOURCES))


def copies_taken(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """`sizes` with the columns of `rates` and `copies`, the number of times the mix takes the row."""
    return with_rates(sizes, rates).withColumn("copies", _drawn(F.col("key"), F.col("seed"), F.col("rate")))


def mix_sources(df: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `df`, each as often as the mix takes it; all its columns stay.

    `weights` has one row (source, weight) per source; rows of a source without a positive
    weight are left out.  NULL is a source like any other.  Texts without words have no
    size and are repeated at their source's rate; where a whole source has no words, its
    rows are left out.  NULL and repeated ids are allowed, but rows that agree in id and
    text are drawn alike.
    """
    rates = source_rates(document_sizes(df, source_col, id_col, text_col), weights, max_repeats)
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("key"))
    taken = copies_taken(rows, rates).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
