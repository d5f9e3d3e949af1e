"""Runs of words that repeat with a period, found on a grammar of the text.

A run is a stretch of words in which words `period` apart are identical, as long as it can
be, with at least two periods and `MIN_WORDS` words.  Boilerplate, stuck generators and
tables without content show up as runs.

Each text is compressed by Re-Pair: the pair of neighbouring symbols that repeats most
becomes a new symbol, until no pair repeats.  Pairs of about the same count that do not
touch are replaced in one round, which keeps the rounds few and lets numpy replace all pairs
of many texts at once.  What remains is joined two by two, so each text ends as one symbol.

Every run crosses the boundary between the two halves of some symbol that holds all of it.
So it is enough to look at the boundary of each symbol once, at its first place, however
often the symbol occurs.  Words that stand `period` apart agree for at least
`LEAST_MATCH` words in a row around the boundary; three words there must therefore occur again at
that distance, which leaves few periods to try.  How far they agree follows from hashes of stretches.
The runs of a symbol are copied to all its places, and those that lie in a longer run of
the same period are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# A run of at least MIN_WORDS words and two periods agrees with itself, moved by one period, for so many.
LEAST_MATCH = MIN_WORDS // 2
# Bytes of text whose grammars are built together, and boundaries looked at together: bounds on memory.
BLOCK_BYTES = 4 << 20
TRIED_TOGETHER = 1 << 20
# Two primes and bases for the hashes of stretches of words.
MODULI = ((4294967291, 2654435761), (4294967279, 1597334677))


class _Stretches:
    """Tells how far the words after, or before, two places agree."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in MODULI:
            prime, powers = np.uint64(prime), np.ones(1, np.uint64)
            while len(powers) <= len(words):
                step = np.uint64(int(powers[-1]) * base % int(prime))
                powers = np.concatenate((powers, powers * step % prime))
            weighted = (words + 1).astype(np.uint64) * powers[:len(words)] % prime
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted) % prime)))
            self.powers.append(powers)

    def _equal(self, at: np.ndarray, size: int, apart: np.ndarray) -> np.ndarray:
        """Whether the `size` words at `at` equal those `apart` later."""
        same = np.ones(len(at), bool)
        for (prime, _), sums, powers in zip(MODULI, self.sums, self.powers):
            prime = np.uint64(prime)
            here = (sums[at + size] + prime - sums[at]) % prime
            there = (sums[at + size + apart] + prime - sums[at + apart]) % prime
            same &= here * powers[apart] % prime == there
        return same

    def agree(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Words from `at` on (before it, if `step` is -1) that equal those `apart` later, up to `most`."""
        found = np.zeros(len(at), np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size:
            fits = np.flatnonzero(found + size <= most)
            start = at[fits] + found[fits] if step > 0 else at[fits] - found[fits] - size
            found[fits[self._equal(start, size, apart[fits])]] += size
            size >>= 1
        return found


def _repeated_pairs(symbols: np.ndarray, joinable: np.ndarray) -> np.ndarray:
    """Places where the symbol and the next one are replaced in this round, and the number of the pair there."""
    pair = pd.factorize(symbols[:-1] * (symbols.max() + 1) + symbols[1:])[0]
    # In a row of one symbol only every other pair can be replaced.
    places = np.arange(len(pair))
    same = np.append(False, pair[1:] == pair[:-1])
    free = joinable & ((places - np.maximum.accumulate(np.where(same, 0, places))) % 2 == 0)
    counts = np.bincount(pair[free], minlength=len(pair))
    # Counts of the same number of binary digits are tied; a scattered number decides between them.
    rank = np.frexp(counts)[1].astype(np.int64) << 32 | (np.arange(len(counts)) * 2654435761 & 0xFFFFFFFF)
    rank = np.concatenate(([-1], np.where(free & (counts[pair] > 1), rank[pair], -1), [-1]))
    chosen = np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:]))
    pair = pair[chosen]
    repeated = np.bincount(pair)[pair] > 1 if len(pair) else slice(0)
    return chosen[repeated], pair[repeated]


def _grammar(words: np.ndarray, texts: np.ndarray) -> pd.DataFrame:
    """Every occurrence of a symbol of at least MIN_WORDS words: symbol, start, boundary and stop.

    `texts` holds the number of each word's text, ascending; texts have no word numbers in common.
    """
    places = np.arange(len(words))
    open_, closed, found = np.stack((words, places, places + 1, texts)), [], []
    made = int(words.max(initial=0)) + 1

    def join(row: np.ndarray, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        nonlocal made
        found.append(np.stack((symbol + made, row[1, at], row[1, at + 1], row[2, at + 1]))[:, row[2, at + 1] - row[1, at] >= MIN_WORDS])
        row[0, at], row[2, at] = symbol + made, row[2, at + 1]
        made += int(symbol.max()) + 1
        return np.delete(row, at + 1, axis=1)
    while open_.shape[1] > 1:
        at, pair = _repeated_pairs(open_[0], open_[3, 1:] == open_[3, :-1])
        # The most frequent pair of a text is always replaced, so the other texts are done.
        going = np.zeros(int(open_[3].max()) + 1, bool)
        going[open_[3, at]] = True
        going = going[open_[3]]
        if len(at):
            moved = np.cumsum(going) - 1
            closed.append(open_[:, ~going])
            open_ = join(open_[:, going], moved[at], pd.factorize(pair)[0])
        else:
            break
    row = np.concatenate((*closed, open_), axis=1)
    row = row[:, np.argsort(row[1])]
    while True:
        # What is left of each text is joined by twos from its start.
        place = np.arange(row.shape[1])
        first = np.append(True, row[3, 1:] != row[3, :-1])[:len(place)]
        odd = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 1
        at = np.flatnonzero(odd) - 1
        if not len(at):
            return pd.DataFrame(np.concatenate(found, axis=1).T if found else np.empty((0, 4), np.int64),
                                columns=["symbol", "start", "boundary", "stop"])
        row = join(row, at, np.arange(len(at)))


def _periods_to_try(words: np.ndarray, symbols: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """(row of `symbols`, place, period): three words at the place that stand one period later again.

    One of the two places lies next to the boundary of the symbol, and both within the symbol.
    """
    n = len(words)
    three = words
    for ahead in (1, 2):
        three = pd.factorize(three[:n - ahead] * n + words[ahead:])[0]
    common = np.flatnonzero(np.bincount(three)[three] > 1)
    sorted_ = np.sort(three[common] * n + common)
    start, boundary, stop = symbols["start"].to_numpy(), symbols["boundary"].to_numpy(), symbols["stop"].to_numpy()
    longest = (stop - start) // 2
    for anchor in (boundary - 1, boundary - 3):
        row = np.flatnonzero((anchor >= start) & (anchor + 3 <= stop))
        at = anchor[row]
        low = np.searchsorted(sorted_, three[at] * n + np.maximum(start[row], at - longest[row]))
        high = np.searchsorted(sorted_, three[at] * n + np.minimum(stop[row] - 3, at + longest[row]), "right")
        several = high - low > 1
        row, at, low, size = row[several], at[several], low[several], (high - low)[several]
        blocks = np.cumsum(size) // TRIED_TOGETHER
        for block in np.split(np.arange(len(row)), np.flatnonzero(np.diff(blocks)) + 1):
            size_, each = size[block], np.repeat(block, size[block])
            other = sorted_[low[each] + np.arange(len(each)) - np.repeat(np.cumsum(size_) - size_, size_)] % n
            apart = other != at[each]
            each, other = each[apart], other[apart]
            yield row[each], np.minimum(other, at[each]), np.abs(other - at[each])


def find_runs(words: np.ndarray, texts: np.ndarray) -> pd.DataFrame:
    """(start, stop, period) of every run, in order; places count words over all texts."""
    occurrences = _grammar(words, texts)
    symbols = occurrences.drop_duplicates("symbol", ignore_index=True)
    stretches, crossing = _Stretches(words), [pd.DataFrame({"symbol": [], "shift": [], "length": [], "period": []}, dtype=np.int64)]
    for row, at, period in _periods_to_try(words, symbols):
        start, stop = symbols["start"].to_numpy()[row], symbols["stop"].to_numpy()[row]
        before = stretches.agree(at, period, at - start, -1)
        length = before + stretches.agree(at, period, stop - period - at, 1) + period
        run = length >= np.maximum(MIN_WORDS, 2 * period)
        crossing.append(pd.DataFrame({"symbol": symbols["symbol"].to_numpy()[row[run]], "shift": (at - before - start)[run],
                                      "length": length[run], "period": period[run]}).drop_duplicates())
    placed = occurrences[["symbol", "start"]].merge(pd.concat(crossing).drop_duplicates(), on="symbol")
    runs = pd.DataFrame({"start": placed["start"] + placed["shift"], "period": placed["period"]})
    runs["stop"] = runs["start"] + placed["length"]
    # A symbol may hold only part of a run; the whole lies in a longer symbol.
    runs = runs.sort_values(["period", "start", "stop"], ascending=[True, True, False])
    reach = runs.groupby("period")["stop"].cummax().groupby(runs["period"]).shift(fill_value=0)
    # A run also has every multiple of its period that fits in twice; the smallest counts.
    return (runs[runs["stop"] > reach].sort_values(["start", "stop", "period"]).drop_duplicates(["start", "stop"])
            .sort_values(["start", "period"], ignore_index=True)[["start", "stop", "period"]])


def describe_texts(texts: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, its runs, and its words with one period left of each run."""
    fresh = count().__next__
    split = [t.split() for t in texts]
    numbers = []
    for words in split:
        number = defaultdict(fresh)
        numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    first = np.append(0, np.cumsum(lengths))
    start, stop, period = find_runs(np.concatenate(numbers), np.repeat(np.arange(len(split)), lengths)).to_numpy().T
    covered = np.bincount(start + period, minlength=first[-1] + 1) - np.bincount(stop, minlength=first[-1] + 1)
    kept = np.cumsum(covered) == 0
    bounds = np.searchsorted(start, first)
    for i in np.flatnonzero(np.diff(bounds)):
        split[i] = compress(split[i], kept[first[i]:first[i + 1]])
    place = start - np.repeat(first[:-1], np.diff(bounds))
    runs = pa.StructArray.from_arrays([pa.array(place), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
    return (pa.array(lengths), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
            pa.array([b" ".join(words).decode() for words in split], pa.string()))


def _in_blocks(block_bytes: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *describe_texts(texts)], ["id", "n_words", "runs", "collapsed"])
        for batch in batches:
            # A text that fills a block alone does not wait for the rest of its batch.
            for i, text in enumerate(batch["text"]):
                ids.append(batch["id"][i:i + 1])
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()
    return described


def periodic_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of `df`.

    Words are separated by ASCII white space and compared exactly.  `runs` is an array of
    structs start (a word number from 0), length and period (in words), by start and then
    period.  `collapsed` has the words joined by one space, without those that any run holds
    after its first period.  NULL, empty and blank texts have no words and no runs.  NULL and
    repeated ids are allowed; other columns of `df` are not read.
    """
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return texts.mapInArrow(_in_blocks(block_bytes), schema).withColumnRenamed("id", id_col)
