"""Spelling variants: rare words that one edit turns into a much more frequent word.

An edit inserts, deletes or replaces one character.  Two words at that distance share the first
half of the shorter one or its second half, so every pair meets in a part of the vocabulary
with a common half.  There, finite-state acceptors find the pairs: the rests of the words
beyond their common half form a minimal acceptor, with one initial state per half.  It is
composed with a transducer that makes one edit and with itself again, states that lead
nowhere are cut off, and the paths that remain are the pairs.

The halves are dealt into buckets by hash, and their number grows with the vocabulary, so a task
holds a bounded share of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log, log2
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.session import checkpoint_dir

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 6, 5
# A word is a variant of one that is at least so many times as frequent.
TIMES = 5
# Entries of the vocabulary in one bucket, on average; each word has up to four.
BUCKET_ENTRIES = 20_000
# Whether a path of the composition has made its edit.  Neither is a letter; a path that has just
# passed a letter too many holds that letter instead.
UNEDITED, EDITED = "", "edited"

State = tuple[bool, tuple[tuple[str, int], ...]]


class Acceptor:
    """A minimal acyclic acceptor: states are (whether a word may end here, arcs), each held once."""

    def __init__(self):
        self.states: list[State] = []
        self._numbers: dict[State, int] = {}

    def _number(self, arcs: list[tuple[str, int]], final: bool) -> int:
        state = (final, tuple(arcs))
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
        return self._numbers[state]

    def add(self, words: Iterable[str]) -> int:
        """The initial state for a set of distinct words, given in order."""
        # The states along the last word: the letter that leads there, arcs so far, whether a word ends there.
        path: list[list] = [["", [], False]]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                letter, arcs, final = path.pop()
                path[-1][1].append((letter, self._number(arcs, final)))
        for word in words:
            shared = len(commonprefix((last, word)))
            close(shared)
            path.extend([letter, [], False] for letter in word[shared:])
            path[-1][2], last = True, word
        close(0)
        return self._number(*path[0][1:])


class OneEdit:
    """The composition of an acceptor, one edit, and the acceptor.

    Its states are (state, state, edit).  Every unordered pair has one path: of two
    words of one length the lesser comes first, else the longer one, and the letter that it has
    more is the last of a row of equal letters.
    """

    def __init__(self, acceptor: Acceptor):
        self.states = acceptor.states
        self._arcs: dict[tuple, list[tuple[str, str, tuple]]] = {}

    def _next(self, at: tuple[int, int, str]) -> Iterator[tuple[str, str, tuple]]:
        first, second, edit = at
        left, right = self.states[first][1], dict(self.states[second][1])
        for letter, state in left:
            # After a letter too many, the next one differs from it.
            if letter in right and letter != edit:
                yield letter, letter, (state, right[letter], edit and EDITED)
            if edit == UNEDITED:
                yield letter, "", (state, second, letter)
                for other, target in right.items():
                    if letter < other:
                        yield letter, other, (state, target, EDITED)

    def accepts(self, at: tuple[int, int, str]) -> bool:
        return at[2] != UNEDITED and self.states[at[0]][0] and self.states[at[1]][0]

    def _trim(self, start: tuple[int, int, str]) -> None:
        """Keep the arcs from `start` on that lead to an accepted pair."""
        opened = [(start, self._next(start), [])]
        while opened:
            at, arcs, kept = opened[-1]
            for arc in arcs:
                kept.append(arc)
                if arc[2] not in self._arcs:
                    opened.append((arc[2], self._next(arc[2]), []))
                    break
            else:
                self._arcs[at] = [arc for arc in kept if self._arcs[arc[2]] or self.accepts(arc[2])]
                opened.pop()

    def pairs(self, initial: int) -> Iterator[tuple[str, str]]:
        """All pairs of words from `initial` that are one edit apart."""
        start = (initial, initial, UNEDITED)
        if start not in self._arcs:
            self._trim(start)
        one: list[str] = []
        other: list[str] = []
        stack = [(0, "", "", start)]
        while stack:
            depth, a, b, at = stack.pop()
            if depth:
                one[depth - 1:], other[depth - 1:] = [a], [b]
            if self.accepts(at):
                yield "".join(one[:depth]), "".join(other[:depth])
            stack.extend((depth + 1, *arc) for arc in self._arcs[at])


def _near_words(bucket: pa.Table) -> pa.Table:
    """(word, near, near_n), both ways round, for the words of a bucket that are one edit apart."""
    acceptor = Acceptor()
    composed = OneEdit(acceptor)
    found = []
    rows = bucket.sort_by([(c, "ascending") for c in ("shorter", "at_end", "half", "rest")]).to_pylist()
    for (shorter, at_end, half), words in groupby(rows, lambda r: (r["shorter"], r["at_end"], r["half"])):
        counts = {r["rest"]: r["n"] for r in words}
        if len(counts) < 2:
            continue
        first_half = shorter // 2
        for pair in composed.pairs(acceptor.add(sorted(counts))):
            one, other = (rest + half if at_end else half + rest for rest in pair)
            # A pair whose shorter word is longer, or that shares its first half, is found there.
            if min(len(one), len(other)) == shorter and not (at_end and one[:first_half] == other[:first_half]):
                found += (one, other, counts[pair[1]]), (other, one, counts[pair[0]])
    word, near, near_n = zip(*found) if found else ((), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(near_n, pa.int64())})


def word_counts(df: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts, runs of letters with A-Z in lower case, and how often they occur.

    Words that are shorter or rarer than the limits are left out.
    """
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = df.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), 0)).alias("word"))
    return (words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def near_words(vocabulary: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(word, near, near_n) for every two words of `vocabulary` (word, n) that are one edit apart, both ways round."""
    length = F.char_length("word")

    def half(shorter: Column, at_end: bool) -> Column:
        size = shorter - F.floor(shorter / 2) if at_end else F.floor(shorter / 2)
        size = size.cast("int")
        shared, rest = ((F.substring("word", length - size + 1, size), F.substring("word", F.lit(1), length - size)) if at_end
                        else (F.substring("word", F.lit(1), size), F.substring("word", size + 1, length)))
        return F.struct(shorter.alias("shorter"), F.lit(at_end).alias("at_end"), shared.alias("half"), rest.alias("rest"))
    halves = F.array(*(half(length - less, at_end) for less in (0, 1) for at_end in (False, True)))
    buckets = max(1, 4 * vocabulary.count() // bucket_entries)
    entries = vocabulary.select("n", F.explode(halves).alias("entry")).select("n", "entry.*")
    bucket = F.pmod(F.xxhash64("shorter", "at_end", "half"), F.lit(buckets))
    return entries.groupBy(bucket).applyInArrow(_near_words, "word string, near string, near_n long")


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): each word's `form`, followed for at most `steps` forms."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(ceil(log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root")).checkpoint())
    return roots


def spelling_variants(df: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      times: int = TIMES) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of the texts within the limits.

    `n_near` counts the words one edit apart.  `form` is the most frequent of them (of several,
    the first in code-point order), if it is at least `times` as frequent as the word, else
    NULL.  `root` follows the forms to the last one; a word without a form is its own root.
    NULL and empty texts have no words; other columns of `df` are not read.
    """
    checkpoint_dir(df.sparkSession)
    vocabulary = word_counts(df, text_col, min_chars, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rarity") >= times * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rarity")).alias("form_n")).checkpoint()
    # Every form is `times` as frequent as the one before it, which bounds their number.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _last_forms(words.where("form IS NOT NULL"), ceil(log(most, times)))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
