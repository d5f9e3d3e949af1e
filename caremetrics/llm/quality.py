"""Rejection of low-quality documents by an ordered cascade of rules.

Every rule is a condition on a few text statistics.  A document leaves at the first rule
that rejects it, so the order does not change the verdict but decides the cost: each rule is
timed on a sample, and rules run in order of documents rejected per second.  The thresholds
follow published heuristics for web text (word count, mean word length, symbol share,
repetition).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.llm.expressions import SPACE_CLASS, SPACES, let

# Documents on which rules are timed.  They set the order of rules, never a verdict.
SAMPLE_ROWS = 2000
SYMBOLS = "#*$%&|<>"


def _word_array(text: Column) -> Column:
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def _words_in_repeats(words: Column) -> Column:
    """Words that stand in a window of three words found more than once in the text."""
    starts = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))))

    def repeated(windows):  # equal windows are neighbours once sorted
        same = F.transform(windows, lambda w, i: F.when(
            F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(windows, i + 1)["h"], F.lit(False)), w["at"]))
        return F.sort_array(F.filter(same, lambda at: at.isNotNull()))

    def covered(starts):  # each window adds the words up to the next one, three at most
        steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda n, step: n + step)
    return F.coalesce(let(let(windows, repeated), covered), F.lit(0))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts (long) that the rules use; NULL counts as an empty text.

    n_words: words between ASCII white space; word_chars: characters in them; n_symbols:
    characters of `SYMBOLS`; n_lines: lines with a word; n_dup_lines: those that equal an earlier one;
    n_repeat_words: words in three-word windows found more than once.
    """
    text = F.coalesce(text, F.lit(""))
    return {name: value.cast("long") for name, value in {
        "n_words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")),
        "word_chars": F.char_length(F.translate(text, SPACES, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(_lines(text)),
        "n_dup_lines": let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": let(_word_array(text), _words_in_repeats),
    }.items()}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when `rejects`, given its statistics, is true."""
    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda s: s["n_words"] < 50),
    Rule("repeated_words", lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"]),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("word_length", lambda s: ~s["word_chars"].between(3 * s["n_words"], 10 * s["n_words"])),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
)


def order_rules(df: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """`rules`, those that reject most documents of a sample per second first."""
    rows = df.count()
    share = min(1.0, sample_rows / max(rows, 1))
    sample = df.select(F.col(text_col).alias("text")).sample(share, seed=1).persist()
    try:
        statistics, n = text_statistics(F.col("text")), sample.count()

        def run(condition: Column) -> tuple[int, float]:
            """Rows that meet the condition, and the seconds of the faster of two runs."""
            seconds = []
            for _ in range(2):
                began = time.perf_counter()
                met = sample.where(condition).count()
                seconds.append(time.perf_counter() - began)
            return met, min(seconds)
        # What every job takes, whatever the rule.
        idle = run(F.length("text") < 0)[1]

        def rejection_per_second(rule: Rule) -> float:
            rejected, seconds = run(rule.rejects(statistics))
            return rejected / max(n, 1) / max(seconds - idle, 1e-3)
        return sorted(rules, key=rejection_per_second, reverse=True)
    finally:
        sample.unpersist()


def first_rejection(rules: Sequence[Rule], statistics: dict[str, Column]) -> Column:
    """Name of the first rule that rejects, NULL for a good document; later rules don't run."""
    return F.coalesce(*(F.when(rule.rejects(statistics), rule.name) for rule in rules))


def keep_good(df: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of `df` that no rule rejects, unchanged.

    NULL, empty and blank texts have no words and are rejected as too short.
    """
    ordered, statistics = order_rules(df, rules, text_col), text_statistics(F.col(text_col))
    # Most rules compare with the number of words, which is counted once.
    rejection = let(statistics["n_words"], lambda n: first_rejection(ordered, {**statistics, "n_words": n}))
    return df.where(rejection.isNull())
