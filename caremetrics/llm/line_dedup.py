"""Removal of passages that repeat across a corpus.

Every three consecutive lines of a document form a window; a shorter document is one window.
Windows that occur more than once anywhere are found by hash; the first occurrence, in order
of document id and position, stays, and the lines under all later ones are removed.
Overlapping windows merge, so a long repeated passage goes as a whole.  Every removed line
still stands at an earlier place of the corpus.

Windows are compared by 128 bits of hash, without the text.  Only the windows that repeat
are joined back, after their first occurrences have been written to the checkpoint folder,
so Spark can split the rows of a passage that a large share of all documents contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.llm.expressions import let
from caremetrics.session import checkpoint_dir

WINDOW_LINES = 3


def _windows(lines: Column) -> Column:
    """(position, hash pair) of every window that is not blank."""
    def window(i):
        part = F.slice(lines, i + 1, WINDOW_LINES)
        text = F.array_join(part, "\n")
        return F.struct(i.alias("position"), F.xxhash64(text).alias("h1"),
                        F.xxhash64(F.lit("second"), text).alias("h2"),
                        (F.trim(F.translate(text, "\t\r\n", "   ")) == "").alias("blank"))
    last = F.greatest(F.size(lines) - WINDOW_LINES, F.lit(0))
    return F.filter(F.transform(F.sequence(F.lit(0), last), window), lambda w: ~w["blank"])


def repeated_windows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, position) of every window that occurred before."""
    checkpoint_dir(df.sparkSession)
    windows = (df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         F.explode(let(F.split(text_col, "\n"), _windows)).alias("w"))
               .select("id", "text_hash", "w.position", "w.h1", "w.h2"))
    place = F.struct("id", "text_hash", "position")
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n").checkpoint())
    return windows.join(first, ["h1", "h2"]).where(place != F.col("first")).select("id", "text_hash", "position")


def remove_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`df` with repeated lines taken out of the text, and `removed_lines` (long) added.

    Texts of one or two lines go only when an earlier text is the same; blank, empty and NULL
    texts have no window and stay as they are.  A text whose lines all repeat becomes empty.
    Rows without an id come before all others; rows that repeat an id and its text count as
    one document and are cut alike.  A column of `df` named `removed_lines` is replaced; all
    others are kept.
    """
    covered = (repeated_windows(df, id_col, text_col).groupBy("id", "text_hash")
               .agg(F.collect_set("position").alias("starts")))
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"),
                     F.xxhash64(text_col).alias("row_hash"))
    joined = rows.join(covered, F.col("row_id").eqNullSafe(F.col("id"))
                       & (F.col("row_hash") == F.col("text_hash")), "left")
    removed = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + WINDOW_LINES - 1))))

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    original, repeats = F.col("row")[text_col], F.col("starts").isNotNull()
    text = F.when(repeats, let(F.split(original, "\n"), without_removed)).otherwise(original)
    # The window of a short text reaches past its end.
    n_removed = F.least(F.size(removed), F.size(F.split(original, "\n")))
    return joined.select(
        *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in df.columns if c != "removed_lines"),
        F.when(repeats, n_removed).otherwise(0).cast("long").alias("removed_lines"))
