"""Licence detection by canonical text digests.

Texts are brought to a canonical form (lower case, no copyright lines, no punctuation, one
spelling for equivalent words) and their SHA-256 digests are joined to those of known
licence texts.  Comment marks, line wraps and the names of copyright holders therefore do
not hide a licence, while any change of wording does.

Besides the whole text, every paragraph and every line of it is looked up, so a notice
inside a longer document is found as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremetrics.llm.license_texts import SPELLINGS, known_licenses

# "(c)" is a copyright mark next to that word or a year; elsewhere it may open a clause.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[^\p{L}\n]*(?:\(c\)|©|[0-9<\[])|\(c\) *(?:copyright|[0-9]{4})|©"
                  r"|all rights reserved)[^\n]*$")
# Shortest paragraph of a known licence that identifies it by itself, in words.
PARAGRAPH_WORDS = 12


def canonical_text(text: Column) -> Column:
    """Canonical form of a text; line breaks stay."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(plain, r" ?\n ?", "\n")
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, plain))


def _digest(part: Column) -> Column:
    return F.sha2(F.trim(F.translate(part, "\n", " ")), 256)


def _digests(canonical: Column) -> Column:
    """Digests of the whole text, its paragraphs and its lines, each with its extent."""
    def each(parts, extent):
        return F.transform(F.filter(parts, lambda p: p != ""),
                           lambda p: F.struct(F.lit(extent).alias("extent"), _digest(p).alias("digest")))
    whole = F.regexp_replace(canonical, r"\n+", "\n")
    return F.concat(each(F.array(whole), "text"), each(F.split(canonical, r"\n\n+"), "paragraph"),
                    each(F.split(canonical, r"\n"), "line"))


def license_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of known texts, and of paragraphs that occur in one licence only."""
    texts = spark.createDataFrame(licenses or known_licenses(), "license string, text string")
    canonical = texts.select("license", canonical_text(F.col("text")).alias("text"))
    paragraphs = (canonical.select("license", F.explode(F.split("text", r"\n\n+")).alias("text"))
                  .where(F.size(F.split("text", r"\s+")) >= PARAGRAPH_WORDS))
    return (canonical.withColumn("text", F.regexp_replace("text", r"\n+", "\n")).unionByName(paragraphs)
            .groupBy(_digest(F.col("text")).alias("digest"))
            .agg(F.min("license").alias("license"), F.max("license").alias("other"))
            .where("license = other").drop("other"))


def find_licenses(df: DataFrame, licenses: list[tuple[str, str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, whole_text, matches): one row per document and licence found in it.

    `whole_text` says that the document is nothing but the licence; `matches` counts the
    paragraphs and lines that match (a one-line paragraph counts once).  `licenses` are
    (licence id, text) pairs; they are given in the call, so their digests are few enough
    to broadcast.  NULL, empty and blank texts contain no licence.  Documents that share an
    id, or have none, are reported together; other columns of `df` are not read.
    """
    known = license_digests(df.sparkSession, licenses)
    parts = df.select(F.col(id_col).alias("id"), F.explode(_digests(canonical_text(F.col(text_col)))).alias("part"))
    found = parts.select("id", "part.*").join(F.broadcast(known), "digest")
    return (found.groupBy("id", "license").agg(
        F.max(F.col("extent") == "text").alias("whole_text"),
        F.greatest(F.count_if(F.col("extent") == "line"), F.count_if(F.col("extent") == "paragraph"))
        .alias("matches")).withColumnRenamed("id", id_col))
