"""Corpus jobs: each takes a SparkSession and a folder of Parquet tables, or a DataFrame.

The folder holds `documents` (doc_id, text, ...) and `pages` (page_id, url, ...).  Results
have one row per document, page or piece and carry checksums, so that they can be compared
between runs without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremetrics.llm import (
    byte_bpe, chat, fingerprints, licenses, line_dedup, mixing, packing, periodic_runs, quality,
    sharding, simhash, spelling, url_filter,
)
from caremetrics.llm.url_filter import ALLOW, BLOCK, UrlRule
from caremetrics.operators.ordering import with_global_position

SHINGLE_WORDS, MAX_BITS = 3, 3
SHARDS = 16
# Split pattern that belongs to the byte-level rank files.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_BPE_RANKS, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
# The id that ends a document, a punctuation mark of the vocabulary set aside for it.
END_ID = 2
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are or contain a known licence text or notice."""
    return licenses.find_licenses(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with shards nearly equal in bytes and equal texts together."""
    return sharding.assign_shards(_documents(spark, data_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, read back: digests of their turns and of the text under the loss mask."""
    formatted = chat.format_conversations(conversations, chat.text_part(F.col("text")))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage."""
    return line_dedup.remove_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text", "removed_lines")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents (doc_id, text), their edited and their next texts, and how alike they are."""
    text = F.coalesce("text", F.lit(""))
    prints = versions.select(
        "doc_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(text).alias("own"), fingerprints.fingerprint(F.col("edited")).alias("edited"),
        fingerprints.fingerprint(F.col("next")).alias("next"))
    own, edited = F.col("own"), F.col("edited")
    return prints.select("doc_id", "n_chars", "edited_sha256", fingerprints.to_text(own).alias("fingerprint"),
                         fingerprints.to_text(edited).alias("edited_fingerprint"),
                         fingerprints.resemblance(own, edited).alias("near_edited"),
                         fingerprints.resemblance(own, F.col("next")).alias("near_next"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is good enough to keep."""
    docs = _documents(spark, data_dir)
    further = [rule for rule in quality.order_rules(docs) if rule not in quality.BASE_RULES]
    statistics = quality.text_statistics(F.col("text"))
    counted = docs.select("doc_id", *(value.alias(name) for name, value in statistics.items()))
    counts = {name: F.col(name) for name in statistics}
    base = quality.first_rejection(quality.BASE_RULES, counts).isNotNull()
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"),
                          F.when(base, False).otherwise(quality.first_rejection(further, counts).isNull()).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(_documents(spark, data_dir), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    pieces = packing.token_pieces(docs, _tokenizer(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return packing.place_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits its url and the verdict."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _tokenizer(BYTE_BPE_RANKS, tokenizer_dir)
    encoded = byte_bpe.encode(_documents(spark, data_dir), ranks, BYTE_BPE_PATTERN)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and the words of it that a mix takes in which sources weigh 1, 2, 3 and so on in turn."""
    docs = _documents(spark, data_dir)
    named = with_global_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = named.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    sizes = mixing.document_sizes(docs)
    taken = mixing.copies_taken(sizes, mixing.source_rates(sizes, weights))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The longest stretch of every text that repeats with a period, and digests of all of them and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with the words one edit away and the usual form it stands for."""
    return spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n")
