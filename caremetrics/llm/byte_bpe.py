"""Byte-level BPE encoding and decoding that encodes every distinct word once.

A split pattern cuts texts into words, and each word has the same ids wherever it stands.
Every task gathers the texts it reads into chunks.  A chunk numbers its distinct words and
keeps its texts as word numbers by position, which compress better than the texts.  The
distinct words of all chunks meet in one global shuffle, where each is encoded once (for
256 partitions of texts), and their ids go back to the chunks, which put the texts
together by position.  A frequent word is sent once per chunk, not once per occurrence, so it
makes no hot key.

Words travel in buckets by hash, one row per chunk and bucket.  They keep the chunk's order
there, so neither the words nor their ids need numbers of their own.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text in one chunk, a bound on what a task holds at a time.
CHUNK_BYTES = 16 << 20
# Words of a chunk whose ids are put in place at once.
WORDS_TOGETHER = 1 << 18
# A chunk's number is its partition's, shifted, plus its place there.
PARTITION_SHIFT = 32
# Copies of a word from 2 ** 8 partitions are encoded together.
PARTITIONS_TOGETHER = 8
# Parts that the words of those partitions are dealt into; a task holds one at a time.
BUCKETS = 1024
# Stands between words; no UTF-8 text has this byte.
BETWEEN_WORDS = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their high bytes apart from the low ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _numbered_chunks(pattern: str, chunk_bytes: int):
    """One row per chunk: its ids, the number of words of each text, word numbers and words."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        chunk = TaskContext.get().partitionId() << PARTITION_SHIFT
        ids, texts, size = [], [], 0
        number: dict[str, int] = defaultdict(count().__next__)

        def gathered(id_type: pa.DataType) -> pa.RecordBatch:
            columns = {
                "chunk": pa.array([chunk]),
                "ids": pa.array([ids], pa.list_(id_type)),
                "n_words": pa.array([list(map(len, texts))], pa.list_(pa.int32())),
                "numbers": pa.array([_pack(np.concatenate(texts))]),
                "words": pa.array([zstandard.compress(BETWEEN_WORDS.join(map(str.encode, number)))]),
            }
            return pa.RecordBatch.from_pydict(columns)
        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids.append(id_)
                texts.append(np.fromiter(map(number.__getitem__, find(text.as_py())), dtype=np.int32))
                size += text.as_buffer().size
                if size >= chunk_bytes:
                    yield gathered(batch["id"].type)
                    chunk, ids, texts, size = chunk + 1, [], [], 0
                    number = defaultdict(count().__next__)
            if ids:
                id_type = batch["id"].type
        if ids:
            yield gathered(id_type)
    return chunks


def _by_bucket(packed: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A chunk's distinct words, their buckets, and their numbers by bucket and then in order."""
    words = zstandard.decompress(packed).split(BETWEEN_WORDS)
    buckets = np.fromiter((zlib.crc32(word) % BUCKETS for word in words), np.int16, len(words))
    return words, buckets, np.argsort(buckets, kind="stable")


def _word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, bucket, words) for every bucket that has words of a chunk."""
    for batch in batches:
        for chunk, packed in zip(batch["chunk"].to_pylist(), batch["words"]):
            words, buckets, order = _by_bucket(packed.as_py())
            used, first = np.unique(buckets[order], return_index=True)
            joined = [BETWEEN_WORDS.join(map(words.__getitem__, numbers)) for numbers in np.split(order, first[1:])]
            yield pa.RecordBatch.from_pydict({"chunk": pa.repeat(chunk, len(used)), "bucket": pa.array(used, pa.int32()),
                                              "words": pa.array(joined, pa.binary())})


@lru_cache(maxsize=1)
def _encoding(pattern: str, ranks: Broadcast) -> tiktoken.Encoding:
    """The encoding that the groups of words in one Python worker share."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})


def _word_ids(pattern: str, ranks: Broadcast, id_dtype: np.dtype):
    """(chunk, bucket, lengths, ids) for the words of one bucket, each distinct word encoded once."""
    def encode(bucket: pa.Table) -> pa.Table:
        encode_word = _encoding(pattern, ranks).encode_ordinary
        known: dict[bytes, bytes] = {}
        lengths, ids = [], []
        for part in bucket["words"]:
            words = part.as_py().split(BETWEEN_WORDS)
            for word in words:
                if word not in known:
                    known[word] = array(id_dtype.char, encode_word(word.decode())).tobytes()
            found = list(map(known.__getitem__, words))
            lengths.append((np.fromiter(map(len, found), np.int32, len(found)) // id_dtype.itemsize).tobytes())
            ids.append(b"".join(found))
        return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"],
                         "lengths": pa.array(lengths, pa.binary()), "ids": pa.array(ids, pa.binary())})
    return encode


def _reassemble(id_dtype: np.dtype):
    """The token ids of a chunk's texts, from its word numbers and the ids of its words."""
    def texts_to_ids(chunk: pa.Table, buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("bucket")
        ids = np.frombuffer(b"".join(buckets["ids"].to_pylist()), id_dtype)
        in_buckets = np.frombuffer(b"".join(buckets["lengths"].to_pylist()), np.int32)
        # Words came back in this order.
        order = _by_bucket(chunk["words"][0].as_py())[2]
        # The ids of word i are ids[starts[i]:starts[i] + lengths[i]].
        starts, lengths = np.empty((2, len(order)), dtype=np.int32)
        starts[order], lengths[order] = np.cumsum(in_buckets) - in_buckets, in_buckets
        numbers = _unpack(chunk["numbers"][0].as_py())
        ends = np.append(0, np.cumsum(lengths[numbers], dtype=np.int32))
        encoded = np.empty(ends[-1], np.int32)
        for first in range(0, len(numbers), WORDS_TOGETHER):
            found = numbers[first:first + WORDS_TOGETHER]
            begin, end = ends[first], ends[first + len(found)]
            from_ = np.repeat(starts[found] - ends[first:first + len(found)], lengths[found])
            encoded[begin:end] = ids[from_ + np.arange(begin, end, dtype=np.int32)]
        text_ends = np.append(0, np.cumsum(chunk["n_words"][0].values.to_numpy()))
        return pa.table({"id": chunk["ids"][0].values, "ids": pa.ListArray.from_arrays(pa.array(ends[text_ends]), pa.array(encoded))})
    return texts_to_ids


def encode(df: DataFrame, ranks_path: str, pattern: str, id_col: str = "doc_id",
           text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(id, ids) for every row of `df`: the token ids of its whole text, an array of ints.

    No special tokens are known, so their strings in a text are ordinary text.  NULL and
    empty texts have no ids.  NULL and repeated ids are allowed; other columns of `df` are
    not read.

    A chunk that is lost with its executor is made again, so `df` must give its rows in the
    same order each time, as tables read from files do; write the result of a shuffle first.
    """
    spark: SparkSession = df.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    # The ids of words are most of what is sent, so they take no more bytes than the largest needs.
    id_dtype = np.min_scalar_type(max(ranks.value.values()))
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    # Both the word shuffle and the reassembly read this one shuffle.
    chunks = texts.mapInArrow(
        _numbered_chunks(pattern, chunk_bytes),
        f"chunk long, ids array<{id_type}>, n_words array<int>, numbers binary, words binary").repartition("chunk")
    words = (chunks.mapInArrow(_word_buckets, "chunk long, bucket int, words binary")
             .groupBy("bucket", F.shiftright("chunk", PARTITION_SHIFT + PARTITIONS_TOGETHER))
             .applyInArrow(_word_ids(pattern, ranks, id_dtype), "chunk long, bucket int, lengths binary, ids binary"))
    return (chunks.groupBy("chunk").cogroup(words.groupBy("chunk"))
            .applyInArrow(_reassemble(id_dtype), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col))


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes of an array of token ids, looked up in the table of token bytes."""
    tokens = spark.sparkContext.broadcast({i: token for token, i in read_ranks(ranks_path).items()})

    @F.arrow_udf("binary")
    def text_bytes(ids: pa.Array) -> pa.Array:
        token_bytes = tokens.value.__getitem__
        return pa.array((b"".join(map(token_bytes, i.values.to_pylist())) for i in ids), pa.binary())
    return text_bytes(ids)
