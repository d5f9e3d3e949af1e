"""Training sequences of one length, packed by harmonic classes.

Documents are tokenized and cut into pieces, and pieces are sorted into classes by
reciprocals of the capacity: class j holds pieces of at most capacity / j tokens, and every
sequence of class j takes exactly j of them.  A piece's place then follows from its number
within its class alone, so all tasks fill sequences at the same time without talking to
each other.

Little space is lost: a document longer than a sixteenth of the capacity that would leave
gaps is cut at the largest reciprocal length that fits, which fills its class exactly.  The
last sequence of each class may stay partly empty; there is at most one per class, and these
are put together first-fit, largest first.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from caremetrics.operators.ordering import with_group_position
from caremetrics.session import checkpoint_dir

CAPACITY = 4096
# Pieces up to capacity / WHOLE tokens are never cut.
WHOLE = 16
# A longer piece stays uncut when j pieces of its length fill this share of a sequence.
FULL = 0.97
# Above WHOLE, each class holds this many times as many pieces per sequence as the one before.
CLASS_STEP = 1.05
# Words whose ids a task remembers.
CACHED_WORDS = 250_000
# UTF-8 of combining marks (U+0300 to U+033F, and U+0344) some of which form one character
# with a small letter but not with its capital.  Texts that have them keep their case.
CASE_MARKS = (b"\xcc", b"\xcd\x84")
# A word of small letters, perhaps with punctuation marks after them.
MARKS = rb"[!-/:-@\[-`{-~]*"
PLAIN_WORD = re.compile(rb"([a-z]+)(" + MARKS + rb")")
# Words in both cases and after different spaces, to tell which tokenizers `WordEncoder` can speed up.
PROBE = "The CAT, an Example:  don't\tSIT \n on 123 the cat The"
# Bytes of text that a task encodes together.
TOGETHER_BYTES = 2 << 20


def harmonic_classes(capacity: int = CAPACITY) -> list[int]:
    """Pieces per sequence of every class, in ascending order."""
    classes = list(range(1, min(WHOLE, capacity) + 1))
    while classes[-1] < capacity:
        classes.append(min(capacity, max(classes[-1] + 1, int(classes[-1] * CLASS_STEP))))
    return classes


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of `tokens` tokens is cut into."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        per_sequence = capacity // rest
        if per_sequence >= WHOLE or per_sequence * rest >= FULL * capacity:
            pieces.append(rest)
            break
        pieces.append(capacity // (per_sequence + 1))
        rest -= pieces[-1]
    return pieces


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer that the tasks of one Python worker share, one after another."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(tokenizer_json)


class WordEncoder:
    """Ids of texts by a tokenizer that ignores case and white space and never joins words over it.

    Such a tokenizer gives each word the same ids in every text, so ids are remembered, as
    little-endian 32-bit numbers, while there is room; frequent words come early.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = _tokenizer(tokenizer_json)
        # Unlike other words, these are found only in their own case.
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.known: dict[bytes, bytes] = {}
        # No added token may fit into a plain word, and the tokenizer must not mark where words start.
        self.has_plain = not any(re.fullmatch(rb"[a-z]*" + MARKS, token) for token in self.added)
        probe = list(set(PROBE.lower().encode().split()))
        self.has_plain &= self._word_ids(probe) == self._others(probe)

    def encode(self, text: bytes) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text; every different word of them is looked up once."""
        split = pc.ascii_split_whitespace(pa.array(map(self._fold, texts), pa.large_string()))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.known.get, different))
        new = self._word_ids([word for word, ids in zip(different, known) if ids is None])
        self.known.update(islice(new.items(), CACHED_WORDS - len(self.known)))
        known = [new[word] if ids is None else ids for word, ids in zip(different, known)]
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        _, starts, content = ids.buffers()
        text_ends = np.frombuffer(starts, dtype=np.int64)[split.offsets.to_numpy()].tolist()
        return [content[a:b].to_pybytes() for a, b in pairwise(text_ends)]

    def _fold(self, text: bytes) -> bytes:
        """The text in small letters where that leaves its ids alone."""
        if any(mark in text for mark in CASE_MARKS):
            return text
        lower = text.lower()
        return lower if all(lower.count(token) == text.count(token) for token in self.added) else text

    def _word_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        plain = {word: found for word in words if (found := PLAIN_WORD.fullmatch(word))} if self.has_plain else {}
        letters = self._letters(list({found[1] for found in plain.values()}))
        marks = self._others(list({found[2] for found in plain.values()}))
        ids = {word: letters[found[1]] + marks[found[2]] for word, found in plain.items()}
        return ids | self._others([word for word in words if word not in plain])

    def _letters(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words of small letters, which the model takes as they are: nothing to replace, nowhere to split."""
        encoded = self.letters.encode(b" ".join(words).decode(), add_special_tokens=False)
        tokens = np.bincount(np.array(encoded.word_ids, dtype=np.int64), minlength=len(words))
        return _by_word(words, encoded.ids, np.cumsum(tokens))

    def _others(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode the words as one text, which is faster, and tell them apart by position."""
        texts = [w.decode() for w in words]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        token_starts = np.fromiter((start for start, _ in encoded.offsets), dtype=np.int64, count=len(encoded))
        return _by_word(words, encoded.ids, np.searchsorted(token_starts, word_ends))


def _by_word(words: list[bytes], ids: list[int], ends: np.ndarray) -> dict[bytes, bytes]:
    """The ids of each word, given where they end in `ids`."""
    packed, ends = struct.pack(f"<{len(ids)}I", *ids), (4 * ends).tolist()
    return {word: packed[a:b] for word, a, b in zip(words, [0, *ends], ends)}


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of the batch in parts of about `TOGETHER_BYTES` of text."""
    read = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(read // TOGETHER_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def token_pieces(df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, doc_tokens, ids) of the pieces of all documents.

    `ids` holds the piece's token ids as little-endian 32-bit numbers.  The tokenizer must
    ignore case and white space, as `WordEncoder` explains; another one is an error.

    `end_id` follows every document, so NULL, empty and blank texts are one token long.
    `start` counts the document's ids before the piece.  NULL and repeated ids are allowed;
    other columns of `df` are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    probe = Tokenizer.from_str(content).encode(PROBE, add_special_tokens=False).ids
    if WordEncoder(content).encode(PROBE.encode()) != struct.pack(f"<{len(probe)}I", *probe):
        raise ValueError(f"{tokenizer_path} gives words other ids in other places or in capitals")
    tokenizer_json = df.sparkSession.sparkContext.broadcast(content)
    schema = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut_part(encoder: WordEncoder, part: pa.RecordBatch) -> pa.RecordBatch:
        pieces, end = [], struct.pack("<I", end_id)
        for row, ids in enumerate(encoder.encode_all([text or b"" for text in part["text"].to_pylist()])):
            ids += end
            start, tokens = 0, len(ids) // 4
            for length in cut_lengths(tokens, capacity):
                pieces.append({"row": row, "start": start, "length": length, "doc_tokens": tokens,
                               "ids": ids[4 * start:4 * (start + length)]})
                start += length
        cut_ = pa.RecordBatch.from_pylist(pieces, schema)
        return pa.RecordBatch.from_arrays([part["id"].take(cut_["row"]), *cut_.columns[1:]],
                                          names=["id", *schema.names[1:]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json.value)
        yield from (cut_part(encoder, part) for batch in batches for part in _parts(batch))
        # The worker process outlives the task, and others need the memory meanwhile.
        pa.default_memory_pool().release_unused()

    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(cut, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("id", id_col))


def _first_fit(sizes: dict[int, int], capacity: int) -> dict[int, tuple[int, int]]:
    """Bin and offset for each item, the largest items first."""
    filled: list[int] = []
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda s: (-s[1], s[0])):
        bin_ = next((b for b, used in enumerate(filled) if used + size <= capacity), len(filled))
        if bin_ == len(filled):
            filled.append(0)
        placed[item] = bin_, filled[bin_]
        filled[bin_] += size
    return placed


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, the tokens before the piece in its sequence.

    `pieces` has a column `length` from 1 to `capacity`; all other columns are carried.
    Sequences are numbered from 0 without gaps.
    """
    spark: SparkSession = pieces.sparkSession
    checkpoint_dir(spark)
    classes = harmonic_classes(capacity)
    fits = F.lit(capacity) / F.col("length")
    per_sequence = F.coalesce(*(F.when(fits >= j, j) for j in reversed(classes)))
    # Numbering reads its input twice; without this the texts would be tokenized twice.
    rows = pieces.select(F.struct("*").alias("piece"), per_sequence.alias("j")).checkpoint()
    # Any order will do; a hash deals the pieces of a class evenly over the tasks.
    numbered = with_group_position(rows, ["j"], [F.xxhash64("piece")], "place").withColumn("place", F.col("place") - 1)

    counts = dict(sorted((r.j, r.n) for r in numbered.groupBy("j").agg(F.count(F.lit(1)).alias("n")).collect()))
    first, table = 0, []
    for j, n in counts.items():
        table.append((j, first, n // j))
        first += n // j
    # One row per class.
    full = F.broadcast(spark.createDataFrame(table, "j int, first long, full long"))
    binned = numbered.join(full, "j").withColumn("bin", F.floor(F.col("place") / F.col("j")))
    left_over = (binned.where("bin = full").groupBy("j").agg(F.sum("piece.length").alias("tokens")).collect())
    together = _first_fit({r.j: r.tokens for r in left_over}, capacity)
    last = F.broadcast(spark.createDataFrame([(j, first + b, o) for j, (b, o) in together.items()],
                                             "j int, last_sequence long, last_offset long"))
    before = F.sum("piece.length").over(Window.partitionBy("j", "bin").orderBy("place")
                                        .rowsBetween(Window.unboundedPreceding, -1))
    is_last = F.col("bin") == F.col("full")
    return (binned.withColumn("before", F.coalesce(before, F.lit(0))).join(last, "j", "left")
            .select("piece.*", F.when(is_last, F.col("last_sequence")).otherwise(F.col("first") + F.col("bin")).alias("sequence_id"),
                    (F.col("before") + F.when(is_last, F.col("last_offset")).otherwise(0)).cast("long").alias("offset")))
