"""Shards, packing, url rules and byte-level BPE."""

from __future__ import annotations

import gc
import os
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Metaspace, Sequence, WhitespaceSplit

from caremetrics.llm import byte_bpe, jobs, packing, sharding, url_filter
from caremetrics.llm.url_filter import ALLOW, BLOCK, UrlRule

# --- shards -----------------------------------------------------------------------------------


def test_shards_are_balanced_and_keep_equal_texts_together(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(1000 + i, "copied text") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts, shard_of, load, slots = dict(rows), defaultdict(set), defaultdict(int), defaultdict(list)
    for r in sharding.assign_shards(df, 4).collect():
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shard_of[text].add(r.shard)
        load[r.shard] += r.size
        slots[r.shard].append((r.slot, r.doc_id))
    assert all(len(s) == 1 for s in shard_of.values())
    assert len(load) == 4 and max(load.values()) - min(load.values()) < 0.05 * max(load.values())
    for numbered in slots.values():
        assert [s for s, _ in sorted(numbered)] == list(range(len(numbered)))
        assert sorted(numbered) == sorted(numbered, key=lambda n: n[1])


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 90), min_size=1, max_size=8), st.integers(1, 7), st.integers(0, 3000))
@settings(max_examples=300, deadline=None)
def test_sizes_are_dealt_as_single_groups_would_be(groups, shards, large):
    groups = groups | ({large + 100: 1} if large else {})
    loads, expected = [0] * shards, {size: [0] * shards for size in groups}
    for size in sorted(groups, reverse=True):
        for _ in range(groups[size]):
            least = loads.index(min(loads))
            loads[least] += size
            expected[size][least] += 1
    assert sharding.longest_first(groups, shards) == expected


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    assert len({r.shard for r in rows if r.text_crc32 is None}) == 1
    assert {r.size for r in rows if r.text_crc32 is None} == {1}
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    assigned = sharding.assign_shards(docs, 3)
    sharding.write_shards(docs, assigned, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("doc_id", "text").exceptAll(docs).count() == 0 and back.count() == docs.count()


# --- packing ------------------------------------------------------------------------------------


@given(st.integers(1, 20_000), st.sampled_from([16, 100, 4096]))
@settings(max_examples=200, deadline=None)
def test_cut_lengths_add_up(tokens, capacity):
    lengths = packing.cut_lengths(tokens, capacity)
    assert sum(lengths) == tokens and all(0 < n <= capacity for n in lengths)


def test_tokenizers_that_mark_the_start_of_words_keep_their_ids():
    tokenizer = Tokenizer(WordLevel({"?": 0, "\u2581the": 1, "\u2581cat": 2, "the": 3}, unk_token="?"))
    tokenizer.normalizer = Lowercase()
    tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), Metaspace()])
    ids = packing.WordEncoder(tokenizer.to_str()).encode(b"The cat\nthe dog")
    assert np.frombuffer(ids, dtype="<u4").tolist() == [1, 2, 1, 0]


WORD_ENCODER = []


def check_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for start, length, doc_tokens, piece in sorted(pieces[doc_id]):
            assert (start, doc_tokens, piece) == (at, len(ids), ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    return sum(r.length for r in rows) / (capacity * len(sequences))


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_token_lies_in_one_place(docs, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    rows = packing.place_pieces(packing.token_pieces(docs, path, 2, capacity), capacity).collect()
    filled = check_packing(rows, {r.doc_id: r.text for r in docs.collect()}, capacity)
    assert filled > 0.9


def test_tokenizers_that_heed_spaces_are_refused(docs):
    with pytest.raises(ValueError, match="other ids in other places"):
        packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)


def test_packing_odd_rows(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)
    unique = odd_docs.where("doc_id IS NOT NULL AND doc_id NOT IN (4, 7)")
    rows = packing.place_pieces(packing.token_pieces(unique, path, 2)).collect()
    check_packing(rows, {r.doc_id: r.text for r in unique.collect()}, 4096)
    assert jobs.pack_documents(odd_docs).where("start = 0").count() == odd_docs.count()
    assert jobs.pack_documents(no_docs).count() == 0


def test_only_words_with_other_characters_are_searched_for_places_to_split(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    tokenizer, searched = encoder.tokenizer, []

    class Recorder:
        def encode(self, text, **options):
            searched.extend(text.split())
            return tokenizer.encode(text, **options)

    monkeypatch.setattr(encoder, "tokenizer", Recorder())
    texts = ["Stop; stop. stop! go", "", "don't GO... a1 été, go.", " the end?!\n"]
    for text, ids in zip(texts, encoder.encode_all([t.encode() for t in texts])):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert sorted(searched) == sorted([";", ".", "!", "...", "?!", "don't", "a1", "été,"])


@given(st.lists(st.text(alphabet=st.sampled_from(" \n'stre!?.<|>a1é\u0301東\U0001f600"), max_size=40), max_size=4))
@settings(max_examples=300, deadline=None)
def test_texts_encoded_together_have_their_own_ids(texts):
    if not WORD_ENCODER:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
            WORD_ENCODER.append(packing.WordEncoder(file.read()))
    encoder, = WORD_ENCODER
    ids = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode_all([t.encode() for t in texts]) == [np.array(i, dtype="<u4").tobytes() for i in ids]


def test_remembered_words_are_freed_with_their_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    encoder.encode(b"one two, three!")
    gc.disable()  # a worker may wait long for the collector
    try:
        freed = weakref.ref(encoder)
        del encoder
        assert freed() is None
    finally:
        gc.enable()


@pytest.mark.parametrize("together", [1, 50, 10**6])
def test_batches_are_read_in_parts(monkeypatch, together):
    monkeypatch.setattr(packing, "TOGETHER_BYTES", together)
    for texts in ([], [None], [b"a" * 60, None, b"", b"b c", b"d" * 200, b"e"]):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
        parts = [part["text"].to_pylist() for part in packing._parts(batch)]
        assert [text for part in parts for text in part] == texts
        assert all(sum(len(t or b"") for t in part[1:]) <= together for part in parts)


# --- url rules ------------------------------------------------------------------------------------

RULES = [UrlRule("net", "/", BLOCK), UrlRule("example.net", "/en/", ALLOW), UrlRule("a.b.org", "", BLOCK)]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else ALLOW


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://x.net/", "http://net/a", "http://x.net", "HTTP://Ä.EXAMPLE.NET/en/1?x=/fr#y",
            "http://example.net/de/", "http://notexample.net/en/", "ftp://c.a.b.org?x", "http://b.org/x", "http://a.b.org",
            "http://u:p@x.net:80/", "http://a/b://x.net/", "://net/#", "http://x.net#/a", "http://" + "a." * 5000 + "net/\n/b",
            "http://x.net/"]
    df = spark.createDataFrame(list(enumerate(urls)) + [(None, "http://x.net/")], "page_id long, url string")
    rows = url_filter.judge_urls(df.selectExpr("*", "1 AS host", "2 AS id"), RULES).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id or 3 if r.page_id is None else r.page_id])
    assert {r.verdict for r in url_filter.judge_urls(df, [], BLOCK).collect()} == {BLOCK}
    assert url_filter.judge_urls(df.where("page_id < 0"), RULES).count() == 0


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    (tmp_path / "rules").write_bytes(url_filter.RuleIndex.to_bytes(RULES))
    index = url_filter.RuleIndex(str(tmp_path / "rules"))
    assert index.probe([b"net\0/", b"example.net\0/en/", b"org\0/", b"a.b.org\0"]) == [BLOCK, ALLOW, None, BLOCK]


# --- byte-level BPE ---------------------------------------------------------------------------------


def reference_encoding():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE_RANKS))
    return tiktoken.Encoding("test", pat_str=jobs.BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk_bytes", [1000, byte_bpe.CHUNK_BYTES])
def test_ids_equal_those_of_whole_texts(spark, docs, odd_docs, no_docs, chunk_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_BPE_RANKS)
    bpe = reference_encoding()
    for df in (docs, odd_docs.where("doc_id NOT IN (4, 11)"), no_docs):
        texts = {r.doc_id: r.text or "" for r in df.collect()}
        encoded = byte_bpe.encode(df, path, jobs.BYTE_BPE_PATTERN, chunk_bytes=chunk_bytes)
        rows = encoded.select("doc_id", "ids", byte_bpe.decode(spark, encoded.ids, path).alias("bytes")).collect()
        assert len(rows) == df.count()
        for r in rows:
            assert r.ids == bpe.encode_ordinary(texts[r.doc_id])
            assert bytes(r.bytes) == texts[r.doc_id].encode()


BPE = []


@given(st.text(alphabet=st.sampled_from(" \n\t\u00a0'stre!?a1é東\U0001f600"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_words_have_the_same_ids_alone(text):
    if not BPE:
        BPE.append(reference_encoding())
    words = byte_bpe.regex.findall(jobs.BYTE_BPE_PATTERN, text)
    assert "".join(words) == text
    assert [i for w in words for i in BPE[0].encode_ordinary(w)] == BPE[0].encode_ordinary(text)


def test_control_strings_count_only_in_their_own_case():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made-up texts that imitate control strings.
    for text in ("One <|ENDOFTEXT|> Two", "A<|StartOfText|>b", "<|endoftext|> X <|EndOfText|>", "<|endoftext|> Y", "One Two"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("remembered", [0, 3, 100])
def test_ids_do_not_depend_on_remembered_words(monkeypatch, remembered):
    monkeypatch.setattr(packing, "CACHED_WORDS", remembered)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    for text in ("one two three", "one four", "one two three four five", "six one", "",
                 "\x1c x\u0085y", "á b ́c", "İstanbul ΣΑΣ ẞ", "ONE One h\u0331 H\u0331 J\u0344 T\u0308", "don't 's a1b2", "\U0001f600\U0001f468 ok", "\ufeff a", "\x00 \x01"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == np.array(ids, dtype="<u4").tobytes()
