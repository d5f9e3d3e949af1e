"""Periodic runs, source mixing and spelling variants, each against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caremetrics.llm import jobs, mixing, periodic_runs, spelling

# --- periodic runs ----------------------------------------------------------------------------


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at = max(at, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str]) -> str:
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check_runs(texts: list[str]) -> None:
    n_words, runs, collapsed = (column.to_pylist() for column in periodic_runs.describe_texts([t.encode() for t in texts]))
    for text, n, found, rest in zip(texts, n_words, runs, collapsed):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert n == len(words)
        assert [tuple(r.values()) for r in found] == plain_runs(words)
        assert rest == without_repeats(words)


@given(st.lists(st.lists(st.tuples(st.text("ab", max_size=12), st.integers(0, 9)), max_size=5), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_runs_in_repetitive_texts(texts):
    check_runs([" ".join("".join(unit * times for unit, times in text)) for text in texts])


def test_runs_nested_in_copied_passages():
    rng = random.Random(3)
    texts = []
    for letters in range(1, 12):
        words: list[str] = []
        while len(words) < 250:
            unit = rng.choices("abcdefghijkl"[:letters], k=rng.randint(1, 15))
            start = rng.randrange(len(words) + 1)
            words += unit * rng.randint(1, 6) + words[start:start + rng.randint(0, 40)]
        texts.append(" ".join(words))
    check_runs(texts)


def test_run_table(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TRIED_TOGETHER", 50)
    df = odd_docs.where("length(coalesce(text, '')) < 1000")
    expected = Counter()
    for r in df.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        expected[r.doc_id, len(words), str(plain_runs(words)), without_repeats(words)] += 1
    for block_bytes in (1, 100, 1 << 20):
        rows = periodic_runs.periodic_runs(df, block_bytes=block_bytes).collect()
        assert Counter((r.doc_id, r.n_words, str([tuple(x) for x in r.runs]), r.collapsed) for r in rows) == expected
    assert periodic_runs.periodic_runs(no_docs).count() == 0
    long = periodic_runs.periodic_runs(odd_docs.where("text LIKE 'long long%'")).first()
    assert (long.runs, long.collapsed) == ([(0, 60_000, 1)], "long")


def test_longest_run_is_reported(spark):
    texts = ["a b c d " * 4 + "x " + "e f " * 8, "p q r", None]
    rows = jobs.repeated_stretches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 0, 16, 4, 4000), (0, None, None, None, None), (0, None, None, None, None)]
    assert rows[1].runs_sha256 == rows[2].runs_sha256


# --- source mixing --------------------------------------------------------------------------------


def plain_targets(sizes: dict, weights: dict) -> dict:
    """Targets by handing out what is left again and again."""
    targets, total = dict.fromkeys(sizes, 0.0), sum(sizes.values())
    open_ = {s for s in sizes if sizes[s] and weights.get(s)}
    while open_ and total - sum(targets.values()) > 1e-6:
        rest, share = total - sum(targets.values()), sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += rest * weights[s] / share
        full = {s for s in open_ if targets[s] >= 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
    return targets


@pytest.fixture(scope="module")
def sourced(spark):
    """Made-up documents: one large source, small ones, one without words, one without a name."""
    rng = random.Random(2)
    sources = ["web"] * 900 + ["books"] * 60 + ["notes"] * 30 + [None] * 40 + ["blank"] * 5
    texts = [" " if s == "blank" else "w " * rng.randint(0, 80) for s in sources]
    return spark.createDataFrame([(i, t, s, 1, "x") for i, (s, t) in enumerate(zip(sources, texts))],
                                 "doc_id long, text string, source string, weight int, row string")


def test_sources_meet_their_targets(spark, sourced):
    weights = {"web": 1.0, "books": 3.0, "notes": 8.0, None: 2.0, "blank": 5.0, "unknown": 9.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    sizes = Counter()
    for r in sourced.collect():
        sizes[r.source] += len(r.text.split())
    expected = plain_targets(sizes, weights)
    mixed = mixing.mix_sources(sourced, table)
    assert mixed.columns == sourced.columns
    rows = mixed.collect()
    taken, copies = Counter(), Counter(r.doc_id for r in rows)
    for r in rows:
        taken[r.source] += len(r.text.split())
    assert set(taken) == {"web", "books", "notes", None}
    for source, n in taken.items():
        assert abs(n - expected[source]) <= max(10, 0.01 * expected[source])
    assert max(copies.values()) <= 3
    assert Counter(r.doc_id for r in mixing.mix_sources(sourced.repartition(5), table).collect()) == copies


def test_mixing_odd_rows(spark, odd_docs, no_docs):
    equal = spark.createDataFrame([("a", 1), (None, 1)], "source string, weight int")
    table = odd_docs.withColumnRenamed("row", "source")
    # The row without a source has no words, and the source '' has no weight.
    assert mixing.mix_sources(table, equal).count() == table.where("source = 'a'").count()
    assert mixing.mix_sources(table, equal.where("weight > 1")).count() == 0
    assert mixing.mix_sources(no_docs.withColumn("source", F.lit("a")), equal).count() == 0


# --- spelling variants ----------------------------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@given(st.sets(st.text("ab*", max_size=6), max_size=30))
@settings(max_examples=200, deadline=None)
def test_composition_yields_every_pair_once(words):
    acceptor = spelling.Acceptor()
    pairs = list(spelling.OneEdit(acceptor).pairs(acceptor.add(sorted(words))))
    assert len(pairs) == len(set(map(frozenset, pairs)))
    assert set(map(frozenset, pairs)) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_equal_ends_share_a_state():
    acceptor = spelling.Acceptor()
    acceptor.add(["aing", "bing"])
    assert len(acceptor.states) == 5


@pytest.mark.parametrize("bucket_entries", [3, 10_000])
def test_variants_equal_a_comparison_of_all_words(spark, bucket_entries, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (bucket_entries,))
    rng = random.Random(4)
    stems = ["".join(rng.choices("aeä", k=rng.randint(2, 5))) for _ in range(60)]
    texts = [" ".join(rng.choices(stems, k=60, weights=[5.0 ** (i % 6) for i in range(60)])) for _ in range(80)]
    texts += ["Straße STRAßE straße-straße straße1strasse", None, "", "ÀBC àbc " * 3, "x" * 70_000 + " " + "x" * 69_999]
    df = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(upper)))
    known = {w: n for w, n in counts.items() if len(w) >= 2}
    near = {w: [v for v in known if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in known}
    form = {w: min(v, key=lambda x: (-known[x], x), default=None) for w, v in near.items()}
    form = {w: f if f and known[f] >= 5 * known[w] else None for w, f in form.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word
    rows = spelling.spelling_variants(df, min_chars=2, min_count=1).collect()
    assert sorted((r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in rows) == sorted(
        (w, n, len(near[w]), form[w], known.get(form[w]), root(w)) for w, n in known.items())
    assert any(form[f] for f in form.values() if f)


def test_no_words(no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
