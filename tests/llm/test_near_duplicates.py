"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from caremetrics.llm import simhash


def fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("bucket_limit", [8, simhash.BUCKET_LIMIT])
def test_groups_equal_those_of_all_pairs(docs, bucket_limit):
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id)
             for r in simhash.near_duplicate_groups(docs, 3, 3, bucket_limit=bucket_limit).collect()}
    groups = groups_by_all_pairs(prints, 3)
    assert found == {i: (prints[i], groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts)


def test_crowded_buckets_are_split_without_losing_links(spark):
    """Fingerprints that differ in eight low bits only share nearly all buckets."""
    prints = {i: 0x5555 << 32 | i for i in range(0, 256, 3)}
    table = spark.createDataFrame([(p,) for p in prints.values()], "fingerprint long")
    pairs = set()
    for bucket in simhash._small_buckets(table, 3, 8):
        for row in bucket.collect():
            assert len(row.members) <= 8
            pairs |= {frozenset((a, b)) for a, b in itertools.combinations(row.members, 2)}
    near = {frozenset((a, b)) for a, b in itertools.combinations(prints.values(), 2) if (a ^ b).bit_count() <= 3}
    assert near <= pairs


@pytest.mark.parametrize("radius", [1, 2, 3])
@pytest.mark.parametrize("positions", [6, 20, 64])
def test_every_set_of_differing_bits_is_hidden_by_a_mask(radius, positions):
    masks = simhash.covering_masks(list(range(positions)), radius)
    for bits in itertools.combinations(range(positions), radius):
        assert any(not any(mask >> b & 1 for b in bits) for mask in masks)
    assert all(masks)


def test_odd_rows(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs, 3, 3).collect()
    assert len(rows) == odd_docs.count()
    of = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert of[0].fingerprint == of[1].fingerprint == of[2].fingerprint == 0
    assert of[0].component_id == of[1].component_id == of[2].component_id == 0
    assert of[7].component_id == of[8].component_id == 7
    kept = simhash.keep_one_per_group(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    # Of the rows without an id, the one without a text repeats document 0.
    assert ids.count(None) == 1 and ids.count(7) == 1
    assert 8 not in ids and 1 not in ids and {0, 7} <= set(ids)
    # Two quite different texts have the id 4.
    assert ids.count(4) == 2


def test_rows_without_an_id_link_others(spark, monkeypatch):
    prints = {"a": 0, "b": 0b111, "c": 0b111111, "d": -1}
    monkeypatch.setattr(simhash, "simhash_column", lambda text, _: F.create_map(
        *(F.lit(x) for pair in prints.items() for x in pair))[text].cast("long"))
    df = spark.createDataFrame([(5, "a"), (None, "b"), (3, "c"), (4, "d")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df, 3, 3).collect()} == {5: 3, None: 3, 3: 3, 4: 4}
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(df, 3, 3).collect()) == [3, 4]


def test_empty_table(no_docs):
    assert simhash.near_duplicate_groups(no_docs, 3, 3).count() == 0
    assert simhash.keep_one_per_group(no_docs, 3, 3).count() == 0


def test_one_document_of_each_group_stays(docs):
    groups = simhash.near_duplicate_groups(docs, 3, 3)
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs, 3, 3).collect()}
    assert kept == {r.component_id for r in groups.select("component_id").distinct().collect()}
    assert docs.where(F.col("doc_id").isin(list(kept))).count() == len(kept)
