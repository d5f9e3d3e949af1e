"""Preparation of text corpora for training language models.

Each module holds one operator that takes a DataFrame and returns a DataFrame:

- `licenses`: texts that are, or contain, a known licence text or notice
- `simhash`: groups of near-duplicate documents
- `sharding`: balanced shards that keep equal texts together
- `chat`: conversations as one training text with a loss mask
- `line_dedup`: removal of passages that repeat across documents
- `fingerprints`: mergeable sketches that estimate how alike two texts are
- `quality`: rejection of low-quality documents by ordered rules
- `packing`: token sequences of one length with little padding
- `url_filter`: allow and block rules for page addresses
- `byte_bpe`: byte-level BPE encoding and decoding
- `periodic_runs`: stretches of words that repeat with a period
- `mixing`: documents repeated or thinned out so that sources reach target weights
- `spelling`: rare spellings and the usual form one edit away

`jobs` runs them over a folder of tables.
"""
