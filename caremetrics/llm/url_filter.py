"""Allow and block rules for page addresses, looked up in a sorted array of digests.

A rule names a host and the start of a path; it fits the host and all its subdomains.
The rules' 64-bit digests are sorted into one array, and their texts lie beside it.  Both
files go to every executor through Spark, where all workers map them into memory and share
the pages.  For a batch of addresses, every text that could be a rule is hashed and all
digests are searched at once; a hit counts only when the stored text is the same.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """`verdict` for urls of `host` and its subdomains whose path starts with `path`."""
    host: str
    path: str
    verdict: str


class RuleIndex:
    """Rules as memory-mapped arrays; `probe` finds many texts at once."""

    def __init__(self, path: str) -> None:
        sizes = np.fromfile(path, dtype="<i8", count=1)
        n = int(sizes[0])
        self.digests = np.memmap(path, dtype="<u8", mode="r", offset=8, shape=(n,)) if n else np.empty(0, "<u8")
        self.ends = np.memmap(path, dtype="<i8", mode="r", offset=8 + 8 * n, shape=(n + 1,))
        self.texts = np.memmap(path, dtype="u1", mode="r", offset=16 + 16 * n)

    @staticmethod
    def to_bytes(rules: Iterable[UrlRule]) -> bytes:
        """The file's content: count, sorted digests, ends of the texts, texts.

        A stored text is the verdict's first letter, the host, NUL and the path.
        """
        entries = sorted((xxhash.xxh64_intdigest(key := f"{r.host}\0{r.path}".encode()), r.verdict[:1].encode() + key)
                         for r in set(rules))
        texts = [t for _, t in entries]
        ends = np.cumsum([0, *map(len, texts)], dtype="<i8")
        return b"".join((np.int64(len(texts)).astype("<i8").tobytes(),
                         np.array([d for d, _ in entries], dtype="<u8").tobytes(), ends.tobytes(), *texts, b"\0"))

    def probe(self, texts: list[bytes]) -> list[str | None]:
        """Verdict of the rule with each text, None where there is none."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, texts), dtype="<u8", count=len(texts))
        found: list[str | None] = [None] * len(texts)
        at = np.searchsorted(self.digests, wanted)
        last = np.searchsorted(self.digests, wanted, side="right")
        for i in np.flatnonzero(at < last):
            for entry in range(at[i], last[i]):  # more than one where digests collide
                stored = self.texts[self.ends[entry]:self.ends[entry + 1]].tobytes()
                if stored[1:] == texts[i]:
                    found[i] = ALLOW if stored[:1] == b"a" else BLOCK
        return found


def _share(spark: SparkSession, content: bytes) -> str:
    """Give every executor a file with `content`; returns its name there.

    The file lies in the folder Spark keeps for such files and removes when it stops.
    """
    name = f"url-rules-{hashlib.sha256(content).hexdigest()}"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    if not os.path.exists(path):
        with open(path, "wb") as file:
            file.write(content)
        spark.sparkContext.addFile(path)
    return name


def judge_urls(df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of `df`.

    The host reaches from the first `://` to the next `/`, `?` or `#`, in lower case (A-Z);
    the path from there to `?` or `#`.  Both are empty for NULL and for texts without `://`.
    The longest rule that fits gives the verdict, the longer host winning a tie; `rule` is
    its host and path, or NULL where none fits and `default` holds.  Rule hosts must be in
    lower case; a host and path must not be listed with both verdicts.  Rules are held in
    the caller's memory and on every executor's disk.
    """
    rules = list(rules)
    name = _share(df.sparkSession, RuleIndex.to_bytes(rules))
    path_lengths = sorted({len(r.path) for r in rules})
    most_labels = max((r.host.count(".") + 1 for r in rules), default=0)

    def candidates(host: str, path: str) -> Iterator[tuple[str, str]]:
        labels = host.rsplit(".", most_labels)
        own = labels if host.count(".") < most_labels else labels[1:]
        for first in range(len(own)):
            for length in path_lengths:
                if length <= len(path):
                    yield ".".join(own[first:]), path[:length]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            tried = [(row, *c) for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist()))
                     for c in candidates(host, path)]
            verdicts = index.probe([f"{host}\0{path}".encode() for _, host, path in tried])
            best: dict[int, tuple] = {}
            for (row, host, path), verdict in zip(tried, verdicts):
                if verdict:
                    best[row] = max(best.get(row, (0,)), (len(host) + len(path), len(host), host + path, verdict))
            chosen = [best.get(row, (0, 0, None, default)) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["host"], batch["path"], pa.array([c[2] for c in chosen], pa.string()),
                 pa.array([c[3] for c in chosen], pa.string())], names=["id", "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    capital, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parsed = df.select(F.col(id_col).alias("id"),
                       F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), capital, small).alias("host"),
                       F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    id_type = parsed.schema["id"].dataType.simpleString()
    return (parsed.mapInArrow(judge, f"id {id_type}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))
