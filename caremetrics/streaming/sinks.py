"""Sinks of streaming queries: tables kept current by merging, and exactly-once change logs.

A merged table holds one row per key, in partitions by a hash of the key.  A micro-batch
rewrites only the partitions in which a later row arrives, and one that is replayed after a
restart changes nothing.

Change logs suit counters that change all over the table with every micro-batch.
`foreachBatch` hands every micro-batch an epoch id that is replayed unchanged after a restart.
Each epoch is written into its own attempt folder; an epoch that already has a committed
attempt is skipped on replay, so no change is applied twice and nothing is ever overwritten.
After a number of epochs the latest state of every key is written as a snapshot, and the epochs
that follow go into a folder of their own.  Readers open the newest snapshot and the
epochs after it, one committed attempt each, however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caremetrics.operators.latest import latest_per_key
from caremetrics.sources.partitioned import PartitionedTable, hash_part

SUCCESS = "_SUCCESS"
# Partitions of a merged table; give a large one more.
PARTS = 32
# Epochs between two snapshots of a change log.
SNAPSHOT_EVERY = 50


def merged_table(spark: SparkSession, root: str, table: str, schema: T.StructType, keys: Sequence[str],
                 order: Sequence[str], parts: int = PARTS) -> PartitionedTable:
    return PartitionedTable(spark, f"{root.rstrip('/')}/{table}", schema, keys, order, hash_part(keys, parts))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_attempts(spark: SparkSession, epoch_dir: str) -> list[str]:
    fs, p = _fs(spark, epoch_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory() and fs.exists(status.getPath().suffix(f"/{SUCCESS}")):
            out.append(status.getPath().toString())
    return sorted(out)


def _numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers of the folders `<name>=<number>` in `folder`, ascending."""
    fs, p = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


class ChangeLog:
    """The latest row of every key, from changes written once per epoch and a snapshot now and then.

    `order` decides which of two rows of a key is the later one.
    """

    def __init__(self, spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str],
                 snapshot_every: int = SNAPSHOT_EVERY):
        self.spark, self.sink, self.schema = spark, sink.rstrip("/"), schema
        self.keys, self.order, self.snapshot_every = list(keys), list(order), snapshot_every

    def _snapshot(self, before: int | None = None) -> tuple[int, list[str]]:
        """The newest committed snapshot (of epochs before `before`): its last epoch and its folder."""
        for epoch in reversed(_numbered(self.spark, self.sink, "snapshot")):
            attempts = _committed_attempts(self.spark, f"{self.sink}/snapshot={epoch}")
            if attempts and (before is None or epoch < before):
                return epoch, attempts[:1]
        return -1, []

    def _state(self, snapshot: tuple[int, list[str]]) -> DataFrame:
        since, paths = snapshot
        folder = f"{self.sink}/after={since}"
        for epoch in _numbered(self.spark, folder, "epoch"):
            paths = paths + _committed_attempts(self.spark, f"{folder}/epoch={epoch}")[:1]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in self.schema.names if c not in self.keys and c not in self.order]
        return latest_per_key(self.spark.read.schema(self.schema).parquet(*paths), self.keys, self.order, values).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._state(self._snapshot())

    def write(self, batch: DataFrame, epoch: int) -> None:
        """Write one micro-batch's changes once, however often the epoch is replayed."""
        snapshot = self._snapshot(before=epoch)
        if epoch - snapshot[0] > self.snapshot_every:
            self._state(snapshot).write.parquet(f"{self.sink}/snapshot={epoch - 1}/attempt={uuid.uuid4().hex}")
            snapshot = self._snapshot(before=epoch)
        target = f"{self.sink}/after={snapshot[0]}/epoch={epoch}"
        if not _committed_attempts(self.spark, target):
            batch.write.parquet(f"{target}/attempt={uuid.uuid4().hex}")
