"""Stored tables that are merged in part: a batch rewrites only the partitions it changes.

A table is a Parquet folder partitioned by `part`, such as a hash of the key or a month, with
one row per key.  A merge writes the changed partitions to a staging folder first and then
puts them in place with Spark's dynamic partition overwrite.  If a run stops in between, the
next merge finds the staged partitions and puts them in place before it begins, so no
row is lost.  A batch that is merged again changes no row and rewrites nothing.

Overwriting leaves a partition alone when no row is written to it.  One that loses all its rows
therefore keeps a row without a key, which is skipped when the table is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremetrics.operators.latest import latest_per_key
from caremetrics.session import remove_scratch

PART = "part"
STAGED = "_staged"
SUCCESS, PUBLISHED = "_SUCCESS", "_PUBLISHED"


def hash_part(keys: Sequence[str], parts: int) -> Column:
    """A partition number from 0 to `parts` - 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")


class PartitionedTable:
    """A table of `columns` with one row per `keys`, of which the one with the greatest `order` stays.

    `part` gives a row's partition, as text.  Where it depends on the keys alone (`part_of_key`), a merge
    reads only the partitions of the batch; else a row may move to another partition, and the keys
    of the whole table are searched for those of the batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[str],
                 part: Column, part_of_key: bool = True):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.part, self.part_of_key = list(keys), list(order), part, part_of_key

    def _children(self, path: str) -> list:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath() for status in fs.listStatus(folder)] if fs.exists(folder) else []

    def exists(self) -> bool:
        return any(p.getName().startswith(f"{PART}=") for p in self._children(self.path))

    def _stored(self) -> DataFrame:
        """All rows with their partition, including those that hold an emptied partition."""
        typed = self.spark.createDataFrame([], self.schema).withColumn(PART, F.lit("")).schema
        return self.spark.read.schema(typed).parquet(self.path) if self.exists() else self.spark.createDataFrame([], typed)

    def read(self, with_part: bool = False) -> DataFrame:
        rows = self._stored().where(" OR ".join(f"{k} IS NOT NULL" for k in self.keys))
        return rows if with_part else rows.drop(PART)

    def _put_in_place(self, staged: str) -> None:
        rows = self.spark.read.schema(self._stored().schema).parquet(staged)
        # Small partitions get one file; a large one is split over several tasks.
        (rows.hint("rebalance", F.col(PART)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def _finish_earlier_merge(self) -> None:
        """Put partitions in place that an earlier run staged completely but did not finish with."""
        for folder in self._children(f"{self.path}/{STAGED}"):
            names = {p.getName() for p in self._children(folder.toString())}
            if SUCCESS in names and PUBLISHED not in names:
                self._put_in_place(folder.toString())
                fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                fs.create(folder.suffix(f"/{PUBLISHED}")).close()

    def merge(self, batch: DataFrame) -> list[str]:
        """Merge `batch` and return the partitions rewritten, in order.

        A batch row replaces the stored row of its key if its `order` is greater; rows of new keys
        are added.  Rows in which every key is NULL are left out.
        """
        self._finish_earlier_merge()
        columns = [c for c in self._stored().columns if c != PART]
        known = " OR ".join(f"{k} IS NOT NULL" for k in self.keys)
        values = [c for c in columns if c not in self.keys and c not in self.order]
        new = (latest_per_key(batch.where(known), self.keys, self.order, values).select(*columns)
               .withColumn(PART, self.part).checkpoint())
        stored = self._stored()
        if self.part_of_key:
            # One value per partition.
            stored = stored.where(F.col(PART).isin([r[0] for r in new.select(PART).distinct().collect()]))
        same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        version = [F.struct(*(F.col(f"{side}.{c}") for c in self.order)) for side in ("old", "new")]
        old = stored.where(known).select(*self.keys, *self.order, PART).alias("old")
        changes = (new.alias("new").join(old, same_key, "left")
                   .where(F.col(f"old.{PART}").isNull() | (version[0] < version[1]))
                   .select("new.*", F.col(f"old.{PART}").alias("left_part")).checkpoint())
        parts = [r[0] for r in changes.select(F.explode(F.array(PART, "left_part")).alias("p")).where("p IS NOT NULL")
                 .distinct().sort("p").collect()]
        if not parts:
            return []
        touched = self._stored().where(F.col(PART).isin(parts)).alias("old")
        kept = touched.where(known).join(changes.select(*self.keys).alias("new"), same_key, "left_anti")
        merged = kept.unionByName(changes.drop("left_part"))
        holders = self.spark.createDataFrame([(p,) for p in parts], f"{PART} string").join(merged.select(PART).distinct(), PART, "left_anti")
        staged = f"{self.path}/{STAGED}/{uuid.uuid4().hex}"
        merged.unionByName(holders, allowMissingColumns=True).write.parquet(staged)
        self._put_in_place(staged)
        remove_scratch(self.spark, [staged])
        return parts
