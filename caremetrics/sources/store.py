"""Publishing tables as immutable versions under a root folder.

A table lives in `<root>/<table>/` as a sequence of version folders, each a complete
Parquet dataset.  Replacing a table writes a new version; the newest version whose write
committed (it holds Spark's `_SUCCESS` marker) is the table.  Nothing is overwritten in
place or deleted, so a reader never sees a half-written table, a job may read a table and
publish its replacement in one run, and a job stopped part-way leaves the previous
version current.  Appends add files to the current version through Spark's committer.
Pruning old versions is left to the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v-"
SUCCESS = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever filesystem the cluster uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop FileSystem access goes through the JVM, so it works for any cluster filesystem.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[str]:
        """Committed versions of `table`, oldest first."""
        fs, p = self._fs(self.table_dir(table))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = status.getPath().suffix(f"/{SUCCESS}")
                if fs.exists(marker):
                    out.append(name)
        return [f"{self.table_dir(table)}/{n}" for n in sorted(out)]

    def current(self, table: str) -> str | None:
        v = self.versions(table)
        return v[-1] if v else None

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, schema=None) -> DataFrame:
        """The current version of `table`; with `schema`, read without inferring it."""
        path = self.current(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def replace(self, table: str, df: DataFrame) -> str:
        """Publish `df` as the new version of `table`; returns the version folder."""
        name = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(table)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def replace_cascade(self, table: str, df: DataFrame, children: dict[str, list[str]]) -> list[str]:
        """Replace `table` and publish empty versions of the stored tables that refer to it,
        transitively (`children` maps a table to the tables with foreign keys to it).

        Returns the tables emptied.  Tables never stored are left alone.
        """
        self.replace(table, df)
        emptied, queue = [], list(children.get(table, []))
        while queue:
            child = queue.pop(0)
            if child in emptied or not self.exists(child):
                continue
            current = self.read(child)
            self.replace(child, current.limit(0))
            emptied.append(child)
            queue.extend(children.get(child, []))
        return emptied

    def append(self, table: str, df: DataFrame) -> str:
        """Add the rows of `df`, matched by column name, to the current version."""
        path = self.current(table)
        if path is None:
            return self.replace(table, df)
        columns = self.spark.read.parquet(path).columns
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"batch for {table!r} lacks columns {missing}")
        df.select(*columns).write.mode("append").parquet(path)
        return path

    def create_view(self, name: str, df: DataFrame) -> None:
        """Publish a model as a session view, recomputed on every read."""
        df.createOrReplaceTempView(name)
