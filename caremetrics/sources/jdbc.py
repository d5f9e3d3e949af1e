"""Relational database round trips over JDBC.

Writes replace the target table's contents; reads split a numeric or date column into
ranges that executors fetch in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Replace the rows of `table` with `df` (the table is truncated, not dropped)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("truncate", "true").option("batchsize", batch_size)
       .options(**(properties or {})).mode("overwrite").save())


def read_table_parallel(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower_bound, upper_bound, num_partitions: int,
                        properties: dict | None = None) -> DataFrame:
    """Read `table` split into `num_partitions` ranges of `partition_column`."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions).options(**(properties or {})).load())
