"""Loading extracts into stored tables: full loads, appends, upserts and deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.sources.extracts import DEFAULT_LOADED_AT, conform, extract_location, read_extract
from caremetrics.sources.partitioned import PART, PartitionedTable
from caremetrics.sources.schemas import TABLES, referring_tables, spec
from caremetrics.sources.store import TableStore

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("row_count", T.LongType(), True),
])


def extract_load(spark: SparkSession, extract_dir: str, store: TableStore,
                 loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Load the nine extracts, parents first, each replacing its stored table.

    Rows are kept as delivered (repeats, NULLs, orphans and odd text included).  A missing
    extract is reported as skipped; a failing one stops the load with its error.  The
    report is a handful of rows, one per table.
    """
    report = []
    for position, s in enumerate(TABLES, start=1):
        found = extract_location(spark, extract_dir, s.name)
        if found is None:
            report.append((position, s.name, "skipped", None))
            continue
        df = read_extract(spark, found[0], found[1], s.name, loaded_at)
        version = store.replace(s.name, df)
        rows = spark.read.parquet(version).count()
        report.append((position, s.name, "loaded", rows))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def append_extract(store: TableStore, table: str, batch: DataFrame,
                   loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Append a batch to a stored table by column name; every delivered row is kept."""
    store.append(table, conform(batch, table, loaded_at))
    return store.read(table)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Merge `batch` into `target` on `key`: a batch row wins when the target row's
    `version` is NULL or earlier; other target rows stay; new keys are inserted.

    Within the batch, the row with the latest `version` per key is used.  Equal versions
    keep the target row, so merging the same batch twice changes nothing.
    """
    cols = target.columns
    rest = [c for c in cols if c != version]
    latest = (batch.select(*cols).groupBy(key)
              .agg(F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_b"))
              .select(*[F.col(f"_b.{c}").alias(f"_b_{c}") for c in cols]))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols])
    j = t.join(latest, F.col(f"_t_{key}") == F.col(f"_b_{key}"), "full")
    take_batch = F.col(f"_b_{key}").isNotNull() & (
        F.col(f"_t_{key}").isNull() | F.col(f"_t_{version}").isNull()
        | (F.col(f"_t_{version}") < F.col(f"_b_{version}")))
    return j.select(*[F.when(take_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols])


def upsert_table(store: TableStore, table: str, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Merge a batch into a stored table and publish the result as its new version."""
    merged = upsert_by_key(store.read(table), conform(batch, table), key, version)
    store.replace(table, merged)
    return store.read(table)


def dedupe_raw_extracts(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Collapse repeated deliveries of whole rows in each table, publish the result and report counts per table.

    Whole rows are shuffled once, to write the table; it is the written table that is counted.
    """
    reports = []
    for s in TABLES:
        store.replace(s.name, tables[s.name].distinct())
        before = tables[s.name].agg(F.count(F.lit(1)).alias("rows_in"))
        after = store.read(s.name).agg(F.count(F.lit(1)).alias("rows_out"), F.count_distinct(F.col(s.key)).alias("ids_out"))
        reports.append(before.select(F.lit(s.name).alias("table_name"), "rows_in").join(
            after.select(F.lit(s.name).alias("table_name"), "rows_out", "ids_out"), "table_name"))
    return reduce(DataFrame.unionByName, reports)


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    """The nine raw tables as stored, read with their declared schemas."""
    return {s.name: store.read(s.name, s.schema).select(*s.column_names) for s in TABLES}


def reload_table(store: TableStore, table: str, df: DataFrame, cascade: bool = False,
                 loaded_at=DEFAULT_LOADED_AT) -> list[str]:
    """Replace a stored table's rows with an extract, so loading twice changes nothing.

    With `cascade`, the stored tables that refer to it (transitively) are emptied, as a
    cascading truncate would; returns the tables emptied.
    """
    conformed = conform(df, table, loaded_at)
    if cascade:
        return store.replace_cascade(table, conformed, referring_tables())
    store.replace(table, conformed)
    return []


def table_reload(store: TableStore, table: str, df: DataFrame, cascade: bool = True) -> DataFrame:
    """`reload_table`, reported for every stored table: (table_name, status, rows_before, rows_after)."""
    def rows():
        return {s.name: store.read(s.name).count() for s in TABLES if store.exists(s.name)}
    before = rows()
    emptied = reload_table(store, table, df, cascade)
    status = {table: "reloaded", **dict.fromkeys(emptied, "emptied")}
    return store.spark.createDataFrame(
        [(name, status.get(name, "kept"), before.get(name, 0), n) for name, n in rows().items()],
        "table_name string, status string, rows_before long, rows_after long")


def monthly_results(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored lab results at `path`, one row per id, in partitions by month of the result."""
    month = F.coalesce(F.date_format("result_date", "yyyy-MM"), F.lit("undated"))
    return PartitionedTable(spark, path, spec("lab_results").schema, ["lab_result_id"], ["created_at"], month, part_of_key=False)


def merge_corrections(stored: PartitionedTable, batch: DataFrame) -> DataFrame:
    """Merge corrected and new results, rewriting only the months that change.

    A result delivered later replaces the stored one, also where it moves to another month.
    Returns the merged table with `rewritten`, whether the row's month was written anew.
    """
    months = stored.merge(batch)
    return stored.read(with_part=True).withColumn("rewritten", F.col(PART).isin(months)).drop(PART)
