"""Reading extracts and conforming them to the declared table schemas.

Extracts are bound to a schema by column name, never by position.  A column the extract
lacks gets its default: a new random UUID for the key, the load time for audit columns,
NULL for everything else.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.functions.dates import ntz_lit
from caremetrics.sources.schemas import TableSpec, spec
from caremetrics.sources.store import path_exists

DEFAULT_LOADED_AT = datetime(2026, 1, 1)

# Text forms of dates and timestamps in CSV extracts.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def conform(df: DataFrame, table: str | TableSpec, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """The declared columns of `table`, in declared order and types, matched by name."""
    s = spec(table) if isinstance(table, str) else table
    present = set(df.columns)
    cols = []
    for name, dtype in s.columns:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.cast(dtype)
        elif name == s.key:
            c = F.expr("uuid()")
        elif name in s.audit_columns:
            c = ntz_lit(loaded_at)
        else:
            c = F.lit(None).cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def _parse_text(c, dtype: T.DataType):
    """Cast CSV text to a declared type; malformed values fail the job (ANSI casts)."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT))
    if isinstance(dtype, T.DateType):
        return F.to_date(c, CSV_DATE_FORMAT)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast(dtype)


def read_csv_extract(spark: SparkSession, path: str, table: str,
                     loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Read headed CSV extracts (a file or a folder) into `table`'s declared schema.

    Every field is read as text (so the header, not the position, decides the column),
    text that is empty after reading becomes NULL, all other text is kept exactly
    (padding, newlines inside quotes, Unicode), then values are cast by column name.
    """
    s = spec(table)
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).option("encoding", "UTF-8")
           .csv(path))
    typed = raw.select(*[
        _parse_text(F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")), s.schema[c].dataType).alias(c)
        if c in s.column_names else F.col(f"`{c}`")
        for c in raw.columns])
    return conform(typed, s, loaded_at)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write rows as headed CSV extracts in the text forms `read_csv_extract` reads."""
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("dateFormat", CSV_DATE_FORMAT)
       .mode("errorifexists").csv(path))


def extract_location(spark: SparkSession, extract_dir: str, table: str) -> tuple[str, str] | None:
    """(path, format) of a table's extract in a folder, or None when it is absent.

    `<table>.parquet` is preferred over `<table>.csv`.
    """
    for suffix, fmt in ((".parquet", "parquet"), (".csv", "csv")):
        path = f"{extract_dir.rstrip('/')}/{table}{suffix}"
        if path_exists(spark, path):
            return path, fmt
    return None


def read_extract(spark: SparkSession, path: str, fmt: str, table: str,
                 loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    if fmt == "csv":
        return read_csv_extract(spark, path, table, loaded_at)
    return conform(spark.read.parquet(path), table, loaded_at)
