"""Reading stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremetrics.sources.schemas import TABLES, spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored raw table with its declared schema, in declared column order.

    Giving the schema spares Spark from opening file footers to infer it while planning,
    and pins the column types; projections and filters written later reach the scan.
    Extracts of unknown shape go through `sources.extracts` instead, which infers and
    conforms by column name.
    """
    s = spec(name)
    return spark.read.schema(s.schema).parquet(table_path(data_dir, name)).select(*s.column_names)


# Prefix of a column that keeps a value as stored, where the stored type is not the declared one.
STORED = "_stored_"


def read_with_stored_types(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table whose columns may be stored in other types than declared.

    Such a column is cast, giving NULL where a value cannot be read, and kept beside the
    result as `_stored_<column>`.
    """
    stored = spark.read.parquet(table_path(data_dir, name))
    columns = []
    for field in spec(name).schema:
        value = F.col(field.name)
        if stored.schema[field.name].dataType == field.dataType:
            columns.append(value)
        else:
            columns += [value.try_cast(field.dataType).alias(field.name), value.alias(STORED + field.name)]
    return stored.select(*columns)


class RawTables:
    """Lazy access to the raw tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str, keep_stored: bool = False):
        self._read = read_with_stored_types if keep_stored else read_table
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.get(name)
        except ValueError as e:
            raise AttributeError(name) from e

    @property
    def procedures(self) -> DataFrame:
        return self.get("patient_procedures")

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self.get(t.name) for t in TABLES}
