"""Loading extracts under the schema's constraints, with a quarantine for rows that break one.

Tables load parents first.  A row is rejected for text longer than its column, money outside
its range, a medical record number that an earlier record holds, or a key that names no
stored parent.  Parents are looked up among the rows accepted before, so what refers to a
rejected row is rejected too.

Keys without a stored parent and repeated record numbers are found on the keys alone, partly
aggregated before they are shuffled.  There are few of them in sound data, and then they are
broadcast; else they are joined by a shuffle.  So a row moves once, when repeats are collapsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.joins import small_enough_to_broadcast
from caremetrics.plans.quality import column_domain_checks
from caremetrics.sources.schemas import FOREIGN_KEYS, TABLES
from caremetrics.sources.store import TableStore

# Rows of a table go here when they break a constraint, with all their columns and the reasons.
QUARANTINE = "quarantine_"
REASONS = "broken_constraints"
# Keys that are broadcast to the rows that carry them.
BROADCAST_KEYS = 1_000_000
# Constraints of single values; identifiers need no particular form to be stored.
VALUE_CHECKS = ("max_length", "decimal_fits")


def _reason(column: str, reason: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"))


def _with_marks(df: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """`df` with the other columns of `marks`, which has few of the keys and each once."""
    return df.join(F.broadcast(marks) if small_enough_to_broadcast(marks, BROADCAST_KEYS) else marks, key, "left")


def _earlier_record(df: DataFrame, unique: str, key: str) -> tuple[DataFrame, Column]:
    """`df`, and whether another row has the same `unique` value and was created earlier (equal times: by key)."""
    age = F.struct(F.col("created_at").isNull().alias("undated"), F.col("created_at"), F.col(key))
    oldest = (df.where(F.col(unique).isNotNull()).groupBy(unique).agg(F.min(age).alias("_oldest"), F.max(age).alias("_newest"))
              .where("_oldest < _newest").drop("_newest"))
    return _with_marks(df, oldest, unique), F.coalesce(age > F.col("_oldest"), F.lit(False))


def _without_parent(df: DataFrame, column: str, parents: DataFrame, parent_key: str) -> tuple[DataFrame, Column]:
    """`df`, and whether its `column` has a value that is no `parent_key` of `parents`."""
    mark = f"_no_{column}"
    used = df.where(F.col(column).isNotNull()).select(column).distinct()
    known = parents.select(F.col(parent_key).alias(column))
    missing = used.join(known, column, "left_anti").withColumn(mark, F.lit(True)).checkpoint()
    return _with_marks(df, missing, column), F.coalesce(F.col(mark), F.lit(False))


def judged(df: DataFrame, table: str, key: str, store: TableStore) -> DataFrame:
    """`df` with an array of the constraints that each row breaks; parents are read from `store`."""
    columns = df.columns
    broken = [(c.violation, _reason(c.column_name, c.check_name))
              for c in column_domain_checks(table, df) if c.check_name in VALUE_CHECKS]
    if table == "patients":
        df, repeated = _earlier_record(df, "mrn", key)
        broken.append((repeated, _reason("mrn", "unique_key")))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            df, orphaned = _without_parent(df, column, store.read(parent), parent_key)
            broken.append((orphaned, _reason(column, "foreign_key")))
    reasons = F.filter(F.array(*(F.when(violation, reason) for violation, reason in broken)), lambda r: r.isNotNull())
    return df.select(*columns, reasons.alias(REASONS))


def load_with_quarantine(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Store the rows that keep every constraint, quarantine the others; report what they break.

    Repeated rows are stored once.  The tables published are the nine raw tables and, for each,
    `quarantine_<table>`.  A further run publishes the same rows again, and loading the
    accepted rows rejects none of them.  Returns (table_name, row_id, column_name, reason).
    """
    reports = []
    for s in TABLES:
        rows = judged(tables[s.name], s.name, s.key, store)
        sound = F.size(REASONS) == 0
        store.replace(s.name, rows.where(sound).select(*s.column_names).distinct())
        # Reasons follow from the row, so repeats of a row agree in them.
        store.replace(QUARANTINE + s.name, rows.where(~sound).distinct())
        reports.append(store.read(QUARANTINE + s.name).select(
            F.lit(s.name).alias("table_name"), F.col(s.key).alias("row_id"), F.explode(REASONS).alias("broken"))
            .select("table_name", "row_id", "broken.*"))
    return reduce(DataFrame.unionByName, reports)
