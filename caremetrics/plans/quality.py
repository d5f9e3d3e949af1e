"""Data-quality checks over whole tables, never samples.

Every check yields rows of one shape:
(table_name, check_name, column_name, row_count, violation_count, success).

Row-level checks (NULLs, ranges, formats, lengths, types) are expressed as boolean
"violation" columns and evaluated together in one aggregate per table, so each table is
scanned once however many checks it has.  Key checks reduce a table to (key, count) with a
partial aggregate before any shuffle, so a value that holds a third of a table still
crosses the network as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.functions.dates import as_date, date_lit, stay_days
from caremetrics.functions.text import CODE_FORMAT_PATTERN, UUID_PATTERN
from caremetrics.operators.joins import join_null_safe
from caremetrics.sources.schemas import FOREIGN_KEYS, TABLES, spec
from caremetrics.sources.tables import STORED

RESULT_COLUMNS = ("table_name", "check_name", "column_name", "row_count", "violation_count", "success")

# Earliest plausible birth date.
EARLIEST_BIRTH = date(1900, 1, 1)

# Stays outside 0 to 365 days (inclusive) are implausible.
STAY_RANGE = (0.0, 365.0)

# Largest magnitude a DECIMAL(10,2) value can hold.
MONEY_LIMIT = 99_999_999.99

# Required columns per table.
REQUIRED_COLUMNS = {
    "patients": ("patient_id", "mrn", "first_name", "last_name", "date_of_birth"),
    "encounters": ("encounter_id", "patient_id"),
    "diagnoses": ("diagnosis_id", "patient_id", "diagnosis_code"),
}

# Declared types of key columns: (table label, column, declared type name).
TYPED_COLUMNS = (
    ("patients", "patient_id", "text"),
    ("patients", "mrn", "text"),
    ("stg_patients", "age_years", "integer"),
    ("encounters", "admission_date", "timestamp"),
)

_TYPE_FAMILIES = {
    "text": ((T.StringType, T.VarcharType, T.CharType), "string"),
    "integer": ((T.IntegerType, T.LongType, T.ShortType, T.ByteType), "bigint"),
    "timestamp": ((T.TimestampNTZType, T.TimestampType), "timestamp_ntz"),
}


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: `violation` is true on an offending row."""
    table_name: str
    check_name: str
    column_name: str | None
    violation: Column
    # For checks that depend on the column's type, a scalar decided from the schema.
    whole_table_if_any: bool = False
    # For the table-level emptiness check: violated once when the table has no rows.
    when_empty: bool = False


def _result(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("table_name").cast("string"), F.col("check_name").cast("string"),
        F.col("column_name").cast("string"), F.col("row_count").cast("long"),
        F.col("violation_count").cast("long"),
        (F.col("violation_count") == 0).alias("success"))


def _sql_text(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Evaluate all checks on `df` in a single aggregate and return one row per check."""
    checks = list(checks)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(c.violation, F.lit(False))).alias(f"_v{i}")
             for i, c in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = []
    for i, c in enumerate(checks):
        v = f"_v{i}"
        if c.whole_table_if_any:
            v = f"CASE WHEN _v{i} > 0 THEN _rows ELSE 0 END"
        if c.when_empty:
            v = "CASE WHEN _rows = 0 THEN 1 ELSE 0 END"
        rows.append(f"{_sql_text(c.table_name)}, {_sql_text(c.check_name)}, "
                    f"{_sql_text(c.column_name)}, CAST({v} AS BIGINT)")
    # One row per check, unpivoted with a single generator expression.
    stacked = counts.selectExpr(
        "CAST(_rows AS BIGINT) AS row_count",
        f"stack({len(rows)}, {', '.join(rows)}) AS (table_name, check_name, column_name, violation_count)")
    return stacked.selectExpr("table_name", "check_name", "column_name", "row_count", "violation_count",
                              "violation_count = 0 AS success")


# --- row-level check builders -------------------------------------------------------------

def not_null_checks(table: str) -> list[RowCheck]:
    return [RowCheck(table, "not_null", c, F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, ())]


def value_range_checks(table: str) -> list[RowCheck]:
    if table != "encounters":
        return []
    stay = stay_days(F.col("admission_date"), F.col("discharge_date"))
    lo, hi = STAY_RANGE
    return [RowCheck("stg_encounters", "value_range", "length_of_stay_days", (stay < lo) | (stay > hi))]


def code_format_checks(table: str) -> list[RowCheck]:
    if table != "diagnoses":
        return []
    code = F.col("diagnosis_code")
    return [RowCheck("diagnoses", "code_format", "diagnosis_code", ~code.rlike(CODE_FORMAT_PATTERN))]


def birth_date_checks(table: str, as_of) -> list[RowCheck]:
    if table != "patients":
        return []
    dob = F.col("date_of_birth")
    return [RowCheck("patients", "birth_date_range", "date_of_birth",
                     (dob < date_lit(EARLIEST_BIRTH)) | (dob > date_lit(as_of)))]


def _as_stored(df: DataFrame, column: str) -> str:
    """The name under which `df` keeps the column in its stored type."""
    return STORED + column if STORED + column in df.columns else column


def column_type_checks(table: str, df: DataFrame, as_of) -> list[RowCheck]:
    out = []
    for label, column, declared in TYPED_COLUMNS:
        base = "patients" if label == "stg_patients" else label
        if base != table:
            continue
        if label == "stg_patients":
            # The staged age is always derived as an integer.
            out.append(RowCheck(label, "column_type", column, F.lit(False)))
            continue
        families, cast_to = _TYPE_FAMILIES[declared]
        column_as_stored = _as_stored(df, column)
        if isinstance(df.schema[column_as_stored].dataType, families):
            out.append(RowCheck(label, "column_type", column, F.lit(False)))
        else:
            value = F.col(column_as_stored)
            bad = value.isNotNull() & value.try_cast(cast_to).isNull()
            out.append(RowCheck(label, "column_type", column, bad, whole_table_if_any=True))
    return out


def column_domain_checks(table: str, df: DataFrame) -> list[RowCheck]:
    s = spec(table)
    out = []
    for column, limit in s.max_lengths().items():
        out.append(RowCheck(table, "max_length", column, F.length(F.col(column)) > limit))
    for column in s.money_columns():
        out.append(RowCheck(table, "decimal_fits", column,
                            F.abs(F.col(_as_stored(df, column)).try_cast("decimal(38,2)")) > F.lit(MONEY_LIMIT)))
    for column in s.id_columns:
        out.append(RowCheck(table, "uuid_form", column, ~F.col(column).rlike(UUID_PATTERN)))
    return out


def non_empty_check(table: str) -> RowCheck:
    """At least one row; decided from the row count of the same aggregate."""
    return RowCheck(table, "non_empty", None, F.lit(False), when_empty=True)


# --- the individual checks ------------------------------------------------------------------

def dq_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([run_row_checks(tables[t], not_null_checks(t)) for t in REQUIRED_COLUMNS])


def dq_non_empty(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([run_row_checks(tables[s.name], [non_empty_check(s.name)]) for s in TABLES])


def dq_value_range(encounters: DataFrame) -> DataFrame:
    return run_row_checks(encounters, value_range_checks("encounters"))


def dq_code_format(diagnoses: DataFrame) -> DataFrame:
    return run_row_checks(diagnoses, code_format_checks("diagnoses"))


def dq_birth_date_range(patients: DataFrame, as_of) -> DataFrame:
    """Birth-date range check plus the least and greatest non-NULL birth dates."""
    as_of = as_date(as_of)
    dob = F.col("date_of_birth")
    bad = (dob < date_lit(EARLIEST_BIRTH)) | (dob > date_lit(as_of))
    return patients.agg(
        F.lit("patients").alias("table_name"), F.lit("birth_date_range").alias("check_name"),
        F.lit("date_of_birth").alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("violation_count"),
        F.min(dob).alias("min_birth_date"), F.max(dob).alias("max_birth_date"),
    ).select(*RESULT_COLUMNS[:5], (F.col("violation_count") == 0).alias("success"),
             "min_birth_date", "max_birth_date")


def dq_column_types(patients: DataFrame, encounters: DataFrame, as_of) -> DataFrame:
    return _union([run_row_checks(patients, column_type_checks("patients", patients, as_of)),
                   run_row_checks(encounters, column_type_checks("encounters", encounters, as_of))])


def dq_column_domains(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([run_row_checks(tables[s.name], column_domain_checks(s.name, tables[s.name]))
                   for s in TABLES])


def unique_key_targets() -> list[tuple[str, str]]:
    return [(s.name, s.key) for s in TABLES] + [("patients", "mrn")]


def dq_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return key_checks(tables, foreign_keys=(), orphans=False).select(*RESULT_COLUMNS, "duplicate_keys")


def dq_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return key_checks(tables, foreign_keys=FOREIGN_KEYS, unique=(), orphans=False) \
        .select(*RESULT_COLUMNS, "orphan_keys")


# --- key checks fused into one shuffle ---------------------------------------------------------
#
# Columns that hold keys of one parent table form a domain: the parent's key and every column
# that refers to it.  Each table is scanned once and emits a row for every such column; one
# aggregate, partial before the shuffle, counts per key value how often each column of its
# domain holds it.  Unique-key, foreign-key and orphan checks all follow from these counts.

KeyColumn = tuple[str, str]  # table, column


def _key_domains(foreign_keys, unique: Sequence[KeyColumn]) -> dict[KeyColumn, list[KeyColumn]]:
    """Parent key column -> itself and the columns that refer to it."""
    parent = {(child, column): (table, key) for child, column, table, key in foreign_keys}
    domains: dict[KeyColumn, list[KeyColumn]] = {}
    for column in [*parent.values(), *unique, *parent]:
        members = domains.setdefault(parent.get(column, column), [])
        if column not in members:
            members.append(column)
    return domains


def _key_counts(tables: dict[str, DataFrame], domains: dict[KeyColumn, list[KeyColumn]]) -> DataFrame:
    """(domain, key, n0, n1, ...): rows that hold the key in each column of the domain, the parent's first."""
    entries: dict[str, list[Column]] = {}
    for number, members in enumerate(domains.values()):
        for place, (table, column) in enumerate(members):
            entries.setdefault(table, []).append(F.struct(
                F.lit(number).alias("domain"), F.lit(place).alias("place"), F.col(column).cast("string").alias("key")))
    rows = _union([tables[t].select(F.inline(F.array(*e))) for t, e in entries.items()])
    widest = max(map(len, domains.values()))
    return rows.groupBy("domain", "key").agg(*(F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(widest)))


def _key_violations(place: int) -> dict[str, Column]:
    """Offending rows of one key value for the column at `place` of its domain, by kind of check."""
    n, known = F.col(f"n{place}"), F.col("n0") > 0
    return {"unique_key": F.when(F.col("key").isNull(), n).otherwise(F.greatest(n - 1, F.lit(0))),
            "foreign_key": F.when(F.col("key").isNotNull() & ~known, n).otherwise(0),
            # A distinct value counts once here, and NULL is one.
            "orphan_parent": F.when((n > 0) & (F.col("key").isNull() | ~known), 1).otherwise(0)}


def _key_catalog(spark, domains: dict[KeyColumn, list[KeyColumn]], foreign_keys, unique, orphans: bool) -> DataFrame:
    """One row per check: where its column stands, and how it is reported."""
    place = {column: (number, i) for number, members in enumerate(domains.values()) for i, column in enumerate(members)}
    checks = [(*place[c], "unique_key", *c) for c in unique]
    checks += [(*place[child, column], "foreign_key", child, f"{column}->{parent}") for child, column, parent, _ in foreign_keys]
    if orphans:
        checks.append((*place["encounters", "patient_id"], "orphan_parent", "encounters", "patient_id"))
    return spark.createDataFrame(checks, "domain int, place int, check_name string, table_name string, column_name string")


def key_checks(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS, unique=None,
               orphans: bool = True) -> DataFrame:
    """Unique-key, foreign-key and orphan-parent checks from one pass over each table.

    Returns the shared result columns plus duplicate_keys and orphan_keys (NULL where a
    check has no such count).  `orphans` needs the foreign keys to be checked as well.
    """
    unique = unique_key_targets() if unique is None else list(unique)
    domains = _key_domains(foreign_keys, unique)
    counts = _key_counts(tables, domains)
    sums = []
    for i in range(max(map(len, domains.values()))):
        violations, present = _key_violations(i), F.col("key").isNotNull()
        sums.append(F.struct(
            F.lit(i).alias("place"), F.sum(f"n{i}").alias("row_count"),
            *(F.sum(v).alias(kind) for kind, v in violations.items()),
            F.count_if(present & (F.col(f"n{i}") > 1)).alias("duplicates"),
            F.count_if(violations["foreign_key"] > 0).alias("orphans")))
    per_column = counts.groupBy("domain").agg(F.array(*sums).alias("columns")).select("domain", F.inline("columns"))
    catalog = _key_catalog(counts.sparkSession, domains, foreign_keys, unique, orphans)
    kind = F.col("check_name")
    found = F.coalesce(F.when(kind == "unique_key", F.col("unique_key")).when(kind == "foreign_key", F.col("foreign_key"))
                       .otherwise(F.col("orphan_parent")), F.lit(0)).cast("long")
    return (catalog.join(per_column, ["domain", "place"], "left").withColumn("violation_count", found).select(
        "table_name", "check_name", "column_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "violation_count", (F.col("violation_count") == 0).alias("success"),
        F.when(kind == "unique_key", F.coalesce("duplicates", F.lit(0))).cast("long").alias("duplicate_keys"),
        F.when(kind == "foreign_key", F.coalesce("orphans", F.lit(0))).cast("long").alias("orphan_keys")))


def orphan_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct encounter patient ids with no patient row, NULL included, with row counts."""
    keyed = encounters.groupBy("patient_id").agg(F.count(F.lit(1)).alias("encounter_count"))
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return keyed.join(known, "patient_id", "left_anti")


def dq_measure_invariants(summary: DataFrame) -> DataFrame:
    """Two checks per measure of a summary with row counts: numerator <= denominator, rate in 0-100."""
    def check(name, violated):
        return F.struct(F.lit(name).alias("check_name"), F.when(violated, 1).otherwise(0).alias("violation_count"))
    checks = F.array(check("numerator_le_denominator", F.col("numerator") > F.col("denominator")),
                     check("rate_in_range", ~F.col("rate").between(0, 100)))
    return _result(summary.select(F.col("measure_id").alias("table_name"), F.lit(None).alias("column_name"),
                                  "row_count", F.inline(checks)))


def row_level_checks(table: str, df: DataFrame, as_of) -> list[RowCheck]:
    """Every row-level check of one raw table."""
    return (not_null_checks(table) + column_type_checks(table, df, as_of)
            + value_range_checks(table) + code_format_checks(table)
            + birth_date_checks(table, as_of) + column_domain_checks(table, df))


def dq_suite(tables: dict[str, DataFrame], summary: DataFrame, as_of) -> DataFrame:
    """All checks in one report: one scan per table for row checks, plus key checks."""
    as_of = as_date(as_of)
    parts = []
    for s in TABLES:
        df = tables[s.name]
        parts.append(run_row_checks(df, row_level_checks(s.name, df, as_of) + [non_empty_check(s.name)]))
    parts.append(key_checks(tables).select(*RESULT_COLUMNS))
    parts.append(dq_measure_invariants(summary))
    return _union(parts)


# --- samples of offending keys ----------------------------------------------------------------

def _offending_keys(tables: dict[str, DataFrame], as_of) -> list[DataFrame]:
    """(table_name, check_name, column_name, sample_key) for every offending row."""
    out = []

    for s in TABLES:
        df = tables[s.name]
        checks = row_level_checks(s.name, df, as_of)
        # One scan per table: each row carries the checks it violates, and only those
        # (check, key) pairs leave the scan.
        flags = F.array(*[F.struct(F.lit(c.table_name).alias("table_name"),
                                   F.lit(c.check_name).alias("check_name"),
                                   F.lit(c.column_name).cast("string").alias("column_name"),
                                   F.coalesce(c.violation, F.lit(False)).alias("_bad"))
                          for c in checks])
        hits = df.select(F.col(s.key).cast("string").alias("sample_key"),
                         F.filter(flags, lambda x: x["_bad"]).alias("_hits"))
        out.append(hits.where(F.size("_hits") > 0)
                   .select("sample_key", F.inline("_hits"))
                   .select("table_name", "check_name", "column_name", "sample_key"))
    unique = unique_key_targets()
    domains = _key_domains(FOREIGN_KEYS, unique)
    counts = _key_counts(tables, domains)
    broken = F.array(*(F.when(violation > 0, F.struct(F.lit(i).alias("place"), F.lit(kind).alias("check_name")))
                       for i in range(max(map(len, domains.values()))) for kind, violation in _key_violations(i).items()))
    catalog = _key_catalog(counts.sparkSession, domains, FOREIGN_KEYS, unique, True)
    keys = (counts.select("domain", "key", F.inline(F.filter(broken, lambda b: b.isNotNull())))
            .join(F.broadcast(catalog), ["domain", "place", "check_name"]))
    # A broken key is its own sample, but a record number stands for the patients that hold it.
    numbers = F.col("column_name") == "mrn"
    sample = ["table_name", "check_name", "column_name"]
    out.append(keys.where(~numbers).select(*sample, F.col("key").alias("sample_key")))
    holders = tables["patients"].select(F.col("mrn").alias("key"), F.col("patient_id").alias("sample_key"))
    out.append(join_null_safe(holders, keys.where(numbers).select("key", *sample), ["key"]).select(*sample, "sample_key"))
    return out


def dq_violation_samples(tables: dict[str, DataFrame], as_of, n: int = 10) -> DataFrame:
    """Up to `n` distinct offending keys per failing check, smallest first, NULL first.

    The rank filter is planned with a partial per-task limit before the shuffle, so a check
    with millions of offending rows still moves only `n` rows per task and group.
    """
    keys = _union(_offending_keys(tables, as_date(as_of))).distinct()
    w = Window.partitionBy("table_name", "check_name", "column_name").orderBy(
        F.col("sample_key").asc_nulls_first())
    return (keys.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= n)
                .select("table_name", "check_name", "column_name",
                        F.col("rank").cast("int"), "sample_key"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
