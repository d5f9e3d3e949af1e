"""Codes that a measure overlooks because they are written differently from its value set."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.text import starts_with_any

# Blanks, line breaks and dots, which do not tell codes apart.
IGNORED = " \t\n\r."


@dataclass(frozen=True)
class ValueSet:
    """Codes of a measure in `column` of `table`; `subject` is what the measure counts."""
    name: str
    table: str
    column: str
    subject: str
    codes: tuple[str, ...]
    by_prefix: bool = False

    def holds(self, code: Column, plain: bool = False) -> Column:
        """Whether a code belongs to the set; with `plain`, `code` and the set are compared in plain form."""
        wanted = tuple(c.replace(".", "").upper() for c in self.codes) if plain else self.codes
        return starts_with_any(code, wanted) if self.by_prefix else code.isin(*wanted)


VALUE_SETS = (
    ValueSet("diabetes", "diagnoses", "diagnosis_code", "patient_id", codes.DIABETES_PREFIXES, by_prefix=True),
    ValueSet("death_proxy", "diagnoses", "diagnosis_code", "encounter_id", codes.DEATH_PROXY_CODES),
    ValueSet("mammography", "patient_procedures", "procedure_code", "patient_id", codes.MAMMOGRAPHY_CODES),
    ValueSet("surgical", "patient_procedures", "procedure_code", "encounter_id", codes.SURGICAL_CODES),
)


def plain_code(code: Column) -> Column:
    """A code in capitals, without blanks, line breaks and dots."""
    return F.translate(code, ascii_lowercase + IGNORED, ascii_uppercase)


def near_misses(df: DataFrame, value_set: ValueSet) -> DataFrame:
    """(value_set, code, row_count, subject_count, subjects_lost): codes that only their spelling keeps out of the set.

    Only rows in or near the set are shuffled, and they are counted per subject before the
    subjects are counted per code, so no code or subject gathers its rows in one task.
    """
    code, subject = F.col(value_set.column), F.col(value_set.subject)
    near = value_set.holds(plain_code(code), plain=True)
    rows = (df.where(near).select(df.columns[0], code.alias("code"), subject.alias("subject")).distinct()
            .withColumn("matches", value_set.holds(F.col("code"))))
    matched = rows.where("matches AND subject IS NOT NULL").select("subject").distinct().withColumn("counted", F.lit(True))
    missed = rows.where("NOT matches").groupBy("code", "subject").agg(F.count(F.lit(1)).alias("n"))
    return (missed.join(matched, "subject", "left").groupBy("code").agg(
        F.sum("n").alias("row_count"), F.count("subject").alias("subject_count"),
        F.count_if(F.col("subject").isNotNull() & F.col("counted").isNull()).alias("subjects_lost"))
        .select(F.lit(value_set.name).alias("value_set"), "code", "row_count", "subject_count", "subjects_lost"))


def value_set_near_misses(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [near_misses(tables[v.table], v) for v in VALUE_SETS])
