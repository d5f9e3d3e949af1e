"""De-identified copies of all raw tables that still join and keep their intervals.

Identifiers become keyed digests, so equal ones stay equal in every table.  All dates of a patient
move back by one number of days, which follows from the secret and the patient's id.  Names
are dropped, and so are birth dates of the very old.  Whoever knows the secret can
recompute digests of known ids: keep it apart from the published tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremetrics.functions.dates import age_in_years
from caremetrics.operators.skew import join_skew_aware
from caremetrics.sources.schemas import TABLES, TableSpec
from caremetrics.sources.store import TableStore

IDENTIFIERS = ("mrn", "claim_number")
NAMES = ("first_name", "last_name")
# Birth dates of patients above this age are dropped.
OLDEST_AGE = 89
LONGEST_SHIFT = 365


def keyed_digest(value: Column, secret: str) -> Column:
    """SHA-256 of the secret followed by the value, in hexadecimal; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(secret), value), 256)


def days_back(patient_id: Column, secret: str) -> Column:
    """Days, from 1 to `LONGEST_SHIFT`, by which a patient's dates move back; all are equally likely."""
    digest = F.sha2(F.concat(F.lit(f"{secret}\ndays\n"), patient_id), 256)
    # Fifteen hexadecimal digits fit a long.
    return (F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % LONGEST_SHIFT + 1).cast("int")


def deidentified(df: DataFrame, table: TableSpec, patient_id: Column, secret: str, as_of) -> DataFrame:
    """The distinct rows of `df` without names, real ids and real dates; `patient_id` says whose dates they are."""
    days = days_back(patient_id, secret)
    columns = []
    for name, type_ in table.columns:
        value = F.col(name)
        if name in IDENTIFIERS or name.endswith("_id"):
            value = keyed_digest(value, secret)
        elif name in NAMES:
            value = F.lit(None).cast(type_)
        elif type_.typeName() == "date":
            if name == "date_of_birth":
                value = F.when(F.coalesce(age_in_years(value, as_of) <= OLDEST_AGE, F.lit(False)), value)
            value = F.date_sub(value, days)
        elif type_.typeName() == "timestamp_ntz":
            value = value - F.make_dt_interval(days)
        columns.append(value.alias(name))
    return df.distinct().select(*columns)


def deidentified_extract(tables: dict[str, DataFrame], store: TableStore, secret: str, as_of) -> None:
    """Publish de-identified versions of the nine tables.

    A claim line moves with the patient of its claim.  Rows without a patient lose their dates.
    """
    for s in TABLES:
        df, patient = tables[s.name], "patient_id"
        if patient not in s.column_names:
            patient = "_claim_patient_id"
            owners = tables["claims"].where("claim_id IS NOT NULL").groupBy("claim_id").agg(F.min("patient_id").alias(patient))
            df = join_skew_aware(df, owners, "claim_id", "left")
        store.replace(s.name, deidentified(df, s, F.col(patient), secret, as_of))
