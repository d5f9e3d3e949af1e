"""Lab results from FHIR R4 bundles.

A file holds one Bundle in JSON per line.  An Observation names its patient by the `fullUrl` of an
entry in the same Bundle, which means nothing in other Bundles.  So references are resolved
within the bundle, before its entries are taken apart, and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fields that are read; all others are skipped.
BUNDLE = """resourceType string, entry array<struct<fullUrl: string, resource: struct<
    resourceType: string, identifier: array<struct<system: string, value: string>>,
    code: struct<coding: array<struct<code: string>>, text: string>,
    subject: struct<reference: string, identifier: struct<value: string>>,
    valueQuantity: struct<value: string>, valueString: string,
    effectiveDateTime: string, issued: string, referenceRange: array<struct<text: string>>>>>"""
# Values that are numbers are quoted before parsing, which would drop the last digit of 7.20.  A
# text can't hold this pattern, as its own quotes are escaped.
NUMBER_VALUE = r'("value"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
# Identifier systems of a patient: the record's id and the medical record number.
PATIENT_ID, RECORD_NUMBER = "urn:caremetrics:patient_id", "urn:caremetrics:mrn"
WITH_ZONE = r"(Z|[+-]\d\d:\d\d)$"


def _utc(text: Column) -> Column:
    """A FHIR time as wall-clock time in UTC; a time without a zone is in UTC, and a date alone is its midnight."""
    full = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).when(text.rlike(WITH_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    micros = F.unix_micros(full.try_cast("timestamp"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)"))


def _identifier(resource: Column, system: str) -> Column:
    return F.get(F.filter(resource["identifier"], lambda i: i["system"] == system), F.lit(0))["value"]


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Lab results of all bundles under `path`, each with the `patient_id` and `mrn` of its own patient.

    A subject without an entry in its bundle gives its identifier as `patient_id` and no `mrn`.
    Absent fields are NULL.  Lines that are no Bundle, and other resources, are skipped.
    """
    entries = (spark.read.text(path).select(F.from_json(F.regexp_replace("value", NUMBER_VALUE, '$1"$2"'), BUNDLE).alias("bundle"))
               .where("bundle.resourceType = 'Bundle'").select(F.coalesce("bundle.entry", F.array()).alias("entry")))

    def of_type(kind: str) -> Column:
        return F.filter("entry", lambda e: e["resource"]["resourceType"] == kind)
    patients = F.map_from_entries(F.transform(of_type("Patient"), lambda e: F.struct(e["fullUrl"], F.struct(
        _identifier(e["resource"], PATIENT_ID).alias("patient_id"), _identifier(e["resource"], RECORD_NUMBER).alias("mrn")))))
    observed = (entries.select(of_type("Observation")["resource"].alias("observations"), patients.alias("patients"))
                .select(F.inline(F.transform("observations", lambda o: F.struct(
                    o.alias("o"), F.try_element_at("patients", o["subject"]["reference"]).alias("patient"))))))
    o = F.col("o")
    return observed.select(
        F.get(o["identifier"], F.lit(0))["value"].alias("lab_result_id"),
        F.coalesce(F.col("patient.patient_id"), o["subject"]["identifier"]["value"]).alias("patient_id"), F.col("patient.mrn").alias("mrn"),
        F.get(o["code"]["coding"], F.lit(0))["code"].alias("lab_code"), o["code"]["text"].alias("lab_name"),
        F.coalesce(o["valueQuantity"]["value"], o["valueString"]).alias("result_value"), _utc(o["effectiveDateTime"]).alias("result_date"),
        F.get(o["referenceRange"], F.lit(0))["text"].alias("reference_range"), _utc(o["issued"]).alias("created_at"))


def ingest_observations(spark: SparkSession, path: str, store, table: str = "lab_results") -> DataFrame:
    """Store the lab results of all bundles under `path`; returns them with the record numbers of their patients."""
    found = read_observations(spark, path)
    store.replace(table, found)
    return store.read(table)
