"""One record per person: duplicate patient records are merged and their events moved.

Only records that give up their id matter to the event tables.  They are few, so the table of old
and new ids is normally broadcast, and an event row moves once, when repeats are collapsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.joins import small_enough_to_broadcast
from caremetrics.plans.identity import patient_identity_clusters
from caremetrics.sources.schemas import PATIENTS, TABLES
from caremetrics.sources.store import TableStore

# Which record became part of which: (patient_id, merged_into).
MERGED_IDS = "merged_patient_ids"
EVENT_TABLES = tuple(s for s in TABLES if s is not PATIENTS and "patient_id" in s.column_names)
BROADCAST_IDS = 1_000_000


def merge_records(patients: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per person with `record_count`; `ids` holds each record's (patient_id, merged_into).

    Every column takes the value of the record updated last that has one; `created_at` is the
    earliest.
    """
    def newest(column: str):
        version = F.struct(F.col("updated_at").alias("at"), F.col("patient_id").alias("id"), F.col(column).alias("value"))
        return F.max(F.when(F.col(column).isNotNull(), version))["value"].alias(column)
    columns = [c for c in PATIENTS.column_names if c not in ("patient_id", "created_at")]
    merged = (patients.distinct().join(ids, "patient_id").groupBy(F.col("merged_into").alias("id"))
              .agg(F.min("created_at").alias("created_at"), *map(newest, columns), F.count(F.lit(1)).alias("record_count")))
    return merged.withColumnRenamed("id", "patient_id").select(*PATIENTS.column_names, "record_count")


def move_events(events: DataFrame, ids: DataFrame) -> DataFrame:
    """`events` with the ids of merged records replaced; other ids stay, and repeated rows count once."""
    moved = ids.where("patient_id <> merged_into")
    if small_enough_to_broadcast(moved, BROADCAST_IDS):
        moved = F.broadcast(moved)
    return (events.join(moved, "patient_id", "left")
            .withColumn("patient_id", F.coalesce("merged_into", "patient_id")).select(*events.columns).distinct())


def patient_record_merge(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Publish the merged patients, their events and the table of ids; return the patients with `event_count`."""
    patients = tables["patients"]
    store.replace(MERGED_IDS, patient_identity_clusters(patients).select("patient_id", F.col("cluster_id").alias("merged_into")))
    ids = store.read(MERGED_IDS)
    store.replace("patients", merge_records(patients, ids))
    counts = []
    for s in EVENT_TABLES:
        store.replace(s.name, move_events(tables[s.name], ids))
        counts.append(store.read(s.name).groupBy("patient_id").agg(F.count(F.lit(1)).alias("event_count")))
    events = reduce(DataFrame.unionByName, counts).groupBy("patient_id").agg(F.sum("event_count").alias("event_count"))
    return (store.read("patients").join(events, "patient_id", "left")
            .withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("long")))
