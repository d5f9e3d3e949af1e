"""Patient record linkage: records sharing an identifier form one person cluster.

Records are linked through keys (the medical record number; the birth date with the
case-folded, trimmed first and last name), never pairwise: every record is linked to the
smallest record id of each of its keys.  The clusters are the connected components of these
links, however long a chain of records is.  The smallest id of each key is written before it
is joined back, so Spark can split the records of a key that very many of them carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.operators.components import connected_components
from caremetrics.operators.skew import DEFAULT_HOT_ROWS, join_skew_aware
from caremetrics.session import checkpoint_dir


def identity_keys(patients: DataFrame) -> DataFrame:
    """(patient_id, link_key) edges: one per identifier a record carries."""
    def norm(c):
        return F.lower(F.trim(F.col(c)))
    by_mrn = patients.where(F.col("mrn").isNotNull()).select(
        "patient_id", F.concat(F.lit("mrn\u0001"), F.col("mrn")).alias("link_key"))
    named = (F.col("date_of_birth").isNotNull() & F.col("first_name").isNotNull()
             & F.col("last_name").isNotNull())
    by_name = patients.where(named).select(
        "patient_id", F.concat_ws("\u0001", F.lit("person"), F.col("date_of_birth").cast("string"),
                                  norm("first_name"), norm("last_name")).alias("link_key"))
    return by_mrn.unionByName(by_name).distinct()


def patient_identity_clusters(patients: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(patient_id, cluster_id, cluster_size); a cluster is named by its smallest record id."""
    checkpoint_dir(patients.sparkSession)
    keys = identity_keys(patients).checkpoint()
    first = keys.groupBy("link_key").agg(F.min("patient_id").alias("first")).checkpoint()
    clusters = connected_components(keys.join(first, "link_key"), "patient_id", "first")
    labels = (patients.select("patient_id").distinct()
              .join(clusters.withColumnRenamed("node", "patient_id"), "patient_id", "left")
              .select("patient_id", F.coalesce("component", "patient_id").alias("label")).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    # One cluster may hold a large share of all records; its rows join its size by broadcast.
    return join_skew_aware(labels, sizes, "label", hot_rows=hot_rows).select(
        "patient_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long"))
