"""Results do not depend on row order, partitioning or the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from caremetrics.plans.measures import build_measures
from caremetrics.plans.reports import measure_summary
from caremetrics.sources.tables import RawTables

AS_OF = "2025-12-31"


def _summary(tables):
    built = build_measures(tables["patients"], tables["encounters"], tables["diagnoses"],
                           tables["patient_procedures"], tables["lab_results"], AS_OF)
    return sorted(tuple(r) for r in measure_summary(built, AS_OF).collect())


def test_summary_ignores_order_partitions_and_time_zone(spark, sf01):
    raw = RawTables(spark, sf01).all()
    base = _summary(raw)
    shuffled = {k: v.repartition(5).orderBy(F.rand(seed=1)) for k, v in raw.items()}
    assert _summary(shuffled) == base
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _summary(raw) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_row_per_subject(spark, sf01):
    raw = RawTables(spark, sf01).all()
    built = build_measures(raw["patients"], raw["encounters"], raw["diagnoses"],
                           raw["patient_procedures"], raw["lab_results"], AS_OF)
    for df, key in ((built.diabetes_a1c, "patient_id"), (built.breast_cancer_screening, "patient_id"),
                    (built.surgical_deaths, "encounter_id")):
        assert df.count() == df.select(key).distinct().count()
        assert df.where(F.col("numerator") > F.col("denominator")).count() == 0
