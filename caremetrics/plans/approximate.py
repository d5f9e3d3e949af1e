"""Population statistics for which an estimate is enough.

Percentiles come from mergeable sketches and counts from partial aggregates, so a facility
or year that holds a third of the rows costs each task little more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.functions.text import plain_number
from caremetrics.plans.evidence import is_a1c_lab

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Quantile sketch accuracy: the rank error is at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_facility_month(encounters: DataFrame) -> DataFrame:
    """Distinct patients per facility and month of admission; an unknown month is a group too.

    The counts are exact.  A sketch would be off by whole patients in the many small groups,
    and saves little: each task sends a patient once per facility and month.
    """
    return encounters.groupBy(F.trunc("admission_date", "month").alias("month"), "facility_id").agg(
        F.count_distinct("patient_id").cast("double").alias("patients_estimate"),
        F.count(F.lit(1)).alias("encounters"))


def approx_a1c_quantiles(lab_results: DataFrame, quantiles=QUANTILES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    values = (lab_results.where(is_a1c_lab() & F.col("result_date").isNotNull())
              .select(F.year("result_date").alias("result_year"),
                      plain_number(F.col("result_value")).alias("_v"))
              .where(F.col("_v").isNotNull()))
    per_year = values.groupBy("result_year").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_year.select(
        "result_year", "value_count",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value")))
    ).select(F.col("result_year").cast("int"), F.col("q").cast("double"), "value_count",
             F.col("value").cast("double"))


def approx_top_diagnosis_codes(diagnoses: DataFrame, top: int = 20, share: float = 0.02) -> DataFrame:
    """The most frequent codes per year with their counts: `top` of them, and all others with at least `share` of the rows.

    Counting per (year, code) is a partial aggregate whose result has one row per code and
    year, far smaller than any sketch would need to be accurate to 0.5%, so the counts
    are exact; the per-year rank filter is planned with a per-task limit.
    """
    counts = (diagnoses.where(F.col("diagnosis_code").isNotNull() & F.col("diagnosis_date").isNotNull())
              .groupBy(F.year("diagnosis_date").alias("diagnosis_year"), "diagnosis_code")
              .agg(F.count(F.lit(1)).alias("_n")))
    totals = counts.groupBy("diagnosis_year").agg(F.sum("_n").alias("_total"))
    w = Window.partitionBy("diagnosis_year").orderBy(F.col("_n").desc(), F.col("diagnosis_code").asc())
    # No more than 1 / share codes can have that share.
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max(top, int(1 / share)))
    return (ranked.join(totals, "diagnosis_year").where((F.col("rank") <= top) | (F.col("_n") >= share * F.col("_total")))
            .select(F.col("diagnosis_year").cast("int"), F.col("rank").cast("int"), "diagnosis_code",
                    F.col("_n").cast("double").alias("count_estimate")))
