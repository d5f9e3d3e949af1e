"""Measures per provider: every patient is attributed to the provider they see most."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import as_date, ntz_lit, years_before
from caremetrics.functions.rates import rate_percent
from caremetrics.operators.joins import join_null_safe
from caremetrics.plans.utilization import distinct_encounters


def patient_providers(encounters: DataFrame, as_of, lookback_years: int = 2) -> DataFrame:
    """(patient_id, provider_id): who had most of a patient's outpatient visits in the years up to `as_of`.

    Ties go to the provider seen last, then to the lesser id.  Visits are counted per patient
    and provider before a patient's providers are compared.
    """
    day = as_date(as_of)
    admitted = F.col("admission_date")
    visits = distinct_encounters(encounters.where(
        (F.col("encounter_type") == codes.OUTPATIENT) & F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()
        & (admitted >= ntz_lit(years_before(day, lookback_years))) & (admitted < ntz_lit(day) + F.make_dt_interval(F.lit(1)))))
    counts = visits.groupBy("patient_id", "provider_id").agg(F.count(F.lit(1)).alias("visits"), F.max("admission_date").alias("latest"))
    # The greatest count and latest visit win, and of equal ones the least id, so the order is reversed.
    age = F.timestamp_diff("MICROSECOND", F.col("latest"), ntz_lit("9999-12-31"))
    best = F.min(F.struct((-F.col("visits")).alias("fewer"), age.alias("age"), "provider_id"))
    return counts.groupBy("patient_id").agg(best["provider_id"].alias("provider_id"))


def provider_scorecard(measures: dict[str, DataFrame], providers: DataFrame) -> DataFrame:
    """Totals, rate and rank of every provider on each measure of patients.

    Patients without a provider stand under NULL, which has no rank.  Ranks follow from the number
    of providers at each different ratio, so no task orders all providers.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(id_).alias("measure_id"), "patient_id", "denominator", "numerator")
                                          for id_, df in measures.items()])
    totals = (rows.join(providers, "patient_id", "left").groupBy("measure_id", "provider_id")
              .agg(F.sum("denominator").cast("long").alias("denominator"), F.sum("numerator").cast("long").alias("numerator"))
              .withColumn("ratio", F.when(F.col("provider_id").isNotNull(), F.col("numerator") / F.col("denominator"))))
    better = Window.partitionBy("measure_id").orderBy(F.desc("ratio")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (totals.where("ratio IS NOT NULL").groupBy("measure_id", "ratio").agg(F.count(F.lit(1)).alias("providers"))
             .select("measure_id", "ratio", (F.coalesce(F.sum("providers").over(better), F.lit(0)) + 1).alias("provider_rank")))
    return join_null_safe(totals, ranks, ["measure_id", "ratio"], "left").select(
        "measure_id", "provider_id", "denominator", "numerator", rate_percent(F.col("numerator"), F.col("denominator")).alias("rate"),
        F.col("provider_rank").cast("long"))
