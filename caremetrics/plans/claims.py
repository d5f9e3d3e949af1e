"""Claims analytics: header/line reconciliation, resubmissions, monthly totals, cohorts.

Repeated deliveries of a row are collapsed on the columns a job reads together with the
row's key, which keeps the deduplicating shuffle narrow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.functions import codes
from caremetrics.functions.dates import date_lit
from caremetrics.functions.text import starts_with_any
from caremetrics.operators.joins import join_null_safe
from caremetrics.operators.latest import latest_per_key
from caremetrics.plans.enrollment import member_months
from caremetrics.plans.evidence import diabetes_cohort


def claim_line_reconciliation(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Header total charges against the exact sum of the claim's distinct service lines."""
    headers = (claims.select("claim_id", "total_charges").distinct()
               .groupBy("claim_id").agg(F.max("total_charges").alias("total_charges")))
    per_claim = (lines.where(F.col("claim_id").isNotNull())
                 .select("line_item_id", "claim_id", "total_charge").distinct()
                 .groupBy("claim_id")
                 .agg(F.count_distinct("line_item_id").alias("line_count"),
                      F.sum("total_charge").alias("line_total")))
    j = headers.join(per_claim, "claim_id", "left")
    diff = F.col("total_charges") - F.col("line_total")
    return j.select(
        "claim_id", F.col("total_charges").cast("decimal(10,2)"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.col("line_total").cast("decimal(20,2)"),
        diff.cast("decimal(21,2)").alias("difference"),
        F.coalesce(diff == 0, F.lit(False)).alias("matched"))


def claim_resubmissions(claims: DataFrame) -> DataFrame:
    """Claim numbers under two or more claim ids, with the latest submission's outcome."""
    rows = (claims.where(F.col("claim_number").isNotNull())
            .select("claim_number", "claim_id", "created_at", "status", "total_paid").distinct())
    latest = latest_per_key(rows, ["claim_number"], ["created_at", "claim_id"], ["status", "total_paid"])
    counts = rows.groupBy("claim_number").agg(F.count_distinct("claim_id").alias("submissions"))
    return (counts.where(F.col("submissions") >= 2).join(latest, "claim_number")
            .select("claim_number", F.col("submissions").cast("long"),
                    F.col("claim_id").alias("latest_claim_id"),
                    F.col("status").alias("latest_status"),
                    F.col("total_paid").cast("decimal(10,2)").alias("latest_total_paid")))


def claims_monthly_summary(claims: DataFrame) -> DataFrame:
    """Claim counts and exact charge and payment sums by month, claim type and status."""
    rows = claims.select("claim_id", "service_date", "claim_type", "status",
                         "total_charges", "total_paid").distinct()
    return (rows.groupBy(F.trunc("service_date", "month").alias("service_month"),
                         "claim_type", "status")
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 F.sum("total_charges").cast("decimal(20,2)").alias("total_charges"),
                 F.sum("total_paid").cast("decimal(20,2)").alias("total_paid")))


def diabetes_cohort_all_sources(diagnoses: DataFrame, claims: DataFrame,
                                lines: DataFrame) -> DataFrame:
    """Diabetic patients found in clinical diagnoses, in claim lines, or both."""
    ehr = diabetes_cohort(diagnoses).withColumn("in_ehr", F.lit(True))
    diabetic_claims = (lines.where(starts_with_any(F.col("diagnosis_code"), codes.DIABETES_PREFIXES))
                       .where(F.col("claim_id").isNotNull()).select("claim_id").distinct())
    from_claims = (claims.where(F.col("patient_id").isNotNull())
                   .join(diabetic_claims, "claim_id", "left_semi")
                   .select("patient_id").distinct().withColumn("in_claims", F.lit(True)))
    return (ehr.join(from_claims, "patient_id", "full")
            .select("patient_id", F.coalesce("in_ehr", F.lit(False)).alias("in_ehr"),
                    F.coalesce("in_claims", F.lit(False)).alias("in_claims")))


def payer_cost_per_member_month(claims: DataFrame, rosters: DataFrame, first: date, last: date) -> DataFrame:
    """Members, their claims and the amount paid per member, for each payer and month.

    A claim counts for every payer that covers its patient on the day of service, once each.
    It meets the patient's coverage by month, so a patient's rows are split by month and
    a claim meets one row per payer.
    """
    covered = member_months(rosters, first, last)
    members = covered.groupBy("payer_id", "month").agg(F.count(F.lit(1)).alias("members"))
    dated = (claims.where(F.col("service_date").between(date_lit(first.replace(day=1)), F.last_day(date_lit(last))))
             .where("patient_id IS NOT NULL").select("claim_id", "patient_id", "service_date", "total_paid")
             .dropDuplicates(["claim_id"]).withColumn("month", F.trunc("service_date", "month")))
    day = F.expr("shiftright(days, dayofmonth(service_date) - 1) & 1") == 1
    costs = (dated.join(covered, ["patient_id", "month"]).where(day).groupBy("payer_id", "month")
             .agg(F.count(F.lit(1)).alias("claim_count"), F.sum("total_paid").alias("total_paid")))
    paid = F.coalesce("total_paid", F.lit(0)).cast("decimal(20,2)")
    return join_null_safe(members, costs, ["payer_id", "month"], "left").select(
        "payer_id", "month", "members", F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        paid.alias("total_paid"), (paid.cast("double") / F.col("members")).alias("paid_per_member"))
