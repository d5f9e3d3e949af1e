"""Payer enrolment: coverage on a date, merged continuous spans and cross-payer overlaps.

Open spans (NULL termination_date) are unbounded; reversed spans are left out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.functions.dates import as_date, date_lit
from caremetrics.operators.joins import join_null_safe
from caremetrics.operators.latest import latest_per_key
from caremetrics.operators.ordering import with_group_position

# Stand-in end for open spans in comparisons; never part of a result.
OPEN_END = date(9999, 12, 31)


def covering(rosters: DataFrame, as_of) -> DataFrame:
    """Roster rows of known patients in force on `as_of`."""
    d = date_lit(as_of)
    return rosters.where(F.col("patient_id").isNotNull() & (F.col("effective_date") <= d)
                         & (F.col("termination_date").isNull() | (F.col("termination_date") >= d)))


def active_enrollment_on_date(rosters: DataFrame, as_of) -> DataFrame:
    rows = covering(rosters, as_date(as_of)).select(
        "patient_id", "payer_id", "roster_id", "effective_date", "plan_type", "member_id").distinct()
    latest = latest_per_key(rows, ["patient_id", "payer_id"], ["effective_date", "roster_id"],
                            ["plan_type", "member_id"])
    counts = rows.groupBy("patient_id", "payer_id").agg(F.count_distinct("roster_id").alias("span_count"))
    return join_null_safe(counts, latest, ["patient_id", "payer_id"]).select(
        "patient_id", "payer_id", F.col("span_count").cast("long"),
        "effective_date", "plan_type", "member_id")


def clean_spans(rosters: DataFrame) -> DataFrame:
    """Distinct spans of known patients that start on a date and do not end before it."""
    return (rosters.where(F.col("patient_id").isNotNull() & F.col("effective_date").isNotNull())
            .where(F.col("termination_date").isNull()
                   | (F.col("termination_date") >= F.col("effective_date")))
            .select("roster_id", "patient_id", "payer_id", "effective_date", "termination_date")
            .distinct()
            .withColumn("_end", F.coalesce(F.col("termination_date"), date_lit(OPEN_END))))


def enrollment_spans_merged(rosters: DataFrame) -> DataFrame:
    """Per patient and payer, overlapping or adjoining spans joined into continuous spans.

    Coverage is a running count of spans in force: +1 on a span's first day, -1 on the day
    after its last.  A merged span is a maximal run of days with the count above zero, so
    overlapping and adjoining spans fall into one run.  The deltas are summed per key and
    day first (a partial aggregate), so the ordered running sum reads at most one row per
    calendar day and key, however many spans a key holds.
    """
    keys = ["patient_id", "payer_id"]
    spans = clean_spans(rosters)
    deltas = (spans.select(*keys, F.col("effective_date").alias("_day"), F.lit(1).alias("_d"))
              .unionByName(spans.where(F.col("termination_date").isNotNull())
                           .select(*keys, F.date_add("termination_date", 1).alias("_day"),
                                   F.lit(-1).alias("_d"))))
    per_day = deltas.groupBy(*keys, "_day").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    level = per_day.withColumn("_level", F.sum("_d").over(w))
    starts = F.when((F.col("_level") > 0) & (F.col("_level") - F.col("_d") == 0), 1).otherwise(0)
    marked = level.withColumn("_island", F.sum(starts).over(w))
    islands = marked.groupBy(*keys, "_island").agg(
        F.min(F.when(F.col("_level") > 0, F.col("_day"))).alias("span_start"),
        F.min(F.when(F.col("_level") == 0, F.col("_day"))).alias("_exit"))
    # Each span belongs to the run holding its first day.
    membership = join_null_safe(
        spans.select(*keys, "roster_id", F.col("effective_date").alias("_day")),
        marked.select(*keys, "_day", "_island"), [*keys, "_day"])
    counts = membership.groupBy(*keys, "_island").agg(F.count_distinct("roster_id").alias("span_count"))
    return join_null_safe(islands.where(F.col("span_start").isNotNull()), counts, [*keys, "_island"]).select(
        *keys, "span_start", F.date_sub("_exit", 1).alias("span_end"), F.col("span_count").cast("long"))


def _started_by(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """(patient_id, payer_id, _t, _n): how many of the pair's spans start on or before each day asked for.

    Starts and questions are first collapsed per pair and day, so the ordered running count
    reads at most two rows per calendar day and pair.
    """
    keys = ["patient_id", "payer_id"]
    starts = spans.groupBy(*keys, F.col("effective_date").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    questions = asked.select(*keys, "_t").distinct().withColumns({"_n": F.lit(0), "_asked": F.lit(True)})
    w = Window.partitionBy(*keys).orderBy("_t", F.col("_asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = starts.unionByName(questions, allowMissingColumns=True).withColumn("_n", F.sum("_n").over(w))
    return counted.where("_asked").drop("_asked")


def enrollment_overlap_conflicts(rosters: DataFrame) -> DataFrame:
    """Pairs of one patient's spans with different payers that share at least one day.

    Every overlapping pair has one span starting inside the other.  Spans are numbered per
    patient and payer by start, so the spans of another payer that start inside a span form one
    contiguous run of numbers; each span is paired only with those runs.  Spans of one payer
    never meet, and a patient with one payer leaves at once.
    """
    spans = clean_spans(rosters)
    payers = (spans.groupBy("patient_id").agg(F.collect_set(F.struct("payer_id")).alias("_payers"))
              .where(F.size("_payers") > 1))
    numbered = with_group_position(spans.join(payers, "patient_id"), ["patient_id", "payer_id"],
                                   [F.col("effective_date"), F.col("roster_id")], "_rank").checkpoint()
    span = F.struct("roster_id", "payer_id", "effective_date", "termination_date")
    own = F.struct("payer_id")
    facing = (numbered.select("patient_id", span.alias("_a"), own.alias("_own"), "_end",
                              F.explode(F.filter("_payers", lambda p: p != own)).alias("_other"))
              # Of two spans that start on one day, only the one of the lesser payer looks for the other.
              .select("patient_id", F.col("_other.payer_id").alias("payer_id"), "_a", "_end",
                      F.when(F.col("_own") < F.col("_other"), F.date_sub("_a.effective_date", 1))
                      .otherwise(F.col("_a.effective_date")).alias("_before")))
    asked = facing.select("patient_id", "payer_id", F.explode(F.array("_before", "_end")).alias("_t"))
    # Written first, so that Spark can split the spans of a patient that share one end.
    counts = _started_by(numbered, asked).checkpoint()
    keys = ["patient_id", "payer_id"]
    first = join_null_safe(facing, counts.withColumnsRenamed({"_t": "_before", "_n": "_first"}), [*keys, "_before"])
    last = join_null_safe(first, counts.withColumnsRenamed({"_t": "_end", "_n": "_last"}), [*keys, "_end"])
    runs = last.where("_first < _last").select(*keys, "_a", F.explode(F.sequence(F.col("_first") + 1, F.col("_last"))).alias("_rank"))
    pairs = join_null_safe(runs, numbered.select(*keys, "_rank", span.alias("_b")), [*keys, "_rank"])
    in_order = F.col("_a.roster_id") < F.col("_b.roster_id")
    a = F.when(in_order, F.col("_a")).otherwise(F.col("_b"))
    b = F.when(in_order, F.col("_b")).otherwise(F.col("_a"))
    return pairs.select(
        a["roster_id"].alias("roster_id_a"), b["roster_id"].alias("roster_id_b"), "patient_id",
        a["payer_id"].alias("payer_id_a"), b["payer_id"].alias("payer_id_b"),
        F.greatest(a["effective_date"], b["effective_date"]).alias("overlap_start"),
        # The earlier end; NULL only when both spans are open.
        F.least(a["termination_date"], b["termination_date"]).alias("overlap_end")).distinct()


def member_months(rosters: DataFrame, first: date, last: date) -> DataFrame:
    """(patient_id, payer_id, month, days): one row per member and calendar month with a covered day.

    `days` has bit d - 1 set when the member is covered on day d, so spans that overlap merge
    without listing their days.  `first` and `last` are days of the first and last month.
    """
    begin, end = date_lit(first.replace(day=1)), F.last_day(date_lit(last))
    months = (clean_spans(rosters).where((F.col("effective_date") <= end) & (F.col("_end") >= begin))
              .select("patient_id", "payer_id", F.greatest("effective_date", begin).alias("_from"), F.least("_end", end).alias("_to")).distinct()
              .select("*", F.explode(F.sequence(F.trunc("_from", "month"), "_to", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    before = F.when(F.col("_from") > F.col("month"), F.dayofmonth("_from") - 1).otherwise(0)
    until = F.dayofmonth(F.least("_to", F.last_day("month")))
    days = F.expr("shiftleft(1L, _until) - shiftleft(1L, _before)")
    return (months.withColumns({"_before": before, "_until": until}).groupBy("patient_id", "payer_id", "month")
            .agg(F.bit_or(days).alias("days")))


def continuous_enrollment(rosters: DataFrame, year: int, gap_days: int = 45) -> DataFrame:
    """Members of each payer in a year, with their covered days and the gaps between them.

    `continuous` says that there was at most one gap, of at most `gap_days` days, and that the
    member was covered on 31 December.  Gaps at the start and end of the year count with their
    days in it.
    """
    first, last = date_lit(date(year, 1, 1)), date_lit(date(year, 12, 31))
    keys = ["patient_id", "payer_id"]
    spans = (enrollment_spans_merged(rosters)
             .select(*keys, F.greatest("span_start", first).alias("start"), F.least(F.coalesce("span_end", last), last).alias("end"))
             .where("start <= end"))
    # Merged spans do not touch, so before each but a first on 1 January lies one gap.
    before = F.lag("end").over(Window.partitionBy(*keys).orderBy("start"))
    gap = F.date_diff("start", F.coalesce(before, F.date_sub(first, 1))) - 1
    members = spans.withColumn("gap", gap).groupBy(*keys).agg(
        F.sum(F.date_diff("end", "start") + 1).alias("enrolled_days"), F.count_if(F.col("gap") > 0).alias("gaps"),
        F.max("gap").alias("longest"), F.date_diff(last, F.max("end")).alias("final_gap"))
    gap_count = (F.col("gaps") + F.when(F.col("final_gap") > 0, 1).otherwise(0)).cast("int")
    longest = F.greatest("longest", "final_gap")
    return members.select(*keys, F.col("enrolled_days").cast("int"), gap_count.alias("gap_count"), longest.alias("longest_gap"),
                          ((gap_count <= 1) & (longest <= gap_days) & (F.col("final_gap") == 0)).alias("continuous"))
