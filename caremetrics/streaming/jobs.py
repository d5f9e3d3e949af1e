"""Streaming jobs: deduplicated ingest, latest A1c, hourly admissions, claim status, DQ counters.

Each job reads Parquet extract files from a folder as they arrive (oldest first; all that
are there, or `files_per_batch`, per micro-batch), keeps its progress and state in `checkpoint`, and
writes to `sink`.  Restarting a job with the same checkpoint resumes where it stopped.
`run_until_caught_up` processes everything available and stops, for scheduled runs;
in continuous operation the same query runs with a processing-time trigger.

State per key lives in the state store (RocksDB is recommended for large state), keyed
and shuffled by the grouping key, so it is spread over the cluster.  None of the jobs uses
a watermark to drop late rows: late rows are part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremetrics.functions.dates import date_lit
from caremetrics.functions.text import CODE_FORMAT_PATTERN, plain_number
from caremetrics.operators.latest import latest_per_key
from caremetrics.plans.evidence import is_a1c_lab
from caremetrics.sources.schemas import CLAIMS, DIAGNOSES, ENCOUNTERS, LAB_RESULTS
from caremetrics.streaming.sinks import ChangeLog, merged_table


def source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, until_caught_up: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    query = w.start()
    if until_caught_up:
        query.awaitTermination()
    return query


# --- deduplicated lab ingest -----------------------------------------------------------------

def lab_results_stream_dedupe(spark: SparkSession, folder: str, checkpoint: str, sink: str,
                              files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    """Each lab result once in the sink, first delivery kept; late rows still added.

    The file sink commits each batch through its metadata log, so a restart neither loses
    nor repeats rows.
    """
    stream = source(spark, folder, LAB_RESULTS.schema, files_per_batch).dropDuplicates(["lab_result_id"])
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint,
         until_caught_up)
    return spark.read.parquet(sink)


# --- latest A1c per patient ------------------------------------------------------------------

LATEST_A1C = "latest_a1c"
LATEST_A1C_SCHEMA = T.StructType([LAB_RESULTS.schema[c] for c in ("patient_id", "result_date", "lab_result_id", "result_value")])


def latest_a1c(labs: DataFrame) -> DataFrame:
    rows = labs.where(is_a1c_lab() & F.col("patient_id").isNotNull() & F.col("result_date").isNotNull())
    return latest_per_key(rows, ["patient_id"], ["result_date", "lab_result_id"], ["result_value"])


def streaming_latest_a1c(spark: SparkSession, folder: str, checkpoint: str, sink: str,
                         files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    """Each patient's latest A1c result, merged into a stored table with one row per patient."""
    table = merged_table(spark, sink, LATEST_A1C, LATEST_A1C_SCHEMA, ["patient_id"], ["result_date", "lab_result_id"])

    def merge(batch: DataFrame, _: int) -> None:
        table.merge(latest_a1c(batch))
    _run(source(spark, folder, LAB_RESULTS.schema, files_per_batch).writeStream.foreachBatch(merge),
         checkpoint, until_caught_up)
    return table.read().select(
        "patient_id", "lab_result_id", "result_date", "result_value",
        plain_number(F.col("result_value")).alias("a1c_value"))


# --- hourly admissions ------------------------------------------------------------------------

ADMISSIONS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("facility_id", T.StringType()),
    T.StructField("admissions", T.LongType()), T.StructField("inpatient", T.LongType()),
    T.StructField("emergency", T.LongType()), T.StructField("outpatient", T.LongType()),
    T.StructField("other", T.LongType()),
])


def admissions_changes(stream: DataFrame) -> DataFrame:
    t = F.col("encounter_type")
    firsts = stream.dropDuplicates(["encounter_id"])
    return (firsts.groupBy(F.date_trunc("hour", "admission_date").cast("timestamp_ntz").alias("window_start"),
                           "facility_id")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count_if(t == "Inpatient").alias("inpatient"),
                 F.count_if(t == "Emergency").alias("emergency"),
                 F.count_if(t == "Outpatient").alias("outpatient"),
                 F.count_if(~F.coalesce(t.isin("Inpatient", "Emergency", "Outpatient"), F.lit(False)))
                  .alias("other")))


def streaming_admissions_hourly(spark: SparkSession, folder: str, checkpoint: str, sink: str,
                                files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    """Admissions per hour and facility; a late row updates its past hour.

    Encounters without an admission date are counted under a NULL hour.
    """
    changes = admissions_changes(source(spark, folder, ENCOUNTERS.schema, files_per_batch))
    # Counts of a window only grow, so its latest state is the one with most admissions.
    log = ChangeLog(spark, sink, ADMISSIONS_SCHEMA, ["window_start", "facility_id"], ["admissions"])
    _run(changes.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, until_caught_up)
    return log.read()


# --- current claim submission per claim number ---------------------------------------------------

CLAIM_STATUS = "claim_status"
CLAIM_STATUS_SCHEMA = T.StructType([CLAIMS.schema[c] for c in (
    "claim_number", "created_at", "claim_id", "status", "total_charges", "total_paid")])


def streaming_claims_status_upsert(spark: SparkSession, folder: str, checkpoint: str, sink: str,
                                   files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    """Current submission per claim number: the latest created_at, then the greater claim id."""
    order = ["created_at", "claim_id"]
    table = merged_table(spark, sink, CLAIM_STATUS, CLAIM_STATUS_SCHEMA, ["claim_number"], order)

    def merge(batch: DataFrame, _: int) -> None:
        latest = latest_per_key(batch.where(F.col("claim_number").isNotNull()), ["claim_number"], order,
                                ["status", "total_charges", "total_paid"])
        table.merge(latest)
    _run(source(spark, folder, CLAIMS.schema, files_per_batch).writeStream.foreachBatch(merge),
         checkpoint, until_caught_up)
    return table.read().select(
        "claim_number", "claim_id", "status", "total_charges", "total_paid", "created_at")


# --- running data-quality counters -----------------------------------------------------------------

DQ_ID_SCHEMA = T.StructType([
    T.StructField("diagnosis_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("null_patient_id", T.LongType()), T.StructField("null_encounter_id", T.LongType()),
    T.StructField("null_code", T.LongType()), T.StructField("bad_code_format", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])

LATE_AFTER_DAYS = 30


def dq_changes(stream: DataFrame) -> DataFrame:
    """Running counters per diagnosis id; summed over ids they give the table's counters."""
    code = F.col("diagnosis_code")
    late = (F.timestamp_diff("MICROSECOND", F.col("diagnosis_date"), F.col("created_at"))
            > LATE_AFTER_DAYS * 86_400_000_000)
    return stream.groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(F.col("encounter_id").isNull()).alias("null_encounter_id"),
        F.count_if(code.isNull()).alias("null_code"),
        F.count_if(code.isNotNull() & ~code.rlike(CODE_FORMAT_PATTERN)).alias("bad_code_format"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))


def streaming_dq_counts(spark: SparkSession, folder: str, checkpoint: str, sink: str,
                        files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    changes = dq_changes(source(spark, folder, DIAGNOSES.schema, files_per_batch))
    log = ChangeLog(spark, sink, DQ_ID_SCHEMA, ["diagnosis_id"], ["rows"])
    _run(changes.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, until_caught_up)
    return log.read().agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_seen"),
        F.count(F.lit(1)).alias("distinct_ids"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("null_patient_id", "null_encounter_id", "null_code", "bad_code_format", "late_rows")])


# --- claims standing in each status at the end of a month ---------------------------------------------

BACKLOG_SCHEMA = T.StructType([
    T.StructField("claim_number", T.StringType()), T.StructField("arrived", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("claim_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("total_charges", CLAIMS.schema["total_charges"].dataType),
])


def month_end_submissions(claims: DataFrame) -> DataFrame:
    """The last submission of each claim number in every month in which one arrived."""
    rows = claims.where("claim_number IS NOT NULL AND created_at IS NOT NULL").withColumn("arrived", F.trunc("created_at", "month"))
    return latest_per_key(rows, ["claim_number", "arrived"], ["created_at", "claim_id"], ["status", "total_charges"])


def claims_backlog(submissions: DataFrame, first, last) -> DataFrame:
    """(month, status, claim_count, total_charges) at the end of each month from `first` to `last`.

    A submission adds its claim to a status in the month it arrives, and the claim's next one takes it
    out again.  These changes are summed per month and status, and running totals over
    the months give the state, so no claim is listed for every month in which it stands.
    """
    begin, end = F.trunc(date_lit(first), "month"), F.trunc(date_lit(last), "month")
    following = F.lead("arrived").over(Window.partitionBy("claim_number").orderBy("arrived"))
    charges = F.coalesce("total_charges", F.lit(0)).cast("decimal(20,2)")
    changes = F.array(F.struct(F.greatest("arrived", begin).alias("month"), F.lit(1).alias("claims"), charges.alias("charges")),
                      F.struct(F.greatest("following", begin).alias("month"), F.lit(-1).alias("claims"), (-charges).cast("decimal(20,2)").alias("charges")))
    moved = (submissions.withColumn("following", following).select("status", "following", F.inline(changes))
             .where((F.col("month") <= end) & ((F.col("claims") > 0) | F.col("following").isNotNull()))
             .groupBy("status", "month").agg(F.sum("claims").alias("claims"), F.sum("charges").alias("charges")))
    by_month = Window.partitionBy("status").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    levels = moved.select("status", F.sum("claims").over(so_far).alias("claim_count"), F.sum("charges").over(so_far).alias("total_charges"), "month",
                          F.coalesce(F.add_months(F.lead("month").over(by_month), -1), end).alias("until"))
    return (levels.where("claim_count > 0")
            .select(F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "status",
                    F.col("claim_count").cast("long"), F.col("total_charges").cast("decimal(20,2)")))


def streaming_claims_backlog(spark: SparkSession, folder: str, checkpoint: str, sink: str, first="2019-01-01", last="2025-12-31",
                             files_per_batch: int | None = None, until_caught_up: bool = True) -> DataFrame:
    """Month-end state of the claims streamed so far: how many stand in each status, and their charges."""
    log = ChangeLog(spark, sink, BACKLOG_SCHEMA, ["claim_number", "arrived"], ["created_at", "claim_id"])
    _run(source(spark, folder, CLAIMS.schema, files_per_batch).writeStream.foreachBatch(
        lambda batch, epoch: log.write(month_end_submissions(batch).select(*BACKLOG_SCHEMA.names), epoch)), checkpoint, until_caught_up)
    return claims_backlog(log.read(), first, last)
