"""Service lines from X12 837 claim files.

An 837 file is one line of text: segments end with `~`, their elements are separated by `*`
and the components of an element by `:`.  A claim opens with a CLM segment, and its service
lines follow, each opened by LX.  Values of the claim stand only in its CLM.

Files are read with the start of a claim as the separator of records, so Spark splits a large
file between tasks as it splits text into lines, and a record holds one claim with all its
lines, also where the file was split.  Nothing has to be carried from record to record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Before the first claim of a file stands its envelope, which opens with this segment of fixed width.
ENVELOPE = r"^\s*ISA\*.{2}\*.{10}\*.{2}\*.{10}\*.{2}\*.{15}\*.{2}\*.{15}\*"


def _element(segment: Column, place: int) -> Column:
    """An element of a segment, or of a composite element; NULL when empty or absent."""
    return F.nullif(F.get(segment, F.lit(place)), F.lit(""))


def _segment(segments: Column, start: str) -> Column:
    """Elements of the first segment that begins with `start`."""
    return F.split(F.get(F.filter(segments, lambda s: s.startswith(start)), F.lit(0)), r"\*")


def read_service_lines(spark: SparkSession, path: str, segment_end: str = "~") -> DataFrame:
    """Typed service lines of all 837 files under `path`, each with its claim's id and charges.

    Elements keep their blanks; empty ones are NULL, as are numbers and dates that cannot be
    read.  `segment_end` is `~` and what follows it, where a sender adds line breaks.
    Segments other than CLM, LX, SV1, the service date (DTP 472) and the line's control
    number (REF 6R) are skipped.
    """
    records = spark.read.option("lineSep", f"{segment_end}CLM*").text(path).where(~F.col("value").rlike(ENVELOPE))
    end = segment_end.replace("~", r"\~")
    lines = F.split("value", f"{end}LX\\*")
    claim = F.split(F.split(F.get(lines, F.lit(0)), end)[0], r"\*")
    parsed = records.select(_element(claim, 0).alias("claim_id"), _element(claim, 1).alias("claim_charges"),
                            F.explode(F.slice(lines, 2, F.size(lines))).alias("line"))
    segments = F.split("line", end)
    found = parsed.select("claim_id", "claim_charges", F.get(segments, F.lit(0)).alias("number"), _segment(segments, "SV1*").alias("service"),
                          _segment(segments, "DTP*472*D8*").alias("date"), _segment(segments, "REF*6R*").alias("reference"))
    return found.select(
        _element(F.col("reference"), 2).alias("line_item_id"), "claim_id",
        F.col("claim_charges").try_cast("decimal(10,2)").alias("claim_charges"),
        F.split("number", r"\*")[0].try_cast("int").alias("line_number"),
        _element(F.split(_element(F.col("service"), 1), ":"), 1).alias("procedure_code"),
        F.to_date(F.try_to_timestamp(_element(F.col("date"), 3), F.lit("yyyyMMdd"))).alias("service_date"),
        _element(F.col("service"), 4).try_cast("int").alias("units"),
        _element(F.col("service"), 2).try_cast("decimal(10,2)").alias("total_charge"))
