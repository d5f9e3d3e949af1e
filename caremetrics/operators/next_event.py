"""Joining each row to the next event of its key, with a bound in time of its own.

A join on the key with a condition on the time would pair every row with all later events
before it keeps one.  Here rows and events of one key and day are merged in order of time, and
a running "last seen", read backwards, gives each row the event that follows it.  Where the day
has no more events, the first event of a later day is taken, from a table with one row per key
and day.  So no pairs are formed, and a key with very many events is split by its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.operators.joins import join_null_safe


def join_next_event(rows: DataFrame, at: Column, events: DataFrame, keys: Sequence[str], time: str, event_id: str,
                    own_id: Column | None = None, name: str = "next") -> DataFrame:
    """`rows` with `name`, a struct (time, event id) of the key's earliest event at or after `at`.

    Events at one time follow by id.  `own_id` names an event that does not count for the
    row, such as the row itself.  `name` is NULL where no event follows.  Events need a
    time; a NULL key is a key like any other.  A row without a time has no next event.
    """
    keys = list(keys)
    event = F.struct(F.col(time), F.col(event_id))
    happened = events.where(F.col(time).isNotNull()).select(
        *keys, F.to_date(time).alias("_day"), F.col(time).alias("_at"), event.alias("_event"))
    asked = rows.select(*keys, F.to_date(at).alias("_day"), at.alias("_at"),
                        (F.lit(None) if own_id is None else own_id).cast(events.schema[event_id].dataType).alias("_own"),
                        F.struct(*rows.columns).alias("_row"))
    # First event of every later day, also for days that only have rows.
    firsts = (happened.select(*keys, "_day", "_event").unionByName(asked.select(*keys, "_day"), allowMissingColumns=True)
              .groupBy(*keys, "_day").agg(F.min("_event").alias("_event")))
    before = Window.unboundedPreceding
    later = firsts.select(*keys, "_day", F.last("_event", True).over(
        Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(before, -1)).alias("_later"))
    backwards = Window.partitionBy(*keys, "_day").orderBy(F.desc("_at"), F.col("_event").desc_nulls_last())
    merged = happened.unionByName(asked, allowMissingColumns=True)
    following = F.last("_event", True).over(backwards.rowsBetween(before, -1))
    seen = F.when(F.col("_event").isNotNull(), F.struct(F.col("_event").alias("first"), following.alias("second")))
    found = (merged.withColumn("_seen", seen).withColumn("_seen", F.last("_seen", True).over(backwards.rowsBetween(before, 0)))
             .where("_row IS NOT NULL"))
    own = F.coalesce(F.col(f"_seen.first.{event_id}") == F.col("_own"), F.lit(False))
    next_ = F.coalesce(F.when(own, F.col("_seen.second")).otherwise(F.col("_seen.first")), F.col("_later"))
    return (join_null_safe(found, later, [*keys, "_day"])
            .select("_row.*", F.when(F.col("_at").isNotNull(), next_).alias(name)))
