"""Order statistics that stay exact without holding a whole group in one task.

`exact_median` first brackets each group's median with a mergeable quantile sketch
(percentile_approx, computed partially in every map task), then ranks only the distinct
values inside the bracket, each with its number of rows.  With sketch accuracy A the bracket
spans about 4/A of a group's ranks, so even a group with a third of the table leaves only a
thin band to sort, and a value that very many rows share counts as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremetrics.operators.joins import join_null_safe

DEFAULT_ACCURACY = 10_000


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median",
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: the middle non-NULL value, or the mean of the two middle values.

    Groups without a non-NULL value are absent.  Returns groups and `name`.
    """
    groups = list(groups)
    eps = 2.0 / accuracy
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(*groups, v.alias("_v"))
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    stats = stats.select(*groups, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                         F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
                         (F.floor(F.col("_n") / 2) + 1).cast("long").alias("_k2"))
    counts = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_m"))
    tagged = join_null_safe(counts, stats, groups)
    outside = (F.col("_v") < F.col("_lo")) & (F.col("_n") > 2 * accuracy)
    below = tagged.groupBy(*groups).agg(
        F.coalesce(F.sum(F.when(outside, F.col("_m"))), F.lit(0)).alias("_below"))
    # A sketch value's rank is within n/A of its target, so for n > 2A the bracket at
    # 0.5 -/+ 2/A holds both middle ranks; smaller groups are ranked whole.
    in_band = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    band = tagged.where(in_band | (F.col("_n") <= 2 * accuracy))
    band = join_null_safe(band, below, groups)
    w = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.withColumn("_last", F.col("_below") + F.sum("_m").over(w))
    first = F.col("_last") - F.col("_m") + 1
    picked = ranked.where(F.col("_k1").between(first, F.col("_last")) | F.col("_k2").between(first, F.col("_last")))
    return picked.groupBy(*groups).agg(
        ((F.min("_v") + F.max("_v")) / 2.0).alias(name))
