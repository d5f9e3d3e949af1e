"""Connected components of a graph given as an edge table.

The edges are contracted by alternating two steps until they no longer change: every node
hands its smallest neighbour first to its larger neighbours, then to its smaller ones.
Each pair of steps shortens paths by a factor, so a chain of n links settles in a number of
rounds that grows with log n, and every component ends as a star around its smallest node.

Smallest neighbours are partial aggregates and are written before they are joined back,
which leaves Spark's adaptive skew handling free to split the rows of a node that is linked
to a large share of all others.  Every step writes a table rather than a checkpoint, because
a checkpoint keeps the size estimated for its plan, and that grows with every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremetrics.session import remove_scratch, scratch_path


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _written(df: DataFrame, made: list[str]) -> DataFrame:
    made.append(scratch_path(df.sparkSession, "components"))
    df.write.parquet(made[-1])
    return df.sparkSession.read.schema(df.schema).parquet(made[-1])


def _to_larger_neighbours(edges: DataFrame, made: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), made)
    return _written(both.where("b > a").join(least, "a")
                    .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), made)


def _to_smaller_neighbours(edges: DataFrame, made: list[str]) -> DataFrame:
    least = _written(edges.groupBy("a").agg(F.min("b").alias("least")), made)
    handed = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _written(handed.where("a > b").unionByName(least.withColumnRenamed("least", "b")).distinct(), made)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of `edges`; the component is its smallest node.

    Edges have no direction; repeated edges are harmless.  An edge with a NULL end, or from
    a node to itself, links nothing and is left out.
    """
    made: list[str] = []
    a, b = F.col(left), F.col(right)
    edges = _written(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), made)
    state = _state(edges)
    while state[0]:
        edges = _to_smaller_neighbours(_to_larger_neighbours(edges, made), made)
        remove_scratch(edges.sparkSession, made[:-1])
        del made[:-1]
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
