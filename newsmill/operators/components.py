"""Connected components of a graph held as an edge table.

The edges are rewritten round by round into stars around each component's smallest vertex: one
half-round links every vertex's larger neighbours to its smallest neighbour, the other links its
smaller ones. Long chains fold in a logarithmic number of rounds. Each round is a few grouped
minimums and joins over the edge table; no neighbour list is ever gathered, and a vertex with very
many edges is only a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.session import run_folder


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge to another one; ``component`` is
    the smallest vertex of its component. Vertices may be of any ordered type. Rows with a null
    end and self-links are ignored; repeated edges and either direction are fine. Without edges the
    result is empty."""
    spark = edges.sparkSession
    root = run_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.distinct().write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    x, y = F.col(a), F.col(b)
    current = written(
        edges.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")), "edges"
    )
    before, turn = _signature(current), 0
    while before[0]:
        turn += 1
        ends = current.select(F.col("lo").alias("v"), F.col("lo").alias("w")).unionAll(
            current.select(F.col("hi").alias("v"), F.col("lo").alias("w"))
        )
        # The smallest of a vertex and its neighbours; larger neighbours never lower it.
        nearest = ends.groupBy("v").agg(F.min("w").alias("m"))
        large = current.join(nearest, current["lo"] == nearest["v"]).select("hi", F.col("m").alias("lo")).distinct()
        large = written(large, f"large-{turn}")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(least, "hi")
            .where(F.col("lo") != F.col("m"))
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionAll(least.select("hi", F.col("m").alias("lo")))
        )
        current = written(small, f"small-{turn}")
        after = _signature(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    return stars.unionAll(current.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct())
