"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from newsmill.operators import components


def plain(edges):
    label = {v: v for e in edges for v in e}
    while True:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def found(spark, edges, kind="long"):
    rows = components.connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(rows) == len({r["vertex"] for r in rows})
    return {r["vertex"]: r["component"] for r in rows}


def test_random_graphs(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    apart = [(a, b) for a, b in edges if a != b]
    assert found(spark, edges + edges[:20]) == plain(apart)


def test_no_edges(spark):
    assert found(spark, []) == {} == found(spark, [(1, 1), (None, 2)])


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, signature = [], components._signature
    monkeypatch.setattr(components, "_signature", lambda edges: rounds.append(1) or signature(edges))
    # Smallest, largest, second smallest, second largest ...
    order = [f"{x:04d}" for pair in zip(range(500), range(999, 499, -1)) for x in pair]
    assert set(found(spark, list(zip(order, order[1:])), "string").values()) == {"0000"}
    assert len(rounds) <= 15


def test_a_hub_with_many_neighbours(spark):
    edges = spark.range(1, 20_000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    rows = components.connected_components(edges)
    assert rows.count() == 20_000 and rows.where("component != 0").count() == 0
