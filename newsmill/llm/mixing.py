"""Mixing sources to target weights, in whole documents and balanced output shards.

All work is DataFrame and SQL expressions:

1. **Targets.** Sources share the corpus's total size by weight. None gets more than a few times its own
   size; what is too much goes to the others, by weight.
2. **Blocks.** A hash deals each source's documents into blocks of a random permutation. A target becomes
   an exact quota of block draws: whole passes over the source, more whole blocks, and one block of which
   just the missing words are taken.
3. **Splitting tree.** The quotas of all sources are halved again and again among the output shards. Every
   split is a multivariate-hypergeometric draw, so each shard is a fair sample of the whole mix.
4. **Shards.** The draws of a source are disjoint ranges of its permuted blocks, one range per shard;
   ``shuffled_shards`` writes out the drawn documents and shuffles each shard locally.

The block table has at most ``MAX_BLOCKS`` rows plus two per source, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.llm.tables import landed

BLOCK_DOCS = 512
MAX_BLOCKS = 50_000
BROADCAST_ROWS = 200_000
CHOICE = 10


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than space and \\t..\\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _small(df: DataFrame) -> DataFrame:
    """``df`` (a landed table), to be broadcast only when its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources(source, size, weight)`` plus ``target``: shares of the total size by weight, at most
    ``max_repeats`` times a source's size, the excess shared again by weight until none is above.

    That is ``least(cap, weight * level)`` for one common level. Taking the sources by rising cap per
    weight, the level that a source would see if all before it were capped rises up to the true level
    and falls after it, so the true one is the maximum."""
    cap = F.col("size") * max_repeats
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / weights)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level)).drop("level")


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``quotas(place, n)`` (one row per source) dealt to ``2 ** levels`` shards: per ``place`` the running
    totals ``upto`` of its draws, shard by shard.

    Every node of the tree puts its draws in random order and sends the first half to the left. The quotas that
    the sources get there are a multivariate-hypergeometric draw. There are at most ``max_repeats`` draws per block."""
    draws = quotas.select("place", F.explode(F.expr("slice(sequence(0L, n), 2, cast(n as int))")).alias("draw"))
    draws = draws.withColumn("node", F.lit(0).cast("long"))
    for level in range(levels):
        chance = F.xxhash64(F.lit(seed), F.lit(level), "place", "draw")
        place = F.row_number().over(Window.partitionBy("node").orderBy(chance, "place", "draw"))
        half = F.count(F.lit(1)).over(Window.partitionBy("node")) / 2
        draws = draws.select("place", "draw", (2 * F.col("node") + (place > half).cast("long")).alias("node"))
    leaves = quotas.select("place").join(draws.groupBy("place", "node").agg(F.count(F.lit(1)).alias("n")), "place", "left")
    upto = F.expr(f"""transform(sequence(0L, {2**levels - 1}L),
        shard -> aggregate(filter(leaves, x -> x.node <= shard), 0L, (total, x) -> total + x.n))""")
    return leaves.groupBy("place").agg(F.collect_list(F.struct("node", "n")).alias("leaves")).select("place", upto.alias("upto"))


def _best_choice(sizes: Column, wanted: Column) -> Column:
    """The subset of ``sizes`` (a short array) whose sum is nearest to ``wanted``, as one bit per entry."""

    def total(subset: Column) -> Column:
        bits = F.transform(sizes, lambda size, i: size * F.getbit(subset, i))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda x, y: x + y)

    subsets = F.sequence(F.lit(0), (F.pow(F.lit(2), F.size(sizes)) - 1).cast("int"))
    return F.array_min(F.transform(subsets, lambda s: F.struct(F.abs(total(s) - wanted).alias("miss"), s.alias("subset"))))["subset"]


def taken_from_last(docs: DataFrame) -> DataFrame:
    """``docs(place, mark, words, rest)``, the last block of every source, with ``taken``: documents in permuted
    order up to ``rest`` words. Of the ``CHOICE`` documents around the end, those are taken that come nearest to it."""
    order, block = Window.partitionBy("place").orderBy("mark", "words"), Window.partitionBy("place")
    ranked = docs.withColumns(
        {
            "rank": F.row_number().over(order),
            "upto": F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "docs": F.count(F.lit(1)).over(block),
        }
    )
    end = F.count_if(F.col("upto") <= F.col("rest")).over(block)
    ranked = ranked.withColumn("first", F.greatest(F.lit(1), F.least(end - CHOICE // 2, F.col("docs") - CHOICE) + 1))
    open_ = F.col("rank").between(F.col("first"), F.col("first") + CHOICE - 1)
    ahead = order.rowsBetween(0, CHOICE - 1)
    choice = _best_choice(F.collect_list("words").over(ahead), F.col("rest") - F.col("upto") + F.col("words"))
    ranked = ranked.withColumn("choice", F.max(F.when(F.col("rank") == F.col("first"), choice)).over(block))
    chosen = F.getbit("choice", F.when(open_, F.col("rank") - F.col("first")).otherwise(0).cast("int")) == 1
    taken = F.when(open_, chosen).otherwise(F.col("rank") < F.col("first"))
    return ranked.withColumn("taken", taken).drop("rank", "upto", "docs", "first", "choice")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_col: str,
    id_col: str = "doc_id",
    source_col: str = "source",
    max_repeats: int = 3,
    shard_levels: int = 6,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (both of its source, in the unit of ``size_col``) and
    ``shards``: the output shard, of ``2 ** shard_levels``, of every time the mix takes the document, at most
    ``max_repeats`` times; empty where it is not taken. Existing columns of these names are replaced.

    ``weights`` holds ``source`` and a positive ``weight``; a source without one is not taken. Null is a
    source like any other. A source's taken words miss its target by less than one document; a source of up to
    ``CHOICE`` documents comes as near as whole documents allow. The result
    depends on identifiers, sizes and ``seed`` alone, so reruns agree. Rows that share an identifier fall
    into one block and are taken one by one. An empty table gives an empty result."""
    source, size = F.col(source_col), F.coalesce(F.col(size_col).cast("long"), F.lit(0))
    sources = docs.groupBy(source.alias("source")).agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("docs"))
    given = weights.select(F.col("source").alias("for"), "weight")
    sources = source_targets(
        sources.join(given, F.col("source").eqNullSafe(F.col("for"))).drop("for"), max_repeats
    )
    block_docs = F.greatest(F.lit(BLOCK_DOCS), F.sum("docs").over(Window.partitionBy()) / MAX_BLOCKS)
    sources = sources.withColumns(
        {
            "place": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())),
            "blocks": F.ceil(F.col("docs") / block_docs).cast("long"),
            "passes": F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int"),
        }
    )
    sources = landed(sources, "mix-sources")

    row = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        source.alias("of"),
        size.alias("words"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("mark"),
    )
    known = _small(sources.select(F.col("source").alias("for"), "place", "blocks", F.col("size").alias("source_size"), "target"))
    dealt = row.join(known, F.col("of").eqNullSafe(F.col("for")), "left").withColumn("block", F.pmod("mark", "blocks"))

    # The blocks of a source in permuted order, with the words before each.
    order = Window.partitionBy("place").orderBy("block")
    missing = F.col("target") - F.col("passes") * F.col("size")
    blocks = (
        dealt.where(F.col("place").isNotNull())
        .groupBy("place", "block")
        .agg(F.sum("words").alias("words"))
        .join(sources.select("place", "target", "passes", "size"), "place")
        .withColumns(
            {
                "at": F.row_number().over(order) - 1,
                "of_source": F.count(F.lit(1)).over(Window.partitionBy("place")),
                "start": F.sum("words").over(order) - F.col("words"),
            }
        )
        .withColumn("rest", F.greatest(missing - F.col("start"), F.lit(0.0)))
        .withColumn("whole", (F.col("rest") >= F.col("words")) & (F.col("rest") > 0))
        .withColumn("draws", F.col("passes") + (F.col("rest") > 0).cast("int"))
    )
    blocks = landed(blocks, "mix-blocks")
    quotas = split_quotas(blocks.groupBy("place").agg(F.sum("draws").alias("n")), shard_levels, seed)
    drawn = F.expr("""transform(slice(sequence(0, draws), 2, draws),
        pass -> size(filter(upto, x -> x <= (pass - 1) * of_source + at)))""")
    blocks = landed(
        blocks.join(quotas, "place").select(
            "place", "block", drawn.alias("shards"), F.when(~F.col("whole") & (F.col("rest") > 0), F.col("rest")).alias("rest")
        ),
        "mix-draws",
    )
    dealt = dealt.join(_small(blocks), ["place", "block"], "left")

    last = taken_from_last(dealt.where(F.col("rest").isNotNull()))
    spared = F.slice("shards", F.lit(1), F.size("shards") - 1)
    last = last.withColumn("shards", F.when(F.col("taken"), F.col("shards")).otherwise(spared))

    whole = dealt.where(F.col("rest").isNull())
    none = F.array().cast("array<int>")
    added = ("source_size", "target", "shards")
    return whole.unionByName(last.select(*whole.columns)).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
        "source_size",
        "target",
        F.coalesce("shards", none).alias("shards"),
    )


def shuffled_shards(mixed: DataFrame, id_col: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mix written out: one row for every time a document is taken, with its ``shard``, the rows of a
    shard together and in random order."""
    drawn = mixed.select(*[c for c in mixed.columns if c not in ("shards", "shard")], F.posexplode("shards").alias("turn", "shard"))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col("turn"))
    return drawn.repartition("shard").sortWithinPartitions("shard", order).drop("turn")
