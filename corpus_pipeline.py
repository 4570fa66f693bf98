"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before it kept and decides on whole documents or lines; its
result is written to the session's shared work folder and read again by the next stage. ``run`` applies all
of them to a folder that holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.contamination import benchmark_matches
from newsmill.llm.lines import drop_repeated_lines
from newsmill.llm.mixing import mix_sources, shuffled_shards, word_count
from newsmill.llm.quality import learn_quality, score_quality
from newsmill.llm.queries import cyclic_weights, fold
from newsmill.llm.simhash import near_duplicates
from newsmill.llm.tables import landed, read


USED = ("doc_id", "text", "source")
KEY = "key"


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """``docs`` with all columns that no stage uses in one, so that no operator's own columns can replace them."""
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*USED, (F.struct(*others) if others else F.lit(0)).alias("others"), *more)


def unpacked(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The columns of documents again, in their order."""
    return [rows[c] if c in USED else rows["others"][c].alias(c) for c in columns]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. One labelled document in three is left out of its
    training, to measure it. Null and empty texts are judged as texts without words."""
    model = learn_quality(docs, read(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1))
    good = score_quality(packed(docs), model).where(F.col("predicted") == 1)
    return good.select(*unpacked(good, docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that a document with a smaller identifier holds as well. ``n_chars``, where
    there is one, follows the text; a null text stays null."""
    thinned = drop_repeated_lines(packed(docs))
    thinned = thinned.select(*unpacked(thinned, docs.columns))
    if "n_chars" in docs.columns:
        thinned = thinned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return thinned


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest identifier; one without an identifier
    only where none has any. Different texts that share an identifier are documents of their own. Texts without
    words are near copies of each other."""
    text = F.md5(F.col("text").cast("binary"))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text.alias("text"), F.xxhash64(*docs.columns).alias("row"))
    keyed = packed(docs, key.alias(KEY))
    first = near_duplicates(keyed, KEY).where(F.col(KEY) == F.col("component_id")).select(KEY)
    kept = keyed.join(first, KEY, "left_semi").dropDuplicates([KEY])
    return kept.select(*unpacked(kept, docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none."""
    matches = benchmark_matches("text", read(spark, sf_dir, "benchmark"))
    return docs.where(F.size(matches) == 0)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: a row for every time a document is taken, in shuffled output shards. To the columns of
    documents it adds ``n_words``, ``source_size``, ``target`` and ``shard``, or ``mix_n_words`` and so on where
    documents have a column of that name. Texts without words are taken with their source's other documents."""
    weights = landed(cyclic_weights(docs), "weights")
    mixed = shuffled_shards(mix_sources(packed(docs).withColumn("n_words", word_count("text")), weights, "n_words"))
    added = ("n_words", "source_size", "target", "shard")
    return mixed.select(
        *unpacked(mixed, docs.columns), *[F.col(c).alias(f"mix_{c}" if c in docs.columns else c) for c in added]
    )


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("source mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
