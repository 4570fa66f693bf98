"""Reconciliation of the raw topic with the scored topic: articles that were never scored, scored too often, or late.

Both topics are counted together, article by article, in one aggregation. There is no join, so an article that is there a
million times, or all undecodable messages, which count as one article, are one partial row per task. The counts only
grow, so they can be kept by a stream in whatever order the messages arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.operators.messages import ARTICLE_FIELDS, decode_messages

BOUND = "10 minutes"


def article_copies(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Per article (equal in all five fields, null equal to null): its messages in both topics and the earliest broker
    time in each. ``seen`` holds them in a form of which the greatest is the latest."""

    def side(messages: DataFrame, is_raw: bool) -> DataFrame:
        return decode_messages(messages, (), broker_time=True).select(*ARTICLE_FIELDS, "broker_time", F.lit(is_raw).alias("is_raw"))

    both = side(raw, True).unionAll(side(scored, False))
    counts = both.groupBy(*ARTICLE_FIELDS).agg(
        F.count_if("is_raw").alias("raw_copies"),
        F.count_if(~F.col("is_raw")).alias("scored_copies"),
        F.min(F.when(F.col("is_raw"), F.col("broker_time"))).alias("first_raw"),
        F.min(F.when(~F.col("is_raw"), F.col("broker_time"))).alias("first_scored"),
    )
    copies = F.col("raw_copies") + F.col("scored_copies")
    return counts.select(*ARTICLE_FIELDS, F.struct(copies.alias("copies"), *counts.columns[len(ARTICLE_FIELDS) :]).alias("seen"))


def scoring_gaps(articles: DataFrame, bound: str = BOUND, now: Column | None = None) -> DataFrame:
    """The articles with a problem: ``lost`` if the scored topic has fewer copies, ``extra`` if it has more, ``late`` if
    it has as many but got the first one more than ``bound`` after the raw topic. With ``now``, an article may still be
    scored until the bound has passed, and is not yet lost."""
    limit = F.col("first_raw") + F.expr(f"INTERVAL {bound}")
    lost = F.col("scored_copies") < F.col("raw_copies")
    problem = (
        F.when(lost, F.when(F.lit(True) if now is None else now > limit, "lost"))
        .when(F.col("scored_copies") > F.col("raw_copies"), "extra")
        .when(F.col("first_scored") > limit, "late")
    )
    found = articles.select(*ARTICLE_FIELDS, "seen.*").withColumn("problem", problem).where(F.col("problem").isNotNull())
    return found.select(*ARTICLE_FIELDS, "problem", "raw_copies", "scored_copies", "first_raw", "first_scored")
