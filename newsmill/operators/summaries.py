"""Dashboard summaries of scored headlines: label totals and shares, latest headlines, and the
per-outlet breakdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.time import utc_day, utc_time
from newsmill.operators.common import top_k

LABELS = ("positive", "negative", "neutral")


def label_counts(scored: DataFrame) -> DataFrame:
    """Always three rows (positive, negative, neutral); a missing label counts as neutral.

    One global aggregation with three conditional counts: every task pre-aggregates to three
    numbers, so no label value is ever a hot shuffle key."""
    label = F.coalesce(F.col("sentiment"), F.lit("neutral"))
    totals = scored.agg(*[F.count_if(label == lab).alias(lab) for lab in LABELS])
    pairs = ", ".join(f"'{lab}', `{lab}`" for lab in LABELS)
    return totals.select(F.expr(f"stack({len(LABELS)}, {pairs}) as (sentiment, article_count)"))


def with_share(counts: DataFrame) -> DataFrame:
    """Each label's fraction of the total of three rows; null for every label when it is 0."""
    total = F.sum("article_count").over(Window.partitionBy())
    return counts.withColumn("share", F.when(total > 0, F.col("article_count") / total))


def event_time(c: str = "timestamp") -> Column:
    return utc_time(F.col(c))


def recent_order() -> list[Column]:
    """Newest first: event time (rows without one last), then id, partition, offset descending."""
    return [F.desc_nulls_last("event_time"), F.desc_nulls_last("id"), F.desc("partition"), F.desc("offset")]


def recent_headlines(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest headlines by event time (rows without one last), then id, partition and
    offset descending, formatted for display."""
    ranked = top_k(scored.withColumn("event_time", event_time()), k, recent_order())
    return ranked.select(
        F.col("rank").cast("int"),
        "id",
        "timestamp",
        F.substring(F.coalesce(F.col("title"), F.lit("")), 1, 80).alias("title_80"),
        "source",
        "sentiment",
        F.format_string("%.3f", F.col("sentiment_score")).alias("score_text"),
    )


def sentiment_by_source(scored: DataFrame) -> DataFrame:
    return scored.groupBy("source", "sentiment").agg(
        F.count(F.lit(1)).alias("article_count"), F.avg("sentiment_score").alias("avg_score")
    )


def outlet_daily_trend(scored: DataFrame) -> DataFrame:
    """Per outlet (as decoded; null is its own group) and UTC day of the event time: headline
    count, mean score and the count under each label. One aggregation with map-side partial
    results, so an outlet sending a large share of the topic is not a hot reducer."""
    day = utc_day(F.col("timestamp"))
    return (
        scored.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            F.avg("sentiment_score").alias("avg_score"),
            *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS],
        )
    )


def label_agreement(scored: DataFrame) -> DataFrame:
    """Per rating (-1, 0, 1) and label, how many rated comments the scorer gave that label and their share of the
    rating's comments (null where a rating has none). Always nine rows."""
    cells = [(rating, label) for rating in (-1, 0, 1) for label in LABELS]
    hits = [F.count_if((F.col("rating") == r) & (F.col("sentiment") == lab)) for r, lab in cells]
    rows = [
        F.struct(F.lit(r).alias("rating"), F.lit(lab).alias("sentiment"), F.col(f"n{i}").alias("comment_count"))
        for i, (r, lab) in enumerate(cells)
    ]
    counts = scored.agg(*[hit.alias(f"n{i}") for i, hit in enumerate(hits)]).select(F.inline(F.array(*rows)))
    of_rating = F.sum("comment_count").over(Window.partitionBy("rating"))
    return counts.withColumn("share", F.try_divide(F.col("comment_count"), of_rating))
