"""Time-bucketed sentiment and keyword trends.

Sliding windows are made of panes, as wide as the slide. Rows are first summed up per pane, so that only panes, and
not rows, are repeated for every window they lie in. A stream keeps the panes as its state, a fifth of the windows'
number at the usual width.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.text import keywords
from newsmill.functions.time import utc_day, utc_time
from newsmill.operators.approx import approx_distinct
from newsmill.operators.common import top_k_per_group
from newsmill.operators.scan import Running, running

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
LATENESS_BOUNDS = (1, 5, 10, 30, 60, 180)


def with_event_time(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Rows whose event-time text parses, with ``event_time`` (UTC instant) added."""
    return df.withColumn("event_time", utc_time(F.col(text_col))).where(F.col("event_time").isNotNull())


def sentiment_panes(scored: DataFrame, slide: str = WINDOW_SLIDE, text_col: str = "timestamp") -> DataFrame:
    """Per pane (a window's slide) and label: the number of articles and the sum of their scores."""
    timed = with_event_time(scored, text_col)
    sums = timed.groupBy(F.window("event_time", slide).alias("w"), "sentiment").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("sentiment_score").alias("total")
    )
    return sums.select(F.col("w.start").alias("pane"), "sentiment", "articles", "total")


def trend_of_panes(panes: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The sliding trend from its panes. ``size`` is a multiple of ``slide``."""
    agg = panes.groupBy(F.window("pane", size, slide).alias("w"), "sentiment").agg(
        F.sum("articles").alias("article_count"), (F.sum("total") / F.sum("articles")).alias("avg_score")
    )
    return flatten_window(agg)


def sentiment_trend(
    scored: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, text_col: str = "timestamp"
) -> DataFrame:
    """Per sliding window and label: article count and mean score. Rows without an event time
    are dropped; late rows count like any other. A stream, which can sum up only once, and a size that is no multiple
    of the slide put each row into all of its windows."""
    if not scored.isStreaming and not pd.Timedelta(size) % pd.Timedelta(slide):
        return trend_of_panes(sentiment_panes(scored, slide, text_col), size, slide)
    timed = with_event_time(scored, text_col)
    agg = timed.groupBy(F.window("event_time", size, slide).alias("w"), "sentiment").agg(
        F.count(F.lit(1)).alias("article_count"), F.avg("sentiment_score").alias("avg_score")
    )
    return flatten_window(agg)


def flatten_window(agg: DataFrame, window_col: str = "w") -> DataFrame:
    rest = [c for c in agg.columns if c != window_col]
    return agg.select(
        F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end"), *rest
    )


def daily_sentiment(scored: DataFrame, text_col: str = "timestamp") -> DataFrame:
    day = utc_day(F.col(text_col))
    return (
        scored.withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("day", "sentiment")
        .agg(F.count(F.lit(1)).alias("article_count"), F.avg("sentiment_score").alias("avg_score"))
    )


def trend_label_share(trend: DataFrame) -> DataFrame:
    """Each label's share of its window. A window holds at most three label rows, so the
    per-window sum is a bounded window function."""
    total = F.sum("article_count").over(Window.partitionBy("window_start"))
    return trend.select(
        "window_start", "window_end", "sentiment", "article_count", (F.col("article_count") / total).alias("share")
    )


def approx_distinct_per_window(articles: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """HyperLogLog estimate of distinct ids per sliding window; each sketch is a fixed few KB
    per window and merges across tasks, whatever the number of ids."""
    timed = with_event_time(articles).where(F.col("id").isNotNull())
    agg = timed.groupBy(F.window("event_time", size, slide).alias("w")).agg(
        approx_distinct("id").alias("distinct_articles")
    )
    return flatten_window(agg)


def headline_words(articles: DataFrame) -> DataFrame:
    return articles.select("*", F.explode(keywords("title")).alias("word"))


def headline_keyword_counts(articles: DataFrame) -> DataFrame:
    return headline_words(articles.select("title")).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def trending_keywords_per_window(articles: DataFrame, size: str = "1 hour", k: int = 10) -> DataFrame:
    """Per tumbling window, the ``k`` most frequent headline words (ties by word)."""
    timed = with_event_time(articles.select("title", "timestamp"))
    counts = (
        headline_words(timed)
        .groupBy(F.window("event_time", size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
        .select(F.col("w.start").alias("window_start"), "word", "word_count")
    )
    ranked = top_k_per_group(counts, ["window_start"], k, [F.desc("word_count"), F.asc("word")])
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "word_count")


def late_messages(articles: DataFrame, bounds: Sequence[int] = LATENESS_BOUNDS) -> DataFrame:
    """Per lateness bound in minutes: how many messages with an event time lag further behind the latest event
    time seen up to them, and their share of all (null when there are none). Messages follow each other by
    ``broker_time``, partition and offset.

    The latest time seen is a running maximum over blocks of one minute of the topic, and all bounds are counted
    in one pass."""
    timed = with_event_time(articles).select(
        "event_time", F.unix_micros("broker_time").alias("sent"), F.struct("partition", "offset").alias("place")
    )
    latest = Running("latest", F.col("event_time"), how="max", inclusive=True)
    seen = running(timed, [], "sent", [latest], tiebreak="place", block=60_000_000)
    behind = F.unix_micros("latest") - F.unix_micros("event_time")
    counts = seen.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(behind > b * 60_000_000).alias(f"late_{b}") for b in bounds])
    per_bound = [F.struct(F.lit(b).alias("bound_minutes"), F.col(f"late_{b}").alias("late_messages")) for b in bounds]
    return counts.select("all", F.inline(F.array(*per_bound))).select(
        "bound_minutes", "late_messages", F.try_divide("late_messages", "all").alias("share")
    )
