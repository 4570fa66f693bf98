"""The mood of the news: the mean score of all headlines in a time window, and what can be held against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.operators.common import landed
from newsmill.operators.scan import Running, running
from newsmill.operators.trends import WINDOW_SIZE, WINDOW_SLIDE, sentiment_panes, with_event_time

MINUTE = 60_000_000
DAY = 24


def mood_windows(scored: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The mean score of the headlines in every sliding window that has any: ``(window_end, news_mood)``."""
    panes = sentiment_panes(scored, slide)
    sums = panes.groupBy(F.window("pane", size, slide).alias("w")).agg((F.sum("total") / F.sum("articles")).alias("news_mood"))
    return sums.select(F.col("w.end").alias("window_end"), "news_mood")


def with_mood_before(events: DataFrame, moods: DataFrame, time_col: str) -> DataFrame:
    """``events`` with the latest of ``moods`` that had ended by their time, however long ago; null where there is none.

    Windows end on whole minutes, so only the distinct minutes of the events are put in order with the windows, by a
    running maximum over blocks of the time line. Every event then finds its minute by an equal key."""
    minute = F.floor(F.unix_micros(time_col) / MINUTE)
    known = F.struct("window_end", "news_mood")
    ends = landed(moods, "moods").select(F.floor(F.unix_micros("window_end") / MINUTE).alias("minute"), F.lit(0).alias("asked"), known.alias("mood"))
    asked = events.select(minute.alias("minute")).distinct().select("minute", F.lit(1).alias("asked"), F.lit(None).alias("mood"))
    latest = Running("latest", F.col("mood"), how="max", inclusive=True)
    line = landed(ends.unionByName(asked), "mood-minutes")
    found = running(line, [], "minute", [latest], tiebreak="asked", block=7 * DAY * 60).where("asked = 1")
    found = found.select("minute", "latest.window_end", "latest.news_mood")
    return events.withColumn("minute", minute).join(found, "minute", "left").drop("minute")


def hourly_moods(scored: DataFrame) -> DataFrame:
    """Per UTC hour: the number of headlines, the sum of their scores in ten-thousandths, and of their squares. Whole
    numbers add up exactly in any order."""
    units = F.round(F.col("sentiment_score") * 10_000).cast("long")
    timed = with_event_time(scored).select(F.floor(F.unix_micros("event_time") / (60 * MINUTE)).alias("hour"), units.alias("units"))
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares")
    )


def mood_alerts(hours: DataFrame) -> DataFrame:
    """Hours whose mean score differs from that of the 24 hours before by more than two standard errors. ``hours`` has
    one row per hour with headlines, so one task can put them in order. An hour without headlines gives no alert, nor
    does one after a day without any or with equal scores throughout."""
    day = Window.orderBy("hour").rangeBetween(-DAY, -1)
    before = {c: F.sum(c).over(day) for c in ("articles", "total", "squares")}
    seen = hours.select("*", *[F.coalesce(c, F.lit(0)).alias(f"{name}_before") for name, c in before.items()])
    n, total, squares = (F.col(f"{c}_before").cast("decimal(38,0)") for c in before)
    # n times the sum of squared differences from the mean: a whole number, zero only if all scores are equal.
    spread = (n * squares - total * total).cast("double")
    n = F.col("articles_before")
    deviation = F.sqrt(F.try_divide(spread, (n * (n - 1)).cast("double"))) / 10_000
    mood, base = F.col("total") / F.col("articles") / 10_000, F.try_divide("total_before", "articles_before") / 10_000
    apart = (spread > 0) & (F.abs(mood - base) > 2 * deviation / F.sqrt("articles"))
    return seen.where(apart).select(
        F.timestamp_micros(F.col("hour") * 60 * MINUTE).alias("hour_start"),
        F.col("articles").alias("article_count"),
        mood.alias("avg_score"),
        base.alias("baseline_score"),
        F.when(mood > base, "up").otherwise("down").alias("direction"),
    )
