"""Words that trend: hours in which a headline word is used far more than usual.

Every word is in one of two states in each hour, usual or burst. In a burst it is expected twice as often, and entering
one has a price. The cheapest sequence of states tells the bursts. A word that never varies has none, however frequent.

Articles are counted per word and hour by Spark; what one word's sequence needs is at most one row per hour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.text import keywords
from newsmill.functions.time import utc_time
from newsmill.operators.common import landed

HOUR = 3_600_000_000
BURSTS = "array<struct<start: long, end: long, articles: long, strength: double>>"


def word_bursts(hours: Sequence[int], used: Sequence[int], articles: Sequence[int], so_far: Sequence[int], share: float, price: float) -> list[dict]:
    """The bursts of one word. For each hour in which it is used: the hour, the articles with the word, all articles,
    and all articles up to this hour's end. ``share`` is the word's share of all articles.

    A burst begins and ends with an hour that has the word, as any other hour only makes it dearer or longer. So each
    hour either begins a burst, or goes on with one over the hours since the last use."""
    unused = math.log1p(-2 * share) - math.log1p(-share)  # what an article without the word gains in a burst: below 0
    # Gain and hours in bursts, hours counting against a sequence of equal gain, and the bursts as linked pairs.
    idle, burst = (0.0, 0, None), None
    for i, hour in enumerate(hours):
        gain = used[i] * math.log(2) + (articles[i] - used[i]) * unused
        begun = (idle[0] - price + gain, idle[1] - 1, (idle[2], hour, hour, used[i], gain))
        if burst:
            gap = (so_far[i] - articles[i] - so_far[i - 1]) * unused
            before, start, end, count, strength = burst[2]
            longer = (burst[0] + gap + gain, burst[1] - (hour - end), (before, start, hour, count + used[i], strength + gap + gain))
            begun = max(begun, longer, key=lambda s: s[:2])
        burst = begun
        idle = max(idle, burst, key=lambda s: s[:2])
    found, last = [], idle[2]
    while last:
        last, start, end, count, strength = last
        found.append({"start": start, "end": end + 1, "articles": count, "strength": strength})
    return found[::-1]


def keyword_bursts(articles: DataFrame) -> DataFrame:
    """One row per burst of a title word: its first hour, the end of its last one, the articles with the word, and how
    much better the burst explains them than usual use. ``articles`` has ``title`` and ``published_at``; those without
    a readable time are left out. Words in half of all articles or more have no bursts."""
    timed = articles.select("title", utc_time("published_at").alias("at")).where(F.col("at").isNotNull())
    timed = landed(timed.select("title", F.floor(F.unix_micros("at") / HOUR).alias("hour")), "timed-titles")
    per_hour = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("articles"))
    # One row per hour.
    per_hour = per_hour.withColumn("so_far", F.sum("articles").over(Window.orderBy("hour")))
    first, last, total = timed.agg(F.min("hour"), F.max("hour"), F.count(F.lit(1))).first()
    price = math.log(last - first + 1) if total else 0.0
    words = timed.select("hour", F.explode(F.array_distinct(keywords("title"))).alias("word"))
    used = words.groupBy("word", "hour").agg(F.count(F.lit(1)).alias("used")).join(per_hour, "hour")
    lines = used.groupBy("word").agg(
        F.sum("used").alias("uses"), F.array_sort(F.collect_list(F.struct("hour", "used", "articles", "so_far"))).alias("line")
    )

    @F.pandas_udf(BURSTS)
    def bursts(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for *columns, uses in parts:
            rows = zip(*(c.map(lambda x: x.tolist()) for c in columns), uses / total)
            yield pd.Series([word_bursts(*row, price) for row in rows], dtype=object)

    columns = [F.col(f"line.{c}") for c in ("hour", "used", "articles", "so_far")]
    found = lines.where(F.col("uses") * 2 < total).select("word", F.inline(bursts(*columns, "uses")))
    return found.select(
        "word",
        F.timestamp_micros(F.col("start") * HOUR).alias("burst_start"),
        F.timestamp_micros(F.col("end") * HOUR).alias("burst_end"),
        F.col("articles").alias("article_count"),
        "strength",
    )
