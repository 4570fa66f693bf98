"""Headline revisions: how the title of an article changed from one sighting to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.text import clean_text

REMOVED = "Removed"
ARRIVAL = ["fetched_at", "poll_id", "position"]


def _runs(seen: DataFrame, key: list[str]) -> DataFrame:
    """Unbroken runs of equal titles per ``key``, in order of ``first``. The input holds runs as well, a single
    sighting being the shortest."""
    order = Window.partitionBy(*key).orderBy("first")
    changed = ~F.col("title").eqNullSafe(F.lag("title").over(order))
    numbered = seen.withColumn("_changed", changed.cast("int"))
    numbered = numbered.withColumn("version", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "version").agg(
        F.first("title").alias("title"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("sightings").alias("sightings"),
    )


def headline_versions(flat: DataFrame) -> DataFrame:
    """One row per non-empty URL and version of its cleaned title: ``version`` from 1, ``title``, ``first_seen``,
    ``last_seen`` and ``sightings``. A title that returns after another one is a new version. Sightings
    without a title, or of a removed article, are ignored.

    Runs are found within each hour first and joined across hours afterwards, so an article that every poll
    returns does not bring all its sightings together in one task."""
    seen = flat.select("url", clean_text("title").alias("title"), F.struct(*ARRIVAL).alias("first")).where(
        (F.col("url") != "") & ~F.col("title").isin("", REMOVED)
    )
    seen = seen.select("*", F.date_trunc("hour", "first.fetched_at").alias("hour"), F.col("first").alias("last"), F.lit(1).alias("sightings"))
    versions = _runs(_runs(seen, ["url", "hour"]).drop("version", "hour"), ["url"])
    return versions.select(
        "url",
        F.col("version").cast("int").alias("version"),
        "title",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        "sightings",
    )


def with_score_change(scored: DataFrame) -> DataFrame:
    """Adds ``score_change``: how far each version moved the score, to four decimals; null for the first."""
    before = F.lag("sentiment_score").over(Window.partitionBy("url").orderBy("version"))
    return scored.withColumn("score_change", F.round(F.col("sentiment_score") - before, 4))
