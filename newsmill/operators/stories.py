"""Story clusters: URLs linked through identical cleaned titles, transitively.

The URL-title pairs form a bipartite graph; stories are its connected components, labelled by their
smallest URL. Every URL of a title is linked to the title's smallest URL, so a title shared by very many
URLs gives one link per URL and no URL-URL pairs. ``newsmill.operators.components`` joins the links in a
logarithmic number of rounds, however long a chain of edited headlines is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.text import clean_text
from newsmill.operators.components import connected_components

IGNORED_TITLES = ("", "Removed")


def url_title_edges(flat: DataFrame) -> DataFrame:
    """Distinct (url, cleaned title) pairs of articles with a non-empty URL and a usable title."""
    titled = flat.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        "url", clean_text("title").alias("title")
    )
    return titled.where(~F.col("title").isin(*IGNORED_TITLES)).distinct()


def connected_urls(urls: DataFrame, edges: DataFrame) -> DataFrame:
    """``(url, label)``: the smallest URL of each URL's component. ``urls`` holds every vertex
    (one row per url), ``edges`` the url-title pairs."""
    first = edges.groupBy("title").agg(F.min("url").alias("b"))
    links = edges.join(first, "title").select(F.col("url").alias("a"), "b")
    groups = connected_components(links).select(F.col("vertex").alias("url"), "component")
    return urls.join(groups, "url", "left").select("url", F.coalesce("component", "url").alias("label"))


def story_clusters(flat: DataFrame) -> DataFrame:
    """One row per distinct non-empty URL: its story id (smallest URL of the component) and the
    number of URLs in the story."""
    urls = flat.where(F.col("url").isNotNull() & (F.col("url") != "")).select("url").distinct()
    labels = connected_urls(urls, url_title_edges(flat))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("story_size"))
    return labels.join(sizes, "label").select("url", F.col("label").alias("story_id"), "story_size")


def story_sentiment(stories: DataFrame, scored_articles: DataFrame) -> DataFrame:
    """Per story: its URL count, the ingested (published and scored) articles among its URLs,
    their mean score and label mix. Stories without an ingested article report zero articles
    and a null mean."""
    per_story = stories.join(
        scored_articles.select(F.col("id").alias("url"), "sentiment", "sentiment_score"), "url", "left"
    )
    return per_story.groupBy("story_id", "story_size").agg(
        F.count("sentiment").alias("ingested"),
        F.avg("sentiment_score").alias("avg_score"),
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in ("positive", "negative", "neutral")],
    )
