"""Named queries that publish to topics and tables, then return what was published.

Topics are folder topics under a fresh run folder in the shared work area; the same functions
take a Kafka ``Topic`` in deployment (see ``newsmill.jobs``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import feed as FD
from newsmill.operators import scoring as SC
from newsmill.operators import trends as TR
from newsmill.plans import headlines as H
from newsmill.plans.streams import published_articles
from newsmill.session import run_folder
from newsmill.sources.tables import feed_responses, sentiment_lexicon, stream_table
from newsmill.sources.topics import Topic
from newsmill.streaming import dashboard as DB
from newsmill.streaming import ingest as IN
from newsmill.streaming import scoring as SS
from newsmill.streaming.sinks import latest_snapshot

RAW_TOPIC = "news-raw"
SCORED_TOPIC = "news-analyzed"


def _ingest_into(spark: SparkSession, folder: str, run: str) -> Topic:
    topic = Topic(RAW_TOPIC, path=os.path.join(run, "raw_topic"))
    IN.run_ingest_job(
        spark,
        stream_table(spark, folder, "feed_responses"),
        topic,
        errors_path=os.path.join(run, "errors"),
        checkpoint_root=os.path.join(run, "checkpoints", "ingest"),
        once=True,
    )
    return topic


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job (publish new articles to the raw topic, report failed responses) and
    return the published articles."""
    run = run_folder(spark, "feed_ingest")
    return published_articles(_ingest_into(spark, folder, run).read(spark))


def raw_article_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the ingested articles as raw-topic JSON messages, append them to the raw topic,
    and return (id, value) as published."""
    run = run_folder(spark, "raw_article_messages")
    topic = Topic(RAW_TOPIC, path=os.path.join(run, "raw_topic"))
    topic.append(FD.raw_messages(FD.ingest(feed_responses(spark, folder))))
    sent = topic.read(spark).select(F.col("value").cast("string").alias("value"))
    return sent.select(F.get_json_object("value", "$.id").alias("id"), "value")


def scored_topic_export(spark: SparkSession, folder: str) -> DataFrame:
    """Score every raw message and append one JSON message each to the scored topic, keeping
    the source partition and offset; returns the messages as published."""
    run = run_folder(spark, "scored_topic_export")
    topic = Topic(SCORED_TOPIC, path=os.path.join(run, "scored_topic"))
    _export_scored(spark, folder, topic)
    return topic.read(spark).select("partition", "offset", F.col("value").cast("string").alias("value"))


def _export_scored(spark: SparkSession, folder: str, topic: Topic) -> None:
    topic.append(H.scored_topic_export_values(spark, folder))


def feed_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: ingest the feed into the raw topic, stream the topic through the scoring job
    into the scored table, and compute the sliding trend of the table by ingest time."""
    run = run_folder(spark, "feed_sentiment_trend")
    raw_topic = _ingest_into(spark, folder, run)
    table = os.path.join(run, "scored_table")
    SS.run_scoring_job(
        spark,
        raw_topic.stream(spark),
        sentiment_lexicon(spark, folder),
        table_location=table,
        scored_topic=Topic(SCORED_TOPIC, path=os.path.join(run, "scored_topic")),
        trend_path=os.path.join(run, "trend"),
        checkpoint_root=os.path.join(run, "checkpoints", "scoring"),
        once=True,
    )
    return TR.sentiment_trend(SC.from_scored_table(SS.read_scored_table(spark, table)))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Export the scored topic, replay it from the first message through the dashboard job and
    return the final label totals with shares."""
    run = run_folder(spark, "dashboard_refresh")
    topic = Topic(SCORED_TOPIC, path=os.path.join(run, "scored_topic"))
    _export_scored(spark, folder, topic)
    out = os.path.join(run, "dashboard")
    DB.run_dashboard_job(spark, topic.stream(spark), out, os.path.join(run, "checkpoints"), once=True)
    return DB.label_totals(latest_snapshot(spark, os.path.join(out, "labels")))
