"""Named streaming queries over a folder of tables.

Each reads its input table as a stream, drains it (``availableNow``) through its checkpointed
query into a fresh run folder under the shared work area, and returns the sink's contents as a
batch DataFrame. Run continuously, the same plans serve live input (see ``newsmill.jobs``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import scoring as SC
from newsmill.operators.gaps import scoring_gaps
from newsmill.operators.messages import ARTICLE_FIELDS
from newsmill.session import run_folder
from newsmill.sources.tables import sentiment_lexicon, stream_table
from newsmill.sources.topics import Topic
from newsmill.streaming import ingest as IN
from newsmill.streaming import queries as Q
from newsmill.streaming import scoring as SS
from newsmill.streaming.sinks import StreamingJob, folded_changes, latest_snapshot, run_in_order, run_once


def _raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "news_raw")


def _run_scored(spark: SparkSession, folder: str, run: str, plan: Callable[[DataFrame], StreamingJob]) -> None:
    """Drain the raw topic table through scoring into ``plan``."""
    rows, before = SS.scored_stream(_raw_stream(spark, folder), sentiment_lexicon(spark, folder), run)
    run_in_order([*before, plan(rows)])


def sentiment_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "sentiment_trend_stream")
    out = os.path.join(run, "trend")
    _run_scored(spark, folder, run, lambda rows: Q.trend_plan(rows, out, Q.checkpoint_of(run, "trend")))
    return latest_snapshot(spark, out)


def sentiment_trend_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "sentiment_trend_watermarked")
    out = os.path.join(run, "trend")
    _run_scored(spark, folder, run, lambda rows: Q.watermarked_trend_plan(rows, out, Q.checkpoint_of(run, "trend")))
    return spark.read.parquet(out)


def running_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "running_label_counts")
    out = os.path.join(run, "labels")
    _run_scored(spark, folder, run, lambda rows: Q.label_counts_plan(rows, out, Q.checkpoint_of(run, "labels")))
    return latest_snapshot(spark, out)


def running_recent_buffer(spark: SparkSession, folder: str, keep: int = 50) -> DataFrame:
    run = run_folder(spark, "running_recent_buffer")
    out = os.path.join(run, "recent")
    _run_scored(spark, folder, run, lambda rows: Q.recent_plan(rows, out, Q.checkpoint_of(run, "recent"), keep))
    snap = latest_snapshot(spark, out)
    return snap.select(
        F.col("rank").cast("int"), "id", "title", "text", "source", "timestamp", "sentiment", "sentiment_score"
    )


def keyword_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "keyword_counts_stream")
    out = os.path.join(run, "words")
    words = Q.comment_word_stream(stream_table(spark, folder, "comment_lines"))
    run_once(Q.word_counts_plan(words, out, Q.checkpoint_of(run, "words"), "keyword_counts_stream"))
    return folded_changes(spark, out, ["word"], "word_count")


def headline_keywords_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "headline_keywords_stream")
    out = os.path.join(run, "words")
    words = Q.headline_word_stream(_raw_stream(spark, folder))
    run_once(Q.word_counts_plan(words, out, Q.checkpoint_of(run, "words"), "headline_keywords_stream"))
    return folded_changes(spark, out, ["word"], "word_count")


def rows_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows appended batch by batch, empty batches skipped; returns (batch_id, rows)."""
    run = run_folder(spark, "rows_per_batch")
    table, report = os.path.join(run, "table"), os.path.join(run, "report")
    _run_scored(
        spark, folder, run, lambda rows: Q.counting_plan(SC.to_scored_table(rows), table, report, Q.checkpoint_of(run, "table"))
    )
    return Q.read_report(spark, report)


def scoring_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Articles lost, repeated or late between the raw and the scored topic, both followed as streams."""
    run = run_folder(spark, "scoring_gap_report")
    out, scored = os.path.join(run, "copies"), stream_table(spark, folder, "news_analyzed")
    run_once(Q.article_copies_plan(_raw_stream(spark, folder), scored, out, Q.checkpoint_of(run, "copies")))
    return scoring_gaps(folded_changes(spark, out, ARTICLE_FIELDS, "seen"))


def headline_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring job over the raw topic table; returns the scored table's contents."""
    run = run_folder(spark, "headline_scoring")
    table = os.path.join(run, "table")
    SS.run_scoring_job(
        spark,
        _raw_stream(spark, folder),
        sentiment_lexicon(spark, folder),
        table_location=table,
        scored_topic=Topic("news-analyzed", path=os.path.join(run, "scored_topic")),
        trend_path=os.path.join(run, "trend"),
        checkpoint_root=os.path.join(run, "checkpoints"),
        once=True,
    )
    return SS.read_scored_table(spark, table)


def feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job over the landed responses as a stream; returns the published articles."""
    run = run_folder(spark, "feed_ingest_stream")
    topic = Topic("news-raw", path=os.path.join(run, "raw_topic"))
    IN.run_ingest_job(
        spark,
        stream_table(spark, folder, "feed_responses"),
        topic,
        errors_path=os.path.join(run, "errors"),
        checkpoint_root=os.path.join(run, "checkpoints"),
        once=True,
    )
    return published_articles(topic.read(spark))


def published_articles(messages: DataFrame) -> DataFrame:
    """Decode raw-topic messages back into the five article columns."""
    from newsmill.operators.messages import articles

    return articles(messages).select("id", "title", "text", "source", "timestamp")
