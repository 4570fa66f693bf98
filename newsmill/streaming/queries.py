"""Continuous versions of the headline and comment reports.

Each builder returns a ``StreamingJob`` whose sink is idempotent per micro-batch, so a restart from the
checkpoint neither loses nor double counts:

* complete-mode aggregates (trend, label totals) write the whole result as a snapshot per batch;
* growing counts (keywords) run in update mode and write only the changed keys per batch;
* the recent-headlines buffer folds the previous snapshot with the batch into a bounded top-k.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import comments as C
from newsmill.operators import gaps as G
from newsmill.operators import messages as M
from newsmill.operators import moods as MO
from newsmill.operators import summaries as SU
from newsmill.operators import trends as TR
from newsmill.operators.common import top_k
from newsmill.streaming.sinks import (
    BATCH_COL,
    ChangeLogSink,
    Retention,
    SnapshotSink,
    StreamingJob,
    batch_folder,
    batch_ids,
    latest_batch_id,
    write_once,
)

WATERMARK_DELAY = "10 minutes"


def trend_plan(scored: DataFrame, out: str, checkpoint: str, retain: int | None = None) -> StreamingJob:
    """The complete sliding trend after every micro-batch, no watermark: late rows always count. ``retain``
    bounds the number of snapshots of this run that stay; by default all do."""
    writer = TR.sentiment_panes(scored).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    sink = SnapshotSink(out, lambda panes, _: TR.trend_of_panes(panes), retain=retain)
    return StreamingJob(writer.foreachBatch(sink), "sentiment_trend_stream")


def watermarked_trend_plan(scored: DataFrame, out: str, checkpoint: str, delay: str = WATERMARK_DELAY) -> StreamingJob:
    """The sliding trend with a lateness bound: a window is emitted once, when the watermark
    (latest event time minus ``delay``) passes its end, and its state is dropped; rows later
    than the bound are ignored."""
    timed = TR.with_event_time(scored).withWatermark("event_time", delay)
    agg = timed.groupBy(F.window("event_time", TR.WINDOW_SIZE, TR.WINDOW_SLIDE).alias("w"), "sentiment").agg(
        F.count(F.lit(1)).alias("article_count"), F.avg("sentiment_score").alias("avg_score")
    )
    writer = (
        TR.flatten_window(agg)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return StreamingJob(writer, "sentiment_trend_watermarked")


class NewAlerts:
    """Writes each hour's alert once, in the first micro-batch that has a headline of a later hour. An alert stays as it
    was raised; what late headlines change shows in ``moods.mood_alerts`` over all hours."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, hours: DataFrame, batch_id: int) -> None:
        spark = hours.sparkSession
        newest = hours.agg(F.max("hour")).first()[0]
        over = F.unix_micros("hour_start") < F.lit((newest or 0) * 60 * MO.MINUTE)
        alerts = MO.mood_alerts(hours).where(over)
        before = [batch_folder(self.path, i) for i in batch_ids(spark, self.path) if i < batch_id]
        if before:
            alerts = alerts.join(spark.read.parquet(*before).select("hour_start"), "hour_start", "left_anti")
        write_once(alerts, batch_folder(self.path, batch_id))


def mood_alerts_plan(scored: DataFrame, out: str, checkpoint: str) -> StreamingJob:
    writer = MO.hourly_moods(scored).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(NewAlerts(out)), "mood_alerts")


def article_copies_plan(raw: DataFrame, scored: DataFrame, out: str, checkpoint: str) -> StreamingJob:
    """Keeps count of every article on the raw and the scored topic. ``gaps.scoring_gaps`` over the folded log lists
    the articles that have a problem at any time."""
    writer = G.article_copies(raw, scored).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(ChangeLogSink(out, M.ARTICLE_FIELDS, "seen")), "article_copies")


def _three_labels(batch: DataFrame, batch_id: int) -> DataFrame:
    """The counts with a zero for every label that has none. The zeros are added up with the counts, not joined: a join
    may pass over partitions that have no match, and a stream fails when part of its state was never read."""
    zeros = batch.sparkSession.createDataFrame([(lab, 0) for lab in SU.LABELS], "sentiment string, article_count long")
    counts = batch.where(F.col("sentiment").isin(*SU.LABELS)).select(*zeros.columns)
    return zeros.unionAll(counts).groupBy("sentiment").agg(F.sum("article_count").alias("article_count"))


def label_counts_plan(scored_rows: DataFrame, out: str, checkpoint: str, retain: int | None = None) -> StreamingJob:
    """All-time count per label, all three labels present, refreshed every micro-batch."""
    label = F.coalesce(F.col("sentiment"), F.lit("neutral"))
    agg = scored_rows.groupBy(label.alias("sentiment")).agg(F.count(F.lit(1)).alias("article_count"))
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return StreamingJob(
        writer.foreachBatch(SnapshotSink(out, _three_labels, retain=retain)), "running_label_counts"
    )


def word_counts_plan(words: DataFrame, out: str, checkpoint: str, name: str, compact: int = 100) -> StreamingJob:
    """Running word counts in update mode: each batch writes only the words it changed, and every ``compact``
    batches the log is compacted."""
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(ChangeLogSink(out, ["word"], "word_count", compact)), name)


def comment_word_stream(lines: DataFrame) -> DataFrame:
    return C.comment_words(C.comment_records(lines)).select("word")


def headline_word_stream(raw: DataFrame) -> DataFrame:
    return TR.headline_words(M.articles(raw).select("title")).select("word")


class RecentBuffer:
    """``foreachBatch`` sink keeping the ``keep`` most recent scored rows: the previous snapshot
    and the batch are each cut to ``keep`` rows by a per-task top-k, merged, and written as the
    snapshot of this batch id. The previous batch id is remembered between batches; the folder
    is listed only after a restart."""

    def __init__(self, path: str, keep: int = 50, retain: int | None = None):
        self.path = path
        self.keep = keep
        self.last: int | None = None
        self.retention = Retention(retain)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("event_time", SU.event_time())
        prev_id = self.last if self.last is not None and self.last < batch_id else None
        if prev_id is None:
            prev_id = latest_batch_id(spark, self.path, before=batch_id)
        if prev_id is not None:
            prev = spark.read.parquet(batch_folder(self.path, prev_id)).drop("rank")
            rows = rows.unionByName(prev.select(*rows.columns))
        ranked = top_k(rows, self.keep, SU.recent_order())
        target = batch_folder(self.path, batch_id)
        ranked.write.mode("overwrite").parquet(target)
        self.last = batch_id
        self.retention.wrote(spark, target)


def recent_plan(
    scored_rows: DataFrame, out: str, checkpoint: str, keep: int = 50, retain: int | None = None
) -> StreamingJob:
    cols = ["partition", "offset", "id", "title", "text", "source", "timestamp", "sentiment", "sentiment_score"]
    writer = scored_rows.select(*cols).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(RecentBuffer(out, keep, retain)), "running_recent_buffer")


class CountingWriter:
    """``foreachBatch`` sink that appends each non-empty micro-batch to a Parquet folder and
    records ``(batch_id, rows)`` in a report; empty batches write nothing. The row count is
    observed while writing, so the batch is read once."""

    def __init__(self, path: str, report: str):
        self.path = path
        self.report = report

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        obs = Observation(f"rows_{batch_id}")
        batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            batch_folder(self.path, batch_id)
        )
        rows = obs.get["rows"]
        spark = batch.sparkSession
        spark.createDataFrame([(int(batch_id), int(rows))], f"{BATCH_COL} long, rows long").write.mode(
            "overwrite"
        ).parquet(batch_folder(self.report, batch_id))


def counting_plan(rows: DataFrame, out: str, report: str, checkpoint: str) -> StreamingJob:
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(CountingWriter(out, report)), "rows_per_batch")


def read_report(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.parquet(report).select(BATCH_COL, "rows")


def checkpoint_of(root: str, name: str) -> str:
    return os.path.join(root, "checkpoints", name)
