"""The ingest job as a stream: landed response files in, raw article JSON messages out.

Each response is paged inside its own article array, without a shuffle. A micro-batch is then reduced to the first
arrival of each URL, in every task before the shuffle, so a URL repeated in every poll, or the shared key of all
articles without one, is no hot key. Published are the URLs that no earlier micro-batch had; later copies, even with a
better title, never are.

Which URLs are known is a log with one folder per micro-batch, named by the batch's number. The clock has no part in it:
a batch asks for the URLs of the batches before it, and gets the same answer when it is replayed. The log holds 16 bytes
per URL, is compacted from time to time, and never expires. A micro-batch scans it, but shuffles only the URLs that it
has itself.

Every micro-batch is published into a folder of its own, once (or appended to Kafka), and non-ok responses are
reported by a second query with its own checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import feed as FD
from newsmill.sources.topics import Topic
from newsmill.streaming.sinks import (
    OnceSink,
    StreamingJob,
    batch_folder,
    compacted,
    log_folders,
    run_in_order,
    run_together,
    write_once,
)

CARRIED = ["title", "description", "source_name"]


class NewArticles:
    """Hands the raw messages of the articles whose URL is new to ``publish``, and then adds the URLs to the log at
    ``seen``. A batch that broke off before its URLs were logged is published again, by the same rows."""

    def __init__(self, publish: Callable[[DataFrame, int], None], seen: str, compact: int = 100):
        self.publish, self.seen, self.compact = publish, seen, compact

    def __call__(self, paged: DataFrame, batch_id: int) -> None:
        spark = paged.sparkSession
        name = F.unhex(F.substring(F.sha2("key", 256), 1, 32))
        first = FD.first_arrivals(paged, CARRIED).withColumn("name", name).persist()
        own = batch_folder(self.seen, batch_id)
        before = [f for f in log_folders(spark, self.seen, batch_id) if f != own]
        new = first
        if before:
            known = spark.read.schema("name binary").parquet(*before).join(first.select("name"), "name", "left_semi")
            new = first.join(known, "name", "left_anti")
        self.publish(FD.raw_messages(FD.to_raw_articles(new)), batch_id)
        write_once(new.select("name"), own)
        if (batch_id + 1) % self.compact == 0:
            every = spark.read.schema("name binary").parquet(*before, own)
            write_once(every, batch_folder(compacted(self.seen), batch_id))
        first.unpersist()


def error_stream(responses: DataFrame) -> DataFrame:
    """Non-ok responses, each poll reported once even if its response lands twice."""
    return FD.error_responses(responses)


def ingest_plans(responses: DataFrame, raw_topic: Topic, errors_path: str, checkpoint_root: str) -> list[StreamingJob]:
    def append(batch: DataFrame, batch_id: int) -> None:
        raw_topic.append(batch)

    sink = append if raw_topic.kind == "kafka" else OnceSink(raw_topic.path, raw_topic.records)
    paged = FD.paged_rows(responses.where(F.col("status").eqNullSafe("ok")))
    writer = paged.writeStream.option("checkpointLocation", os.path.join(checkpoint_root, "publish"))
    new = NewArticles(sink, os.path.join(checkpoint_root, "seen"))
    publish = StreamingJob(writer.foreachBatch(new), "ingest_publish")
    report = StreamingJob(
        error_stream(responses)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", errors_path)
        .option("checkpointLocation", os.path.join(checkpoint_root, "errors")),
        "ingest_errors",
    )
    return [publish, report]


def run_ingest_job(
    spark: SparkSession,
    responses: DataFrame,
    raw_topic: Topic,
    errors_path: str,
    checkpoint_root: str,
    once: bool = True,
) -> None:
    """Publish new articles and report failed responses. A rerun over the same input publishes
    nothing twice: processed files are in the source log, seen URLs in a log of their own."""
    plans = ingest_plans(responses, raw_topic, errors_path, checkpoint_root)
    if once:
        run_in_order(plans)
    else:
        run_together(spark, plans)
