"""The scoring job: stream the raw article topic, score headlines once into the scored Parquet
table, and fan out from that table to the scored topic, the sliding trend and an optional preview.

A lexicon of moderate size travels in the plan and scores the stream row by row. With a larger one, each
micro-batch is scored by the batch job (a join with the lexicon) and landed, and the landed rows are the
stream.

Scoring happens once: every micro-batch is one folder of the table, written once, and every other query
streams from the table, instead of decoding and scoring the topic once per sink.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from newsmill.functions.sentiment import MAX_LITERAL_TERMS
from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.operators import trends as TR
from newsmill.sources.schemas import SCORED_TABLE, SCORED_TABLE_DDL
from newsmill.sources.topics import Topic
from newsmill.streaming.sinks import OnceSink, Preview, SnapshotSink, StreamingJob, ensure_folder, run_in_order, run_together, write_once


def ensure_scored_table(spark: SparkSession, location: str, table: str | None = None) -> None:
    """Create the folder of the seven-column scored table and, when named, its catalog entry."""
    ensure_folder(spark, location)
    if table:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCORED_TABLE_DDL}) USING parquet "
            f"OPTIONS ('recursiveFileLookup' = 'true') LOCATION '{location}'"
        )


def read_scored_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SCORED_TABLE).option("recursiveFileLookup", "true").parquet(location)


def load_scored(scored: DataFrame, location: str, load_id: str) -> None:
    """Add one batch load to the scored table. A load is one folder, which appears when it is complete: running it
    again adds nothing, and one that broke off is written anew."""
    write_once(SC.to_scored_table(scored), os.path.join(location, f"load={load_id}"))


def scored_stream(
    raw: DataFrame, lexicon: DataFrame, work: str, max_literal_terms: int = MAX_LITERAL_TERMS
) -> tuple[DataFrame, list[StreamingJob]]:
    """Decoded and scored messages as a stream, all kept (undecodable ones score 0.0, neutral), and the jobs
    that must run before or beside it. ``work`` holds what those jobs land and their checkpoint."""
    articles = M.articles(raw)
    literal = SC.load_lexicon(lexicon, max_literal_terms)
    if literal is not None:
        return SC.score(articles, literal), []

    def scored(batch: DataFrame) -> DataFrame:
        return SC.score(batch, lexicon, key_cols=("partition", "offset"), max_literal_terms=max_literal_terms)

    spark, landed = raw.sparkSession, os.path.join(work, "scored")
    ensure_folder(spark, landed)
    writer = articles.writeStream.option("checkpointLocation", os.path.join(work, "scoring"))
    schema = scored(spark.createDataFrame([], articles.schema)).schema
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landed)
    return rows, [StreamingJob(writer.foreachBatch(OnceSink(landed, scored)), "score_batches")]


def table_plan(scored: DataFrame, location: str, checkpoint: str) -> StreamingJob:
    """Add the scored rows of every micro-batch to the table, in a folder of their own."""
    writer = scored.writeStream.option("checkpointLocation", checkpoint)
    return StreamingJob(writer.foreachBatch(OnceSink(location, SC.to_scored_table)), "scored_table")


def fanout_plans(
    spark: SparkSession, location: str, scored_topic: Topic, trend_path: str, checkpoint_root: str, preview: bool = False, retain: int | None = None
) -> list[StreamingJob]:
    """Queries that stream from the scored table: JSON messages to the scored topic, the complete
    sliding trend after every micro-batch, and printed previews of both the scored rows and the trend, newest windows
    first."""
    table = spark.readStream.schema(SCORED_TABLE).option("recursiveFileLookup", "true").parquet(location)
    scored = SC.from_scored_table(table)
    plans = [
        StreamingJob(
            scored_topic.stream_writer(SC.scored_messages(scored, keep=()), os.path.join(checkpoint_root, "topic")),
            "scored_topic",
        ),
        StreamingJob(
            TR.sentiment_panes(scored)
            .writeStream.outputMode("complete")
            .option("checkpointLocation", os.path.join(checkpoint_root, "trend"))
            .foreachBatch(SnapshotSink(trend_path, lambda panes, _: TR.trend_of_panes(panes), retain=retain)),
            "sentiment_trend",
        ),
    ]
    if preview:
        trend = TR.sentiment_trend(scored).writeStream.outputMode("complete")
        plans += [
            StreamingJob(
                scored.writeStream.option("checkpointLocation", os.path.join(checkpoint_root, "preview")).foreachBatch(Preview()), "preview"
            ),
            StreamingJob(
                trend.option("checkpointLocation", os.path.join(checkpoint_root, "trend_preview")).foreachBatch(
                    Preview(F.desc("window_start"), F.asc("sentiment"))
                ),
                "trend_preview",
            ),
        ]
    return plans


def run_scoring_job(
    spark: SparkSession,
    raw: DataFrame,
    lexicon: DataFrame,
    table_location: str,
    scored_topic: Topic,
    trend_path: str,
    checkpoint_root: str,
    once: bool = True,
    preview: bool = False,
    retain: int | None = None,
    max_literal_terms: int = MAX_LITERAL_TERMS,
    table: str | None = None,
) -> None:
    """Create the table if absent, then run the scoring query and its fan-out. With ``once`` the
    queries drain the available input in dependency order; otherwise all run continuously and a
    failure of any one stops the job."""
    ensure_scored_table(spark, table_location, table)
    scored, plans = scored_stream(raw, lexicon, os.path.join(checkpoint_root, "scoring"), max_literal_terms)
    plans.append(table_plan(scored, table_location, os.path.join(checkpoint_root, "table")))
    plans += fanout_plans(spark, table_location, scored_topic, trend_path, checkpoint_root, preview, retain)
    if once:
        run_in_order(plans)
        if table:
            spark.catalog.refreshTable(table)
    else:
        run_together(spark, plans)


def history_of(history: DataFrame, handover: Column, record: str) -> Column:
    """Which messages of a topic belong to its history: in every partition, those before the first message that came at
    or after ``handover``, or else all that are there now.

    The split is made once and kept at ``record``, one row per partition of the topic, so it stays where it is however
    the topic grows. Messages without an offset (a topic folder may hold such) are split by their broker time."""
    sent = F.col("timestamp")
    splits = history.groupBy("partition").agg(
        F.coalesce(F.min(F.when(sent >= handover, F.col("offset"))), F.max("offset") + 1).alias("next"),
        F.max(F.when(sent < handover, sent)).alias("until"),
    )
    write_once(splits, record)
    past = F.lit(False)
    for split in history.sparkSession.read.schema(splits.schema).parquet(record).collect():
        before = F.when(F.col("offset").isNull(), sent <= F.lit(split["until"])).otherwise(F.col("offset") < F.lit(split["next"]))
        past |= F.col("partition").eqNullSafe(F.lit(split["partition"])) & F.coalesce(before, F.lit(False))
    return past


def run_with_history(
    spark: SparkSession, history: DataFrame, raw: DataFrame, handover: Column, lexicon: DataFrame, table_location: str, **job
) -> None:
    """Fill one scored table from a topic's past and its future: messages before ``handover`` are scored in one batch
    from ``history``, all others by the scoring job from ``raw``. ``job`` holds the other arguments of
    ``run_scoring_job``.

    The past is split off and loaded once per table, so a restart goes on with the stream, and messages that come
    later are streamed whatever their time. Where the handover lies never changes what the table holds in the end."""
    ensure_scored_table(spark, table_location, job.get("table"))
    past = history_of(history, handover, os.path.join(table_location, "_handover"))
    terms = job.get("max_literal_terms", MAX_LITERAL_TERMS)
    scored = SC.score(M.articles(history.where(past)), lexicon, key_cols=("partition", "offset"), max_literal_terms=terms)
    load_scored(scored, table_location, "history")
    run_scoring_job(spark, raw.where(~past), lexicon, table_location, **job)
