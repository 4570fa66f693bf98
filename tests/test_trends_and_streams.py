"""Trends against a plain-Python reference, and streaming queries against their batch results
across several micro-batches, late rows and a restart from the checkpoint."""

from __future__ import annotations

import collections
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsmill.functions.sentiment import Lexicon
from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.operators import trends as TR
from newsmill.plans import headlines as PH
from newsmill.plans import streams as PS
from newsmill.sources.schemas import TOPIC_MESSAGE
from newsmill.streaming import queries as Q
from newsmill.streaming.sinks import ChangeLogSink, batch_ids, compacted, folded_changes, latest_snapshot, run_once
from tests.conftest import data_dir, rows
from tests.test_feed_and_messages import py_time


def odd():
    return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def test_trend_matches_reference(spark):
    folder = odd()
    scored = PH.score_headlines(spark, folder).select("timestamp", "sentiment", "sentiment_score").collect()
    expected = collections.defaultdict(list)
    timed = 0
    for r in scored:
        t = py_time(r["timestamp"])
        if t is None:
            continue
        timed += 1
        minute = int(t // 60) * 60
        for k in range(5):
            start = minute - 60 * k
            expected[(start, r["sentiment"])].append(r["sentiment_score"])
    got = {
        (int(r["window_start"].timestamp()), r["sentiment"]): (r["article_count"], r["avg_score"])
        for r in PH.sentiment_trend(spark, folder).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][0] == len(v)
        assert abs(got[k][1] - sum(v) / len(v)) < 1e-9
    assert sum(c for c, _ in got.values()) == 5 * timed


def test_trend_shares_and_daily(spark):
    folder = odd()
    shares = collections.defaultdict(float)
    for r in PH.trend_label_share(spark, folder).collect():
        shares[r["window_start"]] += r["share"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    timed = PH.score_headlines(spark, folder).where(TR.utc_time(F.col("timestamp")).isNotNull()).count()
    assert PH.daily_sentiment_trend(spark, folder).agg(F.sum("article_count")).first()[0] == timed
    counts = {r["sentiment"]: r["article_count"] for r in PH.label_counts(spark, folder).collect()}
    assert set(counts) == {"positive", "negative", "neutral"}
    assert sum(counts.values()) == pd.read_parquet(os.path.join(folder, "news_raw.parquet")).shape[0]


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stage_topic(spark, src_folder, n_files):
    """Split the raw topic into several files landed one after another (same rows)."""
    raw = spark.read.parquet(os.path.join(src_folder, "news_raw.parquet")).orderBy("partition", "offset").collect()
    stage = tempfile.mkdtemp(prefix="topic-")
    chunks = [raw[i::n_files] for i in range(n_files)]
    return stage, chunks


def _drop(spark, stage, i, rows):
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.parquet(os.path.join(stage, f"part{i}"))


def test_stream_equals_batch_with_restart(spark):
    folder = odd()
    lex = Lexicon.from_table(spark.read.parquet(os.path.join(folder, "sentiment_lexicon.parquet")))
    stage, chunks = _stage_topic(spark, folder, 3)
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    ck = tempfile.mkdtemp(prefix="ck-")

    def stream():
        return spark.readStream.schema(TOPIC_MESSAGE).option("maxFilesPerTrigger", 1).parquet(land + "/*/*.parquet")

    def run_all():
        run_once(Q.trend_plan(SC.score(M.articles(stream()), lex), out + "/trend", ck + "/trend"))
        run_once(Q.label_counts_plan(SC.score(M.articles(stream()), lex), out + "/labels", ck + "/labels"))
        run_once(Q.word_counts_plan(Q.headline_word_stream(stream()), out + "/words", ck + "/words", "w"))

    # First two files, then a restart on the same checkpoints with the third file.
    for i in range(2):
        _drop(spark, land, i, chunks[i])
    run_all()
    _drop(spark, land, 2, chunks[2])
    run_all()

    batch_trend = {(r[0], r[2]): (r[3], round(r[4], 9)) for r in PH.sentiment_trend(spark, folder).collect()}
    stream_trend = {(r[0], r[2]): (r[3], round(r[4], 9)) for r in latest_snapshot(spark, out + "/trend").collect()}
    assert stream_trend == batch_trend
    assert sorted(latest_snapshot(spark, out + "/labels").collect()) == sorted(PH.label_counts(spark, folder).collect())
    assert dict(folded_changes(spark, out + "/words", ["word"], "word_count").collect()) == dict(
        PH.headline_keyword_counts(spark, folder).collect()
    )


def test_late_row_counts_without_watermark(spark):
    lex = Lexicon.from_table(
        spark.createDataFrame([("good", "valence", 2.0)], "term string, kind string, weight double")
    )
    land = tempfile.mkdtemp(prefix="late-")
    out = tempfile.mkdtemp(prefix="late-out-")
    ck = tempfile.mkdtemp(prefix="late-ck-")
    # Made-up messages: one label, one row per micro-batch, the last one late.
    times = ["2026-03-02T10:00:00", "2026-03-02T12:00:00", "2026-03-02T12:01:00", "2026-03-02T10:00:30"]
    for i, t in enumerate(times):
        value = ('{"id": "u%d", "title": "good", "timestamp": "%s"}' % (i, t)).encode()
        _drop(spark, land, i, [(None, bytearray(value), "news-raw", 0, i, None, 0)])
        stream = spark.readStream.schema(TOPIC_MESSAGE).parquet(land + "/*/*.parquet")
        run_once(Q.trend_plan(SC.score(M.articles(stream), lex), out, ck))
    snap = latest_snapshot(spark, out).collect()
    assert len(snap) == 11
    assert sum(r["article_count"] for r in snap) == 20


def test_running_recent_buffer_keeps_newest(spark):
    folder = odd()
    buf = PS.running_recent_buffer(spark, folder)
    recent = PH.recent_headlines(spark, folder).orderBy("rank").collect()
    got = buf.orderBy("rank").collect()
    assert len(got) == 50
    assert [r["id"] for r in got[:20]] == [r["id"] for r in recent]


def test_snapshot_retention_keeps_recent_folders_of_this_run(spark):
    from newsmill.streaming.sinks import SnapshotSink

    out = tempfile.mkdtemp(prefix="retain-")
    # A folder from an earlier run must survive.
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(out, "batch_id=0"))
    sink = SnapshotSink(out, retain=2)
    for b in range(1, 6):
        sink(spark.createDataFrame([(b,)], "x int"), b)
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=4", "batch_id=5"]
    assert latest_snapshot(spark, out).first()["x"] == 5


def test_small_distinct_counts_stay_within_five_percent(spark):
    from newsmill.operators.approx import approx_distinct

    values = spark.range(5000 * 15).selectExpr("id div 15 as g", "cast(id * 7 as string) as v")
    misses = values.groupBy("g").agg(approx_distinct("v").alias("n")).where("abs(n - 15) > 0.05 * 15")
    assert misses.count() == 0


def test_recent_buffer_passes_over_an_unfinished_write_and_folds_batches(spark):
    from newsmill.streaming.queries import RecentBuffer

    out = tempfile.mkdtemp(prefix="recent-")
    os.makedirs(os.path.join(out, "batch_id=0", "_temporary", "0"))  # what a crash in the first write leaves
    columns = "partition int, offset long, id string, timestamp string"
    for batch in range(1, 4):
        rows = [(0, 10 * batch + i, f"b{batch}-{i}", f"2026-03-0{batch}T10:00:0{i}") for i in range(3)]
        RecentBuffer(out, keep=4)(spark.createDataFrame(rows, columns), batch)  # a restart each time
    ids = [r["id"] for r in latest_snapshot(spark, out).orderBy("rank").collect()]
    assert ids == ["b3-2", "b3-1", "b3-0", "b2-2"]


def test_streams_score_with_a_lexicon_too_large_for_the_plan(spark):
    from newsmill.streaming.scoring import scored_stream
    from newsmill.streaming.sinks import run_in_order

    folder, run = odd(), tempfile.mkdtemp(prefix="large-")
    raw = spark.readStream.schema(TOPIC_MESSAGE).parquet(folder + "/news_raw.parque[t]")
    lexicon = spark.read.parquet(os.path.join(folder, "sentiment_lexicon.parquet"))
    rows, before = scored_stream(raw, lexicon, run, max_literal_terms=0)
    assert before
    run_in_order([*before, Q.label_counts_plan(rows, run + "/labels", run + "/ck")])
    assert sorted(latest_snapshot(spark, run + "/labels").collect()) == sorted(PH.label_counts(spark, folder).collect())


def test_dashboard_refresh_equals_the_batch_shares(spark):
    from newsmill.plans import publish

    folder = odd()
    got = {r["sentiment"]: (r["article_count"], round(r["share"], 9)) for r in publish.dashboard_refresh(spark, folder).collect()}
    assert got == {r["sentiment"]: (r["article_count"], round(r["share"], 9)) for r in PH.label_share(spark, folder).collect()}


def test_lateness_follows_the_order_of_the_topic(spark):
    # Made-up messages: (broker minute, offset, event minute).
    seen = [(0, 0, 0), (10, 1, 10), (10, 2, 4), (20, 3, 9), (30, 4, 30), (30, 5, None)]
    at = "2026-03-02 {:02d}:{:02d}:00".format
    df = spark.createDataFrame(
        [(0, o, at(1, b), None if e is None else at(1, e)) for b, o, e in seen], "partition int, offset long, b string, timestamp string"
    ).withColumn("broker_time", F.col("b").cast("timestamp"))
    got = {r["bound_minutes"]: (r["late_messages"], r["share"]) for r in TR.late_messages(df, (0, 1, 5, 6)).collect()}
    assert got == {0: (2, 0.4), 1: (1, 0.2), 5: (1, 0.2), 6: (0, 0.0)}
    none = TR.late_messages(df.limit(0), (1, 5)).collect()
    assert [(r["late_messages"], r["share"]) for r in none] == [(0, None)] * 2


def test_change_log_is_compacted(spark, tmp_folder):
    log = os.path.join(tmp_folder, "words")
    sink, now = ChangeLogSink(log, ["word"], "word_count", compact=3), {}
    for batch in (0, 1, 2, 2, 3, 4, 5, 6):  # one batch is replayed
        changed = {f"w{batch}": 1, "all": batch + 1}
        now |= changed
        sink(spark.createDataFrame(list(changed.items()), "word string, word_count long"), batch)
        assert dict(folded_changes(spark, log, ["word"], "word_count").collect()) == now
    assert batch_ids(spark, compacted(log)) == [5, 2]
    os.mkdir(os.path.join(log, "batch_id=7"))  # a write that broke off
    assert dict(folded_changes(spark, log, ["word"], "word_count").collect()) == now


def test_label_counts_read_all_of_their_state(spark, tmp_folder, without_broadcasts):
    labels, out = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "out")
    for part in (["positive", "neutral", None], ["positive", "unknown"]):
        spark.createDataFrame([(x,) for x in part], "sentiment string").write.mode("append").parquet(labels)
        run_once(Q.label_counts_plan(spark.readStream.schema("sentiment string").parquet(labels), out, tmp_folder + "/ck"))
    assert rows(latest_snapshot(spark, out)) == [("negative", 0), ("neutral", 2), ("positive", 2)]


def test_dashboard_job_goes_on_after_a_restart_without_broadcasts(spark, tmp_folder, without_broadcasts):
    from newsmill.streaming.dashboard import run_dashboard_job

    topic, out = os.path.join(tmp_folder, "topic"), os.path.join(tmp_folder, "out")
    # Made-up messages; the last one of the first run has no label.
    for offset, labels in ((0, ["positive", "positive", None]), (3, ["neutral"])):
        sent = [(0, offset + i, f'{{"id": "a{offset + i}"' + (f', "sentiment": "{x}"}}' if x else "}")) for i, x in enumerate(labels)]
        spark.createDataFrame(sent, "partition int, offset long, value string").write.mode("append").parquet(topic)
        stream = spark.readStream.schema("partition int, offset long, value string").parquet(topic)
        run_dashboard_job(spark, stream, out, tmp_folder + "/ck")
    assert rows(latest_snapshot(spark, out + "/labels")) == [("negative", 0), ("neutral", 2), ("positive", 2)]
    assert [r["id"] for r in latest_snapshot(spark, out + "/recent").orderBy("rank").collect()] == ["a3", "a2", "a1", "a0"]
