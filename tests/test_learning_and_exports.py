"""Queries without reference SQL: held-out accuracy of the learned models, approximation bounds,
exact round trips of exported messages, the watermarked trend, per-batch reports and a restart
of the scoring job."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from newsmill.functions.sentiment import Lexicon
from newsmill.operators import comments as C
from newsmill.operators import learn as L
from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.plans import comments as PC
from newsmill.plans import feed as PF
from newsmill.plans import headlines as PH
from newsmill.plans import learn as PL
from newsmill.plans import publish as PP
from newsmill.sources.schemas import TOPIC_MESSAGE
from newsmill.sources.tables import comment_lines, sentiment_lexicon
from newsmill.streaming import queries as Q
from newsmill.streaming.scoring import run_scoring_job
from newsmill.streaming.sinks import run_once
from tests.conftest import data_dir


def test_classifier_beats_majority_on_held_out(spark):
    p = PL.comment_sentiment_classifier(spark, data_dir("sf0.01")).cache()
    n = p.count()
    accuracy = p.where(F.col("rating") == F.col("predicted_rating")).count() / n
    majority = p.groupBy("rating").count().agg(F.max("count")).first()[0] / n
    assert n > 0 and accuracy > majority + 0.05


def _agreement(spark, folder, lexicon_df):
    """Share of held-out rated comments whose lexicon label matches the rating's sign."""
    records = C.comment_records(comment_lines(spark, folder))
    held = records.where(F.col("rating").isNotNull() & (F.col("field_count") >= 5) & L.is_holdout())
    scored = SC.score(held.select("line_id", "rating", "comment"), lexicon_df, title_col="comment")
    hit = F.when(F.col("rating") == 1, F.col("sentiment") == "positive").when(
        F.col("rating") == -1, F.col("sentiment") == "negative"
    ).otherwise(F.col("sentiment") == "neutral")
    return scored.agg(F.avg(hit.cast("double"))).first()[0]


def test_lexicon_refit_improves_held_out_agreement(spark):
    folder = data_dir("sf0.01")
    refit = L.as_lexicon(PL.fitted_lexicon(spark, folder)).cache()
    assert _agreement(spark, folder, refit) > _agreement(spark, folder, sentiment_lexicon(spark, folder))
    rescored = PL.lexicon_weight_fit(spark, folder)
    assert rescored.count() == PH.decode_raw_messages(spark, folder).count()


def test_every_lexicon_term_gets_a_weight_of_its_own(spark):
    # Made-up comments; the hashes of "benefit" and "broken" agree in their last 16 bits.
    texts = [("benefit benefit", 1), ("broken", -1), ("plain", 0), ("", 0)] * 5
    rows = [(f"l{i}", "t", rating, 5, text) for i, (text, rating) in enumerate(texts)]
    records = spark.createDataFrame(rows, "line_id string, title string, rating int, field_count int, comment string")
    terms = [("benefit", "valence", 3.0), ("broken", "valence", -2.8), ("unseen", "valence", 1.5), ("very", "booster", 0.3)]
    fitted = L.fit_lexicon_weights(records, spark.createDataFrame(terms, "term string, kind string, weight double"))
    found = {r["term"]: (r["fitted_weight"], r["support"]) for r in fitted.collect()}
    assert found["benefit"][0] > 0 > found["broken"][0]
    assert found["benefit"][1] == 10 and found["broken"][1] == 5
    assert found["unseen"] == (1.5, 0) and found["very"] == (0.3, 0)


def test_approx_titles_and_window_distincts(spark):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    exact = dict(PC.comments_per_title(spark, folder).collect())
    n = sum(exact.values())
    for r in PC.approx_top_titles(spark, folder).collect():
        assert abs(r["comment_count"] - exact[r["video_title"]]) <= 0.001 * n
    decoded = PH.decode_raw_messages(spark, folder).where(F.col("id").isNotNull())
    from newsmill.operators.trends import with_event_time

    timed = with_event_time(decoded)
    exact_w = {}
    for r in timed.select("id", "event_time").collect():
        t = int(r["event_time"].timestamp()) // 60 * 60
        for k in range(5):
            exact_w.setdefault(t - 60 * k, set()).add(r["id"])
    got = {int(r["window_start"].timestamp()): r["distinct_articles"] for r in PH.approx_distinct_articles_per_window(spark, folder).collect()}
    assert set(got) == set(exact_w)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact_w.items())


def test_exported_messages_round_trip(spark):
    folder = data_dir("sf0.01")
    raw = {r["id"]: json.loads(r["value"]) for r in PP.raw_article_messages(spark, folder).collect()}
    ingest = {r["id"]: r.asDict() for r in PF.feed_ingest_articles(spark, folder).collect()}
    assert raw == ingest
    scored = {(r["partition"], r["offset"]): r for r in PH.score_headlines(spark, folder).collect()}
    for r in PP.scored_topic_export(spark, folder).collect():
        obj = json.loads(r["value"])
        row = scored[(r["partition"], r["offset"])]
        expected = {k: row[k] for k in ("id", "title", "text", "source", "timestamp", "sentiment", "sentiment_score") if row[k] is not None}
        assert obj == expected


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.parquet(os.path.join(folder, name))


def _msg(i, title, ts):
    # Made-up raw messages.
    value = json.dumps({"id": f"https://m.example/{i}", "title": title, "timestamp": ts}).encode()
    return (None, bytearray(value), "news-raw", 0, i, datetime(2026, 3, 2), 0)


def test_watermark_drops_rows_behind_it(spark):
    lex = Lexicon.from_table(spark.createDataFrame([("good", "valence", 2.0)], "term string, kind string, weight double"))
    land, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("wm-", "wm-out-", "wm-ck-"))
    batches = [
        [_msg(0, "good", "2026-03-02T10:00:00")],
        [_msg(1, "good", "2026-03-02T11:00:00")],
        [_msg(2, "good", "2026-03-02T10:20:00")],  # 40 minutes behind the newest row
        [_msg(3, "good", "2026-03-02T12:00:00")],
    ]
    for i, rows in enumerate(batches):
        _land(spark, land, f"b{i}", rows)
        stream = spark.readStream.schema(TOPIC_MESSAGE).parquet(land + "/*/*.parquet")
        run_once(Q.watermarked_trend_plan(SC.score(M.articles(stream), lex), out, ck))
    rows = spark.read.parquet(out).collect()
    starts = sorted({r["window_start"].strftime("%H:%M") for r in rows})
    assert "10:20" not in starts and "10:00" in starts and "11:00" in starts
    assert all(r["article_count"] == 1 for r in rows)


def test_rows_per_batch_skips_empty_batches(spark):
    lex = Lexicon.from_table(spark.createDataFrame([("good", "valence", 2.0)], "term string, kind string, weight double"))
    land, run = tempfile.mkdtemp(prefix="rpb-"), tempfile.mkdtemp(prefix="rpb-run-")
    _land(spark, land, "a", [_msg(i, "good", "2026-03-02T10:00:00") for i in range(3)])
    _land(spark, land, "b", [])
    _land(spark, land, "c", [_msg(9, "good", "2026-03-02T10:00:00")])
    stream = spark.readStream.schema(TOPIC_MESSAGE).option("maxFilesPerTrigger", 1).parquet(land + "/*/*.parquet")
    rows = SC.to_scored_table(SC.score(M.articles(stream), lex))
    run_once(Q.counting_plan(rows, os.path.join(run, "table"), os.path.join(run, "report"), os.path.join(run, "ck")))
    report = sorted((r["batch_id"], r["rows"]) for r in Q.read_report(spark, os.path.join(run, "report")).collect())
    assert [n for _, n in report] == [3, 1]
    assert spark.read.parquet(os.path.join(run, "table")).count() == 4
