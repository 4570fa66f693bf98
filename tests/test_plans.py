"""StreamingJob properties: scoring stays in the JVM, top-k never sorts globally, filters and column
pruning reach the scan, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

from newsmill.operators import comments as C
from newsmill.plans import comments as PC
from newsmill.plans import headlines as PH
from newsmill.sources.tables import comment_lines
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_evaluation(spark):
    plan = plan_of(PH.score_headlines(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark):
    folder = data_dir("sf0.01")
    for df in (PC.top_titles_ranking(spark, folder), PH.recent_headlines(spark, folder), PC.top_keywords(spark, folder)):
        plan = plan_of(df)
        assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(PH.decode_raw_messages(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_results_survive_repartitioning(spark):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    lines = comment_lines(spark, folder)
    base = sorted(C.comments_per_title(C.comment_records(lines)).collect())
    for n in (1, 3, 17):
        again = sorted(C.comments_per_title(C.comment_records(lines.repartition(n))).collect())
        assert again == base


def test_text_and_day_outputs_ignore_session_time_zone(spark):
    from newsmill.plans import feed as PF

    folder = data_dir("sf0.01")
    queries = [PF.feed_ingest_articles, PH.daily_sentiment_trend, PF.latest_per_poll]
    before = [sorted(map(tuple, q(spark, folder).drop("fetched_at").collect()), key=repr) for q in queries]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(tuple, q(spark, folder).drop("fetched_at").collect()), key=repr) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before


def test_every_comment_line_is_split_once(spark, sf0001):
    from newsmill.plans import comments

    for query in (comments.sentiment_per_trailer, comments.comments_per_title, comments.trending_keywords):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        splits = [line for line in plan.splitlines() if "regexp_extract_all(concat(," in line]
        assert sum(line.count("regexp_extract_all(concat(,") for line in splits) == 1, plan
        assert not any("Filter" in line for line in splits)


def test_poll_yield_reads_the_responses_twice_at_most(spark, sf0001):
    from newsmill.plans import feed

    plan = feed.feed_poll_yield(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2


def test_later_copies_of_an_article_are_neither_sorted_nor_shuffled(spark, sf001):
    from newsmill.operators import feed as FD
    from newsmill.sources.tables import read_table

    once = read_table(spark, sf001, "feed_responses").dropDuplicates(["poll_id"])
    flat = FD._exploded(FD.ok_responses(once))
    found = FD.first_seen_articles(flat)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    other = FD.first_seen_articles(flat, broadcast_rows=0)
    assert "ShuffledHashJoin" in other._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)


def test_trend_repeats_panes_and_not_rows(spark, sf001):
    from newsmill.plans import headlines

    plan = headlines.sentiment_trend(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Expand")
    assert below.count("Aggregate") == 1 and above.count("Aggregate") == 1
