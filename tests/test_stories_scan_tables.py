"""Story clustering against union-find, the blocked running scan against a plain window, and
idempotent table writes."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from newsmill.operators.scan import Running, running
from newsmill.operators.stories import story_clusters
from newsmill.plans import feed as PF
from tests.conftest import data_dir


def py_clean(s):
    if not s:
        return ""
    return re.sub(r"[^A-Za-z0-9 .,!?]+", "", re.sub(r"http\S+", "", s)).strip()


def union_find_stories(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    urls = set()
    for url, title in pairs:
        if not url:
            continue
        urls.add(url)
        find(("u", url))
        t = py_clean(title)
        if t and t != "Removed":
            union(("u", url), ("t", t))
    members = {}
    for u in urls:
        members.setdefault(find(("u", u)), []).append(u)
    out = {}
    for group in members.values():
        for u in group:
            out[u] = (min(group), len(group))
    return out


def test_story_chains(spark):
    # Made-up articles: a chain of edited headlines a-b-c-d, a pair, a loner and ignored titles.
    rows = [
        ("https://n.example/a", "Chip plant opens"), ("https://n.example/b", "Chip plant opens"),
        ("https://n.example/b", "Chip plant opens today"), ("https://n.example/c", "Chip plant opens today"),
        ("https://n.example/c", "UPDATE chip plant"), ("https://n.example/d", "UPDATE chip plant"),
        ("https://n.example/e", "Rain"), ("https://n.example/f", "Rain!"), ("https://n.example/g", "[Removed]"),
        ("https://n.example/h", "[Removed]"), ("https://n.example/i", "***"), ("https://n.example/j", "***"),
        ("", "Rain"), (None, "Rain"),
    ]
    rng = random.Random(3)
    for i in range(300):
        rows.append((f"https://r.example/{i}", f"story {rng.randint(0, 120)}"))
    flat = spark.createDataFrame(rows, "url string, title string")
    got = {r["url"]: (r["story_id"], r["story_size"]) for r in story_clusters(flat).collect()}
    assert got == union_find_stories(rows)
    assert got["https://n.example/d"] == ("https://n.example/a", 4)


def test_story_clusters_on_feed(spark):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    flat = PF.feed_articles_flat(spark, folder).select("url", "title").collect()
    got = {r["url"]: (r["story_id"], r["story_size"]) for r in PF.story_clusters(spark, folder).collect()}
    assert got == union_find_stories([(r["url"], r["title"]) for r in flat])


def test_running_scan_matches_window(spark):
    rng = random.Random(5)
    data = [(f"f{rng.randint(0, 3)}", i, rng.randint(0, 5), rng.choice([None, rng.randint(0, 100)])) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, n long, v long, m long")
    got = running(
        df, ["k"], "n",
        [Running("s_ex", F.col("v")), Running("s_in", F.col("v"), inclusive=True), Running("mx", F.col("m"), how="max", inclusive=True)],
        block=37,
    )
    w_ex = Window.partitionBy("k").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    w_in = Window.partitionBy("k").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select(
        "k", "n",
        F.coalesce(F.sum("v").over(w_ex), F.lit(0)).alias("s_ex"),
        F.sum("v").over(w_in).alias("s_in"),
        F.max("m").over(w_in).alias("mx"),
    )
    cols = ["k", "n", "s_ex", "s_in", "mx"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, ref.select(*cols).collect()))


def test_backfill_is_idempotent(spark, tmp_folder):
    from newsmill.operators import messages as M
    from newsmill.operators import scoring as SC
    from newsmill.sources.tables import news_raw, sentiment_lexicon
    from newsmill.streaming.scoring import load_scored, read_scored_table

    folder = data_dir("sf0.001")
    scored = SC.score(M.articles(news_raw(spark, folder)), sentiment_lexicon(spark, folder))
    for _ in range(2):
        load_scored(scored, tmp_folder, "load-1")
    assert read_scored_table(spark, tmp_folder).count() == news_raw(spark, folder).count()
    load_scored(scored, tmp_folder, "load-2")
    assert read_scored_table(spark, tmp_folder).count() == 2 * news_raw(spark, folder).count()


def test_story_sentiment_totals(spark):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    rows = PF.story_sentiment(spark, folder).collect()
    ingested = PF.score_ingested_articles(spark, folder).where(F.col("id") != "").count()
    assert sum(r["ingested"] for r in rows) == ingested
    for r in rows:
        assert r["positive"] + r["negative"] + r["neutral"] == r["ingested"] <= r["story_size"]
        assert (r["avg_score"] is None) == (r["ingested"] == 0)
