"""Outlet runs, score quantiles, scoops, word bursts, moods and scoring gaps against plain-Python versions."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from newsmill.operators import messages as M
from newsmill.operators.bursts import word_bursts
from newsmill.operators.stories import story_clusters
from newsmill.plans import headlines as PH
from newsmill.plans import streams as PS
from newsmill.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_feed_and_messages import py_time


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.path.dirname(data_dir("sf0.01")), request.param)


def instant(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)


def utc(df, *columns):
    """Timestamps as microseconds, whatever zone Python shows them in."""
    return df.withColumns({c: F.unix_micros(c) for c in columns}).collect()


@pytest.fixture(scope="module")
def scored(spark, folder):
    """(source, event time in microseconds, score in ten-thousandths) of every headline with an event time."""
    found = PH.score_headlines(spark, folder).select("source", "timestamp", "sentiment_score").collect()
    timed = [(r["source"], py_time(r["timestamp"]), r["sentiment_score"]) for r in found]
    return [(s, round(t * 1e6), round(score * 10_000)) for s, t, score in timed if t is not None]


def cheapest_states(used, articles, share, price):
    """Least cost, then fewest hours in a burst, over every hour."""
    best = {0: (0.0, 0, ()), 1: (math.inf, 0, ())}
    for r, d in zip(used, articles):
        cost = [-r * math.log(p) - (d - r) * math.log1p(-p) for p in (share, 2 * share)]
        stay = min((best[k][0], best[k][1], best[k][2]) for k in best)
        enter = min((best[0][0] + price, best[0][1], best[0][2]), best[1])
        best = {0: (stay[0] + cost[0], stay[1], (*stay[2], 0)), 1: (enter[0] + cost[1], enter[1] + 1, (*enter[2], 1))}
    return min(best.values())[2]


def test_a_burst_goes_on_over_hours_without_articles():
    # Made-up word: used by all ten articles of hours 3 and 6, with no articles between them, and never again.
    (burst,) = word_bursts([3, 6], [10, 10], [10, 10], [20, 30], 0.05, 4.0)
    assert (burst["start"], burst["end"], burst["articles"]) == (3, 7, 20)


def plain_alerts(scored):
    hours = defaultdict(list)
    for _, at, score in scored:
        hours[at // 3_600_000_000].append(score / 10_000)
    for hour, scores in hours.items():
        before = [s for h in range(hour - 24, hour) for s in hours.get(h, [])]
        if len(set(before)) > 1:
            mood, base = sum(scores) / len(scores), sum(before) / len(before)
            deviation = math.sqrt(sum((s - base) ** 2 for s in before) / (len(before) - 1))
            if abs(mood - base) > 2 * deviation / math.sqrt(len(scores)):
                yield hour * 3_600_000_000, len(scores), round(mood, 8), round(base, 8), "up" if mood > base else "down"


def test_scoring_gaps(spark, folder):
    seen = defaultdict(lambda: ([], []))
    for side, name in enumerate(("news_raw", "news_analyzed")):
        decoded = M.decode_messages(read_table(spark, folder, name), (), broker_time=True)
        for r in decoded.select(*M.ARTICLE_FIELDS, F.unix_micros("broker_time")).collect():
            seen[tuple(r)[:5]][side].append(r[5])
    want = {}
    for article, (raw, scored) in seen.items():
        problem = "lost" if len(scored) < len(raw) else "extra" if len(scored) > len(raw) else None
        if problem is None and min(scored) > min(raw) + 600_000_000:
            problem = "late"
        if problem:
            want[article] = (problem, len(raw), len(scored), min(raw, default=None), min(scored, default=None))
    got = utc(PS.scoring_gap_report(spark, folder), "first_raw", "first_scored")
    assert want and {tuple(r)[:5]: tuple(r)[5:] for r in got} == want


def parts(df, path, by, n=3):
    """``df`` landed in ``n`` parts by its order, each when it is asked for."""
    bounds = df.agg(F.percentile_approx(by, [i / n for i in range(1, n)])).first()[0]
    for i in range(n):
        low = F.lit(True) if i == 0 else F.col(by) > F.lit(bounds[i - 1])
        high = F.lit(True) if i == n - 1 else F.col(by) <= F.lit(bounds[i])
        df.where(low & high).write.mode("append").parquet(path)
        yield i
