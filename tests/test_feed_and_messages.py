"""Feed ingest and raw-message decoding against plain-Python references over the real tables."""

from __future__ import annotations

import collections
import json
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsmill.operators import feed as FD
from newsmill.operators import messages as M
from newsmill.plans import feed as PF
from newsmill.plans import headlines as PH
from newsmill.sources.tables import feed_responses, news_raw
from tests.conftest import data_dir

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")


def folders():
    base = os.path.dirname(data_dir("sf0.01"))
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


def py_clean(s):
    if not s:
        return ""
    s = re.sub(r"http\S+", "", s)
    s = re.sub(r"[^A-Za-z0-9 .,!?]+", "", s)
    return s.strip()


def py_time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        core = s.rstrip("Z").replace(" ", "T")
        frac = ""
        if "." in core:
            core, frac = core.split(".")
        dt = datetime.strptime(core, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
        return dt.timestamp() + (int(frac[:6].ljust(6, "0")) / 1e6 if frac else 0)
    except ValueError:
        return None


def py_ingest(folder):
    """The ingest rules written directly over the response rows."""
    df = pd.read_parquet(os.path.join(folder, "feed_responses.parquet"))
    df = df.drop_duplicates(subset=["poll_id"])
    paged = []
    for r in df.itertuples():
        if r.status != "ok" or r.articles is None:
            continue
        cands = []
        for pos, a in enumerate(r.articles):
            title, desc = a["title"], a["description"]
            hit = any(x is not None and "technology" in x.lower() for x in (title, desc))
            if hit and a["language"] == "en":
                t = py_time(a["publishedAt"])
                cands.append(((t is None, -(t or 0), a["url"] is None, a["url"] or "", pos), pos, a))
        cands.sort(key=lambda c: c[0])
        for _, pos, a in cands[:20]:
            paged.append((r.fetched_at, r.poll_id, pos, a))
    paged.sort(key=lambda p: (p[0], p[1], p[2]))
    seen, out = set(), {}
    for fetched, poll, pos, a in paged:
        key = a["url"] if a["url"] is not None else ""
        if key in seen:
            continue
        seen.add(key)
        title = py_clean(a["title"])
        if title:
            src = (a["source"] or {}).get("name") if a["source"] is not None else None
            ts = pd.Timestamp(fetched).tz_convert("UTC").strftime("%Y-%m-%dT%H:%M:%S.%f")
            out[key] = (title, py_clean(a["description"]), src if src is not None else "unknown", ts)
    return out


@pytest.mark.parametrize("idx", [0, 1])
def test_ingest_matches_reference(spark, idx):
    folder = folders()[idx]
    got = {r["id"]: (r["title"], r["text"], r["source"], r["timestamp"]) for r in PF.feed_ingest_articles(spark, folder).collect()}
    assert got == py_ingest(folder)


@pytest.mark.parametrize("idx", [0, 1])
def test_flatten_and_errors(spark, idx):
    folder = folders()[idx]
    df = pd.read_parquet(os.path.join(folder, "feed_responses.parquet")).drop_duplicates(subset=["poll_id"])
    ok = df[df.status == "ok"]
    expected = sum(len(a) for a in ok.articles if a is not None)
    assert PF.feed_articles_flat(spark, folder).count() == expected
    errs = {r["poll_id"]: r["article_count"] for r in PF.feed_error_report(spark, folder).collect()}
    assert errs == {r.poll_id: (len(r.articles) if r.articles is not None else 0) for r in df.itertuples() if r.status != "ok"}


def test_poll_yield_laws(spark):
    folder = folders()[1]
    y = PF.feed_poll_yield(spark, folder).collect()
    for r in y:
        assert r["returned"] >= r["matched"] >= r["paged"] >= r["new"] >= r["published"]
        assert r["paged"] <= 20
    assert sum(r["published"] for r in y) == PF.feed_ingest_articles(spark, folder).count()


def py_decode(value: bytes):
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None
    return text, obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("idx", [0, 1])
def test_decode_and_quarantine(spark, idx):
    folder = folders()[idx]
    raw = pd.read_parquet(os.path.join(folder, "news_raw.parquet"))
    got = {(r["partition"], r["offset"]): r for r in PH.decode_raw_messages(spark, folder).collect()}
    reasons = {(r["partition"], r["offset"]): r["reason"] for r in PH.undecodable_messages(spark, folder).collect()}
    assert len(got) == len(raw)
    for r in raw.itertuples():
        key = (r.partition, r.offset)
        text, obj = py_decode(r.value) if r.value is not None else (None, None)
        fields = {f: (obj.get(f) if obj else None) for f in ("id", "title", "text", "source", "timestamp")}
        fields = {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in fields.items()}
        assert {f: got[key][f] for f in fields} == fields, key
        reason = "not_json" if obj is None else "no_id" if not fields["id"] else "no_title" if not fields["title"] else None
        assert reasons.get(key) == reason, key


def test_duplicates(spark):
    folder = folders()[1]
    raw = pd.read_parquet(os.path.join(folder, "news_raw.parquet"))
    groups = collections.defaultdict(list)
    for r in raw.itertuples():
        if r.value is not None:
            groups[bytes(r.value)].append((r.partition, r.offset))
    expected = {min(v): len(v) for v in groups.values() if len(v) > 1}
    got = {(r["first_partition"], r["first_offset"]): r["copies"] for r in PH.duplicate_message_report(spark, folder).collect()}
    assert got == expected


def test_first_seen_counts(spark):
    folder = folders()[1]
    fs = PF.first_seen_articles(spark, folder).collect()
    assert sum(r["times_seen"] for r in fs) == PF.feed_articles_flat(spark, folder).count()
    assert len({r["url"] for r in fs}) == len(fs)


def test_row_local_paging_equals_window_paging(spark):
    folder = folders()[1]
    responses = feed_responses(spark, folder)
    cols = ["poll_id", "position", "rank", "url"]
    by_array = FD.paged_rows(FD.ok_responses(responses)).select(*cols)
    by_window = FD.latest_per_poll(FD.select_articles(FD.flatten_articles(FD.ok_responses(responses)))).select(*cols)
    assert sorted(map(tuple, by_array.collect()), key=repr) == sorted(map(tuple, by_window.collect()), key=repr)


# Made-up message values: several JSON readers take the first four for the object they start with.
NOT_ONE_OBJECT = [
    '{"id":"a"}{"id":"b"}',
    "{'id':'a'}",
    '{"id":"a"} junk }',
    '{"id":"a","title":NaN}',
    '{"id":"a"},"value":{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}],"x":[{"id":"b"}',
    '[{"id":"a"}]',
    '"id"',
    "null",
    "",
    "{",
    None,
]


def test_only_a_single_json_object_is_decoded(spark):
    values = [*NOT_ONE_OBJECT, "{}", ' {"id":"a","more":[{"x":1}]}\n']
    rows = [(0, i, None if v is None else v.encode(), None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    found = {r["offset"]: (r["is_object"], r["id"]) for r in M.decode_messages(messages).collect()}
    assert [found[i] for i in range(len(values))] == [(False, None)] * len(NOT_ONE_OBJECT) + [(True, None), (True, "a")]
    reasons = {r["offset"]: r["reason"] for r in M.undecodable(messages).collect()}
    assert all(reasons[i] == "not_json" for i in range(len(NOT_ONE_OBJECT)))


def test_texts_of_polls_that_came_once_are_not_shuffled(spark, tmp_folder, without_broadcasts):
    from newsmill.sources.schemas import FEED_RESPONSE

    # Made-up responses: poll 1 was landed twice, poll 2 once, and poll 3 has no articles.
    article = {"url": "u", "title": "t", "description": "d", "source": {"name": "S"}, "publishedAt": None, "language": "en"}
    polls = [(1, None, "ok", None, [article, article])] * 2 + [(2, None, "ok", None, [article]), (3, None, "ok", None, None)]
    spark.createDataFrame(polls, FEED_RESPONSE).write.parquet(tmp_folder + "/responses")
    responses = spark.read.schema(FEED_RESPONSE).parquet(tmp_folder + "/responses")
    flat = FD.flatten_articles(responses)
    assert "SortMergeJoin" not in flat._jdf.queryExecution().toString()
    for df in (flat, FD.flatten_articles(responses, broadcast_polls=0)):
        assert sorted((r["poll_id"], r["position"]) for r in df.collect()) == [(1, 0), (1, 1), (2, 0)]
