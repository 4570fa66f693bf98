"""The typed comment table and the jobs on it, against Python's csv module on whole files."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import os
import re

import pandas as pd
import pytest

from newsmill.jobs import comments as job
from newsmill.operators import comments as C
from newsmill.operators import multiline as ML
from newsmill.operators import summaries as SU
from newsmill.plans import comments as PC
from tests.conftest import data_dir, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.path.dirname(data_dir("sf0.01")), request.param)


def rating(text):
    text = text.strip()
    return int(text) if re.fullmatch(r"-?[0-9]+", text) and int(text) in (-1, 0, 1) else None


def moment(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?", text):
        return None
    return dt.datetime.fromisoformat(text.rstrip("Z"))


def parsed(lines):
    """Comment rows of ``(file_name, line_no, line_id, line)`` tuples."""
    files = collections.defaultdict(list)
    for name, no, line_id, line in sorted(lines):
        files[name].append((line_id, no, line.replace("\r", "")))
    out = []
    for name, own in files.items():
        reader, begin = csv.reader(io.StringIO("\n".join(x[2] for x in own), newline="")), 0
        for f in reader:
            line_id, no, _ = own[begin]
            begin = reader.line_num
            if len(f) >= 6 and f[0] != "video_id":
                out.append((line_id, name, no, f[0], f[1].strip(), f[2], moment(f[3]), ",".join(f[4:-1]), rating(f[-1])))
    return out


@pytest.fixture(scope="module")
def expected(folder):
    df = pd.read_parquet(os.path.join(folder, "comment_lines.parquet"))
    return parsed(df[["file_name", "line_no", "line_id", "line"]].itertuples(index=False, name=None))


def test_comment_table(spark, folder, expected):
    assert rows(PC.comment_table_load(spark, folder)) == sorted(expected, key=repr)


def test_reaction_curve(spark, folder, expected):
    by_title = collections.defaultdict(list)
    for *_, title, _id, at, _text, stars in expected:
        if title and at:
            by_title[title].append((at.date(), stars))
    want = []
    for title, seen in by_title.items():
        first = min(day for day, _ in seen)
        for day in {d for d, _ in seen}:
            so_far = [s for d, s in seen if d <= day]
            stars = [s for s in so_far if s is not None]
            mean = sum(stars) / len(stars) if stars else None
            want.append((title, (day - first).days, sum(d == day for d, _ in seen), len(so_far), mean))
    assert rows(PC.trailer_reaction_curve(spark, folder)) == sorted(want, key=repr)


def test_scorer_evaluation(spark, folder, expected):
    got = PC.scorer_evaluation(spark, folder).collect()
    assert len({(r["rating"], r["sentiment"]) for r in got}) == len(got) == 9
    for stars in (-1, 0, 1):
        own = [r for r in got if r["rating"] == stars]
        assert sum(r["comment_count"] for r in own) == sum(e[-1] == stars for e in expected)
        assert abs(sum(r["share"] for r in own) - 1) < 1e-9


def test_empty_tables(spark):
    lines = spark.createDataFrame([], "line_id long, file_name string, line_no long, line string")
    table = ML.typed_comments(ML.records(lines))
    assert table.count() == 0 and C.reaction_curve(table).count() == 0
    counted = SU.label_agreement(table.withColumn("sentiment", table["comment"])).collect()
    assert [(r["comment_count"], r["share"]) for r in counted] == [(0, None)] * 9


def test_records_across_blocks(spark):
    # Made-up lines: breaks and commas in comments, lines that share a number, a quote that is never closed.
    text = ['v,T,c1,2026-03-02 10:00:00,"one', "", 'two, ""x""",1', "v,T,c2,bad,a,b,c,0", "short,line", 'v,T,c3,,"open', "v,T,c4,,x,1"]
    lines = [(i, "f.csv", i // 2, line) for i, line in enumerate(text)]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    want = sorted(parsed([(name, no, i, line) for i, name, no, line in lines]), key=repr)
    for block in (1, 2, 100):
        recs = ML.records(df, block=block)
        assert rows(ML.typed_comments(recs)) == want
        assert [r["fields"] for r in ML.short_records(recs).collect()] == [["short", "line"], ["v", "T", "c3", "", "open\nv,T,c4,,x,1"]]


def test_table_job(spark, tmp_folder):
    # A made-up export file.
    source, out = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "out")
    os.mkdir(source)
    with open(os.path.join(source, "a.csv"), "w", newline="") as f:
        f.write('video_id,video_title,comment_id,published_at,processed_comment,sentiment\nv,T,c,,"a\nb",1\nshort\n')
    job.main(["table", "--input", source, "--output", out, "--checkpoint", os.path.join(tmp_folder, "ck")])
    assert [r["comment"] for r in spark.read.parquet(os.path.join(out, "comments")).collect()] == ["a\nb"]
    assert [r["line_no"] for r in spark.read.parquet(os.path.join(out, "rejected")).collect()] == [4]
