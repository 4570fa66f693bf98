"""The submitted jobs end to end on files they read and write themselves."""

from __future__ import annotations

import json
import os

from newsmill.jobs import comments as comment_job
from newsmill.plans import comments as PC
from tests.conftest import data_dir


def test_comment_job_from_csv_files(spark, tmp_folder):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "comment_lines.parquet")).orderBy("file_name", "line_no")
    exports = os.path.join(tmp_folder, "exports")
    os.makedirs(exports)
    for r in lines.groupBy("file_name").count().collect():
        rows = lines.where(lines.file_name == r["file_name"]).select("line").collect()
        with open(os.path.join(exports, r["file_name"]), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(x["line"] for x in rows) + "\n")
    out = os.path.join(tmp_folder, "out")
    comment_job.main(["trending_keywords", "--input", exports, "--output", out, "--checkpoint", os.path.join(tmp_folder, "ck")])
    got = {}
    for line in spark.read.text(out).collect():
        k, v = line["value"].split("\t")
        got[json.loads(k)] = json.loads(v)
    assert got == dict(PC.trending_keywords(spark, folder).collect())


def test_most_commented_job_writes_one_record(spark, tmp_folder):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "comment_lines.parquet")).orderBy("file_name", "line_no")
    exports = os.path.join(tmp_folder, "exports")
    os.makedirs(exports)
    for name in [r["file_name"] for r in lines.select("file_name").distinct().collect()]:
        rows = lines.where(lines.file_name == name).select("line").collect()
        with open(os.path.join(exports, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(x["line"] for x in rows) + "\n")
    out = os.path.join(tmp_folder, "out")
    comment_job.main(["most_commented", "--input", exports, "--output", out, "--checkpoint", os.path.join(tmp_folder, "ck")])
    records = [r["value"].split("\t") for r in spark.read.text(out).collect()]
    top = PC.most_commented_title(spark, folder).first()
    assert [(json.loads(k), json.loads(v)) for k, v in records] == [
        ("Top_Commented_Trailer", {"video_title": top["video_title"], "comment_count": top["comment_count"]})
    ]


def test_scoring_and_dashboard_jobs_share_one_table_with_a_backfill(spark, tmp_folder):
    from newsmill.jobs import dashboard, scoring
    from newsmill.operators import scoring as SC
    from newsmill.plans import headlines as PH
    from newsmill.streaming.scoring import load_scored
    from newsmill.streaming.sinks import latest_snapshot

    folder = data_dir("sf0.001")
    raw, table, ck = (os.path.join(tmp_folder, x) for x in ("raw", "table", "ck"))
    spark.read.parquet(os.path.join(folder, "news_raw.parquet")).write.parquet(raw)
    lexicon = os.path.join(folder, "sentiment_lexicon.parquet")
    args = ["--input", raw, "--lexicon", lexicon, "--output", table, "--checkpoint", ck, "--once", "--table", "scored_by_job"]
    old = PH.score_headlines(spark, folder).limit(10)
    for _ in range(2):  # a rerun of either adds nothing
        scoring.main(args)
        load_scored(old, table, "march")
    spark.catalog.refreshTable("scored_by_job")
    rows = spark.read.table("scored_by_job")
    assert rows.columns == SC.SCORED_COLUMNS
    assert rows.count() == PH.score_headlines(spark, folder).count() + 10

    shown, ck = os.path.join(tmp_folder, "shown"), os.path.join(tmp_folder, "dashboard-ck")
    topic = os.path.join(tmp_folder, "ck", "scored_topic")
    dashboard.main(["--input", topic, "--output", shown, "--checkpoint", ck, "--once"])
    labels = latest_snapshot(spark, os.path.join(shown, "labels")).collect()
    # The job ran once before the backfill and once after it, so its topic has both.
    assert sum(r["article_count"] for r in labels) == rows.count()


def test_numbered_export_files_join_records_that_span_lines(spark, tmp_folder):
    import csv
    from collections import Counter

    from newsmill.operators import multiline
    from newsmill.sources.files import read_comment_files

    exports = os.path.join(tmp_folder, "exports")
    os.makedirs(exports)
    want = Counter()
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(exports, name), "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator="\n")
            for i in range(400):
                out.writerow([f"v{i}", f"Trailer, {i % 7}", i, "", f'a "quoted"\ncomment, {i}' * (i % 4), 1])
                want[f"Trailer, {i % 7}"] += 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # several splits a file
        lines = read_comment_files(spark, exports, numbered=True).cache()
        for name in ("a.csv", "b.csv"):
            with open(os.path.join(exports, name), encoding="utf-8", newline="") as f:
                text = f.read().split("\n")[:-1]
            rows = lines.where(lines.file_name.endswith(name)).orderBy("line_no").collect()
            assert [(r["line_no"], r["line"]) for r in rows] == list(enumerate(text, 1))
        assert dict(multiline.comments_per_title(lines).collect()) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
