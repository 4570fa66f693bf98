"""The whole pipeline on a few made-up documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_on_odd_rows(spark, odd, none, tmp_folder):
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(
        f"{tmp_folder}/benchmark.parquet"
    )
    for docs in (odd, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns, docs = docs.columns, stage(spark, docs, tmp_folder)
            assert docs.columns == columns
            docs.count()
        corpus_pipeline.STAGES[-1][1](spark, docs, tmp_folder).count()


def test_columns_of_documents_keep_their_values(spark, docs, tmp_folder):
    # Made-up texts, and columns named as the operators name their own.
    names = ["score", "predicted", "n_lines", "n_dropped", "n_words", "source_size", "target", "shard", "shards", "key", "_key", "others"]
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(
        f"{tmp_folder}/benchmark.parquet"
    )
    table = docs([(i, " ".join(f"w{i * j % 97}" for j in range(1, 60))) for i in range(20)]).drop("n_chars")
    table = table.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in names})
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, table, tmp_folder)
        assert found.columns[: len(table.columns)] == table.columns
        rows = found.collect()
        assert rows or name == "quality"
        assert all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in names)
    assert found.columns[len(table.columns) :] == ["mix_n_words", "mix_source_size", "mix_target", "mix_shard"]


def test_one_document_stays_of_each_group_of_near_copies(spark, docs, tmp_folder):
    # Made-up texts; some share an identifier or have none.
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("sun", "rain", "wind"))
    table = docs([(1, one), (1, two), (1, two), (2, one), (None, one), (None, three), (None, three.upper()), (None, None)])
    kept = corpus_pipeline.without_near_copies(spark, table, tmp_folder).select("doc_id", F.lower("text")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, one), (1, two), (None, three), (None, None)], key=repr)


def test_pipeline_keeps_most_documents_and_no_copies(spark):
    folder = data_dir("sf0.001")
    mixed = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in mixed.select("doc_id").distinct().collect()}
    total = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert 0.4 * total < len(ids) < total
