"""Streaming jobs that are interrupted, replayed or fed late neither lose nor repeat a row."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from newsmill.streaming.sinks import batch_folder, write_once


def forget_last_commit(checkpoint):
    """What is left when a job stops after writing a micro-batch and before committing it."""
    commits = sorted((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), reverse=True)
    for name in glob.glob(f"{checkpoint}/commits/*{commits[0]}*") + glob.glob(f"{checkpoint}/commits/.{commits[0]}.crc"):
        os.remove(name)


def test_a_write_that_broke_off_is_never_seen_and_is_repeated(spark, tmp_folder):
    table = os.path.join(tmp_folder, "table")
    df = spark.range(10)
    write_once(df, batch_folder(table, 0))
    # A second batch stopped halfway: some of its files lie in its staging folder.
    spark.range(3).write.parquet(os.path.join(table, "_staged", "batch_id=1-stopped"))
    reader = spark.read.schema("id long").option("recursiveFileLookup", "true")
    stream = spark.readStream.schema("id long").option("recursiveFileLookup", "true").parquet(table)
    assert reader.parquet(table).count() == 10
    for _ in range(2):
        write_once(spark.range(10, 15), batch_folder(table, 1))
    assert reader.parquet(table).count() == 15
    out = os.path.join(tmp_folder, "out")
    stream.writeStream.option("checkpointLocation", out + "-ck").trigger(availableNow=True).start(out).awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == list(range(15))
