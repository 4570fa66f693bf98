"""Rewriting a table that streams keep filling.

A table is a folder that gets one folder per micro-batch or load. A rewrite makes a *version*: it reads the folders that
are there, writes their rows in another form, and notes which folders it stands for. A version appears all at once.
Readers take the newest version and the folders that came after it, so they see the old table or the new one, never a
mix, and rows that arrive during a rewrite are neither lost nor doubled. Streams go on writing folders as before.

Nothing is removed: streams that follow the table's folders keep them, and old versions stay until someone deletes them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.time import utc_day
from newsmill.sources.schemas import SCORED_TABLE
from newsmill.streaming.sinks import folders, write_once

VERSIONS, SOURCES = "_versions", "_sources"
DAY = "day"


def _newest(spark: SparkSession, location: str) -> tuple[int, str | None]:
    versions = [int(name.partition("=")[2]) for name in folders(spark, os.path.join(location, VERSIONS))]
    number = max(versions, default=0)
    return number, os.path.join(location, VERSIONS, f"version={number}") if number else None


def _sources(spark: SparkSession, version: str | None) -> set[str]:
    return {r["folder"] for r in spark.read.parquet(os.path.join(version, SOURCES)).collect()} if version else set()


def _table(spark: SparkSession, location: str, version: str | None, names: list[str]) -> DataFrame:
    """The rows of a version and of some folders, with the day of their event time."""
    rows = spark.createDataFrame([], SCORED_TABLE)
    if names:
        reader = spark.read.schema(SCORED_TABLE).option("recursiveFileLookup", "true")
        rows = reader.parquet(*[os.path.join(location, name) for name in names])
    rows = rows.select(utc_day("timestamp").alias(DAY), *SCORED_TABLE.fieldNames())
    if version:
        schema = f"{DAY} date, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCORED_TABLE)
        rows = spark.read.schema(schema).parquet(version).select(*rows.columns).unionAll(rows)
    return rows


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The scored table at ``location`` as its newest version and later folders have it, with ``day``."""
    _, version = _newest(spark, location)
    done = _sources(spark, version)
    return _table(spark, location, version, [name for name in folders(spark, location) if name not in done])


def rewrite(spark: SparkSession, location: str, change: Callable[[DataFrame], DataFrame] | None = None) -> bool:
    """Make a new version of the table, one partition per day in files of the size that adaptive execution aims at.
    ``change`` may drop rows. Without it, and without a folder that is not in the newest version yet, nothing is
    written. Says whether there is a new version."""
    number, version = _newest(spark, location)
    done, there = _sources(spark, version), folders(spark, location)
    new = [name for name in there if name not in done]
    if not new and change is None:
        return False
    rows = _table(spark, location, version, new)
    rows = (change(rows) if change else rows).hint("rebalance", DAY)
    sources = spark.createDataFrame([(name,) for name in sorted(done | set(new))], "folder string")
    write_once(rows, os.path.join(location, VERSIONS, f"version={number + 1}"), (DAY,), {SOURCES: sources})
    return True


def purge(spark: SparkSession, location: str, withdrawn: DataFrame) -> DataFrame:
    """Take the rows of ``withdrawn`` ids, ``(id, withdrawn_at)``, out of the table, all at once, and return the ids that
    had any. If none has, the table stays as it is."""
    held = current_table(spark, location).select("id").join(withdrawn, "id", "left_semi").distinct()
    removed = withdrawn.join(held, "id", "left_semi").persist()
    if not removed.isEmpty():
        rewrite(spark, location, lambda rows: rows.join(removed.select("id"), "id", "left_anti").select(*rows.columns))
    return removed
