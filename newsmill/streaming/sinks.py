"""Idempotent ``foreachBatch`` sinks and helpers to run streaming queries to completion.

Every sink writes one folder per micro-batch, named by batch id, so output is exactly-once without any
cross-batch transaction. Snapshots and change logs overwrite the folder when a batch is replayed after a
failure; their readers pick the newest complete folder or fold all of them. Tables and topics, whose folders
other streams follow file by file, get each folder once and with all its files at the same moment.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COL = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id}")


class Retention:
    """Keeps the newest ``keep`` snapshot folders written by this sink in this run and removes
    older ones it wrote itself; folders from earlier runs are never touched. ``keep=None`` keeps
    everything (change logs, whose folders are all needed)."""

    def __init__(self, keep: int | None):
        self.keep = keep
        self.written: list[str] = []

    def wrote(self, spark: SparkSession, path: str) -> None:
        if self.keep is None:
            return
        if path not in self.written:
            self.written.append(path)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            fs, hpath = _fs_path(spark, old)
            fs.delete(hpath, True)


class SnapshotSink:
    """Writes ``shape(batch_df, batch_id)`` as the snapshot of ``batch_id``; with ``skip_empty``
    an empty result writes nothing. ``retain`` bounds how many of this run's snapshots stay
    (None: all, as a change log needs)."""

    def __init__(
        self,
        path: str,
        shape: Callable[[DataFrame, int], DataFrame] | None = None,
        skip_empty: bool = False,
        retain: int | None = None,
    ):
        self.path = path
        self.shape = shape
        self.skip_empty = skip_empty
        self.retention = Retention(retain)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        out = self.shape(batch_df, batch_id) if self.shape else batch_df
        if self.skip_empty and out.isEmpty():
            return
        target = batch_folder(self.path, batch_id)
        out.write.mode("overwrite").parquet(target)
        self.retention.wrote(batch_df.sparkSession, target)


def write_once(df: DataFrame, target: str, partition_by: tuple[str, ...] = (), notes: dict[str, DataFrame] | None = None) -> None:
    """Write ``df`` as the folder ``target``, unless it exists. The files are written beside it in a folder that
    readers pass over, and appear all at once when that folder gets its name. A write that breaks off leaves nothing
    that a reader sees, so it can be repeated. The file system must rename a folder in one step, as HDFS does.
    ``notes`` are small tables about ``df``, kept inside the folder under names that begin with ``_``."""
    spark = df.sparkSession
    fs, final = _fs_path(spark, target)
    if fs.exists(final):
        return
    parent, name = os.path.split(target.rstrip("/"))
    staged = os.path.join(parent, "_staged", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).parquet(staged)
    for note, rows in (notes or {}).items():
        rows.write.parquet(os.path.join(staged, note))
    if not fs.rename(_fs_path(spark, staged)[1], final):
        raise OSError(f"cannot rename {staged} to {target}")


class OnceSink:
    """Writes ``shape(batch_df)`` of every micro-batch into a folder of its own, once: a replayed batch whose
    folder is there is left as it is, so that streams which read the folders see no row twice."""

    def __init__(self, path: str, shape: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.shape = shape

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        write_once(self.shape(batch_df), batch_folder(self.path, batch_id))


class Preview:
    """Prints ``shown`` rows of every micro-batch, with their texts in full. Only these rows reach the driver, however
    large the batch is. A stream that keeps state needs an ``order``, for which Spark reads the whole batch: a stream
    fails when part of its state was never read."""

    def __init__(self, *order: Column, shown: int = 20):
        self.order, self.shown = order, shown

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        (batch_df.orderBy(*self.order) if self.order else batch_df).show(self.shown, truncate=False)


def snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that readers see."""
    fs, hpath = _fs_path(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return sorted(name for name in names if name[0] not in "_.")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The batch ids that have a folder under ``path``, newest first, whether or not their write has finished."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (status.getPath().getName().partition("=") for status in fs.listStatus(hpath))
    return sorted((int(number) for name, _, number in names if name == BATCH_COL and number.isdigit()), reverse=True)


def latest_batch_id(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest batch id whose snapshot is complete (strictly before ``before`` when given), or None. A folder
    without Spark's success marker was left by a write that did not finish, and is passed over."""
    for i in batch_ids(spark, path):
        if (before is None or i < before) and is_complete(spark, batch_folder(path, i)):
            return i
    return None


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot; only its folder is read."""
    newest = latest_batch_id(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.parquet(batch_folder(path, newest))


class ChangeLogSink:
    """Writes the values that a micro-batch changed as the folder of its batch id and, after every ``compact``
    batches, the current values of all keys to a folder beside the log. Readers start from the newest of these, so
    a read never folds more than ``compact`` batches however long the stream has run."""

    def __init__(self, path: str, key: list[str], value: str, compact: int = 100):
        self.path, self.key, self.value, self.compact = path, key, value, compact

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))
        if (batch_id + 1) % self.compact == 0:
            current = folded_changes(batch_df.sparkSession, self.path, self.key, self.value, before=batch_id)
            current.write.mode("overwrite").parquet(batch_folder(compacted(self.path), batch_id))


def compacted(path: str) -> str:
    """Where the compacted values of the change log at ``path`` lie."""
    return path.rstrip("/") + "-compacted"


def log_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The complete folders of a change log that stand for all its batches: the newest compacted one and those
    written since. With ``before`` only values compacted before that batch are used."""
    base = latest_batch_id(spark, compacted(path), before)
    newer = [i for i in batch_ids(spark, path) if base is None or i > base]
    folders = [batch_folder(path, i) for i in newer if is_complete(spark, batch_folder(path, i))]
    return folders if base is None else [*folders, batch_folder(compacted(path), base)]


def folded_changes(spark: SparkSession, path: str, key: list[str], value: str, before: int | None = None) -> DataFrame:
    """Current values of a change log whose values only grow (running counts): per key, the largest value
    written by any batch."""
    return spark.read.parquet(*log_folders(spark, path, before)).groupBy(*key).agg(F.max(value).alias(value))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    fs, hpath = _fs_path(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(hpath))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (on any Hadoop file system) if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


class StreamingJob:
    """A streaming query ready to start: a configured writer and how to start it (with a
    trigger)."""

    def __init__(self, writer: DataStreamWriter, name: str):
        self.writer = writer.queryName(name)
        self.name = name

    def start(self, trigger: dict) -> StreamingQuery:
        return self.writer.trigger(**trigger).start()


def run_once(plan: StreamingJob) -> StreamingQuery:
    """Process everything available now, then stop; a failure is raised, never swallowed."""
    q = plan.start({"availableNow": True})
    q.awaitTermination()
    return q


def run_in_order(plans: Iterable[StreamingJob]) -> None:
    """Drain queries one after another: each later query reads what the earlier ones wrote."""
    for p in plans:
        run_once(p)


def run_together(spark: SparkSession, plans: Iterable[StreamingJob], processing_time: str = "10 seconds") -> None:
    """Start every query and block; when any query stops with an error, stop the others and
    raise, so one failed sink stops the whole job."""
    queries = [p.start({"processingTime": processing_time}) for p in plans]
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
