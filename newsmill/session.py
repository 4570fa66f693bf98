"""Session construction and the shared work area.

Jobs that cut lineage (iterative graph work) or land intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location that
survives the loss of any executor. The setting is read from the session. Only a local-mode
session without the setting (tests, a laptop) gets a fresh private folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Private work folders of local-mode sessions that have no shared folder configured.
_LOCAL_ROOTS: dict[int, str] = {}


def build_session(app_name: str = "newsmill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings every job relies on: UTC session time, adaptive execution with
    partition coalescing and skew-join splitting, and streaming state kept in RocksDB (the
    seen-URL set and running aggregates grow without bound, so they live on local disk with
    changelog checkpoints instead of in executor heap). Cluster sizing (executors, shuffle
    partitions, memory) is left to ``spark-submit``; note that a stateful query keeps the
    shuffle-partition count of its first run."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf or {})
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared work folder (``spark.checkpoint.dir``). In local mode without the setting, a
    fresh private folder is created and recorded in the session; on a cluster the setting is
    required."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; this job writes intermediate tables")
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
        if root is None:
            root = tempfile.mkdtemp(prefix="newsmill-")
            _LOCAL_ROOTS[id(spark.sparkContext)] = root
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    path = os.path.join(work_root(spark), job, uuid.uuid4().hex)
    return path
