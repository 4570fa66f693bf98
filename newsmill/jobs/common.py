"""Shared command-line plumbing for the submitted jobs."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from newsmill.session import CHECKPOINT_CONF, build_session
from newsmill.sources.topics import Topic


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--input", required=True, help="input location")
    p.add_argument("--output", required=True, help="output location")
    p.add_argument("--checkpoint", required=True, help="checkpoint / work location (shared file system)")
    return p


def topic_args(p: argparse.ArgumentParser, prefix: str, default_name: str) -> None:
    p.add_argument(f"--{prefix}-kafka", default=None, help="Kafka bootstrap servers; a folder topic when absent")
    p.add_argument(f"--{prefix}-name", default=default_name, help="topic name")


def topic_of(args: argparse.Namespace, prefix: str, path: str) -> Topic:
    servers = getattr(args, f"{prefix.replace('-', '_')}_kafka")
    name = getattr(args, f"{prefix.replace('-', '_')}_name")
    if servers:
        return Topic(name, kind="kafka", options={"kafka.bootstrap.servers": servers})
    return Topic(name, path=path)


def session(app: str, checkpoint: str) -> SparkSession:
    spark = build_session(app, conf={CHECKPOINT_CONF: checkpoint})
    spark.sparkContext.setCheckpointDir(checkpoint.rstrip("/") + "/rdd-checkpoints")
    return spark
