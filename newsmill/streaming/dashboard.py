"""The dashboard job: replay the scored topic from its first message and keep the label totals
(with shares) and the latest headlines current, refreshed on every trigger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import summaries as SU
from newsmill.sources.schemas import SCORED_ARTICLE
from newsmill.streaming import queries as Q
from newsmill.streaming.sinks import StreamingJob, run_in_order, run_together

RECENT_SHOWN = 20


def decode_scored(messages: DataFrame) -> DataFrame:
    """Scored-topic messages decoded with the explicit scored-article schema; the topic's
    partition and offset are kept for ordering."""
    body = F.from_json(F.col("value").cast("string"), SCORED_ARTICLE)
    return messages.select("partition", "offset", body.alias("m")).select("partition", "offset", "m.*")


def dashboard_plans(
    messages: DataFrame, out_root: str, checkpoint_root: str, shown: int = RECENT_SHOWN, retain: int | None = None
) -> list[StreamingJob]:
    scored = decode_scored(messages)
    return [
        Q.label_counts_plan(scored, os.path.join(out_root, "labels"), os.path.join(checkpoint_root, "labels"), retain),
        Q.recent_plan(scored, os.path.join(out_root, "recent"), os.path.join(checkpoint_root, "recent"), shown, retain),
    ]


def run_dashboard_job(
    spark: SparkSession, messages: DataFrame, out_root: str, checkpoint_root: str, once: bool = True, retain: int | None = None
) -> None:
    plans = dashboard_plans(messages, out_root, checkpoint_root, retain=retain)
    if once:
        run_in_order(plans)
    else:
        run_together(spark, plans)


def label_totals(latest_labels: DataFrame) -> DataFrame:
    """Label totals with each label's share of the total (null when the total is 0)."""
    return SU.with_share(latest_labels)
