"""The scoring job: stream the raw article topic, score headlines into the scored Parquet table,
and fan out to the scored topic and the sliding trend.

    spark-submit --py-files newsmill.zip newsmill/jobs/scoring.py --input raw_topic/ --lexicon lexicon.parquet \
        --output warehouse/news_sentiment --checkpoint ck/ [--once] [--preview]
"""

from __future__ import annotations

import os
import sys
from functools import partial

from pyspark.sql import functions as F

from newsmill.jobs.common import parser, session, topic_args, topic_of
from newsmill.sources.schemas import LEXICON
from newsmill.streaming.scoring import run_scoring_job, run_with_history


def main(argv: list[str] | None = None) -> None:
    p = parser("Headline scoring job")
    p.add_argument("--lexicon", required=True, help="Parquet lexicon table (term, kind, weight)")
    p.add_argument("--table", default="news_sentiment")
    p.add_argument("--handover", help="score messages before this UTC time in one batch, later ones by stream")
    p.add_argument("--once", action="store_true")
    p.add_argument("--preview", action="store_true", help="also print scored rows and the trend to the console")
    p.add_argument("--keep-snapshots", type=int, help="remove all but this many of the run's own trend snapshots")
    topic_args(p, "raw", "news-raw")
    topic_args(p, "scored", "news-analyzed")
    args = p.parse_args(argv)
    spark = session("headline-scoring", args.checkpoint)
    topic = topic_of(args, "raw", args.input)
    lexicon = spark.read.schema(LEXICON).parquet(args.lexicon)
    job = run_scoring_job
    if args.handover:
        job = partial(run_with_history, history=topic.read(spark), handover=F.lit(args.handover).cast("timestamp"))
    job(
        spark,
        raw=topic.stream(spark),
        lexicon=lexicon,
        table=args.table,
        table_location=args.output,
        scored_topic=topic_of(args, "scored", os.path.join(args.checkpoint, "scored_topic")),
        trend_path=os.path.join(args.checkpoint, "trend"),
        checkpoint_root=os.path.join(args.checkpoint, "queries"),
        once=args.once,
        preview=args.preview,
        retain=args.keep_snapshots,
    )


if __name__ == "__main__":
    main(sys.argv[1:])
