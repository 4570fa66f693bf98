"""The ingest job: landed feed responses (JSON or Parquet files) to the raw article topic.

    spark-submit --py-files newsmill.zip newsmill/jobs/ingest.py --input landed/ --output raw_topic/ --checkpoint ck/ [--once]

Reruns over the same files publish nothing twice: processed files are recorded in the
checkpoint's source log and seen URLs in its state store. Failed responses are written to
``<checkpoint>/errors``.
"""

from __future__ import annotations

import os
import sys

from newsmill.jobs.common import parser, session, topic_args, topic_of
from newsmill.sources.files import read_responses
from newsmill.streaming.ingest import run_ingest_job


def main(argv: list[str] | None = None) -> None:
    p = parser("Feed ingest job")
    p.add_argument("--format", default="json", choices=("json", "parquet"))
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    topic_args(p, "raw", "news-raw")
    args = p.parse_args(argv)
    spark = session("feed-ingest", args.checkpoint)
    responses = read_responses(spark, args.input, args.format, stream=True)
    run_ingest_job(
        spark,
        responses,
        topic_of(args, "raw", args.output),
        errors_path=os.path.join(args.checkpoint, "errors"),
        checkpoint_root=os.path.join(args.checkpoint, "ingest"),
        once=args.once,
    )


if __name__ == "__main__":
    main(sys.argv[1:])
