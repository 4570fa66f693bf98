"""The dashboard job: replay the scored topic from its first message and keep label totals and
the latest headlines current in ``<output>/labels`` and ``<output>/recent`` (one snapshot per
trigger, named by batch id).

    spark-submit --py-files newsmill.zip newsmill/jobs/dashboard.py --input scored_topic/ --output dashboard/ --checkpoint ck/
"""

from __future__ import annotations

import sys

from newsmill.jobs.common import parser, session, topic_args, topic_of
from newsmill.streaming.dashboard import run_dashboard_job


def main(argv: list[str] | None = None) -> None:
    p = parser("Dashboard job")
    p.add_argument("--once", action="store_true")
    p.add_argument("--keep-snapshots", type=int, help="remove all but this many of the run's own snapshots")
    topic_args(p, "scored", "news-analyzed")
    args = p.parse_args(argv)
    spark = session("dashboard", args.checkpoint)
    messages = topic_of(args, "scored", args.input).stream(spark)
    run_dashboard_job(spark, messages, args.output, args.checkpoint, once=args.once, retain=args.keep_snapshots)


if __name__ == "__main__":
    main(sys.argv[1:])
