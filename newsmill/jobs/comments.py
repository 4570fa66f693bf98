"""Comment jobs over raw CSV export files, each writing key/value records (JSON key, tab, JSON
value) to the output folder; ``table`` writes the typed comment table to ``<output>/comments`` and records too short
for it to ``<output>/rejected``.

    spark-submit --py-files newsmill.zip newsmill/jobs/comments.py most_commented --input exports/ --output out/ --checkpoint ck/
"""

from __future__ import annotations

import os
import sys

from newsmill.jobs.common import parser, session
from newsmill.operators import comments as C
from newsmill.operators import export as X
from newsmill.operators.multiline import load_comment_table
from newsmill.sources.files import read_comment_files

JOBS = ("most_commented", "sentiment_per_trailer", "trending_keywords", "table")


def main(argv: list[str] | None = None) -> None:
    p = parser("Comment export jobs")
    p.add_argument("job", choices=JOBS)
    args = p.parse_args(argv)
    spark = session(f"comments-{args.job}", args.checkpoint)
    if args.job == "table":
        lines = read_comment_files(spark, args.input, numbered=True)
        load_comment_table(lines, os.path.join(args.output, "comments"), os.path.join(args.output, "rejected"))
        return
    records = C.comment_records(read_comment_files(spark, args.input))
    if args.job == "most_commented":
        top = C.most_commented_title(C.comments_per_title(records))
        out = X.records(top, _empty_means(spark), _empty_words(spark))
    elif args.job == "sentiment_per_trailer":
        means = C.sentiment_per_title(C.valid_ratings(records))
        out = X.records(_empty_top(spark), means, _empty_words(spark))
    else:
        words = C.keyword_counts(C.comment_words(records))
        out = X.records(_empty_top(spark), _empty_means(spark), words)
    out.select("line").write.mode("errorifexists").text(args.output)


def _empty_top(spark):
    return spark.createDataFrame([], "video_title string, comment_count long")


def _empty_means(spark):
    return spark.createDataFrame([], "video_title string, avg_sentiment double")


def _empty_words(spark):
    return spark.createDataFrame([], "word string, word_count long")


if __name__ == "__main__":
    main(sys.argv[1:])
