"""Every reference SQL statement, run in DuckDB over the same Parquet tables, returns exactly
what the Spark query returns (order-insensitive; doubles compared to 1e-9)."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from newsmill.plans import comments as PC
from newsmill.plans import feed as PF
from newsmill.plans import headlines as PH
from newsmill.plans import publish as PP
from newsmill.plans import streams as PS
from tests.conftest import data_dir

REFERENCE = {
    "comment_line_parse": (PC.comment_line_parse, PC.COMMENT_LINE_PARSE_SQL),
    "comments_per_title": (PC.comments_per_title, PC.COMMENTS_PER_TITLE_SQL),
    "most_commented_title": (PC.most_commented_title, PC.MOST_COMMENTED_TITLE_SQL),
    "top_titles_ranking": (PC.top_titles_ranking, PC.TOP_TITLES_RANKING_SQL),
    "comments_per_video": (PC.comments_per_video, PC.COMMENTS_PER_VIDEO_SQL),
    "valid_ratings": (PC.valid_ratings, PC.VALID_RATINGS_SQL),
    "sentiment_per_trailer": (PC.sentiment_per_trailer, PC.SENTIMENT_PER_TRAILER_SQL),
    "title_engagement_summary": (PC.title_engagement_summary, PC.TITLE_ENGAGEMENT_SUMMARY_SQL),
    "title_rating_breakdown": (PC.title_rating_breakdown, PC.TITLE_RATING_BREAKDOWN_SQL),
    "most_positive_titles": (PC.most_positive_titles, PC.MOST_POSITIVE_TITLES_SQL),
    "trending_keywords": (PC.trending_keywords, PC.TRENDING_KEYWORDS_SQL),
    "top_keywords": (PC.top_keywords, PC.TOP_KEYWORDS_SQL),
    "keyword_counts_per_title": (PC.keyword_counts_per_title, PC.KEYWORD_COUNTS_PER_TITLE_SQL),
    "top_keywords_per_title": (PC.top_keywords_per_title, PC.TOP_KEYWORDS_PER_TITLE_SQL),
    "keyword_counts_by_rating": (PC.keyword_counts_by_rating, PC.KEYWORD_COUNTS_BY_RATING_SQL),
    "comment_line_rejects": (PC.comment_line_rejects, PC.COMMENT_LINE_REJECTS_SQL),
    "comment_file_summary": (PC.comment_file_summary, PC.COMMENT_FILE_SUMMARY_SQL),
}
for _module in (PF, PH):
    for _name in dir(_module):
        if _name.endswith("_SQL") and not _name.startswith("_") and hasattr(_module, _name[:-4].lower()):
            _q = _name[:-4].lower()
            REFERENCE[_q] = (getattr(_module, _q), getattr(_module, _name))



REFERENCE["feed_sentiment_trend"] = (PP.feed_sentiment_trend, PF.INGESTED_SENTIMENT_TREND_SQL)
REFERENCE["headline_scoring_stream"] = (PS.headline_scoring_stream, PH.SCORED_TABLE_SQL)
REFERENCE["sentiment_trend_stream"] = (PS.sentiment_trend_stream, PH.SENTIMENT_TREND_SQL)
REFERENCE["running_label_counts"] = (PS.running_label_counts, PH.LABEL_COUNTS_SQL)
REFERENCE["keyword_counts_stream"] = (PS.keyword_counts_stream, PC.TRENDING_KEYWORDS_SQL)
REFERENCE["headline_keywords_stream"] = (PS.headline_keywords_stream, PH.HEADLINE_KEYWORD_COUNTS_SQL)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("comment_lines", "feed_responses", "news_raw", "sentiment_lexicon"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0 if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_reference_sql(spark, name, scale):
    folder = data_dir("sf0.01") if scale == "sf0.01" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    fn, sql = REFERENCE[name]
    got = canon(fn(spark, folder).collect())
    expected = canon(duck(folder, sql))
    assert got == expected
