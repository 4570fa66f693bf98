"""Named comment-export queries over a folder of tables. Each takes ``(spark, folder)`` and
returns a DataFrame; nothing is collected."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.text import clean_text
from newsmill.operators import approx as A
from newsmill.operators import comments as C
from newsmill.operators import export as X
from newsmill.operators import multiline as ML
from newsmill.operators import scoring as SC
from newsmill.operators import summaries as SU
from newsmill.session import run_folder
from newsmill.sources.tables import comment_lines, sentiment_lexicon


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return C.comment_records(comment_lines(spark, folder))


def comment_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    return C.line_parse(comment_lines(spark, folder))


def comment_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return C.line_rejects(comment_lines(spark, folder))


def comment_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.file_summary(comment_lines(spark, folder))


def comments_per_title(spark: SparkSession, folder: str) -> DataFrame:
    return C.comments_per_title(_records(spark, folder))


def most_commented_title(spark: SparkSession, folder: str) -> DataFrame:
    return C.most_commented_title(comments_per_title(spark, folder))


def top_titles_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return C.top_titles(comments_per_title(spark, folder), k)


def comments_per_video(spark: SparkSession, folder: str) -> DataFrame:
    return C.comments_per_video(_records(spark, folder))


def valid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return C.valid_ratings(_records(spark, folder))


def sentiment_per_trailer(spark: SparkSession, folder: str) -> DataFrame:
    return C.sentiment_per_title(valid_ratings(spark, folder))


def title_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.title_engagement(_records(spark, folder))


def title_rating_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return C.rating_breakdown(valid_ratings(spark, folder))


def most_positive_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return C.most_positive_titles(sentiment_per_trailer(spark, folder), k)


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return C.keyword_counts(C.comment_words(_records(spark, folder)))


def top_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return C.top_keywords(trending_keywords(spark, folder), k)


def keyword_counts_per_title(spark: SparkSession, folder: str) -> DataFrame:
    return C.keyword_counts_per_title(C.comment_words(_records(spark, folder)))


def top_keywords_per_title(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return C.top_keywords_per_title(keyword_counts_per_title(spark, folder), k)


def keyword_counts_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return C.keyword_counts_by_rating(C.comment_words(_records(spark, folder)))


def comment_keyword_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, how strongly it leans towards negative or positive ratings."""
    return C.keyword_rating_lift(_records(spark, folder))


def approx_top_keywords(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    words = C.comment_words(_records(spark, folder))
    return A.approx_top(words, "word", k, "word_count")


def approx_top_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    titled = C.comments_titled(_records(spark, folder)).select(F.col("title").alias("video_title"))
    return A.approx_top(titled, "video_title", k, "comment_count")


def approx_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    words = C.comment_words(_records(spark, folder)).select(
        F.when(F.col("title") != "", F.col("title")).alias("video_title"), "word"
    )
    return A.approx_distinct_by(words, "video_title", "word", "distinct_words")


def comments_per_title_multiline(spark: SparkSession, folder: str) -> DataFrame:
    return ML.comments_per_title(comment_lines(spark, folder))


def comment_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed comment table, and the records too short for it beside it; return the table as written."""
    out = run_folder(spark, "comment_table_load")
    return ML.load_comment_table(comment_lines(spark, folder), os.path.join(out, "comments"), os.path.join(out, "rejected"))


def trailer_reaction_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and ratings of every trailer by its age in days."""
    return C.reaction_curve(ML.typed_comments(ML.records(comment_lines(spark, folder))))


def scorer_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The headline scorer's labels for all rated comments against their ratings."""
    rated = ML.typed_comments(ML.records(comment_lines(spark, folder))).where(F.col("rating").isNotNull())
    cleaned = rated.select("line_id", "rating", clean_text("comment").alias("title"))
    return SU.label_agreement(SC.score(cleaned, sentiment_lexicon(spark, folder), key_cols=("line_id",)))


def comment_result_records(spark: SparkSession, folder: str) -> DataFrame:
    """The three comment jobs' key/value records (not written)."""
    return X.records(most_commented_title(spark, folder), sentiment_per_trailer(spark, folder), trending_keywords(spark, folder))


def comment_result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comment jobs' records, one text folder per job, and return them as written."""
    out = os.path.join(run_folder(spark, "comment_result_export"), "records")
    X.write_records(comment_result_records(spark, folder), out)
    return X.read_records(spark, out)


# Reference SQL (DuckDB) for the comment queries, over a view ``comment_lines``. It states the
# same rules independently of the Spark code: RE2 has no possessive quantifiers, so the field
# pattern is the plain greedy form, which matches the same text. DuckDB lower-cases U+0130 to a
# plain 'i', so the full Unicode mapping ('i' plus a combining dot) is spelled out.
_WS_RE2 = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_QUOTED_RE2 = """'^"([^"]*(?:""[^"]*)*)"?([^,]*)$'"""
COMMENT_RECORDS_SQL = f"""
WITH lines AS (
  SELECT line_id, file_name, line_no, line, replace(line, chr(13), '') AS text FROM comment_lines
), split AS (
  SELECT *, CASE WHEN text = '' THEN NULL ELSE list_transform(
      regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"')
                THEN replace(regexp_extract(f, {_QUOTED_RE2}, 1), '""', '"') || regexp_extract(f, {_QUOTED_RE2}, 2)
                ELSE f END) END AS fields
  FROM lines
), classified AS (
  SELECT *, text = '' AS is_blank, text <> '' AND fields[1] = 'video_id' AS is_header,
         coalesce(len(fields), 0) AS field_count,
         regexp_replace(fields[2], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS title,
         regexp_replace(fields[-1], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS rating_text
  FROM split
), records AS (
  SELECT line_id, file_name, line_no, CAST(field_count AS INTEGER) AS field_count,
         fields[1] AS video_id, fields[2] AS video_title, fields[5] AS comment, fields[-1] AS rating_raw, title,
         CASE WHEN field_count >= 6 AND regexp_full_match(rating_text, '-?0*[01]')
              THEN CAST(rating_text AS INTEGER) END AS rating
  FROM classified WHERE NOT is_blank AND NOT is_header
), titled AS (
  SELECT * FROM records WHERE field_count >= 2 AND title <> ''
), ratings AS (
  SELECT line_id, title AS video_title, rating FROM titled WHERE rating IS NOT NULL
), words AS (
  SELECT title, rating, unnest(regexp_extract_all(lower(replace(comment, chr(304), 'i' || chr(775))), '[a-z]{{3,}}')) AS word
  FROM records WHERE field_count >= 5
), per_title AS (
  SELECT title AS video_title, count(*) AS comment_count FROM titled GROUP BY title
), keyword_counts AS (
  SELECT word, count(*) AS word_count FROM words GROUP BY word
), means AS (
  SELECT video_title, CAST(sign(s) * (q + CASE WHEN 2 * r > n OR (2 * r = n AND q % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10000
         AS avg_sentiment
  FROM (SELECT video_title, s, n, (abs(s) * 10000) // n AS q, (abs(s) * 10000) % n AS r
        FROM (SELECT video_title, sum(rating) AS s, count(*) AS n FROM ratings GROUP BY video_title))
)
"""

COMMENT_LINE_PARSE_SQL = COMMENT_RECORDS_SQL + """
SELECT line_id, file_name, line_no, field_count, video_id, video_title, comment, rating_raw FROM records"""

COMMENTS_PER_TITLE_SQL = COMMENT_RECORDS_SQL + "SELECT video_title, comment_count FROM per_title"

MOST_COMMENTED_TITLE_SQL = COMMENT_RECORDS_SQL + """
SELECT video_title, comment_count FROM per_title ORDER BY comment_count DESC, video_title LIMIT 1"""

TOP_TITLES_RANKING_SQL = COMMENT_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY comment_count DESC, video_title) AS INTEGER) AS rank, video_title, comment_count
FROM per_title ORDER BY comment_count DESC, video_title LIMIT 10"""

COMMENTS_PER_VIDEO_SQL = COMMENT_RECORDS_SQL + """
SELECT video_id, count(*) AS comment_count, count(DISTINCT CASE WHEN title <> '' THEN title END) AS titles
FROM records WHERE field_count >= 2 GROUP BY video_id"""

VALID_RATINGS_SQL = COMMENT_RECORDS_SQL + "SELECT line_id, video_title, rating FROM ratings"

SENTIMENT_PER_TRAILER_SQL = COMMENT_RECORDS_SQL + "SELECT video_title, avg_sentiment FROM means"

TITLE_ENGAGEMENT_SUMMARY_SQL = COMMENT_RECORDS_SQL + """
SELECT p.video_title, p.comment_count, coalesce(r.rated, 0) AS rated_count, m.avg_sentiment
FROM per_title p
LEFT JOIN (SELECT video_title, count(*) AS rated FROM ratings GROUP BY video_title) r USING (video_title)
LEFT JOIN means m USING (video_title)"""

TITLE_RATING_BREAKDOWN_SQL = COMMENT_RECORDS_SQL + """
SELECT video_title, count(*) FILTER (WHERE rating = -1) AS negative, count(*) FILTER (WHERE rating = 0) AS neutral,
       count(*) FILTER (WHERE rating = 1) AS positive
FROM ratings GROUP BY video_title"""

MOST_POSITIVE_TITLES_SQL = COMMENT_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_sentiment DESC, video_title) AS INTEGER) AS rank, video_title, avg_sentiment
FROM means ORDER BY avg_sentiment DESC, video_title LIMIT 10"""

TRENDING_KEYWORDS_SQL = COMMENT_RECORDS_SQL + "SELECT word, word_count FROM keyword_counts"

TOP_KEYWORDS_SQL = COMMENT_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM keyword_counts ORDER BY word_count DESC, word LIMIT 20"""

KEYWORD_COUNTS_PER_TITLE_SQL = COMMENT_RECORDS_SQL + """
SELECT title AS video_title, word, count(*) AS word_count FROM words WHERE title <> '' GROUP BY title, word"""

TOP_KEYWORDS_PER_TITLE_SQL = COMMENT_RECORDS_SQL + """
SELECT video_title, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT video_title, word, word_count,
         row_number() OVER (PARTITION BY video_title ORDER BY word_count DESC, word) AS rank
  FROM (SELECT title AS video_title, word, count(*) AS word_count FROM words WHERE title <> '' GROUP BY title, word)
) WHERE rank <= 10"""

KEYWORD_COUNTS_BY_RATING_SQL = COMMENT_RECORDS_SQL + """
SELECT rating, word, count(*) AS word_count FROM words WHERE title <> '' AND rating IS NOT NULL GROUP BY rating, word"""

COMMENT_LINE_REJECTS_SQL = COMMENT_RECORDS_SQL + """
SELECT line_id, file_name, line_no, reason FROM (
  SELECT line_id, file_name, line_no,
         CASE WHEN is_blank THEN 'blank' WHEN is_header THEN 'header' WHEN field_count = 1 THEN 'one_field'
              WHEN field_count < 5 AND title = '' THEN 'no_title' END AS reason
  FROM classified
) WHERE reason IS NOT NULL"""

COMMENT_FILE_SUMMARY_SQL = COMMENT_RECORDS_SQL + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_blank AND NOT is_header) AS data_lines,
       count(*) FILTER (WHERE is_header) AS headers,
       count(*) FILTER (WHERE is_blank) AS blanks,
       count(*) FILTER (WHERE is_blank OR is_header OR (NOT is_blank AND NOT is_header AND
                              (field_count = 1 OR (field_count BETWEEN 2 AND 4 AND title = ''))))
         AS rejected,
       count(*) FILTER (WHERE NOT is_blank AND NOT is_header AND field_count >= 6 AND title <> ''
                        AND regexp_full_match(rating_text, '-?0*[01]')) AS rated,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf
FROM classified GROUP BY file_name"""

COMMENT_KEYWORD_LIFT_SQL = COMMENT_RECORDS_SQL + """
, rated AS (SELECT line_id, rating, comment FROM titled WHERE rating IS NOT NULL AND field_count >= 5)
, base AS (SELECT count(*) AS n, count(*) FILTER (WHERE rating = -1) AS neg, count(*) FILTER (WHERE rating = 1) AS pos
           FROM rated)
, per_word AS (
  SELECT word, count(*) AS comments, count(*) FILTER (WHERE rating = -1) AS neg, count(*) FILTER (WHERE rating = 1) AS pos
  FROM (SELECT DISTINCT line_id, rating,
               unnest(regexp_extract_all(lower(replace(comment, chr(304), 'i' || chr(775))), '[a-z]{3,}')) AS word
        FROM rated)
  GROUP BY word)
SELECT word, comments, neg / comments AS negative_share, pos / comments AS positive_share,
       (neg / comments) / (base.neg / base.n) AS negative_lift, (pos / comments) / (base.pos / base.n) AS positive_lift
FROM per_word, base"""
