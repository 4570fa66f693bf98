"""Named headline queries over a folder of tables: decoding, scoring, summaries, trends and
keyword reports over the raw article topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.operators import summaries as SU
from newsmill.operators import trends as TR
from newsmill.sources.tables import news_raw, sentiment_lexicon


def decode_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.articles(news_raw(spark, folder))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.undecodable(news_raw(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.duplicate_messages(news_raw(spark, folder))


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_raw_messages(spark, folder)
    return SC.score(decoded, sentiment_lexicon(spark, folder), key_cols=("partition", "offset"))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SU.label_counts(score_headlines(spark, folder))


def label_share(spark: SparkSession, folder: str) -> DataFrame:
    return SU.with_share(label_counts(spark, folder))


def recent_headlines(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return SU.recent_headlines(score_headlines(spark, folder), k)


def sentiment_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return SU.sentiment_by_source(score_headlines(spark, folder))


def outlet_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return SU.outlet_daily_trend(score_headlines(spark, folder))


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sentiment_trend(score_headlines(spark, folder))


def daily_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.daily_sentiment(score_headlines(spark, folder))


def watermark_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many headlines come too late for each possible watermark of the trend."""
    return TR.late_messages(M.decode_messages(news_raw(spark, folder), broker_time=True))


def trend_label_share(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trend_label_share(sentiment_trend(spark, folder))


def approx_distinct_articles_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_distinct_per_window(decode_raw_messages(spark, folder))


def headline_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.headline_keyword_counts(decode_raw_messages(spark, folder))


def trending_headline_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return TR.trending_keywords_per_window(decode_raw_messages(spark, folder), "1 hour", k)


def scored_topic_export_values(spark: SparkSession, folder: str) -> DataFrame:
    """The scored topic's messages, one JSON object per raw message (not written)."""
    return SC.scored_messages(score_headlines(spark, folder))


# Reference SQL (DuckDB) for the headline queries, over views ``news_raw`` and
# ``sentiment_lexicon``. It is an independent formulation: tokens are unnested with their
# position, tagged by a join with the lexicon and given their context with ``lag``. Values that
# are not valid UTF-8 are treated as undecodable here.
_WS = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_P = r"[!-/:-@\[-`{-~]"
_TIME = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?'"
_CAPS = "(upper(raw) = raw AND lower(raw) <> raw)"
def scoring_ctes(source: str, keys: tuple[str, ...]) -> str:
    """DuckDB CTEs that score the ``title`` of CTE ``source`` (unique on ``keys``) into
    ``labelled`` and build the sliding ``trend`` by the ``timestamp`` text."""
    k = ", ".join(f'"{c}"' for c in keys)
    on = k
    extra = "".join(f'"{c}", ' for c in keys if c not in ("id", "title", "text", "source", "timestamp"))
    return f"""
, token_lists AS (
  SELECT {k},
         list_filter(list_transform(regexp_split_to_array(title, '{_WS}+'),
                                    lambda t: regexp_replace(t, '^{_P}+|{_P}+$', '', 'g')), lambda t: t <> '') AS tl
  FROM {source}
), tokens AS (
  SELECT {k}, unnest(tl) AS raw, generate_subscripts(tl, 1) AS pos FROM token_lists
), tagged AS (
  SELECT t.*, lower(t.raw) AS term, l.kind, l.weight FROM tokens t LEFT JOIN sentiment_lexicon l ON l.term = lower(t.raw)
), context AS (
  SELECT *,
         bool_or(regexp_matches(raw, '\\pL') AND NOT {_CAPS}) OVER m AS cap_diff,
         min(CASE WHEN term = 'but' THEN pos END) OVER m AS but_pos,
         lag(kind, 1) OVER o AS k1, lag(weight, 1) OVER o AS w1,
         lag(kind, 2) OVER o AS k2, lag(weight, 2) OVER o AS w2,
         lag(kind, 3) OVER o AS k3, lag(weight, 3) OVER o AS w3
  FROM tagged
  WINDOW m AS (PARTITION BY {k}), o AS (PARTITION BY {k} ORDER BY pos)
), sums AS (
  SELECT {k}, sum(
    CASE WHEN kind = 'valence' AND weight <> 0 THEN
      ((weight + CASE WHEN {_CAPS} AND cap_diff THEN sign(weight) * 0.733 ELSE 0 END)
       + sign(weight) * (CASE WHEN k1 = 'booster' THEN w1 * 1.0 ELSE 0 END + CASE WHEN k2 = 'booster' THEN w2 * 0.95 ELSE 0 END
                         + CASE WHEN k3 = 'booster' THEN w3 * 0.9 ELSE 0 END))
      * pow(-0.74, (CASE WHEN k1 = 'negator' THEN 1 ELSE 0 END) + (CASE WHEN k2 = 'negator' THEN 1 ELSE 0 END)
                   + (CASE WHEN k3 = 'negator' THEN 1 ELSE 0 END))
      * CASE WHEN pos < but_pos THEN 0.5 WHEN pos > but_pos THEN 1.5 ELSE 1 END
    ELSE 0 END) AS s
  FROM context GROUP BY {k}
), amplified AS (
  SELECT d.*, coalesce(v.s, 0) AS s,
         least(length(title) - length(replace(title, '!', '')), 4) * 0.292
         + CASE WHEN length(title) - length(replace(title, '?', '')) > 3 THEN 0.96
                WHEN length(title) - length(replace(title, '?', '')) > 1 THEN (length(title) - length(replace(title, '?', ''))) * 0.18
                ELSE 0 END AS amp
  FROM {source} d LEFT JOIN sums v USING ({on})
), scored AS (
  SELECT *, CASE WHEN title IS NULL OR title = '' THEN 0.0 ELSE round(s2 / sqrt(s2 * s2 + 15), 4) END AS sentiment_score
  FROM (SELECT *, CASE WHEN s > 0 THEN s + amp WHEN s < 0 THEN s - amp ELSE 0 END AS s2 FROM amplified)
), labelled AS (
  SELECT {extra}id, title, text, source, "timestamp",
         CASE WHEN sentiment_score >= 0.05 THEN 'positive' WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS sentiment, CAST(sentiment_score AS DOUBLE) AS sentiment_score
  FROM scored
), timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", {_TIME})
                 THEN try_cast(replace(rtrim("timestamp", 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_time
  FROM labelled
), windows AS (
  SELECT *, CAST(to_timestamp(floor(epoch(event_time) / 60) * 60 - 60 * k) AS TIMESTAMP) AS window_start
  FROM timed, range(5) AS r(k) WHERE event_time IS NOT NULL
), trend AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, sentiment,
         count(*) AS article_count, avg(sentiment_score) AS avg_score
  FROM windows GROUP BY window_start, sentiment
)"""


_HEADLINES_CTE = f"""
WITH msgs AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, try(decode(value)) AS raw FROM news_raw
), objs AS (
  SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) END = 'OBJECT', false) AS is_object FROM msgs
), decoded AS (
  SELECT "partition", "offset", broker_time,
         CASE WHEN is_object THEN json_extract_string(raw, '$.id') END AS id,
         CASE WHEN is_object THEN json_extract_string(raw, '$.title') END AS title,
         CASE WHEN is_object THEN json_extract_string(raw, '$.text') END AS text,
         CASE WHEN is_object THEN json_extract_string(raw, '$.source') END AS source,
         CASE WHEN is_object THEN json_extract_string(raw, '$.timestamp') END AS "timestamp"
  FROM objs
){scoring_ctes("decoded", ("partition", "offset"))}, headline_words AS (
  SELECT event_time, unnest(regexp_extract_all(lower(replace(title, chr(304), 'i' || chr(775))), '[a-z]{{3,}}')) AS word
  FROM timed
)
"""

DECODE_RAW_MESSAGES_SQL = _HEADLINES_CTE + 'SELECT "partition", "offset", id, title, text, source, "timestamp" FROM decoded'

SCORED_TABLE_SQL = _HEADLINES_CTE + """
SELECT id, title, text, source, "timestamp", sentiment, CAST(sentiment_score AS FLOAT) AS sentiment_score FROM labelled"""

SCORED_TABLE_UPSERT_SQL = _HEADLINES_CTE + """
SELECT l.id, l.title, l.text, l.source, l."timestamp", l.sentiment, l.sentiment_score, l."partition", l."offset"
FROM labelled l JOIN msgs m USING ("partition", "offset")
WHERE l.id IS NOT NULL AND l.id <> ''
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY m.broker_time DESC, l."partition" DESC, l."offset" DESC) = 1"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT CAST(min_by("partition", ("partition", "offset")) AS INTEGER) AS first_partition,
       min_by("offset", ("partition", "offset")) AS first_offset,
       CAST(min_by("timestamp", ("partition", "offset")) AS TIMESTAMP) AS first_timestamp,
       count(*) AS copies, decode(value) AS value_text
FROM news_raw WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"""

SCORE_HEADLINES_SQL = _HEADLINES_CTE + "SELECT * FROM labelled"

LABEL_COUNTS_SQL = _HEADLINES_CTE + """
SELECT l.sentiment, count(s.sentiment) AS article_count
FROM (VALUES ('positive'), ('negative'), ('neutral')) l(sentiment) LEFT JOIN labelled s USING (sentiment)
GROUP BY l.sentiment"""

LABEL_SHARE_SQL = _HEADLINES_CTE + """
SELECT sentiment, article_count, CASE WHEN sum(article_count) OVER () > 0
                                      THEN article_count / sum(article_count) OVER () END AS share
FROM (SELECT l.sentiment, count(s.sentiment) AS article_count
      FROM (VALUES ('positive'), ('negative'), ('neutral')) l(sentiment) LEFT JOIN labelled s USING (sentiment)
      GROUP BY l.sentiment)"""

SENTIMENT_BY_SOURCE_SQL = _HEADLINES_CTE + """
SELECT source, sentiment, count(*) AS article_count, avg(sentiment_score) AS avg_score FROM labelled GROUP BY source, sentiment"""

SENTIMENT_TREND_SQL = _HEADLINES_CTE + "SELECT * FROM trend"

DAILY_SENTIMENT_TREND_SQL = _HEADLINES_CTE + """
SELECT CAST(substring("timestamp", 1, 10) AS DATE) AS day, sentiment, count(*) AS article_count, avg(sentiment_score) AS avg_score
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2"""

TREND_LABEL_SHARE_SQL = _HEADLINES_CTE + """
SELECT window_start, window_end, sentiment, article_count,
       article_count / sum(article_count) OVER (PARTITION BY window_start) AS share
FROM trend"""

HEADLINE_KEYWORD_COUNTS_SQL = _HEADLINES_CTE + "SELECT word, count(*) AS word_count FROM headline_words GROUP BY word"

TRENDING_HEADLINE_KEYWORDS_SQL = _HEADLINES_CTE + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT window_start, word, word_count,
         row_number() OVER (PARTITION BY window_start ORDER BY word_count DESC, word) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS window_start, word, count(*) AS word_count
        FROM headline_words WHERE event_time IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10"""

OUTLET_DAILY_TREND_SQL = _HEADLINES_CTE + """
SELECT source, CAST(substring("timestamp", 1, 10) AS DATE) AS day, count(*) AS article_count,
       avg(sentiment_score) AS avg_score, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative, count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2"""

WATERMARK_LOSS_REPORT_SQL = _HEADLINES_CTE + """
, lateness AS (
  SELECT max(event_time) OVER (ORDER BY m.broker_time, m."partition", m."offset") - event_time AS late
  FROM timed JOIN msgs m USING ("partition", "offset") WHERE event_time IS NOT NULL
)
SELECT b.bound_minutes, count(l.late) FILTER (WHERE l.late > to_minutes(b.bound_minutes)) AS late_messages,
       count(l.late) FILTER (WHERE l.late > to_minutes(b.bound_minutes)) / nullif(count(l.late), 0) AS share
FROM (VALUES (1), (5), (10), (30), (60), (180)) b(bound_minutes) LEFT JOIN lateness l ON true GROUP BY 1"""
