"""Named feed queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmill.operators import feed as FD
from newsmill.operators import revisions as RV
from newsmill.operators import scoring as SC
from newsmill.operators import stories as ST
from newsmill.operators import trends as TR
from newsmill.plans.headlines import scoring_ctes
from newsmill.sources.tables import feed_responses, sentiment_lexicon


def feed_articles_flat(spark: SparkSession, folder: str) -> DataFrame:
    return FD.flatten_articles(FD.ok_responses(feed_responses(spark, folder)))


def feed_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return FD.error_responses(feed_responses(spark, folder))


def feed_keyword_select(spark: SparkSession, folder: str) -> DataFrame:
    return FD.select_articles(feed_articles_flat(spark, folder))


def latest_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    ranked = FD.paged_rows(FD.ok_responses(feed_responses(spark, folder)))
    return ranked.select("poll_id", "position", "rank", "fetched_at", "url", "title", "source_name", "published_at")


def first_seen_articles(spark: SparkSession, folder: str) -> DataFrame:
    return FD.first_seen_articles(feed_articles_flat(spark, folder))


def clean_feed_articles(spark: SparkSession, folder: str) -> DataFrame:
    return FD.clean_articles(feed_articles_flat(spark, folder))


def feed_ingest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest result as a DataFrame (the publishing job is ``newsmill.streaming.ingest``)."""
    return FD.ingest(feed_responses(spark, folder))


def raw_article_values(spark: SparkSession, folder: str) -> DataFrame:
    return FD.raw_messages(feed_ingest_articles(spark, folder))


def score_ingested_articles(spark: SparkSession, folder: str) -> DataFrame:
    articles = feed_ingest_articles(spark, folder)
    return SC.score(articles, sentiment_lexicon(spark, folder), key_cols=("id",))


def feed_poll_yield(spark: SparkSession, folder: str) -> DataFrame:
    return FD.poll_yield(feed_responses(spark, folder))


def ingested_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding trend of ingested articles by ingest time, computed without the topic hop."""
    return TR.sentiment_trend(score_ingested_articles(spark, folder))


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ST.story_clusters(feed_articles_flat(spark, folder))


def story_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per story cluster of feed URLs: URL count, ingested articles, mean score and label mix."""
    return ST.story_sentiment(story_clusters(spark, folder), score_ingested_articles(spark, folder))


def headline_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every article's headline, with its score and how far the edit moved it."""
    scored = SC.score(RV.headline_versions(feed_articles_flat(spark, folder)), sentiment_lexicon(spark, folder), key_cols=("url", "version"))
    return RV.with_score_change(scored).select(
        "url", "version", "title", "first_seen", "last_seen", "sightings", "sentiment", "sentiment_score", "score_change"
    )


# Reference SQL (DuckDB) for the feed queries, over a view ``feed_responses``. Identical response
# copies share a poll_id, so one row per poll is kept.
_WS = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _clean_sql(x: str) -> str:
    inner = f"regexp_replace(coalesce({x}, ''), 'http[^{_WS[1:-1]}]+', '', 'g')"
    return f"trim(regexp_replace({inner}, '[^A-Za-z0-9 .,!?]+', '', 'g'), ' ')"


_TIME = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?'"
_FEED_CTE = f"""
WITH responses AS (
  SELECT * FROM feed_responses QUALIFY row_number() OVER (PARTITION BY poll_id) = 1
), flat AS (
  SELECT poll_id, CAST(i - 1 AS INTEGER) AS position, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         a.url AS url, a.title AS title, a.description AS description, a.source.name AS source_name,
         a.publishedAt AS published_at, a.language AS language
  FROM (SELECT poll_id, fetched_at, unnest(articles) AS a, generate_subscripts(articles, 1) AS i
        FROM responses WHERE status = 'ok')
), selected AS (
  SELECT * FROM flat
  WHERE (coalesce(contains(lower(title), 'technology'), false) OR coalesce(contains(lower(description), 'technology'), false))
    AND coalesce(language = 'en', false)
), paged AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
             PARTITION BY poll_id
             ORDER BY CASE WHEN regexp_full_match(published_at, {_TIME})
                           THEN try_cast(replace(rtrim(published_at, 'Z'), 'T', ' ') AS TIMESTAMP) END DESC NULLS LAST,
                      url ASC NULLS LAST, position) AS INTEGER) AS rank
    FROM selected) WHERE rank <= 20
), first_paged AS (
  SELECT * FROM paged
  QUALIFY row_number() OVER (PARTITION BY coalesce(url, '') ORDER BY fetched_at, poll_id, position) = 1
), ingested AS (
  SELECT coalesce(url, '') AS id, {_clean_sql('title')} AS title, {_clean_sql('description')} AS text,
         coalesce(source_name, 'unknown') AS source, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, poll_id
  FROM first_paged
)
"""

FEED_ARTICLES_FLAT_SQL = _FEED_CTE + "SELECT * FROM flat"

FEED_ERROR_REPORT_SQL = _FEED_CTE + """
SELECT poll_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, status, message,
       CAST(coalesce(len(articles), 0) AS INTEGER) AS article_count
FROM responses WHERE status IS DISTINCT FROM 'ok'"""

FEED_KEYWORD_SELECT_SQL = _FEED_CTE + "SELECT * FROM selected"

LATEST_PER_POLL_SQL = _FEED_CTE + """
SELECT poll_id, position, rank, fetched_at, url, title, source_name, published_at FROM paged"""

FIRST_SEEN_ARTICLES_SQL = _FEED_CTE + """
SELECT coalesce(url, '') AS url, poll_id, position, fetched_at, title, description, source_name,
       count(*) OVER (PARTITION BY coalesce(url, '')) AS times_seen
FROM flat
QUALIFY row_number() OVER (PARTITION BY coalesce(url, '') ORDER BY fetched_at, poll_id, position) = 1"""

CLEAN_FEED_ARTICLES_SQL = _FEED_CTE + f"""
SELECT poll_id, position, {_clean_sql('title')} AS title, {_clean_sql('description')} AS text FROM flat"""

FEED_INGEST_ARTICLES_SQL = _FEED_CTE + """
SELECT id, title, text, source, timestamp FROM ingested WHERE title <> ''"""

FEED_POLL_YIELD_SQL = _FEED_CTE + """
SELECT r.poll_id, CAST(r.fetched_at AS TIMESTAMP) AS fetched_at, r.status,
       CAST(CASE WHEN r.status = 'ok' THEN coalesce(len(r.articles), 0) ELSE 0 END AS BIGINT) AS returned,
       coalesce(m.n, 0) AS matched, coalesce(p.n, 0) AS paged, coalesce(f.n, 0) AS new, coalesce(i.n, 0) AS published
FROM responses r
LEFT JOIN (SELECT poll_id, count(*) AS n FROM selected GROUP BY poll_id) m USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM paged GROUP BY poll_id) p USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM first_paged GROUP BY poll_id) f USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM ingested WHERE title <> '' GROUP BY poll_id) i USING (poll_id)"""

_INGEST_SCORING_CTE = (
    _FEED_CTE
    + """, published AS (SELECT id, title, text, source, "timestamp" FROM ingested WHERE title <> '')"""
    + scoring_ctes("published", ("id",))
)

SCORE_INGESTED_ARTICLES_SQL = _INGEST_SCORING_CTE + """
SELECT id, title, text, source, "timestamp", sentiment, sentiment_score FROM labelled"""

INGESTED_SENTIMENT_TREND_SQL = _INGEST_SCORING_CTE + "SELECT * FROM trend"


HEADLINE_REVISIONS_SQL = (
    _FEED_CTE
    + f""", sighted AS (
  SELECT url, fetched_at, poll_id, position, {_clean_sql('title')} AS title FROM flat WHERE url <> ''
), marked AS (
  SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY url ORDER BY fetched_at, poll_id, position) AS changed
  FROM sighted WHERE title NOT IN ('', 'Removed')
), numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY url ORDER BY fetched_at, poll_id, position) AS version FROM marked
), versions AS (
  SELECT url, CAST(version AS INTEGER) AS version, any_value(title) AS title, min(fetched_at) AS first_seen,
         max(fetched_at) AS last_seen, count(*) AS sightings, url AS id, '' AS text, '' AS source, '' AS "timestamp"
  FROM numbered GROUP BY url, version
)"""
    + scoring_ctes("versions", ("url", "version"))
    + """
SELECT url, version, v.title, first_seen, last_seen, sightings, sentiment, sentiment_score,
       round(sentiment_score - lag(sentiment_score) OVER (PARTITION BY url ORDER BY version), 4) AS score_change
FROM versions v JOIN labelled USING (url, version)"""
)
