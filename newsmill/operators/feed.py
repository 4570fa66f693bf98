"""Article-search feed ingest: from landed search responses to cleaned, deduplicated, titled
articles ready to publish on the raw article topic.

Arrival order is ``(fetched_at, poll_id, position)``. Deduplication by URL keeps the first
arrival with ``min`` over a struct that starts with the arrival order: a hash aggregation with
map-side partial results, so even the shared key of all URL-less articles (or a URL repeated
in every poll) costs one partial row per task instead of one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.text import clean_text
from newsmill.functions.time import utc_iso, utc_time
from newsmill.operators.common import landed, top_k_per_group

KEYWORD = "technology"
LANGUAGE = "en"
PAGE_SIZE = 20
UNKNOWN_SOURCE = "unknown"
WITHDRAWN = "[Removed]"  # the title that the search service gives to a withdrawn article
BROADCAST_WINNERS = 500_000  # rows of a URL and a few numbers: some 60 MB
BROADCAST_POLLS = 1_000_000  # rows of one number: some 30 MB

# A response landed twice is an identical copy with the same poll_id. Where rows are reduced to a few
# plain columns, ``distinct()`` removes the copies: a hash aggregation keyed by the whole row, so no poll is
# a hot key. Rows that carry texts are compared only for polls that came more than once.


def ok_responses(responses: DataFrame) -> DataFrame:
    """Responses whose status is exactly 'ok' (copies not yet removed)."""
    return responses.where(F.col("status").eqNullSafe("ok"))


def poll_summaries(responses: DataFrame) -> DataFrame:
    """One row per poll: poll_id, fetched_at, status, message and the number of articles."""
    return responses.select(
        "poll_id",
        "fetched_at",
        "status",
        "message",
        F.coalesce(F.size("articles"), F.lit(0)).cast("int").alias("article_count"),
    ).distinct()


def error_responses(responses: DataFrame) -> DataFrame:
    """Responses whose status is not exactly 'ok' (null included), with the service's message."""
    return poll_summaries(responses.where(~F.col("status").eqNullSafe("ok")))


def flatten_articles(ok: DataFrame, broadcast_polls: int = BROADCAST_POLLS) -> DataFrame:
    """One row per array element of ok responses, in array order; null or empty arrays give none.
    Rows of a response landed twice are kept once. Up to ``broadcast_polls`` polls that came more than once are sent
    to the tasks that read the responses, so that only the articles of such polls are shuffled."""
    again = ok.groupBy(F.col("poll_id").alias("again")).count().where(F.col("count") > 1).select("again")
    if again.count() <= broadcast_polls:
        again = F.broadcast(again)
    same = F.col("poll_id").eqNullSafe(F.col("again"))
    once, repeated = ok.join(again, same, "left_anti"), ok.join(again, same, "left_semi")
    return _exploded(once).unionAll(_exploded(repeated).distinct())


def _exploded(ok: DataFrame) -> DataFrame:
    exploded = ok.select("poll_id", "fetched_at", F.posexplode("articles").alias("position", "a"))
    return exploded.select(
        "poll_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        F.col("a.url").alias("url"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.source.name").alias("source_name"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.language").alias("language"),
    )


def matches(title: Column, description: Column, keyword: str = KEYWORD) -> Column:
    """Case-insensitive substring match in the raw title or description; null never matches."""
    kw = keyword.lower()
    return F.coalesce(F.lower(title).contains(kw), F.lit(False)) | F.coalesce(
        F.lower(description).contains(kw), F.lit(False)
    )


def select_articles(flat: DataFrame, keyword: str = KEYWORD, language: str = LANGUAGE) -> DataFrame:
    return flat.where(matches(F.col("title"), F.col("description"), keyword) & (F.col("language") == language))


def page_order() -> list[Column]:
    """Latest publication first (unreadable or missing times last), then url, then position."""
    return [F.desc_nulls_last("published_ts"), F.asc_nulls_last("url"), F.asc("position")]


def latest_per_poll(selected: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Per poll, the ``k`` most recently published articles of already flattened rows, with their
    1-based rank. A poll holds one response page, so each window partition is small, and
    WindowGroupLimit trims before the shuffle. Responses that still hold their article array are
    paged without any shuffle by ``paged_rows``."""
    timed = selected.withColumn("published_ts", utc_time(F.col("published_at")))
    return top_k_per_group(timed, ["poll_id"], k, page_order()).drop("published_ts")


def _page_compare(left: Column, right: Column) -> Column:
    """Comparator of the page order: published time descending with missing times last, then
    url ascending with nulls last, then position."""

    def nulls_last(a: Column, b: Column, descending: bool) -> Column:
        before, after = (F.lit(-1), F.lit(1))
        gt, lt = (before, after) if descending else (after, before)
        return (
            F.when(a.isNull() & b.isNull(), F.lit(0))
            .when(a.isNull(), F.lit(1))
            .when(b.isNull(), F.lit(-1))
            .when(a > b, gt)
            .when(a < b, lt)
            .otherwise(F.lit(0))
        )

    by_time = nulls_last(left["published_ts"], right["published_ts"], True)
    by_url = nulls_last(left["url"], right["url"], False)
    by_pos = nulls_last(left["position"], right["position"], False)
    return F.when(by_time != 0, by_time).when(by_url != 0, by_url).otherwise(by_pos)


def selects(article: Column, keyword: str = KEYWORD, language: str = LANGUAGE) -> Column:
    """Whether an element of a response's article array matches the keyword and the language."""
    hit = matches(article["title"], article["description"], keyword)
    return hit & F.coalesce(article["language"] == language, F.lit(False))


def paged_rows(responses: DataFrame, keyword: str = KEYWORD, language: str = LANGUAGE, k: int = PAGE_SIZE) -> DataFrame:
    """The ``k`` latest matching articles of every response, ranked, computed inside each
    response's own article array (filter, sort, slice): no shuffle and no window, so the same
    code pages a stream of responses."""

    def tag(a: Column, i: Column) -> Column:
        return F.struct(
            i.cast("int").alias("position"),
            a["url"].alias("url"),
            a["title"].alias("title"),
            a["description"].alias("description"),
            a["source"]["name"].alias("source_name"),
            a["publishedAt"].alias("published_at"),
            a["language"].alias("language"),
            utc_time(a["publishedAt"]).alias("published_ts"),
        )

    selected = F.filter(F.transform(F.col("articles"), tag), lambda a: selects(a, keyword, language))
    page = F.slice(F.array_sort(selected, _page_compare), 1, k)
    rows = responses.select("poll_id", "fetched_at", F.posexplode(page).alias("i", "a"))
    paged = rows.select(
        "poll_id",
        F.col("a.position").alias("position"),
        (F.col("i") + 1).cast("int").alias("rank"),
        "fetched_at",
        "a.url",
        "a.title",
        "a.description",
        "a.source_name",
        "a.published_at",
        "a.language",
    )
    return paged if responses.isStreaming else paged.distinct()


def arrival_key(url: Column) -> Column:
    """The deduplication key: the exact URL, with null treated as ''."""
    return F.coalesce(url, F.lit(""))


def first_arrivals(rows: DataFrame, carry: list[str]) -> DataFrame:
    """Per URL key, the first arrival by (fetched_at, poll_id, position) with ``carry`` columns,
    plus ``times_seen``: all rows with the key."""
    order = ["fetched_at", "poll_id", "position"]
    first = rows.groupBy(arrival_key(F.col("url")).alias("key")).agg(
        F.min(F.struct(*order, *[c for c in carry if c not in order])).alias("first"),
        F.count(F.lit(1)).alias("times_seen"),
    )
    return first.select("key", "first.*", "times_seen")


def first_seen_articles(flat: DataFrame, broadcast_rows: int = BROADCAST_WINNERS) -> DataFrame:
    """Per URL, its first arrival among all returned articles, with ``times_seen``.

    First arrivals are found on narrow rows and landed; only then are their texts fetched. Up to ``broadcast_rows``
    of them are sent to the tasks that read the articles, so the texts of later copies are neither sorted nor
    shuffled. More of them meet the articles in a hash join, which shuffles every text once and sorts none."""
    first = landed(first_arrivals(flat, []), "first-arrivals").select(
        "key", F.col("poll_id").alias("in_poll"), F.col("position").alias("at"), "times_seen"
    )
    first = F.broadcast(first) if first.count() <= broadcast_rows else first.hint("shuffle_hash")
    own = (F.col("poll_id") == F.col("in_poll")) & (F.col("position") == F.col("at"))
    return flat.join(first, own).select(
        F.col("key").alias("url"), "poll_id", "position", "fetched_at", "title", "description", "source_name", "times_seen"
    )


def withdrawn_articles(flat: DataFrame) -> DataFrame:
    """``(id, withdrawn_at)`` of the URLs whose latest copy is marked as withdrawn, with the time of that copy. An
    article that came back with another title is not withdrawn."""
    gone = F.coalesce(F.col("title") == WITHDRAWN, F.lit(False))
    last = flat.where(F.col("url") != "").groupBy("url").agg(
        F.max(F.struct("fetched_at", "poll_id", "position", gone.alias("gone"))).alias("last")
    )
    return last.where("last.gone").select(F.col("url").alias("id"), F.col("last.fetched_at").alias("withdrawn_at"))


def clean_articles(flat: DataFrame) -> DataFrame:
    return flat.select("poll_id", "position", clean_text("title").alias("title"), clean_text("description").alias("text"))


def to_raw_articles(first: DataFrame) -> DataFrame:
    """Cleaned raw-article records of first arrivals, untitled ones dropped after deduplication
    (a URL whose first copy cleans to an empty title is never published)."""
    out = first.select(
        F.col("key").alias("id"),
        clean_text("title").alias("title"),
        clean_text("description").alias("text"),
        F.coalesce(F.col("source_name"), F.lit(UNKNOWN_SOURCE)).alias("source"),
        utc_iso("fetched_at").alias("timestamp"),
        "poll_id",
    )
    return out.where(F.col("title") != "")


def paged_articles(responses: DataFrame, keyword: str = KEYWORD, language: str = LANGUAGE, k: int = PAGE_SIZE) -> DataFrame:
    return paged_rows(ok_responses(responses), keyword, language, k)


def ingest(responses: DataFrame, keyword: str = KEYWORD, language: str = LANGUAGE, k: int = PAGE_SIZE) -> DataFrame:
    """The whole ingest job: ok responses, flattened, selected, paged, deduplicated by URL with
    the first arrival winning, cleaned, untitled rows dropped. Columns id, title, text, source,
    timestamp (the fetch time in UTC ISO form)."""
    paged = paged_articles(responses, keyword, language, k)
    first = first_arrivals(paged, ["title", "description", "source_name"])
    return to_raw_articles(first).drop("poll_id")


def raw_messages(articles: DataFrame) -> DataFrame:
    """One JSON object per ingested article: exactly the five string fields."""
    body = F.to_json(F.struct("id", "title", "text", "source", "timestamp"))
    return articles.select("id", body.alias("value"))


def poll_yield(responses: DataFrame, keyword: str = KEYWORD, language: str = LANGUAGE, k: int = PAGE_SIZE) -> DataFrame:
    """Per poll: articles returned, matched, paged, new (first arrival of their key among all
    paged rows) and published (new with a non-empty cleaned title).

    What a poll returned, matched and paged is counted inside its own article array. Only new and published
    articles need the other polls: their first arrivals are found by the same partial aggregation as in the
    ingest and counted per poll, so nothing is joined back on the URL."""
    is_ok = F.col("status").eqNullSafe("ok")
    matched = F.coalesce(F.size(F.filter("articles", lambda a: selects(a, keyword, language))), F.lit(0))
    counts = {"returned": F.coalesce(F.size("articles"), F.lit(0)), "matched": matched, "paged": F.least(matched, F.lit(k))}
    polls = responses.select(
        "poll_id",
        "fetched_at",
        "status",
        *[F.when(is_ok, F.greatest(c, F.lit(0))).otherwise(0).cast("long").alias(name) for name, c in counts.items()],
    ).distinct()
    first = first_arrivals(paged_rows(ok_responses(responses), keyword, language, k), ["title"])
    new = first.groupBy(F.col("poll_id").alias("of")).agg(
        F.count(F.lit(1)).alias("new"), F.count_if(clean_text("title") != "").alias("published")
    )
    return polls.join(new, F.col("poll_id") == F.col("of"), "left").select(
        *polls.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("new", "published")]
    )
