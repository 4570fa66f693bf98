"""Comment-export analytics: line parsing and validation, per-title and per-video counts, rating
means, keyword frequencies and rankings.

Input is one row per physical CSV line (``line_id``, ``file_name``, ``line_no``, ``line``). Every
line is parsed on its own (a quoted comment that spans two lines yields two records, the way a
line-oriented MapReduce mapper sees it); ``newsmill.operators.multiline`` joins such records.

All aggregations are hash aggregations with map-side partial aggregation, so a trailer that owns
a large share of the comments costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.csv import csv_fields, field, first_field, last_field, rating_of, title_of, without_cr
from newsmill.functions.text import keywords
from newsmill.functions.time import utc_date
from newsmill.operators.common import half_even_ratio, top_k, top_k_per_group

HEADER_FIRST_FIELD = "video_id"

# Minimum field counts: a title needs 2 fields, a comment 5, a rating 6.
TITLE_FIELDS = 2
COMMENT_FIELDS = 5
RATING_FIELDS = 6


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parse: ``text`` (CRs deleted), ``is_blank``, ``is_header``,
    ``fields`` and ``field_count``.

    Blank and header lines are recognised from the text and its first field only, so filters on
    them stay cheap wherever the optimizer places them; the full split runs once per line."""
    text = without_cr("line")
    c = lines.select("line_id", "file_name", "line_no", "line", text.alias("text"))
    c = c.withColumns(
        {
            "is_blank": F.col("text") == "",
            "is_header": (F.col("text") != "") & (first_field("text") == HEADER_FIRST_FIELD),
        }
    )
    # A generator's output is a column of its own: filters on parsed values stay above it instead of
    # being pushed down with a copy of the split.
    fields = F.when(~F.col("is_blank"), csv_fields("text"))
    c = c.select("*", F.inline(F.array(F.struct(fields.alias("fields")))))
    return c.withColumn("field_count", F.coalesce(F.size("fields"), F.lit(0)))


def comment_records(lines: DataFrame) -> DataFrame:
    """Data records: non-blank, non-header lines with their raw fields and derived values.

    Columns: line_id, file_name, line_no, field_count, video_id, video_title (raw field 1),
    comment (raw field 4), rating_raw (raw last field), title (trimmed field 1; '' or null when
    absent) and rating (valid rating of a line with at least six fields, else null)."""
    c = classify_lines(lines).where(~F.col("is_blank") & ~F.col("is_header"))
    return c.select(
        "line_id",
        "file_name",
        "line_no",
        F.col("field_count").cast("int").alias("field_count"),
        field("fields", 0).alias("video_id"),
        field("fields", 1).alias("video_title"),
        field("fields", 4).alias("comment"),
        last_field("fields").alias("rating_raw"),
        title_of(field("fields", 1)).alias("title"),
        F.when(F.col("field_count") >= RATING_FIELDS, rating_of(last_field("fields"))).alias("rating"),
    )


def line_parse(lines: DataFrame) -> DataFrame:
    """One row per data line with its field count and raw fields 0, 1, 4 and last."""
    return comment_records(lines).select(
        "line_id", "file_name", "line_no", "field_count", "video_id", "video_title", "comment", "rating_raw"
    )


def comments_titled(records: DataFrame) -> DataFrame:
    """Records that count under a title: at least two fields and a non-empty trimmed title."""
    return records.where((F.col("field_count") >= TITLE_FIELDS) & (F.col("title") != ""))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that feed no comment job, with the first matching reason: blank, header, one_field,
    no_title (2 to 4 fields and an empty trimmed title). Lines with 5+ fields always feed the
    keyword job and are never rejected."""
    c = classify_lines(lines)
    title = title_of(field("fields", 1))
    reason = (
        F.when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("is_header"), F.lit("header"))
        .when(F.col("field_count") == 1, F.lit("one_field"))
        .when((F.col("field_count") < COMMENT_FIELDS) & (title == ""), F.lit("no_title"))
    )
    return c.select("line_id", "file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def comments_per_title(records: DataFrame) -> DataFrame:
    return comments_titled(records).groupBy(F.col("title").alias("video_title")).agg(F.count(F.lit(1)).alias("comment_count"))


def most_commented_title(per_title: DataFrame) -> DataFrame:
    """The title with the most comments; a tie goes to the smaller title. No row when empty."""
    return per_title.orderBy(F.desc("comment_count"), F.asc("video_title")).limit(1)


def top_titles(per_title: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(per_title, k, [F.desc("comment_count"), F.asc("video_title")])
    return ranked.select(F.col("rank").cast("int"), "video_title", "comment_count")


def comments_per_video(records: DataFrame) -> DataFrame:
    """Comments per exact video id, with the number of distinct non-empty titles seen with it."""
    return (
        records.where(F.col("field_count") >= TITLE_FIELDS)
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("comment_count"),
            F.count_distinct(F.when(F.col("title") != "", F.col("title"))).alias("titles"),
        )
    )


def valid_ratings(records: DataFrame) -> DataFrame:
    return comments_titled(records).where(F.col("rating").isNotNull()).select(
        "line_id", F.col("title").alias("video_title"), F.col("rating").cast("int").alias("rating")
    )


def sentiment_per_title(ratings: DataFrame) -> DataFrame:
    """Mean rating per title, rounded to four decimals with ties to even on the exact quotient."""
    agg = ratings.groupBy("video_title").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("video_title", half_even_ratio(F.col("s"), F.col("n")).alias("avg_sentiment"))


def title_engagement(records: DataFrame) -> DataFrame:
    """Per title in one aggregation: all comments, comments with a valid rating, and their mean."""
    agg = comments_titled(records).groupBy(F.col("title").alias("video_title")).agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.count("rating").alias("rated_count"),
        F.sum("rating").alias("s"),
    )
    return agg.select(
        "video_title",
        "comment_count",
        "rated_count",
        half_even_ratio(F.col("s"), F.col("rated_count")).alias("avg_sentiment"),
    )


def rating_breakdown(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("video_title").agg(
        F.count_if(F.col("rating") == -1).alias("negative"),
        F.count_if(F.col("rating") == 0).alias("neutral"),
        F.count_if(F.col("rating") == 1).alias("positive"),
    )


def most_positive_titles(per_title_mean: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(per_title_mean, k, [F.desc("avg_sentiment"), F.asc("video_title")])
    return ranked.select(F.col("rank").cast("int"), "video_title", "avg_sentiment")


def comment_words(records: DataFrame) -> DataFrame:
    """One row per keyword occurrence in field 4 of every line with at least five fields, with
    the line's id, title and rating carried along."""
    return records.where(F.col("field_count") >= COMMENT_FIELDS).select(
        "line_id", "title", "rating", F.explode(keywords("comment")).alias("word")
    )


def keyword_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_keywords(counts: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(counts, k, [F.desc("word_count"), F.asc("word")])
    return ranked.select(F.col("rank").cast("int"), "word", "word_count")


def keyword_counts_per_title(words: DataFrame) -> DataFrame:
    return (
        words.where(F.col("title") != "")
        .groupBy(F.col("title").alias("video_title"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def top_keywords_per_title(per_title: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(per_title, ["video_title"], k, [F.desc("word_count"), F.asc("word")])
    return ranked.select("video_title", F.col("rank").cast("int"), "word", "word_count")


def keyword_counts_by_rating(words: DataFrame) -> DataFrame:
    return (
        words.where((F.col("title") != "") & F.col("rating").isNotNull())
        .groupBy(F.col("rating").cast("int").alias("rating"), "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per export file: all lines, data lines, headers, blanks, rejected lines, rated lines and
    CRLF-terminated lines, in one pass over the lines."""
    c = classify_lines(lines)
    data = ~F.col("is_blank") & ~F.col("is_header")
    title = title_of(field("fields", 1))
    one_field = data & (F.col("field_count") == 1)
    no_title = data & (F.col("field_count") >= 2) & (F.col("field_count") < COMMENT_FIELDS) & (title == "")
    rated = (
        data
        & (F.col("field_count") >= RATING_FIELDS)
        & (title != "")
        & rating_of(last_field("fields")).isNotNull()
    )
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(F.col("is_header")).alias("headers"),
        F.count_if(F.col("is_blank")).alias("blanks"),
        F.count_if(F.col("is_blank") | F.col("is_header") | one_field | no_title).alias("rejected"),
        F.count_if(rated).alias("rated"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf"),
    )


def keyword_rating_lift(records: DataFrame) -> DataFrame:
    """Per keyword, over titled comments with a valid rating: the comments using it, the shares of
    negative and positive ratings among them, and each share divided by the same share over all
    rated comments (a lift above 1 marks a word that leans to that rating). A comment counts
    once per word however often it repeats it.

    One grouped aggregation does the work: its row without a word counts the comments themselves and is
    joined to all others."""
    rated = comments_titled(records).where(F.col("rating").isNotNull())
    used = F.when(F.col("field_count") >= COMMENT_FIELDS, F.array_distinct(keywords("comment")))
    # One row per distinct word of a comment, and one with a null word that counts the comment itself.
    per_comment = rated.select("rating", F.explode(F.concat(F.array(F.lit(None)), F.coalesce(used, F.array()))).alias("word"))
    agg = per_comment.groupBy("word").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("rating") == -1).alias("_neg"),
        F.count_if(F.col("rating") == 1).alias("_pos"),
    )
    share = {side: F.col(f"_{side}") / F.col("comments") for side in ("neg", "pos")}
    shares = agg.select("word", "comments", *[c.alias(side) for side, c in share.items()], F.lit(1).alias("all"))
    overall = shares.where(F.col("word").isNull()).select("all", F.col("neg").alias("all_neg"), F.col("pos").alias("all_pos"))
    lift = {side: F.try_divide(F.col(side), F.col(f"all_{side}")) for side in ("neg", "pos")}
    return shares.where(F.col("word").isNotNull()).join(F.broadcast(overall), "all").select(
        "word",
        "comments",
        F.col("neg").alias("negative_share"),
        F.col("pos").alias("positive_share"),
        lift["neg"].alias("negative_lift"),
        lift["pos"].alias("positive_lift"),
    )


def reaction_curve(comments: DataFrame) -> DataFrame:
    """How comments and ratings of each title build up: per title and ``day`` since its first dated comment (day
    0), the comments of that day, all comments so far and the mean of all ratings so far.

    Comments are first counted per title and day, so the running totals see a row per day, not per comment."""
    dated = comments.where((F.col("video_title") != "") & F.col("published_at").isNotNull())
    daily = dated.groupBy("video_title", utc_date("published_at").alias("date")).agg(
        F.count(F.lit(1)).alias("comment_count"), F.count("rating").alias("rated"), F.sum("rating").alias("ratings")
    )
    so_far = Window.partitionBy("video_title").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "video_title",
        F.date_diff("date", F.min("date").over(so_far)).alias("day"),
        "comment_count",
        F.sum("comment_count").over(so_far).alias("total_comments"),
        F.try_divide(F.sum("ratings").over(so_far), F.sum("rated").over(so_far)).alias("avg_rating"),
    )
