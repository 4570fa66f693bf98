"""Explicit schemas for every boundary: nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

# One landed article-search response (one poll).
FEED_RESPONSE = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]
)

# One message of a topic, as a topic source delivers it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON object carried by a raw article message.
RAW_ARTICLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# The JSON object carried by a scored article message.
SCORED_ARTICLE = T.StructType(
    RAW_ARTICLE.fields
    + [
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
    ]
)

# The scored Parquet table: the score is stored as a 32-bit float.
SCORED_TABLE = T.StructType(
    RAW_ARTICLE.fields
    + [
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_score", T.FloatType()),
    ]
)

SCORED_TABLE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in SCORED_TABLE.fields)

# One physical line of a comment CSV export.
COMMENT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_responses": FEED_RESPONSE,
    "syndicated_responses": FEED_RESPONSE,
    "news_raw": TOPIC_MESSAGE,
    "news_analyzed": TOPIC_MESSAGE,
    "comment_lines": COMMENT_LINE,
    "sentiment_lexicon": LEXICON,
}
