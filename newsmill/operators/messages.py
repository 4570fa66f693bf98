"""Raw topic messages: decoding, quarantine and byte-exact duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmill.functions.text import utf8_text
from newsmill.sources.schemas import RAW_ARTICLE

ARTICLE_FIELDS = [f.name for f in RAW_ARTICLE.fields]


CORRUPT = "_corrupt"


def decode_messages(
    messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), broker_time: bool = False
) -> DataFrame:
    """One row per message: the ``keep`` columns, ``broker_time`` (the message's own timestamp,
    when asked), ``raw`` (value as UTF-8, invalid bytes as U+FFFD), ``is_object`` and the five
    article fields. A value that is not a single JSON object yields five nulls but keeps its row.
    Field names match exactly; extra fields are ignored; \\u escapes are decoded.

    The JSON reader stops after the first complete object. The value is therefore parsed as a member of
    an outer object whose last member must be reached, and must also be the only element of an array:
    nothing but one JSON object passes both. Single quotes and ``NaN`` are not JSON."""
    raw = utf8_text("value")
    if broker_time:
        keep = (*keep, "broker_time")
        messages = messages.withColumnRenamed("timestamp", "broker_time")
    schema = T.StructType([T.StructField("value", RAW_ARTICLE), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, T.StringType())])
    strict = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    decoded = messages.select(*keep, raw.alias("raw")).withColumn(
        "_json", F.from_json(F.concat(F.lit('{"value":'), "raw", F.lit(',"end":1}')), schema, strict)
    )
    j = F.col("_json.value")
    alone = F.json_array_length(F.concat(F.lit("["), "raw", F.lit("]"))) == 1
    is_object = j.isNotNull() & (F.col("_json.end") == 1) & F.col(f"_json.{CORRUPT}").isNull() & alone
    decoded = decoded.withColumn("is_object", F.coalesce(is_object, F.lit(False)))
    fields = [F.when(F.col("is_object"), j.getField(n)).alias(n) for n in ARTICLE_FIELDS]
    return decoded.select(*keep, "raw", "is_object", *fields)


def articles(messages: DataFrame) -> DataFrame:
    """Decoded articles keyed by (partition, offset)."""
    return decode_messages(messages).select("partition", "offset", *ARTICLE_FIELDS)


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages to quarantine: not a JSON object, else no id, else no title."""
    d = decode_messages(messages, broker_time=True)
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.coalesce(F.col("id"), F.lit("")) == "", F.lit("no_id"))
        .when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("no_title"))
    )
    return d.select(
        "partition", "offset", F.col("broker_time").alias("timestamp"), reason.alias("reason"), "raw"
    ).where(F.col("reason").isNotNull())


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values delivered more than once, byte for byte, with their first (partition, offset).

    Two passes keep the shuffle small when duplicates are rare: first only 64-bit value hashes
    are counted (a few bytes per message cross the network); the repeated hashes pick the candidate
    messages; only those are grouped on their exact bytes, so hash collisions never merge values."""
    hashed = messages.where(F.col("value").isNotNull()).select(
        F.xxhash64("value").alias("h"), "value", "partition", "offset", "timestamp"
    )
    repeated = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("h")
    candidates = hashed.join(repeated, "h", "left_semi")
    grouped = candidates.groupBy("h", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset", "timestamp")).alias("first"),
    )
    return grouped.where(F.col("copies") > 1).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("first.timestamp").alias("first_timestamp"),
        "copies",
        utf8_text("value").alias("value_text"),
    )
