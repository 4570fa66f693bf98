"""Key/value records of the comment jobs: JSON key, a tab, JSON value, one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.text import json_scalar, json_string

TOP_KEY = "Top_Commented_Trailer"


def records(most_commented: DataFrame, title_means: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``(job, key, value, line)`` for the three comment jobs."""
    top = most_commented.select(
        F.lit("most_commented").alias("job"),
        json_string(F.lit(TOP_KEY)).alias("key"),
        F.to_json(F.struct("video_title", "comment_count")).alias("value"),
    )
    means = title_means.select(
        F.lit("sentiment_per_trailer").alias("job"),
        json_string("video_title").alias("key"),
        json_scalar("avg_sentiment").alias("value"),
    )
    words = word_counts.select(
        F.lit("trending_keywords").alias("job"), json_string("word").alias("key"), json_scalar("word_count").alias("value")
    )
    out = top.unionByName(means).unionByName(words)
    return out.withColumn("line", F.concat_ws("\t", "key", "value"))


def write_records(recs: DataFrame, path: str) -> None:
    """One text folder per job (``job=<name>``) in a single pass over the records. The target
    must not exist yet; nothing already there is replaced."""
    recs.select("job", "line").write.mode("errorifexists").partitionBy("job").text(path)


def read_records(spark, path: str) -> DataFrame:
    """Read written records back: the job from the folder, key and value split at the tab."""
    text = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return text.select(
        "job", F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"), F.col("value").alias("line")
    )
