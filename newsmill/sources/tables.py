"""Readers for the four input tables, as batch DataFrames or as streams.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``, a file or a
directory of part files). Reads always use the explicit schema, so a column that drifts in
type fails fast instead of being silently re-inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsmill.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named table with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when its scan is a single split, so that per-row parsing and scoring
    do not run on one core. One split is at most one row group, so the rows moved are few; any larger
    input is returned unchanged, without a shuffle."""
    if df.isStreaming or df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of a named table: every Parquet file that lands under the table's path is
    one more piece of input. A single-file table is addressed through a one-file glob, since a
    file stream source needs a pattern or a directory."""
    path = table_path(folder, name)
    if os.path.isdir(path):
        pattern = os.path.join(path, "*.parquet")
    else:
        pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "comment_lines"))


def news_raw(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "news_raw"))


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "feed_responses"))


def sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")
