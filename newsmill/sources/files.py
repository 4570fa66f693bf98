"""Readers for landed files: article-search responses (JSON or Parquet) and raw comment CSV
exports, as batch DataFrames or streams, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.sources.schemas import FEED_RESPONSE


def read_responses(spark: SparkSession, path: str, fmt: str = "json", stream: bool = False) -> DataFrame:
    """Landed search responses (one response object per JSON line, or Parquet rows) under
    ``path``; as a stream every new file is one more piece of input."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(FEED_RESPONSE).format(fmt).load(path)


def read_comment_files(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Raw lines of every CSV export file under ``path``, split on line feeds only (a lone
    carriage return stays in the line for the parser to delete), with the file each came from.

    The line-by-line jobs need no order, so ``line_no`` is null by default. With ``numbered`` it is the line's
    true number, as records that span lines need: lines are counted within each split of a file, and the
    splits' totals are added up in the order in which they lie in the file."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    if not numbered:
        return lines.select("line_id", "file_name", F.lit(None).cast("long").alias("line_no"), "line")
    before = Window.partitionBy("file_name").orderBy("split")
    totals = lines.groupBy("file_name", "split").count()
    totals = totals.select("file_name", "split", (F.sum("count").over(before) - F.col("count")).alias("before"))
    # One split at most comes together in a task; ids rise within it.
    within = F.row_number().over(Window.partitionBy("file_name", "split").orderBy("line_id"))
    placed = lines.withColumn("within", within).join(totals, ["file_name", "split"])
    return placed.select("line_id", "file_name", (F.col("before") + F.col("within")).alias("line_no"), "line")
