"""Approximate counts for collections too large to count exactly.

* Heavy hitters use Spark's ``approx_top_k`` (a frequent-items sketch): every task builds a
  fixed-size sketch, sketches merge in the final aggregation, and only ``k`` items come out. The
  count error is at most about 3.5 / ``max_items_tracked`` of the total, far inside 0.1 %.
* Distinct counts use HyperLogLog sketches that count exactly while a group is small, and keep a few KB
  per group whatever the number of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.operators.common import top_k

MAX_ITEMS_TRACKED = 10_000
SKETCH_BITS = 14  # 2^14 registers: about 1% relative error


def approx_distinct(value: Column | str) -> Column:
    """The estimated number of distinct values, as an aggregate; nulls do not count."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))), F.lit(0))


def approx_top(df: DataFrame, item_col: str, k: int, count_col: str, max_items: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """The ``k`` most frequent values of ``item_col`` with estimated counts, ranked by estimated
    count descending, then value."""
    sketch = df.where(F.col(item_col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{item_col}`, {int(k)}, {int(max_items)})").alias("top")
    )
    items = sketch.select(F.inline("top")).select(
        F.col("item").alias(item_col), F.col("count").cast("long").alias(count_col)
    )
    ranked = top_k(items, k, [F.desc(count_col), F.asc(item_col)])
    return ranked.select(F.col("rank").cast("int"), item_col, count_col)


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    """Estimated distinct values per group plus one overall row (group null), in one
    aggregation: ``rollup`` expands each row to its group and the grand total. Rows whose group
    is null count only in the total."""
    agg = (
        df.rollup(group_col)
        .agg(approx_distinct(value_col).alias(out_col), F.grouping_id().alias("_gid"))
        .where(F.col(group_col).isNotNull() | (F.col("_gid") == 1))
    )
    return agg.select(group_col, out_col)
