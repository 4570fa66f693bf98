"""Running (prefix) aggregates along an order inside each partition key, without sending a whole
partition key to one task.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in one task; one
export file holding a third of all lines would then be scanned by a single core. Here the order
is cut into fixed-size blocks:

1. per (key, block) totals are computed by a grouped aggregation (partial aggregation first);
2. the small block table gets its exclusive running totals with a window over blocks;
3. rows are joined with their block's running total and finished with a window over
   (key, block), so no task ever holds more than one block of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = ``how`` ('sum' or 'max') of ``value`` over the rows
    before the current one (``inclusive`` adds the current row)."""

    name: str
    value: Column
    how: str = "sum"
    inclusive: bool = False


def _agg(how: str, c: Column | str) -> Column:
    return F.sum(c) if how == "sum" else F.max(c)


def running(
    df: DataFrame, key: Sequence[str], order: str, specs: Sequence[Running], tiebreak: str | None = None, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """``df`` plus one column per spec. ``order`` is a non-negative integer column; ``tiebreak``
    orders rows that share an ``order`` value."""
    key = list(key)
    blk = "_scan_block"
    base = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("long"))
    base = base.withColumns({f"_scan_v_{s.name}": s.value for s in specs})
    totals = base.groupBy(*key, blk).agg(*[_agg(s.how, f"_scan_v_{s.name}").alias(f"_scan_t_{s.name}") for s in specs])
    before = Window.partitionBy(*key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, blk, *[_agg(s.how, f"_scan_t_{s.name}").over(before).alias(f"_scan_b_{s.name}") for s in specs]
    )
    joined = base.join(offsets, [*key, blk])
    sort = [F.col(order)] + ([F.col(tiebreak)] if tiebreak else [])
    within: dict[str, Column] = {}
    for s in specs:
        frame = Window.partitionBy(*key, blk).orderBy(*sort).rowsBetween(
            Window.unboundedPreceding, 0 if s.inclusive else -1
        )
        inner = _agg(s.how, f"_scan_v_{s.name}").over(frame)
        prefix = F.col(f"_scan_b_{s.name}")
        if s.how == "sum":
            within[s.name] = F.coalesce(prefix, F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            within[s.name] = F.greatest(prefix, inner)
    out = joined.withColumns(within)
    return out.drop(blk, *[c for c in out.columns if c.startswith("_scan_")])
