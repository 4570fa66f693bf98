"""Small reusable DataFrame patterns: ranked top-k, top-k per group, exact rounded ratios, landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.session import run_folder


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank. ``order`` must be a total order.

    Planned as TakeOrderedAndProject: every partition keeps its own best ``k`` and only those
    reach the final task, so no global sort or single-partition shuffle of the input happens.
    The rank is numbered over the at most ``k`` surviving rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with a 1-based rank.

    ``row_number() <= k`` is planned with WindowGroupLimit on both sides of the shuffle, so each
    map task forwards at most ``k`` rows per group: a hot group costs no more shuffle than a
    cold one."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def half_even_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, ties to even, computed on the
    exact quotient with integer arithmetic (no binary floating-point rounding on the way).
    Null when the denominator is 0 or null. Inputs are integral."""
    scale = 10**digits
    n = F.abs(numerator.cast("long")) * F.lit(scale)
    d = F.when(denominator > 0, denominator.cast("long"))
    # (n - n % d) is a multiple of d, so the decimal division below is exact.
    q = ((n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    r = n - q * d
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(numerator < 0, -rounded).otherwise(rounded)
    return signed.cast("double") / F.lit(float(scale))


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the session's shared work folder and read back, so that later steps reuse its rows."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
