"""Landing of intermediate tables in the folder all executors share, sums of arrays over tasks, and places of
rows in groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.session import run_folder
from newsmill.sources.tables import table_path


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared work folder and read back: later
    steps reuse the rows, and a lost executor costs a re-read instead of a recomputation."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


SLICES = 8


def summed(df: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """The sum over all tasks of the integer array of length ``size`` that ``of_task`` yields for the task's
    rows. Slices of the arrays are added up by tasks; only the total, whose size is given, reaches the
    driver."""
    kind = "slice int, sums binary"
    names = ["slice", "sums"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in of_task(batches):
            parts = [x.astype(np.int64).tobytes() for x in np.array_split(whole, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts)], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_py(), np.int64)
        columns = [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    slices = np.array_split(np.zeros(size, np.int64), SLICES)
    for row in df.mapInArrow(cut, kind).repartition(SLICES, "slice").mapInArrow(add, kind).collect():
        slices[row["slice"]] = slices[row["slice"]] + np.frombuffer(row["sums"], np.int64)
    return np.concatenate(slices)


def numbered(df: DataFrame, group: list[str], order: list[str], job: str) -> DataFrame:
    """``df``, landed, with ``position``: the place, from 0, of every row in its group by ``order``, nulls first.

    Rows are dealt out in ranges of the order, so a group of any size spreads over many tasks. Only the number of
    rows of each range and group is summed up. ``df`` is read twice, once to find the ranges; its columns must not
    be named ``position``, ``_at`` or ``_range``."""
    ranged = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    # Within a task these numbers are consecutive; their upper bits tell the task.
    rows = landed(ranged.withColumn("_at", F.monotonically_increasing_id()), job)
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    names = [f"_group_{i}" for i in range(len(group))]
    counts = rows.groupBy(*[F.col(c).alias(n) for c, n in zip(group, names)], F.col("_range").alias("_of")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*names).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*names, "_of", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_of")
    for column, name in zip(group, names):
        same &= F.col(column).eqNullSafe(F.col(name))
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias("position"))
