"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

Two texts are linked if their sets of word shingles have a Jaccard similarity of at least a threshold; links join
documents, transitively, into groups.

* **Candidates.** ``BANDS * ROWS`` universal hash functions give each distinct set its minima. Sets that agree in a
  whole band of minima share a bucket. Two sets at similarity 0.8 share none with a chance below 1 in 10 million.
  Buckets join sets into provisional groups, through a link from each member to the bucket's first.
* **Confirmation.** Only in these groups are sets compared: sizes and minima first, then the sets themselves. Two sets
  that are already joined by other links are not compared again.
* **Hot groups.** Large groups are cut into chunks. Each chunk is compared within itself and with the group's first
  set, which settles most near copies. Only sets that are still apart from it meet all other chunks. No task holds more
  than a chunk or two, and no list of all pairs is ever made.
* **Groups** are connected components, by alternating large-star and small-star rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import landed
from newsmill.llm.text import blocks
from newsmill.operators.components import connected_components

SEED = 42
BANDS, ROWS = 32, 4
CHUNK_SETS, CHUNK_SHINGLES = 2_048, 1_000_000

_random = np.random.default_rng(SEED)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: bytes | None, shingle_words: int = 5) -> np.ndarray:
    """The distinct shingles of one text as sorted 64-bit hashes: A-Z lower-cased, words split at ASCII white space. A
    shorter text is one shingle; a text without words (or null) has none."""
    found, tail = [], []
    for block in blocks(text or b""):
        words = tail + block.lower().split()
        joined = b" ".join(words)
        starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
        hashes = [xxhash.xxh64_intdigest(joined[i : j - 1], SEED) for i, j in zip(starts, starts[shingle_words:])]
        found.append(np.unique(np.array(hashes, np.uint64)))
        tail = words[max(0, len(words) - shingle_words + 1) :]
    if tail and not any(map(len, found)):
        return np.array([xxhash.xxh64_intdigest(b" ".join(tail), SEED)], np.uint64)
    return np.unique(np.concatenate(found))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each hash function gives to any shingle of a set."""
    low = np.full(len(_FACTORS), ~np.uint64(0))
    for i in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[i : i + 1024, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def _prints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("n long, set binary, bands array<long>")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = []
            for text in part:
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    bands = [xxhash.xxh64_intdigest(band.tobytes()) for band in minima(shingles).reshape(BANDS, ROWS)]
                    signed = np.array(bands, np.uint64).view(np.int64)
                    rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signed))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n", "set", "bands"])

    return udf(text.cast("binary"))


def links_among(sets: list[np.ndarray], labels: list, percent: int) -> list[tuple[int, int]]:
    """Links that join ``sets`` exactly as all pairs at or above ``percent`` similarity would. Sets of equal label are
    joined already."""
    group = np.unique(np.array(labels, object), return_inverse=True)[1]
    if not group.any():
        return []
    sizes, signs = np.array(list(map(len, sets))), np.stack([minima(s) for s in sets])
    share = percent / 100
    # Six standard deviations below the expected share of equal minima.
    least = share - 6 * (share * (1 - share) / signs.shape[1]) ** 0.5
    links = []
    for i, own in enumerate(sets):
        rest = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        small, large = np.minimum(sizes[rest], len(own)), np.maximum(sizes[rest], len(own))
        rest = rest[100 * small >= percent * large]
        for j in rest[(signs[rest] == signs[i]).mean(axis=1) >= least]:
            if group[i] != group[j]:
                both = len(np.intersect1d(own, sets[j], assume_unique=True))
                if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


CELL = ["group", "i", "j"]


def _confirmed(cells: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within every cell of rows ``(group, i, j, set, label, shingles)``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple] = {}
        last = None

        def links() -> pa.RecordBatch:
            names = list(held)
            found = links_among([s for s, _ in held.values()], [label for _, label in held.values()], percent)
            ends = [pa.array([names[link[k]] for link in found], pa.binary()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in range(5)]
            for *cell, name, label, shingles in zip(*columns, batch.column(5)):
                if cell != last:
                    if held:
                        yield links()
                    held, last = {}, cell
                held[name] = np.frombuffer(shingles.as_py(), np.uint64), label
        if held:
            yield links()

    rows = cells.select(*CELL, "set", "label", "shingles")
    return rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(compare, "a binary, b binary")


def _sets_of(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """``members`` with their shingles, made again from the text of the first document that has the set."""

    # Another document may have the same identifier: its shingles are another set, and the row goes. The name of the
    # set is an argument, or Spark would compute the sets of all documents before the join.
    @F.pandas_udf("binary")
    def udf(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, names in rows:
            sets = (shingle_set(text, shingle_words).tobytes() for text in texts)
            yield pd.Series([s if xxhash.xxh3_128_digest(s) == name else None for s, name in zip(sets, names)], dtype=object)

    found = docs.join(members, F.col("id").eqNullSafe(F.col("first_id")))
    made = found.select(*members.columns, udf(F.col("text").cast("binary"), F.col("set")).alias("shingles"))
    return made.where(F.col("shingles").isNotNull())


def set_links(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the distinct ``sets`` exactly as all pairs at or above the threshold would."""
    banded = sets.select("set", F.posexplode("bands").alias("band", "bucket"))
    firsts = banded.groupBy("band", "bucket").agg(F.min("set").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = connected_components(banded.join(firsts, ["band", "bucket"]).select("set", "first"), "set", "first")
    near = landed(near.select(F.col("vertex").alias("of"), F.col("component").alias("group")), "minhash-groups")
    members = sets.select("set", "first_id", "n").join(near, F.col("set") == F.col("of")).drop("of")
    # Into how many chunks some sets go, so that each fits in a task.
    chunks = F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK_SETS, F.sum("n") / CHUNK_SHINGLES)).cast("int")
    sizes = members.groupBy(F.col("group").alias("of")).agg(chunks.alias("chunks"))
    members = members.join(sizes, F.col("group") == F.col("of")).select("set", "first_id", "n", "group", "chunks")
    members = landed(_sets_of(docs, members, shingle_words), "minhash-sets")

    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    own = F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int")
    is_first = F.col("set") == F.col("group")
    cells = members.withColumn("i", F.explode(F.when(is_first, every).otherwise(F.array(own))))
    links = landed(_confirmed(cells.withColumn("j", F.col("i")).withColumn("label", F.col("set")), percent), "minhash-links")

    large = members.where("chunks > 1")
    if large.isEmpty():
        return links
    joined = connected_components(links).select(F.col("vertex").alias("of"), "component")
    large = large.join(joined, F.col("set") == F.col("of"), "left").withColumn("label", F.coalesce("component", "set"))
    settled = large.where(is_first).select(F.col("group").alias("of_group"), F.col("label").alias("main"))
    large = large.drop("of", "component").join(settled, F.col("group") == F.col("of_group")).drop("of_group")
    large = landed(large.withColumn("apart", F.col("label") != F.col("main")), "minhash-large-groups")
    rest = large.where("apart").groupBy(F.col("group").alias("of")).agg(chunks.alias("parts"))
    large = large.join(rest, F.col("group") == F.col("of"))
    part = F.pmod(F.xxhash64("set", F.lit(1)), F.col("parts")).cast("int")
    left = large.where("apart").withColumn("i", part).withColumn("j", F.explode(every))
    right = large.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("j", own)
    return links.unionAll(_confirmed(left.unionByName(right), percent))


def near_duplicate_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest identifier
    among all documents reachable over links of at least ``percent`` similarity, itself included.

    Null, empty and blank texts have no shingles and link with nothing. Repeated rows stay repeated and share their
    group. A null identifier is never the smallest; a group of only such rows has a null ``component_id``. An
    empty table gives an empty result; other columns of ``docs`` are ignored."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = landed(docs.select("id", _prints(F.col("text"), shingle_words).alias("p")).select("id", "p.*"), "minhash-prints")
    sets = prints.where("n > 0").groupBy("set").agg(
        F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    sets = landed(sets, "minhash-distinct")
    groups = connected_components(set_links(docs, sets, shingle_words, percent))
    owners = sets.join(groups, F.col("set") == F.col("vertex"), "left").select(
        "set", "first_id", F.coalesce("component", "set").alias("component")
    )
    smallest = owners.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = owners.join(smallest, "component").select(F.col("set").alias("of"), "component_id")
    found = prints.join(labels, F.col("set") == F.col("of"), "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
