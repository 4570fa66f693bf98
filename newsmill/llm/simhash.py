"""Near-duplicate documents by SimHash, compared bit-sliced.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in few bits are
linked, transitively, into groups of near copies.

* **Candidates.** The 64 bits are cut into more bands than bits may differ, so two linked
  fingerprints agree on at least ``agree`` whole bands. Rows are dealt out by every choice of
  ``agree`` bands, which finds every pair within the radius. ``agree`` follows from the number of
  distinct fingerprints: it keeps buckets short, and never changes the result.
* **Hot buckets.** A bucket above ``CELL_ROWS`` rows is cut into chunks, and every pair of chunks
  becomes a task-sized cell of its own.
* **Comparison.** Inside a cell, fingerprints stand as vertical bit planes. A carry-save counter adds
  one plane after the other for many pairs at once, and rows whose every distance has passed the
  radius are abandoned early.
* **Output.** A cell gives a spanning forest of its links, at most one row per fingerprint, never all
  pairs. Groups come from the connected components of those links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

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
TILE = 1024
CELL_ROWS = 32_768
BUCKET_ROWS = 2_048


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of one text: A-Z lower-cased, words split at ASCII white space, each shingle of
    ``shingle_words`` words hashed with XXH64; a bit is set when over half the shingles set it. A
    shorter text is one shingle; a text without words (or null) has fingerprint 0."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in blocks(text or b""):
        words = tail + block.lower().split()
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
            hashes = [
                xxhash.xxh64_intdigest(joined[i : j - 1], SEED) for i, j in zip(starts, starts[shingle_words:])
            ]
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1) :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a string column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in part], np.uint64).view(np.int64))

    return udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _planes(fps: np.ndarray) -> np.ndarray:
    """64 rows, one per bit; bit ``j`` of row ``b`` is bit ``b`` of fingerprint ``j``."""
    bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(fps) // 64) * 64), np.uint8)
    padded[:, : len(fps)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``left`` and ``right`` that differ in at most ``radius`` bits; with ``same``
    (both are one array) only pairs ``i < j``."""
    planes, n = _planes(right), len(right)
    # One bit per pair that is out: padding at first, then every pair whose distance overflows.
    out = np.zeros((len(left), planes.shape[1] * 64), np.uint8)
    out[:, n:] = 1
    if same:
        out[:, :n] |= np.tri(len(left), n, dtype=np.uint8)
    out = np.packbits(out, axis=1, bitorder="little").view(np.uint64)
    width = int(radius).bit_length()
    start = (1 << width) - 1 - radius  # then the counter overflows exactly above the radius
    count = [np.full_like(out, ~np.uint64(0) if start >> i & 1 else np.uint64(0)) for i in range(width)]
    rows = np.arange(len(left))
    masks = np.where(left[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    for bit in range(0, 64, 2):
        x = planes[bit] ^ masks[rows, bit, None]
        y = planes[bit + 1] ^ masks[rows, bit + 1, None]
        if width:
            half = x ^ y
            carry = (x & y) | (half & count[0])
            count[0] ^= half
            for i in range(1, width):
                count[i], carry = count[i] ^ carry, count[i] & carry
        else:
            carry = x | y
        out |= carry
        if bit % 8 == 6 and bit >= 14:
            alive = (~out).any(axis=1)
            if not alive.any():
                return np.empty(0, np.int64), np.empty(0, np.int64)
            if alive.sum() < 0.7 * len(rows):
                rows, out, count = rows[alive], out[alive], [c[alive] for c in count]
    found = np.unpackbits((~out).view(np.uint8), axis=1, bitorder="little")
    i, j = np.nonzero(found)
    return rows[i], j


class Forest:
    """Disjoint sets over ``0..n-1``, joined many pairs at a time."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        top = self.parent[x]
        while True:
            above = self.parent[top]
            if np.array_equal(above, top):
                self.parent[x] = top
                return top
            top = above

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            self.parent[np.maximum(ra, rb)] = np.minimum(ra, rb)


def linked(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``fps``: (fingerprint, root) for all but the roots."""
    forest = Forest(len(fps))
    for i in range(0, len(fps), TILE):
        for j in range(i, len(fps), TILE):
            a, b = close_pairs(fps[i : i + TILE], fps[j : j + TILE], radius, same=i == j)
            forest.join(a + i, b + j)
    root = forest.roots(np.arange(len(fps)))
    below = root != np.arange(len(fps))
    return fps[below], fps[root[below]]


def band_masks(radius: int, agree: int) -> list[int]:
    """Bit masks of every choice of ``agree`` out of ``radius + agree`` bands."""
    edges = [round(64 * i / (radius + agree)) for i in range(radius + agree + 1)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(pick) for pick in combinations(bands, agree)]


def _bands_for(n: int, radius: int) -> int:
    """How many bands must agree so that a bucket of ``n`` evenly spread rows stays short."""
    agree = 1
    while agree < 4 and n >> (agree * (64 // (radius + agree))) > BUCKET_ROWS:
        agree += 1
    return agree


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints in column ``fp`` exactly as all pairs
    within ``radius`` bits would."""
    signed = [m - (1 << 64) if m >> 63 else m for m in band_masks(radius, _bands_for(fps.count(), radius))]
    keyed = fps.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("pick", "bucket"),
    )
    hot = keyed.groupBy("pick", "bucket").count().where(F.col("count") > CELL_ROWS)
    chunks = F.ceil(F.coalesce("count", F.lit(0)) / CELL_ROWS).cast("int")
    cells = (
        keyed.join(hot, ["pick", "bucket"], "left")
        .withColumn("chunks", F.greatest(chunks, F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("pick", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )
    cell = ["pick", "bucket", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[np.ndarray]) -> pa.RecordBatch:
            a, b = linked(np.unique(np.concatenate(parts)).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[np.ndarray] = []
        rows, last = 0, None
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c), np.int64) for c in range(4)], axis=1)
            fp = np.asarray(batch.column(4))
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *new], [*new, len(fp)]):
                # Small cells share a comparison; a cell is never cut.
                if rows >= TILE // 2 and last != tuple(keys[start]):
                    yield links(held)
                    held, rows = [], 0
                held.append(fp[start:end])
                rows, last = rows + end - start, tuple(keys[start])
        if held:
            yield links(held)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest identifier among all documents reachable over links of at most ``max_bits`` differing
    bits, itself included.

    Null, empty and blank texts have fingerprint 0 and link like any other. Repeated rows stay
    repeated. A null identifier is never the smallest; a group of only such rows has a null
    ``component_id``. An empty table gives an empty result; other columns of ``docs`` are ignored."""
    prints = landed(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fp")), "fingerprints"
    )
    owners = landed(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(owners.select("fp"), max_bits))
    owners = owners.join(groups, owners["fp"] == groups["vertex"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = owners.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = owners.join(smallest, "component").select("fp", "component_id")
    return prints.join(labels, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
