"""Removal of lines that repeat across documents.

A line's key is the line without surrounding white space and with A-Z in lower case. Of every key
held by several documents, only the smallest identifier keeps its lines.

* A first pass hashes the keys of every document; a grouped minimum finds the repeated ones.
* The repeated hashes are dealt into shards of bounded size. Each shard becomes a **minimal perfect
  hash** (levels of bit arrays) whose slots index plain arrays: the hash as fingerprint, the owner and
  the number of documents.
* Documents send their line hashes in arrays to the shards and **probe** them there; no line is joined.
  A shard that very common lines keep busy is copied, by the sum of its own count array, and the
  probes are spread over the copies.
* Only the hashes to drop travel back to their documents, which are then read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import landed

SHARD_KEYS = 65_536
SHARD_PROBES = 2_000_000
NO_ID = (1 << 63) - 1
_SPACE = b" \t\n\r\x0b\x0c"


def line_hashes(text: bytes | None, min_chars: int) -> list[int]:
    """One 64-bit hash per line; 0 for lines whose key is shorter than ``min_chars``."""
    out = []
    for line in (text or b"").lower().split(b"\n"):
        key = line.strip(_SPACE)
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append((xxhash.xxh64_intdigest(key) or 1) if long_enough else 0)
    return out


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash: a key settles at the first level where no other key shares its bit; its
    slot is the number of set bits before that bit. About three bits a key."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.cumsum(np.bitwise_count(level), dtype=np.int64) for level in levels]
        base = np.cumsum([0] + [int(c[-1]) for c in ones])
        self.before = [b + np.concatenate(([0], c[:-1])) for b, c in zip(base, ones)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) * 2 // 64 + 1
            at = (_mixed(keys, len(levels)) % np.uint64(words * 64)).astype(np.int64)
            alone = np.bincount(at, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; some slot or -1 for a key that was not built in."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for depth, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = _mixed(keys[left], depth) % np.uint64(len(bits) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (bits[word] >> bit & np.uint64(1)).astype(bool)
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (before[word] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return out


_INDEX = "shard int, levels array<binary>, hashes binary, owners binary, counts binary, probes long"


def repeated_line_index(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard over the rows ``(hash, owner, docs)``: the perfect hash and, in slot order,
    the arrays it indexes. ``probes`` is the sum of the count array."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(shard: int, rows: list[np.ndarray]) -> pa.RecordBatch:
            keys, owners, docs = np.concatenate(rows, axis=1)
            table = PerfectHash.build(keys.view(np.uint64))
            order = np.argsort(table.slots(keys.view(np.uint64)))
            values = [shard, [x.tobytes() for x in table.levels], *(x[order].tobytes() for x in (keys, owners, docs))]
            kinds = [pa.int32(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            arrays = [pa.array([v], t) for v, t in zip([*values, int(docs.sum())], kinds)]
            return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _INDEX.split(", ")])

        held, last = [], None
        for batch in batches:
            shard, *columns = (np.asarray(c).astype(np.int64) for c in batch.columns)
            rows = np.stack(columns)
            new = np.flatnonzero(shard[1:] != shard[:-1]) + 1
            for start, end in zip([0, *new], [*new, len(shard)]):
                if held and shard[start] != last:
                    yield packed(last, held)
                    held = []
                held.append(rows[:, start:end])
                last = int(shard[start])
        if held:
            yield packed(last, held)

    keyed = repeated.select(F.pmod("hash", F.lit(shards)).cast("int").alias("shard"), "hash", "owner", "docs")
    return keyed.repartition("shard").sortWithinPartitions("shard").mapInArrow(build, _INDEX)


def _probes(hashes: DataFrame, copies: list[int]) -> DataFrame:
    """Rows ``(shard, copy, ids, hashes)``: the line hashes of many documents in one array per shard."""
    spread = np.array(copies)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(batches):
            lists = batch.column(1)
            flat = np.asarray(lists.flatten())
            ids = np.repeat(np.asarray(batch.column(0)), np.asarray(lists.value_lengths()))
            shard = flat % len(spread)
            order = np.argsort(shard, kind="stable")
            found, at = np.unique(shard[order], return_index=True)
            ends = pa.array([*at, len(flat)], pa.int32())
            copy = (turn + int(ids[0]) if len(ids) else 0) % spread[found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found, pa.int32()),
                    pa.array(copy, pa.int32()),
                    pa.ListArray.from_arrays(ends, pa.array(ids[order])),
                    pa.ListArray.from_arrays(ends, pa.array(flat[order])),
                ],
                ["shard", "copy", "ids", "hashes"],
            )

    return hashes.mapInArrow(deal, "shard int, copy int, ids array<long>, hashes array<long>")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's arrays come first, then the probes sent to them; gives ``(id, hash)`` to drop."""
    table = keys = owners = None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            if row["keys"].is_valid:
                table = PerfectHash([np.frombuffer(x, np.uint64) for x in row["levels"].as_py()])
                keys, owners = (np.frombuffer(row[c].as_py(), np.int64) for c in ("keys", "owners"))
                continue
            ids, hashes = np.asarray(row["ids"].values), np.asarray(row["hashes"].values)
            if table is None or not len(ids):
                continue
            slot = table.slots(hashes.view(np.uint64))
            drop = (slot >= 0) & (keys[slot] == hashes) & (owners[slot] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(hashes[drop])], ["id", "hash"])


def _dropped(hashes: DataFrame) -> DataFrame:
    """``(id, drop)``: per document, the hashes of the lines that it loses."""
    repeated = landed(
        hashes.select("id", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count(F.lit(1)).alias("docs"))
        .where(F.col("owner") < F.col("last"))
        .drop("last"),
        "repeated-lines",
    )
    shards = repeated.count() // SHARD_KEYS + 1
    index = landed(repeated_line_index(repeated, shards), "line-index")
    # One number per shard, never per line.
    busy = {r["shard"]: r["probes"] for r in index.select("shard", "probes").collect()}
    copies = [busy.get(i, 0) // SHARD_PROBES + 1 for i in range(shards)]
    last_copy = F.floor(F.col("probes") / SHARD_PROBES).cast("int")
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), last_copy)))
    sent = copied.select("shard", "copy", F.lit(0).alias("kind"), "levels", F.col("hashes").alias("keys"), "owners")
    asked = _probes(hashes, copies).withColumn("kind", F.lit(1))
    both = sent.unionByName(asked, allowMissingColumns=True)
    found = both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "kind")
    return found.mapInArrow(_probe, "id long, hash long").groupBy("id").agg(F.collect_set("hash").alias("drop"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text_col``, plus ``n_lines`` (before) and
    ``n_dropped``; existing columns of those two names are replaced.

    Lines are separated by \\n. Lines whose key has fewer than ``min_chars`` code points always stay, as
    do repeats inside the one document that keeps a key. A null text stays null and counts as one
    empty line. Rows that share an identifier count as one document; rows with a null identifier
    count together as one that comes after all others. An empty table gives an empty result."""

    @F.pandas_udf("array<long>")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([np.array(sorted({*line_hashes(t, min_chars)} - {0}), np.uint64).view(np.int64) for t in part])

    @F.pandas_udf("kept binary, n_lines long, n_dropped long")
    def thinned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or b"").split(b"\n")
            if text is None or drop is None:
                rows.append((text, len(lines), 0))
                continue
            gone = {*drop.view(np.uint64).tolist()}
            kept = [x for x, h in zip(lines, line_hashes(text, min_chars)) if h not in gone]
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    ident = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    hashes = landed(docs.select(ident.alias("id"), hashed(F.col(text_col).cast("binary")).alias("hashes")), "line-hashes")
    whole = docs.select(ident.alias("id"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    joined = whole.join(_dropped(hashes), "id", "left")
    out = joined.select("row", thinned(F.col("row")[text_col].cast("binary"), "drop").alias("out"))
    columns = [
        F.col("out.kept").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c)
        for c in docs.columns
        if c not in ("n_lines", "n_dropped")
    ]
    return out.select(*columns, "out.n_lines", "out.n_dropped")
