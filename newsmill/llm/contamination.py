"""Benchmark decontamination: documents that hold a benchmark item, word for word or nearly.

Documents are read in **windows as long as an item**. Every window gets a SimHash of its word shingles and
looks up the items of its length in a multi-index: fingerprints are cut into one block more than bits may
differ, so every item within the radius agrees on a block. The **exact weighted similarity** of the shingle
counts then decides.

Only windows that can pass are opened: a window as similar as asked must hold enough shingles that occur in
some item of its length, which running sums over the document tell for every window at once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.text import blocks

RADIUS = 22
ITEMS_AT_ONCE = 20_000
_WORD = re.compile(r"\w+")


def normal_words(text: str) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORD.findall(text.lower())


def shingles(words: list[str], size: int) -> Counter:
    """The word shingles of a sequence with their counts; a shorter sequence is one shingle."""
    return Counter(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared counts over joint counts."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def simhash(counts: Counter) -> int:
    hashes = np.array([xxhash.xxh64_intdigest("\t".join(s)) for s in counts], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.array(list(counts.values())) @ bits
    return int(np.packbits(2 * ones > counts.total(), bitorder="little").view("<u8")[0])


class ItemIndex:
    """The fingerprints, shingles and words of a bounded number of items."""

    def __init__(self, items: list[tuple[object, str]], shingle_words: int, least: float, radius: int = RADIUS):
        self.size, self.least, self.radius = shingle_words, least, radius
        texts = [(name, normal_words(text)) for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        self.names = [name for name, _ in texts]
        self.shingles = [shingles(words, shingle_words) for _, words in texts]
        self.fingerprints = [simhash(s) for s in self.shingles]
        self.vocabulary: dict[str, int] = {}
        edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
        self.blocks = [(lo, (1 << hi - lo) - 1) for lo, hi in zip(edges, edges[1:])]
        self.tables: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        lengths: dict[int, set[int]] = defaultdict(set)
        self.short: dict[tuple[str, ...], list[int]] = defaultdict(list)
        self.longest = 0
        for i, (_, words) in enumerate(texts):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            self.longest = max(self.longest, len(words))
            for b, (lo, mask) in enumerate(self.blocks):
                self.tables[len(words), b, self.fingerprints[i] >> lo & mask].append(i)
            if len(words) < shingle_words:
                self.short[tuple(words)].append(i)
            else:
                for key in self._keys(np.array(ids)).tolist():
                    lengths[key].add(len(words))
        self.known = np.array(sorted(lengths), np.uint64)
        # The lengths of the items that hold each known shingle.
        self.lengths = [sorted(lengths[int(k)]) for k in self.known]

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        key = np.zeros(max(0, len(ids) - self.size + 1), np.uint64)
        for i in range(self.size):
            key = (key ^ ids[i : i + len(key)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def windows(self, words: list[str]) -> set[tuple[int, int]]:
        """``(start, length)`` of the item-sized windows that hold enough known shingles."""
        found = set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        for length in {len(s) for s in self.short}:
            near = np.flatnonzero(np.convolve(ids >= 0, np.ones(length, int), "valid") == length) if len(ids) >= length else []
            found |= {(int(i), length) for i in near if tuple(words[i : i + length]) in self.short}
        if len(ids) < self.size or not len(self.known):
            return found
        inside = np.convolve(ids >= 0, np.ones(self.size, int), "valid") == self.size
        if not inside.any():
            return found
        keys = self._keys(ids)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        hit = inside & (self.known[at] == keys)
        places: dict[int, list[int]] = defaultdict(list)
        for p in np.flatnonzero(hit).tolist():
            for length in self.lengths[at[p]]:
                places[length].append(p)
        for length, held in places.items():
            size = length - self.size + 1
            inner = min(size, len(hit))
            # Shared shingles over joint ones reach ``least`` only from this number of shared ones on.
            need = self.least * (size + inner) / (1 + self.least) - 1e-6
            if len(held) >= need:
                sums = np.concatenate(([0], np.cumsum(np.bincount(held, minlength=len(hit)))))
                found |= {(start, length) for start in np.flatnonzero(sums[inner:] - sums[:-inner] >= need).tolist()}
        return found

    def within(self, length: int, fingerprint: int) -> set[int]:
        """The items of this length whose fingerprint differs in at most ``radius`` bits."""
        near = set()
        for b, (lo, mask) in enumerate(self.blocks):
            near.update(self.tables.get((length, b, fingerprint >> lo & mask), ()))
        return {i for i in near if (self.fingerprints[i] ^ fingerprint).bit_count() <= self.radius}

    def search(self, text: bytes | None) -> dict[int, tuple[float, int]]:
        """Per item found in a text: its best similarity and the word at which that window starts."""
        best: dict[int, tuple[float, int]] = {}
        words, passed = [], 0
        for block in blocks(text or b""):
            # The last words of the block before, for items that lie across the cut.
            passed += max(0, len(words) - 2 * self.longest)
            words = words[max(0, len(words) - 2 * self.longest) :] + normal_words(block.decode("utf-8", "replace"))
            for start, length in sorted(self.windows(words)):
                counts = shingles(words[start : start + length], self.size)
                for i in self.within(length, simhash(counts)):
                    alike = similarity(counts, self.shingles[i])
                    if alike >= self.least and alike > best.get(i, (0.0, 0))[0]:
                        best[i] = alike, passed + start
        return best


def benchmark_matches(
    text: Column | str,
    items: DataFrame,
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    min_similarity: float = 0.8,
) -> Column:
    """An array ``(item, similarity, start)`` of the items that a string column's text holds, with the word
    where each begins; empty for null and for texts without any.

    Items without words are ignored, repeated items are all reported, and an item shorter than a shingle
    must occur as it is. Items are shipped to the tasks in groups of at most ``ITEMS_AT_ONCE``, each searched
    in turn, so any number of them fits."""
    kind = f"array<struct<item: {items.schema[item_col].dataType.simpleString()}, similarity: double, start: long>>"
    data = (F.col(text) if isinstance(text, str) else text).cast("binary")

    def searched(index: ItemIndex) -> Column:
        @F.pandas_udf(kind)
        def udf(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in texts:
                yield pd.Series(
                    [
                        [{"item": index.names[i], "similarity": s, "start": at} for i, (s, at) in index.search(t).items()]
                        for t in part
                    ],
                    dtype=object,
                )

        return udf(data)

    found, group = [], []
    for row in items.select(item_col, item_text_col).toLocalIterator():
        if row[1]:
            group.append((row[0], row[1]))
        if len(group) == ITEMS_AT_ONCE:
            found.append(searched(ItemIndex(group, shingle_words, min_similarity)))
            group = []
    if group or not found:
        found.append(searched(ItemIndex(group, shingle_words, min_similarity)))
    return F.concat(*found)
