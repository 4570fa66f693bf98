"""Token counts of whole texts for a byte-level BPE vocabulary with word ends.

Texts are cut at white space; every distinct piece is counted once per task and remembered. The
pieces not seen before are merged together, **rank-synchronously**: their symbols lie in one ragged
numpy array, and each round applies every word's lowest-ranked pair at the same time. A word's
token count is the number of symbols that survive.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 20
REMEMBERED_PIECES = 500_000
UNRANKED = np.iinfo(np.int64).max
# White space ends every match of the split pattern. Python also counts the four separators
# U+001C to U+001F as white space; the pattern does not.
_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: Latin-1's visible
    characters stand for themselves, the other bytes for U+0100 onwards, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordVocabulary:
    """The parts of a ``tokenizers`` JSON file that counting needs: a BPE model with an end-of-word
    suffix, a lower-casing NFC normalizer and a split pattern. Other kinds are refused."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, ids = spec["model"], spec["model"]["vocab"]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing word-end BPE vocabulary")
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.inner, self.final = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in _byte_letters().items():
            self.inner[byte], self.final[byte] = ids[letter], ids[letter + self.suffix]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def _lowest(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of the pair that each symbol forms with the next one of its word."""
        rank = np.full(len(symbols), UNRANKED)
        pair = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        known = (self.keys[at] == pair) & (word[:-1] == word[1:])
        rank[:-1][known] = self.ranks[at[known]]
        return rank

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each (non-empty) word."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        counts = sizes.copy()
        while len(symbols):
            rank = self._lowest(symbols, word)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, starts)
            open_words = np.repeat(best < UNRANKED, np.diff([*starts, len(word)]))
            best = np.repeat(best, np.diff([*starts, len(word)]))
            hit = open_words & (rank == best)
            # Overlapping occurrences, as in "aaaa": every second one of a run, from its start.
            first = hit & ~np.concatenate(([False], hit[:-1]))
            run = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))
            hit &= (np.arange(len(hit)) - run) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            gone = np.concatenate(([False], hit[:-1]))
            counts -= np.bincount(word[gone], minlength=len(counts))
            stay = open_words & ~gone
            symbols, word = symbols[stay], word[stay]
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering the pieces between white space."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _words(self, piece: str) -> tuple[int, list[bytes]]:
        """Special tokens in a piece, and the words between them."""
        rest = self.special.split(piece)
        words = []
        for part in rest:
            # Letter by letter: no letter's lower case depends on its neighbours.
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += [w.encode() for w in self.split.findall(lower)]
        return len(rest) - 1, words

    def learn(self, pieces: set[str]) -> None:
        new = list(pieces - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known, new = {}, list(pieces)
        cut = [self._words(p) for p in new]
        distinct = {w: i for i, w in enumerate({w for _, words in cut for w in words})}
        counts = self.vocabulary.symbols_left(list(distinct)).tolist() if distinct else []
        for piece, (special, words) in zip(new, cut):
            self.known[piece] = special + sum(counts[distinct[w]] for w in words)

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of ``texts``, worked off in groups of about ``PIECE_CHARS`` characters."""
        totals, group, chars = [0] * len(texts), [], 0

        def finish() -> None:
            self.learn({p for _, pieces in group for p in pieces})
            for i, pieces in group:
                totals[i] += sum(map(self.known.__getitem__, pieces))
            group.clear()

        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                end = start + PIECE_CHARS
                if end < len(text):
                    cut = _SPACE.search(text, end)
                    end = cut.start() if cut else len(text)
                part = text[start:end]
                group.append((i, _SPACE.split(part) if _SEPARATORS.search(part) else part.split()))
                chars, start = chars + len(part), end
                if chars >= PIECE_CHARS:
                    finish()
                    chars = 0
        finish()
        return totals


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_count(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """The number of tokens of a string column, without begin or end tokens; null counts as empty. The
    vocabulary file is read where the plan is built and travels with it."""
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as f:
        vocabulary = WordVocabulary(f.read())

    @F.pandas_udf("long")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for part in texts:
            yield pd.Series(counter.count([t or "" for t in part]), dtype="int64")

    return udf(text)


def count_tokens(
    docs: DataFrame, limit: int, text_col: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens);
    existing columns of those names are replaced. Null and empty texts have 0 of both. Rows are
    independent: repeats stay, and an empty table gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, vocabulary_path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
