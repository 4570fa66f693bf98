"""Language identification: known words first, character n-grams for the rest.

Learning counts every word and every character n-gram of all labelled texts, per language. Those that make
up a given share of any language form the model, with their counts in all languages. The share also bounds
the model's size, whatever the corpus's. A known word scores by its log frequency in each language. An unseen word falls back to its longest n-grams that the model knows, then to shorter
ones. A text's language is the one with the highest sum over all its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.llm.tables import landed
from newsmill.llm.text import blocks

GRAMS = (4, 3, 2, 1)
HELD_WORDS = 300_000
PRIOR = 0.5
UNKNOWN = "und"
_LETTERS = regex.compile(r"\p{L}+")


def words(text: bytes | None) -> Iterator[list[str]]:
    """The lower-cased runs of letters in a text, block by block."""
    for block in blocks(text or b""):
        yield _LETTERS.findall(block.decode("utf-8", "replace").lower())


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word between two spaces that mark its ends."""
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _counted(held: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
    """The counters as rows ``(lang, n, gram, seen)``; empties them."""
    for (lang, n), table in held.items():
        columns = [pa.array([lang] * len(table)), pa.array([n] * len(table), pa.int32())]
        columns += [pa.array(list(table)), pa.array(list(table.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "n", "gram", "seen"])
    held.clear()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's counts of whole words, marked n = 0."""
    held: dict[tuple[str, int], Counter] = defaultdict(Counter)
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            counter = held[lang.as_py(), 0]
            for some in words(text.as_py()):
                counter.update(some)
        if sum(map(len, held.values())) > HELD_WORDS:
            yield from _counted(held)
    yield from _counted(held)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's counts of n-grams, from the corpus's counts of distinct words."""
    held: dict[tuple[str, int], Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, word, seen in zip(*(batch.column(c).to_pylist() for c in range(3))):
            for n in GRAMS:
                table = held[lang, n]
                for gram in grams(word, n):
                    table[gram] += seen
        if sum(map(len, held.values())) > HELD_WORDS:
            yield from _counted(held)
    yield from _counted(held)


class LanguageModel:
    """Log frequencies per language of known words and n-grams.

    ``rows`` are ``(lang, n, gram, seen)``, words marked n = 0; ``sizes`` has all occurrences per ``(lang, n)``
    where ``rows`` leave some out. A frequency is drawn towards that in all languages together, as if
    ``PRIOR`` occurrences had been seen at that rate: few occurrences tell little, also in small languages."""

    def __init__(self, rows: list[tuple[str, int, str, int]], sizes: dict[tuple[str, int], int] | None = None):
        self.languages = sorted({lang for lang, *_ in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        self.tables: dict[int, dict[str, int]] = {n: {} for n in (0, *GRAMS)}
        for _, n, gram, _ in rows:
            self.tables[n].setdefault(gram, len(self.tables[n]))
        counts = {n: np.zeros((len(table), len(place))) for n, table in self.tables.items()}
        for lang, n, gram, seen in rows:
            counts[n][self.tables[n][gram], place[lang]] = seen
        self.scores = {}
        for n, seen in counts.items():
            size = np.array([(sizes or {}).get((lang, n), 0) for lang in self.languages])
            size = np.maximum(size, np.maximum(seen.sum(axis=0), 1))
            rate = seen.sum(axis=1, keepdims=True) / size.sum()
            self.scores[n] = np.log((seen + PRIOR) / (size + PRIOR / rate)).astype(np.float32)

    def unseen(self, some: list[str]) -> np.ndarray:
        """For each word, the mean score of its known n-grams of the longest length that has any."""
        out = np.zeros((len(some), len(self.languages)), np.float32)
        left = list(enumerate(some))
        for n in GRAMS:
            table, rows, found, sizes, rest = self.tables[n], [], [], [], []
            for i, word in left:
                at = [table[g] for g in grams(word, n) if g in table]
                if at:
                    found.append(i)
                    rows += at
                    sizes.append(len(at))
                else:
                    rest.append((i, word))
            if found:
                starts = np.cumsum(sizes) - sizes
                out[found] = np.add.reduceat(self.scores[n][rows], starts) / np.array(sizes)[:, None]
            left = rest
        return out


class LanguageScorer:
    """Applies a model to texts; remembers the scores of unseen words up to a bound."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        known = self.model.scores[0]
        self.index = dict(self.model.tables[0])
        self.matrix = np.zeros((len(known) + HELD_WORDS, known.shape[1]), np.float32)
        self.matrix[: len(known)] = known

    def _rows(self, some: list[str]) -> list[int]:
        index = self.index
        new = {w for w in some if w not in index}
        if len(index) + len(new) > len(self.matrix):
            self._forget()
            index = self.index
            new = {w for w in some if w not in index}
            if len(index) + len(new) > len(self.matrix):
                self.matrix = np.concatenate([self.matrix, np.zeros((len(new), self.matrix.shape[1]), np.float32)])
        if new:
            self.matrix[len(index) : len(index) + len(new)] = self.model.unseen(list(new))
            index.update(zip(new, range(len(index), len(index) + len(new))))
        return [index[w] for w in some]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        total, n = np.zeros(len(self.model.languages)), 0
        for some in words(text):
            if some and len(total):
                total += self.matrix[self._rows(some)].sum(axis=0, dtype=np.float64)
                n += len(some)
        if not n:
            return UNKNOWN, 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def learn_languages(labelled: DataFrame, text_col: str, lang_col: str, min_share: float = 1e-6) -> LanguageModel:
    """A model from every row with a text and a language. It knows the words, and the n-grams of each length, that
    make up at least ``min_share`` of those of any language: at most ``1 / min_share`` a language and length."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counted = rows.select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang"))
    kind, total = "lang string, n int, gram string, seen long", F.sum("seen").alias("seen")
    whole = landed(counted.mapInArrow(_count_words, kind).groupBy("lang", "n", "gram").agg(total), "word-counts")
    parts = whole.select("lang", "gram", "seen").mapInArrow(_count_grams, kind).groupBy("lang", "n", "gram").agg(total)
    totals = whole.unionAll(landed(parts, "gram-counts"))
    sizes = landed(totals.groupBy("lang", "n").agg(F.sum("seen").alias("size")), "language-sizes")
    frequent = totals.join(F.broadcast(sizes), ["lang", "n"]).where(F.col("seen") >= min_share * F.col("size"))
    known = totals.join(frequent.select("n", "gram").distinct(), ["n", "gram"], "left_semi")
    return LanguageModel(
        [tuple(r) for r in known.select("lang", "n", "gram", "seen").toLocalIterator()],
        {(lang, n): size for lang, n, size in sizes.collect()},
    )


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct ``(lang, score)``: the likeliest language of a string column and its share of the
    probability; ``und`` and 0 where the text is null or has no letter, or nothing was learned."""

    @F.pandas_udf("lang string, score double")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(model)
        for part in texts:
            yield pd.DataFrame([scorer.predict(t) for t in part], columns=["lang", "score"])

    return udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; existing columns of those names are replaced. Rows are
    independent: repeats stay, and an empty table gives an empty result."""
    found = docs.withColumn("lang_pred", predicted_language(text_col, model))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
