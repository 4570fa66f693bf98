"""Quality scores from random-indexing word vectors and a small neural network.

* **Word vectors.** Every token has a fixed sparse vector of a few +1 and -1. A word's vector sums those
  of its neighbours over the whole corpus, plus its own. Tokens share a fixed number of hashed rows, so
  the vector table has one size however large the corpus is; tasks add up integers, in any order.
* **Pooling.** A document is the mean of its tokens' vectors, over its whole text.
* **Network.** Two numpy layers learn from a bounded sample of labelled documents; a temperature fitted on
  documents kept out of the training turns its output into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import summed
from newsmill.llm.text import blocks

ROWS = 8_192
WIDTH = 48
SPARSE = 4
REACH = 2
HELD_TOKENS = 500_000
UPPER, NUMBER, AGAIN, RESERVED = 0, 1, 2, 3
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class TokenRows(dict):
    """The row of each token: shared rows for words in capitals, for numbers and (set by ``rows``) for
    immediate repeats, a hashed row for any other word, in lower case, or run of symbols."""

    def __missing__(self, token: str) -> int:
        if len(self) > HELD_TOKENS:
            self.clear()
        if token.isdigit():
            row = NUMBER
        elif len(token) > 1 and token.isupper():
            row = UPPER
        else:
            row = RESERVED + xxhash.xxh32_intdigest(token.lower().encode()) % (ROWS - RESERVED)
        self[token] = row
        return row

    def of(self, text: bytes | None) -> Iterator[np.ndarray]:
        """The rows of a text's tokens, block by block."""
        for block in blocks(text or b""):
            tokens = _TOKEN.findall(block.decode("utf-8", "replace"))
            rows = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
            again = np.concatenate(([False], rows[1:] == rows[:-1])) if len(rows) else np.zeros(0, bool)
            yield np.where(again, AGAIN, rows)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each row, the places of its +1 and -1 entries, and their signs."""
    random = np.random.default_rng(7)
    places = np.argsort(random.random((ROWS, WIDTH)), axis=1)[:, :SPARSE]
    return places, np.tile(np.where(np.arange(SPARSE) % 2, -1, 1), (ROWS, 1))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The task's sums of the index vectors of every token's neighbours."""
    places, signs = index_vectors()
    sums, tokens = np.zeros(ROWS * WIDTH, np.int64), TokenRows()

    def add(rows: np.ndarray) -> None:
        for step in range(1, REACH + 1):
            for word, near in ((rows[:-step], rows[step:]), (rows[step:], rows[:-step])):
                for one in range(SPARSE):
                    cells = np.bincount(word * WIDTH + places[near, one], minlength=len(sums))
                    np.add(sums, cells * signs[0, one], out=sums)

    held, n = [], 0
    for batch in batches:
        for text in batch.column(0):
            for rows in tokens.of(text.as_py()):
                held.append(rows)
                n += len(rows)
                if n > 1_000_000:
                    add(np.concatenate(held))
                    held, n = [], 0
    if held:
        add(np.concatenate(held))
    yield sums


def learn_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One unit vector per token row, from the neighbours of every token of every document. Null texts
    add nothing; without any text the vectors are the tokens' own index vectors."""
    # The table has a fixed size, so it may go to the driver.
    sums = summed(docs.select(F.col(text_col).cast("binary")), _neighbour_sums, ROWS * WIDTH)
    context = sums.reshape(ROWS, WIDTH).astype(float)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)
    places, signs = index_vectors()
    own = np.zeros_like(context)
    np.put_along_axis(own, places, signs / np.sqrt(SPARSE), axis=1)
    return (context + own).astype(np.float32)


def pooled(text: bytes | None, tokens: TokenRows, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a text's tokens; zeros for a text without any."""
    total, n = np.zeros(vectors.shape[1]), 0
    for rows in tokens.of(text):
        total += vectors[rows].sum(axis=0, dtype=np.float64)
        n += len(rows)
    return total / max(1, n)


@dataclass
class QualityModel:
    """Word vectors, the two layers of the network, and the temperature of its output."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((features - self.centre) / self.scale @ w1 + b1, 0)
        return (hidden @ w2 + b2)[:, 0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Trains on four fifths of the rows and fits the temperature on the rest. Without rows of both
    classes every score is the share of label 1 (one half without any row)."""
    random = np.random.default_rng(11)
    width = vectors.shape[1]
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    layers = [random.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)]
    model = QualityModel(vectors, layers, centre, scale)
    share = (y.sum() + 0.5) / (len(y) + 1)
    layers[3][:] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return model
    order = random.permutation(len(x))
    train, rest = order[len(x) // 5 :], order[: len(x) // 5]
    z = (x - centre) / scale
    moments, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        random.shuffle(train)
        for at in range(0, len(train), 128):
            pick = train[at : at + 128]
            inner = np.maximum(z[pick] @ layers[0] + layers[1], 0)
            error = 1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - y[pick, None]
            error /= len(pick)
            back = error @ layers[2].T * (inner > 0)
            step += 1
            for i, g in enumerate((z[pick].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                g = g + 1e-4 * layers[i]
                moments[i] = 0.9 * moments[i] + 0.1 * g
                squares[i] = 0.999 * squares[i] + 0.001 * g * g
                corrected = squares[i] / (1 - 0.999**step)
                layers[i] -= 3e-3 * moments[i] / (1 - 0.9**step) / (np.sqrt(corrected) + 1e-8)
    if len(np.unique(y[rest])) == 2:
        logits = model.logits(x[rest])
        losses = {t: np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> QualityModel:
    """Word vectors from all ``docs``, and a network from at most ``max_labelled`` labelled ones, picked by
    a hash of the identifier. Rows of ``labels`` without identifier or label are ignored; of several
    labels for one document the highest counts. Of several texts with one identifier the network learns from the one
    whose features come first in order, so at most ``max_labelled`` rows reach the driver."""
    vectors = learn_word_vectors(docs, text_col)

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = TokenRows()
        for part in texts:
            yield pd.Series([pooled(t, tokens, vectors) for t in part])

    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    picked = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(picked, "id")
    found = texts.select("id", "label", features("text").alias("x"))
    rows = found.groupBy("id").agg(F.max("label").alias("label"), F.min("x").alias("x")).collect()
    rows.sort(key=lambda r: r["id"])
    x = np.array([r["x"] for r in rows]).reshape(len(rows), vectors.shape[1])
    return fit_network(vectors, x, np.array([r["label"] for r in rows], float))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The probability (0 to 1) that a string column's text is of good quality."""

    @F.pandas_udf("double")
    def udf(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = TokenRows()
        for part in texts:
            rows = np.array([pooled(t, tokens, model.vectors) for t in part]).reshape(len(part), -1)
            yield pd.Series(model.probability(rows) if len(part) else [], dtype="float64")

    return udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of one half); existing columns of those
    names are replaced. Null and empty texts are scored as texts without words. Rows are independent:
    repeats stay, and an empty table gives an empty result."""
    scored = docs.withColumn("score", quality_score(text_col, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
