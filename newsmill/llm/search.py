"""Exact top-k search by BM25 over an inverted index, with block-max pruning.

Tasks turn the corpus into index rows. Each row is a block of documents that are alike (they share their most
frequent word): its postings, and what block-max pruning needs. Queries come in groups of bounded size, which
are sent to all tasks:

* document frequencies and lengths are **global**, so scores do not depend on how the corpus is cut up;
* for a block, WAND's test is made for all queries at once: where the sum of the block's highest
  impacts cannot reach a query's k-th best score so far, the block is skipped for that query;
* in the blocks left, words that are frequent there are scored as a matrix product, others posting by
  posting. Every task keeps its best ``k`` per query, and those are merged.

No document is left out: the result equals scoring every query against every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.llm.tables import landed, summed
from newsmill.llm.text import blocks

K1, B = 1.2, 0.75
BLOCK_DOCS = 1_024
HELD_DOCS, HELD_BYTES = 4_096, 16 << 20
QUERIES_AT_ONCE = 4_096
DENSE_FROM = 24
PAIRS_AT_ONCE = 1 << 18
HELD_WORDS = 200_000
SLACK = 1e-9
_WORD = re.compile(r"\w+")
_INDEX = "ids binary, sizes binary, terms binary, starts binary, docs binary, counts binary, n_docs long, n_words long"


class Terms(dict):
    """The 64-bit number of each word, in lower case."""

    def __missing__(self, word: str) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word.encode()) - (1 << 63)
        return number

    def of(self, text: bytes | None) -> np.ndarray:
        parts = []
        for block in blocks(text or b""):
            words = _WORD.findall(block.decode("utf-8", "replace").lower())
            parts.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return np.concatenate(parts)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = Terms()

    def packed(ids: list[int], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counted = [np.unique(t, return_counts=True) for t in texts]
        # Documents with the same most frequent word stand together.
        likeness = np.array([t[c.argmax()] if len(t) else 0 for t, c in counted])
        order = np.argsort(likeness, kind="stable")
        for at in range(0, len(order), BLOCK_DOCS):
            own = order[at : at + BLOCK_DOCS]
            terms = np.concatenate([counted[i][0] for i in own])
            docs = np.repeat(np.arange(len(own), dtype=np.uint16), [len(counted[i][0]) for i in own])
            by_term = np.argsort(terms, kind="stable")
            terms, starts = np.unique(terms[by_term], return_index=True)
            counts = np.concatenate([counted[i][1] for i in own])[by_term].astype(np.uint32)
            sizes = np.array([len(texts[i]) for i in own], np.int64)
            values = [np.array([ids[i] for i in own], np.int64), sizes, terms, starts.astype(np.uint32), docs[by_term], counts]
            arrays = [pa.array([v.tobytes()], pa.binary()) for v in values]
            arrays += [pa.array([len(own)], pa.int64()), pa.array([int(sizes.sum())], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _INDEX.split(", ")])

    ids, texts, held = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(number)
            texts.append(numbers.of(text.as_py()))
            held += 8 * len(texts[-1])
            if len(ids) == HELD_DOCS or held > HELD_BYTES:
                yield from packed(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield from packed(ids, texts)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index of all rows with an identifier, landed in the shared work folder."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    return landed(rows.mapInArrow(_index, _INDEX), "search-index")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = Terms()
    for batch in batches:
        counted = [np.unique(numbers.of(t.as_py()), return_counts=True) for t in batch.column(1)]
        columns = [pa.array([x[i].tobytes() for x in counted], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "terms", "counts"])


class Queries:
    """A group of queries as one sparse matrix, by query and by term."""

    def __init__(self, rows: list[tuple[int, bytes, bytes]]):
        terms = [np.frombuffer(r[1], np.int64) for r in rows]
        self.ids = np.array([r[0] for r in rows])
        self.vocabulary, self.term = np.unique(np.concatenate(terms), return_inverse=True)
        self.query = np.repeat(np.arange(len(rows)), [len(t) for t in terms])
        self.weight = np.concatenate([np.frombuffer(r[2], np.int64) for r in rows]).astype(float)
        self.by_term = np.argsort(self.term, kind="stable")
        self.first = np.searchsorted(self.term[self.by_term], np.arange(len(self.vocabulary) + 1))

    def weigh(self, holders: np.ndarray, n_docs: int, mean_size: float) -> None:
        """Sets BM25's weights from the number of documents that hold each term."""
        self.weight *= np.log1p((n_docs - holders + 0.5) / (holders + 0.5))[self.term]
        self.mean_size = mean_size

    def terms_in(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are in some query, and their places in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        return known, at[known]


def _postings(row: dict, queries: Queries) -> tuple[np.ndarray, ...]:
    """A block's postings of the queries' terms: ``(vocabulary places, lengths, documents, impacts)``."""
    terms, starts, docs, counts, sizes = (
        np.frombuffer(row[c], t)
        for c, t in (("terms", np.int64), ("starts", np.uint32), ("docs", np.uint16), ("counts", np.uint32), ("sizes", np.int64))
    )
    known, places = queries.terms_in(terms)
    lengths = np.diff(np.append(starts.astype(np.int64), len(docs)))
    inside = np.repeat(known, lengths)
    docs, counts = docs[inside].astype(np.int64), counts[inside].astype(float)
    norm = K1 * (1 - B + B * sizes / queries.mean_size)
    return places, lengths[known], docs, counts * (K1 + 1) / (counts + norm[docs])


def _scores(queries: Queries, n_docs: int, active: np.ndarray, postings: tuple[np.ndarray, ...]) -> np.ndarray:
    """The scores of the ``active`` queries for all documents of a block."""
    places, lengths, docs, impacts = postings
    rows = np.full(len(queries.ids), -1)
    rows[active] = np.arange(len(active))
    dense = lengths >= DENSE_FROM
    column = np.full(len(queries.vocabulary), -1)
    column[places[dense]] = np.arange(dense.sum())
    frequent = np.repeat(dense, lengths)
    matrix = np.zeros((dense.sum(), n_docs))
    matrix[np.repeat(np.arange(dense.sum()), lengths[dense]), docs[frequent]] = impacts[frequent]
    own = np.flatnonzero((column[queries.term] >= 0) & (rows[queries.query] >= 0))
    weights = np.zeros((len(active), dense.sum()))
    weights[rows[queries.query[own]], column[queries.term[own]]] = queries.weight[own]
    scores = weights @ matrix
    # The other postings meet the queries that hold their term, some at a time.
    term, docs, impacts = np.repeat(places, lengths)[~frequent], docs[~frequent], impacts[~frequent]
    partners = queries.first[term + 1] - queries.first[term]
    ends = np.cumsum(partners)
    at = 0
    while at < len(term):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        n = partners[at:stop]
        posting = np.repeat(np.arange(at, stop), n)
        step = np.arange(len(posting)) - np.repeat(np.cumsum(n) - n, n)
        entry = queries.by_term[queries.first[term[posting]] + step]
        row = rows[queries.query[entry]]
        live = row >= 0
        cell = row[live] * n_docs + docs[posting[live]]
        values = queries.weight[entry[live]] * impacts[posting[live]]
        scores += np.bincount(cell, values, scores.size).reshape(scores.shape)
        at = stop
    return scores


def _best(queries: Queries, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's best ``k`` documents of every query, over all its blocks."""
    n = len(queries.ids)
    best, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
    firsts = np.flatnonzero(np.diff(queries.query, prepend=-1))
    asked = queries.query[firsts]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, postings = np.frombuffer(row["ids"], np.int64), _postings(row, queries)
            places, lengths, _, impacts = postings
            if not len(places):
                continue
            highest = np.zeros(len(queries.vocabulary))
            highest[places] = np.maximum.reduceat(impacts, np.cumsum(lengths) - lengths)
            bound = np.zeros(n)
            bound[asked] = np.add.reduceat(queries.weight * highest[queries.term], firsts)
            active = np.flatnonzero((bound > 0) & (bound >= best[:, -1] - SLACK))
            for at in range(0, len(active), BLOCK_DOCS):
                some = active[at : at + BLOCK_DOCS]
                scores = np.round(_scores(queries, len(ids), some, postings), 9)
                q, d = np.nonzero((scores > 0) & (scores >= best[some, -1, None]))
                # Merge the few that can enter with what is held.
                who = np.concatenate([some[q], np.repeat(some, k)])
                score = np.concatenate([scores[q, d], best[some].ravel()])
                doc = np.concatenate([ids[d], found[some].ravel()])
                order = np.lexsort((doc, -score, who))
                who, score, doc = who[order], score[order], doc[order]
                place = np.arange(len(who)) - np.searchsorted(who, who)
                top = place < k
                best[who[top], place[top]], found[who[top], place[top]] = score[top], doc[top]
    q, place = np.nonzero(np.isfinite(best))
    columns = [pa.array(x) for x in (queries.ids[q], found[q, place], best[q, place])]
    yield pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``query_id, rank, doc_id, score``.

    A query is a whole text; a word that it repeats counts as often. Documents score above 0 or are not
    returned, so a null, empty or unmatched query has no rows. Equal scores (to nine decimals) rank by the
    smaller identifier. Queries without an identifier are ignored. Repeated query rows are answered once; of different
    texts with one identifier, the one whose words come first in order. Documents that share an identifier are ranked
    one by one.
    An empty index or an empty set of queries gives an empty result."""
    spark = index.sparkSession
    texts = queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    asked = texts.mapInArrow(_query_terms, "id long, terms binary, counts binary")
    asked = landed(asked.groupBy("id").agg(F.min(F.struct("terms", "counts")).alias("q")).select("id", "q.*"), "queries")
    total = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    kind = "query_id long, doc_id long, score double"
    answers = spark.createDataFrame([], kind)

    def answered(group: list[tuple[int, bytes, bytes]]) -> DataFrame:
        block = Queries(group)

        def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            held = np.zeros(len(block.vocabulary), np.int64)
            for batch in batches:
                for terms, starts, docs in zip(*(batch.column(c).to_pylist() for c in range(3))):
                    known, places = block.terms_in(np.frombuffer(terms, np.int64))
                    ends = np.append(np.frombuffer(starts, np.uint32).astype(np.int64), len(docs) // 2)
                    held[places] += np.diff(ends)[known]
            yield held

        block.weigh(summed(index.select("terms", "starts", "docs"), holders, len(block.vocabulary)), total[0], total[1] / total[0])
        return landed(index.mapInArrow(lambda batches: _best(block, k, batches), kind), "answers")

    group: list[tuple[int, bytes, bytes]] = []
    for row in asked.where((F.length("terms") > 0) & F.lit(bool(total[1]))).toLocalIterator():
        group.append((row[0], bytes(row[1]), bytes(row[2])))
        if len(group) == QUERIES_AT_ONCE:
            answers, group = answers.unionAll(answered(group)), []
    if group:
        answers = answers.unionAll(answered(group))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
