"""Token counts against the tokenizer library; language and quality on held-out rows."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsmill.llm import language, quality, tokens
from tests.conftest import data_dir

LETTERS = "abcdehinorst '!.reaa" + "ÄéßİΣςñ東京½²٣́  \x1c\x85\U0001f600한"


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.default_vocabulary()


def test_token_counts_equal_the_library(vocabulary):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        counter = tokens.TokenCounter(tokens.WordVocabulary(f.read()))
    rng = random.Random(2)
    texts = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 999 + "!" * 77, "x<|endoftext|>y <|startoftext|>", "It's we'll THEY'RE"]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == want


def test_token_counts_of_long_texts_and_full_memory(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as f:
        words = tokens.WordVocabulary(f.read())
    text = " ".join(f"word{i} thing" for i in range(2000))
    whole = tokens.TokenCounter(words).count([text])
    monkeypatch.setattr(tokens, "PIECE_CHARS", 50)
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 5)
    assert tokens.TokenCounter(words).count([text, "", text]) == [*whole, 0, *whole]


def test_token_columns_of_odd_rows(odd, none, vocabulary):
    rows = tokens.count_tokens(odd, limit=10).collect()
    assert len(rows) == odd.count()
    assert all((r["n_bytes"], r["n_tokens"]) == (0, 0) for r in rows if not r["text"])
    assert all(r["n_bytes"] == len((r["text"] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 10) for r in rows)
    assert tokens.count_tokens(none, limit=10).collect() == []


def test_other_vocabularies_are_refused():
    spec = {"model": {"type": "BPE", "vocab": {}, "end_of_word_suffix": None}, "normalizer": {"normalizers": []}}
    with pytest.raises(ValueError):
        tokens.WordVocabulary(json.dumps(spec))


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn_languages(docs.where(~held), "text", "lang")
    found = language.identify_language(docs.where(held), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_unseen_words_fall_back_to_shorter_grams():
    model = language.LanguageModel([("de", 0, "und", 9), ("en", 0, "and", 9), ("de", 3, "sch", 9), ("en", 2, "th", 9)])
    assert model.unseen(["fisch", "path", "zzz"]).argmax(axis=1).tolist()[:2] == [0, 1]
    assert not model.unseen(["zzz"]).any()
    scorer = language.LanguageScorer(model)
    assert scorer.predict(b"Und fisch")[0] == "de" and scorer.predict(b"12 !")[0] == "und"


def test_known_words_have_their_counts_in_all_languages(docs):
    """Made-up languages: ``shared`` is frequent in one and rare in the other, ``once`` too rare in both."""
    rows = [(1, "shared " * 60 + "left " * 40, "aa", "s"), (2, "right " * 998 + "shared once", "bb", "s")]
    model = language.learn_languages(docs(rows), "text", "lang", min_share=0.01)
    assert set(model.tables[0]) == {"shared", "left", "right"}
    seen = np.array([[60, 1], [40, 0], [0, 998]])
    rate = seen.sum(axis=1, keepdims=True) / 1100
    want = np.log((seen + 0.5) / ([100, 1000] + 0.5 / rate))
    assert np.allclose(model.scores[0][[model.tables[0][w] for w in ("shared", "left", "right")]], want)


def test_a_single_occurrence_does_not_favour_small_languages():
    rows = [("big", 0, "rare", 1), ("big", 0, "the", 10**6), ("small", 0, "the", 10**3)]
    model = language.LanguageModel(rows)
    big, small = model.scores[0][model.tables[0]["rare"]]
    assert big > small


def test_language_of_odd_rows(odd, none):
    model = language.learn_languages(odd, "text", "lang")
    rows = language.identify_language(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if not r["text"] or r["doc_id"] in (5, 8)} == {"und"}
    assert language.identify_language(none, model).collect() == []
    untaught = language.learn_languages(none, "text", "lang")
    assert {r["lang_pred"] for r in language.identify_language(odd, untaught).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.learn_quality(docs, labels.where(~held))
    rows = quality.score_quality(docs.join(labels.where(held), "doc_id"), model).collect()
    for label in (0, 1):
        own = [r["predicted"] == label for r in rows if r["quality"] == label]
        assert np.mean(own) > 0.9


def test_quality_of_odd_rows(spark, odd, none):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (None, 1), (4, None), (6, 1)], "doc_id long, quality int")
    for taught in (labels, labels.where("false")):
        rows = quality.score_quality(odd, quality.learn_quality(odd, taught)).collect()
        assert len(rows) == odd.count()
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert quality.score_quality(none, quality.learn_quality(none, labels)).collect() == []
