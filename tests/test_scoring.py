"""Headline scoring against a plain-Python implementation of the same rules, on the raw topic's
real titles and on made-up edge cases; both lexicon strategies must agree."""

from __future__ import annotations

import math
import string

import pytest
from pyspark.sql import functions as F

from newsmill.functions.sentiment import Lexicon, sentiment_label
from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.sources.tables import news_raw, sentiment_lexicon

# A made-up lexicon for the edge cases (not a published word list).
TOY_LEXICON = [
    ("good", "valence", 2.0), ("great", "valence", 3.0), ("bad", "valence", -2.5), ("awful", "valence", -3.0),
    ("meh", "valence", -0.1), ("very", "booster", 0.293), ("slightly", "booster", -0.293),
    ("not", "negator", 0.0), ("never", "negator", 0.0), ("isnt", "negator", 0.0), ("well-done", "valence", 1.5),
]

# Made-up headlines exercising capitals, boosters, negation, 'but' and punctuation.
TOY_TITLES = [
    None, "", "   ", "good", "GOOD news today", "GOOD NEWS", "very good", "very very very good", "slightly meh",
    "not good", "never not bad", "good but awful", "awful, but GREAT!", "good!!!!!!", "bad??", "bad????",
    "great?", "isnt good at all", "well-done team", "(good)", "'bad'", "but good", "good but", "100 GOOD",
    "Good news", "good but　bad", "ÉTÉ GOOD year",
]


def py_score(title, lex):
    if not title:
        return 0.0
    raw = [t.strip(string.punctuation) for t in title.split()]
    raw = [t for t in raw if t]
    terms = [t.lower() for t in raw]
    cap_diff = any(any(ch.isalpha() for ch in t) and not t.isupper() for t in raw)
    but = terms.index("but") if "but" in terms else -1
    s = 0.0
    for i, term in enumerate(terms):
        kind, w = lex.get(term, (None, 0.0))
        if kind != "valence" or w == 0:
            continue
        sign = 1.0 if w > 0 else -1.0
        v = w + (sign * 0.733 if raw[i].isupper() and cap_diff else 0.0)
        boost, negs = 0.0, 0
        for d, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0:
                k2, w2 = lex.get(terms[i - d], (None, 0.0))
                boost += w2 * decay if k2 == "booster" else 0.0
                negs += 1 if k2 == "negator" else 0
        v = (v + sign * boost) * (-0.74) ** negs
        if but >= 0 and i != but:
            v *= 0.5 if i < but else 1.5
        s += v
    q = title.count("?")
    amp = min(title.count("!"), 4) * 0.292 + (0.96 if q > 3 else q * 0.18 if q > 1 else 0.0)
    s = s + amp if s > 0 else s - amp if s < 0 else 0.0
    return round(s / math.sqrt(s * s + 15), 4)


def py_label(score):
    return "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"


def _check(rows, lex):
    mismatches = []
    for title, score, label in rows:
        expected = py_score(title, lex)
        if abs(expected - score) > 1.01e-4 or (label != py_label(score)):
            mismatches.append((title, score, expected))
    return mismatches


def test_toy_titles(spark):
    lex_df = spark.createDataFrame(TOY_LEXICON, "term string, kind string, weight double")
    lex = {t: (k, w) for t, k, w in TOY_LEXICON}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TOY_TITLES)], "i int, title string")
    out = SC.score(df, lex_df).select("title", "sentiment_score", "sentiment").collect()
    assert not _check([tuple(r) for r in out], lex)
    by_join = SC.score(df, lex_df, key_cols=("i",), max_literal_terms=0).select("i", "sentiment_score")
    by_literal = SC.score(df, lex_df).select("i", "sentiment_score")
    assert sorted(by_join.collect()) == sorted(by_literal.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_titles(spark, scale):
    import os

    from tests.conftest import data_dir

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    lex_rows = sentiment_lexicon(spark, folder).collect()
    lex = {r["term"]: (r["kind"], r["weight"]) for r in lex_rows}
    scored = SC.score(M.articles(news_raw(spark, folder)), sentiment_lexicon(spark, folder), key_cols=("partition", "offset"))
    rows = [tuple(r) for r in scored.select("title", "sentiment_score", "sentiment").collect()]
    assert len(rows) == news_raw(spark, folder).count()
    assert not _check(rows, lex)
    assert all(-1.0 <= s <= 1.0 for _, s, _ in rows)


def test_label_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.0499,), (-0.05,)], "s double")
    got = [r[0] for r in df.select(sentiment_label("s")).collect()]
    assert got == ["positive", "neutral", "neutral", "negative"]


def test_lexicon_literal_is_folded(spark):
    lex = Lexicon.from_table(spark.createDataFrame(TOY_LEXICON, "term string, kind string, weight double"))
    df = spark.createDataFrame([("good",)], "title string")
    plan = SC.score(df, lex)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan
    assert "BatchEvalPython" not in SC.score(df, lex)._jdf.queryExecution().executedPlan().toString()


def test_generated_titles_match_reference(spark):
    import random

    # Made-up headlines drawn from the toy lexicon's terms, connectives, capitals and punctuation.
    rng = random.Random(11)
    vocab = [t for t, _, _ in TOY_LEXICON] + ["but", "BUT", "news", "Team", "x1", "", "!", "?", "...", "'quoted'"]
    titles = []
    for _ in range(600):
        words = []
        for _ in range(rng.randint(0, 12)):
            w = rng.choice(vocab)
            w = w.upper() if rng.random() < 0.2 else w
            words.append(w + rng.choice(["", "", "", "!", "?", ",", "!!"]))
        titles.append(rng.choice([" ", "  ", "　"]).join(words))
    lex_df = spark.createDataFrame(TOY_LEXICON, "term string, kind string, weight double")
    lex = {t: (k, w) for t, k, w in TOY_LEXICON}
    df = spark.createDataFrame(list(enumerate(titles)), "i int, title string")
    out = SC.score(df, lex_df).select("title", "sentiment_score", "sentiment").collect()
    assert not _check([tuple(r) for r in out], lex)
