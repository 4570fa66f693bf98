"""Search, benchmark passages and pseudonyms against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsmill.llm import contamination, personal, search
from tests.llm.conftest import CLASHES


def plain_search(texts, asked, k):
    counts = {i: Counter(re.findall(r"\w+", (t or "").lower())) for i, t in texts.items()}
    holders = Counter(w for c in counts.values() for w in c)
    mean = sum(c.total() for c in counts.values()) / len(counts)
    out = {}
    for q in asked:
        scores = {}
        for i, c in counts.items():
            norm = 1.2 * (0.25 + 0.75 * c.total() / mean)
            idf = {w: math.log1p((len(counts) - holders[w] + 0.5) / (holders[w] + 0.5)) for w in counts[q]}
            score = sum(n * idf[w] * c[w] * 2.2 / (c[w] + norm) for w, n in counts[q].items())
            if score > 0:
                scores[i] = round(score, 7)
        out[q] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_search_equals_scoring_everything(docs, monkeypatch):
    for name, value in (("BLOCK_DOCS", 16), ("HELD_DOCS", 64), ("QUERIES_AT_ONCE", 7), ("DENSE_FROM", 4), ("PAIRS_AT_ONCE", 50)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(0, 60))) for i in range(300)} | {300: None}
    texts[77] = texts[20]  # a tie
    table = docs(list(texts.items()))
    rows = search.search(search.build_index(table), table.where("doc_id % 15 = 5"), k=5).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["doc_id"], round(r["score"], 7)))
    want = plain_search(texts, [i for i in texts if i % 15 == 5], 5)
    assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in want.items() if x}
    assert all(abs(a[1] - b[1]) < 1e-5 for q in found for a, b in zip(found[q], want[q]))


def test_search_over_odd_rows(odd, none):
    rows = search.search(search.build_index(odd), odd, k=3).collect()
    assert {r["query_id"] for r in rows} == {1, 2, 6, 7, 8}
    assert search.search(search.build_index(none), odd).collect() == []
    assert search.search(search.build_index(odd), none).collect() == []


def test_groups_of_queries_over_an_empty_index(odd, none, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    assert search.search(search.build_index(none), odd).collect() == []


def plain_matches(text, items, least=0.8):
    words, found = contamination.normal_words(text or ""), set()
    for name, item in items:
        own = contamination.normal_words(item or "")
        want = contamination.shingles(own, 5)
        for start in range(max(1, len(words) - len(own) + 1)) if own else ():
            if contamination.similarity(contamination.shingles(words[start : start + len(own)], 5), want) >= least:
                found.add(name)
    return found


def test_benchmark_passages(spark, docs):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(20, 70)))) for i in range(20)]
    items += [(50, "Two words"), (51, None), (52, "")]
    rows = []
    for i in range(150):
        text = rng.choices(words, k=rng.randint(0, 120))
        passage = rng.choice(items[:20])[1].split()
        if i % 3:
            for _ in range(i % 4):  # edited in up to three places
                at = rng.randrange(len(passage))
                passage[at : at + rng.randint(0, 1)] = [rng.choice(words)]
            text[len(text) // 2 : len(text) // 2] = passage
        rows.append((i, ", ".join(text).title() + (" two WORDS!" if i % 10 == 0 else "")))
    table = spark.createDataFrame(items, "item_id long, text string")
    matches = contamination.benchmark_matches("text", table)
    found = docs(rows).select("doc_id", matches.alias("m")).collect()
    assert {r["doc_id"]: {m["item"] for m in r["m"]} for r in found} == {i: plain_matches(t, items) for i, t in rows}


def test_the_best_window_may_lie_between_aligned_ones():
    item = [f"w{i}" for i in range(59)]
    text = ["before", "first", *item[1:29], "two", "more", *item[29:58], "last", "after"]
    index = contamination.ItemIndex([(1, " ".join(item))], 5, 0.8)
    want = contamination.shingles(item, 5)
    alike = [contamination.similarity(contamination.shingles(text[i : i + 59], 5), want) for i in range(len(text) - 58)]
    assert max(alike) >= 0.8 > max(alike[1], alike[3])
    assert index.search(" ".join(text).encode()) == {0: (max(alike), alike.index(max(alike)))}


def test_items_are_searched_in_groups_and_texts_in_blocks(spark, odd, none, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 1)
    items = spark.createDataFrame([(1, "text of many words one very long"), (2, "the first line is here a second")], "item_id int, text string")
    matches = contamination.benchmark_matches("text", items)
    found = {r["doc_id"]: {m["item"] for m in r["m"]} for r in odd.select("doc_id", matches.alias("m")).collect()}
    assert found[6] == found[7] == {1} and found[1] == {2} and not (found[3] or found[4] or found[5])
    assert none.select(matches).collect() == []
    assert all(not r[0] for r in odd.select(contamination.benchmark_matches("text", items.where("false"))).collect())


KEY = b"a key for tests"
# Made-up values of each kind, and look-alikes that are not valid.
VALID = [
    "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "+1 (017) 555-7713", "97.51.17.173", "2020-02-29", "31.12.1999",
    "12/31/1999", "123-45-6789", "some.name7@mail.example.com", "25/12/2024", "2024/12/25", "0171 555 7713",
    "555-010-7713", "password=hunter2hunter2", "pwd: x1y2z3w4", 'api_key: "Ab3dEf6hIj9lMn0p"', 'token="0123456789ABCDEF"',
    "Bearer eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "secret = abcdefghijklmnopqrst", "token=" + "aB3.x_9-" * 300,
    "n" * 99 + "@example.com", "jürgen@example.com",
]
INVALID = ["4111 1111 1111 1112", "DE88 3704 0044 0532 0130 00", "97.51.17.273", "2021-02-29", "31.13.1999", "000-45-6789", "12345",
           "31/31/2024", "/2024/12/25/", "key: internationalization", "bearer responsibilities", "key=path/to/some/folder",
           "key=" + "a." * 50_000]


@pytest.mark.parametrize("value", VALID)
def test_valid_values_keep_their_format(value):
    text, n = personal.pseudonymise(f"x {value}, again {value}.", KEY)
    one, two = re.fullmatch(r"x (.*), again (.*)\.", text).groups()
    assert n == 2 and one == two != value
    # The pseudonym is a valid value of the same kind.
    assert personal.pseudonymise(one, KEY)[1] == 1
    assert personal.pseudonymise(value, b"another key")[0] != one


@pytest.mark.parametrize("value", INVALID)
def test_other_numbers_stay(value):
    assert personal.pseudonymise(f"x {value} y", KEY) == (f"x {value} y", 0)


# Made-up values between other groups that look like a part of them.
NEIGHBOURS = [
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"), ("", "4111-1111-1111-1111", "-123"),
    ("1234 ", "4111 1111 1111 1111", ""), ("", "ES91 2100 0418 4502 0005 1332", " BIC"), ("AB12 ", "4111 1111 1111 1111", " X"),
    ("", "+49 30 12345678", " 2024"), ("", "ES9121000418450200051332", " SWIFT CODE"),
]


@pytest.mark.parametrize("before, value, after", NEIGHBOURS)
def test_values_are_found_next_to_other_groups(before, value, after):
    alone, _ = personal.pseudonymise(value, KEY)
    assert alone != value
    assert personal.pseudonymise(f"x {before}{value}{after}", KEY) == (f"x {before}{alone}{after}", 1)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutations_are_one_to_one(size):
    assert sorted(personal.permute(i, size, KEY, "t") for i in range(size)) == list(range(size))


@pytest.mark.parametrize("kind", ["{1:02d}/{2:02d}/{0}", "{2:02d}/{1:02d}/{0}", "{0}-{1:02d}-{2:02d}"])
def test_different_dates_stay_different(kind):
    dates = {kind.format(2000 + y, m, d) for y in range(10) for m in range(1, 13) for d in range(1, 29)}
    assert len({personal.pseudonymise(d, KEY)[0] for d in dates}) == len(dates)


def test_different_tokens_and_numbers_stay_different():
    for values in (
        [f"pwd={i:08d}" for i in range(3000)],
        [f"0{i:03d}-010-7713" for i in range(100, 999)] + [f"{i:03d}-010-7713" for i in range(1000)],
        ["token=" + "a1" * 256 + f"{i:04d}" for i in range(300)],
    ):
        assert len({personal.pseudonymise(v, KEY)[0] for v in values}) == len(values)


def test_the_same_token_is_linked_whatever_stands_before_it():
    texts = ("Bearer {}", "token={}", 'api_key: "{}"')
    found = {re.search(r"\w{16}", personal.pseudonymise(t.format("Ab3dEf6hIj9lMn0p"), KEY)[0])[0] for t in texts}
    assert len(found) == 1 and "Ab3dEf6hIj9lMn0p" not in found


def test_pseudonyms_of_odd_rows(odd, none):
    table = odd.withColumn("text", F.concat("text", F.lit(" 97.51.17.173")))
    rows = personal.pseudonymise_documents(table, KEY).collect()
    assert len(rows) == odd.count()
    assert all(r["n_replaced"] == (r["text"] is not None) for r in rows)
    assert all(r[c] == f"{c}-{r['doc_id']}" for r in rows for c in CLASHES)
    assert personal.pseudonymise_documents(none, KEY).collect() == []
