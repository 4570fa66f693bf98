"""MinHash groups against all pairs of shingle sets. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from newsmill.llm import minhash


def plain_set(text, n=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(texts):
    sets = [plain_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and label[i] != label[j] and 100 * both >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def edited(words, share, draw):
    return [draw.choice("abcdefgh") * 9 if draw.random() < share else w for w in words]


def made_up_texts(families, copies, length, share, seed=3):
    draw = random.Random(seed)
    texts = []
    for _ in range(families):
        words = [f"w{draw.randrange(9999)}" for _ in range(length)]
        texts += [" ".join(edited(words, draw.random() * share, draw)) for _ in range(copies)]
    draw.shuffle(texts)
    return texts


def check(spark, docs, texts):
    found = minhash.near_duplicate_sets(docs(list(enumerate(texts))), shingle_words=4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert got == dict(enumerate(zip(*plain_groups(texts))))


def test_groups(spark, docs):
    texts = made_up_texts(12, 12, 60, 0.12)
    texts += texts[:5] + ["", None, " \n", "", "one", "ONE", "one two", "a b c d", "a b c d e"]
    check(spark, docs, texts)


def test_groups_cut_into_chunks(spark, docs, monkeypatch):
    monkeypatch.setattr(minhash, "CHUNK_SETS", 7)
    check(spark, docs, made_up_texts(3, 50, 80, 0.1))


def test_links_among_sets_join_what_all_pairs_would():
    texts = made_up_texts(4, 25, 50, 0.15)
    sets = [minhash.shingle_set(t.encode(), 4) for t in texts]
    label = list(range(len(texts)))
    for i, j in minhash.links_among(sets, [str(i) for i in label], 80):
        old, new = max(label[i], label[j]), min(label[i], label[j])
        label = [new if x == old else x for x in label]
    assert label == plain_groups(texts)[1]


def test_long_texts_are_read_whole():
    words = [f"w{i}" for i in range(400_000)]
    assert len(minhash.shingle_set(" ".join(words).encode(), 5)) == len(words) - 4


def test_share_of_equal_minima_estimates_similarity():
    shingles = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    same = (minhash.minima(shingles[:2000]) == minhash.minima(shingles[1000:])).mean()
    assert abs(same - 1 / 3) < 0.15


def test_odd_rows(odd):
    found = minhash.near_duplicate_sets(odd).collect()
    assert len(found) == odd.count()
    by_id = {(r["doc_id"], r["n_shingles"] > 0): r["component_id"] for r in found}
    assert by_id[(7, True)] == 6 and by_id[(1, True)] == 1
    assert by_id[(3, False)] == 3 and by_id[(4, False)] == 4 and by_id[(None, False)] is None


def test_empty_table(none):
    assert minhash.near_duplicate_sets(none).count() == 0


@pytest.mark.parametrize("text", [None, b"", b" \n"])
def test_no_words(text):
    assert len(minhash.shingle_set(text)) == 0
