"""SimHash groups and repeated lines against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from newsmill.llm import lines, simhash
from newsmill.llm.text import blocks
from tests.llm.conftest import CLASHES

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    ids = sorted(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_close_pairs_are_exactly_those_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    some = rng.integers(0, 2**63, 300).astype(np.uint64)
    near = some.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    fps = np.concatenate([some, near])
    distance = np.bitwise_count(fps[:, None] ^ fps)
    want = set(zip(*np.nonzero(np.triu(distance <= radius, 1))))
    assert set(zip(*simhash.close_pairs(fps, fps, radius, same=True))) == want
    assert set(zip(*simhash.close_pairs(fps[:70], fps, radius))) == set(zip(*np.nonzero(distance[:70] <= radius)))


@pytest.mark.parametrize("agree", [1, 2, 3])
def test_any_two_fingerprints_within_the_radius_share_a_bucket(agree):
    masks, rng = simhash.band_masks(4, agree), random.Random(agree)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_groups_of_near_copies(docs, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)  # so that the group's bucket is cut into cells
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for i in range(100, 160)}
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(300)] = f"Edit{i}"
        texts[i + 7] = " ".join(copy)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    rows = simhash.near_duplicates(docs(list(texts.items()))).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints, 4)


def test_long_texts_are_hashed_whole(monkeypatch):
    text = " ".join(f"word{i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "blocks", lambda data: blocks(data, 100))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_copies_of_odd_rows(odd, none):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert group[3] == group[4] == group[5] == 3 and group[1] == 1 and group[7] == 6
    assert simhash.near_duplicates(none).collect() == []


def plain_lines(texts, least=10):
    def key(line):
        return lowered(line.strip(SPACE))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < least or min(holders[key(x)]) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_stay_only_in_the_first_document(docs, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 16)
    monkeypatch.setattr(lines, "SHARD_PROBES", 40)  # several shards, some of them copied
    rng = random.Random(3)
    pool = [f"{rng.choice(['Line', 'LINE ', '\tline'])} number {i}" for i in range(150)] + ["short", "éèüößñçàâ", "éèüößñçàâî"]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(1, 12))) for i in range(3, 120)}
    rows = lines.drop_repeated_lines(docs(list(texts.items()))).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in rows} == plain_lines(texts)
    assert all(r[c] == f"{c}-{r['doc_id']}" for r in rows for c in CLASHES)


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    table = lines.PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(5000))


def test_lines_of_odd_rows(odd, none):
    rows = lines.drop_repeated_lines(odd).collect()
    assert len(rows) == odd.count()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["doc_id"]].append((r["text"], r["n_lines"], r["n_dropped"]))
    assert by_id[1] == [("The first line is here.\nA second line follows it.", 2, 0)] * 2
    assert by_id[2][0][1:] == (2, 1) and by_id[3] == [(None, 1, 0)] and by_id[4] == [("", 1, 0)]
    assert sorted(by_id[None], key=str) == [("", 1, 1), (None, 1, 0)]
    assert lines.drop_repeated_lines(none).collect() == []
