"""The dataset manifest against a plain Merkle tree. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newsmill.llm.manifest import build_manifest, folded, leaf_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def plain_roots(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append((nulls_first(row["doc_id"]), plain_leaf([row[c] for c in COLUMNS])))
    roots = {lang: plain_root([leaf for _, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    return roots, plain_root([roots[lang] for lang in sorted(roots, key=nulls_first)])


def check(table):
    manifest = build_manifest(table, COLUMNS)
    proofs = manifest.proofs().withColumn("found", folded(F.col("leaf"), F.col("siblings"))).collect()
    rows = table.collect()
    roots, root = plain_roots(rows)
    assert manifest.root == root
    assert {p["found"] for p in proofs} == {root}
    want = sorted((plain_leaf([r[c] for c in COLUMNS]), roots[r["lang"]]) for r in rows)
    assert sorted((p["leaf"], p["subroot"]) for p in proofs) == want
    return proofs


def test_groups_above_and_below_one_stored_step(docs):
    sizes = {"en": 2500, "de": 1025, "fr": 1024, "es": 3, "Ä": 1, None: 2}
    rows = [(i * 7919 % 10007, f"text {i}", lang, "s") for lang, n in sizes.items() for i in range(n)]
    proofs = check(docs(rows))
    assert {len(p["siblings"]) for p in proofs} == {12 + 3, 11 + 3, 10 + 3, 2 + 3, 0 + 3, 1 + 3}


def test_odd_rows(odd):
    check(odd)


def test_one_row_is_its_own_root(docs):
    (proof,) = check(docs([(5, "alone")]))
    assert proof["siblings"] == [] and proof["leaf"] == proof["subroot"]


def test_empty_table(none):
    manifest = build_manifest(none, COLUMNS)
    assert manifest.root is None and manifest.proofs().count() == 0


def test_a_changed_value_fails_its_proof_alone(docs):
    table = docs([(i, f"text {i}") for i in range(40)])
    received = F.when(F.col("doc_id") == 7, F.lit("other text")).otherwise(F.col("text"))
    table = table.withColumn("received", leaf_digest(["doc_id", "source", "lang", "n_chars", received]))
    manifest = build_manifest(table, COLUMNS, keep=("received",))
    wrong = manifest.proofs().where(folded(F.col("received"), F.col("siblings")) != manifest.root)
    assert [r["doc_id"] for r in wrong.collect()] == [7]


@pytest.mark.parametrize("values", [("1", "23"), ("12", "3"), ("12", None), (None, "12"), ("", None)])
def test_values_never_run_together(spark, values):
    row = spark.createDataFrame([values], "a string, b string").select(leaf_digest(["a", "b"])).first()[0]
    assert row == plain_leaf(values)
