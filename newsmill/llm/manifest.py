"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a group (a language, a source) form a binary tree by identifier; the roots of
the groups, in order of their names, form another, whose root stands for the dataset. Whoever holds that root can
check a single row with its proof and needs no other row.

* **Checkpoint.** Of the trees, only every ``STEP``-th level is stored: each node there is made from an aligned
  subtree of at most ``2 ** STEP`` nodes, which one task hashes, however large the group.
* **Recompute.** Proofs go down the stored levels. For each aligned subtree, the levels in between are made again
  from its stored nodes, give their siblings to the proofs, and are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import landed, numbered

STEP = 10
SIBLINGS = "array<struct<left: string, right: string>>"
_SIBLINGS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(columns: Iterable[Column | str]) -> Column:
    """SHA-256 (hexadecimal) of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null,
    so that no two rows of different values are hashed alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""

    def above(node: Column, step: Column) -> Column:
        around = F.concat(F.coalesce(step["left"], F.lit("")), node, F.coalesce(step["right"], F.lit("")))
        return F.sha2(around.cast("binary"), 256)

    return F.aggregate(siblings, leaf, above)


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of one aligned subtree from its lowest nodes up. ``size`` is the number of nodes that the whole
    tree has on the lowest level: a tree ends with a single node, a subtree of a larger one after ``STEP`` levels."""
    out = [nodes]
    for _ in range(min(STEP, (size - 1).bit_length())):
        below = out[-1]
        out.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return out


def sibling_steps(tree: list[list[str]], place: int) -> list[dict]:
    """The siblings on the way from the lowest node at ``place`` to the top of the subtree. A node without a sibling
    still has a step, as it is hashed alone."""
    steps = []
    for level in tree[:-1]:
        other = level[place ^ 1] if place ^ 1 < len(level) else None
        steps.append({"left": other if place & 1 else None, "right": None if place & 1 else other})
        place >>= 1
    return steps


def _raised(nodes: DataFrame) -> DataFrame:
    """The next stored level."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        root = levels(block["digest"].to_pylist(), size)[-1][0]
        above = [[block["position"][0].as_py() >> STEP], [root], [-(-size >> STEP)]]
        return pa.table([block["tree"].slice(0, 1), *above], ["tree", "position", "digest", "size"])

    narrow = nodes.select("tree", "position", "digest", "size")
    return narrow.groupBy("tree", F.shiftright("position", STEP)).applyInArrow(top, narrow.schema)


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` of a stored level with the ``siblings`` up to the root and the ``top`` of their tree, which the next
    stored level ``above`` has already."""

    def extract(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = levels(block["digest"].to_pylist(), block["size"][0].as_py())
        rest, top = parent["siblings"][0].as_py(), parent["top"][0].as_py()
        steps = [sibling_steps(tree, i) + rest for i in range(len(block))]
        return block.append_column("siblings", pa.array(steps, _SIBLINGS)).append_column("top", pa.array([top] * len(block)))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", siblings {SIBLINGS}, top string"
    blocks = nodes.groupBy("tree", F.shiftright("position", STEP))
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(extract, kind)


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every ``STEP``-th level of the trees over numbered ``leaves``, up to one node per tree."""
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumnRenamed("tree", "of")
    stored = [leaves.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).drop("of")]
    most = sizes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        stored.append(landed(_raised(stored[-1]), "manifest-level"))
        most = -(-most >> STEP)
    return stored


def _all_proved(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``roots`` has what is above each tree's single top node."""
    above = roots
    for nodes in reversed(stored[:-1]):
        above = _proved(nodes, above.select("tree", "position", "siblings", "top"))
    return above


@dataclass(frozen=True)
class Manifest:
    """``root`` is the digest of the whole dataset, null for an empty one. The stored levels are those of the
    groups' trees and of the tree over the groups."""

    root: str | None
    groups: list[DataFrame]
    top: list[DataFrame]

    def proofs(self) -> DataFrame:
        """Every row's kept columns with its ``leaf``, its group's ``subroot``, and ``siblings``: on every level up to
        the root, what stands left and right of the row's own node. ``folded`` leads from leaf and siblings to
        the root."""
        single = self.top[-1].select("*", F.array().cast(SIBLINGS).alias("siblings"), F.col("digest").alias("top"))
        of_groups = _all_proved(self.top, single).select(F.col("row.tree").alias("of"), F.col("siblings").alias("upper"))
        nodes = self.groups[-1]
        ends = nodes.join(of_groups, F.col("tree").eqNullSafe(F.col("of"))).select(
            *nodes.columns, F.col("upper").alias("siblings"), F.col("digest").alias("top")
        )
        leaves = _all_proved(self.groups, ends)
        return leaves.select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "siblings")


def build_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = ()
) -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``. Proofs carry ``id_col`` and the columns in ``keep``.

    Nulls count as values of their own. A null group is a group and comes first, a null identifier comes first in its
    group. Rows that share an identifier follow each other by digest, so that the order of the input never matters;
    repeated rows are leaves of their own. Texts are read once; the trees hold digests only."""
    rows = docs.select(
        F.struct(id_col, *keep).alias("row"), F.col(group_col).alias("tree"), F.col(id_col).alias("_id"), leaf_digest(columns).alias("digest")
    )
    order = ["_id", "digest"]
    leaves = numbered(landed(rows, "manifest-digests"), ["tree"], order, "manifest-leaves").drop("_id")
    groups = _stored_levels(leaves)
    ends = groups[-1].select(F.struct("tree").alias("row"), F.lit(0).alias("tree"), F.col("tree").alias("_name"), "digest")
    top = _stored_levels(numbered(ends, ["tree"], ["_name"], "manifest-groups").drop("_name"))
    root = top[-1].select("digest").first()
    return Manifest(root and root["digest"], groups, top)
