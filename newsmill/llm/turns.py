"""Repair of conversations whose turns are damaged: lost, empty, repeated, cut off or under the wrong role.

A sound conversation has the roles ``s?(ua)+``: perhaps a system turn, then user and assistant in turn. Each
conversation is edited into that form at the least cost.

* **Alignment.** The turns are aligned to the grammar's string of every feasible length by Wagner and Fischer's
  table. Ukkonen's band leaves out cells that cost more than the best edits found so far. Of equally cheap edits, the
  traces are compared and the first by ASCII wins.
* **Long conversations** are aligned in stretches of ``STRETCH`` turns, from every role that may come next to every
  one that may follow; the cheapest chain of stretches is the result, so the work grows with the number of turns.
* **Skew.** Turns are numbered without gathering a conversation, and texts never meet. Only one letter per turn comes
  together, as it does in the audit that each conversation gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.tables import landed, numbered

STRETCH = 32
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"

# What may come next: anything, the first user turn after a system turn, a user turn or the end, an assistant turn.
START, OPENED, USER, ASSISTANT = "START", "OPENED", "USER", "ASSISTANT"
STATES = (START, OPENED, USER, ASSISTANT)

# Turns are letters: s, u, a or o (another role), in capitals if the text is cut off.


def target(begin: str, end: str, length: int) -> str | None:
    """The only string of roles of this length that leads from one state to the other, if there is one."""
    if not length:
        return "" if begin == end else None
    if end == START or begin in (OPENED, USER, ASSISTANT) and end == OPENED:
        return None
    if end == OPENED:
        return "s" if length == 1 else None
    turns = "ua" * length if begin != ASSISTANT else "au" * length
    fits = "a" if end == USER else "u"
    if turns[length - 1] == fits:
        return turns[:length]
    return "s" + turns[: length - 1] if begin == START and length > 1 else None


def pairing(turn: str, role: str) -> float:
    """What it costs to let a turn stand for a role."""
    cut = TRUNCATED if turn.isupper() else 0
    return cut if turn.lower() == role else float("inf") if role == "s" else REROLE + cut


def trace(turns: str, roles: str, last: bool, most: float) -> tuple[float, str] | None:
    """The cheapest edits that turn ``turns`` into ``roles``, the first by ASCII among equals, or None above ``most``.
    New turns stand before a given one; only in the ``last`` stretch they may also end it."""
    n, m = len(turns), len(roles)
    off = m - n
    apart = INSERT * off if off > 0 else -DELETE * off
    if apart > most:
        return None
    # Each step outside the diagonals between both corners needs an insertion and a deletion more.
    slack = int(most - apart) // (INSERT + DELETE)
    low, high = min(0, off) - slack, max(0, off) + slack
    far = float("inf")
    below = [far] * (m + 2)
    table = []
    for i in range(n, -1, -1):
        row = [far] * (m + 2)
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n:
                cost = 0 if j == m else far
            else:
                cost = DELETE + below[j]
                if j < m:
                    cost = min(cost, pairing(turns[i], roles[j]) + below[j + 1])
            if j < m and roles[j] != "s" and (i < n or last):
                cost = min(cost, INSERT + row[j + 1])
            row[j] = cost
        table.append(row)
        below = row
    table.reverse()
    if table[0][0] > most:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = table[i][j]
        if i < n and left == DELETE + table[i + 1][j]:
            edits.append("D")
            i += 1
        elif j < m and roles[j] != "s" and left == INSERT + table[i][j + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return table[0][0], "".join(edits)


@lru_cache(maxsize=100_000)
def aligned(turns: str, begin: str, end: str, last: bool) -> tuple[float, str] | None:
    """Cost and trace of the best edits of one stretch between two states, over all feasible lengths."""
    n = len(turns)
    best = None
    # The nearest lengths come first: their cost soon bounds the others.
    lengths = sorted(range(2 * n + 4), key=lambda length: (abs(length - n), length))
    for length in lengths:
        roles = target(begin, end, length)
        if roles is None:
            continue
        most = best[0] if best else (DELETE * n + INSERT * length)
        found = trace(turns, roles, last, most)
        if found and (best is None or found < best):
            best = found
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and edits (``K``eep, ``R``erole, ``D``elete, ``I``nsert) of the best repair of a conversation."""
    stretches = [turns[i : i + STRETCH] for i in range(0, len(turns), STRETCH)] or [""]
    # Per state: cost, rank of the trace among those of all states, and the way there. A trace of a stretch but the
    # last ends with a given turn, so none begins another, and ranks decide as whole traces would.
    ways: dict[str, tuple] = {START: (0, 0, None, "")}
    for k, stretch in enumerate(stretches):
        last = k == len(stretches) - 1
        reached = {}
        for end in (START, USER) if last else STATES:
            found = []
            for begin, way in ways.items():
                part = aligned(stretch, begin, end, last)
                if part:
                    found.append((way[0] + part[0], way[1], part[1], begin))
            if found:
                reached[end] = min(found)
        ranks = {key: i for i, key in enumerate(sorted({(rank, edits) for _, rank, edits, _ in reached.values()}))}
        ways = {
            end: (cost, ranks[rank, edits], ways[begin], edits) for end, (cost, rank, edits, begin) in reached.items()
        }
    way = min(ways.values(), key=lambda w: w[:2])
    cost, parts = way[0], []
    while way:
        parts.append(way[3])
        way = way[2]
    return int(cost), "".join(reversed(parts))


def repaired_roles(turns: str) -> tuple[int, str, list[dict]]:
    """``repair`` of turns among which ``-`` marks those that must go, with the turns that make up the result: the
    ``position`` of a given one (null for a new one), and the new ``role`` where it gets one."""
    cost, edits = repair(turns.replace("-", ""))
    audit, made, at = [], [], 0

    def drop_marked() -> None:
        nonlocal at
        while at < len(turns) and turns[at] == "-":
            audit.append("D")
            at += 1

    drop_marked()
    begins = "s" if sum(e != "D" for e in edits) % 2 else ""
    for edit in edits:
        audit.append(edit)
        if edit != "D":
            role = None if edit == "K" else ROLES["ua"[(len(made) - len(begins)) % 2]]
            made.append({"place": len(made), "position": None if edit == "I" else at, "role": role})
        if edit != "I":
            at += 1
            drop_marked()
    return cost + DELETE * turns.count("-"), "".join(audit), made


def _repairs(turns: Column) -> Column:
    kind = "cost long, audit string, made array<struct<place: long, position: long, role: string>>"

    @F.pandas_udf(kind)
    def udf(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([repaired_roles(t) for t in part], columns=["cost", "audit", "made"])

    return udf(turns)


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise(F.lit("o"))


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The audit of every conversation, and the repaired turns.

    The audit has ``conv_col``; ``gaps``, the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, the turns whose first fault it is to have no text, to repeat an earlier turn's role
    and text, or to end without ``.``, ``!`` or ``?``; ``illegal``, the neighbours whose roles may not follow each
    other; the ``cost`` of the edits and the ``audit``, their initials in order. Blank and repeated turns are always
    deleted. Repaired turns have ``conv_col``, ``place`` (from 0), ``role``, ``text`` (empty for a new turn) and
    ``position``, the given turn they come from (null for a new one).

    Turns follow each other by number, null first, then by role and text. Null roles and texts count as a single
    space. A null conversation is one of its own. Other columns are ignored; an empty table gives empty results."""
    blank = F.lit(" ")
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), blank).alias("role"),
        F.coalesce(F.col(text_col), blank).alias("text"),
    )
    rows = landed(numbered(rows, ["conv"], ["turn", "role", "text"], "turns"), "numbered-turns")
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    narrow = rows.select(
        "conv", "turn", "position", _initial(F.col("role")).alias("initial"), F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("said"), end.alias("end")
    )
    firsts = narrow.groupBy(F.col("conv").alias("of"), F.col("said").alias("same")).agg(F.min("position").alias("first"))
    judged = narrow.join(firsts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same"))).select(
        "conv",
        "turn",
        "position",
        "initial",
        F.when(F.col("end") == "", "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
        .alias("fault"),
    )
    gone, cut = F.col("fault").isin("blank", "duplicate"), F.col("fault") == "truncated"
    letter = F.when(gone, "-").when(cut, F.upper("initial")).otherwise(F.col("initial"))
    in_order = F.array_sort(F.collect_list(F.struct("position", "initial", letter.alias("letter"))))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    found = judged.groupBy("conv").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *faults, in_order.alias("turns"))
    initials = F.array_join("turns.initial", "")
    # Legal neighbours overlap (sua holds two pairs), so they are counted one by one.
    legal = sum(F.regexp_count(initials, F.lit(pair)) for pair in ("su", "ua", "au"))
    fixed = found.select(
        "conv", "gaps", "blank", "duplicate", "truncated",
        (F.size("turns") - 1 - legal).cast("long").alias("illegal"),
        _repairs(F.array_join("turns.letter", "")).alias("fixed"),
    )
    fixed = landed(fixed, "conversation-repairs")
    audits = fixed.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "fixed.cost", "fixed.audit")
    made = fixed.select(F.col("conv").alias("of"), F.inline("fixed.made").alias("place", "from", "new_role"))
    source = F.col("conv").eqNullSafe(F.col("of")) & (F.col("position") == F.col("from"))
    repaired = made.join(rows, source, "left").select(
        F.col("of").alias(conv_col), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "position"
    )
    return audits, repaired


def conversation_digests(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 (hexadecimal) per conversation of its ``role:text`` turns, joined by line feeds. Turns stream through
    the digest in order, one at a time: a conversation of any length needs no more memory than its longest turn."""
    lines = repaired.select(F.col(conv_col).alias("conv"), "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    kind = lines.select("conv", F.lit("").alias("sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([current, pa.array([running.hexdigest()])], ["conv", "sha256"])

        for batch in batches:
            for i, (place, line) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                if place == 0:
                    if running:
                        yield out()
                    current, running = batch.column(0).slice(i, 1), sha256()
                else:
                    running.update(b"\n")
                running.update(line.as_buffer())
        if running:
            yield out()

    dealt = lines.repartition("conv").sortWithinPartitions("conv", "place")
    return dealt.mapInArrow(digest, kind).withColumnRenamed("conv", conv_col)
