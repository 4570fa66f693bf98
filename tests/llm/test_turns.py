"""Conversation repair against a search over every chain of edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from newsmill.llm.turns import STRETCH, conversation_digests, repair, repair_conversations, repaired_roles

SCHEMA = "conv_id string, turn long, role string, text string, position string, place string, conv string, made string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def with_new_turns(ways):
    ways = dict(ways)
    for _ in range(3):
        for state, (cost, edits) in list(ways.items()):
            for role in AFTER[state].replace("s", ""):
                ways[role] = min(ways.get(role, (cost + 2, edits + "I")), (cost + 2, edits + "I"))
    return ways


def plain_repair(turns):
    ways = {"": (0, "")}
    for turn in turns:
        reached = {}
        for state, (cost, edits) in (ways if turn == "-" else with_new_turns(ways)).items():
            options = [(state, cost + 3, "D")]
            for role in AFTER[state] if turn != "-" else "":
                if turn.lower() == role:
                    options.append((role, cost + turn.isupper(), "K"))
                elif role != "s":
                    options.append((role, cost + 2 + turn.isupper(), "R"))
            for role, total, edit in options:
                reached[role] = min(reached.get(role, (total, edits + edit)), (total, edits + edit))
        ways = reached
    ways = with_new_turns(ways)
    return min(ways[s] for s in ("", "a") if s in ways)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 13, STRETCH - 1, STRETCH, STRETCH + 1, 5 * STRETCH + 3])
def test_cheapest_edits(length):
    draw = random.Random(length)
    for _ in range(60 if length < 20 else 2):
        turns = "".join(draw.choices("suaoSUAO-", [1, 6, 6, 1, 1, 2, 2, 1, 3], k=length))
        cost, audit, made = repaired_roles(turns)
        assert (cost, audit) == plain_repair(turns)
        roles = "".join(turns[m["position"]].lower() if m["role"] is None else m["role"][0] for m in made)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_sound_conversations_stay():
    for turns in ("", "ua", "sua", "uauaua" * 50):
        assert repair(turns) == (0, "K" * len(turns))


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


def test_tables(spark):
    rows = [
        ("a", 1, "user", "Hello there."),
        ("a", 3, "user", "Hello there."),
        ("a", 4, "assistant", "I was cut"),
        ("b", 0, None, "No role."),
        ("b", 1, "assistant", None),
        (None, None, "system", "Be kind. \n"),
        (None, None, "user", "Who?"),
        (None, 7, "assistant", "long words " * 50_000 + "end."),
        ("c", 2, "", " \t\r\n"),
        ("c", 2, "", " \t\r\n"),
        ("d", 0, "user", "Anyone?"),
    ]
    audits, repaired = repair_conversations(table(spark, rows))
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        "a": (1, 0, 1, 1, 1, 4, "KDK"),
        "b": (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KKK"),
        "c": (0, 2, 0, 0, 1, 6, "DD"),
        "d": (0, 0, 0, 0, 0, 2, "KI"),
    }
    turns = sorted((str(r["conv_id"]), r["place"], r["role"], r["text"][:12]) for r in repaired.collect())
    assert turns == [
        ("None", 0, "system", "Be kind. \n"),
        ("None", 1, "user", "Who?"),
        ("None", 2, "assistant", "long words l"),
        ("a", 0, "user", "Hello there."),
        ("a", 1, "assistant", "I was cut"),
        ("d", 0, "user", "Anyone?"),
        ("d", 1, "assistant", ""),
    ]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests["a"] == sha256(b"user:Hello there.\nassistant:I was cut").hexdigest()
    assert set(digests) == {"a", "d", None}


def test_empty_table(spark):
    audits, repaired = repair_conversations(table(spark, []))
    assert audits.count() == repaired.count() == conversation_digests(repaired).count() == 0
