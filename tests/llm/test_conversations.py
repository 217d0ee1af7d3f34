"""Repairs of conversations, compared with a search through all possible edits. All messages are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from enerlake.llm.conversations import check_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def fault(i: int, messages: list[tuple[str, str]]) -> str | None:
    text = messages[i][1].rstrip(" \t\n\v\f\r")
    return "blank" if not text else "duplicate" if messages[i] in messages[:i] else "truncated" if text[-1] not in ".!?" else None


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Tries every edit of every message and up to two insertions between them."""
    best = None
    faults = [fault(i, messages) for i in range(len(messages))]
    limit = 4 * len(messages)

    def go(i, cost, audit, out, inserted):
        nonlocal best
        if cost > (limit if best is None else best[0]):
            return
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
            found = (cost, audit, out)
            best = found if best is None else min(best, found)
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*out, (role, "")], inserted + 1)
        if i < len(messages):
            role, text = messages[i]
            go(i + 1, cost + 4, audit + "D", out, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                go(i + 1, cost + extra, audit + "K", [*out, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, audit + "R", [*out, (new, text)], 0)

    go(0, 0, "", [], 0)
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    talks = {}
    for conv in range(150):
        n = rng.randint(1, 5)
        regular = ["user", "assistant"] * 3
        roles = [rng.choice(["system", "user", "assistant", "tool"]) if rng.random() < 0.4 else regular[i] for i in range(n)]
        talks[conv] = [(role, rng.choice(["Yes.", "No!", f"Answer {i}.", f"Answer {i}.", "cut of", "", " \n"])) for i, role in enumerate(roles)]
    rows = [(conv, turn, *message) for conv, talk in talks.items() for turn, message in enumerate(talk)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    checked = check_conversations(messages)
    repaired = {conv: [] for conv in talks}
    for r in sorted(repair_conversations(messages, checked).collect()):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in checked.collect()}
    assert len(found) == len(talks)
    for conv, talk in talks.items():
        faults = [fault(i, talk) for i in range(len(talk))]
        assert [found[conv][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (found[conv]["cost"], found[conv]["audit"], repaired[conv]) == cheapest(talk), talk


def test_counts_of_gaps_and_roles_out_of_order(spark):
    rows = [(1, 3, "system", "Be kind."), (1, 7, "user", "Hi!"), (1, 7, "user", "Hello?"), (1, None, "assistant", "Yes."),
            (2, None, "user", "One."), (None, 1, None, None), (None, 1, None, None)]
    found = {r["conv_id"]: r for r in check_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    # In order: assistant (no turn), system, user, user.
    assert (found[1]["gaps"], found[1]["illegal"]) == (3, 2)
    assert (found[2]["gaps"], found[2]["audit"], found[2]["cost"]) == (0, "KI", 3)
    assert (found[None]["blank"], found[None]["audit"], found[None]["cost"]) == (2, "DD", 8)


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Message {i}.") for i in range(40_001)]
    messages = spark.createDataFrame(rows, SCHEMA)
    checked = check_conversations(messages)
    only = checked.first()
    assert only["cost"] == 3 and only["audit"] == "I".join(["K" * 40_001, ""])
    assert repair_conversations(messages, checked).count() == 40_002
    empty = messages.limit(0)
    assert check_conversations(empty).count() == 0
    assert repair_conversations(empty, check_conversations(empty)).count() == 0


@pytest.mark.parametrize("extra", ["audit", "position"])
def test_other_columns_are_ignored(spark, extra):
    messages = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hi.", "y")], f"{SCHEMA}, {extra} string")
    checked = check_conversations(messages)
    assert checked.first()["audit"] == "KK" and repair_conversations(messages, checked).count() == 2
