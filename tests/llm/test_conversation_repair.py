"""Conversation repair against all possible edits. The messages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from panelforge.llm.conversation_repair import repair_conversations

SCHEMA = "note string, conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def _cheapest(messages):
    """Cost, letters and lines of the best repair, by trying every sequence of edits."""
    faults, seen = [], set()
    for role, text in messages:
        visible = text.strip(" \t\n\x0b\x0c\r")
        must_go = not visible or (role, text) in seen
        faults.append((must_go, bool(visible) and not must_go and visible[-1] not in ".!?"))
        seen.add((role, text))
    best = 3 * len(messages), "D" * len(messages), []

    def extend(at, cost, letters, lines, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", "".join([r[:1] for r, _ in lines])):
            best = min(best, (cost, letters, lines))
        if inserted < 2:
            for role in NAMES.values():
                extend(at, cost + 2, letters + "I", [*lines, (role, "")], inserted + 1)
        if at < len(messages):
            (role, text), (must_go, truncated) = messages[at], faults[at]
            extend(at + 1, cost + 3, letters + "D", lines, 0)
            if not must_go:
                extend(at + 1, cost + truncated, letters + "K", [*lines, (role, text)], 0)
                for other in NAMES.values():
                    extend(at + 1, cost + truncated + 2, letters + "R", [*lines, (other, text)], 0)

    extend(0, 0, "", [], 0)
    text = "\n".join([f"{role}:{text}" for role, text in best[2]])
    return best[0], best[1], hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest_of_all_edits(spark):
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", " "], ["Yes.", "No", "Ça va ?", " ", "", "Go on!\n"]
    talks = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for _ in range(120)]
    rows = [("x", c, t, *message) for c, talk in enumerate(talks) for t, message in enumerate(talk)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(talks)
    for row in found:
        assert (row.cost, row.audit, row.repaired_sha256) == _cheapest(talks[row.conv_id]), talks[row.conv_id]


def test_faults_gaps_and_conversations_without_messages(spark):
    rows = [
        ("x", 1, 0, "user", "Hello there"),
        ("x", 1, 4, "assistant", "Hi."),
        ("x", 1, 4, "assistant", "Hi."),
        ("x", 1, 6, None, None),
        ("x", 2, None, "user", "Why?"),
        ("x", None, 1, "assistant", "Because."),
    ]
    messages = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(messages, every).collect()}
    assert set(found) == {1, 2, 3, None}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (4, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (7, "KKDD")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 2, "KI")
    assert (found[None].cost, found[None].audit) == (2, "IK")
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "", empty)
    assert repair_conversations(messages.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_parts(spark):
    parts = [[("user", "{}."), ("assistant", "{}.")], [("user", "{}."), ("user", "{}")], [("assistant", "{}.")]]
    messages = [(r, t.format(i)) for i in range(3000) for r, t in parts[i % 3]]
    rows = [("x", 1, t, *message) for t, message in enumerate(messages)]
    (found,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found.cost == 1000 * 2 + 1000
    assert len(found.audit.replace("I", "")) == len(messages)
