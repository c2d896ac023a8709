"""Conversation repair against an exhaustive search.  All turns are made up for these tests."""

from __future__ import annotations

import heapq
import random
import re

from tillsight.llm.conversations import EditTree, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def exhaustive(turns):
    """The cheapest edits, by trying lists of edits in order of cost and text."""
    heap, roles = [(0, "", 0, "")], {"": "su", "s": "u", "u": "a", "a": "u"}
    while True:
        cost, edits, k, last = heapq.heappop(heap)
        if k == len(turns) and last in ("", "a"):
            return cost, edits
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", k, other))
        if k < len(turns):
            role, fault = turns[k : k + 2]
            heapq.heappush(heap, (cost + 2, edits + "D", k + 2, last))
            if fault != "x":
                stays = cost + 5 * (fault == "t")
                heapq.heappush(heap, (stays + 1, edits + "R", k + 2, other))
                if role in roles[last]:
                    heapq.heappush(heap, (stays, edits + "K", k + 2, role))


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(2000):
        turns = "".join(rng.choice("suua ") + rng.choice("...xt") for _ in range(rng.randrange(9)))
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_lists_compare_like_their_texts_whatever_the_hashes(monkeypatch):
    rng = random.Random(2)
    for modulus in (EditTree.MODULUS, 3):  # with 3, most hashes collide
        monkeypatch.setattr(EditTree, "MODULUS", modulus)
        tree = EditTree()
        for _ in range(300):
            tree.add(rng.randrange(max(0, len(tree.letter) - 20), len(tree.letter)), rng.choice("DK"))
        for _ in range(2000):
            a, b = rng.randrange(301), rng.randrange(301)
            assert tree.less(a, b) == (tree.text(a) < tree.text(b))


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three. "), (2, 5, "assistant", "cut off"),
        (3, 0, "user", "Hi!"), (3, 0, "user", "Hi!"), (3, 1, "assistant", " \t"), (3, None, None, None),
        (4, None, "user", "Alone."),
        (None, 7, "user", "Q?"), (None, 8, "assistant", "A."),
    ]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)
    out = {r["conv_id"]: r for r in repair_conversations(frame).collect()}
    counts = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in out.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 1, 2, 4, "DKKD"),
        3: (0, 2, 1, 0, 2, 8, "DDDD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert [(t["role"], t["text"]) for t in out[2]["repaired"]] == [("user", "Two."), ("assistant", "Three. ")]
    assert out[3]["repaired"] == []
    assert repair_conversations(frame.limit(0)).count() == 0


def test_repaired_roles_alternate(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["system", "user", "assistant"]), rng.choice(["Yes.", "No!", "", "well"]) + " " * rng.randrange(2) + str(t) * (t % 3 > 0) + ".") for c in range(50) for t in range(rng.randrange(1, 60))]
    for r in repair_conversations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in r["repaired"]))
        assert len(r["repaired"]) == sum(e != "D" for e in r["audit"])
