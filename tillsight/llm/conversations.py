"""Repairing conversations at the least cost, with a record of every edit.

A sound conversation is empty, or an optional system turn and then turns of user
and assistant by turns.  Each turn is kept, given another role or deleted, and
turns without text may be put in.  The cheapest edits are found by dynamic
programming over the turns: one best list of edits for each state that the
repaired turns can end in.

The lists share their beginnings: an edit is a node that points to the one before
it.  Nodes also know their ancestors at distances 1, 2, 4, ... and a rolling hash
of the whole list.  So two lists of equal cost are compared by a search for their
longest common beginning, whatever their length; equal hashes are verified.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# What an edit costs; a truncated turn that stays costs TRUNCATED besides.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Conversations returned at a time.
BATCH = 500

# States by the initial of the last repaired turn ("" before the first), and the initials that may follow.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_SPACES = " \t\n\x0b\x0c\r"


class EditTree:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.letter, self.depth, self.hash, self.above = [""], [0], [0], [[]]

    def add(self, node: int, letter: str) -> int:
        """The list of a node with one edit more."""
        above, k = [node], 0
        while k < len(self.above[above[k]]):
            above.append(self.above[above[k]][k])
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.above.append(above)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        """All edits of a list."""
        out = []
        while node:
            out.append(self.letter[node])
            node = self.above[node][0]
        return "".join(reversed(out))

    def _cut(self, node: int, depth: int) -> int:
        """The first ``depth`` edits of a list."""
        rest = self.depth[node] - depth
        while rest:
            node = self.above[node][rest.bit_length() - 1]
            rest -= 1 << (rest.bit_length() - 1)
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether list a comes before list b in the order of their texts."""
        shorter = self.depth[a] < self.depth[b]
        depth = min(self.depth[a], self.depth[b])
        a, b = self._cut(a, depth), self._cut(b, depth)
        first = None
        if self.hash[a] != self.hash[b]:
            # Go up together as long as the lists differ: a and b become the first edits that do.
            for k in reversed(range(len(self.above[a]))):
                if k < len(self.above[a]) and self.hash[self.above[a][k]] != self.hash[self.above[b][k]]:
                    a, b = self.above[a][k], self.above[b][k]
            first = (self.letter[a], self.letter[b])
            a, b = self.above[a][0], self.above[b][0]
        while a != b:  # equal hashes of different nodes: compare the edits themselves
            if self.letter[a] != self.letter[b]:
                first = (self.letter[a], self.letter[b])
            a, b = self.above[a][0], self.above[b][0]
        return shorter if first is None or first[0] == first[1] else first[0] < first[1]


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits (Keep, Rerole, Delete, Insert); of equal costs the least by text.

    A turn is two characters: the initial of its role, and ``x`` if it must be
    deleted, ``t`` if it is truncated or ``.``.
    """
    tree = EditTree()

    def offer(states: dict, state: str, cost: int, node: int, letter: str):
        known = states.get(state)
        if known is None or cost <= known[0]:
            new = tree.add(node, letter)
            if known is None or cost < known[0] or tree.less(new, known[1]):
                states[state] = (cost, new)

    def insert(states: dict):
        # From cheap to dear: an insertion never makes a cheaper state better.
        done = set()
        while len(done) < len(states):
            state = min(states.keys() - done, key=lambda s: states[s][0])
            done.add(state)
            offer(states, "a" if state == "u" else "u", states[state][0] + INSERT, states[state][1], "I")

    states = {"": (0, 0)}
    for k in range(0, len(turns), 2):
        role, fault = turns[k], turns[k + 1]
        insert(states)
        new = {}
        for state, (cost, node) in states.items():
            offer(new, state, cost + DELETE, node, "D")
            if fault != "x":
                cost += TRUNCATED * (fault == "t")
                if role in _FOLLOWS[state]:
                    offer(new, role, cost, node, "K")
                offer(new, "a" if state == "u" else "u", cost + REROLE, node, "R")
        states = new
    insert(states)
    ends = [states[s] for s in ("", "a") if s in states]
    best = ends[0]
    for end in ends[1:]:
        if end[0] < best[0] or end[0] == best[0] and tree.less(end[1], best[1]):
            best = end
    return best[0], tree.text(best[1])


def _repair(turns: list[tuple]) -> dict:
    """Faults, edits and repaired turns of one conversation, from its (turn, role, text) in order."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = text.rstrip(_SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        codes.append((role[:1] or " ") + {"": ".", "truncated": "t"}.get(fault, "x"))
    numbers = {n for n, *_ in turns if n is not None}
    cost, audit = cheapest_edits("".join(codes))
    repaired, row = [], iter(turns)
    odd = sum(e != "D" for e in audit) % 2
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(row)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else _ROLES["ua"[(len(repaired) - odd) % 2]], "text": text})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults["blank"],
        "duplicate": faults["duplicate"],
        "truncated": faults["truncated"],
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the repaired turns.

    Turns are taken by number (null first), then role and text.  A turn has at
    most one fault: it is blank, a duplicate (of role and text of an earlier
    turn) or truncated (it doesn't end in ``.``, ``!`` or ``?``).  Blank turns and
    duplicates are deleted.  Null roles and texts count as empty.

    Columns: ``key``; ``gaps``, missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated``, turns with the fault; ``illegal``, neighbouring turns whose
    roles may not follow each other; ``cost`` and ``audit`` of the edits, one
    initial for each (Keep, Rerole, Delete, Insert), of equal costs the least by
    text; and ``repaired``, the roles and texts of the repaired turns.

    Rows are dealt by conversation and read as a sorted stream, so a task holds
    one conversation at a time.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
    schema = rows.select("key", F.from_json(F.lit("{}"), counts).alias("r")).select("key", "r.*").schema
    arrow = to_arrow_schema(schema)

    def run(batches):
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for name, own in groupby(each, key=lambda row: row[0]):
            out.append({"key": name, **_repair([row[1:] for row in own])})
            if len(out) == BATCH:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
