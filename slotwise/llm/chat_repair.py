"""Repair of conversations whose turns are lost, empty, doubled, cut off or wrongly ascribed.

A conversation is well formed if it has turns of user and assistant in alternation, from a
user to an assistant, after a system turn or none; or no turns at all.  Edits bring it
there at the least cost: a turn is kept, given another role or deleted, and empty turns are
inserted.  The audit names the edits in order by their initials, and is the first in
alphabetical order of all that cost the same.

The search goes over the turns once and keeps the best audit for each way in which the
conversation may stand.  Audits share their beginnings: each edit is a node linked to the
one before it.  Every node also knows its ancestors at distances 1, 2, 4, ... and a rolling
hash of the edits up to it, so that two audits of equal cost are compared by searching for
the end of their common beginning, in steps that grow with the logarithm of their length.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import filled

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# How a conversation may stand: without turns, or after a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The next standing for a turn with each initial.
NEXT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL_PAIRS = frozenset(("su", "ua", "au"))
ROLES = {USER: "user", ASSISTANT: "assistant"}

LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1

TURNS = "array<struct<role: string, text: string>>"
REPAIR = ("struct<blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, "
          f"cost: bigint, audit: string, turns: {TURNS}>")


class Audits:
    """Strings of edits that share their beginnings.  Node 0 is the empty string."""

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with ``letter`` behind it."""
        ups, at = [node], node
        while len(self.up[at]) >= len(ups):
            at = self.up[at][len(ups) - 1]
            ups.append(at)
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.up.append(tuple(ups))
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))

    def _cut(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of ``node``."""
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings whose hashes agree are equal; they often share a node soon."""
        while a != b and self.letter[a] == self.letter[b]:
            a, b = self.up[a][0], self.up[b][0]
        return a == b

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if self.hash[x] == self.hash[y]:
            common = x, y
        else:
            for j in reversed(range(depth.bit_length())):
                if j < len(self.up[x]) and self.hash[self.up[x][j]] != self.hash[self.up[y][j]]:
                    x, y = self.up[x][j], self.up[y][j]
            common = self.up[x][0], self.up[y][0]
        if not self._same(*common):  # two strings with one hash
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y] if x != common[0] else self.depth[a] < self.depth[b]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none (empty)."""
    seen: set[tuple[str, str]] = set()
    out = []
    for turn in turns:
        last = LAST_CHARACTER.search(turn[1])
        out.append("blank" if not last else "duplicate" if turn in seen
                   else "" if last[0] in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest_audit(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost and the first audit with it, for turns with these role initials and faults."""
    audits = Audits()
    best: dict[int, tuple[int, int]] = {EMPTY: (0, 0)}

    def offer(to: dict, standing: int, cost: int, node: int, letter: str) -> None:
        old = to.get(standing)
        if old is None or cost <= old[0]:
            new = audits.add(node, letter)
            if old is None or cost < old[0] or audits.less(new, old[1]):
                to[standing] = cost, new

    def insert() -> None:
        for _ in range(2):  # a third one in a row would only add to the cost
            for standing, (cost, node) in list(best.items()):
                offer(best, ASSISTANT if standing == USER else USER, cost + INSERT_COST, node, INSERT)

    for initial, fault in zip(initials, found):
        insert()
        after: dict[int, tuple[int, int]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for standing, (cost, node) in best.items():
            offer(after, standing, cost + DELETE_COST, node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            kept = NEXT.get(initial, {}).get(standing)
            if kept is not None:
                offer(after, kept, cost + extra, node, KEEP)
            offer(after, ASSISTANT if standing == USER else USER, cost + extra + REROLE_COST, node, REROLE)
        best = after
    insert()
    (cost, node), other = best[EMPTY] if EMPTY in best else best[ASSISTANT], best.get(ASSISTANT)
    if other and (other[0] < cost or other[0] == cost and audits.less(other[1], node)):
        cost, node = other
    return cost, audits.text(node)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    out, rest, standing = [], iter(turns), EMPTY
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        standing = NEXT[role[0]][standing] if edit == KEEP else ASSISTANT if standing == USER else USER
        out.append((role if edit == KEEP else ROLES[standing], text))
    return out


def repair(turns: list[tuple[str, str]]) -> dict:
    """Counts of faults, the cheapest edits and the repaired turns of one conversation."""
    initials, found = [role[:1] for role, _ in turns], faults(turns)
    cost, audit = cheapest_audit(initials, found)
    return {"blank": found.count("blank"), "duplicate": found.count("duplicate"),
            "truncated": found.count("truncated"),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": r, "text": t} for r, t in apply_audit(turns, audit)]}


def _repaired(turns: Column) -> Column:
    count, text = pa.int64(), pa.string()
    kind = pa.struct([("blank", count), ("duplicate", count), ("truncated", count), ("illegal", count),
                      ("cost", count), ("audit", text),
                      ("turns", pa.list_(pa.struct([("role", text), ("text", text)])))])

    @F.arrow_udf(REPAIR)
    def of(conversations: pa.Array) -> pa.Array:
        return pa.array([repair([(t["role"], t["text"]) for t in c.as_py()]) for c in conversations], kind)

    return of(turns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns``, which has ``turn``, ``role`` and ``text`` too.

    Turns follow each other by number, null first, then by role and text.  Returns
    ``conv_id``, ``gaps`` (missing numbers between the lowest and the highest),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` and the
    repaired ``turns``.  Roles count by their initial; other initials than s, u and a are
    never kept.  A null role or text is empty; a row with neither is no turn, but its
    conversation is listed.  Rows without ``conv_id`` form one conversation.  A
    conversation is repaired as a whole by one task, as its repaired turns are one value.
    """
    row = F.struct("turn", filled(F.col("role")).alias("role"), filled(F.col("text")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), row))).alias("given"))
    numbers = F.array_compact(F.col("given.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return whole.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                        _repaired(F.col("given")).alias("r")).select("conv_id", "gaps", "r.*")
