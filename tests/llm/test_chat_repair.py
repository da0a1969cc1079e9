"""Repair of conversations against a search through all edits."""

import hashlib
import random
import re

import pytest

from slotwise.llm import chat_repair, queries

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def slow_audit(initials, found):
    """The cheapest edits of all, the first in alphabetical order among equals."""
    best = [(10 ** 9, "")]

    def search(i, roles, audit, cost, inserted):
        if cost > best[0][0]:
            return
        if i == len(initials):
            if WELL_FORMED.match(roles):
                best[0] = min(best[0], (cost, audit))
        else:
            search(i + 1, roles, audit + "D", cost + 3, 0)
            if found[i] not in ("blank", "duplicate"):
                extra = found[i] == "truncated"
                search(i + 1, roles + (initials[i] or "?"), audit + "K", cost + extra, 0)
                for role in "ua":
                    search(i + 1, roles + role, audit + "R", cost + extra + 2, 0)
        for role in "ua" * (inserted < 3):
            search(i, roles + role, audit + "I", cost + 2, inserted + 1)

    search(0, "", "", 0, 0)
    return best[0]


def test_audits_equal_a_search_through_all_edits():
    rnd = random.Random(4)
    for _ in range(1500):
        n = rnd.randint(0, 4)
        initials = rnd.choices(["s", "u", "a", "t", ""], [2, 4, 4, 1, 1], k=n)
        found = rnd.choices(["", "blank", "duplicate", "truncated"], [4, 1, 1, 2], k=n)
        assert chat_repair.cheapest_audit(initials, found) == slow_audit(initials, found), (initials, found)


@pytest.mark.parametrize("prime", [chat_repair.HASH_PRIME, 3])
def test_audits_compare_like_strings_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(chat_repair, "HASH_PRIME", prime)
    rnd, audits = random.Random(6), chat_repair.Audits()
    nodes = {"": 0}
    for _ in range(400):
        text = rnd.choice(list(nodes))
        letter = rnd.choice("DIKR")
        nodes[text + letter] = audits.add(nodes[text], letter)
    for a, b in (rnd.choices(list(nodes), k=2) for _ in range(4000)):
        assert audits.less(nodes[a], nodes[b]) == (a < b)


# Made-up turns with every fault.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello, how can"),
    (2, None, "user", "Late?"), (2, 3, "assistant", " \t"), (2, 3, "assistant", "Yes."), (2, 4, "assistant", "Yes."),
    (3, 0, None, None), (4, 0, "user", None), (5, 2, None, "Lost role."), (None, 1, "assistant", "Nobody's."),
]


def test_faults_repairs_and_odd_rows(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in queries.repaired_chats(df).collect()}

    def row(conv_id):
        return tuple(got[conv_id])[1:-1]

    assert row(1) == (2, 0, 0, 1, 0, 1, "KKK")
    assert row(2) == (0, 1, 1, 0, 2, 6, "KDKD")
    assert row(3) == (0, 0, 0, 0, 0, 0, "")
    assert row(4) == (0, 1, 0, 0, 0, 3, "D")
    assert row(5) == (0, 0, 0, 0, 0, 3, "D")
    assert row(None) == (0, 0, 0, 0, 0, 2, "IK")
    assert got[None].repaired_sha256 == hashlib.sha256(b"user:\nassistant:Nobody's.").hexdigest()
    assert got[3].repaired_sha256 == got[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert queries.repaired_chats(df.limit(0)).count() == 0


def test_a_long_conversation_is_repaired():
    cost, audit = chat_repair.cheapest_audit(["u"] * 20_000, [""] * 20_000)
    assert cost == 20_000 and set(audit) == {"K", "R"}
