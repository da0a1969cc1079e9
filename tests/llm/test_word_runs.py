"""Periodic runs against a search through all periods."""

import hashlib
import os
import random
from fractions import Fraction

import numpy as np
import pytest

from slotwise.llm import queries, word_runs
from tests.llm import cases


def slow_runs(words):
    """(start, length, period) of every run, by start, then period."""
    number = {}
    x, out = np.array([number.setdefault(w, len(number)) for w in words]), []
    for q in range(1, len(x) // 4 + 1):
        same = np.concatenate([[False], x[:-q] == x[q:], [False]])
        for a, b in np.flatnonzero(np.diff(same)).reshape(-1, 2).tolist():
            size = b - a + q
            if size >= max(6, 4 * q) and not any(
                    q % d == 0 and (x[a:a + size - d] == x[a + d:a + size]).all() for d in range(1, q)):
                out.append((a, size, q))
    return sorted(out, key=lambda r: (r[0], r[2]))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_digests(doc_id, text):
    words = (text or "").encode().split()
    runs = slow_runs(words)
    repeated = {i for a, size, q in runs for i in range(a + q, a + size)}
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    return (doc_id, len(runs), *(best + (1000 * best[1] // best[2],) if best else (None,) * 4),
            sha("".join(f"{a},{size},{q}\n" for a, size, q in runs)),
            sha(b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_of_tables(spark, scale):
    docs = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "documents")
    want = sorted(slow_digests(r.doc_id, r.text) for r in docs.collect())
    assert sorted(map(tuple, queries.word_run_digests(docs).collect())) == want


def looping(rnd):
    """A text of stretches that repeat parts of a few words, some with a fault."""
    words = []
    for _ in range(rnd.randint(1, 6)):
        part = [rnd.choice("ab" if rnd.random() < 0.5 else "abcdefgh") for _ in range(rnd.choice([1, 2, 3, 5, 8, 13, 40]))]
        words += (part * rnd.randint(1, 12))[:rnd.randint(1, 400)]
    return " ".join(words)


@pytest.mark.parametrize("first_octave,tile_periods", [(7, 32), (0, 16), (2, 13)])
def test_runs_are_the_same_however_the_tiles_are_cut(spark, monkeypatch, first_octave, tile_periods):
    monkeypatch.setattr(word_runs, "FIRST_OCTAVE", first_octave)
    monkeypatch.setattr(word_runs, "TILE_PERIODS", tile_periods)
    rnd = random.Random(9)
    texts = [looping(rnd) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.start, x.length, x.period) for x in r.runs] for r in word_runs.periodic_runs(df).collect()}
    for i, text in enumerate(texts):
        assert got[i] == slow_runs(text.split()), text


def test_odd_rows(spark):
    docs = cases.documents(spark).withColumnRenamed("key", "_row").withColumnRenamed("label", "runs")
    got = word_runs.periodic_runs(docs)
    assert sorted(got.columns) == sorted([*docs.columns, "collapsed_text"]) and got.count() == docs.count()
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[0].runs == by_id[2].runs == [] and by_id[0].collapsed_text == by_id[2].collapsed_text == ""
    assert [tuple(r) for r in by_id[8].runs] == [(0, 6, 180)] and by_id[8].collapsed_text == "the cat sat on the mat."
    assert by_id[6].runs[0].period == 2 * 997 and by_id[6]._row == "k"
    assert word_runs.periodic_runs(docs.limit(0)).count() == 0
