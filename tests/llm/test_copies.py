"""Exact and near copies against brute force over all pairs."""

import hashlib
import os
import random
import re
import tempfile

import numpy as np
import pytest
import xxhash

from slotwise.llm import exact_dedup, queries, simhash
from slotwise.operators import components
from tests.llm import cases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def docs_of(spark, scale):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_exact_copies_of_tables(spark, scale):
    groups = {}
    for r in docs_of(spark, scale).collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    got = queries.exact_copy_groups(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    assert cases.rows(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_exact_copies_of_odd_rows(spark):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(cases.documents(spark)).collect()}
    assert got[0] == got[1][:2] + (False,) == (1, 2, False)
    assert got[2] == (2, 1, True) and got[3] == (4, 2, False) and got[6] == (7, 2, False)
    assert got[9] == (10, 3, False) and got[None] == (None, 1, True)
    assert exact_dedup.exact_copies(cases.empty(spark)).count() == 0
    kept = exact_dedup.drop_exact_copies(cases.documents(spark))
    assert kept.columns == cases.documents(spark).columns
    assert cases.rows(kept, "doc_id") == [(None,), (1,), (2,), (4,), (5,), (7,), (8,), (10,), (11,)]


def test_every_row_has_its_digest_whatever_its_id(spark):
    folder = tempfile.mkdtemp(prefix="copies-")
    cases.documents(spark).write.parquet(os.path.join(folder, "documents.parquet"))
    want = [(r.doc_id, hashlib.sha256(lower(r.text).encode()).hexdigest()) for r in cases.documents(spark).collect()]
    got = cases.rows(queries.exact_copy_groups(spark, folder), "doc_id", "text_sha256")
    assert got == sorted(want, key=lambda r: (r[0] is not None, r[0]))


def test_texts_that_differ_after_their_heads_stay(spark):
    texts = ["x" * 5000 + c for c in "abcA"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert cases.rows(exact_dedup.exact_copies(df).where("kept"), "doc_id") == [(1,), (2,), (3,)]


def slow_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, prints, max_bits):
    values, label = np.array(prints, dtype=np.uint64), np.array(ids)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label.tolist()
        label = new


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_copies_of_tables(spark, scale):
    docs = docs_of(spark, scale).collect()
    ids, prints = [r.doc_id for r in docs], [slow_fingerprint(r.text) for r in docs]
    want = sorted(zip(ids, [f"{p:016x}" for p in prints], slow_components(ids, prints, 4)))
    got = queries.near_copy_groups(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    assert cases.rows(got, "doc_id", "fingerprint", "component_id") == want


def test_links_lose_no_pair_however_the_parts_are_cut(spark, monkeypatch):
    """Clusters around a few values, chains among them, cut into one part and into many."""
    rnd = random.Random(5)
    prints = {0}
    for _ in range(6):
        value = rnd.getrandbits(64)
        for _ in range(60):
            prints.add(value)
            value ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 4, 5])))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = slow_components(signed, [p & (1 << 64) - 1 for p in signed], 4)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for size in (1 << 21, 5_000):
        monkeypatch.setattr(simhash, "PART_VARIANTS", size)
        roots = dict(cases.rows(components.connected_components(simhash.near_links(df, 2)), "node", "root"))
        assert [roots.get(p, p) for p in signed] == want


def test_near_copies_of_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_copies(cases.documents(spark), 4, 4).collect()}
    assert [got[i].fingerprint for i in (0, 1, 2)] == [0, 0, 0] and got[2].component_id == 0
    assert got[3].component_id == 3 == got[4].component_id and got[7].component_id == 6
    assert simhash.near_copies(cases.empty(spark), 4, 4).count() == 0
    kept = simhash.drop_near_copies(cases.documents(spark), 4, 4)
    assert kept.columns == cases.documents(spark).columns and kept.where("doc_id in (1, 2, 4, 7, 10)").count() == 0
    with pytest.raises(ValueError):
        simhash.near_copies(cases.documents(spark), 4, 3)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(1000, 1500)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "node long, other long"))
    assert cases.rows(got, "node", "root") == [(i, 100) for i in range(101, 161)] + [(i, 1) for i in range(1000, 1500)]
