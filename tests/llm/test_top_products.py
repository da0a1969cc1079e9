"""Search by sorted lists against all inner products."""

import math
import os
import random

import pytest

from slotwise.llm import queries, top_products
from tests.llm import cases


def slow_search(vectors, k):
    """(query, rank, id, score) over pairs of (id, vector); every 50th id asks."""
    out = []
    for asked, q in vectors:
        if asked % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != asked)
            out += [(asked, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_best_products_of_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    vectors = [(r.vec_id, [math.floor(256 * x) for x in r.embedding])
               for r in queries.table(spark, folder, "embeddings").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert cases.rows(queries.best_products(spark, folder), "query_id", "rank", "vec_id", "score") == \
        slow_search(vectors, queries.N_BEST)


def test_many_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 3)
    monkeypatch.setattr(top_products, "QUERY_STRIP", 2)
    rnd = random.Random(2)
    vectors = [(i, [rnd.randint(-2, 2) for _ in range(4)]) for i in range(600)]
    rows = vectors + [(None, [1, 1, 1, 1]), (700, None), (50, vectors[50][1])]
    df = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    got = top_products.top_products(df.where("id % 50 = 0").distinct(), df, 7)
    want = slow_search(vectors + [(50, vectors[50][1])], 7)
    assert cases.rows(got, "query_id", "rank", "vec_id", "score") == sorted(set(want))
    few = df.where("id < 3")
    assert cases.rows(top_products.top_products(few.where("id = 0"), few, 7), "rank") == [(1,), (2,)]
    for asked, all_ in ((df.limit(0), df), (df.where("id = 50"), df.limit(0))):
        assert top_products.top_products(asked, all_, 7).count() == 0


def test_vectors_of_other_lengths_and_sizes(spark):
    rows = [(0, [3, 4]), (1, [1]), (2, [1, 1, 9]), (3, []), (4, [2 ** 30, -2 ** 30])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_products.top_products(df.where("id = 0"), df, 9)
    assert cases.rows(got, "vec_id", "score") == [(1, 3), (2, 7), (3, 0), (4, -2 ** 30)]


def test_scaled_vectors(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)],
                               "v array<float>")
    got = [r[0] for r in df.select(top_products.scaled(df.v, 256)).collect()]
    assert got == [[128, -1], None, None, None, None, []]
