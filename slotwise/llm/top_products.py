"""Exact search for the vectors with the highest inner products, by sorted lists.

The vectors of a block are held as one sorted list per component.  A query's score is a
sum over components, so its highest terms stand at one end of each list.  All lists are
read stretch by stretch from their ends; no value is looked up out of turn.  What has been
read of a vector, and the values that the lists have come to, give a lower and an upper
bound of its score.  A vector whose upper bound is under the lower bounds of enough others
cannot be among a query's best.  Reading stops when few vectors are left that can, and
only their final scores are resolved.

A task goes through its vectors block by block and carries the best scores along, so that
later blocks end sooner.  Queries are taken in blocks of a fixed size, which travel to the
tasks; the vectors stay where they are stored, and only each task's best rows move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import write_and_read

# Queries sent to the tasks at a time (about), and compared with a block at a time.
QUERY_BLOCK, QUERY_STRIP = 4096, 256
# How far the lists are read from each end before the bounds are looked at.
DEPTHS = (0.25, 0.375, 0.5)
# Share of a block's vectors that may be left when reading stops.
FEW_LEFT = 0.02
NO_SCORE = np.iinfo(np.int64).min


class SortedLists:
    """The sorted list of each component over a block of vectors, read from both ends."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.low = np.repeat(self.values[:1], len(vectors), axis=0)
        self.high = np.repeat(self.values[-1:], len(vectors), axis=0)
        self.unread = np.ones(vectors.shape, dtype=bool)
        self.depth = 0

    def read(self, depth: int) -> None:
        """Read on to ``depth`` entries from each end of every list."""
        n, dims = self.rows.shape
        columns = np.arange(dims)
        for part in (slice(self.depth, depth), slice(n - depth, n - self.depth)):
            at = self.rows[part], columns
            self.low[at] = self.high[at] = self.values[part]
            self.unread[at] = False
        self.depth = depth
        # What is unread lies between the entries that the two ends have come to.
        np.copyto(self.low, self.values[min(depth, n - 1)], where=self.unread)
        np.copyto(self.high, self.values[max(n - depth - 1, 0)], where=self.unread)


class Best:
    """The ``k`` best (score, id) of each query so far; equal scores by smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(n_queries, NO_SCORE)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(pair) for pair in (
            (self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.query, self.score, self.id = query[rank < self.k], score[order], ids[order]
        full = self.query[(rank := rank[rank < self.k]) == self.k - 1]
        self.least[full] = self.score[rank == self.k - 1]


def _search_block(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  best: Best) -> None:
    """Bring ``best`` up to date with a block of vectors."""
    n = len(ids)
    stops, exact = [], vectors.astype(np.float64)
    lists = SortedLists(exact)
    waiting = range(0, len(queries), QUERY_STRIP)
    for share in DEPTHS:
        lists.read(n if share == DEPTHS[-1] else int(n * share))
        later = []
        for start in waiting:
            strip = slice(start, start + QUERY_STRIP)
            asked = queries[strip].astype(np.float64)
            up, down = np.maximum(asked, 0), np.minimum(asked, 0)
            upper = up @ lists.high.T + down @ lists.low.T
            lower = up @ lists.low.T + down @ lists.high.T
            same = own[strip, None] == ids
            upper[same] = lower[same] = -np.inf
            needed = best.least[strip].astype(np.float64)
            if n >= best.k:
                needed = np.maximum(needed, np.partition(lower, n - best.k, axis=1)[:, n - best.k])
            # Sums of large numbers are rounded; what is that close to the border stays in.
            can = (upper >= (needed - 1e-9 * np.abs(needed))[:, None]) & ~same
            if share != DEPTHS[-1] and can.mean() > FEW_LEFT:
                later.append(start)
                continue
            stops.append((start, np.nonzero(can)))
        waiting = later
    for start, (query, row) in stops:
        score = np.einsum("ij,ij->i", queries[start + query], vectors[row])
        best.add(start + query, score, ids[row])


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Lists of integers as rows of ``dims`` numbers; missing ones are 0, further ones left out."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return flat.reshape(len(sizes), dims)
    out = np.zeros((len(sizes), dims), dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    for row, (start, size) in enumerate(zip(starts, np.minimum(sizes, dims))):
        out[row, :size] = flat[start:start + size]
    return out


def _search(vectors: DataFrame, numbers: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best of each task for one block of queries: ``query``, ``vec_id`` and ``score``."""
    schema = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), k)
        for batch in batches:
            if batch.num_rows:
                _search_block(queries, own, batch["id"].to_numpy(), _matrix(batch["vector"], queries.shape[1]), best)
        yield pa.record_batch([numbers[best.query], best.id, best.score], schema=schema)

    return vectors.mapInArrow(of_task, "query long, vec_id long, score long")


def scaled(vector: Column, scale: float) -> Column:
    """The components times ``scale``, rounded down to integers; null where one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    Both tables have ``id`` (long) and ``vector`` (array of longs).  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by smaller id, and a
    query has fewer rows if there are fewer vectors.  A query is not compared with rows of
    its own id.  Rows without id or vector take no part.  Repeated queries are answered
    each; repeated vectors count each.  Where lengths differ, missing components are 0.
    Products must fit in 64 bits.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where("id is not null and vector is not null")

    asked = write_and_read(usable(queries).withColumn("query", F.monotonically_increasing_id()), "queries")
    n, dims = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, -(-n // QUERY_BLOCK))
    found = []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).orderBy("query").toArrow()
        vecs = _matrix(rows["vector"].combine_chunks(), dims or 0)
        found.append(write_and_read(_search(
            usable(vectors), rows["query"].to_numpy(), rows["id"].to_numpy(), vecs, k), "best-of-tasks"))
    place = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= k).join(asked.select("query", F.col("id").alias("query_id")), "query")
            .select("query_id", "rank", "vec_id", "score"))
