"""Periodic runs: stretches of words that repeat with a fixed period.

A text stuck in a loop repeats a word, a phrase or whole pages.  Periods are searched by
octave (1, 2 to 3, 4 to 7, ...), each at its own scale: a document is cut into overlapping
tiles of 32 times the octave's shortest period, and every tile is searched by itself.  The
first few octaves, whose tiles would be tiny, share those of the last of them.

In a tile, boundaries stand as far apart as the octave's shortest period, so that every run
crosses some.  What a Z-function tells at a boundary is how far the text behind it agrees with
itself shifted by a period.  Hashes of stretches of 1, 2, 4, ... words give these values for
all boundaries and periods of an octave at once: first whether a shift agrees for two
periods at all, and for the few that do, how far it goes on in both directions.

Runs longer than a tile come out as fragments.  Fragments are brought together by document
and period and stitched where they share a period's words.
"""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm import rows as keyed
from slotwise.session import write_and_read

# A run has this many words and periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# The octave whose tiles serve all before it; words in a tile and in an overlap for each word of
# an octave's shortest period.
FIRST_OCTAVE, TILE_PERIODS, OVERLAP_PERIODS = 7, 32, 6
# Words searched at a time.
BLOCK_WORDS = 1 << 16


def _in_one_buffer(values: Iterable[bytes], kind: pa.DataType) -> pa.Array:
    """An Arrow array of texts or binaries, built without a second copy of them."""
    flat, ends = bytearray(), [0]
    for value in values:
        flat += value
        ends.append(len(flat))
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(np.array(ends, dtype=np.int32)), pa.py_buffer(flat)])


def word_numbers(text: Column) -> Column:
    """The words of ``text`` as 32-bit numbers in one binary; equal words of a text have equal numbers."""
    @F.arrow_udf("binary")
    def numbered(texts: pa.Array) -> pa.Array:
        def of_text(text: str | None) -> bytes:
            seen: dict[bytes, int] = {}
            # Bytes: only the ASCII blanks separate words.
            return array("i", [seen.setdefault(w, len(seen)) for w in (text or "").encode().split()]).tobytes()

        return _in_one_buffer((of_text(t.as_py()) for t in texts), pa.binary())

    return numbered(text)


def tiles(numbers: Column) -> Column:
    """The tiles of a document for its octaves of periods: ``octave``, ``start`` and ``words``."""
    n = F.floor(F.octet_length(numbers) / 4).cast("int")

    def of_octave(octave: Column) -> Column:
        shortest = F.pow(F.lit(2), octave).cast("int")
        size, step = shortest * TILE_PERIODS, shortest * (TILE_PERIODS - OVERLAP_PERIODS)
        last = F.greatest(F.lit(0), F.ceil((n - size) / step)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            octave.alias("octave"), (i * step).alias("start"),
            F.substring(numbers, i * step * 4 + 1, size * 4).alias("words")))

    most = F.greatest(F.lit(FIRST_OCTAVE), F.floor(F.log2(n / LEAST_PERIODS)).cast("int"))
    return F.when(n >= LEAST_WORDS, F.flatten(F.transform(F.sequence(F.lit(FIRST_OCTAVE), most), of_octave)))


def _hashes(numbers: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each level j, a hash of the 2**j numbers from every place on."""
    out = [numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)]
    out[0] ^= out[0] >> np.uint64(29)
    for j in range(levels - 1):
        last, half = out[-1], 1 << j
        both = last[:-half] * np.uint64(0xBF58476D1CE4E5B9) + last[half:] * np.uint64(0x94D049BB133111EB)
        both ^= both >> np.uint64(31)
        out.append(both)
    return out


@lru_cache(64)
def _least_factors(n: int) -> np.ndarray:
    """The least prime factor of every number under ``n``."""
    out = np.arange(n)
    for p in range(2, int(n ** 0.5) + 1):
        if out[p] == p:
            multiples = out[p * p::p]
            np.minimum(multiples, p, out=multiples)
    return out


def _has_shorter_period(hashes: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``start`` on repeat a part that divides them."""
    factors, rest = _least_factors(2 * int(period.max(initial=1))), period.copy()
    out = np.zeros(len(start), dtype=bool)
    while (todo := np.flatnonzero(rest > 1)).size:
        prime = factors[rest[todo]]
        rest[todo] //= prime
        shift = period[todo] // prime
        size = period[todo] - shift
        level = np.frexp(size)[1] - 1  # two stretches of 2**level words cover the rest of the period
        for j in np.unique(level):
            at, d = todo[level == j], shift[level == j]
            first = start[at]
            second = first + size[level == j] - (1 << int(j))
            h = hashes[j]
            out[at] |= (h[first] == h[first + d]) & (h[second] == h[second + d])
    return out


def find_fragments(octaves: range, parts: list[np.ndarray]) -> np.ndarray:
    """Stretches with a smallest period of these octaves in each tile, as rows (tile, start, end, period).

    They cannot be longer within their tile, and have three periods or more.
    """
    # A number of its own between the tiles, and many at both ends, so that nothing repeats across them.
    sizes = np.array([len(p) for p in parts])
    begin = (4 << octaves[-1]) + np.cumsum(sizes + 1) - sizes
    text = -1 - np.arange(begin[-1] + sizes[-1] + (8 << octaves[-1]), dtype=np.int64)
    for at, part in zip(begin, parts):
        text[at:at + len(part)] = part
    hashes = _hashes(text, octaves[-1] + 2)
    start, end, period = np.concatenate([_of_octave(octave, hashes) for octave in octaves], axis=1)
    tile = np.searchsorted(begin, start, side="right") - 1
    return np.stack([tile, start - begin[tile], end - begin[tile], period])


def _of_octave(octave: int, hashes: list[np.ndarray]) -> np.ndarray:
    """Stretches with a smallest period of one octave, as rows (start, end, period)."""
    shortest = 1 << octave
    # Row b of the table has the hashes of two periods' words from the places of boundary b on.
    pairs = hashes[octave + 1]
    table = pairs[:len(pairs) // shortest * shortest].reshape(-1, shortest)
    boundary, more = np.nonzero(table[:-1, :1] == table[1:])
    period = more + shortest
    order = np.lexsort((boundary, period))
    boundary, period = boundary[order], period[order]
    # Neighbouring boundaries with the same period lie in one stretch.
    first = np.ones(len(period), dtype=bool)
    first[1:] = (period[1:] != period[:-1]) | (boundary[1:] != boundary[:-1] + 1)
    last = np.roll(first, -1)
    period = period[first]
    start, end = boundary[first] * shortest, boundary[last] * shortest + period + 2 * shortest
    whole = ~_has_shorter_period(hashes, start, period)
    start, end, period = start[whole], end[whole], period[whole]
    # The stretch goes on for less than the way to the next boundary.
    for j in reversed(range(octave)):
        size, h = 1 << j, hashes[j]
        end = np.where(h[end] == h[end - period], end + size, end)
        start = np.where(h[start - size] == h[start - size + period], start - size, start)
    return np.stack([start, end, period])


def _fragments(tile: Column) -> Column:
    """The periodic stretches of each tile, by their place in the document.  Those that end inside
    the tile are left out if they are too short for a run."""
    kind = pa.struct([("period", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def blocks(octaves: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Tiles of one octave, some at a time."""
        for octave in np.unique(octaves):
            at = np.flatnonzero(octaves == octave)
            cut = np.cumsum(sizes[at]) // BLOCK_WORDS
            yield from np.split(at, np.flatnonzero(np.diff(cut)) + 1)

    @F.arrow_udf("array<struct<period: int, start: int, end: int>>")
    def of(tiles: pa.Array) -> pa.Array:
        octaves, starts = (tiles.field(f).to_numpy() for f in ("octave", "start"))
        words = [np.frombuffer(w.as_buffer(), dtype="<i4") for w in tiles.field("words")]
        sizes = np.array([len(w) for w in words])
        found = []
        for at in blocks(octaves, sizes):
            octave, longest = int(octaves[at[0]]), int(sizes[at].max()) // LEAST_PERIODS
            searched = range(0 if octave == FIRST_OCTAVE else octave, min(octave + 1, longest.bit_length()))
            if not searched:
                continue
            tile, start, end, period = find_fragments(searched, [words[i] for i in at])
            tile = at[tile]
            cut_off = (start == 0) | (end == sizes[tile])
            kept = cut_off | (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
            found.append(np.stack([tile, period, start + starts[tile], end + starts[tile]])[:, kept])
        tile, period, start, end = np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype=np.int64)
        order = np.argsort(tile, kind="stable")
        offsets = np.searchsorted(tile[order], np.arange(len(sizes) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c[order], pa.int32()) for c in (period, start, end)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    return of(tile)


def stitched(fragments: DataFrame, key: str) -> DataFrame:
    """The runs of every document (``key``) from ``period``, ``start`` and ``end`` of fragments.
    Fragments with a period belong together if they share its words."""
    by = Window.partitionBy(key, "period").orderBy("start", "end")
    before = by.rowsBetween(Window.unboundedPreceding, -1)
    is_new = F.col("start") + F.col("period") > F.coalesce(F.max("end").over(before), F.lit(-1))
    runs = (fragments.withColumn("is_new", is_new.cast("int"))
            .withColumn("run", F.sum("is_new").over(by.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start")
    return runs.where(length >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("start").cast("long").alias("start"), F.col("period").cast("long").alias("period"),
            length.cast("long").alias("length")))).alias("runs"))


def collapse(text: Column, runs: Column) -> Column:
    """The words of ``text``, joined by one space, without those that a run repeats."""
    @F.arrow_udf("string")
    def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        def of_text(text: str | None, found: list[dict] | None) -> bytes:
            words = (text or "").encode().split()
            kept = bytearray(b"\1") * len(words)
            for run in found or ():
                start, end = run["start"] + run["period"], run["start"] + run["length"]
                kept[start:end] = bytes(end - start)
            return b" ".join(itertools.compress(words, kept))

        return _in_one_buffer((of_text(t.as_py(), r.as_py()) for t, r in zip(texts, runs)), pa.string())

    return collapsed(text, runs)


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``.

    A run is a stretch of words with a smallest period, ``LEAST_PERIODS`` of them and
    ``LEAST_WORDS`` words long at least, that no neighbouring word continues.  ``runs`` has
    ``start`` (number of the first word, from 0), ``period`` and ``length`` in words, by start,
    then period; it is empty if there are none.  ``collapsed_text`` has each run's first
    period only.  A null text counts as empty.  Repeated rows are searched each.
    """
    key = keyed.unused(docs, "_row")
    rows = keyed.with_keys(docs.drop("runs", "collapsed_text"), key)
    numbered = rows.select(key, word_numbers(F.col(text_col)).alias("numbers"))
    cut = numbered.select(key, F.explode(tiles(F.col("numbers"))).alias("tile"))
    fragments = cut.select(key, _fragments(F.col("tile")).alias("found")).select(key, F.inline("found"))
    found = write_and_read(stitched(fragments, key), "word-runs")
    maybe, others = keyed.where_in(rows, F.col(key), keyed.key_set(found.select(F.col(key).alias("key"))))
    joined = maybe.join(found.hint("shuffle_hash"), key, "left").unionByName(others, allowMissingColumns=True)
    return (joined.withColumn("collapsed_text", collapse(F.col(text_col), F.col("runs")))
            .withColumn("runs", F.coalesce("runs", F.array())).drop(key))
