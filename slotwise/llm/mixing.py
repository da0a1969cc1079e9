"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight.  Sources too small for
their share repeat; none is repeated more than ``max_repeats`` times, and what
they leave over goes to the others.  A document of a source with target
``t`` and size ``s`` is taken ``t / s`` times on average: its whole part always,
its fraction by the cube method.

The cube method moves the fractions of a few documents at a time along a
direction that changes neither the number of documents nor the number of words
taken, until one of them reaches 0 or 1.  Each block of a source ends with at
most two open documents; those of many blocks form the next blocks, and so on.
What is left of a source lands: the last two documents are rounded, and the words
that this adds or takes are made up for by switching documents of the last block.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm import rows as keyed
from slotwise.llm.words import word_count
from slotwise.operators.positions import positions
from slotwise.session import write_and_read

# Documents in a block, and blocks whose open documents form the next block.
BLOCK_ROWS, BLOCK_FAN = 500, 250
CLOSE = 1e-9


def _direction(sizes: list[int]) -> tuple[int, ...]:
    """Changes of three (or two) shares that keep their sum and their sum of words."""
    if len(set(sizes)) == 1:
        return (1, -1, 0)[:len(sizes)]
    a, b, c = sizes
    return c - b, a - c, b - a


def _move(shares: list[float], along: tuple[int, ...], rng: random.Random) -> list[float]:
    """Move ``shares`` along a direction, or against it, until one is 0 or 1; on
    average they stay as they are."""
    up = min(((1 - p) / u if u > 0 else p / -u) for p, u in zip(shares, along) if u)
    down = min((p / u if u > 0 else (1 - p) / -u) for p, u in zip(shares, along) if u)
    step = up if rng.random() * (up + down) < down else -down
    moved = [p + step * u for p, u in zip(shares, along)]
    return [0.0 if p < CLOSE else 1.0 if p > 1 - CLOSE else p for p in moved]


def flight(sizes: list[int], shares: list[float], rng: random.Random) -> list[float]:
    """Shares moved to 0 or 1, all but two at most, with the same totals."""
    shares, open_ = list(shares), []
    for i, share in enumerate(shares):
        if 0 < share < 1:
            open_.append(i)
        while len(open_) == 3 or len(open_) == 2 and sizes[open_[0]] == sizes[open_[1]]:
            moved = _move([shares[k] for k in open_], _direction([sizes[k] for k in open_]), rng)
            for k, p in zip(open_, moved):
                shares[k] = p
            open_ = [k for k in open_ if 0 < shares[k] < 1]
    return shares


def landing(sizes: list[int], shares: list[float], start: list[float]) -> list[float]:
    """All shares at 0 or 1.  The open ones (two at most) are rounded; single documents are
    then switched while that brings the words taken closer to those of ``start``, the shares
    before the flight.  Documents whose share was 0 or 1 from the start stay."""
    out = [float(round(p)) for p in shares]
    free = [i for i, p in enumerate(start) if 0 < p < 1 and sizes[i]]
    over = sum(s * (z - p) for s, z, p in zip(sizes, out, start))
    while free:
        best = min(free, key=lambda i: abs(over + sizes[i] * (1 - 2 * out[i])))
        changed = over + sizes[best] * (1 - 2 * out[best])
        if abs(changed) >= abs(over) - CLOSE:
            break
        over, out[best] = changed, 1 - out[best]
    return out


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source``, ``n_docs``, ``source_size`` and ``target`` for every source.

    Sources in order of their names, null last, have ``weights`` in turn.  They
    share all words by weight; a target ends at ``max_repeats`` times its source's
    size, and the rest is shared among the others until no target is above.
    """
    sources = sized.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    ranked = positions(sources, [F.col("source").asc_nulls_last()], name="place")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    ranked = write_and_read(ranked.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * max_repeats

    per_weight, n_full = 0.0, -1
    while True:
        full = limit <= F.lit(per_weight) * F.col("weight")
        now = ranked.agg(F.sum("source_size").alias("all"), F.count(F.when(full, 1)).alias("n_full"),
                         F.sum(F.when(full, limit)).alias("full"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now["n_full"] == n_full or not now["open"]:
            break
        per_weight, n_full = (now["all"] - (now["full"] or 0)) / now["open"], now["n_full"]
    return ranked.select("source", "n_docs", "source_size", F.least(
        limit.cast("double"), F.lit(per_weight) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", carried: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (words of its source in the mix) and ``copies``
    (0 to ``max_repeats``), and the columns ``carried``.  The same rows and seed give the same result.  A null
    text has no words; a null source is a source of its own; documents of a source
    without words are not taken; an empty table gives an empty result.
    """
    sized = write_and_read(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("mark"), *carried), "document-sizes")
    sources = write_and_read(
        source_targets(sized, weights, max_repeats)
        .withColumn("n_blocks", F.ceil(F.col("n_docs") / BLOCK_ROWS))
        .withColumnRenamed("source", "of"), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rows without an id are dealt out by their texts.
    dealt_by = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("mark")))
    pending = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(ratio).alias("whole"),
        (ratio - F.floor(ratio)).alias("share"), "n_blocks",
        F.pmod(dealt_by, F.col("n_blocks")).alias("block"), "mark", *carried)
    schema = pending.schema

    def settle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id", "mark"])  # the same order in every run
        sizes, start = group["size"].tolist(), group["share"].tolist()
        shares = flight(sizes, start, random.Random(f"{seed} {key}"))
        if group["n_blocks"].iloc[0] == 1:
            shares = landing(sizes, shares, start)
        return group.assign(share=shares)

    most = sources.agg(F.max("n_blocks")).first()[0] or 1
    is_open = (F.col("share") > 0) & (F.col("share") < 1)
    done = None
    while True:
        settled = write_and_read(
            pending.groupBy("source", "block").applyInPandas(settle, schema), "settled")
        closed = settled.where(~is_open)
        done = closed if done is None else done.unionByName(closed)
        if most == 1:
            break
        most = -(-most // BLOCK_FAN)
        pending = settled.where(is_open).withColumns({
            "block": F.floor(F.col("block") / BLOCK_FAN),
            "n_blocks": F.ceil(F.col("n_blocks") / BLOCK_FAN)})
    return done.select("doc_id", "size", "source", "source_size", "target",
                       (F.col("whole") + F.col("share")).cast("int").alias("copies"), *carried)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as ``mix_sources`` says,
    possibly never, whether or not it has an id or shares it."""
    key, times = keyed.unused(docs, "_row"), keyed.unused(docs, "_copies")
    rows = keyed.with_keys(docs, key)
    narrow = rows.select(F.col(f"{key}.file").alias("_file"), F.col(f"{key}.place").alias("_place"),
                         *{id_col, options.get("text_col", "text"), options.get("source_col", "source")})
    copies = write_and_read(
        mix_sources(narrow, id_col=id_col, carried=("_file", "_place"), **options).where("copies > 0")
        .select(F.struct(F.col("_file").alias("file"), F.col("_place").alias("place")).alias(key),
                F.col("copies").alias(times)), "copies")
    # Most rows are taken, so this is a join of all texts, and the same kind of join at any size.
    return (rows.join(copies.hint("shuffle_hash"), key)
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(*docs.columns))
