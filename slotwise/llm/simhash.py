"""Near copies of texts by SimHash fingerprints.

Two fingerprints that differ in at most ``2 * radius`` bits have a value
between them that is within ``radius`` bits of both.  So every fingerprint
emits all variants within that radius, and fingerprints that share a variant
are linked.

The variants are dealt out by the parities of a few groups of their bits.  A
fingerprint is sent once to each part that some variant of it falls in, and its
variants are made there, which moves some tens of rows for each fingerprint
instead of thousands.  Every bit counts in a parity, so that the variants of
many close fingerprints spread over the parts too.  A part links its
fingerprints to the lowest one they reach instead of listing pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm import rows as keyed
from slotwise.operators.components import connected_components
from slotwise.session import write_and_read

# Variants that one task holds at a time.
PART_VARIANTS = 1 << 21
# Shingles hashed between two additions to the bit counts.
HASH_BLOCK = 1 << 16


def _shingle_hashes(words: list[bytes], size: int) -> Iterator[np.ndarray]:
    starts = range(max(1, len(words) - size + 1))
    for block in itertools.batched(starts, HASH_BLOCK):
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in block],
                       dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and blanks count
    if not words:
        return 0
    ones, n = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(words, shingle_words):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def flips(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    bits = [1 << i for i in range(64)]
    return np.array([sum(c) for r in range(radius + 1) for c in itertools.combinations(bits, r)],
                    dtype=np.uint64)


def _parity_masks(n_bits: int) -> list[int]:
    """Masks of ``n_bits`` groups of bits; the parity of each gives one bit of a part's number."""
    return [sum(1 << i for i in range(g, 64, n_bits)) for g in range(n_bits)]


def _parts(values: np.ndarray, n_bits: int) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.int64)
    for g, mask in enumerate(_parity_masks(n_bits)):
        out |= (np.bitwise_count(values & np.uint64(mask)) & 1).astype(np.int64) << g
    return out


def _part(value: Column, n_bits: int) -> Column:
    """``_parts`` as a column expression."""
    out = F.lit(0)
    for g, mask in enumerate(_parity_masks(n_bits)):
        signed = mask - (1 << 64) if mask >> 63 else mask
        out = out.bitwiseOR(F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(signed).cast("long"))) % 2, g))
    return out


def _lowest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the lowest node reached over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_part(part: int, prints: np.ndarray, n_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a variant in this part: (node, lowest node reached)."""
    prints = np.unique(prints.astype(np.int64))
    values, masks = prints.view(np.uint64), flips(radius)
    mask_parts, missing = _parts(masks, n_bits), _parts(values, n_bits) ^ part
    variants, owners = [], []
    for gap in np.unique(missing):
        own = np.flatnonzero(missing == gap)
        made = values[own][:, None] ^ masks[mask_parts == gap][None, :]
        variants.append(made.ravel())
        owners.append(np.repeat(own, made.shape[1]))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = variant[1:] == variant[:-1]
    pairs = np.unique(np.stack([owner[:-1][same], owner[1:][same]]), axis=1)
    a, b = pairs[:, np.bitwise_count(values[pairs[0]] ^ values[pairs[1]]) <= 2 * radius]
    root = _lowest_reached(len(prints), a, b)
    moved = root != np.arange(len(prints))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all of the distinct fingerprints
    ``prints`` within ``2 * radius`` bits of each other, directly or through others."""
    masks, n_bits = flips(radius), 1
    n_variants = prints.count() * len(masks)
    while n_variants >> n_bits > PART_VARIANTS:
        n_bits += 1
    gaps = np.unique(_parts(masks, n_bits)).tolist()

    def linked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        node, other = link_part(key[0], group["fingerprint"].to_numpy(), n_bits, radius)
        return pd.DataFrame({"node": node, "other": other})

    own = _part(F.col("fingerprint"), n_bits)
    sent = prints.select("fingerprint", own.alias("own")).select(
        "fingerprint", F.explode(F.array(*map(F.lit, gaps))).alias("gap"), "own").select(
        "fingerprint", F.col("own").bitwiseXOR(F.col("gap")).alias("part"))
    return sent.groupBy("part").applyInPandas(linked, "node long, other long")


def near_copies(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked.

    Fingerprints link at ``max_bits`` (an even number) or fewer differing bits.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id among all documents reached over links.
    A null text counts as empty; texts without words have the fingerprint zero
    and link like any other.  Texts shorter than a shingle are one shingle.
    Null ids are never a component's id unless it has no other.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    rows = write_and_read(docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprints(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    prints = write_and_read(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, max_bits // 2))
    rooted = write_and_read(
        prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    first = write_and_read(
        rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = write_and_read(
        rooted.join(first, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id, and
    the first of them where several rows have that id.  Texts of dropped rows alone are shuffled."""
    key = keyed.unused(docs, "_row")
    rows = keyed.with_keys(docs, key)
    ids = rows.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias("row"))
                      .alias("doc_id"), F.col(text_col).alias("text"))
    dropped = write_and_read(
        near_copies(ids, shingle_words, max_bits)
        .where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias(key)), "dropped-near-copies")
    return keyed.without(rows, key, dropped).select(*docs.columns)
