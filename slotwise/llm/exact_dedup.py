"""Exact copies of texts, found by progressive refinement.

Texts are compared without regard to the case of A-Z.  Each step looks closer,
and only at texts that the step before could not tell apart:

1. lengths in bytes,
2. a hash of the length and the first characters,
3. SHA-256 of the whole text.

What a step passes on to the next is a set of hashed keys in a fixed number of
bits, so it is broadcast at any corpus size and no text is ever shuffled.  Two
keys may share a bit; such a text is hashed in full for nothing and found
single by the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm import rows as keyed
from slotwise.llm.words import ascii_lower, filled
from slotwise.session import write_and_read

# Bits in the key set between two steps: at most 131,072 rows of 64 bits each.
KEY_BITS = 1 << 23


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))


def _repeated(keys: DataFrame) -> DataFrame:
    """The set of keys found in two or more rows: (word, bits)."""
    twice = keys.where(F.col("key").isNotNull()).groupBy("key").count().where("count > 1")
    slot = _slot(F.col("key"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    found = twice.select(slot.alias("slot")).select(
        F.floor(F.col("slot") / 64).alias("word"), bit.alias("bit")
    ).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return write_and_read(found, "repeated-keys")


def _where_repeated(rows: DataFrame, key: Column, found: DataFrame, then: Column,
                    name: str) -> DataFrame:
    """``rows`` with ``name``: ``then`` where ``key`` may be in ``found``, else null."""
    marked = rows.withColumn("_slot", _slot(key)).join(
        F.broadcast(found), F.floor(F.col("_slot") / 64) == F.col("word"), "left")
    repeated = F.expr("coalesce(getbit(bits, cast(_slot % 64 as int)), 0) = 1")
    return marked.withColumn(name, F.when(repeated, then)).drop("_slot", "word", "bits")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 head_chars: int = 64, carried: tuple[str, ...] = ()) -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id with
    the same text), ``group_size`` and ``kept``.  A null text counts as empty,
    and all empty texts are equal.  Rows that repeat an id and its text count
    in the group size and are kept or dropped alike.  A null id is kept only
    where every id of its group is null.  The columns ``carried`` come along,
    others are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), filled(F.col(text_col)).alias("text"), *carried)
    size = F.octet_length("text")
    head = F.xxhash64(size, ascii_lower(F.substring("text", 1, head_chars)))
    digest = F.sha2(ascii_lower(F.col("text")), 256)

    same_size = _repeated(rows.select(size.alias("key")))
    heads = _where_repeated(rows, size, same_size, head, "key").select("key")
    same_head = _repeated(heads)
    hashed = write_and_read(
        _where_repeated(rows, head, same_head, digest, "digest").select("doc_id", "digest", *carried),
        "text-digests")

    groups = write_and_read(
        hashed.where("digest is not null").groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"), "copy-groups")
    several = hashed.where("digest is not null").join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
        .otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), *carried)
    single = hashed.where("digest is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carried)
    return several.unionByName(single).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id, and
    the last of them where several rows have that id.  Texts of dropped rows alone are shuffled."""
    key = keyed.unused(docs, "_row")
    rows = keyed.with_keys(docs, key)
    ids = rows.select(F.struct(F.col(id_col).alias("id"), F.col(key).alias("row")).alias("doc_id"),
                      F.col(text_col).alias("text"))
    dropped = write_and_read(exact_copies(ids).where("not kept").select(F.col("doc_id.row").alias(key)), "dropped-copies")
    return keyed.without(rows, key, dropped).select(*docs.columns)
