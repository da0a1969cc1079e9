"""Keys for rows whose ids may be missing or repeated, and selection by such keys.

An operator decides on narrow tables of row keys and then has to find the decided rows
among all documents.  A join would shuffle every text for that.  The keys in question are
therefore first sent to all tasks as a set in a fixed number of bits; only rows that may be
in it take part in the join, which makes the set exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import write_and_read

# Bits in a key set: at most 131,072 rows of 64 bits each.
KEY_BITS = 1 << 23


def unused(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _stored_once(df: DataFrame) -> bool:
    """Whether ``df`` has rows of stored files, each at most once."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.getClass().getSimpleName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (plan.getClass().getSimpleName() == "LogicalRelation"
            and plan.relation().getClass().getSimpleName() == "HadoopFsRelation")


def with_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``: a key of its own for each row, the same whenever it is read.

    Rows of stored files are known by their file and their place in it.  Others are
    numbered and written out once.
    """
    if _stored_once(df):
        return df.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                            F.col("_metadata.row_index").alias("place")))
    return write_and_read(df.withColumn(name, F.struct(
        F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("place"))), "keyed-rows")


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))


def key_set(keys: DataFrame) -> DataFrame:
    """The values of the column ``key`` as a set of bits: (``_word``, ``_bits``)."""
    found = keys.select(_slot(F.col("key")).alias("slot")).select(
        F.floor(F.col("slot") / 64).alias("_word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
    return write_and_read(found.groupBy("_word").agg(F.bit_or("bit").alias("_bits")), "key-set")


def where_in(rows: DataFrame, key: Column, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be in the set ``found``, and those where it is not."""
    marked = rows.withColumn("_slot", _slot(key)).join(
        F.broadcast(found), F.floor(F.col("_slot") / 64) == F.col("_word"), "left")
    is_in = F.expr("coalesce(getbit(_bits, cast(_slot % 64 as int)), 0) = 1")
    return tuple(marked.where(part).drop("_slot", "_word", "_bits") for part in (is_in, ~is_in))


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``key`` is in the table ``dropped``."""
    maybe, others = where_in(rows, F.col(key), key_set(dropped.select(F.col(key).alias("key"))))
    return others.unionByName(maybe.join(dropped.hint("shuffle_hash"), key, "left_anti"))
