"""Join helpers: one row per key, and left joins on keys that are often null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str],
                   prefix: str = "") -> DataFrame:
    """One row per ``key``: the columns of its row that is last in ``order``.

    Uses ``max_by`` over a struct of the order columns, which aggregates
    partially on the map side, so a key with many rows never lands whole in one
    task the way a window would.  Ties on the order are broken by the order
    columns themselves, so callers end ``order`` with a unique column.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    picked = df.groupBy(key).agg(F.max_by(payload, order_key).alias("_p"))
    return picked.select(F.col(key), *[F.col(f"_p.{c}").alias(prefix + c) for c in cols])


def earliest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str],
                     prefix: str = "") -> DataFrame:
    """Like ``latest_per_key`` but picks the first row in ``order``."""
    order_key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    picked = df.groupBy(key).agg(F.min_by(payload, order_key).alias("_p"))
    return picked.select(F.col(key), *[F.col(f"_p.{c}").alias(prefix + c) for c in cols])


def left_join_nullable(left: DataFrame, right: DataFrame, key: str, salt: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, where ``key`` is often null on
    the left (guest bookings have no account, some bookings no slot).

    A plain shuffle join sends every null key to the same task.  Here a null
    key is replaced, for the join only, by a value built from the row's own
    unique ``salt`` column that can never match, so those rows spread over
    all tasks and come out with null right-hand columns as before.
    """
    lk = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(salt).cast("string")))
    r = right.withColumnRenamed(key, "_join_rk")
    out = left.withColumn("_join_lk", lk).join(r, F.col("_join_lk") == F.col("_join_rk"), "left")
    return out.drop("_join_lk", "_join_rk")


def look_up(few: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``few`` left-joined to ``table`` on ``key``, for a handful of rows and a large table.

    A left join cannot send its left side to all tasks, so the table is cut down
    to the keys asked for first; it is scanned, but never shuffled."""
    keys = few.select(key).where(F.col(key).isNotNull()).distinct()
    return few.join(F.broadcast(table.join(F.broadcast(keys), key, "left_semi")), key, "left")
