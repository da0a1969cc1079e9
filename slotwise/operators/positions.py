"""Row positions (1, 2, 3, ...) and running sums within groups, without a per-group window.

A window partitioned by a key sends the whole group to one task; when one key
holds a large share of the rows (one shop date, one busy account) that task
becomes the straggler.  Here the rows are sorted globally, so the range
partitioner splits a large group over many tasks.  Each task numbers or sums its
own stretch, and the totals of the stretches in earlier tasks are added from a
table of at most (groups + tasks) rows.

The sorted rows are read twice, for those totals and for the result.  They are
stored once with their task and place, so that both reads see the same stretches:
a sort that is run twice may cut the rows at other places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import write_and_read


def _sort_col(spec: Column | str) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


def _stored_in_order(df: DataFrame, order: list[Column | str], by: list[str]) -> DataFrame:
    """``df`` sorted by group and ``order``, stored with each row's task and place in it."""
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + [_sort_col(o) for o in order]
    return write_and_read(
        df.orderBy(*sort_cols).withColumn("_pos_task", F.spark_partition_id())
        .withColumn("_pos_row", F.monotonically_increasing_id()), "sorted-rows")


def positions(df: DataFrame, order: list[Column | str], by: list[str] | None = None,
              name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``by``.

    ``order`` should end with a unique column so the numbering is deterministic.
    """
    by = list(by or [])
    tagged = _stored_in_order(df, order, by)
    per_task = tagged.groupBy("_pos_task", *by).agg(
        F.min("_pos_row").alias("_pos_first"), F.count(F.lit(1)).alias("_pos_n"))
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy("_pos_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.withColumn(
        "_pos_before", F.coalesce(F.sum("_pos_n").over(w), F.lit(0))
    ).drop("_pos_n")
    renamed = offsets.select(
        F.col("_pos_task").alias("_pos_task_r"),
        *[F.col(c).alias(f"_pos_by{i}") for i, c in enumerate(by)],
        "_pos_first", "_pos_before")
    cond = [F.col("_pos_task") == F.col("_pos_task_r")] + [
        F.col(c).eqNullSafe(F.col(f"_pos_by{i}")) for i, c in enumerate(by)]
    # Without groups the offsets are one row per task and are always broadcast; with
    # groups, adaptive execution broadcasts them when their measured size is small.
    joined = tagged.join(F.broadcast(renamed) if not by else renamed, on=cond, how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_pos_before") + F.col("_pos_row") - F.col("_pos_first") + F.lit(1))
        .cast("bigint").alias(name),
    )


def running_sums(df: DataFrame, value: str, order: list[Column | str], by: list[str],
                 name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` group
    up to and including this one, in ``order``."""
    return running(df, {name: ("sum", value)}, order, by)


# How a running total is taken over a stretch of rows, and how two stretches make one.
_TOTALS = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
           "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(df: DataFrame, totals: dict[str, tuple[str, str]], order: list[Column | str],
            by: list[str]) -> DataFrame:
    """Add running totals over groups of any size: each name in ``totals`` has the ``sum``,
    ``max`` or ``min`` of a column up to and including the row, or with ``max before`` and
    the like up to the row before it.

    Like ``positions``, the rows are sorted globally so a large group spans
    many tasks.  Each task totals its own stretch of a group (a window over one
    (task, group) stretch, never a whole group), and the totals of the
    stretches in earlier tasks are added from a small per-(task, group) table.
    """
    tagged = _stored_in_order(df, order, by).withColumnRenamed("_pos_task", "_rs_task")
    plan = [(name, *_TOTALS[kind.split()[0]], column, -1 if kind.endswith("before") else 0)
            for name, (kind, column) in totals.items()]
    local = Window.partitionBy("_rs_task", *by).orderBy("_pos_row")
    tagged = tagged.withColumns({
        f"_rs_local{i}": total(column).over(local.rowsBetween(Window.unboundedPreceding, last))
        for i, (_, total, _, column, last) in enumerate(plan)})
    per_task = tagged.groupBy("_rs_task", *by).agg(*[
        total(column).alias(f"_rs_total{i}") for i, (_, total, _, column, _) in enumerate(plan)])
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy("_rs_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.select(
        F.col("_rs_task").alias("_rs_task_r"), *[F.col(c).alias(f"_rs_by{i}") for i, c in enumerate(by)],
        *[total(f"_rs_total{i}").over(w).alias(f"_rs_before{i}") for i, (_, total, _, _, _) in enumerate(plan)])
    cond = [F.col("_rs_task") == F.col("_rs_task_r")] + [
        F.col(c).eqNullSafe(F.col(f"_rs_by{i}")) for i, c in enumerate(by)]
    joined = tagged.join(offsets, on=cond, how="inner")
    return joined.select(*[F.col(c) for c in df.columns], *[
        both(F.col(f"_rs_before{i}"), F.col(f"_rs_local{i}")).alias(name)
        for i, (name, _, both, _, _) in enumerate(plan)])
