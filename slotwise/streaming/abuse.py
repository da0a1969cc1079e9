"""Abuse blocking as a stream: strike windows per IP and per account, with a
two-hour block for every strike from the third on.

Events may arrive out of order.  Those younger than the watermark (the latest
event time seen, less the allowed lateness) stay open: when a key gets new
events, all of its open events are numbered again with the distributed operator of
the batch job (``number_strikes``).  What is older is summed up as one anchor per
key, the window that was open at the watermark and the strikes it held, which
enters the numbering as a row with that weight.  An event older than the watermark
is written to ``late`` and left to the batch job over the whole feed.

Every batch writes its state and the strikes it numbered under its batch id, so a
batch retried after a failure reads the same input and writes the same output.  An
event's latest numbering counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.abuse import KEY, blocks_from_strikes, keyed_abandons, number_strikes
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import cut_lineage, new_run_dir, ts_lit, write_and_read
from slotwise.streaming.feeds import read_batches, read_feed, run_available

ANCHOR_SCHEMA = "key_type string, key string, window_start timestamp_ntz, strikes bigint"
STRIKE_SCHEMA = ("key_type string, key string, command_id bigint, ts timestamp_ntz, "
                 "window_start timestamp_ntz, strike bigint")
BLOCK_COLUMNS = ["key_type", "key", "window_start", "strike", "blocked_from", "blocked_until"]
# Command id of the anchor rows; sorts before every real command at the same time.
ANCHOR_ID = -(2 ** 63)


def fold_batch(events: DataFrame, anchors: DataFrame, open_strikes: DataFrame,
               lateness_minutes: int, policy: Policy = DEFAULT_POLICY,
               closed: _dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, _dt.datetime]:
    """Number one batch of abandon events together with the open events of the same keys.

    ``closed`` is the watermark before the batch.  Returns the strikes numbered, the
    late events, and the new anchors, open strikes and watermark.
    """
    keyed = cut_lineage(keyed_abandons(events).select(*KEY, "command_id", "ts"))
    is_late = F.col("ts") < ts_lit(closed) if closed else F.lit(False)
    late, fresh = keyed.where(is_late), keyed.where(~is_late)
    touched = fresh.select(*KEY).distinct()
    again = open_strikes.join(touched, KEY, "left_semi").select(*KEY, "command_id", "ts")
    todo = fresh.unionByName(again).dropDuplicates([*KEY, "command_id"]).withColumn("weight", F.lit(1).cast("bigint"))
    before = anchors.join(touched, KEY, "left_semi").select(
        *KEY, F.lit(ANCHOR_ID).cast("bigint").alias("command_id"), F.col("window_start").alias("ts"),
        F.col("strikes").alias("weight"))
    # Written once as one table, so the numbering starts from a plain scan.
    numbered = number_strikes(write_and_read(todo.unionByName(before), "abuse-blocking-input"), policy)
    strikes = cut_lineage(numbered.where(F.col("command_id") != ANCHOR_ID).select(
        *KEY, "command_id", "ts", "window_start", F.col("strike").cast("bigint").alias("strike")))

    latest = keyed.agg(F.max("ts")).first()[0]
    mark = max(filter(None, (closed, latest and latest - _dt.timedelta(minutes=lateness_minutes))), default=closed)
    known = strikes.unionByName(open_strikes.join(touched, KEY, "left_anti"))
    if mark is None:
        return strikes, late, anchors, known, mark
    is_open = F.col("ts") >= ts_lit(mark)
    last = known.where(~is_open).groupBy(*KEY).agg(F.max_by(
        F.struct("window_start", F.col("strike").alias("strikes")), F.struct("ts", "command_id")).alias("_s"))
    kept = last.select(*KEY, "_s.*").unionByName(anchors.join(last, KEY, "left_anti"))
    # A window that ended before the watermark can take no more events.
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.strike_window_minutes))
    return strikes, late, kept.where(F.col("window_start") + window > ts_lit(mark)), known.where(is_open), mark


def current_blocks(spark: SparkSession, run_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame | None:
    """The blocks found so far by the run in ``run_dir``, or None before its first batch."""
    strikes = read_batches(spark, f"{run_dir}/strikes", STRIKE_SCHEMA + ", batch_id int")
    if strikes is None:
        return None
    latest = strikes.groupBy(*KEY, "command_id", "ts").agg(
        F.max_by(F.struct("window_start", F.col("strike").cast("int").alias("strike")), "batch_id").alias("_s"))
    return blocks_from_strikes(latest.select(*KEY, "command_id", "ts", "_s.*"), policy).select(*BLOCK_COLUMNS)


def abuse_blocking(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                   feed_dir: str | None = None, max_files_per_trigger: int | None = None,
                   lateness_minutes: int = 120, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run the abandon-event stream available now and return the blocks table.

    Calling again with the same ``run_dir`` resumes from the checkpoint, and
    ``current_blocks`` reads the table without running the stream.
    """
    run_dir = run_dir or new_run_dir(spark, "abuse_blocking")
    stream = read_feed(spark, feed_dir or tables_dir, "abandon_events", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        def state(name: str, schema: str) -> DataFrame:
            df = read_batches(spark, f"{run_dir}/{name}/batch_id={batch_id - 1}", schema)
            return spark.createDataFrame([], schema) if df is None else df

        mark = state("watermark", "closed timestamp_ntz").first()
        strikes, late, anchors, known, closed = fold_batch(
            batch, state("anchors", ANCHOR_SCHEMA), state("open", STRIKE_SCHEMA), lateness_minutes, policy,
            mark and mark["closed"])
        closed_row = spark.createDataFrame([(closed,)], "closed timestamp_ntz")
        for name, df in (("strikes", strikes), ("late", late), ("anchors", anchors), ("open", known),
                         ("watermark", closed_row)):
            df.write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")

    run_available(stream.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
                  .foreachBatch(apply))
    blocks = current_blocks(spark, run_dir, policy)
    if blocks is None:
        return spark.createDataFrame(
            [], "key_type string, key string, window_start timestamp_ntz, strike int, "
                "blocked_from timestamp_ntz, blocked_until timestamp_ntz")
    return blocks
