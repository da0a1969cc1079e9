"""Alert counts that follow status changes: a booking counts once however often it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.reports import alert_counts, booking_days
from slotwise.session import new_run_dir, write_and_read
from slotwise.sources import load_table
from slotwise.streaming.feeds import read_batches, read_feed, run_available
from slotwise.streaming.keyed import KeyedTable

# Logged steps that set a booking's current status, and the statuses that need attention.
STEPS, ALERTS = ("in_progress", "done", "picked_up"), ("pending", "done")
LATEST_SCHEMA = "booking_id string, created_at timestamp_ntz, id string, status string"


def latest_changes(logs: DataFrame) -> DataFrame:
    """The last status that the logs give each booking, by time (null first), then log id."""
    steps = logs.where(F.col("status").isin(*STEPS) & F.col("booking_id").isNotNull())
    last = F.max_by(F.struct("created_at", "id", "status"), F.struct("created_at", "id"))
    return steps.groupBy("booking_id").agg(last.alias("_l")).select("booking_id", "_l.*")


def count_changes(changed: DataFrame, known: DataFrame, bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """``day`` and by how much its count rises or falls: what the ``changed`` bookings count
    now less what they counted with their ``known`` change, or else their stored status."""
    def needs_attention(status: str) -> F.Column:
        return F.coalesce(F.col(status).isin(*ALERTS), F.lit(False)).cast("int")

    old = known.select(F.col("booking_id").alias("id"), F.col("status").alias("old_status"))
    new = changed.select(F.col("booking_id").alias("id"), F.col("status").alias("new_status"))
    theirs = booking_days(bookings.join(new, "id"), availability).join(old, "id", "left").withColumn(
        "old_status", F.coalesce("old_status", "status"))
    return (theirs.groupBy("day").agg(F.sum(needs_attention("new_status") - needs_attention("old_status")).alias("change"))
            .where("change != 0"))


def alert_counts_from_changes(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              feed_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the status changes available now and return each day's current alert count.

    ``feed_dir`` is the folder where status logs land (default: the tables folder).  The
    latest change of each booking is kept under ``run_dir``; a batch takes the bookings it
    changes off their old count before it adds them to the new one, and an older change
    that arrives late does nothing.  Calling again with the same ``run_dir`` goes on from there.
    """
    run_dir = run_dir or new_run_dir(spark, "alert_counts_from_changes")
    bookings, availability = (load_table(spark, tables_dir, t) for t in ("bookings", "availability"))
    latest = KeyedTable(spark, f"{run_dir}/latest", ("booking_id",), LATEST_SCHEMA, ("created_at", "id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = write_and_read(latest_changes(batch), "status-changes")
        known = write_and_read(latest.lookup(arrived, batch_id), "known-changes")
        newest = latest_changes(arrived.unionByName(known))
        changed = write_and_read(newest.join(known, ["booking_id", "id"], "left_anti"), "changed-bookings")
        count_changes(changed, known, bookings, availability).write.mode("overwrite").parquet(
            f"{run_dir}/changes/batch_id={batch_id}")
        latest.update(changed, batch_id)

    stream = read_feed(spark, feed_dir or tables_dir, "booking_status_logs", max_files_per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint").foreachBatch(apply))
    counts = alert_counts(bookings, availability)
    changes = read_batches(spark, f"{run_dir}/changes", "day date, change bigint")
    if changes is not None:
        counts = counts.unionByName(changes.select("day", F.col("change").alias("alert_count")))
    return counts.groupBy("day").agg(F.sum("alert_count").alias("alert_count"))
