"""Live alert counts: each day's confirmed bookings that need attention,
kept current as booking rows stream in instead of polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.reports import booking_days
from slotwise.session import new_run_dir
from slotwise.sources import load_table
from slotwise.streaming.feeds import batch_writer, latest_batch, read_feed, run_available


def alert_count_stream(bookings_stream: DataFrame, availability: DataFrame) -> DataFrame:
    """Streaming aggregate of alert counts per day (stream-static join to slots)."""
    days = booking_days(bookings_stream, availability)
    return days.groupBy("day").agg(
        F.count_if(F.col("status").isin("pending", "done")).alias("alert_count"))


def live_alert_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      feed_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert-count stream over the booking rows available now and
    return the current counts.

    ``feed_dir`` is the folder where booking files land (default: the tables
    folder); ``run_dir`` holds the checkpoint and output, so calling again with
    the same ``run_dir`` resumes from the checkpoint.  The counts per day are
    the streaming state; each micro-batch writes the complete, small table of
    days, and the latest batch is the current answer.
    """
    run_dir = run_dir or new_run_dir(spark, "live_alert_counts")
    stream = read_feed(spark, feed_dir or tables_dir, "bookings", max_files_per_trigger)
    counts = alert_count_stream(stream, load_table(spark, tables_dir, "availability"))
    run_available(counts.writeStream.outputMode("complete")
                  .option("checkpointLocation", f"{run_dir}/checkpoint")
                  .foreachBatch(batch_writer(f"{run_dir}/counts")))
    out = latest_batch(spark, f"{run_dir}/counts/out")
    if out is None:
        return spark.createDataFrame([], "day date, alert_count bigint")
    return out.select("day", F.col("alert_count").cast("bigint"))
