"""Payment confirmation as a stream of gateway callbacks.

Each micro-batch is applied with the batch operator against the input
snapshot plus the confirmations made by earlier micro-batches (kept as a table
under the run folder), so a booking is confirmed once however its callbacks
are split over batches, queue numbers continue from earlier batches, and
replaying the feed only produces repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import changes as ch
from slotwise.operators import outbox as ob
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources import Tables
from slotwise.streaming.feeds import new_commands, read_batches, read_feed, run_available

VERDICT_SCHEMA = ("command_id bigint, booking_id string, verdict string, revived boolean, "
                  "reference_code string, queue_number int")
CONFIRMATION_SCHEMA = ("booking_id string, availability_id string, queue_number int, "
                       "reference_code string, revived boolean, confirmed_at timestamp_ntz, "
                       "command_id bigint")


def payment_confirmation(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                         feed_dir: str | None = None, max_files_per_trigger: int | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the gateway callbacks available now; returns every verdict so far.

    Per micro-batch it writes verdicts, confirmations, the changed booking and
    payment rows, 'confirmed' status logs and confirmation messages under
    ``run_dir``.  ``confirmed_snapshot`` applies all confirmations to a
    snapshot to give the new bookings and payments tables.
    """
    run_dir = run_dir or new_run_dir(spark, "payment_confirmation")
    t = Tables(spark, tables_dir)
    stream = read_feed(spark, feed_dir or tables_dir, "payment_events", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        events_in = new_commands(spark, batch, run_dir, batch_id)
        if events_in.isEmpty():
            return
        prior = read_batches(spark, f"{run_dir}/confirmations", CONFIRMATION_SCHEMA +
                             ", batch_id int")
        if prior is not None:
            prior = prior.where(F.col("batch_id") < batch_id)
        result = ch.confirm_payments(events_in, t.payments, t.bookings, policy, prior)
        for name, df in (("verdicts", result.verdicts),
                         ("confirmations", result.appends["confirmations"]),
                         ("booking_status_logs", result.appends["booking_status_logs"]),
                         ("booking_changes", result.appends["booking_changes"]),
                         ("payment_changes", result.appends["payment_changes"])):
            df.write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")
        msgs = ob.notification_outbox(result.appends["booking_status_logs"],
                                      result.appends["booking_changes"], t.users,
                                      t.services, t.service_variants)
        msgs.write.mode("overwrite").parquet(f"{run_dir}/notifications/batch_id={batch_id}")

    run_available(stream.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
                  .foreachBatch(apply))
    out = read_batches(spark, f"{run_dir}/verdicts")
    if out is None:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return out.drop("batch_id")


def confirmed_snapshot(bookings: DataFrame, payments: DataFrame,
                       confirmations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New bookings and payments tables with the given confirmations applied."""
    return ch.with_confirmations(bookings, payments, confirmations)
