"""Jobs producing records for people: slips, messages, codes, client addresses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import outbox as ob
from slotwise.operators.rebooking import rebook_stranded
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import write_and_read
from slotwise.sources import Tables
from slotwise.sources.sinks import write_table


def booking_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable slip record per confirmed booking."""
    t = Tables(spark, tables_dir)
    return ob.booking_slips(t.bookings, t.users, t.services, t.service_variants, t.availability,
                            t.payments)


def notification_outbox(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Outbox of customer messages for every logged status step.

    With ``output_dir`` the rows are appended to the outbox there; sending is
    left to the mail service that reads it.
    """
    t = Tables(spark, tables_dir)
    out = ob.notification_outbox(t.booking_status_logs, t.bookings, t.users, t.services,
                                 t.service_variants)
    if output_dir:
        write_table(out, output_dir, mode="append")
    return out


def message_delivery(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Messages owed to customers set against the emails sent, to find the missing ones.

    With ``output_dir`` the missing messages are appended to the outbox there, each once
    however often the job runs."""
    t = Tables(spark, tables_dir)
    owed = ob.notification_outbox(t.booking_status_logs, t.bookings, t.users, t.services, t.service_variants)
    out = ob.message_delivery(owed, t.notifications)
    if output_dir:
        write_table(spark.createDataFrame([], owed.schema), output_dir, mode="append")  # makes the outbox if there is none
        missing = owed.join(out.where("outcome = 'missing'").select("booking_id", "type"), ["booking_id", "type"], "left_semi")
        queued = spark.read.schema(owed.schema).parquet(output_dir).select("log_id")
        write_table(write_and_read(missing.join(queued, "log_id", "left_anti").select(*owed.columns), "missing-messages"),
                    output_dir, mode="append")
    return out


def desk_messages(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                  output_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Messages owed for bookings taken at the desk or moved to another date.

    With ``output_dir`` those that its outbox lacks are appended to it, so that running
    the job again sends nobody a second message."""
    t = Tables(spark, tables_dir)
    rebooked = rebook_stranded(t.bookings, t.availability, t.closed_dates, as_of, policy).verdicts
    owed = ob.desk_messages(t.bookings, t.availability, t.services, rebooked, policy)
    if output_dir:
        sent = spark.createDataFrame([], owed.schema)
        write_table(sent, output_dir, mode="append")  # makes the outbox if there is none
        fresh = ob.not_in_outbox(owed, spark.read.schema(owed.schema).parquet(output_dir))
        write_table(write_and_read(fresh, "fresh-messages"), output_dir, mode="append")
    return owed


def reference_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference codes for every booking in the three issuing forms."""
    return ob.reference_codes(Tables(spark, tables_dir).bookings)


def normalize_reference_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reference codes normalized and tested as the tracking page does."""
    return ob.normalize_reference_codes(Tables(spark, tables_dir).bookings)


def client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client address of every hold request."""
    return ob.client_ips(Tables(spark, tables_dir).hold_requests)


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
