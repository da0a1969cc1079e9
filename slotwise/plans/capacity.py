"""Capacity jobs: bookable dates, occupancy, walk-in view, calendars, queue numbers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import capacity as cap
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.sinks import write_table


def publish_bookable_dates(spark: SparkSession, tables_dir: str,
                           as_of: _dt.datetime | None = None,
                           output_dir: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every open future slot, not closed by date or weekday, that still has room.

    With ``output_dir`` the job also publishes one JSON document per service
    with its bookable dates in date order.
    """
    t = Tables(spark, tables_dir)
    rows = cap.bookable_dates(t.availability, t.bookings, t.closed_dates, as_of, policy)
    if output_dir:
        docs = cap.bookable_dates_documents(rows)
        write_table(docs.select("document"), output_dir, fmt="text")
    return rows


def slot_occupancy(spark: SparkSession, tables_dir: str,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Places taken in every slot by holds and confirmed bookings, and places left."""
    t = Tables(spark, tables_dir)
    return cap.slot_occupancy(t.availability, t.bookings, policy)


def walkin_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff walk-in view of every slot, counting confirmed bookings only."""
    t = Tables(spark, tables_dir)
    return cap.walkin_availability(t.availability, t.bookings)


def month_calendar(spark: SparkSession, tables_dir: str,
                   as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each day of the current month for every active service, with bookable flags."""
    t = Tables(spark, tables_dir)
    bookable = cap.bookable_dates(t.availability, t.bookings, t.closed_dates, as_of, policy)
    return cap.month_calendar(t.services, bookable, as_of, policy)


def slot_fill_levels(spark: SparkSession, tables_dir: str,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Capacity planning per service and month."""
    t = Tables(spark, tables_dir)
    return cap.slot_fill_levels(t.availability, t.bookings, policy)


def generate_slots(spark: SparkSession, tables_dir: str,
                   as_of: _dt.datetime | None = None,
                   output_dir: str | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Next 30 days of weekday slots for every active service, keeping existing ones.

    With ``output_dir`` the new availability snapshot (old slots plus new ones
    with ids derived from service and date) is written there.
    """
    t = Tables(spark, tables_dir)
    fresh = cap.generate_slots(t.services, t.availability, as_of, policy)
    if output_dir:
        stamp = (as_of or policy.as_of)
        added = fresh.select(
            cap.slot_id(F.col("service_id"), F.col("date")).alias("id"), "service_id", "date",
            "capacity", "is_open",
            F.lit(stamp).cast("timestamp_ntz").alias("created_at"))
        write_table(t.availability.unionByName(added), output_dir,
                    partition_by_month_of="date")
    return fresh


def next_queue_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next queue number of every slot, confirmed-only and over all bookings."""
    t = Tables(spark, tables_dir)
    return cap.next_queue_numbers(t.availability, t.bookings)


def number_confirmations(spark: SparkSession, tables_dir: str, new: DataFrame) -> DataFrame:
    """Queue numbers for newly confirmed bookings (booking_id, availability_id,
    confirmed_at), after each slot's highest confirmed number."""
    t = Tables(spark, tables_dir)
    out = cap.assign_queue_numbers(new, cap.confirmed_queue_base(t.bookings))
    return out.select("booking_id", "availability_id", "queue_number")


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
