"""New dates for bookings whose slot was closed or holds too many.

Each service's stranded bookings form a queue, and the free places of its slots, in order
of their dates, are numbered.  A booking takes the first place after its old date, or the
one behind the place of the booking before it, whichever is later.  With the booking's
number in the queue taken off both, that is a running maximum, so that a queue of any
length is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.capacity import bookable_dates, slot_occupancy, without_closures
from slotwise.operators.changes import ChangeResult, audit_rows, replace_rows
from slotwise.operators.positions import positions, running
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit, ts_lit, write_and_read

QUEUE = ("queue_number", "created_at", "booking_id")


def movable(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings that are neither cancelled nor picked up."""
    return bookings.where((F.col("booking_status") == "confirmed")
                          & ~F.coalesce(F.col("status").isin("cancelled", "picked_up"), F.lit(False)))


def stranded_bookings(bookings: DataFrame, availability: DataFrame, closed_dates: DataFrame,
                      as_of: _dt.datetime | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Movable bookings of future slots that can't be served: all of a closed slot, and the
    last in the queue of an overbooked one, as many as it has above its capacity.

    Returns the queue's columns, ``service_id`` (the booking's own), ``old_date`` and ``reason``.
    """
    today = date_lit((as_of or policy.as_of).date())
    future = slot_occupancy(availability, bookings, policy).where(F.col("date") > today)
    served = without_closures(future.where("is_open"), closed_dates).select("availability_id")
    closed = future.join(served, "availability_id", "left_anti").select(
        "availability_id", F.col("date").alias("old_date"), F.lit(None).cast("bigint").alias("excess"))
    full = future.join(served, "availability_id", "left_semi").where("remaining < 0").select(
        "availability_id", F.col("date").alias("old_date"), (-F.col("remaining")).alias("excess"))
    theirs = movable(bookings).select(F.col("id").alias("booking_id"), "service_id", "availability_id",
                                      "queue_number", "created_at").join(closed.unionByName(full), "availability_id")
    from_last = [F.col(c).desc_nulls_first() for c in QUEUE]
    last = positions(theirs.where("excess is not null"), from_last, ["availability_id"], "from_last")
    columns = [*QUEUE, "service_id", "old_date"]
    return theirs.where("excess is null").select(*columns, F.lit("closed").alias("reason")).unionByName(
        last.where(F.col("from_last") <= F.col("excess")).select(*columns, F.lit("overbooked").alias("reason")))


def new_dates(stranded: DataFrame, bookable: DataFrame) -> DataFrame:
    """``booking_id``, ``new_availability_id`` and ``new_date`` for the stranded bookings that find
    a place in a later slot of their service; ``bookable`` has the slots and their ``remaining``."""
    queue: list[Column | str] = ["date", "is_booking", *[F.col(c).asc_nulls_last() for c in QUEUE]]
    waiting = stranded.where("service_id is not null").select(
        "service_id", F.col("old_date").alias("date"), *QUEUE, F.lit(1).alias("is_booking"),
        F.lit(0).cast("bigint").alias("places"), F.lit(None).cast("string").alias("slot"))
    slots = bookable.where("service_id is not null").join(
        waiting.select("service_id").distinct(), "service_id", "left_semi").select(
        "service_id", "date", F.lit(None).cast("int").alias("queue_number"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.col("availability_id").alias("booking_id"),
        F.lit(0).alias("is_booking"), F.col("remaining").alias("places"), F.col("availability_id").alias("slot"))
    # Slots come before the bookings of their date, so these find the places up to their old date.
    line = write_and_read(running(
        waiting.unionByName(slots), {"places_so_far": ("sum", "places"), "number": ("sum", "is_booking")}, queue, ["service_id"]), "queues")
    asked = line.where("is_booking = 1").withColumn("ahead", F.col("places_so_far") + 1 - F.col("number"))
    taken = running(asked, {"shift": ("max", "ahead")}, queue, ["service_id"]).select(
        "service_id", "booking_id", (F.col("shift") + F.col("number")).alias("place"))
    # A slot is filled from its first place on, by no more bookings than wait for the service.
    most = waiting.groupBy("service_id").agg(F.count(F.lit(1)).alias("most"))
    first = F.col("places_so_far") - F.col("places")
    places = line.where("is_booking = 0").join(most, "service_id").select(
        "service_id", F.col("slot").alias("new_availability_id"), F.col("date").alias("new_date"),
        F.explode(F.sequence(first + 1, first + F.least("places", "most"))).alias("place"))
    return taken.join(places, ["service_id", "place"]).select("booking_id", "new_availability_id", "new_date")


def rebook_stranded(bookings: DataFrame, availability: DataFrame, closed_dates: DataFrame,
                    as_of: _dt.datetime | None = None, policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """A new date for every stranded booking that a later slot of its service has room for.

    Bookings are served by old date, then by their place in the slot's queue, and keep
    their queue numbers.  One audit row is left per service, old date and new date."""
    now = as_of or policy.as_of
    stranded = write_and_read(stranded_bookings(bookings, availability, closed_dates, now, policy), "stranded")
    found = new_dates(stranded, bookable_dates(availability, bookings, closed_dates, now, policy))
    verdicts = write_and_read(stranded.join(found, "booking_id", "left").select(
        "booking_id", "service_id", "old_date", "reason", "new_availability_id", "new_date"), "rebooked")
    moves = verdicts.where("new_date is not null")
    moved = (bookings.join(moves.select(F.col("booking_id").alias("id"), "new_availability_id"), "id")
             .withColumn("availability_id", F.col("new_availability_id"))
             .withColumn("updated_at", ts_lit(now)).select(*bookings.columns))
    groups = moves.groupBy("service_id", "old_date", "new_date").agg(F.count(F.lit(1)).alias("moved"))
    details = F.to_json(F.struct("service_id", "old_date", "new_date", "moved"))
    nobody = F.lit(None).cast("string")
    audits = audit_rows(groups, F.lit("Bulk reschedule"), "bookings", nobody, nobody, details, ts_lit(now), details)
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, moved)}, {"audit_logs": audits})
