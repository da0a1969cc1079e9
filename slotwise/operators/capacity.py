"""Slot capacity: occupancy, bookable dates, calendars, fill levels, queue numbers.

A slot is one service on one date with a capacity.  Occupancy is counted once
per slot by aggregating bookings before any join (partial aggregation on the
map side keeps a crowded slot from skewing the shuffle), then joined to the
slots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.positions import positions
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit


def slot_counts(bookings: DataFrame, states: tuple[str, ...] | list[str],
                name: str = "booked") -> DataFrame:
    """Bookings per availability_id whose booking_status is one of ``states``."""
    return (bookings.where(F.col("availability_id").isNotNull()
                           & F.col("booking_status").isin(*states))
            .groupBy("availability_id").agg(F.count(F.lit(1)).alias(name)))


def slot_occupancy(availability: DataFrame, bookings: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every slot with places taken by holds and confirmed bookings, and places left.

    Remaining may be negative, as holds never check capacity.
    """
    counts = slot_counts(bookings, policy.occupying_states)
    slots = availability.select(F.col("id").alias("availability_id"), "service_id", "date",
                                "capacity", "is_open")
    out = slots.join(counts, "availability_id", "left")
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    return out.select("availability_id", "service_id", "date", "capacity", "is_open",
                      booked.alias("booked"),
                      (F.col("capacity").cast("bigint") - booked).alias("remaining"))


def walkin_availability(availability: DataFrame, bookings: DataFrame) -> DataFrame:
    """Staff walk-in view: places left counting confirmed bookings only."""
    counts = slot_counts(bookings, ["confirmed"], "confirmed")
    slots = availability.select(F.col("id").alias("availability_id"), "service_id", "date",
                                "capacity", "is_open")
    confirmed = F.coalesce(F.col("confirmed"), F.lit(0)).cast("bigint")
    remaining = F.col("capacity").cast("bigint") - confirmed
    state = (F.when(~F.coalesce(F.col("is_open"), F.lit(False)), F.lit("no_slot"))
             .when(remaining <= 0, F.lit("full")).otherwise(F.lit("available")))
    return (slots.join(counts, "availability_id", "left")
            .select("availability_id", "service_id", "date", "capacity",
                    confirmed.alias("confirmed"), remaining.alias("remaining"),
                    state.alias("state")))


def closures_by_kind(closed_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct closed dates and distinct closed weekdays (0 is Sunday)."""
    dates = (closed_dates.where((F.col("type") == "specific") & F.col("date").isNotNull())
             .select(F.col("date").alias("closed_date")).distinct())
    weekdays = (closed_dates.where((F.col("type") == "recurring")
                                   & F.col("day_of_week").isNotNull())
                .select(F.col("day_of_week").alias("closed_dow")).distinct())
    return dates, weekdays


def without_closures(slots: DataFrame, closed_dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Drop rows whose date is closed by a one-off closure or by its weekday.

    Written as two equi anti joins against the (broadcast) closure lists rather
    than one anti join on an OR, which would force a nested loop.
    """
    dates, weekdays = closures_by_kind(closed_dates)
    dow = (F.dayofweek(F.col(date_col)) - F.lit(1))
    out = slots.join(dates, F.col(date_col) == dates["closed_date"], "left_anti")
    out = out.join(weekdays, dow == weekdays["closed_dow"], "left_anti")
    return out


def bookable_dates(availability: DataFrame, bookings: DataFrame, closed_dates: DataFrame,
                   as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open slots strictly after today, not closed, that still have room.

    Room counts holds and confirmed bookings whatever their work status or
    expiry, so cancelled bookings and overdue holds take a place until swept.
    """
    today = (as_of or policy.as_of).date()
    open_future = availability.where(F.col("is_open") & (F.col("date") > date_lit(today)))
    open_future = without_closures(open_future, closed_dates)
    counts = slot_counts(bookings, policy.occupying_states)
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    out = (open_future.select(F.col("id").alias("availability_id"), "service_id", "date",
                              "capacity")
           .join(counts, "availability_id", "left")
           .select("availability_id", "service_id", "date", "capacity",
                   booked.alias("booked"),
                   (F.col("capacity").cast("bigint") - booked).alias("remaining")))
    return out.where(F.col("remaining") > 0)


def bookable_dates_documents(bookable: DataFrame) -> DataFrame:
    """One JSON document per service listing its bookable dates in date order."""
    entry = F.struct(
        F.col("date"), F.col("availability_id"), F.col("capacity"), F.col("booked"),
        F.col("remaining"))
    per_service = bookable.groupBy("service_id").agg(
        F.sort_array(F.collect_list(entry)).alias("dates"))
    return per_service.select(
        "service_id",
        F.to_json(F.struct(F.col("service_id"), F.col("dates"))).alias("document"))


def month_calendar(services: DataFrame, bookable: DataFrame,
                   as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every day of the current month for each active service with bookable flags."""
    today = (as_of or policy.as_of).date()
    t = date_lit(today)
    days = F.explode(F.sequence(F.trunc(t, "month"), F.last_day(t)))
    grid = (services.where(F.col("is_active"))
            .select(F.col("id").alias("service_id"), days.alias("day")))
    # A service has at most one slot per date, so this join keeps one row per day.
    avail = bookable.select("service_id", F.col("date").alias("day"),
                            F.col("remaining").alias("slots_left"))
    out = grid.join(avail, ["service_id", "day"], "left")
    return out.select(
        "service_id", "day",
        (F.col("day") <= t).alias("is_past"),
        (F.col("day") == t).alias("is_today"),
        F.col("slots_left").isNotNull().alias("is_available"),
        "slots_left")


def slot_fill_levels(availability: DataFrame, bookings: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per service and month: slots, places, bookings held, and empty, full and
    overbooked slot counts."""
    occ = slot_occupancy(availability, bookings, policy)
    cap = F.col("capacity").cast("bigint")
    agg = (occ.withColumn("month", F.trunc("date", "month"))
           .groupBy("service_id", "month")
           .agg(F.count(F.lit(1)).alias("slots"),
                F.count_if(F.coalesce(F.col("is_open"), F.lit(False))).alias("open_slots"),
                F.coalesce(F.sum(cap), F.lit(0)).cast("bigint").alias("capacity_total"),
                F.sum("booked").cast("bigint").alias("booked"),
                F.count_if(F.col("booked") == 0).alias("empty_slots"),
                F.count_if((F.col("booked") > 0) & (F.col("booked") == cap)).alias("full_slots"),
                F.count_if(F.col("booked") > cap).alias("overbooked_slots")))
    ratio = F.when(F.col("capacity_total") != 0,
                   F.col("booked").cast("double") / F.col("capacity_total").cast("double"))
    return agg.withColumn("fill_ratio", ratio)


def generate_slots(services: DataFrame, availability: DataFrame,
                   as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """New weekday slots for the next ``slot_horizon_days`` days of every active
    service, skipping service-dates that already have a slot."""
    today = (as_of or policy.as_of).date()
    t = date_lit(today)
    days = F.explode(F.sequence(F.date_add(t, 1), F.date_add(t, policy.slot_horizon_days)))
    cand = (services.where(F.col("is_active"))
            .select(F.col("id").alias("service_id"), days.alias("date"))
            .where(~F.dayofweek("date").isin(1, 7)))
    existing = availability.select("service_id", "date")
    fresh = cand.join(existing, ["service_id", "date"], "left_anti")
    return fresh.select("service_id", "date",
                        F.lit(policy.default_capacity).cast("int").alias("capacity"),
                        F.lit(True).alias("is_open"))


def slot_id(service_id, date) -> "F.Column":
    """Deterministic id of a generated slot, derived from its service and date."""
    h = F.sha2(F.concat_ws("|", F.lit("slot"), service_id, F.date_format(date, "yyyy-MM-dd")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def next_queue_numbers(availability: DataFrame, bookings: DataFrame) -> DataFrame:
    """Next queue number per slot: over confirmed bookings, and over all bookings."""
    per_slot = (bookings.where(F.col("availability_id").isNotNull())
                .groupBy("availability_id")
                .agg(F.max(F.when(F.col("booking_status") == "confirmed", F.col("queue_number")))
                     .alias("max_confirmed"),
                     F.max("queue_number").alias("max_any")))
    slots = availability.select(F.col("id").alias("availability_id"))
    out = slots.join(per_slot, "availability_id", "left")
    return out.select(
        "availability_id",
        (F.coalesce(F.col("max_confirmed"), F.lit(0)) + 1).cast("int").alias("next_confirmed"),
        (F.coalesce(F.col("max_any"), F.lit(0)) + 1).cast("int").alias("next_any"))


def confirmed_queue_base(bookings: DataFrame) -> DataFrame:
    """Highest queue number among confirmed bookings, per slot."""
    return (bookings.where((F.col("booking_status") == "confirmed")
                           & F.col("availability_id").isNotNull())
            .groupBy("availability_id").agg(F.max("queue_number").alias("queue_base")))


def assign_queue_numbers(new: DataFrame, base: DataFrame, ts_col: str = "confirmed_at",
                         id_col: str = "booking_id") -> DataFrame:
    """Number newly confirmed bookings per slot after the slot's current highest.

    ``new`` has ``availability_id``, ``id_col`` and ``ts_col``; ``base`` has
    ``availability_id`` and ``queue_base``.  Numbers follow (ts, id) order.  A
    booking without a slot gets 1.  Ranks come from ``positions``, so a slot
    with a great many new bookings is still numbered by many tasks.
    """
    numbered = positions(new, [F.col(ts_col).asc_nulls_first(), F.col(id_col).asc_nulls_first()],
                         by=["availability_id"], name="_rank")
    out = numbered.join(base, "availability_id", "left")
    q = F.when(F.col("availability_id").isNull(), F.lit(1)).otherwise(
        F.coalesce(F.col("queue_base"), F.lit(0)) + F.col("_rank"))
    return out.withColumn("queue_number", q.cast("int")).drop("_rank", "queue_base")
