"""Labels and display text shown to staff and customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.policy import DEFAULT_POLICY, Policy

# Staff dashboard labels for the work status.
STAFF_STATUS_LABELS = {
    "pending": "Pending",
    "in_progress": "In Progress",
    "done": "Done",
    "picked_up": "Picked Up",
}
# Public tracking page labels; every other value shows the confirmed label.
PUBLIC_STATUS_LABELS = {
    "in_progress": "In Progress",
    "done": "Service Complete",
    "picked_up": "Picked Up",
}
PUBLIC_DEFAULT_LABEL = "Booking Confirmed"

# English weekday names, index 0 is Sunday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Arrival advice: blocks and their opening hours.
MORNING_BLOCK = ("Morning Block", "8:00AM – 11:00AM")
AFTERNOON_BLOCK = ("Afternoon Block", "1:00PM – 4:00PM")

CURRENCY_SIGN = "₱"
SERVICE_VARIANT_SEPARATOR = " — "


def _map_lit(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def shown_status(status: Column, booking_status: Column) -> Column:
    """The work status for confirmed bookings, else the booking state."""
    return F.when(booking_status == F.lit("confirmed"),
                  F.coalesce(status, F.lit("confirmed"))).otherwise(booking_status)


def staff_label(shown: Column) -> Column:
    return F.coalesce(F.try_element_at(_map_lit(STAFF_STATUS_LABELS), shown), shown)


def public_label(shown: Column) -> Column:
    return F.coalesce(F.try_element_at(_map_lit(PUBLIC_STATUS_LABELS), shown),
                      F.lit(PUBLIC_DEFAULT_LABEL))


def weekday_name(day_of_week: Column) -> Column:
    """Name for 0 (Sunday) to 6 (Saturday); null outside that range."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(day_of_week.between(0, 6), F.get(names, day_of_week))


def money_text(amount: Column) -> Column:
    """'₱1,500.00': comma thousands separators and exactly two decimals."""
    return F.when(amount.isNotNull(),
                  F.concat(F.lit(CURRENCY_SIGN), F.format_number(amount, 2)))


def long_date_text(d: Column) -> Column:
    """'January 16, 2024'."""
    return F.date_format(d, "MMMM d, yyyy")


def service_label(service_name: Column, variant_name: Column) -> Column:
    return F.when(service_name.isNotNull(),
                  F.concat(service_name,
                           F.coalesce(F.concat(F.lit(SERVICE_VARIANT_SEPARATOR), variant_name),
                                      F.lit(""))))


def arrival_capacity(capacity: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Slot capacity used by the arrival advice; missing or zero counts as the default."""
    return F.when(capacity.isNull() | (capacity == 0),
                  F.lit(policy.arrival_default_capacity)).otherwise(capacity)


def arrival_block(queue_number: Column, capacity_used: Column) -> tuple[Column, Column]:
    """Morning for the first half of the queue (rounded up), else afternoon."""
    morning = queue_number.isNull() | (queue_number <= F.ceil(capacity_used / F.lit(2)))
    block = F.when(morning, F.lit(MORNING_BLOCK[0])).otherwise(F.lit(AFTERNOON_BLOCK[0]))
    time = F.when(morning, F.lit(MORNING_BLOCK[1])).otherwise(F.lit(AFTERNOON_BLOCK[1]))
    return block, time
