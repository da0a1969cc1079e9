"""Business constants of the booking system, gathered in one place.

Every operator that depends on one of these takes a ``policy`` argument, so a
deployment with different rules passes its own ``Policy`` instead of editing code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    # Snapshot time used when a job is not given one explicitly.
    as_of: _dt.datetime = _dt.datetime(2024, 1, 15, 12, 0, 0)
    # A hold (booking_status 'locked') lives this long before it may expire.
    hold_minutes: int = 10
    # Abuse counters: strikes counted per key in a fixed window opened by the first strike.
    strike_window_minutes: int = 60
    # Strike number that triggers a warning, and the first one that blocks.
    warn_strike: int = 2
    block_strike: int = 3
    # How long each blocking strike blocks its key.
    block_minutes: int = 120
    # Expired holds older than this are purged.
    purge_after_days: int = 30
    # Booking states that take a place in a slot (holds and confirmed bookings).
    occupying_states: tuple[str, ...] = ("locked", "confirmed")
    # Slot generation: horizon in days, default capacity.
    slot_horizon_days: int = 30
    default_capacity: int = 3
    # Capacity checks: staffed hours per day and the capacity one staff member can cover.
    max_daily_hours: int = 9
    single_staff_capacity: int = 3
    # Staff work lists are split into pages of this size.
    page_size: int = 5
    # Admin lists show this many newest rows.
    admin_list_size: int = 100
    # Capacity assumed by the arrival advice when a slot has none.
    arrival_default_capacity: int = 10
    # Reference code prefixes and the number of characters after them.
    online_code_prefix: str = "HRC-"
    walkin_code_prefix: str = "WI-"
    code_length: int = 8
    # Roles that count as staff.
    staff_roles: tuple[str, ...] = ("admin", "staff")
    # Booking work statuses in their only allowed order.
    status_sequence: tuple[str, ...] = ("pending", "in_progress", "done", "picked_up")
    # Statuses an admin may set directly.
    admin_statuses: tuple[str, ...] = ("pending", "in_progress", "done", "picked_up", "cancelled")
    # Share of the price paid by any invoice type other than 'full'.
    partial_share: str = "0.5"
    extra: dict = field(default_factory=dict)

    @property
    def today(self) -> _dt.date:
        return self.as_of.date()


DEFAULT_POLICY = Policy()
