"""Boundary cases of the booking rules, on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

from slotwise.operators import abuse, admin, capacity, changes, quality, reports
from slotwise.operators.changes import conform

AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)
TODAY = AS_OF.date()


def table(spark, name, rows, ddl):
    return conform(spark.createDataFrame(rows, ddl), name)


def test_slot_dated_today_is_upcoming_but_not_bookable(spark):
    avail = table(spark, "availability", [("a0", "s1", TODAY, 3, True),
                                          ("a1", "s1", TODAY + dt.timedelta(days=1), 3, True)],
                  "id string, service_id string, date date, capacity int, is_open boolean")
    b = table(spark, "bookings", [("b0", "a0", "confirmed", 1), ("b1", "a1", "confirmed", 1)],
              "id string, availability_id string, booking_status string, queue_number int")
    closed = table(spark, "closed_dates", [], "id string")
    bookable = [r.availability_id for r in capacity.bookable_dates(avail, b, closed).collect()]
    assert bookable == ["a1"]
    upcoming = sorted(r.booking_id for r in reports.upcoming_bookings(b, avail).collect())
    assert upcoming == ["b0", "b1"]


def test_expiry_equal_to_as_of_is_neither_expired_nor_live(spark):
    b = table(spark, "bookings", [("h", "locked", AS_OF),
                                  ("g", "locked", AS_OF + dt.timedelta(microseconds=500))],
              "id string, booking_status string, expires_at timestamp_ntz")
    assert changes.expire_holds(b).verdicts.count() == 0
    live = {r.booking_id: (r.seconds_left, r.live) for r in reports.hold_status(b).collect()}
    assert live == {"h": (0, False), "g": (0, False)}


def blocks_for(spark, minutes):
    base = dt.datetime(2024, 1, 10, 8, 0, 0)
    ev = spark.createDataFrame(
        [(i, base + dt.timedelta(minutes=m), f"b{i}", "9.9.9.9", None)
         for i, m in enumerate(minutes)],
        "command_id bigint, ts timestamp_ntz, booking_id string, ip_address string, "
        "user_id string")
    strikes = abuse.number_strikes(abuse.keyed_abandons(ev))
    merged = abuse.merge_blocks(abuse.blocks_from_strikes(strikes)).collect()
    return [((r.blocked_from - base).seconds // 60, (r.blocked_until - base).seconds // 60)
            for r in merged]


def test_strike_windows_and_blocks(spark):
    assert blocks_for(spark, [0, 30, 59]) == [(59, 179)]
    assert blocks_for(spark, [0, 50, 70, 80]) == []
    assert blocks_for(spark, [0, 10, 20, 50]) == [(20, 170)]


def test_arrival_blocks_split_the_queue(spark):
    avail = table(spark, "availability", [("a", "s", TODAY, 3, True)],
                  "id string, service_id string, date date, capacity int, is_open boolean")
    b = table(spark, "bookings", [("q2", "a", "confirmed", 2), ("q3", "a", "confirmed", 3),
                                  ("qn", None, "confirmed", None)],
              "id string, availability_id string, booking_status string, queue_number int")
    got = {r.booking_id: (r.capacity_used, r.block)
           for r in reports.arrival_blocks(b, avail).collect()}
    assert got == {"q2": (3, "Morning Block"), "q3": (3, "Afternoon Block"),
                   "qn": (10, "Morning Block")}


def test_capacity_hours_warning(spark):
    avail = table(spark, "availability",
                  [("c3", "s", TODAY + dt.timedelta(days=3), 3, True),
                   ("c4", "s", TODAY + dt.timedelta(days=3), 4, True)],
                  "id string, service_id string, date date, capacity int, is_open boolean")
    svc = table(spark, "services", [("s", "Coat", D("100.00"), 3)],
                "id string, name string, price decimal(10,2), duration_hours int")
    users = table(spark, "users", [("a", "Admin", "a@example.com", "admin"),
                                   ("b", "Staff", "b@example.com", "staff")],
                  "id string, name string, email string, role string")
    got = {r.availability_id: r.verdict
           for r in quality.validate_capacity(avail, svc, users).collect()}
    assert got == {"c3": "OK", "c4": "EXCEEDS_HOURS"}


def test_down_payment_and_repricing(spark):
    b = table(spark, "bookings", [("b1", "locked", "s1", None), ("b2", "confirmed", "s1", "v1")],
              "id string, booking_status string, service_id string, variant_id string")
    svc = table(spark, "services", [("s1", "Coat", D("100.01"))],
                "id string, name string, price decimal(10,2)")
    var = table(spark, "service_variants", [("v1", "s1", "Big", D("1500.00")),
                                            ("v2", "s1", "Small", D("800.00"))],
                "id string, service_id string, name string, price decimal(10,2)")
    req = spark.createDataFrame([("r", "b1", "downpayment")],
                                "request_id string, booking_id string, payment_type string")
    inv = changes.create_invoices(b, svc, var, req).verdicts.first()
    assert (inv.amount_paid, inv.remaining_balance) == (D("50.01"), D("50.00"))
    pay = table(spark, "payments", [("p", "b2", D("1500.00"), D("1500.00"), dt.datetime(2024, 1, 1))],
                "id string, booking_id string, amount decimal(10,2), amount_paid decimal(10,2), "
                "created_at timestamp_ntz")
    cmd = spark.createDataFrame([("b2", "v2")], "booking_id string, variant_id string")
    r = changes.reprice_variants(b, var, pay, cmd).verdicts.first()
    assert (r.remaining_balance, r.is_fully_paid, r.refund) == (D("0.00"), True, D("700.00"))


def test_pending_to_done_is_refused_for_staff_but_not_for_admins(spark):
    b = table(spark, "bookings", [("b", "confirmed", "pending")],
              "id string, booking_status string, status string")
    step = spark.createDataFrame([("c", "b", "done", "staff", AS_OF)],
                                 "command_id string, booking_id string, target string, "
                                 "actor_id string, ts timestamp_ntz")
    assert changes.advance_status(b, step).verdicts.first().reason == "invalid_transition"
    over = spark.createDataFrame([(1, AS_OF, "b", "done", "admin")],
                                 "command_id long, ts timestamp_ntz, booking_id string, "
                                 "status string, actor_id string")
    assert admin.override_status(b, over).verdicts.first().accepted is True
