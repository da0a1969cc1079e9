"""A five-booking shop worked through by hand.

All names, emails and plates below are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

import slotwise.plans as plans
from slotwise.operators.changes import conform

NOW = dt.datetime(2024, 1, 15, 12, 0, 0)  # a Monday


def day(n):
    return (NOW + dt.timedelta(days=n)).date()


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="scenario-")
    users = [("admin", "Ada Admin", "admin@example.com", None, "admin"),
             ("staff1", "Sam Staff", "sam@example.com", None, "staff"),
             ("staff2", "Tia Staff", "tia@example.com", None, "staff"),
             ("cust1", "Carl One", "carl@example.com", "09170000001", "customer"),
             ("cust2", "Cora Two", "cora@example.com", "09170000002", "customer"),
             ("cust3", "Cy Three", "cy@example.com", "09170000003", "customer")]
    services = [("ceramic", "Ceramic Coating", D("1500.00"), 3),
                ("powder", "Powder Coating", D("800.00"), 4),
                ("detail", "Detailing", D("500.00"), 2)]
    variants = [("v-c1", "ceramic", "Underbone", D("1500.00"), 2),
                ("v-c2", "ceramic", "Standard", D("2500.00"), 3),
                ("v-c3", "ceramic", "Big Bike", D("4000.00"), 4),
                ("v-p1", "powder", "Small Mags", D("800.00"), 3),
                ("v-p2", "powder", "Medium Mags", D("1200.00"), 4),
                ("v-p3", "powder", "Large Mags", D("1800.00"), 5),
                ("v-d1", "detail", "Underbone", D("500.00"), 1),
                ("v-d2", "detail", "Standard", D("800.00"), 2),
                ("v-d3", "detail", "Big Bike", D("1200.00"), 3)]
    slots = [(f"{s}-{n}", s, day(n), 3, True) for s, *_ in services for n in range(1, 31)
             if day(n).weekday() < 5]
    closed = [("cl-sun", "recurring", 0, None), ("cl-sat", "recurring", 6, None)]
    bookings = [
        ("bk1", "cust1", "ceramic", "v-c1", None, "ABC123", 1, "pending", NOW - dt.timedelta(days=2)),
        ("bk2", "cust2", "powder", "v-p1", None, "XYZ789", 2, "in_progress",
         NOW - dt.timedelta(days=1)),
        ("bk3", None, "detail", "v-d2", f"powder-1", "WALK001", 1, "pending", NOW),
        ("bk4", "cust1", "ceramic", "v-c2", f"ceramic-14", "DONE123", 1, "done",
         NOW - dt.timedelta(days=8)),
        ("bk5", "cust2", "powder", "v-p2", f"detail-7", "PEND456", 1, "pending",
         NOW - dt.timedelta(days=1)),
    ]
    payments = [("p1", "bk1", D("1500.00"), D("1500.00"), D("0.00"), "paid"),
                ("p2", "bk2", D("800.00"), D("400.00"), D("400.00"), "paid"),
                ("p3", "bk3", D("800.00"), D("800.00"), D("0.00"), "paid"),
                ("p4", "bk4", D("2500.00"), D("2500.00"), D("0.00"), "paid"),
                ("p5", "bk5", D("1200.00"), D("0.00"), D("1200.00"), "unpaid")]
    logs = [("l1", "bk1", "confirmed", None, NOW - dt.timedelta(days=2)),
            ("l2", "bk2", "confirmed", None, NOW - dt.timedelta(days=1)),
            ("l3", "bk2", "in_progress", "staff1", NOW - dt.timedelta(hours=20)),
            ("l4", "bk3", "confirmed", "staff1", NOW),
            ("l5", "bk4", "confirmed", None, NOW - dt.timedelta(days=8)),
            ("l6", "bk4", "in_progress", "staff1", NOW - dt.timedelta(days=1)),
            ("l7", "bk4", "done", "staff2", NOW - dt.timedelta(hours=3)),
            ("l8", "bk5", "confirmed", None, NOW - dt.timedelta(days=1))]
    frames = {
        "users": (users, "id string, name string, email string, phone string, role string"),
        "services": ([(i, n, p, h, True, NOW) for i, n, p, h in services],
                     "id string, name string, price decimal(10,2), duration_hours int, "
                     "is_active boolean, created_at timestamp_ntz"),
        "service_variants": ([(i, s, n, p, h, True) for i, s, n, p, h in variants],
                             "id string, service_id string, name string, price decimal(10,2), "
                             "duration_hours int, is_active boolean"),
        "availability": (slots, "id string, service_id string, date date, capacity int, "
                                "is_open boolean"),
        "closed_dates": (closed, "id string, type string, day_of_week int, date date"),
        "bookings": ([(i, u, s, v, a, c, q, st, "confirmed", c, ca)
                      for i, u, s, v, a, c, q, st, ca in bookings],
                     "id string, user_id string, service_id string, variant_id string, "
                     "availability_id string, reference_code string, queue_number int, "
                     "status string, booking_status string, motorcycle_plate string, "
                     "created_at timestamp_ntz"),
        "payments": ([(i, b, a, p, r, st, NOW) for i, b, a, p, r, st in payments],
                     "id string, booking_id string, amount decimal(10,2), "
                     "amount_paid decimal(10,2), remaining_balance decimal(10,2), status string, "
                     "created_at timestamp_ntz"),
        "booking_status_logs": (logs, "id string, booking_id string, status string, "
                                      "changed_by string, created_at timestamp_ntz"),
        "audit_logs": ([(f"a{i}", "admin", "seeded", NOW) for i in range(13)],
                       "id string, user_id string, action string, created_at timestamp_ntz"),
    }
    for name, (rows, ddl) in frames.items():
        conform(spark.createDataFrame(rows, ddl), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_row_counts(spark, shop):
    got = {r.table_name: r.row_count for r in plans.table_row_counts(spark, shop).collect()}
    assert got == {"users": 6, "services": 3, "service_variants": 9, "availability": 66,
                   "bookings": 5, "booking_status_logs": 8, "payments": 5, "audit_logs": 13}


def test_bookable_dates(spark, shop):
    rows = plans.publish_bookable_dates(spark, shop).collect()
    assert len(rows) == 66
    two_left = sorted((r.service_id, r.date) for r in rows if r.remaining == 2)
    assert two_left == [("ceramic", day(14)), ("detail", day(7)), ("powder", day(1))]
    assert all(r.remaining == 3 for r in rows if r.remaining != 2)


def test_nothing_today(spark, shop):
    assert plans.todays_bookings(spark, shop).count() == 0
    assert plans.daily_stats(spark, shop).where("day = date'2024-01-15'").count() == 0


def test_alert_feed(spark, shop):
    got = sorted((r.list, r.reference_code) for r in plans.alert_feed(spark, shop).collect())
    assert got == [("awaiting_pickup", "DONE123"), ("new_today", "WALK001")]


def test_upcoming(spark, shop):
    rows = plans.upcoming_bookings(spark, shop).orderBy("position").collect()
    assert [r.booking_id for r in rows] == ["bk3", "bk5", "bk4"]
    assert {(r.total, r.total_pages) for r in rows} == {(3, 1)}


def test_payment_totals(spark, shop):
    got = {r.scope: (r.total_paid, r.total_outstanding)
           for r in plans.payment_totals(spark, shop).collect()}
    assert got["all"] == (D("5200.00"), D("1600.00"))


def test_customer_history_and_last_booking(spark, shop):
    hist = sorted((r.user_id, r.reference_code)
                  for r in plans.customer_history(spark, shop).collect())
    assert hist == [("cust1", "DONE123"), ("cust2", "PEND456")]
    last = {r.user_id: r.booking_id for r in plans.last_booking_per_customer(spark, shop).collect()}
    assert last == {"cust1": "bk1", "cust2": "bk2"}


def test_staff_in_progress(spark, shop):
    rows = plans.staff_in_progress(spark, shop).collect()
    assert [(r.staff_id, r.reference_code) for r in rows] == [("staff1", "XYZ789")]


def test_started_by_flags_another_finisher(spark, shop):
    got = {r.booking_id: (r.started_by, r.finished_by, r.finished_by_other)
           for r in plans.started_by(spark, shop).collect()}
    assert got == {"bk2": ("staff1", None, None), "bk4": ("staff1", "staff2", True)}
