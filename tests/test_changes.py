"""Table changes on small made-up snapshots, against sequential models."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.operators import admin, changes
from slotwise.operators.changes import conform

T0 = dt.datetime(2024, 1, 15, 9, 0, 0)


def bookings_df(spark, rows):
    """rows: (id, booking_status, status, availability_id, queue_number, expires_at)."""
    df = spark.createDataFrame(rows, "id string, booking_status string, status string, "
                                     "availability_id string, queue_number int, "
                                     "expires_at timestamp_ntz")
    return conform(df, "bookings")


def model_steps(statuses, commands):
    seq = ["pending", "in_progress", "done", "picked_up"]
    current = {b: "pending" for b in statuses}
    out = {}
    for cmd, b, target, ts in sorted(commands, key=lambda c: (c[3], c[0])):
        before = current.get(b, "pending")
        if b not in statuses:
            out[cmd] = (before, False, "not_found")
        elif statuses[b] != "confirmed":
            out[cmd] = (before, False, "not_confirmed")
        elif seq.index(before) + 1 < len(seq) and seq[seq.index(before) + 1] == target:
            current[b] = target
            out[cmd] = (before, True, None)
        else:
            out[cmd] = (before, False, "invalid_transition")
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["b1", "b2", "b3", "zz"]),
                          st.sampled_from(["in_progress", "done", "picked_up"]),
                          st.integers(0, 30)), max_size=25))
def test_status_steps_match_the_sequential_model(spark, raw):
    statuses = {"b1": "confirmed", "b2": "confirmed", "b3": "locked"}
    b = bookings_df(spark, [(k, v, "pending", None, None, None) for k, v in statuses.items()])
    cmds = [(f"c{i:03d}", bid, target, T0 + dt.timedelta(minutes=m))
            for i, (bid, target, m) in enumerate(raw)]
    if not cmds:
        return
    cdf = spark.createDataFrame([(c, bid, t, "staff-1", ts) for c, bid, t, ts in cmds],
                                "command_id string, booking_id string, target string, "
                                "actor_id string, ts timestamp_ntz")
    got = {r.command_id: (r.status_before, r.accepted, r.reason)
           for r in changes.advance_status(b, cdf).verdicts.collect()}
    assert got == model_steps(statuses, cmds)


def test_release_accepts_only_the_first_release_of_a_locked_hold(spark):
    b = bookings_df(spark, [("h1", "locked", "pending", None, None, None),
                            ("h2", "confirmed", "pending", None, None, None),
                            ("h3", None, "pending", None, None, None)])
    cmds = spark.createDataFrame(
        [(1, T0, "h1"), (2, T0 + dt.timedelta(minutes=1), "h1"), (3, T0, "h2"), (4, T0, "nope"),
         (5, T0, "h3"), (1, T0, "h1")], "command_id long, ts timestamp_ntz, booking_id string")
    res = changes.release_holds(b, cmds)
    got = {r.command_id: (r.accepted, r.reason) for r in res.verdicts.collect()}
    assert got == {1: (True, None), 2: (False, "not_locked"), 3: (False, "not_locked"),
                   4: (False, "not_found"), 5: (False, "not_locked")}
    new = {r.id: r.booking_status for r in res.tables["bookings"].collect()}
    assert new == {"h1": "expired", "h2": "confirmed", "h3": None}
    assert res.appends["abandon_events"].count() == 1


def test_expiry_sweep_is_idempotent(spark):
    b = bookings_df(spark, [("a", "locked", "pending", None, None, T0),
                            ("b", "locked", "pending", None, None, dt.datetime(2024, 1, 15, 12)),
                            ("c", "locked", "pending", None, None, None),
                            ("d", "confirmed", "pending", None, None, T0)])
    first = changes.expire_holds(b)
    assert [r.booking_id for r in first.verdicts.collect()] == ["a"]
    again = changes.expire_holds(first.tables["bookings"])
    assert again.verdicts.count() == 0


def test_invoices_price_full_and_half_rounded_up(spark):
    b = conform(spark.createDataFrame(
        [("b1", "locked", "s1", "v1"), ("b2", "locked", "s1", None), ("b3", "confirmed", "s1", None)],
        "id string, booking_status string, service_id string, variant_id string"), "bookings")
    s = conform(spark.createDataFrame([("s1", "Detailing", "500.01")],
                                      "id string, name string, price string"), "services")
    v = conform(spark.createDataFrame([("v1", "s1", "Big", "1200.99")],
                                      "id string, service_id string, name string, price string"),
                "service_variants")
    req = spark.createDataFrame([("r1", "b1", "full"), ("r2", "b1", "downpayment"),
                                 ("r3", "b2", None), ("r4", "b3", "full"), ("r5", "x", "full")],
                                "request_id string, booking_id string, payment_type string")
    got = {r.request_id: (r.accepted, r.reason, r.amount, r.amount_paid, r.remaining_balance)
           for r in changes.create_invoices(b, s, v, req).verdicts.collect()}
    from decimal import Decimal as D
    assert got["r1"] == (True, None, D("1200.99"), D("1200.99"), D("0.00"))
    assert got["r2"] == (True, None, D("1200.99"), D("600.50"), D("600.49"))
    assert got["r3"] == (True, None, D("500.01"), D("250.01"), D("250.00"))
    assert got["r4"][:2] == (False, "not_locked") and got["r5"][:2] == (False, "not_found")


def test_staff_walkins_refuse_when_full_only_today(spark):
    avail = conform(spark.createDataFrame(
        [("a-today", "s1", dt.date(2024, 1, 15), 1, True),
         ("a-later", "s1", dt.date(2024, 1, 16), 1, True),
         ("a-closed", "s1", dt.date(2024, 1, 17), 5, False)],
        "id string, service_id string, date date, capacity int, is_open boolean"), "availability")
    b = bookings_df(spark, [("x", "confirmed", "pending", "a-today", 4, None)])
    svc = conform(spark.createDataFrame([("s1", "Detailing", "500.00")],
                                        "id string, name string, price string"), "services")
    var = conform(spark.createDataFrame([], "id string, service_id string"), "service_variants")
    cmds = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), "s1", None, d, "staff-1")
         for i, d in enumerate([dt.date(2024, 1, 15), dt.date(2024, 1, 16),
                                dt.date(2024, 1, 16), dt.date(2024, 1, 17),
                                dt.date(2024, 1, 18)])],
        "command_id long, ts timestamp_ntz, service_id string, variant_id string, date date, "
        "actor_id string")
    res = admin.staff_walkins(avail, b, svc, var, cmds)
    got = {r.command_id: (r.accepted, r.reason, r.queue_number) for r in res.verdicts.collect()}
    assert got == {0: (False, "full", None), 1: (True, None, 1), 2: (True, None, 2),
                   3: (False, "no_slot", None), 4: (False, "no_slot", None)}
    assert res.appends["payments"].where(F.col("is_fully_paid")).count() == 2
    assert res.appends["booking_status_logs"].count() == 2


def test_admin_walkins_count_holds_on_any_date(spark):
    avail = conform(spark.createDataFrame(
        [("a1", "s1", dt.date(2024, 2, 1), 2, True)],
        "id string, service_id string, date date, capacity int, is_open boolean"), "availability")
    b = bookings_df(spark, [("h", "locked", "pending", "a1", 7, None)])
    cmds = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), "s1", None,
                                   dt.date(2024, 2, 1), "admin") for i in range(3)],
                                 "command_id long, ts timestamp_ntz, service_id string, "
                                 "variant_id string, date date, actor_id string")
    res = admin.admin_walkins(avail, b, cmds)
    got = {r.command_id: (r.accepted, r.queue_number) for r in res.verdicts.collect()}
    assert got == {0: (True, 8), 1: (False, None), 2: (False, None)}
    codes = [r.reference_code for r in res.verdicts.where("accepted").collect()]
    assert all(c.startswith("WI-") and len(c) == 12 for c in codes)


def test_override_reports_old_and_new_and_last_wins(spark):
    b = bookings_df(spark, [("b1", "confirmed", "pending", None, None, None)])
    cmds = spark.createDataFrame(
        [(1, T0, "b1", "done", "adm"), (2, T0 + dt.timedelta(minutes=1), "b1", "cancelled", "adm"),
         (3, T0 + dt.timedelta(minutes=2), "b1", "bogus", "adm"),
         (4, T0, "nope", "done", "adm")],
        "command_id long, ts timestamp_ntz, booking_id string, status string, actor_id string")
    res = admin.override_status(b, cmds)
    got = {r.command_id: (r.accepted, r.reason, r.old_status, r.new_status)
           for r in res.verdicts.collect()}
    assert got == {1: (True, None, "pending", "done"), 2: (True, None, "done", "cancelled"),
                   3: (False, "invalid_status", None, None), 4: (False, "not_found", None, None)}
    assert res.tables["bookings"].first().status == "cancelled"
    assert res.appends["audit_logs"].count() == 2


def test_reschedule_moves_whole_groups_that_fit(spark):
    avail = conform(spark.createDataFrame(
        [("old", "s1", dt.date(2024, 2, 1), 5, True), ("new", "s1", dt.date(2024, 2, 8), 3, True)],
        "id string, service_id string, date date, capacity int, is_open boolean"), "availability")
    b = bookings_df(spark, [("b1", "confirmed", "pending", "old", 1, None),
                            ("b2", "confirmed", "done", "old", 2, None),
                            ("b3", "confirmed", "picked_up", "old", 3, None),
                            ("b4", "confirmed", "pending", "old", 4, None),
                            ("b5", "confirmed", "pending", "old", 5, None)])
    users = conform(spark.createDataFrame([], "id string"), "users")
    cmds = spark.createDataFrame(
        [(1, T0, ["b1", "b2", "b3"], "s1", dt.date(2024, 2, 8), "adm"),
         (2, T0 + dt.timedelta(minutes=1), ["b4", "b5"], "s1", dt.date(2024, 2, 8), "adm"),
         (3, T0 + dt.timedelta(minutes=2), ["b4"], "s1", dt.date(2024, 2, 9), "adm")],
        "command_id long, ts timestamp_ntz, booking_ids array<string>, service_id string, "
        "new_date date, actor_id string")
    res = admin.bulk_reschedule(b, avail, users, cmds)
    got = {r.command_id: (r.accepted, r.reason, r.requested, r.eligible, r.moved)
           for r in res.verdicts.collect()}
    assert got == {1: (True, None, 3, 2, 2), 2: (False, "does_not_fit", 2, 2, 0),
                   3: (False, "no_slot", 1, 1, 0)}
    moved = {r.id: r.availability_id for r in res.tables["bookings"].collect()}
    assert moved["b1"] == "new" and moved["b2"] == "new" and moved["b3"] == "old"


def test_closures_keep_valid_shapes_and_remove_by_id(spark):
    closed = conform(spark.createDataFrame([("c1", "specific", None, dt.date(2024, 1, 1))],
                                           "id string, type string, day_of_week int, date date"),
                     "closed_dates")
    cmds = spark.createDataFrame(
        [(1, T0, "add", None, "recurring", 0, dt.date(2024, 3, 3), "Sundays"),
         (2, T0, "add", None, "recurring", 9, None, None),
         (3, T0, "add", None, "specific", 2, dt.date(2024, 3, 4), None),
         (4, T0, "remove", "c1", None, None, None, None),
         (5, T0, "remove", "zz", None, None, None, None)],
        "command_id long, ts timestamp_ntz, op string, closure_id string, type string, "
        "day_of_week int, date date, closure_reason string")
    res = admin.apply_closures(closed, cmds)
    got = {r.command_id: (r.accepted, r.reason) for r in res.verdicts.collect()}
    assert got == {1: (True, None), 2: (False, "invalid_shape"), 3: (True, None),
                   4: (True, None), 5: (False, "not_found")}
    rows = {(r.type, r.day_of_week, r.date) for r in res.tables["closed_dates"].collect()}
    assert rows == {("recurring", 0, None), ("specific", None, dt.date(2024, 3, 4))}


def test_users_get_lower_case_emails_and_conflicts_are_refused(spark):
    users = conform(spark.createDataFrame(
        [("u1", "Ana Cruz", "ana@example.com", "09171234567", "customer")],
        "id string, name string, email string, phone string, role string"), "users")
    # Made-up accounts for the test.
    cmds = spark.createDataFrame(
        [(1, T0, "create", None, "Ben Reyes", " Ben@Example.com ", "09181234567", "customer"),
         (2, T0 + dt.timedelta(minutes=1), "create", None, "Ben Two", "ben@example.com",
          "09181234568", "customer"),
         (3, T0, "create", None, "Ana Again", "ANA@example.com", "09171234567", "customer"),
         (4, T0, "update", "u1", "Ana Cruz", "ana@example.com", "09170000000", None),
         (5, T0, "create", None, "X", "x@example.com", "09171234567", "customer")],
        "command_id long, ts timestamp_ntz, op string, user_id string, name string, "
        "email string, phone string, role string")
    res = admin.upsert_users(users, cmds)
    got = {r.command_id: (r.accepted, r.reason) for r in res.verdicts.collect()}
    assert got == {1: (True, None), 2: (False, "email_taken"), 3: (False, "email_taken"),
                   4: (True, None), 5: (False, "name")}
    emails = sorted(r.email for r in res.tables["users"].collect())
    assert emails == ["ana@example.com", "ben@example.com"]


def test_capacity_requests_follow_the_rule_order(spark):
    avail = conform(spark.createDataFrame(
        [("a1", "s1", dt.date(2024, 2, 1), 3, True)],
        "id string, service_id string, date date, capacity int, is_open boolean"), "availability")
    svc = conform(spark.createDataFrame([("s1", "Coat", "100.00", 4)],
                                        "id string, name string, price string, duration_hours int"),
                  "services")
    users = conform(spark.createDataFrame([("st", "Staff", "s@example.com", "staff")],
                                          "id string, name string, email string, role string"),
                    "users")
    b = bookings_df(spark, [(f"b{i}", "confirmed", "pending", "a1", i, None) for i in range(3)])
    cmds = spark.createDataFrame(
        [(1, T0, None, "s1", dt.date(2024, 2, 2), 2, None, False),
         (2, T0, None, "s1", dt.date(2024, 2, 3), 4, None, False),
         (3, T0, None, "s1", dt.date(2024, 2, 3), 4, None, True),
         (4, T0, "a1", None, None, 2, False, False),
         (5, T0, None, "s1", dt.date(2024, 1, 1), 2, None, False),
         (6, T0, None, "s1", dt.date(2024, 2, 4), 0, None, True)],
        "command_id long, ts timestamp_ntz, availability_id string, service_id string, date date, "
        "capacity int, is_open boolean, force boolean")
    res = admin.upsert_capacity(avail, svc, users, b, cmds)
    got = {r.command_id: r.verdict for r in res.verdicts.collect()}
    assert got == {1: "OK", 2: "LOW_STAFF", 3: "OK", 4: "BELOW_CONFIRMED", 5: "PAST_DATE",
                   6: "REQUIRED"}
    assert res.tables["availability"].count() == 3


def test_staff_deletion_refuses_own_and_referenced_accounts(spark):
    users = conform(spark.createDataFrame(
        [("a1", "admin"), ("s1", "staff"), ("s2", "staff"), ("c1", "customer")],
        "id string, role string"), "users")
    b = conform(spark.createDataFrame([("b1", "c1", "s1")],
                                      "id string, user_id string, updated_by string"), "bookings")
    logs = conform(spark.createDataFrame([], "id string"), "booking_status_logs")
    audits = conform(spark.createDataFrame([], "id string"), "audit_logs")
    cmds = spark.createDataFrame([(1, "a1", "a1"), (2, "s1", "a1"), (3, "s2", "a1"),
                                  (4, "c1", "a1"), (5, "zz", "a1")],
                                 "command_id long, user_id string, actor_id string")
    res = admin.delete_staff(users, b, logs, audits, cmds)
    got = {r.command_id: (r.accepted, r.reason) for r in res.verdicts.collect()}
    assert got == {1: (False, "own_account"), 2: (False, "referenced"), 3: (True, None),
                   4: (False, "not_staff"), 5: (False, "not_staff")}
    assert sorted(r.id for r in res.tables["users"].collect()) == ["a1", "c1", "s1"]
