"""Persons behind accounts and guest bookings, their returns, status histories and deliveries,
each against a plain model over the same rows."""

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from slotwise import plans
from slotwise.operators import customers, history
from slotwise.sources import Tables

SCALES = ["sf0.001", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def model_persons(users, bookings, max_shared=50):
    known = {u.id for u in users}
    records = [(f"account:{u.id}", u.email, u.phone) for u in users]
    records += [(f"guest:{b.id}", b.guest_email, b.guest_phone) for b in bookings if b.user_id not in known]
    held, leader = defaultdict(list), {key: key for key, _, _ in records}
    for key, email, phone in records:
        email, phone = (email or "").strip().lower(), re.sub("^639", "09", re.sub("[^0-9]", "", phone or ""))
        if re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email):
            held[email].append(key)
        if re.fullmatch("09[0-9]{9}", phone):
            held[phone].append(key)

    def find(key):
        while leader[key] != key:
            key = leader[key]
        return key

    for keys in held.values():
        if len(keys) <= max_shared:
            for a, b in zip(keys, keys[1:]):
                low, high = sorted((find(a), find(b)))
                leader[high] = low
    return {key: find(key) for key in leader}


@pytest.mark.parametrize("scale", SCALES)
def test_records_of_a_person_are_linked(spark, scale):
    t = Tables(spark, folder(scale))
    got = {f"{r.record_type}:{r.record_id}": r.person_id for r in plans.link_customers(spark, folder(scale)).collect()}
    assert got == model_persons(t.users.collect(), t.bookings.collect())


def test_chains_link_and_placeholders_do_not(spark):
    # Made-up contacts.
    t = Tables(spark, folder("sf0.001"))
    users = spark.createDataFrame(
        [("a", "A", " Ann@x.org ", None), ("b", "B", "b@x.org", "+63 917-000-0001"), ("c", "C", "c@", "none")]
        + [(f"p{i}", "P", f"p{i}@x.org", "0999 999 9999") for i in range(4)], "id string, name string, email string, phone string")
    guests = spark.createDataFrame([("g1", None, "ann@X.org", "09170000001"), ("g2", "gone", "c@", "none")],
                                   "id string, user_id string, guest_email string, guest_phone string")
    got = {r.record_id: r.person_id for r in customers.link_customers(users, guests, max_shared=3).collect()}
    assert got["a"] == got["b"] == got["g1"] == "account:a" and got["c"] == "account:c" and got["g2"] == "guest:g2"
    assert all(got[f"p{i}"] == f"account:p{i}" for i in range(4))
    assert customers.link_customers(t.users.limit(0), t.bookings.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_returning_customers(spark, scale):
    t = Tables(spark, folder(scale))
    users, bookings = t.users.collect(), t.bookings.collect()
    persons, slots = model_persons(users, bookings), {a.id: a.date for a in t.availability.collect()}
    visits = defaultdict(Counter)
    for b in bookings:
        day = slots.get(b.availability_id) or (b.created_at and b.created_at.date())
        if b.booking_status == "confirmed" and b.status != "cancelled" and day and day <= dt.date(2024, 1, 15):
            person = persons.get(f"account:{b.user_id}") or persons[f"guest:{b.id}"]
            visits[person][day.year * 12 + day.month - 1] += 1
    want = defaultdict(lambda: [0, 0])
    for months in visits.values():
        for month, n in months.items():
            cell = want[min(months), month - min(months)]
            cell[0] += 1
            cell[1] += n
    got = {(r.cohort.year * 12 + r.cohort.month - 1, r.months_since): r for r in plans.customer_retention(spark, folder(scale)).collect()}
    assert {k: [r.customers, r.visits] for k, r in got.items()} == want
    assert all(r.share == pytest.approx(r.customers / want[k[0], 0][0]) for k, r in got.items())


def audited_status(action):
    if action in ("walkin_created", "Walk-in booking created"):
        return "confirmed"
    if action.startswith("status_changed_to_"):
        return action.removeprefix("status_changed_to_")
    return action.split(" → ")[-1] if action.startswith("Status updated: ") and " → " in action else None


def model_history(logs, audits):
    rows, times = [], defaultdict(list)
    for r in logs:
        if r.booking_id is not None:
            rows.append((r.booking_id, r.created_at, "log", r.id, r.status, r.changed_by))
            times[r.booking_id, r.status].append(r.created_at)
    for r in audits:
        status = audited_status(r.action)
        if r.target_table == "bookings" and r.target_id is not None and status is not None and not any(
                a and r.created_at and abs(a - r.created_at) <= dt.timedelta(minutes=1) for a in times[r.target_id, status]):
            rows.append((r.target_id, r.created_at, "audit", r.id, status, r.user_id))
    rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2:4]))
    out = []
    for before, (booking, at, source, key, status, who), after in zip([None, *rows], rows, [*rows[1:], None]):
        out.append((source, key, booking, status, who, at, before[4] if before and before[0] == booking else None,
                    after[1] if after and after[0] == booking else None))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("scale", SCALES)
def test_status_history(spark, scale):
    t, out = Tables(spark, folder(scale)), os.path.join(tempfile.mkdtemp(prefix="history-"), "log")
    got = sorted((tuple(r) for r in plans.status_history(spark, folder(scale), out).collect()), key=lambda r: r[:2])
    assert got == model_history(t.booking_status_logs.collect(), t.audit_logs.collect())
    again = history.status_history(spark.read.parquet(out), t.audit_logs.where("created_at is not null"))
    assert again.where("source = 'audit'").count() == 0


def test_changes_a_minute_apart_are_the_same(spark):
    t, at = Tables(spark, folder("sf0.001")), dt.datetime(2024, 1, 1, 10, 0, 30)
    logs = spark.createDataFrame([("l", "b", "done", None, at), ("n", "b", "done", None, None)], t.booking_status_logs.schema)
    seconds = (-61, -60, -31, 0, 29, 60, 61)
    audits = spark.createDataFrame(
        [(f"a{s}", "status_changed_to_done", "bookings", "b", at + dt.timedelta(seconds=s)) for s in seconds]
        + [("null", "status_changed_to_done", "bookings", "b", None)],
        "id string, action string, target_table string, target_id string, created_at timestamp_ntz").selectExpr("*", "'u' user_id")
    got = history.status_history(logs, audits).where("source = 'audit'").collect()
    assert {r.source_id for r in got} == {"a-61", "a61", "null"}


@pytest.mark.parametrize("scale", SCALES)
def test_messages_owed_and_sent(spark, scale):
    t, out = Tables(spark, folder(scale)), os.path.join(tempfile.mkdtemp(prefix="missing-"), "outbox")
    owed, sent = defaultdict(list), defaultdict(list)
    for r in plans.notification_outbox(spark, folder(scale)).collect():
        owed[r.booking_id, r.type].append(r.recipient)
    for r in t.notifications.collect():
        if r.type in ("booking_confirmed", "in_progress", "done", "picked_up") and r.booking_id is not None:
            sent[r.booking_id, r.type].append(r)
    want, missing = {}, 0
    for key in owed.keys() | sent.keys():
        to, mails = (owed.get(key) or [None])[0], sent.get(key, [])
        right = sum(to is not None and m.email.strip().lower() == to.strip().lower() for m in mails)
        n = len(owed.get(key, []))
        outcome = ("not_owed" if not n else "missing" if not mails else "wrong_address" if not right
                   else "repeated" if len(mails) > n else "sent")
        missing += n if outcome == "missing" else 0
        want[key] = (to, n, len(mails), right, min((m.sent_at for m in mails if m.sent_at), default=None), outcome)
    for _ in range(2):  # the second run queues nothing again
        got = plans.message_delivery(spark, folder(scale), out)
        assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want
        assert spark.read.parquet(out).count() == missing
