"""New dates for stranded bookings against a booking-by-booking model, and the messages about them."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from slotwise import plans
from slotwise.operators.rebooking import rebook_stranded
from slotwise.sources import Tables
from slotwise.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 1, 15, 12)


def tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def last(value):
    """Sorts nulls last."""
    return value is None, value


def one_by_one(bookings, availability, closed_dates):
    """Each stranded booking in turn takes a place in the earliest later slot that has one."""
    held = Counter(b.availability_id for b in bookings if b.booking_status in ("locked", "confirmed"))
    dates = {c.date for c in closed_dates if c.type == "specific"}
    days = {c.day_of_week for c in closed_dates if c.type == "recurring"}
    future = {a.id: a for a in availability if a.date > AS_OF.date()}
    served = {i for i, a in future.items() if a.is_open and a.date not in dates and a.date.isoweekday() % 7 not in days}
    queues = defaultdict(list)
    for b in bookings:
        if b.availability_id in future and b.booking_status == "confirmed" and b.status not in ("cancelled", "picked_up"):
            queues[b.availability_id].append((last(b.queue_number), last(b.created_at), b.id, b.service_id))
    stranded = []
    for slot, queue in queues.items():
        queue.sort()
        excess = held[slot] - future[slot].capacity
        hit = queue if slot not in served else queue[max(0, len(queue) - excess):] if excess > 0 else []
        stranded += [(future[slot].date, *b, "overbooked" if slot in served else "closed") for b in hit]
    free = {i: future[i].capacity - held[i] for i in served}
    out = []
    for date, _, _, booking, service, reason in sorted(stranded, key=lambda s: s[:4]):
        places = [(future[i].date, i) for i, n in free.items()
                  if n > 0 and service and future[i].service_id == service and future[i].date > date]
        day, slot = min(places, default=(None, None))
        if slot:
            free[slot] -= 1
        out.append((booking, service, date, reason, slot, day))
    return sorted(out)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_new_dates_of_tables(spark, scale):
    t = Tables(spark, tables(scale))
    want = one_by_one(t.bookings.collect(), t.availability.collect(), t.closed_dates.collect())
    assert rows(plans.rebook_stranded(spark, tables(scale))) == want
    assert scale == "sf0.001" or {w[3] for w in want} == {"closed", "overbooked"}


def made_up(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


@pytest.mark.parametrize("seed", range(3))
def test_new_dates_with_one_very_large_service(spark, seed):
    rnd = random.Random(seed)
    slots = [{"id": f"a{i:04}", "service_id": rnd.choice("xxxy"), "date": AS_OF.date() + dt.timedelta(rnd.randint(-2, 60)),
              "capacity": rnd.randint(0, 4), "is_open": rnd.choice([True, True, True, False, None])} for i in range(400)]
    bookings = [{"id": f"b{i:05}", "service_id": rnd.choice(["x"] * 8 + ["y", None]),
                 "availability_id": rnd.choice(slots)["id"] if rnd.random() < 0.95 else None,
                 "queue_number": rnd.choice([None, 1, 2, 3]), "created_at": rnd.choice([None, AS_OF]),
                 "booking_status": rnd.choice(["confirmed"] * 5 + ["locked", "expired"]),
                 "status": rnd.choice(["pending", "done", None, "cancelled"])} for i in range(900)]
    frames = [made_up(spark, n, r) for n, r in (("bookings", bookings), ("availability", slots), (
        "closed_dates", [{"id": "c", "type": "recurring", "day_of_week": 0}]))]
    want = one_by_one(*[f.collect() for f in frames])
    assert rows(rebook_stranded(*frames, AS_OF).verdicts) == want
    assert any(w[4] for w in want) and any(w[4] is None for w in want)


def test_moves_and_audit_rows_are_written(spark):
    out = tempfile.mkdtemp(prefix="rebook-")
    moved = {r.booking_id: r for r in plans.rebook_stranded(spark, tables("sf0.01"), output_dir=out).collect() if r.new_date}
    before = {r.id: r for r in Tables(spark, tables("sf0.01")).bookings.collect()}
    after = {r.id: r for r in spark.read.parquet(f"{out}/tables/bookings").collect()}
    assert before.keys() == after.keys()
    for i, b in after.items():
        assert b.availability_id == (moved[i].new_availability_id if i in moved else before[i].availability_id)
        assert b.queue_number == before[i].queue_number
    audits = spark.read.parquet(f"{out}/appends/audit_logs").collect()
    assert len(audits) == len({(m.service_id, m.old_date, m.new_date) for m in moved.values()}) > 0
    assert {a.action for a in audits} == {"Bulk reschedule"} and len({a.id for a in audits}) == len(audits)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_desk_messages(spark, scale):
    t = Tables(spark, tables(scale))
    bookings = {b.id: b for b in t.bookings.collect()}
    slots, names = {a.id: a.date for a in t.availability.collect()}, {s.id: s.name for s in t.services.collect()}

    def message(b, kind, new_date):
        return (b.id, kind, b.guest_email, b.guest_name, b.reference_code, b.queue_number, names.get(b.service_id),
                slots.get(b.availability_id), new_date)

    want = [message(b, "walkin_confirmed", None) for b in bookings.values()
            if b.guest_email and b.is_walkin and (b.reference_code or "").startswith("WI-")]
    want += [message(bookings[r[0]], "rescheduled", r[5]) for r in rows(plans.rebook_stranded(spark, tables(scale)))
             if r[5] and bookings[r[0]].guest_email]
    out = tempfile.mkdtemp(prefix="outbox-")
    for _ in range(2):  # the second run appends nothing
        got = plans.desk_messages(spark, tables(scale), output_dir=out)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
        assert spark.read.parquet(out).count() == len(want) > 0
