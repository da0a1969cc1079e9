"""The nightly run, the backtest of abuse rules, the demand forecast and the export for analysts."""

import datetime as dt
import hashlib
import hmac
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from slotwise import plans
from slotwise.operators import capacity, changes
from slotwise.operators import forecast as fc
from slotwise.sources import Tables

SCALES = ["sf0.001", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_nightly_run(spark, scale):
    t, out = Tables(spark, folder(scale)), tempfile.mkdtemp(prefix="nightly-")
    got = plans.nightly_update(spark, folder(scale), output_dir=out)
    bookings, slots = (spark.read.parquet(f"{out}/tables/{n}") for n in ("bookings", "availability"))
    listed = capacity.bookable_dates(slots, bookings, t.closed_dates)
    columns = ["service_id", "date", "capacity", "booked", "remaining"]
    rows = Counter(map(tuple, got.select(columns).collect()))
    assert rows == Counter(map(tuple, listed.select(columns).collect())) and got.where("is_new").count() > 0
    confirmed = {r.booking_id for r in plans.payment_confirmation_batch(spark, folder(scale)).where("verdict = 'confirmed'").collect()}
    due = {r.booking_id for r in plans.expiry_sweep(spark, folder(scale)).collect()}
    assert {r.booking_id for r in spark.read.parquet(f"{out}/appends/abandon_events").collect()} == due - confirmed
    again = changes.nightly_update({
        "payment_events": t.payment_events, "payments": spark.read.parquet(f"{out}/tables/payments").drop("month"),
        "bookings": bookings.drop("month"), "services": t.services, "availability": slots, "closed_dates": t.closed_dates}).verdicts
    assert Counter(map(tuple, again.select(columns).collect())) == rows and again.where("is_new").count() == 0


def test_nightly_changes_join_each_table_once(spark):
    at = dt.datetime(2024, 1, 15)
    events, payments, bookings = (changes.conform(spark.createDataFrame([row], columns), name) for name, row, columns in (
        ("payment_events", (1, at, "p", "PAID"), "command_id bigint, ts timestamp_ntz, external_id string, status string"),
        ("payments", ("p", "b", "unpaid"), "id string, booking_id string, status string"),
        ("bookings", ("b", "locked"), "id string, booking_status string")))
    paid = changes.confirm_payments(events, payments, bookings)
    assert [r.booking_status for r in paid.tables["bookings"].collect()] == ["confirmed"]
    assert [r.status for r in paid.tables["payments"].collect()] == ["paid"]
    for name in ("bookings", "payments"):
        assert str(paid.tables[name]._jdf.queryExecution().optimizedPlan()).count("Join ") == 1
    swept = changes.expire_holds(bookings).tables["bookings"]
    assert "Join " not in str(swept._jdf.queryExecution().optimizedPlan())


def model_backtest(events, bookings, limit, window, block):
    keyed, blocks = defaultdict(list), defaultdict(list)
    for e in {e.command_id: e for e in events}.values():
        for key in (("ip", e.ip_address), ("user", e.user_id)):
            if key[1] is not None:
                keyed[key].append((e.ts, e.command_id))
    for key, strikes in keyed.items():
        opened, n = None, 0
        for ts, _ in sorted(strikes):
            if opened is None or ts - opened >= dt.timedelta(minutes=window):
                opened, n = ts, 0
            n += 1
            if n >= limit:
                blocks[key].append(ts)
    refused = [b for b in bookings if not b.is_walkin and b.created_at and any(
        at <= b.created_at < at + dt.timedelta(minutes=block)
        for key in (("ip", b.ip_address), ("user", b.user_id)) for at in blocks.get(key, ()))]
    lost = [b for b in refused if b.booking_status == "confirmed"]
    return (limit, window, block, sum(map(len, blocks.values())), len(refused),
            sum(b.booking_status == "expired" for b in refused), len(lost), len({b.user_id for b in lost} - {None}))


@pytest.mark.parametrize("scale", SCALES)
def test_abuse_rules_on_past_holds(spark, scale):
    t = Tables(spark, folder(scale))
    events, bookings = t.abandon_events.collect(), t.bookings.collect()
    got = [tuple(r) for r in plans.abuse_policy_backtest(spark, folder(scale)).collect()]
    assert len(got) == 12 and all(r == model_backtest(events, bookings, *r[:3]) for r in got)


def test_forecast_beats_the_mean_and_knows_no_later_bookings(spark):
    cutoff, t = dt.date(2023, 12, 18), Tables(spark, folder("sf0.1"))
    got = plans.demand_forecast(spark, folder("sf0.1")).collect()
    slots = {a.id: a for a in t.availability.collect()}
    booked = [b for b in t.bookings.where("booking_status = 'confirmed'").collect() if b.availability_id in slots]
    early = [b for b in booked if b.created_at and b.created_at < dt.datetime(2023, 12, 18)]
    known, actual = (Counter(b.availability_id for b in some) for some in (early, booked))
    coming = {k for k, a in slots.items() if cutoff <= a.date < cutoff + dt.timedelta(28)}
    assert {r.availability_id: (r.known, r.actual) for r in got} == {k: (known[k], actual[k]) for k in coming}
    past = defaultdict(list)
    for a in slots.values():
        if a.date < cutoff:
            past[a.service_id].append(known[a.id])
    plain = sum((sum(p := past[r.service_id]) / max(len(p), 1) - r.actual) ** 2 for r in got)
    assert sum((r.expected - r.actual) ** 2 for r in got) < plain and all(r.expected >= r.known for r in got)
    before = fc.demand_forecast(t.availability, t.bookings.where("created_at < '2023-12-18'"), cutoff).collect()
    assert {r.availability_id: r.expected for r in before} == pytest.approx({r.availability_id: r.expected for r in got})
    nothing = fc.demand_forecast(t.availability, t.bookings.limit(0), cutoff)
    assert nothing.where("expected = 0").count() == len(got)


def test_export_for_analysts(spark):
    out, t = tempfile.mkdtemp(prefix="export-"), Tables(spark, folder("odd"))
    secret = "made up for this test"
    got = {r.booking_code: r for r in plans.anonymized_export(spark, folder("odd"), secret, out).collect()}

    def code(kind, value):
        key = hashlib.sha256(secret.encode()).digest()
        return hmac.new(key, f"{kind}:{value}".encode(), "sha256").hexdigest() if value else None

    bookings = t.bookings.collect()
    assert len(got) == len(bookings)
    for b in bookings:
        r = got[code("booking", b.id)]
        plate = "".join(c for c in (b.motorcycle_plate or "").upper() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
        assert (r.user_code, r.email_code, r.plate_code, r.ip_code) == (
            code("user", b.user_id), code("email", (b.guest_email or "").strip().lower()), code("plate", plate), code("ip", b.ip_address))
    for name in ("users", "payments", "booking_status_logs", "audit_logs"):
        assert spark.read.parquet(f"{out}/{name}").count() == t.get(name).count()
    stored = spark.read.parquet(f"{out}/payments").join(spark.read.parquet(f"{out}/bookings"), "booking_code").count()
    assert stored == t.payments.join(t.bookings, t.payments.booking_id == t.bookings.id).count()
    others = {r.booking_code for r in plans.anonymized_export(spark, folder("odd"), "another").collect()}
    assert not others & got.keys()
