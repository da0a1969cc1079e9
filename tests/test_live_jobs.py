"""Jobs that follow changes as they arrive: keyed tables, hold expiry and alert counts."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotwise import plans
from slotwise.sources import Tables
from slotwise.streaming.holds import live_hold_expiry
from slotwise.streaming.keyed import KeyedTable, covering
from slotwise.streaming.status_changes import alert_counts_from_changes


def tables(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def feed(df, name, n_parts, seed):
    """The rows in files that land in a random order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    df.withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n_parts))).repartition(n_parts, "part").drop(
        "part").write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_tables_cover_every_batch_once():
    for n in range(1500):
        parts = covering(n)
        assert [i for size, first in parts for i in range(first, first + size)] == list(range(n))
        assert all(first % size == 0 for size, first in parts)
        assert max(Counter(size for size, _ in parts).values(), default=0) <= 7


def test_keyed_table_equals_a_dictionary(spark):
    rnd, want = random.Random(1), {}
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ("key",), "key string, at int, value int", ("at",), 4)
    for batch in range(10):
        new = {f"k{rnd.randint(0, 15)}": (rnd.randint(0, 9), rnd.randint(0, 99)) for _ in range(0 if batch == 3 else 4)}
        df = spark.createDataFrame([(k, *v) for k, v in new.items()], table.schema)
        for _ in range(1 + (batch == 7)):  # one batch is run again
            asked = spark.createDataFrame([("k1",), ("k2",), ("k2",), ("none",)], "key string")
            assert rows(table.lookup(asked, batch)) == sorted((k, *want[k]) for k in ("k1", "k2") if k in want)
            table.update(df, batch)
        for k, v in new.items():
            if k not in want or v[0] >= want[k][0]:
                want[k] = v
    assert rows(table.before(10)) == sorted((k, *v) for k, v in want.items())


def expected_expiry(bookings, as_of):
    return sorted(((b.id, b.user_id, b.ip_address, b.expires_at,
                    b.expires_at.replace(second=0, microsecond=0) + dt.timedelta(minutes=1))
                   for b in bookings if b.booking_status == "locked" and b.expires_at
                   and b.expires_at.replace(second=0, microsecond=0) + dt.timedelta(minutes=1) <= as_of), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holds_expire_once_whatever_their_order_of_arrival(spark, scale):
    bookings, as_of = Tables(spark, tables(scale)).bookings, dt.datetime(2024, 1, 15, 12)
    want = expected_expiry(bookings.collect(), as_of)
    sweep = plans.expiry_sweep(spark, tables(scale))
    assert {w[0] for w in want} == {r.booking_id for r in sweep.collect()}
    assert rows(live_hold_expiry(spark, tables(scale))) == want
    run, folder = tempfile.mkdtemp(prefix="run-"), feed(bookings, "bookings", 3, 5)
    early = dt.datetime(2023, 10, 1, 9, 30)
    assert rows(live_hold_expiry(spark, tables(scale), early, run, folder, 1)) == expected_expiry(bookings.collect(), early)
    for _ in range(2):  # a restart expires nothing again
        assert rows(live_hold_expiry(spark, tables(scale), as_of, run, folder)) == want
    events = spark.read.parquet(f"{run}/abandon_events")
    assert events.count() == events.select("booking_id").distinct().count() == len(want)


def test_late_and_settled_holds(spark):
    schema = Tables(spark, tables("sf0.001")).bookings.schema
    folder, run, noon = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="run-"), dt.datetime(2024, 1, 1, 12)

    def arrive(n, *found):
        data = [tuple({"id": i, "booking_status": s, "expires_at": e, "updated_at": u}.get(f) for f in schema.names)
                for i, s, e, u in found]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/bookings-{n}.parquet")

    def expired(minute):
        got = live_hold_expiry(spark, tables("sf0.001"), noon + dt.timedelta(minutes=minute), run, folder)
        return [(r.booking_id, (r.swept_at - noon).total_seconds() / 60) for r in sorted(got.collect())]

    at = [noon + dt.timedelta(minutes=m) for m in range(10)]
    arrive(0, ("a", "locked", at[1], at[0]), ("b", "locked", at[3], at[0]), ("c", "locked", None, at[0]))
    assert expired(1) == [] and expired(2) == [("a", 2)]
    arrive(1, ("b", "confirmed", at[3], at[2]), ("d", "locked", at[0], None), ("a", "locked", at[1], at[0]))
    assert expired(9) == [("a", 2), ("d", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_counts_follow_changes_in_any_order(spark, scale):
    t = Tables(spark, tables(scale))
    status, last = {b.id: b.status for b in t.bookings.collect()}, {}
    for log in t.booking_status_logs.collect():
        key = (log.created_at is not None, log.created_at, log.id)
        if log.status in ("in_progress", "done", "picked_up") and key > last.get(log.booking_id, (False,)):
            last[log.booking_id] = key
            status[log.booking_id] = log.status
    slots, want = {a.id: a.date for a in t.availability.collect()}, Counter()
    for b in t.bookings.collect():
        day = slots.get(b.availability_id) if b.availability_id else b.created_at and b.created_at.date()
        if b.booking_status == "confirmed" and day:
            want[day] += status[b.id] in ("pending", "done")
    assert dict(rows(alert_counts_from_changes(spark, tables(scale)))) == want
    run, folder = tempfile.mkdtemp(prefix="run-"), feed(t.booking_status_logs, "booking_status_logs", 3, 8)
    for _ in range(2):
        got = alert_counts_from_changes(spark, tables(scale), run, folder, 1)
        assert dict(rows(got)) == want
    assert spark.read.parquet(f"{run}/changes").where("change < 0").count() > 0
