"""Streaming jobs give the same rows as their batch forms, over several
micro-batches and across a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import pyarrow as pa

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

import slotwise.plans as plans
from slotwise.streaming.abuse import abuse_blocking
from slotwise.streaming.alerts import live_alert_counts
from slotwise.streaming.intake import hold_intake
from slotwise.streaming.payments import payment_confirmation


def tables(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def split_feed(name, scale, parts, folder, sort_col="ts"):
    """Copy a feed into ``parts`` files ordered by time, as it would land."""
    t = pq.read_table(os.path.join(tables(scale), f"{name}.parquet")).sort_by(sort_col)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        # Files are picked up in modification-time order; make it the landing order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_abuse_blocking_stream_equals_batch_over_several_batches(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    split_feed("abandon_events", "sf0.01", 4, feed)
    got = abuse_blocking(spark, tables(), feed_dir=feed, max_files_per_trigger=1)
    assert same(got, plans.abuse_blocks_batch(spark, tables()))


def test_abuse_blocking_restarts_from_checkpoint(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="staging-")
    paths = split_feed("abandon_events", "odd", 3, staging)
    os.link(paths[0], os.path.join(feed, os.path.basename(paths[0])))
    abuse_blocking(spark, tables("odd"), run_dir=run, feed_dir=feed)
    for p in paths[1:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    got = abuse_blocking(spark, tables("odd"), run_dir=run, feed_dir=feed)
    assert same(got, plans.abuse_blocks_batch(spark, tables("odd")))


def test_live_alert_counts_restart_gives_batch_counts(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="staging-")
    paths = split_feed("bookings", "sf0.01", 3, staging, sort_col="created_at")
    os.link(paths[0], os.path.join(feed, os.path.basename(paths[0])))
    live_alert_counts(spark, tables(), run_dir=run, feed_dir=feed)
    for p in paths[1:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    got = live_alert_counts(spark, tables(), run_dir=run, feed_dir=feed, max_files_per_trigger=1)
    assert same(got, plans.alert_count(spark, tables()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hold_intake_stream_equals_batch(spark, scale):
    feed = tempfile.mkdtemp(prefix="feed-")
    split_feed("hold_requests", scale, 3, feed)
    got = hold_intake(spark, tables(scale), feed_dir=feed, max_files_per_trigger=1)
    assert same(got, plans.hold_intake_batch(spark, tables(scale)))


def test_payment_confirmation_stream_equals_batch_and_replay_only_repeats(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="run-")
    split_feed("payment_events", "sf0.01", 3, feed)
    got = payment_confirmation(spark, tables(), run_dir=run, feed_dir=feed,
                               max_files_per_trigger=1)
    assert same(got, plans.payment_confirmation_batch(spark, tables()))
    # Recent callbacks arriving again under new command ids confirm nothing new.
    import pyarrow.compute as pc
    t = pq.read_table(os.path.join(tables(), "payment_events.parquet"))
    recent = pc.greater(t.column("ts"), pc.subtract(pc.max(t.column("ts")),
                                                    pa.scalar(dt.timedelta(hours=12))))
    t = t.filter(recent)
    t = t.set_column(0, "command_id", pc.add(t.column("command_id"), 10**12))
    replay_path = os.path.join(feed, "payment_events-replay.parquet")
    pq.write_table(t, replay_path)
    os.utime(replay_path, (1_700_000_100, 1_700_000_100))
    again = payment_confirmation(spark, tables(), run_dir=run, feed_dir=feed)
    new = again.where(again.command_id >= 10**12)
    assert new.count() == len(set(t.column("command_id").to_pylist()))
    from pyspark.sql import functions as F
    before = got.select((F.col("command_id") + 10**12).alias("command_id"),
                        F.col("verdict").alias("first"))
    pairs = new.join(before, "command_id").select("first", "verdict").collect()
    assert len(pairs) == new.count()
    for first, verdict in pairs:
        assert verdict == ("repeat" if first in ("confirmed", "repeat") else first)


def test_hold_intake_restart_neither_loses_nor_repeats_commands(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="run-")
    staging = tempfile.mkdtemp(prefix="staging-")
    paths = split_feed("hold_requests", "odd", 3, staging)
    os.link(paths[0], os.path.join(feed, os.path.basename(paths[0])))
    first = hold_intake(spark, tables("odd"), run_dir=run, feed_dir=feed).count()
    for p in paths[1:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    got = hold_intake(spark, tables("odd"), run_dir=run, feed_dir=feed)
    assert 0 < first < got.count()
    assert got.select("command_id").distinct().count() == got.count()
    assert same(got, plans.hold_intake_batch(spark, tables("odd")))


def test_confirmations_update_the_snapshot(spark):
    from slotwise.sources import Tables
    from slotwise.streaming.payments import confirmed_snapshot
    run = tempfile.mkdtemp(prefix="run-")
    verdicts = payment_confirmation(spark, tables(), run_dir=run)
    conf = spark.read.parquet(f"{run}/confirmations")
    t = Tables(spark, tables())
    bookings, payments_ = confirmed_snapshot(t.bookings, t.payments, conf)
    ids = conf.select(F.col("booking_id").alias("id"))
    assert conf.count() == verdicts.where(F.col("verdict") == "confirmed").count()
    assert bookings.count() == t.bookings.count()
    assert bookings.join(ids, "id").where(F.col("booking_status") != "confirmed").count() == 0
    paid = payments_.join(conf.select("booking_id"), "booking_id")
    assert paid.where(F.col("status") != "paid").count() == 0
