"""Cases that need rows of their own: large sorts, late and disordered feeds, commands in sequence."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise import plans
from slotwise.functions import codes
from slotwise.operators import admin, changes
from slotwise.operators import reports
from slotwise.operators.abuse import screen_requests
from slotwise.operators.positions import positions, running_sums
from slotwise.sources import Tables
from slotwise.streaming.abuse import abuse_blocking
from slotwise.streaming.alerts import live_alert_counts
from slotwise.streaming.intake import hold_intake
from slotwise.streaming.payments import payment_confirmation


def tables(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def land(folder, name, i, rows, schema):
    path = os.path.join(folder, f"{name}-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_positions_and_sums_of_a_million_rows_keep_other_columns(spark):
    df = spark.range(1_000_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("k"), "id", (F.col("id") % 7).alias("v"),
        F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("position", F.row_number().over(w).cast("bigint")).withColumn(
        "running", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def state(rows):
        return rows.agg(F.count("*"), F.bit_xor(F.xxhash64("g", "k", "id", "extra", "position", "running"))).first()

    both = running_sums(positions(df, [F.col("k"), F.col("id")], by=["g"]), "v", [F.col("k"), F.col("id")], by=["g"])
    assert state(both) == state(want)


def test_disordered_abandons_within_the_watermark_count(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    schema = pq.read_schema(os.path.join(tables(), "abandon_events.parquet"))

    def event(i, minute):
        return {"command_id": i, "ts": dt.datetime(2024, 1, 15, 10, minute), "booking_id": f"b{i}",
                "ip_address": "10.0.0.1", "user_id": None}

    land(feed, "abandon_events", 0, [event(1, 0), event(2, 20)], schema)
    land(feed, "abandon_events", 1, [event(3, 10)], schema)
    got = abuse_blocking(spark, tables(), feed_dir=feed, max_files_per_trigger=1).collect()
    assert [(r.strike, r.blocked_from) for r in got] == [(3, dt.datetime(2024, 1, 15, 10, 20))]


def test_a_shuffled_feed_gives_the_batch_blocks(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    t = pq.read_table(os.path.join(tables("sf0.01"), "abandon_events.parquet"))
    order = sorted(range(t.num_rows), key=lambda i: i * 7919 % 1009)
    for part in range(3):
        path = os.path.join(feed, f"abandon_events-{part}.parquet")
        pq.write_table(t.take(order[part::3]), path)
        os.utime(path, (1_700_000_000 + part,) * 2)
    got = abuse_blocking(spark, tables("sf0.01"), feed_dir=feed, max_files_per_trigger=1,
                         lateness_minutes=60 * 24 * 400)
    want = plans.abuse_blocks_batch(spark, tables("sf0.01"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("job, feed_name", [(hold_intake, "hold_requests"), (payment_confirmation, "payment_events")])
def test_a_command_five_days_late_gets_one_verdict(spark, job, feed_name):
    feed = tempfile.mkdtemp(prefix="feed-")
    schema = pq.read_schema(os.path.join(tables(), f"{feed_name}.parquet"))

    def row(i, day):
        return {n: None for n in schema.names} | {"command_id": i, "ts": dt.datetime(2024, 1, day)}

    for i, day in enumerate((12, 13, 14, 9)):
        land(feed, feed_name, i, [row(i, day), row(max(i - 1, 0), day)], schema)
    got = job(spark, tables(), feed_dir=feed, max_files_per_trigger=1)
    assert sorted(r.command_id for r in got.collect()) == [0, 1, 2, 3]


def test_streams_read_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(tables()):
        spark.read.parquet(os.path.join(tables(), name)).repartition(3).write.parquet(os.path.join(folder, name))
    for job, want in ((live_alert_counts, plans.alert_count), (abuse_blocking, plans.abuse_blocks_batch),
                      (hold_intake, plans.hold_intake_batch),
                      (payment_confirmation, plans.payment_confirmation_batch)):
        got, want = job(spark, folder), want(spark, tables())
        assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()
    with pytest.raises(AnalysisException):
        live_alert_counts(spark, tempfile.mkdtemp(prefix="empty-"))


def test_confirmation_messages_have_code_and_queue_number(spark):
    # Callbacks made up for the payments of bookings still on hold.
    t, run, feed = Tables(spark, tables("sf0.01")), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="feed-")
    held = t.bookings.where("booking_status = 'locked' and guest_email <> ''").select(F.col("id").alias("booking_id"))
    paid = t.payments.join(held, "booking_id").limit(5).collect()
    land(feed, "payment_events", 0, [
        {"command_id": i, "ts": dt.datetime(2024, 1, 15), "external_id": p["id"], "status": "PAID", "invoice_id": None}
        for i, p in enumerate(paid)], pq.read_schema(os.path.join(tables(), "payment_events.parquet")))
    payment_confirmation(spark, tables("sf0.01"), run_dir=run, feed_dir=feed)
    messages = spark.read.parquet(f"{run}/notifications")
    assert messages.count() > 0
    assert messages.where("reference_code is null or queue_number is null").count() == 0


def test_a_refused_group_takes_no_room(spark):
    groups = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, h), "s", n, 3) for h, n in enumerate((4,))]
        + [(2, dt.datetime(2024, 1, 1, 2), "s", 2, 3), (3, dt.datetime(2024, 1, 1, 3), "s", 2, 3),
           (4, dt.datetime(2024, 1, 1, 4), "s", 1, 3), (5, dt.datetime(2024, 1, 1, 5), "s", 1, 3)],
        "command_id long, ts timestamp_ntz, target_slot string, eligible int, room int")
    assert sorted(r.command_id for r in admin._fitting_groups(groups).collect()) == [2, 4]


def test_an_account_may_be_edited_twice(spark):
    users = Tables(spark, tables()).users.limit(0)
    one = spark.createDataFrame(
        [("u1", "Ann Example", "ann@example.com", "09171234567", "customer", dt.datetime(2024, 1, 1))],
        users.select("id", "name", "email", "phone", "role", "created_at").schema)
    edits = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 2, i), "update", "u1", "Ann Example", "ann.new@example.com", "09171234567", "customer")
         for i in (1, 2)],
        "command_id long, ts timestamp_ntz, op string, user_id string, name string, email string, phone string, role string")
    assert [r.reason for r in admin.upsert_users(one, edits).verdicts.collect()] == [None, None]


def test_status_steps_start_from_the_stored_status(spark):
    b = Tables(spark, tables()).bookings
    b = b.where("booking_status = 'confirmed'").limit(1).withColumn("status", F.lit("in_progress"))
    b = spark.createDataFrame(b.collect(), b.schema)
    step = b.select(F.lit(1).alias("command_id"), F.col("id").alias("booking_id"), F.lit("done").alias("target"),
                    F.lit("s").alias("actor_id"), F.lit("2024-01-15").cast("timestamp_ntz").alias("ts"))
    assert changes.advance_status(b, step).verdicts.first().accepted
    assert not changes.advance_status(b, step, start="pending").verdicts.first().accepted


def test_a_price_that_is_no_number_is_refused(spark):
    t = Tables(spark, tables())
    c = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "service", None, None, "Wash", None, "ten", 1, None, False)],
        "command_id long, ts timestamp_ntz, kind string, target_id string, service_id string, name string, "
        "description string, price string, duration_hours int, image_url string, force boolean")
    assert admin.upsert_catalog(t.services, t.service_variants, c).verdicts.first().verdict == "REQUIRED"


def test_flags_and_codes_are_never_null(spark):
    b = Tables(spark, tables("odd")).bookings
    found = reports.lookup_by_reference(b)
    assert found.where("staff_match is null or track_match is null").count() == 0
    made = b.select(codes.admin_walkin_code(F.col("id"), F.col("created_at")).alias("code"))
    assert made.where("code is null or not code rlike '^WI-[0-9A-Z]{9}$'").count() == 0


def test_a_twelve_hour_block_holds_for_twelve_hours(spark):
    at = dt.datetime(2024, 1, 1)
    blocks = spark.createDataFrame([("ip", "10.0.0.1", at, at + dt.timedelta(hours=12))],
                                   "key_type string, key string, blocked_from timestamp_ntz, blocked_until timestamp_ntz")
    asked = spark.createDataFrame([(h, at + dt.timedelta(hours=h, minutes=1), "10.0.0.1", None) for h in range(13)],
                                  "command_id long, ts timestamp_ntz, client_ip string, user_id string")
    refused = screen_requests(asked, blocks).where("reason is not null")
    assert refused.count() == 12


def test_a_hyphen_is_added_only_to_codes_without_any(spark):
    df = spark.createDataFrame([("hrc1a2b3c4d",), ("hrc1a2b-3c4d",), (" HRC-1a2b3c4d ",), ("wi-hrc",), ("hrc",)], "c string")
    got = [tuple(r) for r in df.select(codes.normalize_code(df.c).alias("n")).select(
        "n", codes.is_tracking_code(F.col("n"))).collect()]
    assert got == [("HRC-1A2B3C4D", True), ("HRC1A2B-3C4D", False), ("HRC-1A2B3C4D", True), ("WI-HRC", False), ("HRC-", False)]


def test_start_logs_without_a_booking_belong_to_none(spark):
    logs = spark.createDataFrame([("1", "b", "in_progress", "s"), ("2", None, "in_progress", "s"), ("3", None, "done", "t")],
                                 "id string, booking_id string, status string, changed_by string").withColumn(
        "created_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    users = Tables(spark, tables()).users
    assert [r.booking_id for r in reports.started_by(logs, users).collect()] == ["b"]


def test_a_price_that_does_not_fit_its_column_is_refused(spark):
    t = Tables(spark, tables())
    commands = spark.createDataFrame(
        [(1, "99999999.99"), (2, "100000000"), (3, "1e30")], "command_id bigint, price string").select(
        "command_id", "price", F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"), F.lit("service").alias("kind"),
        F.lit("Wash").alias("name"), F.lit(1).alias("duration_hours"), F.lit(False).alias("force"),
        *[F.lit(None).cast("string").alias(c) for c in ("target_id", "service_id", "description", "image_url")])
    got = {r.command_id: r.verdict for r in admin.upsert_catalog(t.services, t.service_variants, commands).verdicts.collect()}
    assert got == {1: "OK", 2: "PRICE_TOO_LARGE", 3: "PRICE_TOO_LARGE"}
