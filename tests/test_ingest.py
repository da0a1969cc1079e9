"""Snapshot ingest: defaults for columns an older export lacks, quarantine, reruns."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from slotwise.sources import ingest


def test_older_export_gets_defaults_and_stored_nulls_stay(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # An export written before status, booking_status and payment_method existed.
    old = pa.table({"id": ["b1", "b2", None], "user_id": ["u1", None, None],
                    "created_at": [dt.datetime(2023, 7, 1), dt.datetime(2023, 8, 2), None]})
    new = pa.table({"id": ["b3"], "status": pa.array([None], pa.string()),
                    "booking_status": ["confirmed"],
                    "created_at": [dt.datetime(2024, 1, 2)]})
    pq.write_table(old, os.path.join(folder, "old.parquet"))
    pq.write_table(new, os.path.join(folder, "new.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-")
    exports = {"bookings": [os.path.join(folder, "old.parquet"),
                            os.path.join(folder, "new.parquet")]}
    report = ingest.snapshot_ingest(spark, exports, out).collect()
    assert [(r.table_name, r.rows_read, r.rows_written, r.rows_quarantined) for r in report] == [
        ("bookings", 4, 3, 1)]
    typed = {r.id: r for r in spark.read.parquet(f"{out}/tables/bookings").collect()}
    assert typed["b1"].status == "pending" and typed["b1"].booking_status == "locked"
    assert typed["b1"].payment_method == "online" and typed["b1"].is_walkin is False
    assert typed["b3"].status is None and typed["b3"].booking_status == "confirmed"
    q = spark.read.parquet(f"{out}/quarantine/bookings").collect()
    assert [r.rule for r in q] == ["null_id"]
    # A rerun on the same input writes the same tables.
    ingest.snapshot_ingest(spark, exports, out)
    again = spark.read.parquet(f"{out}/tables/bookings")
    assert again.count() == 3


def test_required_columns_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    t = pa.table({"id": ["u1", "u2", "u3"], "name": ["Ana", None, "Cy"],
                  "email": ["a@example.com", "b@example.com", None]})
    pq.write_table(t, os.path.join(folder, "users.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest.snapshot_ingest(spark, {"users": [os.path.join(folder, "users.parquet")]}, out)
    rules = sorted(r.rule for r in spark.read.parquet(f"{out}/quarantine/users").collect())
    assert rules == ["null_email", "null_name"]
    roles = [r.role for r in spark.read.parquet(f"{out}/tables/users").collect()]
    assert roles == ["customer"]


def test_old_and_new_part_files_in_one_folder(spark):
    folder, day = os.path.join(tempfile.mkdtemp(prefix="exports-"), "bookings.parquet"), dt.datetime(2024, 1, 2)
    os.mkdir(folder)
    parts = [{"id": ["old"]}, {"id": ["older"], "status": ["done"]},
             {"id": ["new", "null"], "is_walkin": [True, None], "status": ["done", None], "queue_number": [4, None]}]
    for i, part in enumerate(parts):
        pq.write_table(pa.table(part | {"created_at": [day] * len(part["id"])}), f"{folder}/part-{i}.parquet")
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest.snapshot_ingest(spark, {"bookings": [folder]}, out)
    got = {r.id: (r.is_walkin, r.status, r.queue_number) for r in spark.read.parquet(f"{out}/tables/bookings").collect()}
    assert got == {"old": (False, "pending", None), "older": (False, "done", None),
                   "new": (True, "done", 4), "null": (None, None, None)}
