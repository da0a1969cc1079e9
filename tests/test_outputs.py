"""Jobs that write results: snapshot folders, appended rows and documents."""

import json
import os
import tempfile

from pyspark.sql import functions as F

import slotwise.plans as plans
from slotwise.operators import audit
from slotwise.sources import Tables


def tables(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_expiry_sweep_writes_new_snapshot_and_events(spark):
    out = tempfile.mkdtemp(prefix="sweep-")
    verdicts = plans.expiry_sweep(spark, tables(), output_dir=out)
    n = verdicts.count()
    bookings = spark.read.parquet(f"{out}/tables/bookings")
    events = spark.read.parquet(f"{out}/appends/abandon_events")
    assert events.count() == n
    src = spark.read.parquet(os.path.join(tables(), "bookings.parquet"))
    assert bookings.count() == src.count()
    expired_ids = verdicts.select(F.col("booking_id").alias("id"))
    assert (bookings.join(expired_ids, "id").where(F.col("booking_status") != "expired")
            .count() == 0)


def test_bookable_dates_documents_are_in_date_order(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    rows = plans.publish_bookable_dates(spark, tables(), output_dir=out)
    docs = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sum(len(d["dates"]) for d in docs) == rows.count()
    for d in docs:
        dates = [x["date"] for x in d["dates"]]
        assert dates == sorted(dates)


def test_quality_audit_writes_a_table_even_when_empty(spark):
    out = tempfile.mkdtemp(prefix="audit-")
    n = plans.data_quality_audit(spark, tables("odd"), output_dir=out).count()
    written = spark.read.parquet(out)
    assert written.columns == ["table_name", "rule", "row_id", "value"]
    assert written.count() == n


def test_weekly_purge_keeps_referenced_rows(spark):
    out = tempfile.mkdtemp(prefix="purge-")
    verdicts = plans.weekly_purge(spark, tables(), output_dir=out)
    kept = spark.read.parquet(f"{out}/tables/bookings")
    deleted = verdicts.where("deleted").select(F.col("booking_id").alias("id"))
    referenced = verdicts.where(~F.col("deleted")).select(F.col("booking_id").alias("id"))
    assert kept.join(deleted, "id").count() == 0
    assert kept.join(referenced, "id").count() == referenced.count()


def test_rerun_writes_the_same_tables(spark):
    a, b = tempfile.mkdtemp(prefix="a-"), tempfile.mkdtemp(prefix="b-")
    plans.settle_balances(spark, tables(), output_dir=a)
    plans.settle_balances(spark, tables(), output_dir=b)
    pa_ = spark.read.parquet(f"{a}/tables/payments")
    pb = spark.read.parquet(f"{b}/tables/payments")
    assert pa_.exceptAll(pb).count() == 0 and pb.exceptAll(pa_).count() == 0
    audits = spark.read.parquet(f"{a}/appends/audit_logs")
    assert audits.select("id").distinct().count() == audits.count()


def test_change_audit_appends_every_missing_row_once(spark):
    folder, out = tempfile.mkdtemp(prefix="audit-tables-"), tempfile.mkdtemp(prefix="change-audit-")
    for name in ("bookings", "booking_status_logs"):
        os.symlink(f"{tables()}/{name}.parquet", f"{folder}/{name}.parquet")
    # Half of the audit log is left out for the test.
    Tables(spark, tables()).audit_logs.where(F.crc32("id") % 2 == 0).write.parquet(f"{folder}/audit_logs.parquet")
    missing = plans.change_audit(spark, folder, output_dir=out).where("not recorded").count()
    added = spark.read.parquet(f"{out}/appends/audit_logs")
    assert missing and added.count() == missing == added.select("id").distinct().count()
    t = Tables(spark, folder)
    again = audit.change_audit(t.booking_status_logs, t.bookings, t.audit_logs.unionByName(added))
    assert again.where("not recorded").count() == 0
