"""Expiry of holds as they run out.

A hold waits in the folder of the hour in which it runs out.  A sweep opens the folders
of the hours since the sweep before it, and the holds that have arrived since, of any hour;
it never reads holds that have long expired or run out much later.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.changes import abandon_event_rows, event_command_id
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir, ts_lit, write_and_read
from slotwise.streaming.feeds import read_batches, read_feed, run_available
from slotwise.streaming.keyed import KeyedTable

HOLD = ("booking_id string, user_id string, ip_address string, expires_at timestamp_ntz, "
        "swept_at timestamp_ntz, updated_at timestamp_ntz")
EXPIRED = "booking_id string, user_id string, ip_address string, expires_at timestamp_ntz, swept_at timestamp_ntz"
HOUR = "yyyyMMddHH"


def waiting_holds(bookings: DataFrame) -> DataFrame:
    """Holds that can run out, with the time of the sweep that expires them: the first whole
    minute after ``expires_at``."""
    swept = F.expr("expires_at - make_dt_interval(0, 0, 0, extract(SECOND FROM expires_at)) + interval 1 minute")
    return bookings.where((F.col("booking_status") == "locked") & F.col("expires_at").isNotNull()).select(
        F.col("id").alias("booking_id"), "user_id", "ip_address", "expires_at", swept.alias("swept_at"), "updated_at")


def live_hold_expiry(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                     run_dir: str | None = None, feed_dir: str | None = None,
                     max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Take in the booking rows available now and expire the holds that have run out by ``as_of``.

    Run it every minute with the same ``run_dir``.  Each sweep writes the expired holds, the
    changed bookings (``booking_changes``) and one abandoned hold each (``abandon_events``)
    under its number, and is noted as done after that: one that fails is made again.  A hold
    that arrives after its time expires in the next sweep, with the time of the one it
    missed.  No hold expires twice, nor one that a newer row shows as paid or released.
    Returns all holds expired so far.
    """
    run_dir, now = run_dir or new_run_dir(spark, "live_hold_expiry"), as_of or policy.as_of
    settled = KeyedTable(spark, f"{run_dir}/settled", ("booking_id",), "booking_id string, updated_at timestamp_ntz",
                         ("updated_at",))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        (waiting_holds(batch).withColumn("hour", F.date_format("swept_at", HOUR)).repartition("hour")
         .write.mode("overwrite").partitionBy("hour").parquet(f"{run_dir}/holds/batch_id={batch_id}"))
        others = batch.where(~F.col("booking_status").eqNullSafe("locked"))
        settled.update(others.groupBy(F.col("id").alias("booking_id")).agg(F.max("updated_at").alias("updated_at")), batch_id)
        spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("overwrite").parquet(f"{run_dir}/batches/n={batch_id}")

    stream = read_feed(spark, feed_dir or tables_dir, "bookings", max_files_per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint").foreachBatch(take_in))
    _sweep(spark, run_dir, now, settled)
    return spark.read.schema(EXPIRED).parquet(f"{run_dir}/expired").drop("number")


def _sweep(spark: SparkSession, run_dir: str, now: _dt.datetime, settled: KeyedTable) -> None:
    """Expire the waiting holds that have run out by ``now``."""
    holds = spark.read.schema(HOLD + ", batch_id int, hour string").parquet(f"{run_dir}/holds")
    last_batch = spark.read.schema("batch_id int").parquet(f"{run_dir}/batches").agg(F.max("batch_id")).first()[0]
    done = read_batches(spark, f"{run_dir}/sweeps", "number int, swept_to timestamp_ntz, last_batch int")
    before = done.orderBy(F.col("number").desc()).first() if done is not None else None
    number = before["number"] + 1 if before else 0
    due = holds.where((F.col("swept_at") <= ts_lit(now)) & (F.col("hour") <= now.strftime("%Y%m%d%H")))
    if before:
        due = due.where((F.col("batch_id") > before["last_batch"])
                        | (F.col("hour") >= before["swept_to"].strftime("%Y%m%d%H")))
    first = F.min_by(F.struct(*[c.split()[0] for c in HOLD.split(", ")]), F.struct("swept_at", "updated_at"))
    due = write_and_read(due.groupBy("booking_id").agg(first.alias("_h")).select("_h.*"), "due-holds")

    expired = KeyedTable(spark, f"{run_dir}/known", ("booking_id",), "booking_id string, number int")
    newer = settled.lookup(due, last_batch + 1).select("booking_id", F.col("updated_at").alias("settled_at"))
    out = write_and_read(
        due.join(expired.lookup(due, number), "booking_id", "left_anti").join(newer, "booking_id", "left")
        .where(~F.coalesce(F.col("settled_at") >= F.col("updated_at"), F.lit(False)))
        .select("booking_id", "user_id", "ip_address", "expires_at", "swept_at"), "expired-holds")
    changes = out.select(F.col("booking_id").alias("id"), F.lit("expired").alias("booking_status"),
                         F.col("swept_at").alias("updated_at"))
    events = abandon_event_rows(out, event_command_id(F.lit("expiry"), F.col("booking_id")), F.col("expires_at"))
    for name, df in (("expired", out), ("booking_changes", changes), ("abandon_events", events)):
        df.write.mode("overwrite").parquet(f"{run_dir}/{name}/number={number}")
    expired.update(out.select("booking_id", F.lit(number).alias("number")), number)
    spark.createDataFrame([(now, last_batch)], "swept_to timestamp_ntz, last_batch int").write.mode("overwrite").parquet(
        f"{run_dir}/sweeps/number={number}")
