"""The status history of bookings, from the status log and the audit log together.

Staff steps are in both logs, changes by admins and older ones only in the audit log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.audit import STATUS_CHANGED_PREFIX
from slotwise.operators.enrich import micros
from slotwise.operators.positions import positions
from slotwise.session import write_and_read

UPDATED_PREFIX, ARROW = "Status updated: ", " → "
WALKIN_ACTIONS = ("walkin_created", "Walk-in booking created")
CHANGE = ["booking_id", "status"]
MINUTE = 60_000_000  # microseconds


def audited_changes(audit_logs: DataFrame) -> DataFrame:
    """The status changes of bookings that the audit log records."""
    action = F.col("action")
    status = (F.when(action.startswith(STATUS_CHANGED_PREFIX), F.substr(action, F.lit(len(STATUS_CHANGED_PREFIX) + 1)))
              .when(action.startswith(UPDATED_PREFIX) & action.contains(ARROW), F.substring_index(action, ARROW, -1))
              .when(action.isin(*WALKIN_ACTIONS), "confirmed"))
    return audit_logs.where((F.col("target_table") == "bookings") & F.col("target_id").isNotNull()).select(
        F.lit("audit").alias("source"), F.col("id").alias("source_id"), F.col("target_id").alias("booking_id"),
        status.alias("status"), F.col("user_id").alias("changed_by"), F.col("created_at").alias("changed_at")
    ).where("status is not null")


def not_logged(audited: DataFrame, logged: DataFrame) -> DataFrame:
    """The ``audited`` changes without a logged one of the same booking and status within a minute.

    Of the logged changes in each minute of the clock only the first and last matter: any of
    them covers its own minute, the last one reaches into the next, the first into the one before.
    """
    at = micros(F.col("changed_at"))
    minute = F.floor(at / MINUTE)
    per_minute = logged.where("changed_at is not null").groupBy(*CHANGE, minute.alias("minute")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    none = F.lit(None).cast("bigint")

    def reaches(to: Column, before: Column, after: Column) -> Column:
        return F.struct(to.alias("minute"), before.alias("before"), after.alias("after"))

    reach = per_minute.select(*CHANGE, F.inline(F.array(
        reaches(F.col("minute"), F.col("last"), F.col("first")),
        reaches(F.col("minute") + 1, F.col("last"), none), reaches(F.col("minute") - 1, none, F.col("first")))))
    reach = reach.groupBy(*CHANGE, "minute").agg(F.max("before").alias("before"), F.min("after").alias("after"))
    # Within its own minute a logged change is near enough whichever comes first.
    covered = F.coalesce(at - MINUTE <= F.col("before"), F.lit(False)) | F.coalesce(
        at + MINUTE >= F.col("after"), F.lit(False))
    return (audited.withColumn("minute", minute).join(reach, [*CHANGE, "minute"], "left")
            .where(~covered).select(*audited.columns))


def status_history(logs: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """Every status change of every booking, with the status before and the time of the next.

    Changes are in order of time (nulls first), source and id.  They are numbered by one
    global sort, so a booking with very many changes does not end up in one task.
    """
    logged = logs.where("booking_id is not null").select(
        F.lit("log").alias("source"), F.col("id").alias("source_id"), "booking_id", "status", "changed_by",
        F.col("created_at").alias("changed_at"))
    changes = logged.unionByName(not_logged(audited_changes(audit_logs), logged))
    numbered = write_and_read(positions(
        changes, [F.col("changed_at").asc_nulls_first(), "source", "source_id"], by=["booking_id"], name="n"), "changes")
    before = numbered.select("booking_id", (F.col("n") + 1).alias("n"), F.col("status").alias("previous_status"))
    after = numbered.select("booking_id", (F.col("n") - 1).alias("n"), F.col("changed_at").alias("valid_until"))
    return (numbered.join(before, ["booking_id", "n"], "left").join(after, ["booking_id", "n"], "left")
            .select(*changes.columns, "previous_status", "valid_until"))
