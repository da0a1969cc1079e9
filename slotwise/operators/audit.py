"""Audit events: the audit log normalized into one shape.

The log is written in two styles (``status_changed_to_done`` and
``Status updated: pending → cancelled``), with details as plain text or JSON.
``audit_events`` gives every row a normalized action key, the old and new
status where the action states them, and the details' format, so reports can
group actions without parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import utrim
from slotwise.operators.positions import positions

STATUS_CHANGED_PREFIX = "status_changed_to_"
STATUS_UPDATED_PATTERN = r"^Status updated:\s*(\S+)\s*→\s*(\S+)\s*$"


def action_key(action: F.Column) -> F.Column:
    """Lower-case snake form of the text before any ':'."""
    head = F.substring_index(action, ":", 1)
    snake = F.regexp_replace(F.lower(utrim(head)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(snake, r"^_+|_+$", "")


def audit_events(audit_logs: DataFrame) -> DataFrame:
    """One normalized event per audit row."""
    a = F.col("action")
    changed = a.startswith(STATUS_CHANGED_PREFIX)
    updated = a.rlike(STATUS_UPDATED_PATTERN)
    old = F.when(updated, F.regexp_extract(a, STATUS_UPDATED_PATTERN, 1))
    new = (F.when(changed, F.substr(a, F.lit(len(STATUS_CHANGED_PREFIX) + 1)))
           .when(updated, F.regexp_extract(a, STATUS_UPDATED_PATTERN, 2)))
    key = F.when(changed | updated, F.lit("status_change")).otherwise(action_key(a))
    d = utrim(F.col("details"))
    is_json = (d.startswith("{") | d.startswith("[")) & F.get_json_object(d, "$").isNotNull()
    fmt = F.when(F.col("details").isNull(), F.lit(None)).when(is_json, F.lit("json")).otherwise(
        F.lit("text"))
    return audit_logs.select(
        F.col("id").alias("audit_id"), "created_at", F.col("user_id").alias("actor_id"),
        "action", key.alias("action_key"), old.alias("old_status"), new.alias("new_status"),
        "target_table", "target_id", fmt.alias("details_format"), "details")


def change_audit(logs: DataFrame, bookings: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """The audit row that each staff change in the status logs must leave, and whether
    the audit log has it.

    Several equal changes of one booking need as many audit rows; the earliest changes
    are taken to be the recorded ones."""
    changed = logs.select(F.col("id").alias("log_id"), F.col("changed_by").alias("user_id"), "created_at",
                          F.col("booking_id").alias("target_id"), "status")
    changed = changed.where(F.col("status").isin("in_progress", "done", "picked_up")
                            | ((F.col("status") == "confirmed") & F.col("user_id").isNotNull()))
    named = bookings.select(F.col("id").alias("target_id"),
                            F.coalesce("reference_code", F.lit("null")).alias("code"),
                            F.coalesce("guest_name", F.lit("null")).alias("guest"))
    walkin = F.col("status") == "confirmed"
    due = changed.join(named, "target_id").select(
        "log_id", "user_id", "created_at", "target_id",
        F.when(walkin, "walkin_created").otherwise(F.concat(F.lit(STATUS_CHANGED_PREFIX), "status")).alias("action"),
        F.when(walkin, F.concat(F.lit("Walk-in booking created: "), "code", F.lit(" for "), "guest"))
        .otherwise(F.concat(F.lit("Booking "), "code", F.lit(" marked as "), "status")).alias("details"))
    found = (audit_logs.where((F.col("target_table") == "bookings") & F.col("target_id").isNotNull())
             .groupBy("action", "target_id").agg(F.count(F.lit(1)).alias("found")))
    numbered = positions(due, [F.col("created_at").asc_nulls_last(), "log_id"], ["target_id", "action"])
    return numbered.join(found, ["action", "target_id"], "left").select(
        "log_id", "user_id", "action", F.lit("bookings").alias("target_table"), "target_id", "details",
        (F.col("position") <= F.coalesce("found", F.lit(0))).alias("recorded"), "created_at")
