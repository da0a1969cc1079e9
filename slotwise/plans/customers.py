"""Jobs about customers and the history of their bookings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import customers as cu
from slotwise.operators import history as hi
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.sinks import write_table


def link_customers(spark: SparkSession, tables_dir: str, max_shared: int = 50) -> DataFrame:
    """The person behind each account and guest booking."""
    t = Tables(spark, tables_dir)
    return cu.link_customers(t.users, t.bookings, max_shared)


def customer_retention(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many of each month's new customers return in later months."""
    t = Tables(spark, tables_dir)
    persons = cu.link_customers(t.users, t.bookings)
    return cu.customer_retention(t.bookings, t.availability, persons, as_of, policy)


def status_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every status change of every booking, from the status log and the audit log.

    With ``output_dir`` a status log with the changes that it lacked is written there; run
    over that log, the job finds nothing to add."""
    t = Tables(spark, tables_dir)
    out = hi.status_history(t.booking_status_logs, t.audit_logs)
    if output_dir:
        added = out.where("source = 'audit'").select(
            F.col("source_id").alias("id"), "booking_id", "status", "changed_by", F.col("changed_at").alias("created_at"))
        write_table(t.booking_status_logs.unionByName(added), output_dir)
    return out


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
