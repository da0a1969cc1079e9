"""Data quality jobs: form validations over whole tables, key and length rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import quality as q
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.sinks import write_table


def validate_booking_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest and vehicle details of every booking checked as the booking form does."""
    return q.validate_booking_details(Tables(spark, tables_dir).bookings)


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing sign-up rule of every account."""
    return q.validate_users(Tables(spark, tables_dir).users)


def validate_capacity(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdict of every slot as a capacity request."""
    t = Tables(spark, tables_dir)
    return q.validate_capacity(t.availability, t.services, t.users, as_of, policy)


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every service and variant as a creation request."""
    t = Tables(spark, tables_dir)
    return q.validate_catalog(t.services, t.service_variants)


def email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts sharing a normalized email with another account."""
    return q.email_conflicts(Tables(spark, tables_dir).users)


def row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking declared text lengths or the closure shape rule."""
    t = Tables(spark, tables_dir)
    names = ["users", "services", "service_variants", "closed_dates", "bookings", "payments",
             "audit_logs", "booking_status_logs"]
    return q.row_constraints({n: t.get(n) for n in names})


def data_quality_audit(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Key, uniqueness and reference violations across the snapshot.

    With ``output_dir`` the violations table is written there (an empty table
    when there are none).
    """
    t = Tables(spark, tables_dir)
    names = ["users", "services", "service_variants", "availability", "bookings", "payments",
             "booking_status_logs", "audit_logs"]
    out = q.data_quality_audit({n: t.get(n) for n in names})
    if output_dir:
        write_table(out, output_dir)
    return out


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
