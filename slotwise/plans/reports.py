"""Report jobs: daily figures, work lists, alert lists, booking views, admin lists."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import enrich, reports as rp
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.sinks import export_json, write_table


def booking_details(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """The enriched booking table most reports read: one row per booking and payment.

    With ``output_dir`` it is also written there, partitioned by month of created_at.
    """
    t = Tables(spark, tables_dir)
    df = enrich.booking_details(t.bookings, t.users, t.services, t.service_variants,
                                t.availability, t.payments)
    if output_dir:
        write_table(df, output_dir, partition_by_month_of="created_at")
    return df


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, counts of that day's confirmed bookings by work status."""
    t = Tables(spark, tables_dir)
    return rp.daily_stats(t.bookings, t.availability)


def alert_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the confirmed bookings that need attention (pending or done)."""
    t = Tables(spark, tables_dir)
    return rp.alert_counts(t.bookings, t.availability)


def alert_feed(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The four admin alert lists."""
    t = Tables(spark, tables_dir)
    return rp.alert_feed(t.bookings, t.availability, as_of, policy)


def todays_bookings(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Today's confirmed bookings, newest first."""
    t = Tables(spark, tables_dir)
    return rp.todays_bookings(t.bookings, t.availability, t.services, t.service_variants,
                              as_of, policy)


def search_bookings(spark: SparkSession, tables_dir: str, term: str = "ma",
                    status: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Admin search over codes, guest names and emails."""
    t = Tables(spark, tables_dir)
    return rp.search_bookings(t.bookings, t.availability, t.services, t.service_variants,
                              term, status, policy)


def reschedule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and date, the bookings an admin may move, in queue order."""
    t = Tables(spark, tables_dir)
    return rp.reschedule_candidates(t.bookings, t.availability)


def pickup_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done bookings awaiting pickup, with balances and slot dates."""
    t = Tables(spark, tables_dir)
    return rp.pickup_pending(t.bookings, t.payments, t.availability, t.services)


def hold_status(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Seconds left on every hold and whether it is live."""
    t = Tables(spark, tables_dir)
    return rp.hold_status(t.bookings, as_of, policy)


def allowed_actions(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff action flags for every confirmed booking."""
    t = Tables(spark, tables_dir)
    return rp.allowed_actions(t.bookings, t.payments, t.availability, as_of, policy)


def staff_directory(spark: SparkSession, tables_dir: str,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff and admin accounts, newest first."""
    return rp.staff_directory(Tables(spark, tables_dir).users, policy)


def variant_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants per service by price, admin and staff forms."""
    return rp.variant_list(Tables(spark, tables_dir).service_variants)


def closure_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closures newest first with their labels."""
    return rp.closure_list(Tables(spark, tables_dir).closed_dates)


def upcoming_bookings(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confirmed bookings from today on, paged."""
    t = Tables(spark, tables_dir)
    return rp.upcoming_bookings(t.bookings, t.availability, as_of, policy)


def daily_worklist(spark: SparkSession, tables_dir: str,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every date's confirmed bookings in queue order, paged."""
    t = Tables(spark, tables_dir)
    return rp.daily_worklist(t.bookings, t.availability, policy)


def lookup_by_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reference codes resolved in the staff and tracking forms."""
    return rp.lookup_by_reference(Tables(spark, tables_dir).bookings)


def payment_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per payment with an existing booking, slot and service."""
    t = Tables(spark, tables_dir)
    return rp.payment_receipts(t.payments, t.bookings, t.availability, t.services,
                               t.service_variants)


def booking_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking view with the status history of each booking."""
    t = Tables(spark, tables_dir)
    return rp.booking_tracking(t.bookings, t.availability, t.services, t.booking_status_logs,
                               t.users)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's bookings with a slot, newest first, active or history."""
    t = Tables(spark, tables_dir)
    return rp.customer_history(t.bookings, t.availability, t.services)


def staff_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff member, the in-progress bookings they started."""
    t = Tables(spark, tables_dir)
    return rp.staff_in_progress(t.bookings, t.booking_status_logs)


def payment_ledger(spark: SparkSession, tables_dir: str,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest payments with booking code and guest."""
    t = Tables(spark, tables_dir)
    return rp.payment_ledger(t.payments, t.bookings, policy)


def audit_trail(spark: SparkSession, tables_dir: str,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest audit rows with the actor's name."""
    t = Tables(spark, tables_dir)
    return rp.audit_trail(t.audit_logs, t.users, policy)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each booking-system table."""
    t = Tables(spark, tables_dir)
    names = ["users", "services", "service_variants", "availability", "bookings",
             "booking_status_logs", "payments", "audit_logs"]
    return rp.table_row_counts({n: t.get(n) for n in names})


def service_catalog(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """Active services with their active variants nested by price.

    With ``output_dir`` the catalog is also exported as JSON lines, variants
    nested, for the storefront."""
    t = Tables(spark, tables_dir)
    out = rp.service_catalog(t.services, t.service_variants)
    if output_dir:
        export_json(out, output_dir)
    return out


def payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals paid and outstanding, over all and over paid payments."""
    return rp.payment_totals(Tables(spark, tables_dir).payments)


def booking_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking with service, variant, payment and its status-log count."""
    t = Tables(spark, tables_dir)
    return rp.booking_log_summary(t.bookings, t.services, t.service_variants, t.payments,
                                  t.booking_status_logs)


def booking_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four work steps of each confirmed booking."""
    t = Tables(spark, tables_dir)
    return rp.booking_milestones(t.bookings, t.booking_status_logs, t.users)


def last_booking_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest confirmed booking."""
    t = Tables(spark, tables_dir)
    return rp.last_booking_per_customer(t.bookings, t.services, t.service_variants)


def started_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who started each booking's work and whether someone else finished it."""
    t = Tables(spark, tables_dir)
    return rp.started_by(t.booking_status_logs, t.users)


def outstanding_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances still owed on confirmed bookings not yet picked up."""
    t = Tables(spark, tables_dir)
    return rp.outstanding_balances(t.bookings, t.payments, t.availability)


def arrival_blocks(spark: SparkSession, tables_dir: str,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recommended arrival block of every confirmed booking."""
    t = Tables(spark, tables_dir)
    return rp.arrival_blocks(t.bookings, t.availability, policy)


def display_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status shown for each booking with staff and public labels."""
    return rp.display_status(Tables(spark, tables_dir).bookings)


def resolve_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact name, email and phone of every booking."""
    t = Tables(spark, tables_dir)
    return rp.resolve_contacts(t.bookings, t.users)


def display_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text for confirmed bookings."""
    t = Tables(spark, tables_dir)
    return rp.display_fields(t.bookings, t.payments, t.availability, t.services,
                             t.service_variants)


def booking_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and month: holds taken, expired, confirmed, cancelled and picked up."""
    return rp.booking_funnel(Tables(spark, tables_dir).bookings)


def staff_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff member and day, the status steps they logged."""
    t = Tables(spark, tables_dir)
    return rp.staff_workload(t.booking_status_logs, t.users)


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
