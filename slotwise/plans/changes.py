"""Jobs that change the snapshot: each returns its verdict table, and with an
``output_dir`` writes the new tables and appended rows under it
(``<output_dir>/tables/<name>``, ``<output_dir>/appends/<name>``,
``<output_dir>/verdicts``).  Inputs are never modified in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import abuse as ab
from slotwise.operators import changes as ch
from slotwise.operators import outbox as ob
from slotwise.operators.capacity import bookable_dates_documents
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.monthly import MonthlyTable
from slotwise.sources.schemas import SCHEMAS
from slotwise.sources.sinks import write_table


def write_result(result: ch.ChangeResult, output_dir: str | None) -> None:
    """Write a change's verdicts, new tables and appended rows under ``output_dir``."""
    if not output_dir:
        return
    write_table(result.verdicts, f"{output_dir}/verdicts")
    for name, df in result.tables.items():
        part = "created_at" if name in ("bookings", "payments") else None
        write_table(df, f"{output_dir}/tables/{name}", partition_by_month_of=part)
    for name, df in result.appends.items():
        if not name.startswith("_"):
            write_table(df, f"{output_dir}/appends/{name}")


def apply_releases(spark: SparkSession, tables_dir: str, commands: DataFrame,
                   output_dir: str | None = None) -> DataFrame:
    """Apply hold releases (command_id, ts, booking_id): a locked booking
    expires and yields an abandon event; anything else is refused."""
    t = Tables(spark, tables_dir)
    result = ch.release_holds(t.bookings, commands)
    write_result(result, output_dir)
    return result.verdicts


def apply_detail_updates(spark: SparkSession, tables_dir: str, commands: DataFrame,
                         output_dir: str | None = None) -> DataFrame:
    """Apply guest and vehicle detail updates (command_id, ts, booking_id and
    the detail fields): accepted only when valid and while the booking is a hold."""
    t = Tables(spark, tables_dir)
    result = ch.update_details(t.bookings, commands)
    write_result(result, output_dir)
    return result.verdicts


def apply_invoice_requests(spark: SparkSession, tables_dir: str, requests: DataFrame,
                           output_dir: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Price invoice requests (request_id, booking_id, payment_type, ts) for held
    bookings and append the unpaid invoices."""
    t = Tables(spark, tables_dir)
    result = ch.create_invoices(t.bookings, t.services, t.service_variants, requests, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_variant_changes(spark: SparkSession, tables_dir: str, commands: DataFrame,
                          output_dir: str | None = None, as_of: _dt.datetime | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Change bookings' variants (booking_id, variant_id, actor_id) and reprice
    their payments from the latest one."""
    t = Tables(spark, tables_dir)
    result = ch.reprice_variants(t.bookings, t.service_variants, t.payments, commands, as_of,
                                 policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_status_steps(spark: SparkSession, tables_dir: str, commands: DataFrame,
                       output_dir: str | None = None, policy: Policy = DEFAULT_POLICY,
                       start: str | None = None) -> DataFrame:
    """Apply staff status steps (command_id, booking_id, target, actor_id, ts)
    in order from each booking's stored status, or from ``start`` to replay a
    history, refusing steps out of sequence; accepted steps yield status logs,
    audit rows and customer notifications."""
    t = Tables(spark, tables_dir)
    result = ch.advance_status(t.bookings, commands, policy, start)
    logs = result.appends["booking_status_logs"]
    result.appends["notifications"] = ob.notification_outbox(
        logs, t.bookings, t.users, t.services, t.service_variants)
    write_result(result, output_dir)
    return result.verdicts


def settle_balances(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settle the balances of confirmed bookings that are done and awaiting pickup."""
    t = Tables(spark, tables_dir)
    cmds = t.bookings.where((F.col("booking_status") == "confirmed")
                            & (F.col("status") == "done")).select(
        F.col("id").alias("booking_id"), F.col("updated_by").alias("actor_id"))
    result = ch.settle_balances(t.payments, cmds, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def expiry_sweep(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 as_of: _dt.datetime | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expire the holds whose ten minutes have passed, with one abandon event each."""
    t = Tables(spark, tables_dir)
    result = ch.expire_holds(t.bookings, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def weekly_purge(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                 as_of: _dt.datetime | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Delete expired holds older than thirty days that nothing refers to."""
    t = Tables(spark, tables_dir)
    result = ch.purge_expired(t.bookings, t.payments, t.booking_status_logs, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def delete_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                as_of: _dt.datetime | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Delete past slots no booking refers to; report the referenced ones."""
    t = Tables(spark, tables_dir)
    result = ch.delete_past_slots(t.availability, t.bookings, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def payment_confirmation_batch(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply all recorded gateway callbacks at once (see the streaming form)."""
    t = Tables(spark, tables_dir)
    result = ch.confirm_payments(t.payment_events, t.payments, t.bookings, policy)
    write_result(result, output_dir)
    return result.verdicts


def nightly_update(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                   output_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The nightly run: payments confirmed, overdue holds expired, coming slots added, and the
    dates that can then be booked.  With ``output_dir`` the changed tables are written, and
    one document of bookable dates per service under ``<output_dir>/published``."""
    t = Tables(spark, tables_dir)
    result = ch.nightly_update({n: t.get(n) for n in (
        "payment_events", "payments", "bookings", "services", "availability", "closed_dates")}, as_of, policy)
    write_result(result, output_dir)
    if output_dir:
        write_table(bookable_dates_documents(result.verdicts).select("document"), f"{output_dir}/published", fmt="text")
    return result.verdicts.select("service_id", "date", "capacity", "booked", "remaining", "is_new")


def refresh_bookings(spark: SparkSession, newest: DataFrame, table_dir: str) -> DataFrame:
    """Bring the bookings table stored in ``table_dir`` up to date with the export ``newest``,
    and tell which bookings were added, changed or deleted."""
    return MonthlyTable(spark, table_dir, SCHEMAS["bookings"]).refresh(newest).withColumnRenamed("id", "booking_id")


def hold_intake_result(spark: SparkSession, tables_dir: str,
                       policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Verdicts and new holds for all recorded hold requests at once."""
    t = Tables(spark, tables_dir)
    blocks = ab.abuse_blocks(t.abandon_events, policy)
    return ch.place_holds(ab.request_client_ips(t.hold_requests), blocks, policy)


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
