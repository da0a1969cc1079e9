"""Management reports: balances by age, revenue, slot demand, work times, strikes, reconciliation."""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import anonymize as an
from slotwise.operators import backtest as bt
from slotwise.operators import forecast as fc
from slotwise.operators import planning as pl
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables
from slotwise.sources.sinks import write_table


def balance_ageing(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outstanding balances bucketed by days since the booking's slot date."""
    t = Tables(spark, tables_dir)
    return pl.balance_ageing(t.bookings, t.payments, t.availability, as_of, policy)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money billed, collected and still owed per service and month."""
    t = Tables(spark, tables_dir)
    return pl.monthly_revenue(t.bookings, t.payments, t.availability)


def slot_demand_forecast_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holds, abandons and confirmations per slot of each service and weekday, to plan capacity."""
    t = Tables(spark, tables_dir)
    return pl.slot_demand(t.availability, t.bookings, t.abandon_events)


def turnaround_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long work and pickups take per service and month, and how often work overruns."""
    t = Tables(spark, tables_dir)
    return pl.turnaround_times(t.booking_status_logs, t.bookings, t.services, t.service_variants)


def strike_windows_report(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Strike windows, strikes, warnings and blocks per client key and day, to size the abuse rules."""
    return pl.strike_windows_report(Tables(spark, tables_dir).abandon_events, policy)


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway callbacks set against the payments: money without a booking, bookings without money."""
    t = Tables(spark, tables_dir)
    return pl.payment_reconciliation(t.payment_events, t.payments, t.bookings)


def abuse_policy_backtest(spark: SparkSession, tables_dir: str,
                          rules: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """Other abuse rules tried on past holds: abandons prevented against paid bookings lost.

    ``rules`` lists (strikes until a block, window minutes, block minutes)."""
    t = Tables(spark, tables_dir)
    rules = rules or list(product((2, 3, 5), (60, 1440), (120, 1440)))
    return bt.abuse_policy_backtest(t.abandon_events, t.bookings, rules)


def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: _dt.date = _dt.date(2023, 12, 18)) -> DataFrame:
    """Confirmed bookings that each slot of the four weeks from ``cutoff`` will get."""
    t = Tables(spark, tables_dir)
    return fc.demand_forecast(t.availability, t.bookings, cutoff)


def anonymized_export(spark: SparkSession, tables_dir: str, secret: str, output_dir: str | None = None) -> DataFrame:
    """Bookings without names, contacts, plates or addresses; with ``output_dir`` also the tables
    around them.  Keep ``secret`` to have the same codes in later exports."""
    t = Tables(spark, tables_dir)
    out = an.anonymized_tables({n: t.get(n) for n in (
        "bookings", "users", "payments", "booking_status_logs", "audit_logs")}, secret)
    if output_dir:
        for name, table in out.items():
            write_table(table, f"{output_dir}/{name}")
    return out["bookings"]


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
