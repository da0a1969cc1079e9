"""Staff and admin jobs driven by command tables, plus snapshot ingest and the
normalized audit trail.  Command jobs return verdicts and, with
``output_dir``, write the changed tables and appended rows (see ``write_result``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import admin as adm
from slotwise.operators import audit
from slotwise.operators import rebooking
from slotwise.operators.changes import audit_rows
from slotwise.plans.changes import write_result
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources import Tables
from slotwise.sources import ingest
from slotwise.sources.sinks import write_table


def apply_staff_walkins(spark: SparkSession, tables_dir: str, commands: DataFrame,
                        output_dir: str | None = None, as_of: _dt.datetime | None = None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff walk-ins: confirmed cash bookings with a paid payment and a log row."""
    t = Tables(spark, tables_dir)
    result = adm.staff_walkins(t.availability, t.bookings, t.services, t.service_variants,
                               commands, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_admin_walkins(spark: SparkSession, tables_dir: str, commands: DataFrame,
                        output_dir: str | None = None, as_of: _dt.datetime | None = None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Admin walk-ins on any date, counting holds; no payment or log row."""
    t = Tables(spark, tables_dir)
    result = adm.admin_walkins(t.availability, t.bookings, commands, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_status_overrides(spark: SparkSession, tables_dir: str, commands: DataFrame,
                           output_dir: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Admin status overrides with old and new values audited."""
    t = Tables(spark, tables_dir)
    result = adm.override_status(t.bookings, commands, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_reschedules(spark: SparkSession, tables_dir: str, commands: DataFrame,
                      output_dir: str | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Group moves of bookings to a slot of a new date when the group fits."""
    t = Tables(spark, tables_dir)
    result = adm.bulk_reschedule(t.bookings, t.availability, t.users, commands, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_capacity_requests(spark: SparkSession, tables_dir: str, commands: DataFrame,
                            output_dir: str | None = None, as_of: _dt.datetime | None = None,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Slot inserts, updates and edits after the capacity checks."""
    t = Tables(spark, tables_dir)
    result = adm.upsert_capacity(t.availability, t.services, t.users, t.bookings, commands,
                                 as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_catalog_changes(spark: SparkSession, tables_dir: str, commands: DataFrame,
                          output_dir: str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Service and variant additions and service edits after the catalog checks."""
    t = Tables(spark, tables_dir)
    result = adm.upsert_catalog(t.services, t.service_variants, commands, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_retirements(spark: SparkSession, tables_dir: str, commands: DataFrame,
                      output_dir: str | None = None) -> DataFrame:
    """Soft-deletes of services and variants."""
    t = Tables(spark, tables_dir)
    result = adm.retire_catalog(t.services, t.service_variants, commands)
    write_result(result, output_dir)
    return result.verdicts


def apply_closure_changes(spark: SparkSession, tables_dir: str, commands: DataFrame,
                          output_dir: str | None = None) -> DataFrame:
    """Closure additions and removals."""
    t = Tables(spark, tables_dir)
    result = adm.apply_closures(t.closed_dates, commands)
    write_result(result, output_dir)
    return result.verdicts


def apply_account_changes(spark: SparkSession, tables_dir: str, commands: DataFrame,
                          output_dir: str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Account sign-ups and profile edits after validation and conflict checks."""
    t = Tables(spark, tables_dir)
    result = adm.upsert_users(t.users, commands, policy)
    write_result(result, output_dir)
    return result.verdicts


def apply_staff_deletions(spark: SparkSession, tables_dir: str, commands: DataFrame,
                          output_dir: str | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff account deletions; referenced accounts and the actor's own are refused."""
    t = Tables(spark, tables_dir)
    result = adm.delete_staff(t.users, t.bookings, t.booking_status_logs, t.audit_logs,
                              commands, policy)
    write_result(result, output_dir)
    return result.verdicts


def snapshot_ingest(spark: SparkSession, tables_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """Ingest the nine table exports of ``tables_dir``: typed tables partitioned
    by month, a quarantine table and a load report, under ``output_dir``
    (a new folder under the checkpoint root when not given)."""
    output_dir = output_dir or new_run_dir(spark, "snapshot_ingest")
    return ingest.snapshot_ingest(spark, ingest.exports_in(tables_dir), output_dir)


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log normalized: action key, old and new status, details format."""
    return audit.audit_events(Tables(spark, tables_dir).audit_logs)


def change_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The audit row each staff change must leave, and whether the audit log has it.

    With ``output_dir`` the missing rows are written to its ``appends/audit_logs``; once
    they are in the audit log, a further run finds nothing missing."""
    t = Tables(spark, tables_dir)
    found = audit.change_audit(t.booking_status_logs, t.bookings, t.audit_logs)
    if output_dir:
        missing = audit_rows(found.where(~F.col("recorded")), F.col("action"), "bookings", F.col("target_id"),
                             F.col("user_id"), F.col("details"), F.col("created_at"), F.col("log_id"))
        write_table(missing, f"{output_dir}/appends/audit_logs")
    return found.drop("created_at")


def rebook_stranded(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None,
                    output_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A new date for each confirmed future booking whose slot was closed or is overbooked.

    With ``output_dir`` the bookings snapshot with the moves and the audit rows are written there."""
    t = Tables(spark, tables_dir)
    result = rebooking.rebook_stranded(t.bookings, t.availability, t.closed_dates, as_of, policy)
    write_result(result, output_dir)
    return result.verdicts


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
