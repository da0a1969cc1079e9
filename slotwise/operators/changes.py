"""Table changes: each takes a snapshot and a DataFrame of commands and returns
a verdict per command plus the changed tables and the rows to append.

Commands are applied in (ts, command_id) order.  Where the order matters the
result is derived in closed form with aggregates (first accepted command per
key, running totals) rather than a per-key loop, so a key with many commands
never lands whole in one task.  New rows get ids hashed from the command that
made them, so a retried task or a rerun produces the same ids.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions import codes
from slotwise.operators import quality
from slotwise.operators.abuse import screen_requests
from slotwise.operators.capacity import (assign_queue_numbers, bookable_dates, confirmed_queue_base, generate_slots,
                                         slot_id)
from slotwise.operators.joins import latest_per_key, left_join_nullable
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import cut_lineage, date_lit, ts_lit, write_and_read
from slotwise.sources.schemas import SCHEMAS

MONEY = T.DecimalType(10, 2)


@dataclass
class ChangeResult:
    """Verdicts of a batch of commands, the tables they changed and rows to append."""
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


def derived_id(*parts: Column | str) -> Column:
    """A UUID-shaped id hashed from the given values."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")).cast("string")
            for p in parts]
    h = F.sha2(F.concat_ws("|", *cols), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select ``df`` in the declared column order of ``table``; absent columns are null."""
    schema = SCHEMAS[table]
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def replace_rows(table: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """``table`` with the rows whose ``key`` appears in ``changed`` replaced by those rows."""
    keep = table.join(changed.select(key), key, "left_anti")
    return keep.unionByName(changed.select(*table.columns))


def audit_rows(df: DataFrame, action: Column, target_table: str, target_id: Column,
               user_id: Column, details: Column, created_at: Column, salt: Column) -> DataFrame:
    """Audit-log rows for changes, one per row of ``df``."""
    out = df.select(user_id.alias("user_id"), action.alias("action"),
                    F.lit(target_table).alias("target_table"), target_id.alias("target_id"),
                    details.alias("details"), created_at.alias("created_at"),
                    salt.cast("string").alias("_salt"))
    out = out.withColumn("id", derived_id(F.lit("audit"), "action", "target_id", "_salt"))
    return conform(out, "audit_logs")


def status_log_rows(df: DataFrame, booking_id: Column, status: Column, changed_by: Column,
                    created_at: Column, salt: Column) -> DataFrame:
    out = df.select(booking_id.alias("booking_id"), status.alias("status"),
                    changed_by.alias("changed_by"), created_at.alias("created_at"),
                    salt.cast("string").alias("_salt"))
    out = out.withColumn("id", derived_id(F.lit("status-log"), "booking_id", "status", "_salt"))
    return conform(out, "booking_status_logs")


def abandon_event_rows(df: DataFrame, command_id: Column, ts: Column) -> DataFrame:
    """Abandon events (command_id, ts, booking_id, ip_address, user_id)."""
    return df.select(command_id.cast("bigint").alias("command_id"), ts.alias("ts"),
                     "booking_id", "ip_address", "user_id")


def event_command_id(*parts: Column | str) -> Column:
    """A positive 63-bit command id hashed from the given values."""
    return F.abs(F.xxhash64(*[F.col(p) if isinstance(p, str) else p for p in parts]))


# ---------------------------------------------------------------- holds

def place_holds(requests: DataFrame, blocks: DataFrame,
                policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Screen hold requests against blocks; accepted ones become ``locked`` bookings
    that expire ``hold_minutes`` after the request.  Capacity is not checked.

    ``requests`` has command_id, ts, availability_id, service_id, variant_id,
    user_id and client_ip.  Returns (verdicts, new booking rows).
    """
    screened = screen_requests(requests, blocks, policy)
    base = requests.select("command_id", "availability_id", "service_id", "variant_id")
    v = screened.join(base, "command_id", "inner")
    accepted = F.col("reason").isNull()
    v = v.withColumn("accepted", accepted).withColumn(
        "booking_id", F.when(accepted, derived_id(F.lit("hold"), F.col("command_id"))))
    v = cut_lineage(v)
    verdicts = v.select("command_id", "accepted", "reason", "client_ip", "minutes_left",
                        "booking_id")
    hold = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.hold_minutes))
    new = v.where(accepted).select(
        F.col("booking_id").alias("id"), "user_id", "service_id", "variant_id",
        "availability_id", F.lit(False).alias("is_walkin"), F.lit("online").alias("payment_method"),
        F.lit("pending").alias("status"), F.lit("locked").alias("booking_status"),
        (F.col("ts") + hold).alias("expires_at"), F.col("client_ip").alias("ip_address"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return verdicts, conform(new, "bookings")


def release_holds(bookings: DataFrame, commands: DataFrame) -> ChangeResult:
    """Apply hold releases: a ``locked`` booking becomes ``expired`` and yields an
    abandon event; anything else is refused.

    ``commands`` has command_id, ts, booking_id.  Only the first command of a
    booking (by ts, command_id) can find it locked, so acceptance is decided by
    comparing each command with its booking's first one.
    """
    c = commands.dropDuplicates(["command_id"]).select("command_id", "ts", "booking_id")
    first = c.groupBy("booking_id").agg(F.min(F.struct("ts", "command_id")).alias("_first"))
    b = bookings.select(F.col("id").alias("booking_id"), F.col("booking_status").alias("_bs"),
                        "ip_address", "user_id", F.lit(True).alias("_found"))
    j = c.join(first, "booking_id", "left").join(b, "booking_id", "left")
    is_first = F.col("_first") == F.struct("ts", "command_id")
    reason = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(~F.coalesce(is_first & (F.col("_bs") == "locked"), F.lit(False)),
                    F.lit("not_locked")))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    verdicts = j.select("command_id", "booking_id", "accepted", "reason")
    released = j.where("accepted")
    new_rows = (bookings.join(released.select(F.col("booking_id").alias("id"),
                                              F.col("ts").alias("_rel_ts")), "id", "inner")
                .withColumn("booking_status", F.lit("expired"))
                .withColumn("updated_at", F.col("_rel_ts")).drop("_rel_ts"))
    events = abandon_event_rows(released, F.col("command_id"), F.col("ts"))
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, new_rows)},
                        {"abandon_events": events})


def expire_holds(bookings: DataFrame, as_of: _dt.datetime | None = None,
                 policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Expire holds whose time ran out before ``as_of``; one abandon event each,
    timed at the hold's expiry.  Rerunning on the output changes nothing."""
    now = ts_lit(as_of or policy.as_of)
    overdue = (F.col("booking_status") == "locked") & (F.col("expires_at") < now)
    due = bookings.where(overdue)
    verdicts = due.select(F.col("id").alias("booking_id"), "user_id", "ip_address",
                          F.col("expires_at").alias("abandoned_at"))
    swept = bookings.withColumns({
        "booking_status": F.when(overdue, F.lit("expired")).otherwise(F.col("booking_status")),
        "updated_at": F.when(overdue, now).otherwise(F.col("updated_at"))})
    events = abandon_event_rows(verdicts, event_command_id(F.lit("expiry"), F.col("booking_id")),
                                F.col("abandoned_at"))
    return ChangeResult(verdicts, {"bookings": swept},
                        {"abandon_events": events})


def purge_expired(bookings: DataFrame, payments: DataFrame, logs: DataFrame,
                  as_of: _dt.datetime | None = None,
                  policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Delete expired holds older than the retention period that nothing refers
    to; report the referenced ones instead of failing."""
    cutoff = ts_lit(as_of or policy.as_of) - F.make_dt_interval(F.lit(policy.purge_after_days))
    cand = bookings.where((F.col("booking_status") == "expired") & (F.col("expires_at") < cutoff))
    refs = (payments.select("booking_id").unionByName(logs.select("booking_id"))
            .where(F.col("booking_id").isNotNull()).distinct()
            .withColumn("_ref", F.lit(True)))
    j = cand.select(F.col("id").alias("booking_id")).join(refs, "booking_id", "left")
    referenced = F.coalesce(F.col("_ref"), F.lit(False))
    verdicts = j.select("booking_id", (~referenced).alias("deleted"),
                        F.when(referenced, F.lit("referenced")).alias("reason"))
    gone = verdicts.where("deleted").select(F.col("booking_id").alias("id"))
    return ChangeResult(verdicts, {"bookings": bookings.join(gone, "id", "left_anti")})


def delete_past_slots(availability: DataFrame, bookings: DataFrame,
                      as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Delete slots dated before today that no booking references."""
    today = date_lit((as_of or policy.as_of).date())
    cmds = availability.where(F.col("date") < today).select(F.col("id").alias("availability_id"))
    refs = (bookings.where(F.col("availability_id").isNotNull())
            .groupBy("availability_id").agg(F.count(F.lit(1)).alias("referencing")))
    j = cmds.join(refs, "availability_id", "left")
    n = F.coalesce(F.col("referencing"), F.lit(0)).cast("bigint")
    verdicts = j.select("availability_id", (n == 0).alias("deleted"),
                        F.when(n > 0, F.lit("referenced")).alias("reason"),
                        n.alias("referencing"))
    gone = verdicts.where("deleted").select(F.col("availability_id").alias("id"))
    return ChangeResult(verdicts, {"availability": availability.join(gone, "id", "left_anti")})


# ---------------------------------------------------------------- details and money

def update_details(bookings: DataFrame, commands: DataFrame) -> ChangeResult:
    """Apply guest and vehicle detail updates that pass the booking form checks,
    only while the booking is a hold; the last accepted command per booking wins.

    ``commands`` has command_id, ts, booking_id and the six checked fields plus
    motorcycle_description.
    """
    fields = quality.DETAIL_FIELDS + ["motorcycle_description"]
    c = commands.withColumn("error_fields", quality.detail_errors(commands))
    b = bookings.select(F.col("id").alias("booking_id"), F.col("booking_status").alias("_bs"),
                        F.lit(True).alias("_found"))
    j = c.join(b, "booking_id", "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(F.size("error_fields") > 0, F.lit("invalid"))
              .when(~F.coalesce(F.col("_bs") == "locked", F.lit(False)), F.lit("not_locked")))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    verdicts = j.select("command_id", "booking_id", "accepted", "reason", "error_fields")
    from slotwise.functions.text import utrim
    winners = latest_per_key(j.where("accepted"), "booking_id", ["ts", "command_id"],
                             fields + ["ts"])
    trimmed = winners.select(F.col("booking_id").alias("id"), F.col("ts").alias("_ts"),
                             *[utrim(F.col(f)).alias(f"_new_{f}") if f in quality.DETAIL_FIELDS
                               else F.col(f).alias(f"_new_{f}") for f in fields])
    changed = bookings.join(trimmed, "id", "inner")
    for f in fields:
        changed = changed.withColumn(f, F.col(f"_new_{f}"))
    changed = changed.withColumn("updated_at", F.col("_ts")).select(*bookings.columns)
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, changed)})


def price_of_booking(bookings: DataFrame, services: DataFrame, variants: DataFrame) -> DataFrame:
    """Price per booking: its variant's when the variant exists, else its service's."""
    v = variants.select(F.col("id").alias("variant_id"), F.col("price").alias("_vp"))
    s = services.select(F.col("id").alias("service_id"), F.col("price").alias("_sp"))
    b = bookings.join(v, "variant_id", "left").join(s, "service_id", "left")
    return b.select(F.col("id").alias("booking_id"), "booking_status",
                    F.coalesce("_vp", "_sp").alias("price"))


def create_invoices(bookings: DataFrame, services: DataFrame, variants: DataFrame,
                    requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Price invoice requests for held bookings: 'full' pays all, any other type
    pays half rounded half up to the cent; the invoice starts unpaid.

    ``requests`` has request_id, booking_id, payment_type and optionally ts.
    """
    priced = price_of_booking(bookings, services, variants).withColumn("_found", F.lit(True))
    j = requests.join(priced, "booking_id", "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(~F.coalesce(F.col("booking_status") == "locked", F.lit(False)),
                    F.lit("not_locked")))
    full = F.coalesce(F.col("payment_type") == "full", F.lit(False))
    half = F.round(F.col("price") * F.lit(policy.partial_share).cast(T.DecimalType(3, 2)), 2)
    amount = F.col("price").cast(MONEY)
    paid = F.when(full, amount).otherwise(half.cast(MONEY))
    balance = F.when(full, F.lit(0).cast(MONEY)).otherwise((amount - paid).cast(MONEY))
    j = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    verdicts = j.select("request_id", "booking_id", "accepted", "reason",
                        F.when(ok, amount).alias("amount"), F.when(ok, paid).alias("amount_paid"),
                        F.when(ok, balance).alias("remaining_balance"),
                        F.when(ok, full).alias("is_fully_paid"))
    created = F.col("ts") if "ts" in requests.columns else F.lit(None).cast("timestamp_ntz")
    new = j.where(ok).select(
        derived_id(F.lit("invoice"), F.col("request_id")).alias("id"), "booking_id",
        amount.alias("amount"), paid.alias("amount_paid"), balance.alias("remaining_balance"),
        F.col("payment_type"), full.alias("is_fully_paid"), F.lit("unpaid").alias("status"),
        F.lit(0).alias("payment_attempts"), created.alias("created_at"))
    return ChangeResult(verdicts, {}, {"payments": conform(new, "payments")})


def reprice_variants(bookings: DataFrame, variants: DataFrame, payments: DataFrame,
                     commands: DataFrame, as_of: _dt.datetime | None = None,
                     policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Change bookings' variants and reprice their payments.

    ``commands`` has booking_id, variant_id (the new one) and optionally
    actor_id.  With no payment the command is refused and nothing changes.
    From the latest payment: the amount becomes the new price, the balance
    never drops below zero, and an overpayment is reported as a refund.
    """
    now = ts_lit(as_of or policy.as_of)
    v = variants.select(F.col("id").alias("variant_id"), F.col("price").alias("_price"))
    lp = latest_per_key(payments.withColumnRenamed("id", "payment_id"), "booking_id",
                        ["created_at", "payment_id"], ["amount_paid"])
    j = commands.join(v, "variant_id", "left").join(lp, "booking_id", "left")
    j = j.join(payments.select("booking_id").distinct().withColumn("_has", F.lit(True)),
               "booking_id", "left")
    has_payment = F.col("_has").isNotNull()
    amount = F.col("_price").cast(MONEY)
    paid = F.coalesce(F.col("amount_paid"), F.lit(0).cast(MONEY))
    remaining = F.greatest(F.lit(0).cast(MONEY), (amount - paid)).cast(MONEY)
    refund = F.greatest(F.lit(0).cast(MONEY), (paid - amount)).cast(MONEY)
    j = j.withColumn("accepted", has_payment).withColumn(
        "reason", F.when(~has_payment, F.lit("no_payment")))
    ok = F.col("accepted")
    verdicts = j.select("booking_id", F.col("variant_id").alias("new_variant_id"), "accepted",
                        "reason", F.when(ok, amount).alias("amount"),
                        F.when(ok, remaining).alias("remaining_balance"),
                        F.when(ok, remaining == 0).alias("is_fully_paid"),
                        F.when(ok, refund).alias("refund"), F.when(ok, remaining).alias("to_collect"))
    acc = verdicts.where("accepted")
    actor = F.col("actor_id") if "actor_id" in commands.columns else F.lit(None).cast("string")
    new_b = (bookings.join(acc.select(F.col("booking_id").alias("id"), "new_variant_id"), "id")
             .withColumn("variant_id", F.col("new_variant_id")).withColumn("updated_at", now)
             .select(*bookings.columns))
    new_p = (payments.join(acc.select("booking_id", F.col("amount").alias("_a"),
                                      F.col("remaining_balance").alias("_r"),
                                      F.col("is_fully_paid").alias("_f")), "booking_id")
             .withColumn("amount", F.col("_a")).withColumn("remaining_balance", F.col("_r"))
             .withColumn("is_fully_paid", F.col("_f")).select(*payments.columns))
    audits = audit_rows(j.where(ok), F.lit("variant_updated"), "bookings", F.col("booking_id"),
                        actor, F.to_json(F.struct(F.col("variant_id").alias("variant_id"))), now,
                        F.col("variant_id"))
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, new_b),
                                   "payments": replace_rows(payments, new_p)},
                        {"audit_logs": audits})


def settle_balances(payments: DataFrame, commands: DataFrame,
                    as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Settle every payment of the given bookings: balance 0, fully paid, paid
    now; the amount paid is left as it was."""
    now = ts_lit(as_of or policy.as_of)
    cmds = commands.select("booking_id", *(["actor_id"] if "actor_id" in commands.columns else []))
    changed = (payments.join(cmds.select("booking_id").distinct(), "booking_id", "inner")
               .withColumn("remaining_balance", F.lit(0).cast(MONEY))
               .withColumn("is_fully_paid", F.lit(True)).withColumn("paid_at", now))
    verdicts = changed.select(F.col("id").alias("payment_id"), "booking_id", "amount",
                              "amount_paid", "remaining_balance", "is_fully_paid", "paid_at")
    actor = F.col("actor_id") if "actor_id" in cmds.columns else F.lit(None).cast("string")
    settled = cmds.join(payments.select("booking_id").distinct(), "booking_id", "left_semi")
    audits = audit_rows(settled, F.lit("marked_fully_paid"), "bookings", F.col("booking_id"),
                        actor, F.lit(None).cast("string"), now, F.col("booking_id"))
    return ChangeResult(verdicts, {"payments": replace_rows(payments, changed)},
                        {"audit_logs": audits})


# ---------------------------------------------------------------- confirmation

def confirm_payments(events: DataFrame, payments: DataFrame, bookings: DataFrame,
                     policy: Policy = DEFAULT_POLICY,
                     prior: DataFrame | None = None) -> ChangeResult:
    """Apply gateway callbacks: confirm each paid booking once.

    A 'PAID' callback for a known payment confirms the payment's booking unless
    it is already confirmed; only the booking's first such callback counts, later
    ones are repeats.  A confirmed booking gets its online reference code and the
    next queue numbers of its slot (in order of callback time, then booking id);
    all its payments are marked paid and one 'confirmed' status log is written, if
    the booking exists.
    Expired holds are revived, and flagged as such.

    ``prior`` (booking_id, availability_id, queue_number) lists confirmations
    made by earlier batches of the same feed: their bookings only get repeats,
    and their queue numbers count towards each slot's highest number.  The
    ``confirmations`` append holds this batch's ones in the same shape.
    """
    e = events.dropDuplicates(["command_id"]).select(
        "command_id", "ts", F.col("external_id").alias("payment_id"), "status")
    p = payments.select(F.col("id").alias("payment_id"), "booking_id",
                        F.lit(True).alias("_known"))
    b = bookings.select(F.col("id").alias("booking_id"), F.col("booking_status").alias("_bs"),
                        "availability_id", F.lit(True).alias("_booked"))
    j = e.join(p, "payment_id", "left").join(b, "booking_id", "left")
    if prior is not None:
        seen = prior.select("booking_id").distinct().withColumn("_prior", F.lit(True))
        j = j.join(seen, "booking_id", "left")
    else:
        j = j.withColumn("_prior", F.lit(None).cast("boolean"))
    paid = F.col("status") == "PAID"
    known = F.col("_known").isNotNull()
    already = F.coalesce(F.col("_bs") == "confirmed", F.lit(False))
    earlier = F.coalesce(F.col("_prior"), F.lit(False))
    eligible = j.where(paid & known & ~already & ~earlier)
    first = eligible.groupBy(F.col("booking_id").alias("_fb")).agg(
        F.min(F.struct("ts", "command_id")).alias("_first"))
    j = j.join(first, F.col("booking_id").eqNullSafe(F.col("_fb")), "left").drop("_fb")
    is_first = F.col("_first") == F.struct("ts", "command_id")
    verdict = (F.when(~F.coalesce(paid, F.lit(False)), F.lit("ignored"))
               .when(~known, F.lit("unknown_payment"))
               .when(already, F.lit("already_confirmed"))
               .when(~earlier & is_first, F.lit("confirmed")).otherwise(F.lit("repeat")))
    # The numbering and the verdicts both read the judged callbacks.
    j = write_and_read(j.withColumn("verdict", verdict), "judged-callbacks")
    new = j.where(F.col("verdict") == "confirmed").select(
        "command_id", "booking_id", "availability_id", F.col("ts").alias("confirmed_at"), "_bs")
    base = confirmed_queue_base(bookings)
    if prior is not None:
        base = (base.unionByName(prior.where(F.col("availability_id").isNotNull())
                                 .select("availability_id",
                                         F.col("queue_number").alias("queue_base")))
                .groupBy("availability_id").agg(F.max("queue_base").alias("queue_base")))
    numbered = assign_queue_numbers(new, base)
    numbered = numbered.select("command_id", F.col("queue_number"),
                               F.coalesce(F.col("_bs") == "expired", F.lit(False)).alias("revived"),
                               codes.online_code(F.col("booking_id"), policy)
                               .alias("reference_code"))
    # Verdicts, confirmations, logs and the new tables all read this table; it is
    # materialized once so each output does not recompute the numbering.
    out = cut_lineage(j.join(numbered, "command_id", "left"))
    verdicts = out.select("command_id", F.when(known, F.col("booking_id")).alias("booking_id"),
                          "verdict", "revived", "reference_code", "queue_number")
    conf = out.where(F.col("verdict") == "confirmed").select(
        "booking_id", F.col("ts").alias("_ts"), F.col("queue_number").alias("_q"),
        F.col("reference_code").alias("_code"), "command_id", "_booked")
    new_b = (bookings.join(conf.drop("_booked").withColumnRenamed("booking_id", "id"), "id", "inner")
             .withColumn("booking_status", F.lit("confirmed"))
             .withColumn("reference_code", F.col("_code")).withColumn("queue_number", F.col("_q"))
             .withColumn("updated_at", F.col("_ts")).select(*bookings.columns))
    new_p = (payments.join(conf.select("booking_id", "_ts"), "booking_id", "inner")
             .withColumn("status", F.lit("paid")).withColumn("paid_at", F.col("_ts"))
             .select(*payments.columns))
    logs = status_log_rows(conf.where("_booked"), F.col("booking_id"), F.lit("confirmed"),
                           F.lit(None).cast("string"), F.col("_ts"), F.col("command_id"))
    confirmations = out.where(F.col("verdict") == "confirmed").select(
        "booking_id", "availability_id", "queue_number", "reference_code", "revived",
        F.col("ts").alias("confirmed_at"), "command_id")
    confirmed_b, confirmed_p = with_confirmations(bookings, payments, confirmations)
    return ChangeResult(verdicts, {"bookings": confirmed_b, "payments": confirmed_p},
                        {"booking_status_logs": logs, "confirmations": confirmations,
                         "booking_changes": new_b, "payment_changes": new_p})


def with_confirmations(bookings: DataFrame, payments: DataFrame,
                       confirmations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bookings and payments tables with ``confirmations`` applied, at most one per booking.

    Rows are changed where they stand, so that each table is joined once."""
    c = confirmations.select("booking_id", F.col("queue_number").alias("_q"), F.col("reference_code").alias("_code"),
                             F.col("confirmed_at").alias("_ts"), F.lit(True).alias("_hit"))

    def changed(table: DataFrame, joined: DataFrame, new: dict[str, Column]) -> DataFrame:
        return joined.select(*[F.when(F.col("_hit"), new[n]).otherwise(F.col(n)).alias(n) if n in new else n
                               for n in table.columns])

    return (changed(bookings, bookings.join(c.withColumnRenamed("booking_id", "id"), "id", "left"), {
                "booking_status": F.lit("confirmed"), "reference_code": F.col("_code"),
                "queue_number": F.col("_q"), "updated_at": F.col("_ts")}),
            changed(payments, left_join_nullable(payments, c.select("booking_id", "_ts", "_hit"), "booking_id", "id"), {
                "status": F.lit("paid"), "paid_at": F.col("_ts")}))


def nightly_update(tables: dict[str, DataFrame], as_of: _dt.datetime | None = None,
                   policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Confirm what was paid, expire overdue holds, add the coming slots, and list what can then be booked.

    Each change starts from the tables that the one before has left, so a paid hold keeps its
    place and an overdue one frees it.  Over the changed tables the same slots are listed again,
    none of them new.
    """
    paid = confirm_payments(tables["payment_events"], tables["payments"], tables["bookings"], policy)
    expired = expire_holds(write_and_read(paid.tables["bookings"], "paid-bookings"), as_of, policy)
    bookings = expired.tables["bookings"]
    slots = tables["availability"]
    fresh = generate_slots(tables["services"], slots, as_of, policy).withColumns({
        "id": slot_id(F.col("service_id"), F.col("date")), "created_at": ts_lit(as_of or policy.as_of)})
    fresh = write_and_read(conform(fresh, "availability"), "fresh-slots")
    listed = [bookable_dates(part, bookings, tables["closed_dates"], as_of, policy).withColumn("is_new", F.lit(is_new))
              for part, is_new in ((slots, False), (fresh, True))]
    return ChangeResult(
        listed[0].unionByName(listed[1]),
        {"bookings": bookings, "payments": paid.tables["payments"], "availability": slots.unionByName(fresh)},
        {"booking_status_logs": paid.appends["booking_status_logs"], "abandon_events": expired.appends["abandon_events"]})


# ---------------------------------------------------------------- staff steps

def advance_status(bookings: DataFrame, commands: DataFrame, policy: Policy = DEFAULT_POLICY,
                   start: str | None = None) -> ChangeResult:
    """Apply staff status steps per booking in (ts, command_id) order, from its
    stored status, or from ``start`` to replay a whole history; a step is accepted
    only when it is the one right after the booking's current status.

    ``commands`` has command_id, booking_id, target, actor_id, ts.  As the
    status only moves forward one step at a time, the accepted commands are:
    the first command for the step after the initial status, the first command
    for the next step after it, and so on.  Each is found with one aggregate per step, so no per-booking fold
    is needed.
    """
    seq = list(policy.status_sequence)
    order = F.struct("ts", "command_id")
    c = commands.withColumn("_ord", order)
    b = bookings.select(F.col("id").alias("booking_id"), F.col("booking_status").alias("_bs"),
                        (F.lit(start) if start else F.col("status")).alias("_initial"),
                        F.lit(True).alias("_found"))
    b = b.withColumn("_start", F.array_position(F.array(*map(F.lit, seq)), F.col("_initial")) - 1)
    c = c.join(b, "booking_id", "left")
    ok_booking = F.col("_found").isNotNull() & F.coalesce(F.col("_bs") == "confirmed", F.lit(False))
    live = c.where(ok_booking)
    accepted_at = None
    steps = []
    for i, target in enumerate(seq[1:]):
        cand = live.where(F.col("target") == target)
        first_step = F.col("_start") == i
        if accepted_at is None:
            cand = cand.where(first_step)
        else:
            cand = cand.join(accepted_at, "booking_id", "left").where(
                first_step | (F.col("_ord") > F.col("_prev_at"))).drop("_prev_at")
        step = cand.groupBy("booking_id").agg(F.min("_ord").alias(f"_at_{target}"))
        steps.append((target, step))
        accepted_at = step.select("booking_id", F.col(f"_at_{target}").alias("_prev_at"))
    for target, step in steps:
        c = c.join(step, "booking_id", "left")
    before = F.col("_initial")
    for target in seq[1:]:
        before = F.when(F.col(f"_at_{target}").isNotNull()
                        & (F.col("_ord") > F.col(f"_at_{target}")), F.lit(target)).otherwise(before)
    accepted = F.lit(False)
    for target in seq[1:]:
        accepted = accepted | F.coalesce(F.col("_ord") == F.col(f"_at_{target}"), F.lit(False))
    reason = (F.when(F.col("_found").isNull(), F.lit("not_found"))
              .when(~ok_booking, F.lit("not_confirmed"))
              .when(~accepted, F.lit("invalid_transition")))
    c = c.withColumn("status_before", F.when(ok_booking, before).otherwise(F.lit(seq[0])))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    verdicts = c.select("command_id", "booking_id", "status_before",
                        F.col("target").alias("target_status"), "accepted", "reason",
                        "actor_id", "ts")
    acc = verdicts.where("accepted")
    last = latest_per_key(acc, "booking_id", ["ts", "command_id"],
                          ["target_status", "actor_id", "ts"])
    new_b = (bookings.join(last.withColumnRenamed("booking_id", "id"), "id", "inner")
             .withColumn("status", F.col("target_status")).withColumn("updated_by", F.col("actor_id"))
             .withColumn("updated_at", F.col("ts")).select(*bookings.columns))
    logs = status_log_rows(acc, F.col("booking_id"), F.col("target_status"), F.col("actor_id"),
                           F.col("ts"), F.col("command_id"))
    audits = audit_rows(acc, F.concat(F.lit("status_changed_to_"), F.col("target_status")),
                        "bookings", F.col("booking_id"), F.col("actor_id"),
                        F.concat(F.col("status_before"), F.lit(" -> "), F.col("target_status")),
                        F.col("ts"), F.col("command_id"))
    return ChangeResult(verdicts.drop("actor_id", "ts"), {"bookings": replace_rows(bookings, new_b)},
                        {"booking_status_logs": logs, "audit_logs": audits, "_accepted": acc})
