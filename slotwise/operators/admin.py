"""Staff and admin table changes: walk-ins, status overrides, rescheduling,
capacity, catalog, closures and accounts.

Like the other changes, each takes the current tables and a DataFrame of
commands and returns a ``ChangeResult``.  Commands competing for the places of
one slot are ranked with ``positions`` (skew-safe) and accepted while the rank
fits in the room the slot had before the batch, which is what applying them
one by one would give for single-place requests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions import codes
from slotwise.functions.text import utrim
from slotwise.operators import quality
from slotwise.operators.capacity import assign_queue_numbers, slot_counts
from slotwise.operators.changes import (MONEY, ChangeResult, audit_rows, conform, derived_id,
                                        price_of_booking, replace_rows, status_log_rows)
from slotwise.operators.joins import earliest_per_key, latest_per_key, left_join_nullable
from slotwise.operators.positions import positions, running_sums
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import cut_lineage, date_lit

GUEST_FIELDS = ["guest_name", "guest_email", "guest_phone", "motorcycle_plate",
                "motorcycle_model", "motorcycle_color", "motorcycle_description"]


def _slot_of(availability: DataFrame) -> DataFrame:
    """One slot per (service_id, date): the first by id when the data repeats one."""
    return earliest_per_key(
        availability.withColumn("_sd", F.struct("service_id", "date")), "_sd", ["id"],
        ["id", "service_id", "date", "capacity", "is_open"]).drop("_sd")


def _cmd_cols(df: DataFrame, names: list[str]) -> list[Column]:
    return [F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names]


def _walkins(availability: DataFrame, bookings: DataFrame, services: DataFrame,
             variants: DataFrame, commands: DataFrame, counted: tuple[str, ...],
             full_only_today: bool, as_of: _dt.datetime | None,
             policy: Policy) -> tuple[DataFrame, DataFrame]:
    today = date_lit((as_of or policy.as_of).date())
    slots = _slot_of(availability).select(
        F.col("id").alias("availability_id"), "service_id", "date", "capacity", "is_open")
    cnt = slot_counts(bookings, counted, "_taken")
    slots = slots.join(cnt, "availability_id", "left").withColumn(
        "room", F.col("capacity") - F.coalesce(F.col("_taken"), F.lit(0)))
    c = commands.join(slots, ["service_id", "date"], "left")
    ranked = positions(c.where(F.col("availability_id").isNotNull()),
                       [F.col("ts").asc_nulls_first(), F.col("command_id").asc()],
                       by=["availability_id"], name="_slot_rank")
    c = ranked.unionByName(c.where(F.col("availability_id").isNull())
                           .withColumn("_slot_rank", F.lit(None).cast("bigint")))
    no_slot = F.col("availability_id").isNull() | ~F.coalesce(F.col("is_open"), F.lit(False))
    over = F.col("_slot_rank") > F.col("room")
    if full_only_today:
        over = over & (F.col("date") == today)
    reason = F.when(no_slot, F.lit("no_slot")).when(over, F.lit("full"))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    # Verdicts, new bookings, payments and logs all read the ranked commands.
    return cut_lineage(c), slots


def staff_walkins(availability: DataFrame, bookings: DataFrame, services: DataFrame,
                  variants: DataFrame, commands: DataFrame, as_of: _dt.datetime | None = None,
                  policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Staff walk-ins: a confirmed cash booking on an open slot, refused when the
    slot is full (confirmed bookings only) but only when the date is today; each
    accepted walk-in also gets a fully paid payment and a status log row.

    ``commands``: command_id, ts, service_id, variant_id, date, actor_id and the
    guest and vehicle fields.
    """
    c, _ = _walkins(availability, bookings, services, variants, commands, ("confirmed",),
                    True, as_of, policy)
    c = c.withColumn("booking_id", F.when(F.col("accepted"),
                                          derived_id(F.lit("staff-walkin"), F.col("command_id"))))
    acc = c.where("accepted")
    base = (bookings.where((F.col("booking_status") == "confirmed")
                           & F.col("availability_id").isNotNull())
            .groupBy("availability_id").agg(F.max("queue_number").alias("queue_base")))
    numbered = assign_queue_numbers(acc.withColumn("confirmed_at", F.col("ts")), base,
                                    id_col="command_id")
    numbered = numbered.withColumn("reference_code",
                                   codes.staff_walkin_code(F.col("booking_id"), policy))
    price = price_of_booking(
        numbered.select(F.col("booking_id").alias("id"), "service_id", "variant_id",
                        F.lit("confirmed").alias("booking_status")), services, variants)
    numbered = numbered.join(price.select("booking_id", F.col("price").cast(MONEY).alias("_price")),
                             "booking_id", "left")
    new_b = numbered.select(
        F.col("booking_id").alias("id"), *_cmd_cols(numbered, GUEST_FIELDS), "service_id",
        "variant_id", "availability_id", "reference_code", "queue_number",
        F.lit(True).alias("is_walkin"), F.lit("cash").alias("payment_method"),
        F.lit("pending").alias("status"), F.lit("confirmed").alias("booking_status"),
        F.col("actor_id").alias("updated_by"), F.col("ts").alias("updated_at"),
        F.col("ts").alias("created_at"))
    pay = numbered.select(
        derived_id(F.lit("walkin-payment"), F.col("command_id")).alias("id"), "booking_id",
        F.col("_price").alias("amount"), F.col("_price").alias("amount_paid"),
        F.lit(0).cast(MONEY).alias("remaining_balance"), F.lit("full").alias("payment_type"),
        F.lit(True).alias("is_fully_paid"), F.lit("paid").alias("status"),
        F.lit(0).alias("payment_attempts"), F.col("ts").alias("paid_at"),
        F.col("ts").alias("created_at"))
    logs = status_log_rows(numbered, F.col("booking_id"), F.lit("confirmed"), F.col("actor_id"),
                           F.col("ts"), F.col("command_id"))
    verdicts = c.select("command_id", "accepted", "reason", "booking_id").join(
        numbered.select("command_id", "queue_number", "reference_code"), "command_id", "left")
    return ChangeResult(verdicts, {"bookings": bookings.unionByName(conform(new_b, "bookings"))},
                        {"payments": conform(pay, "payments"), "booking_status_logs": logs})


def admin_walkins(availability: DataFrame, bookings: DataFrame, commands: DataFrame,
                  as_of: _dt.datetime | None = None,
                  policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Admin walk-ins on any date: an open slot with room counting holds and
    confirmed bookings; adds a confirmed booking with no payment or status log."""
    c, _ = _walkins(availability, bookings, None, None, commands, policy.occupying_states,
                    False, as_of, policy)
    c = c.withColumn("booking_id", F.when(F.col("accepted"),
                                          derived_id(F.lit("admin-walkin"), F.col("command_id"))))
    acc = c.where("accepted")
    base = (bookings.where(F.col("availability_id").isNotNull())
            .groupBy("availability_id").agg(F.max("queue_number").alias("queue_base")))
    numbered = assign_queue_numbers(acc.withColumn("confirmed_at", F.col("ts")), base,
                                    id_col="command_id")
    numbered = numbered.withColumn(
        "reference_code", codes.admin_walkin_code(F.col("booking_id"), F.col("ts"), policy))
    new_b = numbered.select(
        F.col("booking_id").alias("id"), *_cmd_cols(numbered, GUEST_FIELDS), "service_id",
        "variant_id", "availability_id", "reference_code", "queue_number",
        F.lit(True).alias("is_walkin"), F.lit("cash").alias("payment_method"),
        F.lit("pending").alias("status"), F.lit("confirmed").alias("booking_status"),
        F.col("actor_id").alias("updated_by"), F.col("ts").alias("updated_at"),
        F.col("ts").alias("created_at"))
    verdicts = c.select("command_id", "accepted", "reason", "booking_id").join(
        numbered.select("command_id", "queue_number", "reference_code"), "command_id", "left")
    return ChangeResult(verdicts, {"bookings": bookings.unionByName(conform(new_b, "bookings"))})


def override_status(bookings: DataFrame, commands: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Admin sets any of the admin statuses with no order check; each accepted
    command is audited with the old and new value; the last one per booking wins.

    ``commands``: command_id, ts, booking_id, status, actor_id.
    """
    b = bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("_stored"),
                        F.lit(True).alias("_found"))
    c = commands.join(b, "booking_id", "left")
    reason = (F.when(~F.coalesce(F.col("status").isin(*policy.admin_statuses), F.lit(False)),
                     F.lit("invalid_status"))
              .when(F.col("_found").isNull(), F.lit("not_found")))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = positions(c.where("accepted"), [F.col("ts").asc_nulls_first(), F.col("command_id").asc()],
                    by=["booking_id"], name="_n")
    prev = acc.select("booking_id", (F.col("_n") + 1).alias("_n"), F.col("status").alias("_prev"))
    acc = acc.join(prev, ["booking_id", "_n"], "left").withColumn(
        "old_status", F.when(F.col("_n") == 1, F.col("_stored")).otherwise(F.col("_prev")))
    verdicts = c.select("command_id", "booking_id", "accepted", "reason").join(
        acc.select("command_id", "old_status", F.col("status").alias("new_status")),
        "command_id", "left")
    last = latest_per_key(acc, "booking_id", ["ts", "command_id"], ["status", "actor_id", "ts"])
    new_b = (bookings.join(last.select(F.col("booking_id").alias("id"), F.col("status").alias("_s"),
                                       "actor_id", F.col("ts").alias("_ts")), "id")
             .withColumn("status", F.col("_s")).withColumn("updated_by", F.col("actor_id"))
             .withColumn("updated_at", F.col("_ts")).select(*bookings.columns))
    action = F.concat(F.lit("Status updated: "), F.coalesce(F.col("old_status"), F.lit("none")),
                      F.lit(" → "), F.col("status"))
    audits = audit_rows(acc, action, "bookings", F.col("booking_id"),
                        F.col("actor_id"),
                        F.to_json(F.struct(F.col("old_status").alias("old"),
                                           F.col("status").alias("new"))),
                        F.col("ts"), F.col("command_id"))
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, new_b)},
                        {"audit_logs": audits})


def _fitting_groups(groups: DataFrame) -> DataFrame:
    """``command_id`` of the groups that fit when each slot takes them in order of time.

    A running total accepts all groups before the first that is too large for what is
    left; groups too large by themselves drop out, and the rest is judged again.
    Every round fills a place of each slot still in question, so there are at most as
    many rounds as a slot has places.
    """
    accepted = None
    pending = groups.where(F.col("eligible") <= F.col("room"))
    while not pending.isEmpty():
        judged = cut_lineage(running_sums(
            pending, "eligible", [F.col("ts").asc_nulls_first(), F.col("command_id").asc()],
            by=["target_slot"], name="_running"))
        fit = judged.where(F.col("_running") <= F.col("room"))
        accepted = fit.select("command_id") if accepted is None else accepted.unionByName(
            fit.select("command_id"))
        used = fit.groupBy("target_slot").agg(F.sum("eligible").alias("_used"))
        pending = (judged.where(F.col("_running") > F.col("room")).join(used, "target_slot")
                   .withColumn("room", F.col("room") - F.col("_used")).drop("_used", "_running")
                   .where(F.col("eligible") <= F.col("room")))
    return groups.select("command_id").limit(0) if accepted is None else accepted


def bulk_reschedule(bookings: DataFrame, availability: DataFrame, users: DataFrame,
                    commands: DataFrame, policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Move groups of bookings to an open slot of a new date when the whole
    eligible group fits.

    ``commands``: command_id, ts, booking_ids (array), service_id, new_date,
    actor_id.  Eligible members are confirmed and neither cancelled nor picked
    up.  Groups aimed at one slot are judged in order against the room that the
    moves accepted before them leave, so the batch never overbooks and a refused
    group takes no room.
    Queue numbers are kept.  Reports requested, eligible, moved and notified
    (moved bookings with an email to write to).
    """
    members = commands.select("command_id", F.explode_outer("booking_ids").alias("booking_id"))
    eligible_b = bookings.where(
        (F.col("booking_status") == "confirmed")
        & ~F.coalesce(F.col("status").isin("cancelled", "picked_up"), F.lit(False)))
    u = users.select(F.col("id").alias("user_id"), F.col("email").alias("_ue"))
    el = left_join_nullable(eligible_b, u, "user_id", "id").select(
        F.col("id").alias("booking_id"),
        (~(F.coalesce(F.col("guest_email"), F.lit("")) == "")
         | ~(F.coalesce(F.col("_ue"), F.lit("")) == "")).alias("_mail"))
    m = members.join(el, "booking_id", "left")
    sizes = m.groupBy("command_id").agg(
        F.count("booking_id").alias("requested"),
        F.count_if(F.col("_mail").isNotNull()).alias("eligible"),
        F.count_if(F.coalesce(F.col("_mail"), F.lit(False))).alias("_mailable"))
    slots = _slot_of(availability).select(F.col("id").alias("target_slot"), "service_id",
                                          F.col("date").alias("new_date"), "capacity", "is_open")
    room = slot_counts(bookings, policy.occupying_states, "_taken").withColumnRenamed(
        "availability_id", "target_slot")
    slots = slots.join(room, "target_slot", "left").withColumn(
        "room", F.col("capacity") - F.coalesce(F.col("_taken"), F.lit(0)))
    c = commands.join(sizes, "command_id", "left").join(slots, ["service_id", "new_date"], "left")
    c = cut_lineage(c)
    fits = _fitting_groups(c.where(F.col("is_open") & (F.col("eligible") > 0)).select(
        "command_id", "ts", "target_slot", "eligible", "room")).withColumn("_fits", F.lit(True))
    c = c.join(fits, "command_id", "left")
    reason = (F.when(F.col("target_slot").isNull() | ~F.coalesce(F.col("is_open"), F.lit(False)),
                     F.lit("no_slot"))
              .when(F.col("eligible") == 0, F.lit("nothing_eligible"))
              .when(F.col("_fits").isNull(), F.lit("does_not_fit")))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    verdicts = c.select("command_id", "accepted", "reason", "target_slot",
                        F.col("requested").cast("bigint"), F.col("eligible").cast("bigint"),
                        F.when(ok, F.col("eligible")).otherwise(F.lit(0)).cast("bigint")
                        .alias("moved"),
                        F.when(ok, F.col("_mailable")).otherwise(F.lit(0)).cast("bigint")
                        .alias("notified"))
    moves = (m.where(F.col("_mail").isNotNull())
             .join(c.where(ok).select("command_id", "target_slot", "service_id", "ts", "actor_id"),
                   "command_id"))
    # A booking named by several accepted groups moves with the last one.
    moves = latest_per_key(moves, "booking_id", ["ts", "command_id"],
                           ["target_slot", "ts", "actor_id"], prefix="_mv_")
    new_b = (bookings.join(moves.withColumnRenamed("booking_id", "id"), "id")
             .withColumn("availability_id", F.col("_mv_target_slot"))
             .withColumn("updated_at", F.col("_mv_ts"))
             .withColumn("updated_by", F.col("_mv_actor_id"))
             .select(*bookings.columns))
    audits = audit_rows(c.where(ok), F.lit("bookings_rescheduled"), "availability",
                        F.col("target_slot"), F.col("actor_id"),
                        F.to_json(F.struct(F.col("booking_ids"), F.col("new_date"))), F.col("ts"),
                        F.col("command_id"))
    return ChangeResult(verdicts, {"bookings": replace_rows(bookings, new_b)},
                        {"audit_logs": audits})


# ---------------------------------------------------------------- capacity

CAPACITY_BLOCKING = ("REQUIRED", "CAPACITY_ZERO", "NOT_FOUND", "PAST_DATE", "BELOW_CONFIRMED")


def capacity_verdicts(requests: DataFrame, services: DataFrame, users: DataFrame,
                      confirmed_counts: DataFrame | None, as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First matching capacity rule per request.

    ``requests``: service_id, date, capacity, force (boolean, may be null), and
    ``found`` / ``availability_id`` for edits (``is_edit`` true).  Creates check
    REQUIRED, CAPACITY_ZERO, PAST_DATE, then the warnings NO_STAFF, LOW_STAFF,
    EXCEEDS_HOURS, TODAY_DATE; edits check CAPACITY_ZERO, NOT_FOUND, PAST_DATE,
    BELOW_CONFIRMED, then EXCEEDS_HOURS and TODAY_DATE.  ``force`` skips warnings.
    """
    today = date_lit((as_of or policy.as_of).date())
    staff = users.where(F.col("role").isin(*policy.staff_roles)).select(F.count(F.lit(1))).scalar()
    hours = (services.select(F.col("id").alias("service_id"),
                                  F.col("duration_hours").alias("_hours")))
    r = requests.join(hours, "service_id", "left")
    if confirmed_counts is not None:
        r = r.join(confirmed_counts, "availability_id", "left")
    else:
        r = r.withColumn("_confirmed", F.lit(None).cast("bigint"))
    cap = F.col("capacity")
    force = F.coalesce(F.col("force"), F.lit(False))
    edit = F.coalesce(F.col("is_edit"), F.lit(False))
    exceeds = (F.col("_hours") > 0) & (cap * F.col("_hours") > policy.max_daily_hours)
    create = (
        F.when(F.col("service_id").isNull() | F.col("date").isNull() | cap.isNull() | (cap == 0),
               F.lit("REQUIRED"))
        .when(cap < 1, F.lit("CAPACITY_ZERO"))
        .when(F.col("date") < today, F.lit("PAST_DATE"))
        .when(~force & (staff == 0), F.lit("NO_STAFF"))
        .when(~force & (staff == 1) & (cap > policy.single_staff_capacity), F.lit("LOW_STAFF"))
        .when(~force & exceeds, F.lit("EXCEEDS_HOURS"))
        .when(~force & (F.col("date") == today), F.lit("TODAY_DATE"))
        .otherwise(F.lit("OK")))
    edit_v = (
        F.when(cap.isNull() | (cap < 1), F.lit("CAPACITY_ZERO"))
        .when(~F.coalesce(F.col("found"), F.lit(False)), F.lit("NOT_FOUND"))
        .when(F.col("date") < today, F.lit("PAST_DATE"))
        .when(cap < F.coalesce(F.col("_confirmed"), F.lit(0)), F.lit("BELOW_CONFIRMED"))
        .when(~force & exceeds, F.lit("EXCEEDS_HOURS"))
        .when(~force & (F.col("date") == today), F.lit("TODAY_DATE"))
        .otherwise(F.lit("OK")))
    return r.withColumn("verdict", F.when(edit, edit_v).otherwise(create)).drop(
        "_hours", "_confirmed")


def upsert_capacity(availability: DataFrame, services: DataFrame, users: DataFrame,
                    bookings: DataFrame, commands: DataFrame, as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Insert or update slots by (service_id, date), or edit a slot by id, after
    the capacity checks; slots are open unless the command says false.  The last
    accepted command per slot wins.

    ``commands``: command_id, ts, availability_id (edits), service_id, date,
    capacity, is_open, force.
    """
    existing = _slot_of(availability).select(F.col("id").alias("_slot"), "service_id", "date")
    by_id = availability.select(F.col("id").alias("availability_id"),
                                F.col("service_id").alias("_e_service"),
                                F.col("date").alias("_e_date"), F.lit(True).alias("found"))
    by_id = earliest_per_key(by_id, "availability_id", ["_e_service"],
                             ["_e_service", "_e_date", "found"])
    c = commands.withColumn("is_edit", F.col("availability_id").isNotNull())
    c = c.join(by_id, "availability_id", "left")
    c = c.withColumn("service_id", F.when(F.col("is_edit"), F.col("_e_service"))
                     .otherwise(F.col("service_id")))
    c = c.withColumn("date", F.when(F.col("is_edit"), F.col("_e_date")).otherwise(F.col("date")))
    confirmed = slot_counts(bookings, ["confirmed"], "_confirmed")
    v = capacity_verdicts(c, services, users, confirmed, as_of, policy)
    v = v.join(existing, ["service_id", "date"], "left")
    target = F.when(F.col("is_edit"), F.col("availability_id")).otherwise(
        F.coalesce(F.col("_slot"), derived_id(F.lit("slot"), F.col("service_id"),
                                              F.date_format("date", "yyyy-MM-dd"))))
    v = v.withColumn("target_id", F.when(F.col("verdict") == "OK", target))
    v = v.withColumn("accepted", F.col("verdict") == "OK")
    verdicts = v.select("command_id", "accepted", "verdict",
                        F.col("verdict").isin(*CAPACITY_BLOCKING).alias("blocking"),
                        F.col("target_id").alias("availability_id"))
    last = latest_per_key(v.where("accepted"), "target_id", ["ts", "command_id"],
                          ["service_id", "date", "capacity", "is_open", "ts"])
    old = availability.select("id", F.col("created_at").alias("_created"))
    rows = (last.withColumnRenamed("target_id", "id").join(old, "id", "left")
            .select("id", "service_id", "date", F.col("capacity").cast("int"),
                    F.coalesce(F.col("is_open"), F.lit(True)).alias("is_open"),
                    F.coalesce(F.col("_created"), F.col("ts")).alias("created_at")))
    return ChangeResult(verdicts, {"availability": replace_rows(availability,
                                                                conform(rows, "availability"))})


# ---------------------------------------------------------------- catalog

def upsert_catalog(services: DataFrame, variants: DataFrame, commands: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Add services and variants and edit active services, after the catalog
    checks; text is trimmed and an empty description is stored as null.

    ``commands``: command_id, ts, kind ('service' or 'variant'), target_id (set
    to edit a service), service_id (of a new variant), name, description, price,
    duration_hours, image_url, force.
    """
    c = commands
    name = utrim(F.col("name"))
    price = F.col("price").try_cast(T.DecimalType(38, 2))  # a text that is no number counts as missing
    svc = (services.select(F.col("id").alias("_sid"), F.col("duration_hours").alias("_sh"),
                                F.col("is_active").alias("_sa")))
    c = c.join(svc, F.coalesce(F.col("target_id"), F.col("service_id")) == F.col("_sid"), "left")
    required = name.isNull() | (name == "") | price.isNull() | (price == 0)
    is_service = F.col("kind") == "service"
    is_edit = is_service & F.col("target_id").isNotNull()
    force = F.coalesce(F.col("force"), F.lit(False))
    verdict = (F.when(~F.coalesce(F.col("kind").isin("service", "variant"), F.lit(False)),
                      F.lit("UNKNOWN_KIND"))
               .when(is_edit & ~F.coalesce(F.col("_sa"), F.lit(False)), F.lit("NOT_FOUND"))
               .when(required, F.lit("REQUIRED"))
               .when(is_service & ~is_edit & (price < 0), F.lit("NEGATIVE_PRICE"))
               .when(price.try_cast(MONEY).isNull(), F.lit("PRICE_TOO_LARGE"))
               .when(~is_service & ~force
                     & F.coalesce(F.col("duration_hours") > F.col("_sh"), F.lit(False)),
                     F.lit("VARIANT_DURATION_EXCEEDS"))
               .otherwise(F.lit("OK")))
    c = c.withColumn("verdict", verdict).withColumn("accepted", F.col("verdict") == "OK")
    c = c.withColumn("row_id", F.when(F.col("accepted"), F.when(
        is_edit, F.col("target_id")).otherwise(derived_id(F.lit("catalog"), F.col("command_id")))))
    verdicts = c.select("command_id", "kind", "accepted", "verdict", "row_id")
    desc = utrim(F.col("description"))
    acc = c.where("accepted").withColumn("_desc", F.when(desc != "", desc)).withColumn("_name", name)
    svc_rows = latest_per_key(acc.where(is_service), "row_id", ["ts", "command_id"],
                              ["_name", "_desc", "price", "duration_hours", "image_url", "ts"])
    old = services.select("id", F.col("created_at").alias("_created"))
    svc_rows = (svc_rows.withColumnRenamed("row_id", "id").join(old, "id", "left")
                .select("id", F.col("_name").alias("name"), F.col("_desc").alias("description"),
                        F.col("price").try_cast(MONEY).alias("price"), "duration_hours",
                        utrim(F.col("image_url")).alias("image_url"),
                        F.lit(True).alias("is_active"),
                        F.coalesce("_created", "ts").alias("created_at")))
    var_rows = acc.where(~is_service).select(
        F.col("row_id").alias("id"), "service_id", F.col("_name").alias("name"),
        F.col("price").try_cast(MONEY).alias("price"), "duration_hours",
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"))
    return ChangeResult(verdicts, {
        "services": replace_rows(services, conform(svc_rows, "services")),
        "service_variants": variants.unionByName(conform(var_rows, "service_variants"))})


def retire_catalog(services: DataFrame, variants: DataFrame, commands: DataFrame) -> ChangeResult:
    """Soft-delete services or variants by id; nothing cascades to variants,
    slots or bookings.  ``commands``: command_id, kind, target_id."""
    known = (services.select(F.lit("service").alias("kind"), F.col("id").alias("target_id"))
             .unionByName(variants.select(F.lit("variant").alias("kind"),
                                          F.col("id").alias("target_id")))
             .distinct().withColumn("_found", F.lit(True)))
    c = commands.join(known, ["kind", "target_id"], "left")
    c = c.withColumn("accepted", F.col("_found").isNotNull()).withColumn(
        "reason", F.when(~F.col("accepted"), F.lit("not_found")))
    verdicts = c.select("command_id", "kind", "target_id", "accepted", "reason")
    gone = c.where("accepted")

    def retire(table: DataFrame, kind: str) -> DataFrame:
        ids = gone.where(F.col("kind") == kind).select(F.col("target_id").alias("id"),
                                                       F.lit(True).alias("_retire")).distinct()
        out = table.join(ids, "id", "left")
        return out.withColumn("is_active", F.when(F.col("_retire"), F.lit(False))
                              .otherwise(F.col("is_active"))).select(*table.columns)

    return ChangeResult(verdicts, {"services": retire(services, "service"),
                                   "service_variants": retire(variants, "variant")})


def apply_closures(closed_dates: DataFrame, commands: DataFrame) -> ChangeResult:
    """Add closures of a valid shape (a weekday 0-6 for 'recurring', a date for
    'specific'), nulling the unused field, and remove closures by id.  Bookings
    are not touched.

    ``commands``: command_id, ts, op ('add' or 'remove'), closure_id, type,
    day_of_week, date, closure_reason.
    """
    c = commands
    known = closed_dates.select(F.col("id").alias("closure_id"), F.lit(True).alias("_found")) \
        .distinct()
    c = c.join(known, "closure_id", "left")
    rec = (F.col("type") == "recurring") & F.col("day_of_week").between(0, 6)
    spec = (F.col("type") == "specific") & F.col("date").isNotNull()
    add = F.col("op") == "add"
    reason = (F.when(add & ~F.coalesce(rec | spec, F.lit(False)), F.lit("invalid_shape"))
              .when((F.col("op") == "remove") & F.col("_found").isNull(), F.lit("not_found"))
              .when(~F.coalesce(F.col("op").isin("add", "remove"), F.lit(False)),
                    F.lit("unknown_op")))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    c = c.withColumn("closure_id", F.when(add, derived_id(F.lit("closure"), F.col("command_id")))
                     .otherwise(F.col("closure_id")))
    verdicts = c.select("command_id", "op", "closure_id", "accepted", "reason")
    new = c.where(F.col("accepted") & add).select(
        F.col("closure_id").alias("id"), "type",
        F.when(F.col("type") == "recurring", F.col("day_of_week")).alias("day_of_week"),
        F.when(F.col("type") == "specific", F.col("date")).alias("date"),
        F.col("closure_reason").alias("reason"),
        F.col("ts").alias("created_at"))
    removed = c.where(F.col("accepted") & (F.col("op") == "remove")).select(
        F.col("closure_id").alias("id"))
    out = closed_dates.join(removed, "id", "left_anti").unionByName(conform(new, "closed_dates"))
    return ChangeResult(verdicts, {"closed_dates": out})


# ---------------------------------------------------------------- accounts

def upsert_users(users: DataFrame, commands: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Add customer and staff accounts and edit names, phones and emails, after
    the sign-up checks and an email-conflict check; emails are stored trimmed
    and lower-cased.  Credentials are not handled.

    ``commands``: command_id, ts, op ('create' or 'update'), user_id (updates),
    name, email, phone, role (new accounts; 'customer' unless given).  A
    conflicting email is one held by another account, or by an earlier
    accepted command of the batch.
    """
    c = commands.withColumn("role", F.coalesce(F.col("role"), F.lit("customer")))
    checked = quality.validate_users(c.select(F.col("command_id").alias("id"), "name", "email",
                                              "phone", "role"))
    c = c.join(checked.select(F.col("user_id").alias("command_id"), "error"), "command_id")
    norm = quality.normalized_email(F.col("email"))
    c = c.withColumn("_email", norm)
    held = users.select(F.col("id").alias("_holder"), quality.normalized_email(F.col("email"))
                        .alias("_email")).where(F.col("_email").isNotNull())
    held = held.groupBy("_email").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min("_holder").alias("_one"))
    c = c.join(held, "_email", "left")
    taken = F.coalesce((F.col("_n") > 1) | (F.col("_one") != F.coalesce(F.col("user_id"),
                                                                         F.lit(""))),
                       F.lit(False))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_found"))
    c = c.join(known.distinct(), "user_id", "left")
    upd = F.col("op") == "update"
    reason = (F.when(upd & F.col("_found").isNull(), F.lit("not_found"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .when(taken, F.lit("email_taken")))
    c = c.withColumn("reason", reason)
    # Within the batch the first account claiming an email keeps it, and may claim it again.
    claimant = F.when(upd, F.concat(F.lit("user "), "user_id")).otherwise(
        F.concat(F.lit("command "), F.col("command_id").cast("string")))
    first = c.where(F.col("reason").isNull()).groupBy("_email").agg(
        F.min_by(claimant, F.struct("ts", "command_id")).alias("_first"))
    c = c.join(first, "_email", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("_first") != claimant),
                         F.lit("email_taken")).otherwise(F.col("reason")))
    c = c.withColumn("accepted", F.col("reason").isNull())
    c = c.withColumn("user_id", F.when(upd, F.col("user_id")).otherwise(
        derived_id(F.lit("user"), F.col("command_id"))))
    verdicts = c.select("command_id", "op", "user_id", "accepted", "reason")
    acc = c.where("accepted")
    new = acc.where(~upd).select(F.col("user_id").alias("id"), utrim(F.col("name")).alias("name"),
                                 F.col("_email").alias("email"), utrim(F.col("phone")).alias("phone"),
                                 "role", F.col("ts").alias("created_at"))
    edits = latest_per_key(acc.where(upd), "user_id", ["ts", "command_id"],
                           ["name", "_email", "phone"], prefix="_new_")
    changed = (users.join(edits.withColumnRenamed("user_id", "id"), "id")
               .select("id", utrim(F.col("_new_name")).alias("name"),
                       F.col("_new__email").alias("email"),
                       utrim(F.col("_new_phone")).alias("phone"), "role", "created_at"))
    out = replace_rows(users, conform(changed, "users")).unionByName(conform(new, "users"))
    return ChangeResult(verdicts, {"users": out})


def delete_staff(users: DataFrame, bookings: DataFrame, logs: DataFrame, audit_logs: DataFrame,
                 commands: DataFrame, policy: Policy = DEFAULT_POLICY) -> ChangeResult:
    """Delete staff accounts by id.  Refused for the actor's own account, for
    accounts that are not staff, and for accounts other rows still refer to
    (bookings, status logs, audit rows); those are reported, not failed.

    ``commands``: command_id, user_id, actor_id.
    """
    refs = (bookings.select(F.col("user_id").alias("ref"))
            .unionByName(bookings.select(F.col("updated_by").alias("ref")))
            .unionByName(logs.select(F.col("changed_by").alias("ref")))
            .unionByName(audit_logs.select(F.col("user_id").alias("ref")))
            .where(F.col("ref").isNotNull())
            .groupBy("ref").agg(F.count(F.lit(1)).alias("referencing")))
    u = users.select(F.col("id").alias("user_id"), "role").dropDuplicates(["user_id"])
    c = (commands.join(u, "user_id", "left")
         .join(refs, F.col("user_id") == F.col("ref"), "left").drop("ref"))
    n = F.coalesce(F.col("referencing"), F.lit(0)).cast("bigint")
    reason = (F.when(F.col("user_id") == F.col("actor_id"), F.lit("own_account"))
              .when(~F.coalesce(F.col("role").isin(*policy.staff_roles), F.lit(False)),
                    F.lit("not_staff"))
              .when(n > 0, F.lit("referenced")))
    c = c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    verdicts = c.select("command_id", "user_id", "accepted", "reason", n.alias("referencing"))
    gone = verdicts.where("accepted").select(F.col("user_id").alias("id"))
    return ChangeResult(verdicts, {"users": users.join(gone, "id", "left_anti")})
