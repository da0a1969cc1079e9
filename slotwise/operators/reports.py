"""Operational reports over whole tables: daily figures, work lists, alerts,
timelines, histories and admin lists.

Each report answers for every key at once (every day, every slot, every
customer) instead of for one key per request.  Positions within a group come
from ``positions``; newest-N lists are plain top-k (``orderBy().limit()``),
which Spark runs as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions import display
from slotwise.functions.contacts import prefer_guest
from slotwise.operators.enrich import (catalog_names, latest_payment, slot_dates,
                                       with_user_name)
from slotwise.operators.joins import earliest_per_key, left_join_nullable, look_up
from slotwise.operators.positions import positions
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit, ts_lit, write_and_read


def _today(as_of: _dt.datetime | None, policy: Policy) -> _dt.date:
    return (as_of or policy.as_of).date()


def confirmed(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("booking_status") == "confirmed")


def with_slot_date(bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """Add ``slot_date``; bookings without a slot, which are many, stay spread over all tasks."""
    return left_join_nullable(bookings, slot_dates(availability), "availability_id", "booking_id")


def _pages(position: str, page_size: int):
    return F.ceil(F.col(position) / F.lit(page_size)).cast("bigint")


# ---------------------------------------------------------------- daily figures

def booking_days(bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """Confirmed bookings with ``day``: the matching slot's date, or the creation
    date when the booking has no slot.  Bookings pointing at a missing slot get
    no day and are dropped."""
    b = confirmed(bookings)
    joined = left_join_nullable(b, slot_dates(availability), "availability_id", "id")
    day = F.when(F.col("availability_id").isNull(), F.to_date("created_at")).otherwise(
        F.col("slot_date"))
    return joined.withColumn("day", day).where(F.col("day").isNotNull())


def daily_stats(bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """Per day: total, pending, in progress, and done (including picked up)."""
    d = booking_days(bookings, availability)
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "in_progress").alias("in_progress"),
        F.count_if(F.col("status").isin("done", "picked_up")).alias("done"))


def alert_counts(bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """Per day, the confirmed bookings that need attention: pending or done."""
    d = booking_days(bookings, availability)
    return d.groupBy("day").agg(
        F.count_if(F.col("status").isin("pending", "done")).alias("alert_count"))


def alert_feed(bookings: DataFrame, availability: DataFrame,
               as_of: _dt.datetime | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The admin alert lists in one scan; a booking may appear in several."""
    today = date_lit(_today(as_of, policy))
    today_slots = (availability.where(F.col("date") == today)
                        .select(F.col("id").alias("availability_id"),
                                F.lit(True).alias("_slot_today")))
    b = bookings.where(F.col("booking_status").isin("confirmed", "expired"))
    b = b.join(today_slots, "availability_id", "left")
    created_today = F.to_date("created_at") == today
    is_conf = F.col("booking_status") == "confirmed"
    on_today = F.coalesce(F.col("_slot_today"), F.lit(False)) | (
        F.col("availability_id").isNull() & created_today)
    tags = F.array(
        F.when(is_conf & created_today, F.lit("new_today")),
        F.when(is_conf & (F.col("status") == "pending") & on_today, F.lit("pending_today")),
        F.when(is_conf & (F.col("status") == "done"), F.lit("awaiting_pickup")),
        F.when((F.col("booking_status") == "expired") & created_today, F.lit("expired_today")))
    out = b.select(F.explode(F.array_compact(tags)).alias("list"),
                   F.col("id").alias("booking_id"), "reference_code", "status",
                   "booking_status", "created_at")
    return out


def todays_bookings(bookings: DataFrame, availability: DataFrame, services: DataFrame,
                    variants: DataFrame, as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Today's confirmed bookings, newest first."""
    today = date_lit(_today(as_of, policy))
    today_slots = (availability.where(F.col("date") == today)
                        .select(F.col("id").alias("availability_id"),
                                F.col("date").alias("booking_date")))
    b = confirmed(bookings).join(today_slots, "availability_id", "left")
    b = b.where(F.col("booking_date").isNotNull()
                | (F.col("availability_id").isNull() & (F.to_date("created_at") == today)))
    s, v = catalog_names(services, variants)
    b = b.join(s, "service_id", "left").join(v, "variant_id", "left")
    b = b.select(F.col("id").alias("booking_id"), "reference_code", "guest_name", "guest_email",
                 "status", "booking_status", "payment_method", "is_walkin", "booking_date",
                 "service_name", "variant_name", "created_at")
    out = positions(b, [F.col("created_at").desc_nulls_last(), F.col("booking_id").asc()])
    return out.withColumn("position", F.col("position").cast("int"))


# ---------------------------------------------------------------- work lists

def upcoming_bookings(bookings: DataFrame, availability: DataFrame,
                      as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confirmed bookings from today on, in date and queue order, paged."""
    today = date_lit(_today(as_of, policy))
    slots = availability.where(F.col("date") >= today).select(
        F.col("id").alias("availability_id"), F.col("date").alias("slot_date"))
    b = confirmed(bookings).join(slots, "availability_id", "inner").select(
        F.col("id").alias("booking_id"), "slot_date", "queue_number", "created_at")
    total = b.select(F.count(F.lit(1))).scalar()
    out = positions(b, [F.col("slot_date").asc(), F.col("queue_number").asc_nulls_last(),
                        F.col("created_at").asc_nulls_first(), F.col("booking_id").asc()])
    size = policy.page_size
    return out.select(
        "booking_id", "slot_date", "queue_number", "position",
        _pages("position", size).alias("page"),
        total.cast("bigint").alias("total"),
        F.ceil(total / F.lit(size)).cast("bigint").alias("total_pages"))


def daily_worklist(bookings: DataFrame, availability: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every date, its confirmed bookings in queue order, paged, with totals."""
    slots = slot_dates(availability)
    b = confirmed(bookings).join(slots, "availability_id", "inner").select(
        "slot_date", F.col("id").alias("booking_id"), "queue_number", "created_at")
    totals = b.groupBy("slot_date").agg(F.count(F.lit(1)).alias("total"))
    out = positions(b, [F.col("queue_number").asc_nulls_last(),
                        F.col("created_at").asc_nulls_first(), F.col("booking_id").asc()],
                    by=["slot_date"])
    out = out.join(totals, "slot_date", "inner")
    size = policy.page_size
    return out.select("slot_date", "booking_id", "queue_number", "position",
                      _pages("position", size).alias("page"), "total",
                      F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"))


def reschedule_candidates(bookings: DataFrame, availability: DataFrame) -> DataFrame:
    """Per service and date, the confirmed bookings an admin may move, in queue order."""
    b = confirmed(bookings).where(
        ~F.coalesce(F.col("status").isin("cancelled", "picked_up"), F.lit(False)))
    b = b.join(slot_dates(availability), "availability_id", "inner").select(
        "service_id", "slot_date", F.col("id").alias("booking_id"), "queue_number", "status",
        "created_at")
    out = positions(b, [F.col("queue_number").asc_nulls_last(),
                        F.col("created_at").asc_nulls_first(), F.col("booking_id").asc()],
                    by=["service_id", "slot_date"])
    return out.select("service_id", "slot_date", "booking_id", "queue_number", "status",
                      F.col("position").cast("int").alias("position"))


def pickup_pending(bookings: DataFrame, payments: DataFrame, availability: DataFrame,
                   services: DataFrame) -> DataFrame:
    """Confirmed bookings that are done, one row per payment, in the admin order
    (latest update first) and the staff order (earliest slot first)."""
    b = bookings.where((F.col("booking_status") == "confirmed") & (F.col("status") == "done"))
    s = (services.select(F.col("id").alias("service_id"),
                              F.col("name").alias("service_name")))
    p = payments.select("booking_id", F.col("id").alias("payment_id"), "is_fully_paid",
                        "remaining_balance")
    rows = (b.select(F.col("id").alias("booking_id"), "reference_code", "guest_name",
                     "service_id", "availability_id", "updated_at")
            .join(s, "service_id", "left")
            .transform(with_slot_date, availability)
            .join(p, "booking_id", "left"))
    rows = rows.select("booking_id", "reference_code", "guest_name", "service_name",
                       "payment_id", "is_fully_paid", "remaining_balance", "slot_date",
                       "updated_at")
    rows = positions(rows, [F.col("updated_at").desc_nulls_first(),
                            F.col("booking_id").asc_nulls_first(),
                            F.col("payment_id").asc_nulls_first()], name="admin_position")
    rows = positions(rows, [F.col("slot_date").asc_nulls_last(),
                            F.col("booking_id").asc_nulls_first(),
                            F.col("payment_id").asc_nulls_first()], name="staff_position")
    return rows.withColumn("admin_position", F.col("admin_position").cast("int")) \
               .withColumn("staff_position", F.col("staff_position").cast("int"))


def staff_in_progress(bookings: DataFrame, logs: DataFrame) -> DataFrame:
    """Per staff member, the confirmed in-progress bookings they started."""
    b = bookings.where((F.col("booking_status") == "confirmed")
                       & (F.col("status") == "in_progress")).select(
        F.col("id").alias("booking_id"), "reference_code")
    starts = logs.where((F.col("status") == "in_progress") & F.col("changed_by").isNotNull()) \
        .select(F.col("changed_by").alias("staff_id"), "booking_id",
                F.col("id").alias("log_id"), F.col("created_at").alias("started_at"))
    rows = starts.join(b, "booking_id", "inner").select(
        "staff_id", "booking_id", "log_id", "started_at", "reference_code")
    out = positions(rows, [F.col("started_at").asc_nulls_first(), F.col("log_id").asc()],
                    by=["staff_id"])
    return out.withColumn("position", F.col("position").cast("int"))


# ---------------------------------------------------------------- admin lists

def search_bookings(bookings: DataFrame, availability: DataFrame, services: DataFrame,
                    variants: DataFrame, term: str = "ma", status: str | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Newest confirmed bookings whose code, guest name or guest email contains
    ``term`` ignoring case ('%' and '_' act as LIKE wildcards)."""
    pattern = f"%{term}%"
    b = confirmed(bookings)
    if status is not None:
        b = b.where(F.col("status") == F.lit(status))
    hit = (F.coalesce(F.col("reference_code").ilike(pattern), F.lit(False))
           | F.coalesce(F.col("guest_name").ilike(pattern), F.lit(False))
           | F.coalesce(F.col("guest_email").ilike(pattern), F.lit(False)))
    top = (b.where(hit)
           .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
           .limit(policy.admin_list_size))
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    top = top.withColumn("rank", F.row_number().over(w))
    s, v = catalog_names(services, variants)
    out = (look_up(write_and_read(top, "newest-bookings"), slot_dates(availability), "availability_id")
           .join(s, "service_id", "left").join(v, "variant_id", "left"))
    return out.select(F.col("id").alias("booking_id"), "reference_code", "guest_name",
                      "guest_email", "status", F.col("slot_date").alias("booking_date"),
                      "service_name", "variant_name", "variant_price", "created_at", "rank")


def payment_ledger(payments: DataFrame, bookings: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest payments with their booking code and guest name."""
    top = (payments.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
           .limit(policy.admin_list_size))
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    top = top.withColumn("rank", F.row_number().over(w))
    b = bookings.select(F.col("id").alias("booking_id"), "reference_code", "guest_name")
    out = look_up(write_and_read(top, "newest-payments"), b, "booking_id")
    return out.select(F.col("id").alias("payment_id"), "created_at", "amount", "amount_paid",
                      "remaining_balance", "payment_type",
                      F.col("status").alias("payment_status"), "booking_id",
                      "reference_code", "guest_name", "rank")


def audit_trail(audit_logs: DataFrame, users: DataFrame,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest audit rows with the acting user's name."""
    top = (audit_logs.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
           .limit(policy.admin_list_size))
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    top = top.withColumn("rank", F.row_number().over(w))
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("actor_name"))
    out = look_up(write_and_read(top, "newest-audit-rows"), u, "user_id")
    return out.select(F.col("id").alias("audit_id"), "created_at", "user_id", "actor_name",
                      "action", "target_table", "target_id", "details", "rank")


def staff_directory(users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff and admin accounts, newest first."""
    u = users.where(F.col("role").isin(*policy.staff_roles)).select(
        F.col("id").alias("user_id"), "name", "email", "phone", "role", "created_at")
    out = positions(u, [F.col("created_at").desc_nulls_last(), F.col("user_id").asc()])
    return out.withColumn("position", F.col("position").cast("int"))


def variant_list(variants: DataFrame) -> DataFrame:
    """Variants of each service by price: all (admin) and active only (staff)."""
    v = variants.select(F.col("id").alias("variant_id"), "service_id", "name", "price",
                        "duration_hours", "is_active")
    order = [F.col("price").asc_nulls_last(), F.col("variant_id").asc()]
    ranked = positions(v, order, by=["service_id"], name="admin_rank")
    active = ranked.where(F.coalesce(F.col("is_active"), F.lit(False)))
    staff = positions(active, order, by=["service_id"], name="staff_rank").select(
        "variant_id", "staff_rank")
    out = ranked.join(staff, "variant_id", "left")
    return out.select("variant_id", "service_id", "name", "price", "duration_hours", "is_active",
                      F.col("admin_rank").cast("int"), F.col("staff_rank").cast("int"))


def closure_list(closed_dates: DataFrame) -> DataFrame:
    """Closures newest first, labelled with the weekday name or the date."""
    label = F.when(F.col("type") == "recurring", display.weekday_name(F.col("day_of_week"))) \
        .otherwise(F.date_format("date", "yyyy-MM-dd"))
    rows = closed_dates.select(F.col("id").alias("closure_id"), "type", "day_of_week", "date",
                               "reason", label.alias("label"), "created_at")
    out = positions(rows, [F.col("created_at").desc_nulls_last(), F.col("closure_id").asc()])
    return out.select("closure_id", "type", "day_of_week", "date", "reason", "label",
                      F.col("position").cast("int"))


def service_catalog(services: DataFrame, variants: DataFrame) -> DataFrame:
    """Active services with their active variants nested in price order."""
    v = variants.where(F.col("is_active")).groupBy("service_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("price").alias("price"), F.col("id").alias("variant_id"),
            F.col("name").alias("name"), F.col("duration_hours").alias("duration_hours")))
        ).alias("_v"))
    nested = F.transform("_v", lambda x: F.struct(
        x["variant_id"].alias("variant_id"), x["name"].alias("name"),
        x["price"].alias("price"), x["duration_hours"].alias("duration_hours")))
    s = services.where(F.col("is_active"))
    out = s.join(v, s["id"] == v["service_id"], "left")
    return out.select(F.col("id").alias("service_id"), "name", "description", "price",
                      "duration_hours", "image_url", "created_at",
                      nested.alias("variants"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, repeated rows included."""
    parts = [df.select(F.lit(name).alias("table_name"),
                       F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sums of amounts paid and balances outstanding, over all payments and over
    paid ones only, in one pass."""
    paid = F.col("status") == "paid"
    zero = F.lit(0).cast(T.DecimalType(20, 2))
    a = payments.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.coalesce("amount_paid", F.lit(0))).alias("p_all"),
        F.sum(F.coalesce("remaining_balance", F.lit(0))).alias("o_all"),
        F.count_if(paid).alias("n_paid"),
        F.sum(F.when(paid, F.coalesce("amount_paid", F.lit(0)))).alias("p_paid"),
        F.sum(F.when(paid, F.coalesce("remaining_balance", F.lit(0)))).alias("o_paid"))
    dec = T.DecimalType(20, 2)
    rows = F.array(
        F.struct(F.lit("all").alias("scope"), F.col("n_all").alias("payment_count"),
                 F.coalesce(F.col("p_all").cast(dec), zero).alias("total_paid"),
                 F.coalesce(F.col("o_all").cast(dec), zero).alias("total_outstanding")),
        F.struct(F.lit("paid_only").alias("scope"), F.col("n_paid").alias("payment_count"),
                 F.coalesce(F.col("p_paid").cast(dec), zero).alias("total_paid"),
                 F.coalesce(F.col("o_paid").cast(dec), zero).alias("total_outstanding")))
    return a.select(F.inline(rows))


# ---------------------------------------------------------------- booking views

def booking_log_summary(bookings: DataFrame, services: DataFrame, variants: DataFrame,
                        payments: DataFrame, logs: DataFrame) -> DataFrame:
    """Each booking with service, variant and payment, and its status-log count."""
    counts = logs.groupBy("booking_id").agg(F.count(F.lit(1)).alias("log_count"))
    s, v = catalog_names(services, variants)
    p = payments.select("booking_id", F.col("id").alias("payment_id"), "amount_paid")
    b = bookings.select(F.col("id").alias("booking_id"), "reference_code", "status",
                        "service_id", "variant_id")
    out = (b.join(s, "service_id", "left").join(v, "variant_id", "left")
           .join(p, "booking_id", "left").join(counts, "booking_id", "left"))
    return out.select("booking_id", "reference_code", "status", "service_name", "variant_name",
                      "payment_id", "amount_paid",
                      F.coalesce(F.col("log_count"), F.lit(0)).cast("bigint").alias("log_count"))


def booking_milestones(bookings: DataFrame, logs: DataFrame, users: DataFrame,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Four steps per confirmed booking, each done, active or pending, with the
    first and last log of each step."""
    steps = ["confirmed", "in_progress", "done", "picked_up"]
    b = confirmed(bookings).select(F.col("id").alias("booking_id"), "status")
    step_arr = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(i).alias("step_no"))
                         for i, s in enumerate(steps)])
    grid = b.select("booking_id", "status", F.inline(step_arr))
    l = logs.where(F.col("status").isin(*steps)).select(
        "booking_id", F.col("status").alias("step"), F.col("created_at"), F.col("id"),
        F.col("changed_by"))
    key = F.struct("created_at", "id")
    per = l.groupBy("booking_id", "step").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("created_at", "changed_by"), key).alias("_first"),
        F.max_by(F.struct("created_at", "changed_by"), key).alias("_last"))
    per = per.select("booking_id", "step", "_n",
                     F.col("_first.created_at").alias("first_at"),
                     F.col("_first.changed_by").alias("_first_by"),
                     F.col("_last.created_at").alias("last_at"),
                     F.col("_last.changed_by").alias("_last_by"))
    per = with_user_name(per, "_first_by", users, "first_by_name")
    per = with_user_name(per, "_last_by", users, "last_by_name")
    out = grid.join(per, ["booking_id", "step"], "left")
    current = F.coalesce(F.col("status"), F.lit("confirmed"))
    state = (F.when(F.col("_n") > 0, F.lit("done"))
             .when(F.col("step") == current, F.lit("active")).otherwise(F.lit("pending")))
    return out.select("booking_id", "step", F.col("step_no").cast("int").alias("step_no"),
                      state.alias("state"), "first_at", "first_by_name", "last_at",
                      "last_by_name")


def booking_tracking(bookings: DataFrame, availability: DataFrame, services: DataFrame,
                     logs: DataFrame, users: DataFrame) -> DataFrame:
    """Each booking with a slot and a service, with its status history in time order."""
    logs = logs.where(F.col("booking_id").isNotNull())
    named = with_user_name(logs.select("booking_id", "status", "created_at", "id", "changed_by"),
                           "changed_by", users, "changed_by_name")
    hist = named.groupBy("booking_id").agg(F.sort_array(F.collect_list(F.struct(
        "created_at", "id", "status", "changed_by_name"))).alias("_h"))
    history = F.transform(F.col("_h"), lambda x: F.struct(
        x["status"].alias("status"), x["created_at"].alias("created_at"),
        x["changed_by_name"].alias("changed_by_name")))
    empty = F.array().cast("array<struct<status:string,created_at:timestamp_ntz,"
                           "changed_by_name:string>>")
    s = (services.select(F.col("id").alias("service_id"),
                              F.col("name").alias("service_name")))
    b = (bookings.select(F.col("id").alias("booking_id"), "reference_code", "user_id",
                         "booking_status", "status", "availability_id", "service_id")
         .join(slot_dates(availability), "availability_id", "inner")
         .join(s, "service_id", "inner")
         .join(hist, "booking_id", "left"))
    return b.select("booking_id", "reference_code", "user_id", "booking_status", "status",
                    "slot_date", "service_name", F.coalesce(history, empty).alias("history"))


def customer_history(bookings: DataFrame, availability: DataFrame,
                     services: DataFrame) -> DataFrame:
    """Each customer's confirmed and expired bookings that have a slot, newest first."""
    b = bookings.where(F.col("user_id").isNotNull()
                       & F.col("booking_status").isin("confirmed", "expired"))
    s = (services.select(F.col("id").alias("service_id"),
                              F.col("name").alias("service_name")))
    b = b.join(slot_dates(availability), "availability_id", "inner").join(s, "service_id", "left")
    active = (F.col("booking_status") == "confirmed") & F.coalesce(
        F.col("status").isin("pending", "in_progress", "done"), F.lit(False))
    rows = b.select("user_id", F.col("id").alias("booking_id"), "reference_code",
                    "booking_status", "status", "slot_date", "service_name", "created_at",
                    active.alias("is_active"))
    out = positions(rows, [F.col("created_at").desc_nulls_last(), F.col("booking_id").asc()],
                    by=["user_id"])
    return out.withColumn("position", F.col("position").cast("int"))


def last_booking_per_customer(bookings: DataFrame, services: DataFrame,
                              variants: DataFrame) -> DataFrame:
    """Each customer's latest confirmed booking (ties to the smallest id)."""
    from slotwise.operators.enrich import micros
    b = confirmed(bookings).where(F.col("user_id").isNotNull())
    # Latest created_at first, then the smallest id: minimise (-created_at, id).
    b = b.withColumn("_neg", F.coalesce(-micros(F.col("created_at")),
                                        F.lit(2 ** 62).cast("bigint")))
    cols = ["id", "created_at", "motorcycle_plate", "motorcycle_model", "motorcycle_color",
            "motorcycle_description", "service_id", "variant_id"]
    pick = earliest_per_key(b, "user_id", ["_neg", "id"], cols)
    s, v = catalog_names(services, variants)
    out = pick.join(s, "service_id", "left").join(v, "variant_id", "left")
    return out.select("user_id", F.col("id").alias("booking_id"), "created_at",
                      "motorcycle_plate", "motorcycle_model", "motorcycle_color",
                      "motorcycle_description", "service_id", "service_name", "variant_id",
                      "variant_name")


def started_by(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Who started each booking's work (latest in-progress log) and whether the
    latest finisher is someone else."""
    key = F.struct("created_at", "id")
    steps = logs.where(F.col("booking_id").isNotNull() & F.col("status").isin("in_progress", "done"))
    per = steps.groupBy("booking_id").agg(
        F.count_if(F.col("status") == "in_progress").alias("_starts"),
        F.max_by(F.when(F.col("status") == "in_progress", F.struct("changed_by")),
                 F.when(F.col("status") == "in_progress", key)).alias("_s"),
        F.max_by(F.when(F.col("status") == "done", F.struct("changed_by")),
                 F.when(F.col("status") == "done", key)).alias("_f"))
    per = per.where(F.col("_starts") > 0).select(
        "booking_id", F.col("_s.changed_by").alias("started_by"),
        F.col("_f.changed_by").alias("finished_by"))
    per = with_user_name(per, "started_by", users, "started_by_name")
    other = F.when(F.col("started_by").isNotNull() & F.col("finished_by").isNotNull(),
                   F.col("started_by") != F.col("finished_by"))
    return per.select("booking_id", "started_by", "started_by_name", "finished_by",
                      other.alias("finished_by_other"))


def payment_receipts(payments: DataFrame, bookings: DataFrame, availability: DataFrame,
                     services: DataFrame, variants: DataFrame) -> DataFrame:
    """One receipt per payment whose booking, slot and service all exist."""
    s, v = catalog_names(services, variants)
    b = bookings.select(F.col("id").alias("booking_id"), "reference_code", "availability_id",
                        "service_id", "variant_id", "guest_name", "guest_email")
    p = payments.select(F.col("id").alias("payment_id"), "booking_id", "amount", "amount_paid",
                        "remaining_balance", "payment_type",
                        F.col("status").alias("payment_status"), "paid_at")
    out = (p.join(b, "booking_id", "inner").join(slot_dates(availability), "availability_id",
                                                 "inner")
           .join(s, "service_id", "inner").join(v, "variant_id", "left"))
    return out.select("payment_id", "booking_id", "reference_code", "amount", "amount_paid",
                      "remaining_balance", "payment_type", "payment_status", "paid_at",
                      "slot_date", "service_name", "variant_name", "guest_name", "guest_email")


def lookup_by_reference(bookings: DataFrame) -> DataFrame:
    """Typed codes (every stored code and its lower-case form) resolved in the
    staff form (upper-cased, confirmed only) and the tracking form (exact)."""
    codes = bookings.where(F.col("reference_code").isNotNull()).select("reference_code")
    typed = codes.select(F.col("reference_code").alias("typed_code")).unionByName(
        codes.select(F.lower("reference_code").alias("typed_code"))).distinct()
    typed = typed.withColumn("_k", F.upper("typed_code"))
    b = bookings.where(F.col("reference_code").isNotNull()).select(
        F.col("id").alias("booking_id"), "reference_code", "booking_status",
        F.upper("reference_code").alias("_k"))
    # Both forms imply equal upper-case text, so one equi join finds every candidate.
    j = typed.join(b, "_k", "inner")
    staff = (F.upper("typed_code") == F.col("reference_code")) & F.coalesce(
        F.col("booking_status") == "confirmed", F.lit(False))
    track = F.col("typed_code") == F.col("reference_code")
    return j.select("typed_code", "booking_id", staff.alias("staff_match"),
                    track.alias("track_match")).where(F.col("staff_match") | F.col("track_match"))


def outstanding_balances(bookings: DataFrame, payments: DataFrame,
                         availability: DataFrame) -> DataFrame:
    """Balances still owed on confirmed bookings not yet picked up, from each
    booking's latest payment."""
    b = confirmed(bookings).where(
        ~F.coalesce(F.col("status").isin("picked_up", "cancelled"), F.lit(False)))
    lp = latest_payment(payments, ["payment_id", "remaining_balance", "amount_paid", "amount",
                                   "is_fully_paid"])
    lp = lp.where(~F.coalesce(F.col("is_fully_paid"), F.lit(False))
                  & (F.col("remaining_balance") > 0))
    out = (b.select(F.col("id").alias("booking_id"), "user_id", "reference_code", "status",
                    "availability_id")
           .join(lp, "booking_id", "inner").transform(with_slot_date, availability))
    return out.select("booking_id", "user_id", "reference_code", "status", "slot_date",
                      "payment_id", "remaining_balance", "amount_paid", "amount")


def allowed_actions(bookings: DataFrame, payments: DataFrame, availability: DataFrame,
                    as_of: _dt.datetime | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which staff actions each confirmed booking allows now."""
    today = date_lit(_today(as_of, policy))
    lp = latest_payment(payments, ["is_fully_paid"])
    b = (confirmed(bookings).select(F.col("id").alias("booking_id"), "status", "availability_id")
         .join(lp, "booking_id", "left").transform(with_slot_date, availability))
    st = F.col("status")

    def flag(*values):
        return F.coalesce(st.isin(*values), F.lit(False))

    settle = (~F.coalesce(F.col("is_fully_paid"), F.lit(False))) & ~st.eqNullSafe(
        F.lit("picked_up"))
    mismatch = ~F.coalesce(F.col("slot_date") == today, F.lit(False))
    return b.select("booking_id", flag("pending").alias("can_start"),
                    flag("in_progress").alias("can_finish"), flag("done").alias("can_pick_up"),
                    flag("pending", "in_progress").alias("can_change_variant"),
                    settle.alias("can_settle"), mismatch.alias("date_mismatch"))


def hold_status(bookings: DataFrame, as_of: _dt.datetime | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whole seconds each hold has left at ``as_of`` and whether it is live."""
    now = ts_lit(as_of or policy.as_of)
    secs = F.timestamp_diff("SECOND", now, F.col("expires_at"))
    live = (F.col("booking_status") == "locked") & F.coalesce(secs > 0, F.lit(False))
    return bookings.select(F.col("id").alias("booking_id"), "booking_status", "expires_at",
                           secs.cast("bigint").alias("seconds_left"),
                           F.coalesce(live, F.lit(False)).alias("live"))


def arrival_blocks(bookings: DataFrame, availability: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recommended arrival block of each confirmed booking."""
    a = availability.select(F.col("id").alias("availability_id"), "capacity")
    b = left_join_nullable(confirmed(bookings), a, "availability_id", "id")
    used = display.arrival_capacity(F.col("capacity"), policy)
    b = b.withColumn("capacity_used", used.cast("int"))
    block, time = display.arrival_block(F.col("queue_number"), F.col("capacity_used"))
    return b.select(F.col("id").alias("booking_id"), "queue_number", "capacity_used",
                    block.alias("block"), time.alias("time"))


def display_status(bookings: DataFrame) -> DataFrame:
    shown = display.shown_status(F.col("status"), F.col("booking_status"))
    return bookings.select(F.col("id").alias("booking_id"), shown.alias("shown")).select(
        "booking_id", "shown", display.staff_label(F.col("shown")).alias("staff_label"),
        display.public_label(F.col("shown")).alias("public_label"))


def resolve_contacts(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Each booking's contact: the guest's entry, falling back to the account's."""
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("_un"),
                     F.col("email").alias("_ue"), F.col("phone").alias("_up"))
    b = left_join_nullable(bookings, u, "user_id", "id")
    return b.select(F.col("id").alias("booking_id"),
                    prefer_guest(F.col("guest_name"), F.col("_un")).alias("contact_name"),
                    prefer_guest(F.col("guest_email"), F.col("_ue")).alias("contact_email"),
                    prefer_guest(F.col("guest_phone"), F.col("_up")).alias("contact_phone"))


def display_fields(bookings: DataFrame, payments: DataFrame, availability: DataFrame,
                   services: DataFrame, variants: DataFrame) -> DataFrame:
    """Display text of confirmed bookings: amount, long slot date, service label."""
    lp = latest_payment(payments, ["amount"])
    s, v = catalog_names(services, variants)
    b = (confirmed(bookings).select(F.col("id").alias("booking_id"), "availability_id",
                                    "service_id", "variant_id")
         .join(lp, "booking_id", "left").transform(with_slot_date, availability)
         .join(s, "service_id", "left").join(v, "variant_id", "left"))
    return b.select("booking_id", display.money_text(F.col("amount")).alias("amount_text"),
                    display.long_date_text(F.col("slot_date")).alias("date_text"),
                    display.service_label(F.col("service_name"), F.col("variant_name"))
                    .alias("service_label"))


def booking_funnel(bookings: DataFrame) -> DataFrame:
    """Per service and month of creation: holds taken and how they ended.

    Counts every booking row (holds, expired holds, confirmed bookings) and the
    share of them that got confirmed; a single aggregation pass with map-side
    combining.
    """
    bs, st = F.col("booking_status"), F.col("status")
    confirmed_ = bs == "confirmed"
    out = (bookings.withColumn("month", F.trunc(F.to_date("created_at"), "month"))
           .groupBy("service_id", "month")
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(bs == "locked").alias("held"),
                F.count_if(bs == "expired").alias("expired"),
                F.count_if(confirmed_).alias("confirmed"),
                F.count_if(confirmed_ & (st == "cancelled")).alias("cancelled"),
                F.count_if(confirmed_ & (st == "picked_up")).alias("picked_up"),
                F.count_if(F.coalesce(F.col("is_walkin"), F.lit(False))).alias("walkins")))
    return out.withColumn("confirm_rate",
                          F.col("confirmed").cast("double") / F.col("bookings").cast("double"))


def staff_workload(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Per staff member and day: the status steps they logged and the bookings
    they touched.  System rows (no actor) are left out."""
    st = F.col("status")
    per = (logs.where(F.col("changed_by").isNotNull())
           .withColumn("day", F.to_date("created_at"))
           .groupBy(F.col("changed_by").alias("staff_id"), "day")
           .agg(F.count(F.lit(1)).alias("steps"),
                F.count_if(st == "confirmed").alias("confirmed"),
                F.count_if(st == "in_progress").alias("started"),
                F.count_if(st == "done").alias("finished"),
                F.count_if(st == "picked_up").alias("picked_up"),
                F.count_distinct("booking_id").alias("bookings")))
    per = with_user_name(per, "staff_id", users, "staff_name")
    return per.select("staff_id", "staff_name", "day", "steps", "confirmed", "started",
                      "finished", "picked_up", "bookings")
