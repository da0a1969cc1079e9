"""Records derived for people: printable slips, customer messages, codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions import codes
from slotwise.functions.contacts import client_address, prefer_guest
from slotwise.functions.text import utrim
from slotwise.operators.enrich import catalog_names, latest_payment, slot_dates
from slotwise.operators.joins import left_join_nullable
from slotwise.policy import DEFAULT_POLICY, Policy

# Placeholder printed on a slip for missing text.
MISSING_TEXT = "—"
# Message type for each status-log step.
MESSAGE_TYPES = {"confirmed": "booking_confirmed", "in_progress": "in_progress",
                 "done": "done", "picked_up": "picked_up"}


def _dash(c: F.Column) -> F.Column:
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING_TEXT)).otherwise(c)


def booking_slips(bookings: DataFrame, users: DataFrame, services: DataFrame,
                  variants: DataFrame, availability: DataFrame,
                  payments: DataFrame) -> DataFrame:
    """One printable slip record per confirmed booking."""
    lp = latest_payment(payments, ["amount", "amount_paid", "remaining_balance"])
    s, v = catalog_names(services, variants)
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("_user_name"))
    b = bookings.where(F.col("booking_status") == "confirmed")
    b = left_join_nullable(b, u, "user_id", "id")
    b = left_join_nullable(b, slot_dates(availability), "availability_id", "id")
    b = (b.join(s, "service_id", "left").join(v, "variant_id", "left")
         .join(lp.withColumnRenamed("booking_id", "id"), "id", "left"))
    zero = F.lit(0).cast(T.DecimalType(10, 2))
    return b.select(
        F.col("id").alias("booking_id"), _dash(F.col("reference_code")).alias("reference_code"),
        _dash(prefer_guest(F.col("guest_name"), F.col("_user_name"))).alias("customer"),
        _dash(F.col("service_name")).alias("service_name"),
        _dash(F.col("variant_name")).alias("variant_name"),
        _dash(F.upper("motorcycle_plate")).alias("plate"),
        _dash(F.col("motorcycle_model")).alias("model"),
        _dash(F.col("motorcycle_color")).alias("color"),
        "slot_date", "queue_number",
        F.coalesce("amount", zero).alias("amount"),
        F.coalesce("amount_paid", zero).alias("amount_paid"),
        F.coalesce("remaining_balance", zero).alias("remaining_balance"),
        "payment_method")


def notification_outbox(logs: DataFrame, bookings: DataFrame, users: DataFrame,
                        services: DataFrame, variants: DataFrame) -> DataFrame:
    """Customer messages for confirmations and each later status step; bookings
    with no email to send to are skipped."""
    steps = list(MESSAGE_TYPES)
    l = logs.where(F.col("status").isin(*steps)).select(
        F.col("id").alias("log_id"), "booking_id", "status")
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("_un"),
                     F.col("email").alias("_ue"))
    s, v = catalog_names(services, variants)
    b = bookings.select(F.col("id").alias("booking_id"), "user_id", "service_id", "variant_id",
                        "guest_name", "guest_email", "reference_code", "queue_number")
    b = left_join_nullable(b, u, "user_id", "booking_id")
    b = b.join(s, "service_id", "left").join(v, "variant_id", "left")

    def guest_or(guest, account):
        return F.when(guest.isNull() | (guest == F.lit("")), account).otherwise(guest)

    b = b.select("booking_id", guest_or(F.col("guest_email"), F.col("_ue")).alias("recipient"),
                 guest_or(F.col("guest_name"), F.col("_un")).alias("name"), "reference_code",
                 "queue_number", "service_name", "variant_name")
    b = b.where(F.col("recipient").isNotNull() & (F.col("recipient") != F.lit("")))
    types = F.create_map(*[F.lit(x) for kv in MESSAGE_TYPES.items() for x in kv])
    out = l.join(b, "booking_id", "inner")
    return out.select("log_id", "booking_id", "recipient", "name",
                      F.element_at(types, F.col("status")).alias("type"), "reference_code",
                      "queue_number", "service_name", "variant_name")


def message_delivery(owed: DataFrame, notifications: DataFrame) -> DataFrame:
    """The messages of ``notification_outbox`` set against the emails sent, by booking and type.

    ``outcome`` is ``not_owed``, ``missing``, ``wrong_address`` (none went to the recipient),
    ``repeated`` or ``sent``."""
    key = ["booking_id", "type"]
    owed = owed.groupBy(*key).agg(F.max("recipient").alias("recipient"), F.count("*").alias("owed"))
    sent = (notifications.where(F.col("type").isin(*MESSAGE_TYPES.values()) & F.col("booking_id").isNotNull())
            .groupBy(*key, F.lower(utrim("email")).alias("_to"))
            .agg(F.count("*").alias("_n"), F.min("sent_at").alias("_first")))
    to_recipient = F.when(F.col("_to") == F.lower(utrim("recipient")), F.col("_n"))
    zero = F.lit(0).cast("bigint")
    both = owed.join(sent, key, "full").groupBy(*key).agg(
        F.max("recipient").alias("recipient"), F.coalesce(F.max("owed"), zero).alias("owed"),
        F.coalesce(F.sum("_n"), zero).alias("sent"), F.coalesce(F.sum(to_recipient), zero).alias("sent_to_recipient"),
        F.min("_first").alias("first_sent_at"))
    return both.withColumn("outcome", F.when(F.col("owed") == 0, "not_owed").when(F.col("sent") == 0, "missing")
                           .when(F.col("sent_to_recipient") == 0, "wrong_address")
                           .when(F.col("sent") > F.col("owed"), "repeated").otherwise("sent"))


def desk_messages(bookings: DataFrame, availability: DataFrame, services: DataFrame,
                  rebooked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Messages for bookings that an admin took at the desk (``walkin_confirmed``) or moved to
    another date (``rescheduled``, from the verdicts of ``rebook_stranded``).

    They go to the guest's email only; without one there is no message."""
    b = bookings.where(F.col("guest_email").isNotNull() & (F.col("guest_email") != "")).select(
        F.col("id").alias("booking_id"), "service_id", "availability_id", F.col("guest_email").alias("recipient"),
        F.col("guest_name").alias("name"), "reference_code", "queue_number", "is_walkin")
    at_desk = b.where(F.col("is_walkin") & F.col("reference_code").startswith(policy.walkin_code_prefix)).select(
        *b.columns, F.lit("walkin_confirmed").alias("type"), F.lit(None).cast("date").alias("new_date"))
    moved = b.join(rebooked.where("new_date is not null").select("booking_id", "new_date"), "booking_id").select(
        *b.columns, F.lit("rescheduled").alias("type"), "new_date")
    owed = at_desk.unionByName(moved)
    names = services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    owed = left_join_nullable(owed, slot_dates(availability), "availability_id", "booking_id")
    return left_join_nullable(owed, names, "service_id", "booking_id").select(
        "booking_id", "type", "recipient", "name", "reference_code", "queue_number", "service_name",
        "slot_date", "new_date")


def not_in_outbox(messages: DataFrame, outbox: DataFrame) -> DataFrame:
    """The messages that the outbox lacks, told apart by booking, type and new date."""
    return messages.join(
        outbox.select(F.col("booking_id").alias("_b"), F.col("type").alias("_t"), F.col("new_date").alias("_d")),
        (F.col("booking_id") == F.col("_b")) & (F.col("type") == F.col("_t"))
        & F.col("new_date").eqNullSafe(F.col("_d")), "left_anti")


def reference_codes(bookings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Codes for every booking in the online, staff walk-in and admin walk-in forms."""
    bid = F.col("id")
    return bookings.select(bid.alias("booking_id"),
                           codes.online_code(bid, policy).alias("online_code"),
                           codes.staff_walkin_code(bid, policy).alias("staff_code"),
                           codes.admin_walkin_code(bid, F.col("created_at"), policy)
                           .alias("admin_code"))


def normalize_reference_codes(bookings: DataFrame) -> DataFrame:
    """Stored codes normalized as the tracking page does, tested against its pattern."""
    b = bookings.where(F.col("reference_code").isNotNull())
    norm = codes.normalize_code(F.col("reference_code"))
    return b.select(F.col("id").alias("booking_id"), "reference_code", norm.alias("normalized"),
                    codes.is_tracking_code(norm).alias("valid"))


def client_ips(hold_requests: DataFrame) -> DataFrame:
    """Client address of each hold request (one per command id)."""
    r = hold_requests.dropDuplicates(["command_id"])
    return r.select("command_id", client_address(F.col("forwarded_for"),
                                                 F.col("remote_address")).alias("client_ip"))
