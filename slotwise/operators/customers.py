"""Who is the same customer, and how many of them come back.

People book as guests, or open a second account.  Accounts and guest bookings that share an
email or a phone number, also through others, are taken as one person.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import EMAIL_PATTERN, PHONE_PATTERN, utrim
from slotwise.operators.components import connected_components
from slotwise.operators.enrich import slot_dates
from slotwise.operators.joins import left_join_nullable
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit, write_and_read


def plain_email(email: Column) -> Column:
    """Without outer white space and in lower case."""
    return F.lower(utrim(email))


def plain_phone(phone: Column) -> Column:
    """The digits, with the country code as the local 0."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^639", "09")


def customer_records(users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every account, and every booking without one: ``record_type``, ``record_id``, and the
    ``email`` and ``phone`` where they are well-formed."""
    known = users.select(F.col("id").alias("user_id"))
    contacts = bookings.select("id", "user_id", "guest_email", "guest_phone")
    guests = contacts.where("user_id is null").unionByName(
        contacts.where("user_id is not null").join(known, "user_id", "left_anti"))
    records = users.select(F.lit("account").alias("record_type"), F.col("id").alias("record_id"), "email", "phone").unionAll(
        guests.select(F.lit("guest"), "id", "guest_email", "guest_phone"))
    email, phone = plain_email(F.col("email")), plain_phone(F.col("phone"))
    return records.select("record_type", "record_id", F.when(email.rlike(EMAIL_PATTERN), email).alias("email"),
                          F.when(phone.rlike(PHONE_PATTERN), phone).alias("phone"))


def link_customers(users: DataFrame, bookings: DataFrame, max_shared: int = 50) -> DataFrame:
    """``person_id`` of every account and guest booking: the lowest ``<record_type>:<record_id>``
    among the person's records.

    An email or phone that more than ``max_shared`` records have is a placeholder, such as
    the shop's own number, and links nothing.
    """
    records = write_and_read(customer_records(users, bookings).withColumn(
        "key", F.concat_ws(":", "record_type", "record_id")), "customer-records")
    contact = F.explode(F.array(F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
                                F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("value"))))
    held = records.select("key", contact.alias("c")).select("key", "c.*").where("value is not null")
    shared = (held.groupBy("kind", "value").agg(F.min("key").alias("lowest"), F.count("*").alias("n"))
              .where(F.col("n").between(2, max_shared)))
    roots = connected_components(held.join(shared, ["kind", "value"]).select(
        F.col("key").alias("node"), F.col("lowest").alias("other")))
    return records.join(roots, F.col("key") == F.col("node"), "left").select(
        "record_type", "record_id", F.coalesce("root", "key").alias("person_id"))


def customer_retention(bookings: DataFrame, availability: DataFrame, persons: DataFrame,
                       as_of: _dt.datetime | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per month of first visit and months since: customers who came, their visits, and their
    share of all who first came in that month.  ``persons`` is from ``link_customers``."""
    visits = bookings.where((F.col("booking_status") == "confirmed")
                            & (F.coalesce("status", F.lit("")) != "cancelled")).select(
        "id", "user_id", "availability_id", "created_at")
    visits = left_join_nullable(visits, slot_dates(availability), "availability_id", "id")
    day = F.coalesce(F.col("slot_date"), F.to_date("created_at"))
    visits = visits.withColumn("month", F.trunc(day, "month")).where(day <= date_lit(as_of or policy.as_of))

    def of(kind: str, key: str) -> DataFrame:
        return persons.where(F.col("record_type") == kind).select(
            F.col("record_id").alias(key), F.col("person_id").alias(kind))

    visits = left_join_nullable(visits, of("account", "user_id"), "user_id", "id")
    visits = visits.join(of("guest", "id"), "id", "left").withColumn("person", F.coalesce("account", "guest"))
    monthly = write_and_read(visits.groupBy("person", "month").agg(F.count("*").alias("visits")), "monthly-visits")
    first = monthly.groupBy("person").agg(F.min("month").alias("cohort"))
    since = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    cells = monthly.join(first, "person").groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("visits").alias("visits"))
    size = cells.where("months_since = 0").select("cohort", F.col("customers").alias("_size"))
    return cells.join(F.broadcast(size), "cohort").select(  # a row per month
        "cohort", "months_since", "customers", "visits", (F.col("customers") / F.col("_size")).alias("share"))
