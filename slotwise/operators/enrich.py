"""Lookups shared by the reports: names, slot dates, latest payments, the
enriched booking table.

Name lookups join on the distinct keys first: a report row carries a user id
(a staff member, an account), and a busy staff member may appear on a large
share of the rows.  Joining the distinct ids to ``users`` and then broadcasting
that map keeps a hot id from skewing a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.joins import latest_per_key, left_join_nullable


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def with_user_name(df: DataFrame, key: str, users: DataFrame, out: str,
                   field: str = "name") -> DataFrame:
    """Add ``out``: the ``field`` of the user whose id is in column ``key``."""
    ids = df.select(F.col(key).alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    names = ids.join(users.select(F.col("id").alias("_uid"), F.col(field).alias(out)),
                     "_uid", "inner")
    return df.join(names, F.col(key) == F.col("_uid"), "left").drop("_uid")


def slot_dates(availability: DataFrame) -> DataFrame:
    return availability.select(F.col("id").alias("availability_id"),
                               F.col("date").alias("slot_date"))


def latest_payment(payments: DataFrame, cols: list[str]) -> DataFrame:
    """Latest payment per booking by (created_at, id): ``booking_id`` plus ``cols``."""
    p = payments.withColumnRenamed("id", "payment_id")
    return latest_per_key(p.where(F.col("booking_id").isNotNull()), "booking_id",
                          ["created_at", "payment_id"], cols)


def catalog_names(services: DataFrame, variants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Service and variant name tables, which are small."""
    s = (services.select(F.col("id").alias("service_id"),
                              F.col("name").alias("service_name")))
    v = (variants.select(F.col("id").alias("variant_id"),
                              F.col("name").alias("variant_name"),
                              F.col("price").alias("variant_price")))
    return s, v


def booking_details(bookings: DataFrame, users: DataFrame, services: DataFrame,
                    variants: DataFrame, availability: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """Every booking with its account, service, variant, slot and payments.

    A booking with n payments gives n rows, with none one row with null payment
    columns; missing parents give nulls.
    """
    s, v = catalog_names(services, variants)
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                     F.col("email").alias("user_email"))
    a = availability.select(F.col("id").alias("availability_id"),
                            F.col("date").alias("slot_date"), "capacity")
    p = payments.select(F.col("booking_id").alias("booking_id"), F.col("id").alias("payment_id"),
                        "amount", "amount_paid", "remaining_balance",
                        F.col("status").alias("payment_status"))
    b = bookings.select(F.col("id").alias("booking_id"), "reference_code", "booking_status",
                        "status", "user_id", "service_id", "variant_id", "availability_id",
                        "created_at")
    b = left_join_nullable(b, u, "user_id", "booking_id")
    b = left_join_nullable(b, a, "availability_id", "booking_id")
    out = (b.join(s, "service_id", "left").join(v, "variant_id", "left")
           .join(p, "booking_id", "left"))
    return out.select("booking_id", "reference_code", "booking_status", "status", "user_name",
                      "user_email", "service_name", "variant_name", "slot_date", "capacity",
                      "payment_id", "amount", "amount_paid", "remaining_balance",
                      "payment_status", "created_at")
