"""Booking data without anything that tells who the people are.

Ids, emails, phones, plates and addresses become codes.  Equal values have equal codes in all
tables, so one can still count and join by person.  The codes are HMAC-SHA256 digests: without
the secret nobody can find them by trying out phone numbers or plates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.customers import plain_email, plain_phone


class Coder:
    """Codes that depend on ``secret``, on what a value is, and on the value."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("a secret is needed")
        key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
        self.inner, self.outer = (bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))

    def code(self, kind: str, value: Column) -> Column:
        """Null for null and empty values."""
        message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
        inner = F.unhex(F.sha2(F.concat(F.lit(self.inner), message), 256))
        return F.when(value != "", F.sha2(F.concat(F.lit(self.outer), inner), 256))

    def email(self, value: Column) -> Column:
        return self.code("email", plain_email(value))

    def phone(self, value: Column) -> Column:
        return self.code("phone", plain_phone(value))

    def plate(self, value: Column) -> Column:
        return self.code("plate", F.regexp_replace(F.upper(value), "[^A-Z0-9]", ""))


def anonymized_tables(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """``bookings``, ``users``, ``payments``, ``booking_status_logs`` and ``audit_logs`` for
    analysts.  The audit log comes without its details, which name people."""
    coder = Coder(secret)

    def booking(name: str) -> Column:
        return coder.code("booking", F.col(name)).alias("booking_code")

    def user(name: str, out: str = "user_code") -> Column:
        return coder.code("user", F.col(name)).alias(out)

    target = (F.when(F.col("target_table") == "bookings", coder.code("booking", F.col("target_id")))
              .when(F.col("target_table") == "users", coder.code("user", F.col("target_id")))
              .when(F.col("target_table") == "payments", coder.code("payment", F.col("target_id")))
              .when(F.col("target_table").isin("availability", "services", "service_variants", "closed_dates"), F.col("target_id")))
    return {
        "bookings": tables["bookings"].select(
            booking("id"), "service_id", "variant_id", "availability_id", "status", "booking_status", "is_walkin",
            "created_at", user("user_id"), coder.email(F.col("guest_email")).alias("email_code"),
            coder.phone(F.col("guest_phone")).alias("phone_code"), coder.plate(F.col("motorcycle_plate")).alias("plate_code"),
            coder.code("ip", F.col("ip_address")).alias("ip_code")),
        "users": tables["users"].select(
            user("id"), coder.email(F.col("email")).alias("email_code"), coder.phone(F.col("phone")).alias("phone_code"),
            "role", "created_at"),
        "payments": tables["payments"].select(
            coder.code("payment", F.col("id")).alias("payment_code"), booking("booking_id"), "amount", "amount_paid",
            "remaining_balance", "payment_type", "is_fully_paid", "status", "payment_attempts", "paid_at", "created_at"),
        "booking_status_logs": tables["booking_status_logs"].select(
            booking("booking_id"), "status", user("changed_by", "staff_code"), "created_at"),
        "audit_logs": tables["audit_logs"].select(
            user("user_id", "staff_code"), "action", "target_table", target.alias("target_code"), "created_at"),
    }
