"""Declared schemas of the booking-system tables and event feeds.

Ids are UUID text, money is decimal(10,2), timestamps carry no zone.  Each
table also lists its column defaults (used when an older export lacks a column
added later) and its required columns (rows missing them are quarantined on
ingest).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", S), ("name", S), ("email", S), ("phone", S), ("role", S), ("created_at", TS)
    ),
    "services": _schema(
        ("id", S), ("name", S), ("description", S), ("price", MONEY),
        ("duration_hours", T.IntegerType()), ("image_url", S), ("is_active", T.BooleanType()),
        ("created_at", TS),
    ),
    "service_variants": _schema(
        ("id", S), ("service_id", S), ("name", S), ("price", MONEY),
        ("duration_hours", T.IntegerType()), ("is_active", T.BooleanType()), ("created_at", TS),
    ),
    "availability": _schema(
        ("id", S), ("service_id", S), ("date", T.DateType()), ("capacity", T.IntegerType()),
        ("is_open", T.BooleanType()), ("created_at", TS),
    ),
    "closed_dates": _schema(
        ("id", S), ("type", S), ("day_of_week", T.IntegerType()), ("date", T.DateType()),
        ("reason", S), ("created_at", TS),
    ),
    "bookings": _schema(
        ("id", S), ("user_id", S), ("service_id", S), ("variant_id", S), ("availability_id", S),
        ("guest_name", S), ("guest_email", S), ("guest_phone", S), ("reference_code", S),
        ("queue_number", T.IntegerType()), ("motorcycle_plate", S), ("motorcycle_description", S),
        ("motorcycle_color", S), ("motorcycle_model", S), ("is_walkin", T.BooleanType()),
        ("payment_method", S), ("status", S), ("booking_status", S), ("qr_code", S),
        ("expires_at", TS), ("ip_address", S), ("updated_by", S), ("updated_at", TS),
        ("created_at", TS),
    ),
    "payments": _schema(
        ("id", S), ("booking_id", S), ("gateway_invoice_id", S), ("amount", MONEY),
        ("amount_paid", MONEY), ("remaining_balance", MONEY), ("payment_type", S),
        ("is_fully_paid", T.BooleanType()), ("status", S), ("payment_attempts", T.IntegerType()),
        ("paid_at", TS), ("created_at", TS),
    ),
    "booking_status_logs": _schema(
        ("id", S), ("booking_id", S), ("status", S), ("changed_by", S), ("created_at", TS)
    ),
    "audit_logs": _schema(
        ("id", S), ("user_id", S), ("action", S), ("target_table", S), ("target_id", S),
        ("details", S), ("created_at", TS),
    ),
    "notifications": _schema(
        ("id", S), ("booking_id", S), ("email", S), ("type", S), ("sent_at", TS)
    ),
    "hold_requests": _schema(
        ("command_id", T.LongType()), ("ts", TS), ("availability_id", S), ("service_id", S),
        ("variant_id", S), ("user_id", S), ("forwarded_for", S), ("remote_address", S),
    ),
    "payment_events": _schema(
        ("command_id", T.LongType()), ("ts", TS), ("external_id", S), ("status", S),
        ("invoice_id", S),
    ),
    "abandon_events": _schema(
        ("command_id", T.LongType()), ("ts", TS), ("booking_id", S), ("ip_address", S),
        ("user_id", S),
    ),
}

# Column defaults declared by the schema; a column absent from an older export
# takes its default, any other absent column is null.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role": "customer"},
    "services": {"is_active": True},
    "service_variants": {"is_active": True},
    "availability": {"is_open": True},
    "bookings": {
        "is_walkin": False,
        "payment_method": "online",
        "status": "pending",
        "booking_status": "locked",
    },
    "payments": {
        "remaining_balance": "0.00",
        "payment_type": "full",
        "is_fully_paid": False,
        "status": "unpaid",
        "payment_attempts": 0,
    },
}

# Columns that must be present on every row (besides id).
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("name", "email"),
    "services": ("name", "price"),
    "service_variants": ("name", "price"),
    "availability": ("date", "capacity"),
    "closed_dates": ("type",),
    "bookings": (),
    "payments": ("amount", "amount_paid"),
    "booking_status_logs": ("status",),
    "audit_logs": ("action",),
}

# Declared text length limits, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "users": {"name": 255, "email": 255, "phone": 20, "role": 50},
    "services": {"name": 255, "image_url": 500},
    "service_variants": {"name": 255},
    "closed_dates": {"type": 50, "reason": 255},
    "bookings": {
        "guest_name": 255, "guest_email": 255, "guest_phone": 20, "reference_code": 20,
        "motorcycle_plate": 100, "motorcycle_color": 100, "motorcycle_model": 100,
        "payment_method": 50, "status": 50, "booking_status": 50, "ip_address": 45,
    },
    "payments": {"gateway_invoice_id": 255, "payment_type": 50, "status": 50},
    "audit_logs": {"action": 255, "target_table": 100},
    "booking_status_logs": {"status": 50},
}

# Foreign keys: (table, column) -> parent table (whose key is ``id``).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("service_variants", "service_id", "services"),
    ("availability", "service_id", "services"),
    ("bookings", "user_id", "users"),
    ("bookings", "service_id", "services"),
    ("bookings", "variant_id", "service_variants"),
    ("bookings", "availability_id", "availability"),
    ("bookings", "updated_by", "users"),
    ("payments", "booking_id", "bookings"),
    ("booking_status_logs", "booking_id", "bookings"),
    ("booking_status_logs", "changed_by", "users"),
    ("audit_logs", "user_id", "users"),
]
