"""Column expressions: codes, normalization, trimming, labels and display text."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

import slotwise.plans as plans
from slotwise.functions import codes, display, text


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first().v


def test_reference_codes_follow_their_patterns_and_are_stable(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = plans.reference_codes(spark, tables_dir)
    rows = a.collect()
    assert all(re.fullmatch(r"HRC-[0-9A-F]{8}", r.staff_code) for r in rows)
    assert all(re.fullmatch(r"WI-[0-9A-Z]{9}", r.admin_code) for r in rows)
    assert all(r.online_code == "HRC-" + r.booking_id[:8].upper() for r in rows)
    assert a.exceptAll(plans.reference_codes(spark, tables_dir)).count() == 0


def test_admin_code_clock_digits(spark):
    ts = dt.datetime(2024, 1, 15, 12, 0, 0)
    millis = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    b36 = ""
    while millis:
        millis, r = divmod(millis, 36)
        b36 = digits[r] + b36
    df = spark.createDataFrame([("abc", ts)], "id string, created_at timestamp_ntz")
    code = df.select(codes.admin_walkin_code(F.col("id"), F.col("created_at"))).first()[0]
    assert code[3:9] == b36[-6:]


def test_normalize_codes(spark):
    cases = {"hrc1a2b3c4d": ("HRC-1A2B3C4D", True), " hrc-1a2b 3c4d ": ("HRC-1A2B3C4D", True),
             "WI-ABC123XYZ": ("WI-ABC123XYZ", False), "HRC": ("HRC-", False),
             "hrc_12345678": ("HRC-12345678", True)}
    for raw, (norm, valid) in cases.items():
        n = one(spark, codes.normalize_code(F.col("c")), "c string", raw)
        assert n == norm
        assert one(spark, codes.is_tracking_code(F.lit(n)), "c string", raw) == valid


def test_unicode_trim_and_blank(spark):
    # Made-up values with a no-break space, an ideographic space and a line break.
    assert one(spark, text.utrim(F.col("c")), "c string", "  Ana　\n") == "Ana"
    assert one(spark, text.is_blank(F.col("c")), "c string", " \t") is True
    assert one(spark, text.is_blank(F.col("c")), "c string", None) is True


def test_patterns_reject_a_final_line_break(spark):
    assert one(spark, text.full_match(F.col("c"), text.PHONE_PATTERN), "c string",
               "09171234567\n") is False
    assert one(spark, text.full_match(F.col("c"), text.PHONE_PATTERN), "c string",
               "09171234567") is True
    assert one(spark, text.full_match(F.col("c"), text.EMAIL_PATTERN), "c string",
               "a b@x.com") is False


def test_display_text(spark):
    from decimal import Decimal
    assert one(spark, display.money_text(F.col("c")), "c decimal(10,2)",
               Decimal("1500.00")) == "₱1,500.00"
    assert one(spark, display.long_date_text(F.col("c")), "c date",
               dt.date(2024, 1, 6)) == "January 6, 2024"
    assert one(spark, display.weekday_name(F.col("c")), "c int", 0) == "Sunday"
    assert one(spark, display.weekday_name(F.col("c")), "c int", 7) is None
    assert one(spark, display.public_label(F.col("c")), "c string", "expired") == \
        "Booking Confirmed"


def test_validation_ignores_outer_spaces(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from slotwise.sources import Tables
    from slotwise.operators import quality
    b = Tables(spark, tables_dir).bookings
    padded = b
    for c in quality.DETAIL_FIELDS:
        padded = padded.withColumn(c, F.concat(F.lit("  "), F.col(c), F.lit("\n ")))
    a = quality.validate_booking_details(b)
    p = quality.validate_booking_details(padded)
    assert a.exceptAll(p).count() == 0
