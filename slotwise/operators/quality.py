"""Data quality: form validations re-run over whole tables, declared key and
length rules, and email conflicts.

Each check returns rows (never raises), so a job can report every problem of a
large snapshot in one pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import (EMAIL_PATTERN, PHONE_PATTERN, STAFF_NAME_PATTERN,
                                     char_length, full_match, is_blank, utrim)
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit
from slotwise.sources.schemas import FOREIGN_KEYS, TEXT_LIMITS

DETAIL_FIELDS = ["guest_email", "guest_name", "guest_phone", "motorcycle_color",
                 "motorcycle_model", "motorcycle_plate"]


def detail_errors(df: DataFrame) -> F.Column:
    """Sorted names of the guest and vehicle fields that fail the booking form."""
    t = {c: utrim(F.col(c)) for c in DETAIL_FIELDS}
    fails = {
        "guest_name": F.coalesce(char_length(t["guest_name"]) < 2, F.lit(True)),
        "guest_email": ~full_match(t["guest_email"], EMAIL_PATTERN),
        "guest_phone": ~full_match(t["guest_phone"], PHONE_PATTERN),
        "motorcycle_plate": F.coalesce(t["motorcycle_plate"] == "", F.lit(True)),
        "motorcycle_model": F.coalesce(t["motorcycle_model"] == "", F.lit(True)),
        "motorcycle_color": F.coalesce(t["motorcycle_color"] == "", F.lit(True)),
    }
    return F.array_compact(F.array(*[F.when(fails[c], F.lit(c)) for c in DETAIL_FIELDS]))


def validate_booking_details(bookings: DataFrame) -> DataFrame:
    """Every booking's guest and vehicle details checked as the booking form
    does, reporting all failing fields."""
    out = bookings.select(F.col("id").alias("booking_id"),
                          detail_errors(bookings).alias("error_fields"))
    return out.select("booking_id", (F.size("error_fields") == 0).alias("valid"),
                      "error_fields")


def validate_users(users: DataFrame) -> DataFrame:
    """First failing sign-up rule per account: the customer form for customers,
    the staff form for everyone else."""
    name_t = utrim(F.col("name"))
    email_t = utrim(F.col("email"))
    phone_t = utrim(F.col("phone"))
    bad_name = F.col("name").isNull() | (char_length(name_t) < 2)
    customer = (F.when(bad_name, F.lit("name"))
                .when(~full_match(email_t, EMAIL_PATTERN), F.lit("email"))
                .when(is_blank(F.col("phone")), F.lit("phone_missing"))
                .when(~full_match(phone_t, PHONE_PATTERN), F.lit("phone")))
    staff = (F.when(bad_name, F.lit("name"))
             .when(~full_match(F.col("name"), STAFF_NAME_PATTERN), F.lit("name_chars"))
             .when(~full_match(F.col("email"), EMAIL_PATTERN), F.lit("email"))
             .when(~F.coalesce(F.col("role").isin("admin", "staff"), F.lit(False)),
                   F.lit("role")))
    err = F.when(F.col("role") == "customer", customer).otherwise(staff)
    return users.select(F.col("id").alias("user_id"), "role", err.alias("error"))


def validate_capacity(availability: DataFrame, services: DataFrame, users: DataFrame,
                      as_of: _dt.datetime | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdict for each slot as an unforced capacity create request."""
    today = date_lit((as_of or policy.as_of).date())
    staff_count = users.where(F.col("role").isin(*policy.staff_roles)).select(
        F.count(F.lit(1))).scalar()
    hours = (services.select(F.col("id").alias("service_id"),
                                  F.col("duration_hours").alias("_hours")))
    a = availability.join(hours, "service_id", "left")
    cap = F.col("capacity")
    verdict = (
        F.when(F.col("service_id").isNull() | F.col("date").isNull() | cap.isNull() | (cap == 0),
               F.lit("REQUIRED"))
        .when(cap < 1, F.lit("CAPACITY_ZERO"))
        .when(F.col("date") < today, F.lit("PAST_DATE"))
        .when(staff_count == 0, F.lit("NO_STAFF"))
        .when((staff_count == 1) & (cap > policy.single_staff_capacity), F.lit("LOW_STAFF"))
        .when((F.col("_hours") > 0) & (cap * F.col("_hours") > policy.max_daily_hours),
              F.lit("EXCEEDS_HOURS"))
        .when(F.col("date") == today, F.lit("TODAY_DATE"))
        .otherwise(F.lit("OK")))
    out = a.select(F.col("id").alias("availability_id"), verdict.alias("verdict"))
    return out.withColumn("blocking",
                          F.col("verdict").isin("REQUIRED", "CAPACITY_ZERO", "PAST_DATE"))


def validate_catalog(services: DataFrame, variants: DataFrame) -> DataFrame:
    """Verdict for each service and variant as an unforced creation request."""
    def required(df):
        return (F.col("name").isNull() | (F.col("name") == "") | F.col("price").isNull()
                | (F.col("price") == 0))

    s = services.select(F.lit("service").alias("kind"), F.col("id").alias("row_id"),
                        F.when(required(services), F.lit("REQUIRED"))
                        .when(F.col("price") < 0, F.lit("NEGATIVE_PRICE"))
                        .otherwise(F.lit("OK")).alias("verdict"))
    hours = (services.select(F.col("id").alias("service_id"),
                                  F.col("duration_hours").alias("_service_hours")))
    v = variants.join(hours, "service_id", "left")
    exceeds = F.coalesce(F.col("duration_hours") > F.col("_service_hours"), F.lit(False))
    vv = v.select(F.lit("variant").alias("kind"), F.col("id").alias("row_id"),
                  F.when(required(v), F.lit("REQUIRED"))
                  .when(exceeds, F.lit("VARIANT_DURATION_EXCEEDS"))
                  .otherwise(F.lit("OK")).alias("verdict"))
    return s.unionByName(vv)


def normalized_email(email: F.Column) -> F.Column:
    return F.lower(utrim(email))


def email_conflicts(users: DataFrame) -> DataFrame:
    """Accounts whose normalized email is also held by another account.

    Counting rows per email (an aggregate with map-side combine) replaces a
    self join, which for a widely shared email would emit every pair.
    """
    u = users.select(F.col("id").alias("user_id"), "email",
                     normalized_email(F.col("email")).alias("normalized_email"))
    u = u.where(F.col("normalized_email").isNotNull())
    per = u.groupBy("normalized_email").agg(F.count(F.lit(1)).alias("_n"))
    # Rows of the same account id do not count as "another account".
    same = u.groupBy("normalized_email", "user_id").agg(F.count(F.lit(1)).alias("_same"))
    out = u.join(per, "normalized_email").join(same, ["normalized_email", "user_id"])
    out = out.withColumn("others", (F.col("_n") - F.col("_same")).cast("bigint"))
    return out.where(F.col("others") > 0).select("user_id", "email", "normalized_email", "others")


def row_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking declared text lengths, plus closures of the wrong shape."""
    parts = []
    for name, limits in TEXT_LIMITS.items():
        if name not in tables:
            continue
        df = tables[name]
        rules = F.array(*[F.when(char_length(F.col(c)) > n, F.lit(f"too_long:{c}"))
                          for c, n in limits.items()])
        if name == "closed_dates":
            ok_shape = (((F.col("type") == "recurring") & F.col("day_of_week").isNotNull()
                         & F.col("date").isNull())
                        | ((F.col("type") == "specific") & F.col("date").isNotNull()
                           & F.col("day_of_week").isNull()))
            rules = F.concat(rules, F.array(F.when(~F.coalesce(ok_shape, F.lit(False)),
                                                   F.lit("closure_shape"))))
        parts.append(df.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                               F.explode(F.array_compact(rules)).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, uniqueness and foreign-key violations as one table.

    Duplicates are found by counting per key (aggregation, no self join);
    dangling references by an anti join of the distinct references against the
    parent keys, then a join back to the rows holding them.
    """
    parts: list[DataFrame] = []
    for name in ("users", "services", "service_variants", "availability", "bookings",
                 "payments", "booking_status_logs", "audit_logs"):
        if name not in tables:
            continue
        pk = (tables[name].where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        parts.append(pk.select(F.lit(name).alias("table_name"), F.lit("pk").alias("rule"),
                               F.col("id").alias("row_id"),
                               F.col("n").cast("string").alias("value")))

    def shared(name, rule, cols, value):
        df = tables[name]
        keyed = df.where(F.col(cols[0]).isNotNull() if len(cols) == 1 else
                         F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull())
        dup = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        hits = keyed.join(dup.drop("_n"), cols, "left_semi")
        return hits.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                           F.col("id").alias("row_id"), value.alias("value"))

    if "users" in tables:
        parts.append(shared("users", "unique_email", ["email"], F.col("email")))
    if "availability" in tables:
        parts.append(shared("availability", "unique_slot", ["service_id", "date"],
                            F.concat_ws("|", F.col("service_id"),
                                        F.date_format("date", "yyyy-MM-dd"))))
    if "bookings" in tables:
        parts.append(shared("bookings", "unique_reference_code", ["reference_code"],
                            F.col("reference_code")))
    for child, col, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        refs = c.select(F.col(col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        keys = tables[parent].select(F.col("id").alias("_ref"))
        missing = refs.join(keys, "_ref", "left_anti")
        rows = c.join(missing, F.col(col) == F.col("_ref"), "inner")
        parts.append(rows.select(F.lit(child).alias("table_name"),
                                 F.lit(f"fk_{col}").alias("rule"), F.col("id").alias("row_id"),
                                 F.col(col).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
