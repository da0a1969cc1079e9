"""Management reports: money billed and owed, demand per slot, work times, client abuse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.abuse import keyed_abandons, number_strikes
from slotwise.operators.enrich import latest_payment, micros, slot_dates
from slotwise.operators.joins import left_join_nullable
from slotwise.operators.positions import positions
from slotwise.operators.reports import confirmed, outstanding_balances
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import date_lit

AGE_BUCKETS = ("not_due", "1-30", "31-60", "61-90", "over_90", "no_date")
MICROS_PER_HOUR = 3_600_000_000


def balance_ageing(bookings: DataFrame, payments: DataFrame, availability: DataFrame,
                   as_of: _dt.datetime | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outstanding balances by days since the slot's date; every bucket has a row."""
    age = F.date_diff(date_lit(as_of or policy.as_of), F.col("slot_date"))
    bucket = (F.when(age.isNull(), "no_date").when(age <= 0, "not_due").when(age <= 30, "1-30")
              .when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over_90"))
    sums = (outstanding_balances(bookings, payments, availability).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("remaining_balance").alias("owed")))
    every = bookings.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, AGE_BUCKETS))).alias("bucket"))
    return every.join(sums, "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("owed", F.lit(0)).cast("decimal(20,2)").alias("balance"))


def monthly_revenue(bookings: DataFrame, payments: DataFrame, availability: DataFrame) -> DataFrame:
    """Money billed, collected and owed per service and month, from the latest paid
    payment of each confirmed booking."""
    paid = latest_payment(payments.where(F.col("status") == "paid"),
                          ["payment_id", "amount", "remaining_balance"])
    b = confirmed(bookings).select(F.col("id").alias("booking_id"), "service_id", "availability_id",
                                   "created_at").join(paid, "booking_id", "left")
    b = left_join_nullable(b, slot_dates(availability), "availability_id", "booking_id")
    month = F.trunc(F.coalesce("slot_date", F.to_date("created_at")), "month")

    def total(col: str):
        return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(20,2)")

    return (b.groupBy("service_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("payment_id").isNull()).alias("unpaid"),
                 total("amount").alias("billed"), total("remaining_balance").alias("owed"))
            .select("service_id", "month", "bookings", "unpaid", "billed",
                    (F.col("billed") - F.col("owed")).cast("decimal(20,2)").alias("collected"), "owed"))


def slot_demand(availability: DataFrame, bookings: DataFrame, abandon_events: DataFrame) -> DataFrame:
    """Holds, abandoned holds and confirmations per slot of each service and weekday."""
    abandoned = abandon_events.select(F.col("booking_id").alias("id")).distinct().withColumn("gone", F.lit(True))
    per_slot = (bookings.where(F.col("availability_id").isNotNull()).join(abandoned, "id", "left")
                .groupBy("availability_id")
                .agg(F.count_if(~F.coalesce("is_walkin", F.lit(False))).alias("holds"),
                     F.count_if("gone").alias("abandons"),
                     F.count_if(F.col("booking_status") == "confirmed").alias("confirmations")))
    counts = ("holds", "abandons", "confirmations")
    out = (availability.withColumnRenamed("id", "availability_id").join(per_slot, "availability_id", "left")
           .groupBy("service_id", (F.dayofweek("date") - 1).alias("weekday"))
           .agg(F.count(F.lit(1)).alias("slots"),
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
    return out.select("*", *[(F.col(c) / F.col("slots")).alias(f"{c}_per_slot") for c in counts])


def quantiles(df: DataFrame, value: str, id_col: str, by: list[str], shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated between neighbours.

    The values are numbered by a sort over all tasks, so a group may be of any size."""
    ranked = positions(df.where(F.col(value).isNotNull()).select(id_col, value, *by), [value, id_col], by)
    sizes = ranked.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.count(F.lit(1)).alias("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]

    def quantile(share: float):
        place = F.lit(share) * (F.col("_n") - 1)
        gap = F.abs(F.col("position") - 1 - place)  # the two neighbours are less than one away
        return F.sum(F.when(gap < 1, (1 - gap) * F.col(value)))

    return ranked.join(sizes, same).groupBy(*by).agg(*[quantile(p).alias(n) for n, p in shares.items()])


def turnaround_times(logs: DataFrame, bookings: DataFrame, services: DataFrame,
                     variants: DataFrame) -> DataFrame:
    """Hours of work and hours until pickup per service and month, and bookings whose
    work took longer than planned."""
    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("created_at")))

    steps = (logs.where(F.col("status").isin("in_progress", "done", "picked_up")).groupBy("booking_id")
             .agg(first("in_progress").alias("started"), first("done").alias("finished"),
                  first("picked_up").alias("collected")).where("finished >= started"))
    b = steps.join(bookings.select(F.col("id").alias("booking_id"), "service_id", "variant_id"), "booking_id")
    b = left_join_nullable(b, variants.select(F.col("id").alias("variant_id"), F.col("duration_hours").alias(
        "variant_hours")), "variant_id", "booking_id")
    b = left_join_nullable(b.withColumn("_service", F.col("service_id")), services.select(
        F.col("id").alias("_service"), F.col("duration_hours").alias("service_hours")), "_service", "booking_id")
    work = micros(F.col("finished")) - micros(F.col("started"))
    pickup = micros(F.col("collected")) - micros(F.col("finished"))
    b = b.select("booking_id", "service_id",
                 F.trunc(F.to_date("finished"), "month").alias("month"),
                 (work / MICROS_PER_HOUR).alias("work"),
                 F.when(pickup >= 0, pickup / MICROS_PER_HOUR).alias("pickup"),
                 (work > F.coalesce("variant_hours", "service_hours").cast("bigint") * MICROS_PER_HOUR).alias("over"))
    by = ["service_id", "month"]
    counts = b.groupBy(*by).agg(F.count(F.lit(1)).alias("bookings"), F.count_if("over").alias("overruns"))
    parts = (counts.unionByName(quantiles(b, "work", "booking_id", by, {"median_work_hours": 0.5, "p90_work_hours": 0.9}),
                                allowMissingColumns=True)
             .unionByName(quantiles(b, "pickup", "booking_id", by, {"median_pickup_hours": 0.5}),
                          allowMissingColumns=True))
    return parts.groupBy(*by).agg(*[F.max(c).alias(c) for c in (
        "bookings", "median_work_hours", "p90_work_hours", "overruns", "median_pickup_hours")])


def strike_windows_report(abandon_events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Strike windows opened, strikes, warnings and blocks per client key and day."""
    strike = F.col("strike")
    return (number_strikes(keyed_abandons(abandon_events), policy)
            .groupBy("key_type", "key", F.to_date("ts").alias("day"))
            .agg(F.count_if(strike == 1).alias("windows"), F.count(F.lit(1)).alias("strikes"),
                 F.count_if(strike == policy.warn_strike).alias("warnings"),
                 F.count_if(strike >= policy.block_strike).alias("blocks")))


def payment_reconciliation(payment_events: DataFrame, payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Gateway callbacks set against the payment records, with an outcome for each payment."""
    is_paid = F.coalesce(F.col("status") == "PAID", F.lit(False))
    calls = (payment_events.dropDuplicates(["command_id"]).where(F.col("external_id").isNotNull())
             .groupBy("external_id").agg(F.count_if(is_paid).alias("paid_callbacks"),
                                         F.count_if(~is_paid).alias("other_callbacks")))
    known = payments.select("id", "booking_id", "amount_paid", "status", "paid_at", "gateway_invoice_id")
    rows = (known.join(calls, F.col("id") == F.col("external_id"), "full")
            .where(F.col("external_id").isNotNull() | F.col("gateway_invoice_id").isNotNull())
            .withColumn("payment_id", F.coalesce("id", "external_id")).fillna(0, ["paid_callbacks", "other_callbacks"]))
    times_paid = (rows.where((F.col("paid_callbacks") > 0) & F.col("booking_id").isNotNull())
                  .groupBy("booking_id").agg(F.count(F.lit(1)).alias("times_paid")))
    booked = confirmed(bookings).select(F.col("id").alias("booking_id"), F.lit(True).alias("booked"))
    rows = left_join_nullable(rows, booked.join(times_paid, "booking_id", "left"), "booking_id", "payment_id")
    feed_start = payment_events.agg(F.min("ts")).scalar()
    settled = F.coalesce(F.col("status") == "paid", F.lit(False))
    outcome = (F.when(F.col("id").isNull(), "unknown_payment")
               .when(F.col("paid_callbacks") > 0,
                     F.when(F.col("booked").isNull(), "not_confirmed").when(F.col("times_paid") > 1, "paid_twice")
                     .when(~settled, "not_booked").otherwise("matched"))
               .when(~settled, "open")
               .when(F.col("paid_at") < F.coalesce(feed_start, F.lit("9999-12-31").cast("timestamp_ntz")), "before_feed")
               .otherwise("no_paid_callback"))
    return rows.select("payment_id", "booking_id", "paid_callbacks", "other_callbacks", "amount_paid",
                       outcome.alias("outcome"))
