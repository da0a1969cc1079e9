"""Forecast of the bookings that each coming slot will get."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import date_lit, ts_lit, write_and_read

# The mean of all services counts as much as this many slots of a service, which matters for new ones.
SHOP_SLOTS = 1


def demand_forecast(availability: DataFrame, bookings: DataFrame, cutoff: _dt.date, days: int = 28,
                    history_days: int = 84) -> DataFrame:
    """``known``, ``actual`` and ``expected`` confirmed bookings of each slot in the ``days`` from ``cutoff``.

    Expected are the bookings known at ``cutoff`` plus those still to come: what a slot of the
    service usually gets, by the last ``history_days``, times the share of all bookings that are
    made so few days ahead.  Nothing booked from ``cutoff`` on enters the forecast.
    """
    first = date_lit(cutoff)
    confirmed = bookings.where((F.col("booking_status") == "confirmed") & F.col("availability_id").isNotNull()).select(
        F.col("availability_id").alias("id"), F.to_date("created_at").alias("booked_on"),
        F.coalesce(F.col("created_at") < ts_lit(_dt.datetime.combine(cutoff, _dt.time())), F.lit(False)).alias("is_known"))
    coming = availability.where((F.col("date") >= first) & (F.col("date") < F.date_add(first, days)))
    counts = confirmed.groupBy("id").agg(F.count_if("is_known").alias("known"), F.count("*").alias("actual"))

    past = availability.where((F.col("date") < first) & (F.col("date") >= F.date_sub(first, history_days))).select(
        "id", "service_id", "date")
    past_counts = confirmed.where("is_known").groupBy("id", "booked_on").agg(F.count("*").alias("n"))
    ahead = F.least(F.greatest(F.date_diff("date", "booked_on"), F.lit(0)), F.lit(days))
    per_day = write_and_read(past.join(past_counts, "id").groupBy("service_id", ahead.alias("ahead")).agg(
        F.sum("n").alias("n")), "bookings-ahead")
    rates = past.groupBy("service_id").agg(F.count("*").alias("slots")).join(
        per_day.groupBy("service_id").agg(F.sum("n").alias("n")), "service_id", "left")
    n_slots, n_booked = past.count(), per_day.agg(F.sum("n")).first()[0] or 0
    # Booked a day ahead is also within two days, and so on.
    shares = (per_day.where(F.col("ahead") < days).select("n", F.explode(F.sequence("ahead", F.lit(days - 1))).alias("ahead"))
              .groupBy("ahead").agg((F.sum("n") / max(n_booked, 1)).alias("share")))

    out = coming.select("id", "service_id", "date", F.date_diff("date", first).alias("ahead")).join(counts, "id", "left")
    out = out.join(F.broadcast(shares), "ahead", "left").join(rates, "service_id", "left")  # a share per day ahead
    zero, known = F.lit(0).cast("bigint"), F.coalesce("known", F.lit(0).cast("bigint"))
    usual = ((F.coalesce("n", zero) + SHOP_SLOTS * n_booked / max(n_slots, 1)) / (F.coalesce("slots", zero) + SHOP_SLOTS))
    return out.select(F.col("id").alias("availability_id"), "service_id", "date", known.alias("known"),
                      F.coalesce("actual", zero).alias("actual"),
                      (known + usual * F.coalesce("share", F.lit(0.0))).alias("expected"))
