"""What other abuse rules would have done to past holds."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.abuse import KEY, keyed_abandons, number_strikes
from slotwise.operators.positions import running
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import write_and_read


def abuse_policy_backtest(abandon_events: DataFrame, bookings: DataFrame, rules: list[tuple[int, int, int]],
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each rule (limit, window and block minutes): the blocks it sets, the holds it refuses,
    how many of those were abandoned or paid, and the customers it loses.

    Strikes are numbered once per window length.  Holds and blocking strikes are then sorted
    together by key and time, and the last blocking strike is carried along for all rules at once.
    """
    keyed = write_and_read(keyed_abandons(abandon_events), "keyed-abandons")
    blocking = sorted({(limit, window) for limit, window, _ in rules})
    strikes = write_and_read(reduce(DataFrame.unionByName, [
        number_strikes(keyed, replace(policy, strike_window_minutes=window))
        .select(*KEY, "command_id", "ts", "strike", F.lit(window).alias("window"))
        for window in sorted({window for _, window in blocking})]), "strikes")
    blocks = {b: (F.col("window") == b[1]) & (F.col("strike") >= b[0]) for b in blocking}
    marks = strikes.select(*KEY, "ts", F.lit(False).alias("is_hold"), F.col("command_id").cast("string").alias("id"),
                           *[F.when(blocks[b], F.col("ts")).alias(f"_at{i}") for i, b in enumerate(blocking)]).where(
        F.coalesce(*[F.col(f"_at{i}") for i in range(len(blocking))]).isNotNull())
    keys = F.inline(F.array(F.struct(F.lit("ip").alias("key_type"), F.col("ip_address").alias("key")),
                            F.struct(F.lit("user").alias("key_type"), F.col("user_id").alias("key"))))
    holds = bookings.where(~F.coalesce("is_walkin", F.lit(False)) & F.col("created_at").isNotNull()).select(
        F.col("created_at").alias("ts"), F.lit(True).alias("is_hold"), "id", "booking_status", "user_id", keys)
    # A key that is never blocked refuses nothing.
    holds = holds.where("key is not null").join(marks.select(*KEY).distinct(), KEY, "left_semi")
    seen = running(marks.unionByName(holds, allowMissingColumns=True),
                   {f"_last{i}": ("max", f"_at{i}") for i in range(len(blocking))}, ["ts", "is_hold", "id"], KEY)
    refusing = [F.when(F.col(f"_last{blocking.index((limit, window))}") + F.make_dt_interval(mins=F.lit(block))
                       > F.col("ts"), n) for n, (limit, window, block) in enumerate(rules)]
    # A hold may be refused by its address and its account; it counts once.
    per_hold = (seen.where("is_hold").select("id", "booking_status", "user_id", F.array_compact(F.array(*refusing)).alias("by"))
                .where(F.size("by") > 0).groupBy("id", "booking_status", "user_id")
                .agg(F.array_distinct(F.flatten(F.collect_set("by"))).alias("by")))
    refused = (per_hold.select("booking_status", "user_id", F.explode("by").alias("n"))
               .groupBy("n").agg(
        F.count("*").alias("refused"), F.count_if(F.col("booking_status") == "expired").alias("prevented"),
        F.count_if(F.col("booking_status") == "confirmed").alias("lost"),
        F.countDistinct(F.when(F.col("booking_status") == "confirmed", F.col("user_id"))).alias("customers_lost")))
    set_blocks = strikes.select(F.explode(F.array_compact(F.array(*[
        F.when(blocks[b], i) for i, b in enumerate(blocking)]))).alias("b")).groupBy("b").agg(F.count("*").alias("blocks"))
    listed = strikes.sparkSession.createDataFrame(
        [(n, blocking.index(rule[:2]), *rule) for n, rule in enumerate(rules)],
        "n int, b int, limit int, window_minutes int, block_minutes int")
    counts = ["blocks", "refused", "prevented", "lost", "customers_lost"]
    return listed.join(set_blocks, "b", "left").join(refused, "n", "left").select(
        "limit", "window_minutes", "block_minutes", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
