"""Strike numbering, blocks, merging and screening against simple sequential models."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.operators import abuse
from slotwise.policy import DEFAULT_POLICY

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)
SCHEMA = "command_id bigint, ts timestamp_ntz, booking_id string, ip_address string, user_id string"


def model_strikes(events):
    """Sequential fold: per key, events ordered by (ts, command_id)."""
    seen = {}
    for cmd, ts, _b, ip, user in events:
        seen.setdefault(cmd, (cmd, ts, ip, user))
    out = {}
    keyed = {}
    for cmd, ts, ip, user in seen.values():
        for kt, key in (("ip", ip), ("user", user)):
            if key is not None:
                keyed.setdefault((kt, key), []).append((ts, cmd))
    for (kt, key), evs in keyed.items():
        start, n = None, 0
        for ts, cmd in sorted(evs):
            if start is None or ts >= start + dt.timedelta(hours=1):
                start, n = ts, 1
            else:
                n += 1
            out[(cmd, kt)] = (key, start, n)
    return out


def run_strikes(spark, events):
    df = spark.createDataFrame(events, SCHEMA)
    rows = abuse.abandon_strikes(df).collect()
    return {(r.command_id, r.key_type): (r.key, r.window_start, r.strike) for r in rows}


def test_example_from_the_rule(spark):
    # Strikes at minutes 0, 50, 70, 80 number 1, 2, 1, 2.
    events = [(i, BASE + dt.timedelta(minutes=m), f"b{i}", "10.0.0.1", None)
              for i, m in enumerate([0, 50, 70, 80])]
    got = run_strikes(spark, events)
    assert [got[(i, "ip")][2] for i in range(4)] == [1, 2, 1, 2]


def test_exactly_one_hour_opens_a_new_window_and_copies_count_once(spark):
    events = [(1, BASE, "b1", "a", "u"), (1, BASE, "b1", "a", "u"),
              (2, BASE + dt.timedelta(minutes=59, seconds=59), "b2", "a", "u"),
              (3, BASE + dt.timedelta(hours=1), "b3", "a", None),
              (4, BASE + dt.timedelta(hours=1), "b4", None, None)]
    got = run_strikes(spark, events)
    assert got[(1, "ip")][2] == 1 and got[(2, "ip")][2] == 2 and got[(3, "ip")][2] == 1
    assert (4, "ip") not in got and (3, "user") not in got
    assert got == model_strikes(events)


def test_hot_key_with_dense_events_matches_the_model(spark):
    rnd = random.Random(3)
    events = []
    t = BASE
    for i in range(1500):
        t += dt.timedelta(seconds=rnd.choice([5, 40, 300, 900, 1800, 3600, 7200]))
        ip = "100.64.12.9" if i % 3 else f"198.51.100.{rnd.randint(1, 20)}"
        user = f"u{rnd.randint(1, 30)}" if rnd.random() < 0.8 else None
        events.append((1000 + i, t, f"b{i}", ip, user))
    events += events[:50]
    assert run_strikes(spark, events) == model_strikes(events)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6 * 60), st.sampled_from(["a", "b", None]),
                          st.sampled_from(["u1", "u2", None])), max_size=40))
def test_strikes_match_the_sequential_model(spark, raw):
    events = [(i, BASE + dt.timedelta(minutes=m), f"b{i}", ip, u)
              for i, (m, ip, u) in enumerate(raw)]
    if not events:
        return
    assert run_strikes(spark, events) == model_strikes(events)


def test_merged_blocks_match_brute_force(spark):
    rnd = random.Random(11)
    events = []
    t = BASE
    for i in range(400):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 10, 30, 90, 200]))
        events.append((i, t, f"b{i}", "1.1.1.1" if i % 2 else "2.2.2.2", None))
    df = spark.createDataFrame(events, SCHEMA)
    strikes = abuse.number_strikes(abuse.keyed_abandons(df))
    merged = abuse.merge_blocks(abuse.blocks_from_strikes(strikes)).collect()
    model = model_strikes(events)
    blocks = {}
    for (cmd, kt), (key, _s, n) in model.items():
        if n >= 3:
            ts = next(e[1] for e in events if e[0] == cmd)
            blocks.setdefault((kt, key), []).append(ts)
    want = set()
    for (kt, key), starts in blocks.items():
        starts.sort()
        cur_from, cur_until, count = starts[0], starts[0] + dt.timedelta(hours=2), 1
        for s in starts[1:]:
            if s <= cur_until:
                cur_until, count = s + dt.timedelta(hours=2), count + 1
            else:
                want.add((kt, key, cur_from, cur_until, count))
                cur_from, cur_until, count = s, s + dt.timedelta(hours=2), 1
        want.add((kt, key, cur_from, cur_until, count))
    got = {(r.key_type, r.key, r.blocked_from, r.blocked_until, r.strikes) for r in merged}
    assert got == want


def test_screening_matches_brute_force(spark):
    rnd = random.Random(5)
    blocks = []
    for i in range(60):
        f = BASE + dt.timedelta(minutes=rnd.randint(0, 3000))
        blocks.append(("ip" if i % 2 else "user", f"k{i % 4}", f, f + dt.timedelta(hours=2)))
    reqs = [(i, BASE + dt.timedelta(minutes=rnd.randint(0, 3200)), f"k{rnd.randint(0, 4)}",
             f"k{rnd.randint(0, 4)}") for i in range(300)]
    bdf = spark.createDataFrame(blocks, "key_type string, key string, blocked_from timestamp_ntz, "
                                        "blocked_until timestamp_ntz")
    rdf = spark.createDataFrame(reqs, "command_id bigint, ts timestamp_ntz, client_ip string, "
                                      "user_id string")
    got = {r.command_id: (r.reason, r.minutes_left)
           for r in abuse.screen_requests(rdf, bdf, DEFAULT_POLICY).collect()}
    for cmd, ts, ip, user in reqs:
        def cover(kt, key):
            ends = [u for (t, k, f, u) in blocks if t == kt and k == key and f <= ts < u]
            return max(ends) if ends else None
        ip_u, user_u = cover("ip", ip), cover("user", user)
        if ip_u:
            want = ("ip_blocked", -(-int((ip_u - ts).total_seconds() * 1e6) // 60_000_000))
        elif user_u:
            want = ("user_blocked", -(-int((user_u - ts).total_seconds() * 1e6) // 60_000_000))
        else:
            want = (None, None)
        assert got[cmd] == want, cmd


def test_a_very_busy_hour_of_one_address(spark):
    n = 100_000
    ts = F.lit("2024-01-01 09:30:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.col("id") * 3500 / n).cast("decimal(18,6)"))
    events = spark.range(n).select(F.lit("ip").alias("key_type"), F.lit("a").alias("key"), F.col("id").alias("command_id"),
                                   ts.alias("ts")).repartition(8)
    got = abuse.number_strikes(events)
    assert got.where(F.col("strike") == F.col("command_id") + 1).count() == n
    assert got.select("window_start").distinct().count() == 1


def test_windows_that_span_tasks(spark):
    """Each task holds a few events, so that windows and whole runs go on in later tasks."""
    rnd, events, t = random.Random(3), [], BASE
    for i in range(600):
        t += dt.timedelta(minutes=rnd.choice([1, 7, 20, 40] if i < 450 else [5, 50, 59, 60, 61]))
        events.append((i, t, f"b{i}", "1.1.1.1" if i % 5 else f"2.2.2.{i % 7}", None))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        assert run_strikes(spark, events) == model_strikes(events)
    finally:
        spark.conf.unset(setting)


def test_strikes_within_one_task_take_few_jobs(spark):
    events = [(i, BASE + dt.timedelta(minutes=25 * i), f"b{i}", "1.1.1.1", None) for i in range(40)]
    keyed = abuse.keyed_abandons(spark.createDataFrame(events, SCHEMA))
    spark.sparkContext.setJobGroup("strikes", "numbering")
    try:
        assert abuse.number_strikes(keyed).count() == 40
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("strikes")) < 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
