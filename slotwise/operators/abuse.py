"""Abuse detection: strikes for abandoned holds, the blocks they trigger, and
screening of new hold requests against those blocks.

Rule: per key (an IP address, and separately an account), a window opens at
the first abandon outside any open window and lasts one hour; it never slides.
Each abandon is numbered within its window; number 2 warns, number 3 and every
later one blocks the key for two hours from that abandon.

The rule is a left-to-right fold per key, and one key (a carrier-grade NAT
address) can hold a large share of all events, so the fold is not run per key.
Instead the events are sorted globally by key and time, and each task folds its own stretch.
A stretch may begin within a window that an earlier task has opened.  Only its events before the
first gap of an hour or the next key depend on that; they are left over, together with the
window that each task has open at its end, and numbered without a fold:

* Running totals over a global sort by key and time give each event its place among the
  key's events and the event before it; a busy key is spread over many tasks.
* ``next(e)``, the first event at least an hour after ``e``, is looked up in the same way:
  events and the times asked for are sorted together from the latest back, and the
  lowest event so far is carried along, from task to task too.
* Window starts are the events reachable from the first event of each run
  (a run begins after a gap of an hour or more) by following ``next``; they are
  found by pointer doubling, so the number of join rounds grows with the
  logarithm of the number of windows in a run.
* An event belongs to the latest start before it, and its strike number is the
  difference of their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.contacts import client_address
from slotwise.operators.positions import running
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import cut_lineage, write_and_read

KEY = ["key_type", "key"]


def keyed_abandons(abandon_events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct command and key type with a non-null key:
    (command_id, key_type, key, ts).  Streams deduplicate upstream, within
    their watermark, and pass ``dedupe=False``."""
    e = abandon_events.dropDuplicates(["command_id"]) if dedupe else abandon_events
    e = e.select("command_id", "ts", "ip_address", "user_id")
    pairs = F.array(F.struct(F.lit("ip").alias("key_type"), F.col("ip_address").alias("key")),
                    F.struct(F.lit("user").alias("key_type"), F.col("user_id").alias("key")))
    return (e.select("command_id", "ts", F.inline(pairs))
            .where(F.col("key").isNotNull() & F.col("ts").isNotNull()))


def number_strikes(keyed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Strike number and window start of every keyed event.

    ``keyed`` has (key_type, key, command_id, ts) and optionally ``weight``
    (default 1): an event of weight n counts as n strikes ending at it.  The
    streaming job uses this to stand one row in for the strikes an open window
    already holds.  Returns key_type, key, command_id, ts, window_start, strike.
    """
    weight = F.col("weight") if "weight" in keyed.columns else F.lit(1)
    ev = keyed.select(*KEY, "command_id", "ts", weight.cast("bigint").alias("w"))
    folded = write_and_read(ev.orderBy(*KEY, "ts", "command_id").mapInArrow(
        _fold_stretch(policy.strike_window_minutes * 60_000_000),
        "key_type string, key string, command_id bigint, ts timestamp_ntz, w bigint, "
        "window_start timestamp_ntz, strike int, carried boolean"), "folded-strikes")
    columns = [*KEY, "command_id", "ts", "window_start", "strike"]
    done = folded.where("strike is not null").select(*columns)
    left = folded.where("strike is null")
    if left.where("not carried").isEmpty():
        return done
    return done.unionByName(_number_across_tasks(
        left.drop("window_start", "strike"), policy).where("not carried").select(*columns))


def _fold_stretch(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number one task's stretch of the sorted events, with windows of ``window`` microseconds.

    Events that may belong to a window of an earlier task get no number.  A last row, marked as
    ``carried``, stands for the strikes of the window open at the end."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, before, opened, strike = None, 0, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            starts, strikes = [], []
            times = batch["ts"].cast(pa.int64()).to_pylist()
            for kind, name, ts, w in zip(batch["key_type"].to_pylist(), batch["key"].to_pylist(), times, batch["w"].to_pylist()):
                if (kind, name) != key:
                    first = key is None and TaskContext.get().partitionId() > 0
                    key, opened, strike = (kind, name), None if first else ts, 0
                elif ts - (before if opened is None else opened) >= window:
                    opened, strike = ts, 0
                strike += w
                before = ts
                starts.append(opened)
                strikes.append(None if opened is None else strike)
            yield _with_strikes(batch, starts, strikes, False)
            last = batch.slice(batch.num_rows - 1)
        if opened is not None:
            last = last.set_column(3, "ts", pa.array([opened]).cast(last["ts"].type))
            yield _with_strikes(last.set_column(4, "w", pa.array([strike])), [None], [None], True)

    return fold


def _with_strikes(batch: pa.RecordBatch, starts: list[int | None], strikes: list[int | None],
                  carried: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(starts, pa.int64()).cast(batch["ts"].type), pa.array(strikes, pa.int32()),
         pa.array([carried] * len(starts))], [*batch.schema.names, "window_start", "strike", "carried"])


def _number_across_tasks(ev: DataFrame, policy: Policy) -> DataFrame:
    """``number_strikes`` for runs of any length, without a fold; keeps the column ``carried``."""
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.strike_window_minutes))
    ev = running(ev, {"place": ("sum", "w"), "_prev_ts": ("max before", "ts")}, ["ts", "command_id"], KEY)
    ev = cut_lineage(ev.select(*KEY, "command_id", "ts", "w", "carried", "place", (
        F.col("_prev_ts").isNull() | (F.col("ts") >= F.col("_prev_ts") + step)).alias("is_head")))

    # From the latest time back, the lowest event so far is the first one at or after a time.
    event = F.struct("ts", "command_id")
    probes = ev.select(*KEY, (F.col("ts") + step).alias("ts"), F.col("command_id").alias("src"),
                       F.lit(None).cast("struct<ts: timestamp_ntz, command_id: bigint>").alias("event"))
    points = ev.select(*KEY, "ts", F.lit(None).cast("bigint").alias("src"), event.alias("event"))
    looked = running(probes.unionByName(points), {"nxt": ("min", "event")},
                     [F.col("ts").desc(), F.col("src").asc_nulls_first()], KEY)
    nexts = looked.where("src is not null").select(*KEY, F.col("src").alias("command_id"), "nxt")
    starts = _chain_members(cut_lineage(ev.join(nexts, KEY + ["command_id"])))

    # Strikes from the latest window start up to this event, the start's weight included.
    start = F.when(F.col("is_start"), F.struct("ts", "command_id", "place", "w"))
    marked = ev.join(starts.withColumn("is_start", F.lit(True)), KEY + ["command_id"], "left").withColumn("start", start)
    out = running(marked, {"opened": ("max", "start")}, ["ts", "command_id"], KEY)
    return out.select(*KEY, "command_id", "ts", "carried", F.col("opened.ts").alias("window_start"), (
        F.col("place") - F.col("opened.place") + F.col("opened.w")).cast("int").alias("strike"))


def _chain_members(ev: DataFrame) -> DataFrame:
    """Events reachable from a run head by following ``nxt``: (key_type, key, command_id).

    Pointer doubling: after round k every event up to 2^(k+1) - 1 steps from a
    head is flagged, and the jump table maps each event 2^(k+1) steps ahead.
    Both tables are checkpointed each round to keep plans short; the loop ends
    when a round flags nothing new.
    """
    ids = KEY + ["command_id"]
    flags = cut_lineage(ev.select(*ids, F.col("is_head").alias("member")))
    jump = cut_lineage(ev.where(F.col("nxt").isNotNull()).select(
        *ids, F.col("nxt.command_id").alias("target")))
    while True:
        reached = (flags.where("member").join(jump, ids)
                   .select(*KEY, F.col("target").alias("command_id")).distinct()
                   .withColumn("hit", F.lit(True)))
        step = flags.join(reached, ids, "left").select(
            *ids, (F.col("member") | F.col("hit").isNotNull()).alias("member"),
            (~F.col("member") & F.col("hit").isNotNull()).alias("added"))
        step = cut_lineage(step)
        if step.where("added").isEmpty():
            return step.where("member").select(*ids)
        flags = step.drop("added")
        ahead = jump.select(*KEY, F.col("command_id").alias("target"),
                            F.col("target").alias("target2"))
        jump = cut_lineage(jump.join(ahead, KEY + ["target"]).select(
            *KEY, "command_id", F.col("target2").alias("target")))


def abandon_strikes(abandon_events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every abandoned hold numbered as a strike per IP and per account."""
    s = number_strikes(keyed_abandons(abandon_events), policy)
    return s.select("command_id", "key_type", "key", "window_start", "strike",
                    (F.col("strike") == policy.warn_strike).alias("warn"),
                    (F.col("strike") >= policy.block_strike).alias("blocks"))


def blocks_from_strikes(strikes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One block per strike numbered at or above the blocking strike."""
    dur = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.block_minutes))
    return strikes.where(F.col("strike") >= policy.block_strike).select(
        *KEY, "window_start", "strike", F.col("ts").alias("blocked_from"),
        (F.col("ts") + dur).alias("blocked_until"), "command_id")


def abuse_blocks(abandon_events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Blocks triggered by abandoned holds: per key, window start and strike,
    blocked from the strike for the block duration."""
    s = number_strikes(keyed_abandons(abandon_events), policy)
    return blocks_from_strikes(s, policy).drop("command_id")


def merge_blocks(blocks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Merge overlapping or touching blocks per key.

    All blocks have the same length, so ordered by start a block joins the
    previous island exactly when it starts no later than the previous block's end.
    """
    dur = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(policy.block_minutes))
    b = blocks.select(*KEY, F.col("blocked_from").alias("ts"), "command_id")
    b = running(b, {"_prev": ("max before", "ts")}, ["ts", "command_id"], KEY)
    b = b.withColumn("_opened", F.when(F.col("_prev").isNull() | (F.col("ts") > F.col("_prev") + dur), F.col("ts")))
    return (running(b, {"_island": ("max", "_opened")}, ["ts", "command_id"], KEY)
            .groupBy(*KEY, "_island").agg(
                F.min("ts").alias("blocked_from"), (F.max("ts") + dur).alias("blocked_until"),
                F.count(F.lit(1)).alias("strikes")).drop("_island"))


def screen_requests(requests: DataFrame, blocks: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdict per hold request: refused when a block of its client address, or
    else of its account, covers its time.

    ``requests`` has command_id, ts, client_ip and user_id; ``blocks`` has
    key_type, key, blocked_from, blocked_until.  In order of time, a request takes the
    latest end among the blocks of its key that began before it; requests and blocks are
    never paired.
    """
    r = requests.select("command_id", "ts", "client_ip", "user_id")
    probes = r.select("command_id", "ts",
                      F.inline(F.array(
                          F.struct(F.lit("ip").alias("key_type"), F.col("client_ip").alias("key")),
                          F.struct(F.lit("user").alias("key_type"), F.col("user_id").alias("key")))))
    u = (probes.where(F.col("key").isNotNull())
         .select(*KEY, "ts", F.lit(1).alias("kind"), "command_id",
                 F.lit(None).cast("timestamp_ntz").alias("blocked_until"))
         .unionByName(blocks.select(*KEY, F.col("blocked_from").alias("ts"), F.lit(0).alias("kind"),
                                    F.lit(None).cast("bigint").alias("command_id"), "blocked_until")))
    hits = (running(u, {"_until": ("max", "blocked_until")}, ["ts", "kind"], KEY)
            .where((F.col("kind") == 1) & (F.col("_until") > F.col("ts")))
            .groupBy("command_id")
            .agg(F.max(F.when(F.col("key_type") == "ip", F.col("_until"))).alias("ip_until"),
                 F.max(F.when(F.col("key_type") == "user", F.col("_until"))).alias("user_until")))
    out = r.join(hits, "command_id", "left")
    until = F.coalesce(F.col("ip_until"), F.col("user_until"))
    reason = (F.when(F.col("ip_until").isNotNull(), F.lit("ip_blocked"))
              .when(F.col("user_until").isNotNull(), F.lit("user_blocked")))
    secs = F.timestamp_diff("MICROSECOND", F.col("ts"), until)
    minutes_left = F.ceil(secs / F.lit(60_000_000)).cast("int")
    return out.select("command_id", "ts", "client_ip", "user_id", reason.alias("reason"),
                      minutes_left.alias("minutes_left"))


def request_client_ips(hold_requests: DataFrame) -> DataFrame:
    """Distinct hold requests with their client address."""
    r = hold_requests.dropDuplicates(["command_id"])
    return r.withColumn("client_ip", client_address(F.col("forwarded_for"),
                                                    F.col("remote_address")))


def ip_block_collateral(hold_requests: DataFrame, abandon_events: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Requests refused per blocked address, and the accounts among them that never
    abandoned a hold there."""
    screened = screen_requests(request_client_ips(hold_requests), abuse_blocks(abandon_events, policy), policy)
    clients = (screened.where(F.col("reason") == "ip_blocked").groupBy("client_ip", "user_id")
               .agg(F.count(F.lit(1)).alias("n")))
    culprits = abandon_events.select(F.col("ip_address").alias("client_ip"), "user_id",
                                     F.lit(True).alias("abandoned")).distinct()
    account = F.col("user_id").isNotNull()
    return (clients.join(culprits, ["client_ip", "user_id"], "left").groupBy("client_ip")
            .agg(F.sum("n").alias("refused"), F.coalesce(F.sum(F.when(~account, F.col("n"))), F.lit(0)).alias("guests"),
                 F.count_if(account).alias("accounts"),
                 F.count_if(account & F.col("abandoned").isNull()).alias("bystanders")))
