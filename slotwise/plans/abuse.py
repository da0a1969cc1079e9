"""Abuse jobs: strike numbering, blocks, merged block periods, hold intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import abuse as ab
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources import Tables


def abandon_strikes(spark: SparkSession, tables_dir: str,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every abandoned hold numbered as a strike per IP and per account."""
    return ab.abandon_strikes(Tables(spark, tables_dir).abandon_events, policy)


def abuse_blocks_batch(spark: SparkSession, tables_dir: str,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Blocks triggered by abandoned holds, computed over the whole event table."""
    return ab.abuse_blocks(Tables(spark, tables_dir).abandon_events, policy)


def merged_blocks(spark: SparkSession, tables_dir: str,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Periods actually blocked per IP and account, overlapping blocks merged."""
    t = Tables(spark, tables_dir)
    strikes = ab.number_strikes(ab.keyed_abandons(t.abandon_events), policy)
    return ab.merge_blocks(ab.blocks_from_strikes(strikes, policy), policy)


def hold_intake_batch(spark: SparkSession, tables_dir: str,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Verdict per hold request, screened against the blocks of all abandons."""
    from slotwise.plans.changes import hold_intake_result
    verdicts, _ = hold_intake_result(spark, tables_dir, policy)
    return verdicts


def ip_block_collateral(spark: SparkSession, tables_dir: str,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whom address blocks hit: requests refused per address, and uninvolved accounts among them."""
    t = Tables(spark, tables_dir)
    return ab.ip_block_collateral(t.hold_requests, t.abandon_events, policy)


__all__ = [n for n, f in list(globals().items())
           if callable(f) and getattr(f, "__module__", None) == __name__]
