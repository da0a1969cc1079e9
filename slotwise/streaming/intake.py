"""Hold intake as a stream: requests are screened against the abuse blocks as
they arrive, judged by their own time, and accepted ones become ten-minute
holds.  Each micro-batch is screened with the batch operator; its verdicts and
new holds are written under the batch id, so a restart from the checkpoint
neither loses nor repeats a command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.contacts import client_address
from slotwise.operators import abuse as ab
from slotwise.operators import changes as ch
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import cut_lineage, new_run_dir
from slotwise.sources import load_table
from slotwise.streaming.feeds import new_commands, read_batches, read_feed, run_available

VERDICT_SCHEMA = ("command_id bigint, accepted boolean, reason string, client_ip string, "
                  "minutes_left int, booking_id string")


def hold_intake(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                feed_dir: str | None = None, blocks: DataFrame | None = None,
                max_files_per_trigger: int | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Screen the hold requests available now and place holds for accepted ones.

    ``blocks`` defaults to the blocks computed from the abandon feed in the
    tables folder.  A command gets one verdict, however late it or a copy of it arrives.
    Returns all verdicts written so far under ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "hold_intake")
    if blocks is None:
        blocks = ab.abuse_blocks(load_table(spark, tables_dir, "abandon_events"), policy)
    blocks = cut_lineage(blocks.select("key_type", "key", "blocked_from", "blocked_until"))
    stream = read_feed(spark, feed_dir or tables_dir, "hold_requests", max_files_per_trigger)
    requests = stream.withColumn("client_ip", client_address(F.col("forwarded_for"),
                                                             F.col("remote_address")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        requests_in = new_commands(spark, batch, run_dir, batch_id)
        if requests_in.isEmpty():
            return
        verdicts, holds = ch.place_holds(requests_in, blocks, policy)
        verdicts.write.mode("overwrite").parquet(f"{run_dir}/verdicts/batch_id={batch_id}")
        holds.write.mode("overwrite").parquet(f"{run_dir}/new_bookings/batch_id={batch_id}")

    run_available(requests.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint")
                  .foreachBatch(apply))
    out = read_batches(spark, f"{run_dir}/verdicts")
    if out is None:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return out.drop("batch_id")
