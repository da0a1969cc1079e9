"""Streaming sources and micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from slotwise.sources.schemas import SCHEMAS
from slotwise.streaming.keyed import KeyedTable


def read_feed(spark: SparkSession, folder: str, name: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files ``<name>*.parquet`` arriving in ``folder``, or the part files in
    folders of that name, with the feed's declared schema.  Raises an error if there is none."""
    path = f"{folder}/{name}*.parquet"
    spark.read.schema(SCHEMAS[name]).parquet(path)  # finds out now whether the feed exists
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_commands(spark: SparkSession, batch: DataFrame, run_dir: str, batch_id: int) -> DataFrame:
    """The commands of a micro-batch without copies and without those that an earlier
    batch took in, however long ago; kept under ``<run_dir>/input``.  Only the parts of the
    index of earlier commands that the batch's ids fall in are read."""
    known = KeyedTable(spark, f"{run_dir}/known-commands", ("command_id",), "command_id bigint")
    fresh = batch.dropDuplicates(["command_id"])
    fresh = fresh.join(known.lookup(fresh, batch_id), "command_id", "left_anti")
    path = f"{run_dir}/input/batch_id={batch_id}"
    fresh.select(*batch.columns).write.mode("overwrite").parquet(path)
    taken = spark.read.schema(batch.schema).parquet(path)
    known.update(taken.select("command_id"), batch_id)
    return taken


def batch_writer(root: str, split: Callable[[DataFrame], dict[str, DataFrame]] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to
    ``<root>/<part>/batch_id=<id>``; rewriting the same batch id replaces it."""
    def write(df: DataFrame, batch_id: int) -> None:
        parts = split(df) if split else {"out": df}
        for part, pdf in parts.items():
            pdf.write.mode("overwrite").parquet(f"{root}/{part}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All micro-batch outputs under ``path`` (without the batch_id column), or
    None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException:
        return None
    return df


def latest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """The output of the highest batch id under ``path``."""
    df = read_batches(spark, path)
    if df is None:
        return None
    last = df.select(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == last).drop("batch_id")


def run_available(query_builder) -> None:
    """Start a streaming query on everything available now and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc
