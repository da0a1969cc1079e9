"""Writers for result tables.

Every write goes to a folder the caller names; a job that produces a new
snapshot writes it to a new folder rather than changing the input in place, so
a failed or repeated run never leaves a half-changed table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by_month_of: str | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``; optionally partitioned by month of a date or
    timestamp column (as a ``month`` column of the form yyyy-MM)."""
    parts = list(partition_by or [])
    if partition_by_month_of:
        df = df.withColumn("month", F.date_format(F.col(partition_by_month_of), "yyyy-MM"))
        parts.append("month")
    if parts:
        # Each task then writes one partition folder at a time instead of keeping
        # a file open per folder it holds rows for.
        df = df.sortWithinPartitions(*parts)
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.format(fmt).save(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write result rows, nested arrays included, as JSON lines."""
    df.write.mode("overwrite").json(path)
