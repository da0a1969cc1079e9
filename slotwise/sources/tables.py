"""Typed readers for the booking tables stored as Parquet under one folder.

Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.schemas import SCHEMAS

BOOKING_TABLES = (
    "users", "services", "service_variants", "availability", "closed_dates",
    "bookings", "payments", "booking_status_logs", "audit_logs",
)
EVENT_TABLES = ("hold_requests", "payment_events", "abandon_events")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one snapshot folder.

    ``Tables(spark, path).bookings`` reads (once per accessor) the bookings table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
