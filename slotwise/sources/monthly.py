"""Large tables of which an update rewrites only the months that it changes.

Each update writes its months to a folder of its own and then, as its last step, a list of
where every month is found.  An update that breaks off before that has changed nothing, and
whoever reads by an older list is not disturbed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.session import folder_exists, write_and_read

UNDATED = "undated"


def table_changes(stored: DataFrame, newest: DataFrame, key: str = "id", month_of: str = "created_at") -> DataFrame:
    """The rows that differ between two versions of a table: the key, the first day of their
    month, ``change`` (``inserted``, ``updated`` or ``deleted``) and, of updated rows, the
    names of the columns with another value.  Null equals null."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), F.struct(*df.columns).alias(name))

    both = side(stored, "old").join(side(newest, "new"), key, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(newest.columns)]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(
        F.size(differing) > 0, "updated")
    month = F.to_date(F.trunc(F.coalesce(f"new.{month_of}", f"old.{month_of}"), "month"))
    return both.select(key, month.alias("month"), change.alias("change"),
                       F.when(change == "updated", differing).alias("changed_columns"),
                       F.to_date(F.trunc(f"old.{month_of}", "month")).alias("old_month")).where("change is not null")


@dataclass(frozen=True)
class MonthlyTable:
    """The table in ``folder``, which has the columns of ``schema`` and is divided by the month of ``month_of``."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    key: str = "id"
    month_of: str = "created_at"

    def _month(self) -> Column:
        return F.coalesce(F.date_format(self.month_of, "yyyy-MM"), F.lit(UNDATED))

    def places(self) -> tuple[int, dict[str, int | None]]:
        """The number of updates, and the one that wrote each month; none for months that are gone."""
        path = f"{self.folder}/places"
        if not folder_exists(self.spark, path):
            return 0, {}
        rows = self.spark.read.schema("month string, written int, updates int").parquet(path)
        updates = rows.agg(F.max("updates")).first()[0]
        return updates, {r["month"]: r["written"] for r in rows.where(F.col("updates") == updates).collect()}

    def read(self) -> DataFrame:
        paths = [f"{self.folder}/rows/written={n}/month={m}" for m, n in self.places()[1].items() if n is not None]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def refresh(self, newest: DataFrame) -> DataFrame:
        """Make the table equal ``newest`` and return ``table_changes``; without any, nothing is written."""
        changes = write_and_read(table_changes(self.read(), newest, self.key, self.month_of), "table-changes")
        # A row of another month than before changes both.
        name = [F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(UNDATED)) for c in ("month", "old_month")]
        months = F.when(F.col("change") == "inserted", F.array(name[0])).otherwise(F.array(*name))
        touched = [r["m"] for r in changes.select(F.explode(months).alias("m")).distinct().collect()]
        if touched:
            updates, places = self.places()
            rows = newest.select(*self.schema.names).withColumn("month", self._month()).where(F.col("month").isin(touched))
            left = {r["month"] for r in rows.select("month").distinct().collect()}
            # A month's rows go to several tasks, and each task writes few months.
            spread = F.pmod(F.xxhash64(self.key), F.lit(16))
            (rows.repartition("month", spread).write.mode("overwrite").partitionBy("month")
             .parquet(f"{self.folder}/rows/written={updates + 1}"))
            places |= {m: updates + 1 if m in left else None for m in touched}
            (self.spark.createDataFrame(list(places.items()), "month string, written int").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.folder}/places/updates={updates + 1}"))
        return changes.drop("old_month")
