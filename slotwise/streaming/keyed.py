"""Tables of the latest row per key, kept up to date by the batches of a stream.

Each batch writes the rows of its own keys only, dealt out over a fixed number of
buckets by a hash of the key.  Reading the rows of some keys opens their buckets alone.
So that a long-running stream doesn't leave ever more small files to read, every eighth
batch also writes one table for the last eight, every 64th one for the last 64, and so
on: a key is looked up in at most seven tables of each size, and each row is written again
once per size.

All tables are named by the batches they cover.  A batch that is run again after a failure
finds the same earlier tables and replaces its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN = 8


def covering(batch_id: int) -> list[tuple[int, int]]:
    """(size, first batch) of the tables that together hold all batches before ``batch_id``."""
    out, first = [], 0
    while first < batch_id:
        size = 1
        while first % (size * FAN) == 0 and first + size * FAN <= batch_id:
            size *= FAN
        out.append((size, first))
        first += size
    return out


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``folder``, with one row per ``key`` and the columns of ``schema``: the
    newest by ``newest_by``, so that an older row that arrives late changes nothing, and
    of equally new ones that of the last batch."""

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    schema: str
    newest_by: tuple[str, ...] = ()
    n_buckets: int = 64

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        schema = self.schema + ", size int, first int, bucket int"
        paths = [f"{self.folder}/size={size}/first={first}" for size, first in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*paths)

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in ("size", "first", "bucket")]
        return rows.groupBy(*self.key).agg(F.max_by(
            F.struct(*columns), F.struct(*self.newest_by, "first")).alias("_row")).select("_row.*")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.n_buckets)).cast("int"))

    def before(self, batch_id: int) -> DataFrame:
        """All rows as they were before the batch."""
        return self._latest(self._read(covering(batch_id)))

    def lookup(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``keys`` as they were before the batch; only their buckets are read."""
        keys = self._with_bucket(keys.select(*self.key).distinct())
        buckets = [r[0] for r in keys.select("bucket").distinct().collect()]  # n_buckets at most
        found = self._read(covering(batch_id)).where(F.col("bucket").isin(buckets))
        return self._latest(found.join(keys, ["bucket", *self.key], "left_semi"))

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's new row of each of its keys."""
        self._write(rows, 1, batch_id)
        size = FAN
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // FAN
            self._write(self._latest(self._read([(part, first + i * part) for i in range(FAN)])), size, first)
            size *= FAN

    def _write(self, rows: DataFrame, size: int, first: int) -> None:
        (self._with_bucket(rows).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.folder}/size={size}/first={first}"))
