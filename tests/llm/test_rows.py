"""Keys of rows, and selection of rows by their keys."""

import os
import tempfile

from pyspark.sql import functions as F

from slotwise.llm import rows


def test_rows_have_keys_of_their_own(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="rows-"), "t")
    spark.range(1000).select((F.col("id") % 7).alias("_row")).repartition(3).write.parquet(folder)
    stored = spark.read.parquet(folder)
    name = rows.unused(stored, "_row")
    assert name == "__row"
    for df in (stored, stored.where("_row > 2"), stored.withColumn("x", F.explode(F.array(F.lit(1), F.lit(2)))), spark.range(10)):
        keyed = rows.with_keys(df, name)
        first, second = (sorted(map(str, keyed.collect())) for _ in range(2))
        assert first == second and keyed.select(name).distinct().count() == df.count()


def test_rows_without_some_keys(spark, monkeypatch):
    df = spark.range(5000).select(F.col("id").alias("key"), F.lit("x").alias("text"))
    dropped = df.where("key % 3 = 0").select("key")
    for bits in (1 << 23, 64):  # with few bits, every row may be in the set
        monkeypatch.setattr(rows, "KEY_BITS", bits)
        assert sorted(r.key for r in rows.without(df, "key", dropped).collect()) == [i for i in range(5000) if i % 3]
