"""Skew-safe positions equal a per-group row_number, including for a hot group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise.operators.positions import positions


def test_positions_match_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds a third of the rows; ties on the sort value are broken by id.
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}", rnd.randint(0, 9), i)
            for i in range(3000)]
    rows += [(None, 1, 5000), (None, 0, 5001)]
    df = spark.createDataFrame(rows, "grp string, v int, id int").repartition(7)
    got = positions(df, [F.col("v").desc(), F.col("id").asc()], by=["grp"])
    w = Window.partitionBy("grp").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 2500).withColumn("k", (F.col("id") * 7919) % 1000)
    got = positions(df, [F.col("k").asc(), F.col("id").asc()])
    assert got.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (
        1, 2500, 2500)
    first = got.where(F.col("position") == 1).first()
    assert first["k"] == 0 and first["id"] == 0


def test_positions_do_not_depend_on_partition_count(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(200)], "g int, id int")
    a = positions(df.repartition(1), [F.col("id")], by=["g"])
    b = positions(df.repartition(13), [F.col("id")], by=["g"])
    assert a.exceptAll(b).count() == 0


def test_positions_with_shuffled_offsets(spark):
    """Without broadcasts the offsets are joined by shuffle; the result is the same."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = spark.createDataFrame([(i % 5 if i % 4 else 0, i) for i in range(4000)],
                                   "g int, id int").repartition(9)
        got = positions(df, [F.col("id").desc()], by=["g"])
        w = Window.partitionBy("g").orderBy(F.col("id").desc())
        want = df.withColumn("position", F.row_number().over(w).cast("bigint"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_running_sums_match_a_window_with_a_hot_group(spark):
    from slotwise.operators.positions import running_sums
    rows = [("hot" if i % 2 else f"g{i % 7}", i, (i * 37) % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(6)
    got = running_sums(df, "v", [F.col("id")], by=["g"])
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("running", F.sum("v").over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
