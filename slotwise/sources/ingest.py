"""Snapshot ingest: read the booking-system exports with their declared types,
bring files written before later schema changes up to the current schema,
quarantine rows missing required values, and write typed tables plus a load
report.

A column missing from a file takes its declared default (for example
``status = 'pending'`` on old bookings); a null stored in a file stays null.
Because "missing" is a property of the file, the files of an export are grouped by
the columns that each of them has, and every group is read and conformed on its own.  Writes overwrite fixed
folders with deterministic content, so rerunning on the same input writes the
same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.schemas import DEFAULTS, REQUIRED, SCHEMAS
from slotwise.sources.tables import BOOKING_TABLES, table_path

FOOTERS_AT_A_TIME = 16
# Column whose month partitions each typed table.
MONTH_OF = {name: "created_at" for name in BOOKING_TABLES}
MONTH_OF["availability"] = "date"


def conform_export(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` in the declared column order and types of ``table``; absent
    columns take their declared default, or null."""
    present = set(raw.columns)
    cols: list[Column] = []
    for f in SCHEMAS[table].fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            default = DEFAULTS.get(table, {}).get(f.name)
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def quarantine_rule(table: str) -> Column:
    """Name of the first required-column rule a row breaks, or null."""
    rule = F.when(F.col("id").isNull(), F.lit("null_id"))
    for col in REQUIRED.get(table, ()):
        rule = rule.when(F.col(col).isNull(), F.lit(f"null_{col}"))
    return rule


def read_by_columns(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files of one export, those with the same columns and types together.

    Reads one footer per file, some at a time."""
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        return [whole]
    with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
        schemas = pool.map(lambda f: spark.read.parquet(f).schema.json(), files)
    alike: dict[str, list[str]] = {}
    for file, schema in zip(files, schemas):
        alike.setdefault(schema, []).append(file)
    if len(alike) == 1:
        return [whole]
    return [spark.read.option("basePath", path).parquet(*group) for group in alike.values()]


def read_export(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read and conform every export path of one table, then union them."""
    parts = [conform_export(raw, table) for p in paths for raw in read_by_columns(spark, p)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_table(spark: SparkSession, paths: list[str], table: str, output_dir: str) -> int:
    """Write the typed rows of one table, partitioned by month, and its
    quarantined rows with the rule they break.  Returns the number of rows read,
    counted as they pass; only an export with rows to quarantine is read again."""
    seen = Observation()
    typed = read_export(spark, paths, table).withColumn("_rule", quarantine_rule(table))
    good = typed.observe(seen, F.count(F.lit(1)).alias("read"), F.count("_rule").alias("bad")).where(
        F.col("_rule").isNull()).drop("_rule")
    (good.withColumn("month", F.date_format(F.col(MONTH_OF[table]), "yyyy-MM"))
     .hint("rebalance", "month").sortWithinPartitions("month")  # few files a month, large months split
     .write.mode("overwrite").partitionBy("month").parquet(f"{output_dir}/tables/{table}"))
    bad = typed.where(F.col("_rule").isNotNull() if seen.get["bad"] else F.lit(False))
    (bad.select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
                F.col("id").alias("row_id"),
                F.to_json(F.struct(*[F.col(c) for c in SCHEMAS[table].fieldNames()]))
                .alias("row_json"))
     .write.mode("overwrite").parquet(f"{output_dir}/quarantine/{table}"))
    return seen.get["read"]


def snapshot_ingest(spark: SparkSession, exports: dict[str, list[str]],
                    output_dir: str) -> DataFrame:
    """Ingest every table in ``exports`` (table name -> export paths) into
    ``output_dir`` and return the load report (also written to
    ``<output_dir>/load_report``)."""
    def load(table: str) -> tuple[str, int, int, int]:
        read = ingest_table(spark, exports[table], table, output_dir)
        written = spark.read.parquet(f"{output_dir}/tables/{table}").count()
        quarantined = spark.read.parquet(f"{output_dir}/quarantine/{table}").count()
        return table, read, written, quarantined

    # The tables are independent, so their jobs are submitted side by side and
    # share the cluster instead of queueing one table behind another.
    with ThreadPoolExecutor(max_workers=max(1, len(exports))) as pool:
        rows = list(pool.map(load, list(exports)))
    report = spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/load_report")
    return spark.read.parquet(f"{output_dir}/load_report")


def exports_in(tables_dir: str, tables: tuple[str, ...] = BOOKING_TABLES) -> dict[str, list[str]]:
    """The standard layout: one export ``<table>.parquet`` per table in a folder."""
    return {t: [table_path(tables_dir, t)] for t in tables}
