"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "users", "services", "service_variants", "availability", "closed_dates", "bookings",
    "payments", "booking_status_logs", "audit_logs", "hold_requests", "payment_events",
    "abandon_events",
)

SQL_DIR = Path(__file__).resolve().parent.parent / "slotwise" / "plans"


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(SQL_DIR.glob("*.sql"))}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, int):
        return v
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, _dt.date):
        return ("D", v.isoformat())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(canon(x) for x in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if not ordered:
        srows = sorted(srows, key=repr)
        drows = sorted(drows, key=repr)
    if srows != drows:
        sset, dset = set(map(repr, srows)), set(map(repr, drows))
        only_s = [r for r in srows if repr(r) not in dset][:5]
        only_d = [r for r in drows if repr(r) not in sset][:5]
        raise AssertionError(
            f"{len(srows)} spark rows vs {len(drows)} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
