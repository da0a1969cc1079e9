"""Helpers that read settings from the active Spark session.

Intermediate tables, streaming checkpoints and lineage cuts go under the shared
folder named by ``spark.checkpoint.dir``; every run takes a new sub-folder so
that runs never overwrite one another.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` as the cluster names it, else the checkpoint folder
    already set on the context.  A session on one machine may leave both unset and
    then uses its warehouse folder; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no shared folder configured: set spark.checkpoint.dir")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used where a plan is evaluated more than once and must give the same rows
    each time, and to keep iterative plans short.  The checkpoint lives on the
    shared file system, so losing an executor never forces a recompute of the
    lineage behind it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read
    it back: a plain table scan with no inherited plan, constraints or statistics."""
    path = f"{checkpoint_root(df.sparkSession)}/{label}/{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# The folders that write_and_read made within temporary_tables().
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``write_and_read`` makes within this block when it ends.

    For blocks that write out their result: what they read lazily must not be used later."""
    token = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(token)
        for path in made:
            delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made, on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def ts_lit(value: _dt.datetime | str) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def date_lit(value: _dt.date | _dt.datetime | str) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast(T.DateType())


def as_datetime(value: _dt.datetime | str | None, default: _dt.datetime) -> _dt.datetime:
    if value is None:
        return default
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return value
