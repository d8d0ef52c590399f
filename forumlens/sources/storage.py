"""Tables stored as committed runs: every write goes to a new folder, never over an old one.

A table at ``<path>`` holds one folder per write, named ``v<timestamp>-<id>``. Spark's file
committer writes ``_SUCCESS`` into a folder only after every task of the job has committed, so a
folder without it is an interrupted write. Readers take the newest folder that has
``_SUCCESS``: a partial write is ignored (never read, never appended to), and replacing a table
is an atomic switch to a newer committed folder. Nothing is deleted.

Folder listing goes through the Hadoop FileSystem of the path, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` (local, HDFS or an object store), and the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def run_names(spark: SparkSession, table_path: str) -> list[str]:
    """The names of all write folders of the table, oldest first, from one listing."""
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)
                  if status.isDirectory() and status.getPath().getName().startswith("v"))


def is_committed(spark: SparkSession, table_path: str, name: str) -> bool:
    """Whether the write into this folder of the table was completed."""
    return exists(spark, f"{table_path.rstrip('/')}/{name}/{SUCCESS_MARKER}")


def run_folders(spark: SparkSession, table_path: str) -> list[tuple[str, bool]]:
    """``(folder name, committed)`` for every write folder of the table, oldest first."""
    return [(name, is_committed(spark, table_path, name)) for name in run_names(spark, table_path)]


def committed_run(spark: SparkSession, table_path: str) -> str | None:
    """Full path of the newest committed write folder, or None."""
    done = (name for name in reversed(run_names(spark, table_path)) if is_committed(spark, table_path, name))
    newest = next(done, None)
    return newest and f"{table_path.rstrip('/')}/{newest}"


def new_run_path(table_path: str) -> str:
    """A fresh write folder, sorting after every earlier one."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{table_path.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


class TableExistsError(RuntimeError):
    """The table already has a committed version and the write mode refuses to replace it."""


def write_table(df: DataFrame, table_path: str, mode: str = "error",
                partition_by: list[str] | None = None, fmt: str = "parquet",
                options: dict | None = None) -> str | None:
    """Write ``df`` as a new committed version of the table.

    ``mode``: ``error`` refuses when a committed version exists; ``overwrite`` writes a newer
    version that readers switch to; ``ignore`` keeps the existing version and writes nothing.
    Returns the folder written, or None when nothing was written.
    """
    existing = mode != "overwrite" and committed_run(df.sparkSession, table_path)
    if existing and mode == "error":
        raise TableExistsError(f"{table_path} already holds a committed table")
    if existing and mode == "ignore":
        return None
    if mode not in ("error", "overwrite", "ignore"):
        raise ValueError(f"mode must be error, overwrite or ignore, not {mode!r}")
    target = new_run_path(table_path)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def resolve(spark: SparkSession, table_path: str) -> str:
    """The newest committed version folder of the table."""
    run = committed_run(spark, table_path)
    if run is None:
        raise FileNotFoundError(f"{table_path} has no committed version")
    return run


def read_table(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Read the newest committed version of a Parquet table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(resolve(spark, table_path))


def append_table(df: DataFrame, table_path: str) -> str:
    """Append ``df`` to an append-only table as one more committed version folder."""
    return write_table(df, table_path, mode="overwrite")


def read_appended(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All committed versions of an append-only table; interrupted appends are left out."""
    runs = [f"{table_path.rstrip('/')}/{name}" for name, ok in run_folders(spark, table_path) if ok]
    if not runs:
        raise FileNotFoundError(f"{table_path} has no committed version")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*runs)
