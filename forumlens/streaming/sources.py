"""Streaming reads of the dump tables and result tables maintained from micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.schemas import ALL_TABLES
from forumlens.sources import storage
from forumlens.session import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files, in the order the files arrive.

    ``<tables_dir>/<name>.parquet`` may be a single file (read from the folder with a file-name
    filter) or a folder of files that keeps receiving new ones. ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(ALL_TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


#: Stands in the name of a merged version, before its level and the start of the oldest version that it replaces.
MERGED = "-merged-"
#: So many versions of one level are merged into one of the next.
FANOUT = 20


def _level(name: str) -> int:
    return int(name.partition(MERGED)[2].partition("-")[0] or 0)


def _start(name: str) -> str:
    """The first version that ``name`` holds rows of; versions from there up to ``name`` need not be read."""
    return name.rpartition("-")[2] if MERGED in name else name.partition("-")[0]


def live_versions(spark: SparkSession, table_path: str) -> list[str]:
    """The committed versions that make up a maintained table, newest first; those merged into another are left out."""
    live: list[str] = []
    for name in reversed(storage.run_names(spark, table_path)):
        if (not live or name < _start(live[-1])) and storage.is_committed(spark, table_path, name):
            live.append(name)
    return live


def upsert(batch: DataFrame, table_path: str) -> None:
    """Add the new state of some keys to a maintained table, as one more version of just these rows.

    What a batch writes follows its own size, not the table's. Replaying a micro-batch after a failure
    adds the same rows again, which changes nothing for readers.
    """
    storage.append_table(batch, table_path)


def read_upserted(spark: SparkSession, table_path: str, keys: list[str], only: DataFrame | None = None) -> DataFrame:
    """The current rows of a maintained table: for each key, those of the newest version that has it.

    Key parts match null to null. ``only`` limits the answer to its rows' values of the columns it has, which
    must be among ``keys``.
    """
    return _newest_rows(spark, table_path, live_versions(spark, table_path), keys, only)


def _newest_rows(spark: SparkSession, table_path: str, versions: list[str], keys: list[str], only: DataFrame | None = None) -> DataFrame:
    rows = spark.read.parquet(*(f"{table_path.rstrip('/')}/{name}" for name in versions))
    columns = rows.columns
    rows = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", "/(v[^/]*)/[^/]*$", 1))
    if only is not None:
        rows = rows.join(only, only.columns, "left_semi")
    newest = F.max("_version").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where("_version = _newest").select(*columns)


def compact(spark: SparkSession, table_path: str, keys: list[str], fanout: int = 1) -> None:
    """Merge the newest versions wherever ``fanout`` or more of one level follow each other.

    A row is so written once per level, and there are as many levels as the number of versions has digits to the
    base of ``fanout``: maintaining the table costs what arrives, not what it holds. Call this only from the
    function that also upserts, so that no version is added meanwhile.
    """
    level = 0
    while True:
        versions = [name for name in live_versions(spark, table_path) if _level(name) <= level]
        if len(versions) < max(fanout, 2):
            return
        level += 1
        _newest_rows(spark, table_path, versions, keys).write.parquet(
            f"{storage.new_run_path(table_path)}{MERGED}{level}-{_start(versions[-1])}")


def upserting(table_path: str, keys: list[str], fanout: int = FANOUT):
    """A ``foreachBatch`` function that upserts each micro-batch into ``table_path``, merging versions now and then."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_path)
        if batch_id % fanout == fanout - 1:
            compact(batch.sparkSession, table_path, keys, fanout)
    return apply
