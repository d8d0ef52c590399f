"""Session settings and shared-storage folders for forumlens jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: wall-clock timestamps without zone, adaptive execution with
# skew-join splitting (hot users hold a large share of rows), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming dedup and aggregation state lives in RocksDB, off the JVM heap, so large state
    # (every comment id seen) spills to local disk and is snapshotted to the checkpoint.
    STATE_STORE: ROCKSDB,
}


# Settings for large inputs on many executors: start shuffles with many partitions and let
# adaptive execution merge them to about 256 MB each, read files in 256 MB splits, and treat a
# partition as skewed (and split it) once it is 4 times the median and over 512 MB.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "8192",
}


def build_session(master: str | None = None, app_name: str = "forumlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  cluster_defaults: bool = False) -> SparkSession:
    """Create or fetch a session with the settings above.

    On a cluster, leave ``master`` unset so spark-submit decides, and pass
    ``cluster_defaults=True`` for partition sizing suited to terabytes of input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster_defaults else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session's setting, which is put back afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode (tests, a laptop) an unset setting is replaced by a fresh local folder, so
    jobs still cut lineage with reliable checkpoints. On a cluster the setting must name shared
    storage: a folder on one machine would not survive the loss of that machine, so an unset
    setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS or object storage)")
        root = tempfile.mkdtemp(prefix="forumlens-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/forumlens-work/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the table read back from there.

    Cuts lineage: later jobs read the files, which every executor can see, instead of computing
    the rows again. Unlike ``checkpoint()`` it computes them only once.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet input table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
