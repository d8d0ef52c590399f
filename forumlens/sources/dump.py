"""Reading the dump's tables from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.schemas import ALL_TABLES
from forumlens.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``) with its declared schema.

    A declared schema lets Spark prune columns and push filters into the Parquet scan without
    an inference pass over the files.
    """
    spec = ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a staged Parquet table, with the declared schema when the table is a known one."""
    reader = spark.read
    if name in ALL_TABLES:
        reader = reader.schema(ALL_TABLES[name].schema)
    return reader.parquet(path)
