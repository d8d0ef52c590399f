"""Removing exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.schemas import ALL_TABLES


def distinct_rows(df: DataFrame, copy_key: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in every column (nulls equal to nulls).

    With ``copy_key``, rows equal in those columns are known to be exact copies, so the shuffle
    hashes and compares only the key. Text is never trimmed or normalised.
    """
    if copy_key:
        return df.dropDuplicates(list(copy_key))
    return df.dropDuplicates()


def distinct_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a known input table, using its copy key where the table has one."""
    return distinct_rows(df, ALL_TABLES[table].copy_key)


def distinct_projection(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Distinct rows of a known input table, keeping only ``columns``.

    For a table with a copy key, rows equal in the key are identical, so projecting the key and
    the needed columns and then removing repeats equals deduplicating whole rows first. Every
    kept column becomes a grouping key, which keeps the hash-based aggregate (carrying text
    through ``first`` would force a sort-based one) and reads only those columns.
    Tables without a copy key are deduplicated on whole rows before projecting.
    """
    key = ALL_TABLES[table].copy_key
    if key:
        return df.select(*dict.fromkeys([*key, *columns])).distinct()
    return df.dropDuplicates().select(*columns)


def one_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` values (ascending, nulls first).

    Deterministic where ``dropDuplicates(keys)`` keeps an arbitrary row. ``min_by`` is combined
    map-side, so a hot key costs one partial row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order_by, *rest)).alias("_row"))
    return best.select(*keys, "_row.*").select(*df.columns)
