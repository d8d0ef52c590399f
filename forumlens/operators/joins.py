"""Left enrichment joins on the user id, and joins with the version valid at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def left_enrich(base: DataFrame, feature: DataFrame, key: str, feature_key: str,
                strategy: str | None = None) -> DataFrame:
    """Left outer equi-join of one feature table onto ``base``; the feature key is dropped.

    Feature tables hold at most one row per key, so the join never fans out. ``strategy`` may
    name a join hint (``"merge"``, ``"shuffle_hash"``); by default adaptive execution picks the
    strategy from runtime sizes, which is a size-checked broadcast for small feature tables.
    """
    right = feature.withColumnRenamed(feature_key, key)
    if strategy:
        right = right.hint(strategy)
    return base.join(right, on=key, how="left")


def enrich_many(base: DataFrame, features: list[tuple[DataFrame, str]], key: str,
                strategy: str | None = None) -> DataFrame:
    """Chain :func:`left_enrich` over ``(feature, feature_key)`` pairs in order.

    All joins use one key, so once ``base`` is partitioned on it the partitioning is reused by
    every later join instead of shuffling again.
    """
    return reduce(lambda acc, f: left_enrich(acc, f[0], key, f[1], strategy), features, base)


def join_version_before(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str) -> DataFrame:
    """Left join each row with the newest version of its key that became valid before the row's ``at``.

    ``versions`` has at most one row per key and ``valid_from``. The rows are first reduced to their different (key, ``at``)
    pairs. One sort of these together with the versions finds each pair's version, so a key that holds
    a large share of the rows costs no more than its different moments.
    """
    values = [c for c in versions.columns if c not in (key, valid_from)]
    moments = rows.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct().withColumn("_version", F.lit(None))
    both = moments.unionByName(versions.select(key, F.col(valid_from).alias(at), F.struct(*values).alias("_version")))
    # On the same moment a version comes after the rows, which must not see it yet.
    in_order = Window.partitionBy(key).orderBy(at, F.col("_version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (both.withColumn("_newest", F.last("_version", ignorenulls=True).over(in_order)).where("_version is null")
             .select(key, at, "_newest"))
    return rows.join(found, [key, at], "left").select(*[rows[c] for c in rows.columns], "_newest.*")
