"""Exact medians per key when one key may hold a large share of all rows.

An exact percentile aggregate keeps every value of a group in one task. Here equal values are
counted first, the counts are cut into ranges of (key, value), and only the range that holds the
middle of a key is put in order. A key with many values spans many ranges, so no task sees all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import stored


def value_ranges(counts: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """Store ``counts`` with ``_range``, the number of the range of (key, value) that a row lies in.

    The stored table keeps the ranges fixed when a task has to run again.
    """
    ranged = counts.repartitionByRange(*([partitions] if partitions else []), F.col(key), F.col(value))
    return stored(ranged.withColumn("_range", F.spark_partition_id()), "value-ranges")


def median_of_ranges(ranges: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """The median per key as ``median``: the mean of the middle two values where their number is even.

    ``ranges`` comes from :func:`value_ranges` and has one row per key and value, with its ``count``.
    Null keys and null values are left out.
    """
    known = ranges.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    per_range = known.groupBy(key, "_range").agg(F.sum(count).alias("_n"))
    all_ranges = Window.partitionBy(key)
    before = all_ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(all_ranges)
    middle = (per_range.select(key, "_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                               F.floor((total + 1) / 2).alias("_low"), F.floor(total / 2 + 1).alias("_high"))
              .where("_before < _high and _before + _n >= _low").drop("_n"))
    running = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = known.join(middle, [key, "_range"]).withColumn("_upto", F.col("_before") + F.sum(count).over(running))
    return (reached.where(f"_upto >= _low and _upto - `{count}` < _high")
            .groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median")))
