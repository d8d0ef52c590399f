"""Numbering rows within a key, in order, without putting a hot key into one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key that
holds a third of the table makes one task sort a third of the table. Here the rows are instead
range-partitioned on the full ordering (key first), which cuts a hot key into several
partitions; each row gets a position that increases with the global order; and a small table
with one row per (key, partition) supplies the offsets and the next partition's first row.
Only that small table and the (key, partition) groups are windowed, and neither can exceed
one partition's worth of rows.

The positioned rows are checkpointed so that a recomputation after a lost executor sees the
same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import checkpoint_root

PART_SHIFT = 33  # monotonically_increasing_id() puts the partition index above bit 33


def sequence_within_key(df: DataFrame, key: str, order: list[Column], carry: list[str],
                        partitions: int | None = None) -> DataFrame:
    """Add ``_seq`` (1, 2, ... within ``key`` in ``order``), ``_is_last``, and ``_next_<c>`` for
    each column ``c`` in ``carry`` (its value on the next row of the same key, null on the last).

    ``order`` must make the order total within a key (for distinct rows, end with all columns).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(n, F.col(key), *order)
                  .sortWithinPartitions(F.col(key), *order)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftright(F.col("_pos"), PART_SHIFT))
                  .checkpoint())
    firsts = [F.min_by(F.col(c), F.col("_pos")).alias(f"_first_{c}") for c in carry]
    per_part = positioned.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"),
                                                    *firsts)
    across = Window.partitionBy(key).orderBy("_part")
    per_part = per_part.select(
        key, "_part", "_start",
        (F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
        F.lead("_part").over(across).isNull().alias("_last_part"),
        *[F.lead(f"_first_{c}").over(across).alias(f"_after_{c}") for c in carry])
    within = Window.partitionBy(key, "_part").orderBy("_pos")
    last_in_part = F.lead("_pos").over(within).isNull()
    joined = positioned.join(per_part, [key, "_part"])
    out = joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_pos") - F.col("_start") + F.lit(1)).alias("_seq"),
        (last_in_part & F.col("_last_part")).alias("_is_last"),
        *[F.when(last_in_part, F.col(f"_after_{c}")).otherwise(F.lead(c).over(within)).alias(f"_next_{c}")
          for c in carry])
    return out
