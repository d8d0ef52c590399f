"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a number from a record's key, and the highest draw wins. A draw depends on the key and on its own
shard only, so a new shard takes records from the others but moves none between them, and a shard that goes gives
its records to the rest. Everything runs as Spark expressions; no row is shuffled to find its shard or its place there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.numbering import number_stored_rows


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that a key belongs to; shard i gets a share of the keys in proportion to ``weights[i]``.

    Keys count as text, so that a number gives the same shard in any numeric type. Null is a key of its own. A
    shard of weight 0 stays empty.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(shard: int, weight: float) -> Column:
        hashed = F.xxhash64(key.cast("string"), F.lit(shard))
        uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / float(1 << 53)  # between 0 and 1, neither included
        return F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("draw"), F.lit(-shard).alias("shard"))

    return -F.array_max(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def write_shards(records: DataFrame, path: str, key: Column, weights: Sequence[float]) -> DataFrame:
    """Write all records with all columns to ``path``, one folder ``shard=<number>`` per shard; returns the table stored there.

    A column of the input named ``shard`` is replaced. Repeated rows stay repeated. Each task writes its own
    rows, so a shard's size and a key that very many records share overload no task.
    """
    placed = records.withColumn("_shard", shard_of(key, weights)).drop("shard").withColumnRenamed("_shard", "shard")
    placed.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(placed.schema).parquet(path)


def with_slots(shards: DataFrame, columns: list) -> DataFrame:
    """``columns`` of a table from :func:`write_shards`, with ``slot``: each record's place in its shard, gapless from 0."""
    return number_stored_rows(shards, "shard", "slot", columns)
