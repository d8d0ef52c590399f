"""Numbering within a key when one key holds most rows and spans several partitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from forumlens.operators.ordering import sequence_within_key
from forumlens.operators.users import user_versions_history
from forumlens.schemas import USERS


def test_hot_key_is_numbered_across_partitions(spark):
    rng = random.Random(3)
    rows = [(1 if i < 300 else i, rng.choice([None, rng.randint(0, 50)]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t int, v long")
    out = sequence_within_key(df, "k", [F.col("t").asc_nulls_first(), F.col("v").asc()], ["t", "v"], partitions=6)
    got = sorted((r.k, r._seq, r.v, r._next_v, r._is_last) for r in out.collect())
    expected = []
    for k in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for i, r in enumerate(ordered):
            nxt = ordered[i + 1][2] if i + 1 < len(ordered) else None
            expected.append((k, i + 1, r[2], nxt, i + 1 == len(ordered)))
    assert got == sorted(expected)
    # The range partitioning that positions the rows cuts the hot key into several partitions.
    ranged = df.repartitionByRange(6, F.col("k"), F.col("t").asc_nulls_first(), F.col("v").asc())
    assert ranged.where(F.col("k") == 1).select(F.spark_partition_id()).distinct().count() > 1


def test_versions_history_for_an_id_with_many_versions(spark):
    # Made-up exports of one profile: 120 versions, some without an access time.
    base = dt.datetime(2020, 1, 1)
    rows = [(7, 10 + i % 5, base, f"v{i}", None, None if i % 17 == 0 else base + dt.timedelta(days=i), None, None,
             i, 0, 0, None, 70) for i in range(120)]
    history = user_versions_history(spark.createDataFrame(rows, USERS), partitions=5).collect()
    assert sorted(r.version for r in history) == list(range(1, 121))
    assert sum(r.is_current for r in history) == 1
    by_version = {r.version: r for r in history}
    for v in range(1, 120):
        assert by_version[v].valid_to == by_version[v + 1].valid_from
    assert by_version[120].valid_to is None and by_version[120].is_current
