"""Sharding: which shard wins, how records move when shards are added, and each record's place."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from forumlens.llm import jobs
from forumlens.llm.sharding import shard_of, with_slots, write_shards
from tables import write_documents

# Made-up texts: null, empty, repeated, beyond ASCII and long.
TEXTS = [None, "", "same", "same", "Grüße 😀", "x" * 50_000]


def expected_shard(key: str, weights: list[float]) -> int:
    """The highest draw, by plain Python."""
    first = xxhash.xxh64_intdigest(key.encode(), 42)
    draws = []
    for i, weight in enumerate(weights):
        drawn = xxhash.xxh64_intdigest(struct.pack("<i", i), first)
        draws.append((-weight / math.log(((drawn >> 11) + 0.5) / 2**53), -i))
    return -max(draws)[1]


def test_sharding_job_on_odd_rows(spark, scratch):
    rows = [(i, TEXTS[i % 6], "en", "s") for i in range(300)] + [(7, "same", "en", "s")] * 20
    folder = write_documents(spark, scratch, rows)
    got = jobs.sharding(spark, folder).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert {r.law for r in got} == {"key"}
    for r in got:
        assert r.shard == expected_shard(str(r.doc_id), [1] * 8)
        assert r.grown_shard == expected_shard(str(r.doc_id), [1] * 9)
        assert r.grown_shard in (r.shard, 8)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_table(spark, scratch):
    assert jobs.sharding(spark, write_documents(spark, scratch, [])).count() == 0


def test_weights_set_the_shares(spark):
    keys = spark.range(40_000).select(shard_of(F.col("id"), [1, 0, 3]).alias("shard"))
    counts = dict(keys.groupBy("shard").count().collect())
    assert set(counts) == {0, 2}
    assert abs(counts[2] / 40_000 - 0.75) < 0.01


def test_weights_have_to_make_sense():
    for weights in ([], [0], [1, -1]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), weights)


def test_all_columns_are_written_and_null_keys_stay_together(spark, scratch):
    rows = spark.createDataFrame([(None, "a", 1), (None, "b", 2), (3, "c", 3)], "key int, text string, shard int")
    written = write_shards(rows, f"{scratch}/shards", F.col("key"), [1] * 5)
    assert sorted(r.text for r in written.collect()) == ["a", "b", "c"]
    placed = with_slots(written, ["text", "shard"]).collect()
    assert len({r.shard for r in placed if r.text in "ab"}) == 1
