"""Exact medians, with one key that holds most of the values, and answer times per tag by hand."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from forumlens.operators.activity import answer_latency_by_tag
from forumlens.operators.medians import median_of_ranges, value_ranges


def test_median_of_a_hot_key_spans_ranges(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 3 else f"k{i % 40}", rng.choice([None, 7.0, rng.uniform(-50, 50)])) for i in range(3_000)]
    rows += [("pair", 1.0), ("pair", 4.0), ("one", -2.0), ("none", None), (None, 3.0), ("even ties", 2.0), ("even ties", 2.0)]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    ranges = value_ranges(counts, "k", "v", partitions=12)
    largest = ranges.where("k = 'hot'").groupBy("_range").count().agg(F.max("count")).first()[0]
    assert largest < ranges.where("k = 'hot'").count() / 3
    got = {r.k: r.median for r in median_of_ranges(ranges, "k", "v", "n").collect()}
    values = {}
    for k, v in rows:
        if k is not None and v is not None:
            values.setdefault(k, []).append(v)
    assert got == {k: median(v) for k, v in values.items()}


def test_answer_latency_by_hand(spark):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    posts = [(1, 1, None, at(0), "<a><b><a>"), (2, 1, None, at(0), "<a>"), (3, 1, None, at(5), "<a>"), (4, 1, None, None, "<b>"), (5, 1, None, at(0), None),
             (11, 2, 1, at(9), None), (12, 2, 1, at(2), None), (13, 2, 2, at(5), None), (14, 2, 4, at(5), None), (15, 2, None, at(5), None), (16, 1, None, at(1), "<c>")]
    table = spark.createDataFrame(posts, "id long, post_type_id int, parent_id long, creation_date timestamp_ntz, tags string")
    got = sorted(tuple(r) for r in answer_latency_by_tag(table).collect())
    assert got == [("a", 3, 1 / 3, 3.5), ("b", 2, 0.0, 2.0), ("c", 1, 1.0, None)]
    assert answer_latency_by_tag(table.limit(0)).count() == 0
