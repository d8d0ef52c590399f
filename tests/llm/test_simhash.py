"""Fingerprints, the search for close ones and the groups, against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from forumlens.llm.simhash import candidates, close_pairs, fingerprint, grid_axes, near_duplicates, one_per_group

from conftest import data_root


def slow_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits():
    for text in [None, "", " \n", "one", "One two\tthree", "a b c d e f a b c d", "Été À la plage x y z w", "w " * 9_000]:
        assert fingerprint((text or "").encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("axes", [None, 7, 9, 11])
def test_close_pairs_are_complete(spark, axes):
    """Clusters of fingerprints around shared centres, with steps on both sides of the limit."""
    rng = random.Random(5)
    points = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        points |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(8)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in points)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    got = [tuple(r) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fp bigint"), axes=axes).collect()]
    assert len(got) == len(want) and set(got) == want


def test_search_grows_slower_than_the_table():
    met = [candidates(n, grid_axes(n, 4), 4) for n in (10**5, 10**6, 10**7, 10**8, 10**9, 10**10)]
    assert max(met) < 5_000
    assert all(more < 5 * max(less, 50) for less, more in zip(met, met[1:]))


def test_one_row_of_every_group_stays(spark):
    """Made-up rows: repeated rows, different texts under one id, rows without text or id, and clashing columns."""
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(4, long, "a"), (2, long, "b"), (2, long, "b"), (9, long + " end", "c"), (5, "quite another text than that", "d"),
            (9, "a second text under the same number", "e"), (7, None, "f"), (6, "", "g"), (None, long, "h"), (None, long, "i")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, stays string, rows int, component_id string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.stays) for r in kept.collect()) == [(0, "h"), (0, "i"), (2, "b"), (5, "d"), (6, "g"), (9, "e")]
    assert one_per_group(docs.limit(0)).count() == 0


def test_groups_match_brute_force(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(docs.where("doc_id < 20").withColumns({"doc_id": F.col("doc_id") + 100_000, "text": F.concat("text", F.lit(" more"))}))
    docs = docs.unionByName(spark.createDataFrame([(-5, None), (-4, ""), (-4, ""), (-3, " \t")], "doc_id bigint, text string"))
    marks = [(r.doc_id, slow_fingerprint(r.text)) for r in docs.collect()]
    parent = {f: f for _, f in marks}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a in list(parent):
        for b in list(parent):
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    smallest = {}
    for i, f in marks:
        smallest[root(f)] = min(i, smallest.get(root(f), i))
    want = sorted((i, f"{f:016x}", smallest[root(f)]) for i, f in marks)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == want


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id bigint, text string")
    assert near_duplicates(docs).count() == 0
