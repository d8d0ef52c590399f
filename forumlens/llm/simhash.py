"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through their segment counts: the 64 bits
are cut into 32 segments and each segment is replaced by its number of ones. The Manhattan
distance of two such vectors is never larger than the bit distance of the fingerprints, so a range
join on the vectors misses nothing, and an exact bit comparison follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.graph import connected_components
from forumlens.session import stored

SEED = 42
LOW_BITS = 0x5555555555555555
SEGMENTS = 32
#: How likely two random fingerprints have the same number of ones in a segment of two bits.
SAME_COUNT = 3 / 8
#: Dealing a fingerprint to one more cell costs about as much as comparing it with this many others.
CELL_COST = 10


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash over word shingles of UTF-8 text, as an unsigned 64-bit number; 0 without words.

    A-Z is lower-cased and words are runs of anything but ASCII white space. Fewer words than a
    shingle make one shingle. A bit is set if more than half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])], dtype=np.uint64)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, its fingerprint as a signed 64-bit number, and a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), batch.column(2)], ["doc_id", "fp", "text_hash"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text"))
            .mapInArrow(run, "doc_id long, fp long, text_hash long"))


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def segment_counts(fp: Column) -> Column:
    """Ones in each of 32 two-bit segments, written in unary (00, 01, 11) into one number.

    In this form the Manhattan distance of two vectors is the bit count of their exclusive or.
    """
    high, low = F.shiftrightunsigned(fp, 1).bitwiseAND(LOW_BITS), fp.bitwiseAND(LOW_BITS)
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseOR(low))


def candidates(points: int, axes: int, max_bits: int) -> float:
    """How many others an average fingerprint meets in its cells, among ``points`` random ones."""
    shared = axes - max_bits
    return comb(axes, shared) * points * SAME_COUNT ** (SEGMENTS * shared / axes)


def grid_axes(points: int, max_bits: int) -> int:
    """The number of grid axes that makes the search among ``points`` fingerprints cheapest.

    More axes mean more cells per fingerprint, but far fewer fingerprints in each.
    """
    cost = lambda axes: CELL_COST * comb(axes, max_bits) + candidates(points, axes, max_bits)
    return min(range(max_bits + 2, min(2 * max_bits + 6, SEGMENTS) + 1), key=cost)


def close_pairs(points: DataFrame, max_bits: int = 4, axes: int | None = None) -> DataFrame:
    """All pairs of different fingerprints at most ``max_bits`` apart: columns a and b, a < b.

    The segments form the axes of a grid. Vectors within ``max_bits`` differ on at most that many axes,
    so they share a cell of some plane through all the others. Points are dealt to their cell in every
    such plane and joined there; a pair is reported only in the first plane it shares. ``axes`` is
    chosen by the number of points unless it is given.
    """
    axes = axes or grid_axes(points.count(), max_bits)
    masks = [sum(3 << 2 * s for s in part.tolist()) for part in np.array_split(np.arange(SEGMENTS), axes)]
    planes = F.array(*(F.struct(F.lit(k).alias("plane"), F.lit(_signed(sum(masks[i] for i in shared))).alias("mask"),
                                F.lit(sum(1 << m for m in range(shared[-1]) if m not in shared)).alias("apart"))
                       for k, shared in enumerate(combinations(range(axes), axes - max_bits))))
    cells = (points.select("fp", segment_counts(F.col("fp")).alias("counts"), F.explode(planes).alias("p"))
             .select("fp", "counts", "p.plane", "p.apart", F.col("counts").bitwiseAND(F.col("p.mask")).alias("cell")))
    left, right = cells.alias("l"), cells.drop("apart").alias("r")
    moved = F.col("l.counts").bitwiseXOR(F.col("r.counts"))
    close = ((F.col("l.plane") == F.col("r.plane")) & (F.col("l.cell") == F.col("r.cell"))
             & (F.col("l.fp") < F.col("r.fp")) & (F.bit_count(moved) <= max_bits)
             & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits))
    for m, axis in enumerate(masks):
        close &= (F.col("l.apart").bitwiseAND(1 << m) == 0) | (moved.bitwiseAND(_signed(axis)) != 0)
    return left.join(right, close).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))


def _grouped_rows(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per row of ``docs`` that has an id: doc_id, fp, text_hash and component_id."""
    marks = stored(fingerprints(docs.where("doc_id is not null"), shingle_words), "fingerprints")
    points = stored(marks.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-points")
    pairs = stored(close_pairs(points.select("fp"), max_bits).select(F.col("a").alias("src"), F.col("b").alias("dst")), "fingerprint-pairs")
    groups = connected_components(points.select(F.col("fp").alias("node")), pairs)
    labelled = stored(points.join(groups, F.col("fp") == F.col("node")).select("fp", "first_id", "label"), "fingerprint-labels")
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marks.join(stored(labelled.join(smallest, "label").select("fp", "component_id"), "fingerprint-groups"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id of the
    group, once per row of ``docs``. Null, empty and white-space texts share fingerprint zero and
    are linked like any other. Equal fingerprints are merged before the search, so thousands of
    copies cost one point. Different texts under one doc_id are not linked by it. Rows with a null
    doc_id are left out: a group is named by an id.
    """
    fingerprint = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return _grouped_rows(docs, shingle_words, max_bits).select("doc_id", fingerprint, "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one id are judged one by one, and of a
    row that occurs several times one stays. Rows with a null doc_id are not compared and all stay.
    """
    row = ["doc_id", "text_hash"]
    found = _grouped_rows(docs, shingle_words, max_bits).groupBy("component_id", *row).agg(F.count(F.lit(1)).alias("rows"))
    found = stored(found, "near-duplicate-rows")
    first = found.groupBy("component_id").agg(F.min(F.struct(*row)).alias("first"))
    judged = found.join(first, "component_id").withColumn("stays", F.struct(*row) == F.col("first"))
    judged = stored(judged.where("rows > 1 or not stays").select(*(F.col(c).alias(f"_{c}") for c in row), "stays"), "near-duplicate-verdicts")
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    repeated = docs.join(judged.where("stays").drop("stays"), same).dropDuplicates(["_doc_id", "_text_hash"])
    return docs.join(judged, same, "left_anti").unionByName(repeated.select(*docs.columns))
