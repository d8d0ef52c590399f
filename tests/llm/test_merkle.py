"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from forumlens.llm import jobs, merkle
from tables import write_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    written = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest(*written)


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node its siblings (before, after) on every level."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            run = nodes[start:start + 8]
            for i in range(len(run)):
                for n in below[start + i]:
                    paths[n].append((run[:i], run[i + 1:]))
        below = [sum(below[s:s + 8], []) for s in runs]
        nodes = [digest(*nodes[s:s + 8]) for s in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    by_lang = defaultdict(list)
    for doc_id, text, lang, source in sorted(rows, key=lambda r: r[0]):
        by_lang[lang].append((doc_id, leaf(doc_id, source, lang, len(text or ""), text), text, source))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([d for _, d, *_ in by_lang[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    out = {}
    for lang, upper in zip(langs, above):
        subroot, paths = trees[lang]
        for (doc_id, own, text, source), path in zip(by_lang[lang], paths):
            proof = digest(*(s for before, after in path + upper for s in before + after))
            changed = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None
            low = "".join(c.lower() if c.isascii() else c for c in text) if changed else text
            folded = leaf(doc_id, source, lang, len(text or ""), low)
            for before, after in path + upper:
                folded = digest(*before, folded, *after)
            out[doc_id] = (own, subroot, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_trees_equal_plain_ones(spark, scratch, levels):
    """Blocks of 8 and 64 leaves make the same trees as one of 4,096; sizes around whole runs are the hard ones."""
    sizes = {None: 9, "": 1, "en": 513, "de": 64, "É": 65, "fr": 8}
    texts = [None, "", "Text Ü", "plain", "LONG " * 3000]
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            rows.append((doc_id, texts[doc_id % 5], lang, None if doc_id % 4 else "src"))
    folder, want = write_documents(spark, scratch, rows), expected(rows)
    if levels == 4:
        got = jobs.merkle_manifest(spark, folder).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("digest")
    proven = merkle.witnesses(docs.select("doc_id", "lang", own), "lang", "doc_id", levels)
    rows = proven.withColumn("folded", merkle.fold(F.col("digest"), F.col("witness"))).collect()
    assert {r.doc_id: (r.digest, r.subroot, r.root) for r in rows} == {i: w[:3] for i, w in want.items()}
    assert len(rows) == len(want) and all(r.folded == r.root for r in rows)


def test_single_row_repeated_rows_and_empty_table(spark, scratch):
    alone = [(5, "A", "en", "s")]
    got = jobs.merkle_manifest(spark, write_documents(spark, f"{scratch}/1", alone)).collect()
    assert [tuple(r)[1:] for r in got] == [expected(alone)[5]]
    repeated = jobs.merkle_manifest(spark, write_documents(spark, f"{scratch}/2", alone * 30)).collect()
    assert len(repeated) == 30 and len({r.root for r in repeated}) == 1
    assert jobs.merkle_manifest(spark, write_documents(spark, f"{scratch}/3", [])).count() == 0


def test_a_changed_leaf_does_not_fold_to_the_root(spark):
    leaves = spark.range(100).select("id", F.lit("x").alias("part"), merkle.record_digest(F.col("id")).alias("digest"))
    proven = merkle.witnesses(leaves, "part", "id")
    other = merkle.record_digest(F.col("id") + 1)
    row = proven.agg(F.bool_and(merkle.fold(F.col("digest"), F.col("witness")) == F.col("root")),
                     F.bool_or(merkle.fold(other, F.col("witness")) == F.col("root"))).first()
    assert tuple(row) == (True, False)
