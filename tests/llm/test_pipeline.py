"""Every stage of the corpus pipeline on small made-up tables with odd rows, and all of them together."""

from __future__ import annotations

import pytest

import corpus_pipeline
from forumlens.session import table_path

from tables import DOCUMENTS, write_documents

ITEM = "which of these seven painted wooden boats crossed the quiet northern lake first"
PLAIN = [" ".join(f"{word}{i}x{j}" for j, word in enumerate(["river", "stone", "cloud", "amber", "field", "paper"] * 12)) for i in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled texts of which every fourth has a made-up insult, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, PLAIN[i % 40] + (" zorgle you blarnik" if i % 4 == 0 else f" kind regards {i}"), "en", "s") for i in range(400)]
    write_documents(spark, path, rows)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(table_path(path, "labels"))
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(table_path(path, "benchmark"))
    return path


def documents(spark, texts: dict):
    return spark.createDataFrame([(i, text, None, "s", -1, "x", "y", "z") for i, text in texts.items()], DOCUMENTS)


def test_toxic_documents_go(spark, folder):
    docs = documents(spark, {1: PLAIN[1] + " zorgle you blarnik", 2: PLAIN[2] + " kind regards 7", 3: None, 4: ""})
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_repeated_lines_stay_once(spark, folder):
    docs = documents(spark, {1: "a line that repeats\nfirst of all", 2: "A line that repeats \nsecond of all", 3: None})
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == [
        (1, "a line that repeats\nfirst of all", 32), (2, "second of all", 13), (3, "", 0)]


def test_one_of_near_duplicates_stays(spark, folder):
    docs = documents(spark, {3: PLAIN[1], 2: PLAIN[1].upper(), 5: PLAIN[2], 7: None, 8: ""})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]


def test_benchmark_passages_are_cut(spark, folder):
    docs = documents(spark, {1: f"{PLAIN[1]} {ITEM} {PLAIN[2]}", 2: PLAIN[3], 3: None})
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert "painted wooden boats" not in texts[1] and texts[1].split() == f"{PLAIN[1]} {PLAIN[2]}".split()
    assert texts[2] == PLAIN[3] and len(texts) == 3


def test_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept and all(i % 4 for i in kept)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, documents(spark, {1: "x"}).limit(0), folder).count() == 0
