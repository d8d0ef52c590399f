"""Line removal against a plain-Python version."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from forumlens.llm.line_dedup import STORED_ORDER, LineIndex, dedup_lines, line_hashes

WS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, min_chars=10):
    """Per (doc_id, text): the kept text and the line counts."""
    key = lambda line: line.strip(WS).translate(LOWER)
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in sorted(rows, key=lambda r: order(r[0])):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == order(i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()), key=str)


def test_matches_plain_python(spark):
    rng = random.Random(3)
    pool = ["A shared line of text", " a SHARED line of text\t", "short", "", "  ", "Énorme ligne partagée", "énorme ligne partagée",
            "tab\tinside the line", "tab\tinside the line\r", "ten chars!", "nine char", *(f"line number {i} is here" for i in range(40))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in rng.sample(range(1000), 120)]
    rows += [(2000, None), (2001, ""), (None, "A shared line of text\nonly the null id has this"), rows[0], rows[0],
             (rows[1][0], "another row of the same id\nA shared line of text"), (2002, "word " * 50_000 + "\n" + "x\n" * 9_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert result(dedup_lines(docs, batches=5, fanout=2)) == expected(rows)


def test_batches_that_arrive_one_by_one(spark):
    index = LineIndex(spark, fanout=2)
    seen = []
    for k in range(5):
        batch = [(k, f"the line of batch {k}\nthe line of batch {max(0, k - 2)}\nsaid by everyone")]
        seen += result(index.add(spark.createDataFrame(batch, "doc_id bigint, text string")))
    assert [(i, dropped) for i, _, _, dropped in seen] == [(0, 0), (1, 2), (2, 2), (3, 2), (4, 2)]
    assert sum(map(len, index.levels)) < 5


def test_clashing_columns_and_empty_table(spark):
    schema = "doc_id bigint, text string, n_lines string, doc string, first_doc string"
    docs = spark.createDataFrame([(1, "a line that repeats", "x", "y", "z"), (2, "a line that repeats", "x", "y", None)], schema)
    rows = dedup_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_dropped, r.doc) for r in rows] == [("a line that repeats", 0, "y"), ("", 1, "y")]
    assert dedup_lines(docs.limit(0)).count() == 0


def test_stored_runs_are_merged_in_their_order(spark, capsys):
    """Only the new batch is sorted for the merge join, not the run that is stored already."""
    docs = lambda start: spark.range(start, start + 500).select(F.col("id").alias("doc_id"), F.format_string("this is line %d", "id").alias("text"))
    index = LineIndex(spark)
    index.add(docs(0))
    before = spark.conf.get(STORED_ORDER)
    spark.conf.set(STORED_ORDER, "true")
    fresh = index.fresh_keys(line_hashes(docs(400), 10))
    fresh.explain()
    spark.conf.set(STORED_ORDER, before)
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and plan.count("Sort [") == 1
    assert fresh.count() == 400
    index.close()
