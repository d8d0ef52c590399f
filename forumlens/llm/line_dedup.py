"""Remove lines that an earlier document already holds, against sorted runs of line hashes.

The index of all lines seen so far is a set of runs: tables of line hashes, each bucketed and
sorted by hash and holding no hash of another run. A new batch of documents is reduced to its
distinct hashes, merge-anti-joined with every run as it lies there, and what is left is written as a run of its own.
When a level has collected ``fanout`` runs they are merged into one run of the next level, so a
hash is rewritten only as often as there are levels. Everything runs as Spark expressions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.expressions import WHITE_SPACE, ascii_lower, shuffle_partitions
from forumlens.session import fresh_work_dir, stored

#: Lets Spark use the order in which a run was stored, where each bucket is one file, instead of sorting it again.
STORED_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"
HASH = ["h1", "h2"]
LAST = 2**63 - 1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _document() -> list[Column]:
    """What tells the documents of a table apart: their id, the largest if null, and their text."""
    return [F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("content")]


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """The place and hash of every line whose key has ``min_chars`` code points or more."""
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    return (docs.select(*_document(), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
            .select("doc", "content", "pos", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc", "content", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the ``repeated`` lines, with n_lines and n_dropped."""
    dropped = repeated.groupBy("doc", "content").agg(F.collect_list("pos").alias("dropped"))
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    split = (docs.select(F.struct(*columns).alias("row"), *_document(), _lines(F.col("text")).alias("lines"))
             .join(dropped, ["doc", "content"], "left")
             .withColumn("kept", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1),
                                                F.coalesce("dropped", F.array().cast("array<int>")))))
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.col("lines")[i]), "\n"))
    return split.select("row.*", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


class LineIndex:
    """The lines of every batch added so far.

    A line's key is the line without white space at its ends and with A-Z lower-cased; keys under
    ``min_chars`` code points are never removed. Keys are held as 128-bit hashes.
    """

    def __init__(self, spark: SparkSession, min_chars: int = 10, fanout: int = 3):
        self.spark, self.min_chars, self.fanout = spark, min_chars, fanout
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[str]] = [[]]

    def _write_run(self, keys: DataFrame, level: int) -> str:
        """Store keys as one sorted run; returns its folder."""
        name, path = f"line_run_{uuid.uuid4().hex}", fresh_work_dir(self.spark, "line-run")
        before = self.spark.conf.get(STORED_ORDER)
        self.spark.conf.set(STORED_ORDER, "true")
        try:
            keys.write.option("path", path).bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(name)
        finally:
            self.spark.conf.set(STORED_ORDER, before)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        return path

    def _compact(self) -> None:
        """Merge the runs of every full level into one run of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = reduce(DataFrame.unionByName, map(self.spark.table, runs))
                self._write_run(merged.repartition(self.buckets, *HASH), level + 1)
                self._forget(runs)

    def _forget(self, runs: list[str]) -> None:
        """Take runs out of the session's catalog; results that still read their files stay valid."""
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")
        runs.clear()

    def close(self) -> None:
        """End the index; nothing can be added afterwards."""
        for runs in self.levels:
            self._forget(runs)

    def fresh_keys(self, lines: DataFrame) -> DataFrame:
        """The distinct hashes of ``lines`` that no run holds, each with the first document that has it."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc").alias("first_doc"))
        for run in (name for level in self.levels for name in level):
            fresh = fresh.join(self.spark.table(run).select(*HASH).hint("merge"), HASH, "left_anti")
        return fresh

    def add_lines(self, lines: DataFrame) -> DataFrame:
        """Index a batch of stored :func:`line_hashes` and return those that earlier documents hold."""
        fresh = self.fresh_keys(lines)
        first = self.spark.read.schema(fresh.schema).parquet(self._write_run(fresh, 0))
        self._compact()
        return lines.join(first, HASH, "left").where("first_doc is null or first_doc < doc").select("doc", "content", "pos")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return it without the lines that earlier documents hold.

        Earlier means an earlier batch, or a smaller ``doc_id`` in this one (a null id is the
        largest); rows with the same id count as one document and keep each other's lines. Returns
        all columns, ``text`` with the other lines joined by a line feed, and ``n_lines`` and
        ``n_dropped`` (those names are replaced if the input has them). Null text is one empty line.
        """
        return without_lines(docs, self.add_lines(stored(line_hashes(docs, self.min_chars), "lines")))


def dedup_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10, fanout: int = 3) -> DataFrame:
    """Pass a whole table through a new line index in ``batches`` ranges of ascending ``doc_id``.

    A line then stays only in the smallest ``doc_id`` that holds it. The texts are read twice, however many
    batches there are: to hash their lines, and to leave lines out. See ``LineIndex.add`` for the
    columns; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, min_chars, fanout)
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.select(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []))
    batch = reduce(Column.__add__, ((F.col("doc") > cut).cast("int") for cut in cuts), F.lit(0))
    lines, path = line_hashes(docs, min_chars).withColumn("batch", batch), fresh_work_dir(spark, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    repeated = [index.add_lines(lines.where(F.col("batch") == number).drop("batch")) for number in range(len(cuts) + 1)]
    index.close()
    return without_lines(docs, reduce(DataFrame.unionByName, repeated))
