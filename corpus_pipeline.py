"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, tables folder). ``run`` writes every stage's result to
the shared work folder before the next one reads it, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.decontamination import decontaminate
from forumlens.llm.jobs import tokenizer_file, toxicity_model
from forumlens.llm.line_dedup import dedup_lines
from forumlens.llm.packing import pack_documents
from forumlens.llm.simhash import one_per_group
from forumlens.llm.toxicity import score_toxicity
from forumlens.session import stored, table_path


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir), docs.columns)
    return scored.where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each line only in the first document that holds it."""
    return _with_length(dedup_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the document with the smallest id."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _with_length(decontaminate(docs, spark.read.parquet(table_path(tables_dir, "benchmark")), window=10), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
