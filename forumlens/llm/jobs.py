"""Runnable jobs over the text tables: functions of (session, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.chat import format_conversations, read_conversations
from forumlens.llm.decontamination import decontaminate
from forumlens.llm.expressions import ascii_lower
from forumlens.llm.html import extract_main_text
from forumlens.llm.language import predict_language, train_language_model
from forumlens.llm.line_dedup import dedup_lines
from forumlens.llm.merkle import fold, record_digest, witnesses
from forumlens.llm.packing import pack_documents
from forumlens.llm.phrases import collocations, strongest
from forumlens.llm.quality import quality_verdicts
from forumlens.llm.sharding import shard_of, with_slots, write_shards
from forumlens.llm.shipping import ship_package
from forumlens.llm.simhash import near_duplicates
from forumlens.llm.toxicity import FactorizationMachine, score_toxicity, train_toxicity
from forumlens.llm.warc import read_captures, write_archives
from forumlens.session import fresh_work_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` fixed parts of the corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines repeated across documents; per document the line counts and a digest of what stays."""
    cleaned = dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> FactorizationMachine:
    """A model of the ``toxic`` labels that has not seen the fifth of the documents held out for tests."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return train_toxicity(docs.where(~_in_fold(5, 0)).join(labels, "doc_id"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks those whose labels the model never saw."""
    scored = score_toxicity(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir),
                            ["doc_id", _in_fold(5, 0).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents: four-word shingles, fingerprints at most four bits apart."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row per piece with a checksum of its ids."""
    pieces = pack_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; ``held_out`` marks the third that the model never saw."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return predict_language(docs, train_language_model(docs.where(~_in_fold(3, 1))), ["doc_id", _in_fold(3, 1).alias("held_out")])


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages of ten words or more in every document."""
    found = decontaminate(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(_table(spark, tables_dir, "documents"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the captures read back from them."""
    folder = fresh_work_dir(spark, "warc")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    captures = read_captures(spark, folder, with_payload=False)
    return captures.select("page_id", "response.payload_bytes", F.regexp_replace("response.digest", "^sha1:", "").alias("payload_digest"),
                           F.col("response.type").alias("record_type"), F.col("revisited").alias("refers_to"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and list, from the formatted texts, digests of their turns and of what is trained on."""
    ship_package(turns.sparkSession)
    back = read_conversations(format_conversations(turns))
    written = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def phrase_mining(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The strongest collocations of each language among phrases of two to five words that occur 100 times or more."""
    found = strongest(collocations(_table(spark, tables_dir, "documents"), "lang"), "lang", top)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def sharding(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Write all documents into equal shards by their id; each one's shard, place there, and shard if there were one more."""
    doc_id = F.col("doc_id")
    written = write_shards(_table(spark, tables_dir, "documents"), fresh_work_dir(spark, "shards"), doc_id, [1] * shards)
    text = F.coalesce("text", F.lit(""))
    return with_slots(written, [
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", shard_of(doc_id, [1] * (shards + 1)).alias("grown_shard")
    ]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digests and witnesses of all documents, and whether these expose a third of the texts put in lower case."""
    docs = _table(spark, tables_dir, "documents")
    digest = lambda text: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.when(_in_fold(3, 0), digest(ascii_lower(F.col("text"))))
    proven = witnesses(docs.select("doc_id", "lang", digest(F.col("text")).alias("digest"), tampered.alias("tampered")), "lang", "doc_id")
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold(F.coalesce("tampered", "digest"), F.col("witness")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
