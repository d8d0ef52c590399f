"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting n-grams per language runs in Spark over a bounded sample of labelled texts. The matrix of
log probabilities (buckets x languages) is broadcast, and texts are scored in blocks with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forumlens.llm.expressions import in_sample

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNKNOWN = "und"
#: Texts are joined up to about this many characters before numpy works on them.
BLOCK_CHARS = 1 << 18


def ngram_buckets(text: str) -> np.ndarray:
    """Bucket of the n-gram that starts at each character but the last two, one row per order."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    size = len(codes) - max(ORDERS) + 1
    rows = []
    for order in ORDERS:
        mixed = np.full(size, order, np.uint32)
        for k in range(order):
            mixed = (mixed ^ codes[k:k + size]) * np.uint32(0x9E3779B1)
        rows.append(mixed >> np.uint32(16))
    return np.stack(rows)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    #: Buckets x languages.
    log_probability: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text."""
        totals = np.tile(self.prior, (len(texts), 1))
        lowered = [t.lower() for t in texts]
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(lowered[end]) + 2 <= BLOCK_CHARS):
                chars += len(lowered[end]) + 2
                end += 1
            sizes = [len(t) + 2 for t in lowered[start:end]]
            block = "\n\n".join([*lowered[start:end], "\n\n"])
            for first in range(0, chars, BLOCK_CHARS):  # more than once only for a single very long text
                buckets = ngram_buckets(block[first:first + BLOCK_CHARS + max(ORDERS) - 1])
                known = self.log_probability[buckets].sum(0)
                if end - start > 1:
                    totals[start:end] += np.add.reduceat(known[:chars], np.cumsum([0, *sizes[:-1]]))
                else:
                    totals[start] += known[:max(0, chars - first)].sum(0)
            start = end
        odds = np.exp(totals - totals.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train_language_model(docs: DataFrame, max_rows: int = 10_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    A sample of about ``max_rows`` rows, chosen by a hash of ``doc_id`` (if given) and text, bounds the work.
    """
    labelled = docs.where("text is not null and lang is not null")
    rows = docs.where("lang is not null").count()
    if rows > max_rows:
        labelled = labelled.where(in_sample(docs, max_rows / rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                text = text.as_py().lower()
                for first in range(0, len(text), BLOCK_CHARS):
                    counts += np.bincount(ngram_buckets(text[first:first + BLOCK_CHARS] + "\n\n").ravel(), minlength=BUCKETS)
                texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(used) + 1)), pa.array([-1, *used.tolist()], pa.int32()),
                                              pa.array([texts[lang], *counts[used].tolist()], pa.int64())], ["lang", "bucket", "n"])

    counts = (labelled.select("lang", "text").repartition(8).mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros(1), np.zeros((BUCKETS, 1), np.float32))
    matrix = np.zeros((BUCKETS + 1, len(languages)))
    matrix[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    texts, grams = matrix[-1], matrix[:-1] + smoothing
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(grams / grams.sum(0)).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and its probability ``score``.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    kept = docs.select(*keep, F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            odds = model.score([t or "" for t in texts]) if texts else np.empty((0, 1))
            letters = [t is not None and any(map(str.isalpha, t)) for t in texts]
            best = [model.languages[k] if ok else UNKNOWN for k, ok in zip(odds.argmax(1).tolist(), letters)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(odds.max(1, initial=0) * letters, pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = StructType([*kept.schema.fields[:-1], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)
