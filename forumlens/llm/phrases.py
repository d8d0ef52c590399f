"""Find collocations: phrases whose words occur together far more often than apart.

A phrase that occurs ``min_count`` times in the whole corpus occurs at least ``min_count / shards`` times in one of
its shards. So every shard is mined completely with that lower support, the phrases frequent in any shard are united,
and one more pass counts exactly these in all texts. A shard is a fixed share of the corpus, mined by many tasks
together: it need not fit into memory, and its support stays the same however large the corpus is.

Within a shard, phrases are mined by length. A longer phrase is only counted where both phrases one word shorter were
frequent. Tasks look these up in a bitmap of fixed size; where two phrases share a bit, one is counted in vain, none is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.expressions import shuffle_partitions
from forumlens.session import stored

WORD, SPACE, BREAK = 0, 1, 2
KIND = np.array([BREAK if b in b".,;:!?\n\x0b\x0c\r" else SPACE if b in b" \t" else WORD for b in range(256)], np.uint8)
#: Texts are joined up to about this many bytes before numpy works on them.
CHUNK_BYTES = 16 << 20


class Words:
    """The words of some texts in one row, with a 64-bit hash for the phrase that starts at each of them."""

    def __init__(self, texts: list[bytes], part: str):
        letters = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
        kind = KIND[letters]
        word = kind == WORD
        starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[word])]
        encoded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        self.codes, self.distinct = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        #: Whether the next word belongs to the same piece of text.
        self.continues = ~np.logical_or.reduceat(kind == BREAK, ends) if len(ends) else np.zeros(0, bool)
        seed = xxhash.xxh32_intdigest(part.encode())
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.distinct], np.uint64)[self.codes]

    def __len__(self) -> int:
        return len(self.codes)

    def longer(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words, from those of one word less."""
        mixed = (keys[:len(self) - size + 1] ^ self.hashes[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29)) ^ np.uint64(size)

    def phrase(self, start: int, size: int) -> bytes:
        return b" ".join([self.distinct[c] for c in self.codes[start:start + size]])


@dataclass
class Frequent:
    """A bitmap of phrase hashes; their highest bits name the place."""

    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - int(np.log2(64 * len(self.bits))))
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(keys: DataFrame, bits: int) -> Frequent:
    """The bitmap of column ``key``; at most 2**(bits - 6) numbers reach the driver."""
    place = F.shiftrightunsigned("key", 64 - bits)
    rows = (keys.select(F.shiftright(place, 6).alias("word"), (place % 64).cast("int").alias("bit")).groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return Frequent(out)


def _in_chunks(docs: DataFrame, count: Callable[[Words, str, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``count`` to the words of texts that share ``part`` and ``shard``, about CHUNK_BYTES of text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (part, shard), texts in groups.items():
                yield from count(Words(texts, part), part, shard)
            groups.clear()

        for batch in batches:
            for part, shard, text in zip(batch["part"].to_pylist(), batch["shard"].to_pylist(), batch["text"]):
                groups[part, shard].append(text.as_py())
                size += len(groups[part, shard][-1])
                if size > CHUNK_BYTES:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.mapInArrow(run, schema)


def _mine_shards(docs: DataFrame, size: int, shorter: Frequent | None, support: int) -> DataFrame:
    """Hashes (``key``) of the phrases of ``size`` words that occur ``support`` times in a shard."""
    shared = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(words: Words, part: str, shard: int) -> Iterator[pa.RecordBatch]:
        keys, valid = words.hashes, np.ones(len(words), bool)
        for n in range(2, size + 1):
            valid = valid[:-1] & (words.continues[:-1] if n == 2 else valid[1:])
            if n == size and shared.value:
                frequent = shared.value.holds(keys)
                valid &= frequent[:-1] & frequent[1:]
            keys = words.longer(keys, n)
        found, counts = np.unique(keys[valid], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), shard, np.int32)), pa.array(found.view(np.int64)), pa.array(counts)],
                                         ["shard", "key", "n"])

    counts = _in_chunks(docs, count, "shard int, key long, n long").groupBy("shard", "key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= support).select("key")


def _count_everywhere(docs: DataFrame, candidates: list[Frequent]) -> DataFrame:
    """Exact counts of all words and of the candidate phrases: ``part``, ``phrase``, ``n``; a null phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(words: Words, part: str, shard: int) -> Iterator[pa.RecordBatch]:
        phrases, totals = [None, *words.distinct], [np.array([len(words)]), np.bincount(words.codes, minlength=len(words.distinct))]
        keys, same, valid = words.hashes, words.codes.astype(np.int64), np.ones(len(words), bool)
        for size, frequent in enumerate(shared.value, start=2):
            keys = words.longer(keys, size)
            valid = valid[:-1] & (words.continues[:-1] if size == 2 else valid[1:]) & frequent.holds(keys)
            at = np.flatnonzero(valid)
            # Phrases are told apart by the number of their beginning and their last word, not by hashes.
            _, first, number, counts = np.unique(same[at] << 32 | words.codes[at + size - 1], return_index=True, return_inverse=True,
                                                 return_counts=True)
            same = np.zeros(len(keys), np.int64)
            same[at] = number
            phrases += [words.phrase(i, size) for i in at[first].tolist()]
            totals.append(counts)
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(phrases)), pa.array(phrases, pa.binary()), pa.array(np.concatenate(totals))],
                                         ["part", "phrase", "n"])

    counted = _in_chunks(docs, count, "part string, phrase binary, n long")
    return counted.groupBy("part", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, shards: int = 4, filter_bits: int = 26) -> DataFrame:
    """Words and phrases that occur ``min_count`` times among the texts of their ``part``: ``part``, ``phrase``, ``n``.

    A row with a null phrase per part counts all its words. ``docs`` has ``text`` and ``part``, neither null.
    """
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")
    docs = docs.select("part", shard.alias("shard"), F.col("text").cast("binary").alias("text"))
    candidates: list[Frequent] = []
    for size in range(2, max_words + 1):
        keys = _mine_shards(docs, size, candidates[-1] if candidates else None, -(-min_count // shards))
        candidates.append(_bitmap(keys, filter_bits))
    counted = _count_everywhere(docs.withColumn("shard", F.lit(0)), candidates)
    return counted.where((F.col("n") >= min_count) | F.col("phrase").isNull())


def _times(*factors) -> F.Column:
    """An exact product of whole numbers up to 38 digits."""
    return reduce(lambda a, b: a * b, (F.col(f).cast("decimal(18,0)") if isinstance(f, str) else F.lit(f).cast("decimal(4,0)") for f in factors))


def collocations(docs: DataFrame, part: str = "lang", min_count: int = 100, max_words: int = 5, shards: int = 4) -> DataFrame:
    """Phrases of two to ``max_words`` words that occur ``min_count`` times or more in their part of the corpus, scored.

    A-Z is lower-cased, words are separated by spaces and tabs, and no phrase crosses a punctuation mark or line end.
    ``part`` names a column such as the language; null is the part ``und``. A null text has no words.

    A phrase is as strong as its weakest cut. Cut in two, it scores 1000 * a * n / (l * r), rounded down: ``a``, ``l`` and
    ``r`` count the phrase and its two sides, ``n`` all words of the part. The lowest score counts, of equal ones the
    first cut's. A phrase that only ever occurs inside a longer one found is left out.
    """
    texts = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("und")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(frequent_phrases(texts, min_count, max_words, shards), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.select("part", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    cuts = phrases.select("part", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = cuts.select("part", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(counts.select("part", F.col("phrase").alias(side), F.col("n").alias(name)), ["part", side])
    sides = sides.join(counts.where("phrase is null").select("part", "n"), "part")
    sides = sides.select("*", _times(1000, "a", "n").alias("above"), _times("l", "r").alias("below")).withColumn("score", F.expr("above div below"))
    weakest = sides.groupBy("part", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("cut"))

    inner = phrases.where("size > 2").select("part", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("part", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = (inner.groupBy("part", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
             .agg(F.max("a").alias("in_longer")))
    found = weakest.join(inner, ["part", "phrase"], "left").where("in_longer is null or in_longer < cut.a")
    return found.select(F.col("part").alias(part), "phrase", "cut.*")


def strongest(phrases: DataFrame, part: str, top: int) -> DataFrame:
    """The ``top`` phrases of each part with their ``rank`` from 1: by score, count (both falling) and phrase."""
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(phrases.sparkSession)))
    # Each share of a part keeps its own best first, so that one task ranks only these.
    best = phrases.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy(part, "share").orderBy(*order)))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    return ranked.where(F.col("rank") <= top).drop("share")
