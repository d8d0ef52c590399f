"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model learns a small vector per term; the dot product of two terms'
vectors is the weight of meeting both in one text. It thereby learns combinations, such as an
insult next to the mention of a group, that a sum of single weights cannot express.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from forumlens.llm.expressions import in_sample
from forumlens.session import stored

#: A term is the first 4, 5, 6 or 12 bytes of a lower-cased word, or all of a longer one; the short ones meet inflected forms.
PREFIXES = (4, 5, 6, 12)
#: Scripts without spaces have characters of three bytes or more. Every run of up to so many of these is a term.
RUN = 3
LETTER = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
#: Added to the scale of a term's slopes in training, so that terms of very few texts move little.
CAUTION = 1e-3
#: Texts are joined up to about this many bytes before numpy works on them.
BLOCK_BYTES = 1 << 20


def _mixed(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(kind)


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All terms of some texts: the index of the text and the term's 32-bit hash."""
    joined = b" ".join([b"", *texts, b" " * max(PREFIXES)]).lower()
    codes = np.frombuffer(joined, np.uint8)
    letter = LETTER[codes]
    wide = np.flatnonzero(codes >= 0xE0)
    size = 3 + (codes[wide] >= 0xF0)
    signs = np.flatnonzero(codes == 0xC2)  # no-break space, quotation marks and the like
    for at in (wide, wide + 1, wide + 2, wide + size - 1, signs, signs + 1):
        letter[at] = False
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    hashes, inside, places, found = np.zeros(len(starts), np.uint32), np.ones(len(starts), bool), [], []
    for k in range(max(PREFIXES)):
        inside &= letter[starts + k]
        hashes = (hashes ^ (codes[starts + k] * inside)) * np.uint32(0x01000193) + np.uint32(0x9E3779B9)
        if k + 1 in PREFIXES:
            whole = inside if k + 1 < max(PREFIXES) else slice(None)  # the longest also stands for each shorter word
            places.append(starts[whole])
            found.append(_mixed(hashes[whole], k))
    long = ends - starts > max(PREFIXES)
    places.append(starts[long])
    found.append(np.array([zlib.crc32(joined[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())], np.uint32))
    characters = sum(codes[wide + k].astype(np.uint32) << np.uint32(8 * k) for k in range(3)) ^ (codes[wide + size - 1].astype(np.uint32) << np.uint32(24))
    follows = wide[1:] == (wide + size)[:-1]
    run, unbroken = characters, np.ones(len(wide), bool)
    for k in range(min(RUN, len(wide))):
        if k:
            run = (run[:-1] * np.uint32(0x01000193)) ^ characters[k:]
            unbroken = unbroken[:-1] & follows[k - 1:]
        places.append(wide[:len(run)][unbroken])
        found.append(_mixed(run[unbroken], max(PREFIXES) + k))
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.concatenate(places), "left"), np.concatenate(found)


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about BLOCK_BYTES together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


@dataclass
class FactorizationMachine:
    """Weights for the presence of ``terms`` (sorted hashes): bias, one weight and one vector per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The model's terms in each text, each once: index of the text and of the term."""
        owner, hashes = term_hashes(texts)
        # Sorted, so that neighbours are looked up near each other.
        owner, hashes = np.divmod(np.unique(owner << 32 | hashes), 1 << 32)
        hashes = hashes.astype(np.uint32)
        term = np.searchsorted(self.terms, hashes)
        known = np.flatnonzero(np.append(self.terms, np.uint32(0))[term] == hashes)
        known = known[term[known] < len(self.terms)]
        return owner[known], term[known]

    def logit(self, hashes: np.ndarray) -> float:
        """The log-odds of a text with these different terms."""
        known = np.flatnonzero(np.isin(self.terms, hashes))
        factors = self.factors[known]
        return float(self.bias + self.weights[known].sum() + ((factors.sum(0)**2).sum() - (factors**2).sum()) / 2)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        logits = np.full(len(texts), self.bias)
        for start, end in _blocks(texts):
            owner, term = self.present(texts[start:end])
            count = lambda values: np.bincount(owner, values, end - start)
            logits[start:end] += count(self.weights[term])
            for factor in self.factors.T:
                logits[start:end] += (count(factor[term]) ** 2 - count(factor[term] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit(terms: np.ndarray, ends: np.ndarray, size: int, y: np.ndarray, rank: int, epochs: int,
         penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on the logistic loss. Row i has the different ``terms`` from ``ends[i - 1]`` to ``ends[i]``, out of ``size``.

    A term moves at the pace of its own evidence, how clearly its frequency differs between the classes, so that
    the many terms without any do not drown the others. None stands still: it may matter in combination.
    """
    rng = np.random.default_rng(1)
    share = np.clip(y.mean(), 0.01, 0.99)
    owner = np.repeat(np.arange(len(y)), np.diff(ends, prepend=0))
    toxic, overall = np.bincount(terms, y[owner], size), np.bincount(terms, minlength=size)
    difference = toxic / y.sum() - (overall - toxic) / (len(y) - y.sum())
    overall = overall / len(y)
    clear = difference**2 / (overall * (1 - overall) + 5 / len(y)) + 1 / len(y)
    pace = np.append(np.sqrt(clear / clear.max()), 1).astype(np.float32)
    # One array for all parameters: per term its weight and its vector; the last column is the bias, a term of every row.
    values = np.zeros((rank + 1, size + 1), np.float32)
    values[1:, :size] = rng.normal(0, 0.05, (rank, size)) * pace[:size]
    values[0, size] = np.log(share / (1 - share))
    rows = [np.append(row, size) for row in np.split(terms, ends[:-1])]
    mean, spread, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), -(-len(y) // 256)):
            step += 1
            lengths = np.array([len(rows[i]) for i in part])
            term, owner = np.concatenate([rows[i] for i in part]), np.repeat(np.arange(len(part)), lengths)
            used = values[:, term]
            sums = np.add.reduceat(used, np.cumsum(lengths) - lengths, axis=1)
            squares = np.add.reduceat((used[1:]**2).sum(0), np.cumsum(lengths) - lengths)
            logits = sums[0] + ((sums[1:]**2).sum(0) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[part]) / len(part)
            slope = np.empty_like(values)
            slope[0] = np.bincount(term, error[owner], size + 1)
            for k in range(1, rank + 1):
                slope[k] = np.bincount(term, (error * sums[k])[owner], size + 1) - slope[0] * values[k]
            slope[:, :size] += penalty * values[:, :size]
            slope[1:, size] = 0
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            values -= 0.02 * pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + CAUTION)
    return float(values[0, size]), values[0, :size].astype(float), values[1:, :size].T.astype(float)


def _calibrated(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn the logits of unseen texts into probabilities, by Newton's method."""
    scale, offset = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(scale * logits + offset, -30, 30)))
        weight, error = p * (1 - p) + 1e-6, p - y
        slopes = np.array([(error * logits).sum(), error.sum()])
        bends = np.array([[(weight * logits**2).sum() + 1e-3, (weight * logits).sum()], [(weight * logits).sum(), weight.sum() + 1e-3]])
        step = np.clip(np.linalg.solve(bends, slopes), -2, 2)
        scale, offset = max(scale - step[0], 0.1), offset - step[1]
    return scale, offset


#: What one fit returns: labels and logits of the texts it did not see, or the model if it saw all.
FITTED = pa.schema({"toxic": pa.list_(pa.int32()), "logits": pa.list_(pa.float64()), "terms": pa.binary(), "bias": pa.float64(),
                    "weights": pa.binary(), "factors": pa.binary()})


def train_toxicity(labelled: DataFrame, max_rows: int = 8_000, max_bytes: int = 32 << 20, rank: int = 4, epochs: int = 5,
                   penalty: float = 1e-4, folds: int = 4) -> FactorizationMachine:
    """Fit on ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out.

    A sample of about ``max_rows`` rows, chosen by a hash of ``doc_id`` (if given) and text, is reduced to distinct term hashes,
    of about ``max_bytes`` at most. A text longer than a hundredth of that is not learned from. All terms enter the model.

    One Spark task fits the model on the whole sample. Others fit it without one of ``folds`` parts each and score that
    part; from these scores of unseen texts follow the scale and offset of the model's own.
    """
    labelled = labelled.where("text is not null and toxic is not null").where(F.octet_length("text") <= max_bytes // 100)
    rows = labelled.count()
    if rows > max_rows:
        labelled = labelled.where(in_sample(labelled, max_rows / rows))

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(term_hashes([t.as_py()])[1]).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], ["toxic", "terms"])

    def fit(sample: pa.Table) -> pa.Table:
        left_out = sample["run"][0].as_py()
        sample = sample.sort_by("terms")
        y = sample["toxic"].to_numpy().astype(np.float32)
        texts = [np.frombuffer(t, np.uint32) for t in sample["terms"].to_pylist()]
        unseen = np.arange(len(y)) % folds == left_out
        seen = [t for t, other in zip(texts, unseen) if not other]
        terms, index = np.unique(np.concatenate([np.zeros(0, np.uint32), *seen]), return_inverse=True)
        if not 0 < y[~unseen].sum() < len(seen):  # nothing to tell apart
            always = 5.0 if len(seen) and y[~unseen].all() else -5.0
            machine = FactorizationMachine(np.zeros(0, np.uint32), always, np.zeros(0), np.zeros((0, rank)))
        else:
            machine = FactorizationMachine(terms, *_fit(index, np.cumsum([len(t) for t in seen]), len(terms), y[~unseen], rank, epochs, penalty))
        logits = [machine.logit(t) for t, other in zip(texts, unseen) if other]
        arrays = (machine.terms, machine.bias, machine.weights.astype(np.float32), machine.factors.astype(np.float32))
        if left_out >= 0:
            arrays = (b"", 0.0, b"", b"")
        values = [y[unseen].astype(int).tolist(), logits, *(a.tobytes() if isinstance(a, np.ndarray) else a for a in arrays)]
        return pa.table([[v] for v in values], schema=FITTED)

    sample = labelled.select(F.col("toxic").cast("int"), F.col("text").cast("binary")).mapInArrow(reduce_texts, "toxic int, terms binary")
    sample = stored(sample, "toxicity-sample")
    size = sample.agg(F.sum(F.octet_length("terms"))).first()[0] or 0
    if size > max_bytes:
        sample = sample.where(F.rand(1) < max_bytes / size)
    runs = sample.select("*", F.explode(F.sequence(F.lit(-1), F.lit(folds - 1))).alias("run"))
    fitted = runs.groupBy("run").applyInArrow(fit, from_arrow_schema(FITTED)).collect()
    if not fitted:
        return FactorizationMachine(np.zeros(0, np.uint32), -5.0, np.zeros(0), np.zeros((0, rank)))
    whole = next(r for r in fitted if not r.toxic)
    y = np.array([t for r in fitted for t in r.toxic])
    scale, offset = _calibrated(np.array([v for r in fitted for v in r.logits]), y) if 0 < y.sum() < len(y) else (1.0, 0.0)
    factors = np.frombuffer(whole.factors, np.float32).reshape(-1, rank).astype(float)
    return FactorizationMachine(np.frombuffer(whole.terms, np.uint32), scale * whole.bias + offset,
                                scale * np.frombuffer(whole.weights, np.float32).astype(float), np.sqrt(scale) * factors)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns with ``score``, from 0 (harmless) to 1 (toxic); a null text scores like an empty one."""
    kept = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score([t.as_py() or b"" for t in batch.column(batch.num_columns - 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields[:-1], StructField("score", DoubleType())]))
