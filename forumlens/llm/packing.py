"""Pack tokenized documents into training sequences under several limits at once.

Vector bin packing: a piece needs tokens, one segment and loss-bearing tokens, and a sequence has a
limit on each. A sequence takes, again and again, the piece whose needs point most in the
direction of the room it has left (largest dot product), and is topped up by cutting a document.
Every task packs the documents it reads, with a bounded number of them waiting at a time.
"""

from __future__ import annotations

import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, n_loss long, sequence_id long, offset long")

#: The visible characters by which byte-level vocabularies write the 256 bytes.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


#: Letters with punctuation after them: the tokenizer always separates the two.
WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")
#: Takes ASCII punctuation out. What is left of a lower-cased word may hold an accent of its own (as of a dotted
#: capital I), which the tokenizer puts with the punctuation.
MARKS = str.maketrans("", "", string.punctuation)


class WordTokenizer:
    """Token ids of whole texts for vocabularies that drop white space, with each word encoded once.

    Such a tokenizer treats the words between white space independently, so a text's ids are
    those of its words in order. The first ``keep`` different words of a worker are remembered.
    """

    def __init__(self, spec: str, keep: int = 500_000):
        self.tokenizer, self.keep = Tokenizer.from_str(spec), keep
        self.model, self.known = self.tokenizer.model, {}
        #: Tokens of their own, such as the end of a text. They keep their case, unlike words.
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha():
            if text.islower() and max(text) < "\u0250" and unicodedata.is_normalized("NFC", text):
                written = text if text.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
                return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        elif text.lower().translate(MARKS).isalpha() and (marked := WORD_AND_MARKS.fullmatch(text)):
            letters, marks = marked.groups()
            return self._word(letters.encode()) + self._word(marks.encode())
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(self.known) < self.keep:
                self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        lowered = text.lower()
        if any(token in lowered for token in self.special):
            return array("I", self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        words = lowered.split()
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = [self._word(word) if known is None else known for word, known in zip(words, ids)]
        return b"".join(ids)


@dataclass
class Waiting:
    """What is left to place of one document: ids from ``start`` on; those before ``prompt`` bear no loss."""

    doc_id: int | None
    ids: bytes
    start: int
    prompt: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4 - self.start

    @property
    def loss(self) -> int:
        return len(self.ids) // 4 - max(self.start, self.prompt)


class Packer:
    """Fills one sequence at a time from the documents that wait."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_sequence: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.sequence, self.rows = first_sequence, []
        self.waiting, self.needs = [], np.empty((0, 3))

    def add(self, docs: list[Waiting]) -> None:
        self.waiting += docs
        self.needs = np.concatenate([self.needs, np.array([(d.length, 1, d.loss) for d in docs], float).reshape(-1, 3)])

    def _place(self, doc: Waiting, length: int, offset: int) -> int:
        """Put the next ``length`` ids of a document into the open sequence; returns the loss-bearing ones."""
        end = doc.start + length
        loss = max(0, end - max(doc.start, doc.prompt))
        self.rows.append((doc.doc_id, doc.start, length, doc.ids[4 * doc.start:4 * end], len(doc.ids) // 4, loss, self.sequence, offset))
        doc.start = end
        return loss

    def fill(self, tokens: int) -> None:
        """Make one sequence of at most ``tokens`` tokens."""
        room = np.array([tokens, *self.limits[1:]])
        waits = np.ones(len(self.waiting), bool)
        while waits.any() and room.all():
            fits = waits & (self.needs <= room).all(1)
            if fits.any():
                k = int(np.where(fits, self.needs @ (room / self.limits**2), -1).argmax())
                length = self.waiting[k].length
            else:  # cut the longest document so that it just fits
                k = int(np.where(waits, self.needs[:, 0], -1).argmax())
                free = max(0, self.waiting[k].prompt - self.waiting[k].start)
                length = int(min(self.waiting[k].length, room[0], free + room[2]))
            loss = self._place(self.waiting[k], length, int(tokens - room[0]))
            room -= (length, 1, loss)
            self.needs[k] = (self.waiting[k].length, 1, self.waiting[k].loss)
            waits[k] = self.waiting[k].length > 0
        self.waiting, self.needs = [d for d, w in zip(self.waiting, waits) if w], self.needs[waits]
        self.sequence += 1

    def pack(self, down_to: int) -> Iterator[list[tuple]]:
        """Fill sequences until at most ``down_to`` documents wait, yielding the rows of each.

        The last tokens fill sequences of a power of two, which need no padding.
        """
        size = int(self.limits[0])
        while len(self.waiting) > down_to:
            rest = int(self.needs[:, 0].sum())
            self.fill(size if rest >= size else 1 << rest.bit_length() - 1)
            yield self.rows
            self.rows = []


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss: int | None = None, end_id: int = 2, window: int = 640) -> DataFrame:
    """Cut and place every token of every document: one row per piece.

    ``docs`` has doc_id, text and optionally ``prompt``, a text put before it whose tokens bear no loss.
    Each document ends with ``end_id``; null and empty texts are that token alone. Returns the piece's
    ids (little-endian unsigned 32-bit), its start in the document and its place in the sequence.
    Up to ``window`` documents of a task wait for a place, and at least half as many until its input ends: more than
    ``max_segments``, or that limit could never bind. Rows with the same doc_id are packed as documents of their own. Read ``docs`` from stored files:
    sequences are numbered within the task that reads them, so a repeated task must see the same rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    limits = (max_tokens, max_segments, max_loss or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = shared_tokenizer(spec), np.array([end_id], "<u4").tobytes()
        packer = Packer(*limits, first_sequence=TaskContext.get().partitionId() << 33)
        schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in
                            (c.split()[0] for c in PIECES.split(", "))])

        def table(groups: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            rows = [row for group in groups for row in group]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        fresh: list[Waiting] = []
        for batch in batches:
            for doc_id, prompt, text in zip(*batch.columns):
                before = tokenizer.encode(prompt.as_py() or b"")
                fresh.append(Waiting(doc_id.as_py(), before + tokenizer.encode(text.as_py() or b"") + end, 0, len(before) // 4))
                if len(fresh) >= window // 2:
                    packer.add(fresh)
                    fresh = []
                    yield from table(packer.pack(window // 2))
        packer.add(fresh)
        yield from table(packer.pack(0))

    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), prompt.cast("string").cast("binary").alias("prompt"),
                       F.col("text").cast("binary")).mapInArrow(run, PIECES)


_tokenizers: dict[str, WordTokenizer] = {}


def shared_tokenizer(spec) -> WordTokenizer:
    """This worker's tokenizer for a broadcast vocabulary, kept between tasks with the words it knows."""
    if spec.value not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[spec.value] = WordTokenizer(spec.value)
    return _tokenizers[spec.value]
