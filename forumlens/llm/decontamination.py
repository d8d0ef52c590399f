"""Find and remove benchmark passages in training documents with a generalised suffix automaton.

The automaton holds every word sequence that occurs in any benchmark item. Reading a document word
by word, it always knows the longest stretch ending there that some item also contains; stretches
of at least ``window`` words are contamination, and so is a whole item shorter than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from forumlens.session import stored

#: A word is a run of letters a-z, digits and anything beyond ASCII; every other byte separates.
_KEEP = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
SEPARATE = bytes(b if b in _KEEP else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(SEPARATE).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of all items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window, self.vocabulary = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        self.shortest = min([window, *(len(ids) for _, ids in sequences)])
        for _, ids in sequences:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        #: Items by the state of one of their windows, with the window's length.
        self.found: dict[int, dict[int, set[str]]] = {}
        for name, ids in sequences:
            size = min(window, len(ids))
            for state, matched in self._walk(ids):
                if matched >= size:
                    state = self._shorten(state, size)
                    self.found.setdefault(state, {}).setdefault(size, set()).add(name)

    def _clone(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the state ``last``; returns the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            new = len(self.next)
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state < 0:
                return new
            known = self.next[state][word]
            if self.length[known] == self.length[state] + 1:
                self.link[new] = known
                return new
        else:
            new, state = None, last
        copy = self._clone(known, self.length[state] + 1)
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        self.link[known] = copy
        if new is None:
            return copy
        self.link[new] = copy
        return new

    def _walk(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest stretch ending there that an item contains."""
        state = matched = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield state, matched

    def _shorten(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a stretch that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The stretches [start, end) of words inside any window, and the items whose windows occur."""
        ids = np.fromiter((-1 if i is None else i for i in map(self.vocabulary.get, words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        spans, items = [], set()
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist() if len(edges) else []:
            for at, (state, matched) in enumerate(self._walk(ids[first:end].tolist()), first + 1):
                hit = 0
                while state and matched >= self.shortest:
                    for size, names in self.found.get(state, {}).items():
                        if size <= matched:
                            hit = max(hit, size)
                            items |= names
                    state = self.link[state]
                    matched = min(matched, self.length[state])
                if hit:
                    spans.append((at - hit, at))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching stretches joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with each stretch of words, and what stands between them, replaced by one line feed."""
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    out, last = [], 0
    for start, end in spans:
        out.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return "\n".join([*out, text[last:]])


def _item_blocks(benchmark: DataFrame, window: int, max_block_chars: int) -> tuple[Iterator[ItemAutomaton], int]:
    """Automata over the whole benchmark, each of about ``max_block_chars`` characters of items, and their number."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // max_block_chars) or 1

    def build(block: int) -> ItemAutomaton:
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        return ItemAutomaton([(str(r.item_id), words_of(r.text)) for r in part.collect()], window)

    return map(build, range(blocks)), blocks


def _text_key() -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64("text").alias("text_1"), F.xxhash64(F.lit("second"), "text").alias("text_2")]


def _with_findings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans and items that earlier passes found in each text, null if none."""
    key = ["text_1", "text_2"]
    per_text = found.groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return docs.select(F.struct(*docs.columns).alias("row"), *_text_key()).join(per_text, key, "left").select("row.*", "spans", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5,
                  max_block_chars: int = 1_000_000) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, and what was found.

    Adds n_words, ``spans`` (stretches [start, end) of words inside passages, before cutting), n_hit (their
    words) and ``items`` (sorted ids of items with a passage in the document, as strings); input columns of those
    names are replaced. Where passages cover more than ``max_coverage`` of the words, all text goes. Null texts
    have no words and stay null; an item without words matches nothing. A benchmark of more than
    ``max_block_chars`` characters is searched in several passes, each with an automaton of that size; all but the
    last read nothing but the texts and store only what they find.
    """
    added = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                        StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
                        StructField("items", ArrayType(StringType()))])
    docs = docs.drop(*added.names)
    types = [f.type for f in to_arrow_schema(added)]
    blocks, total = _item_blocks(benchmark, window, max_block_chars)
    found = []
    for number, automaton in enumerate(blocks, 1):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=number == total) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = dict(zip(batch.schema.names, batch.columns))
                before = zip(columns.pop("spans").to_pylist(), columns.pop("items").to_pylist()) if "spans" in columns else None
                texts, rows = [], []
                for text in columns["text"]:
                    text = text.as_py()
                    words = words_of((text or "").encode())
                    spans, items = shared.value.search(words)
                    if before:
                        old_spans, old_items = next(before)
                        spans, items = merged(spans + [(s["start"], s["end"]) for s in old_spans or []]), items | set(old_items or [])
                    n_hit = sum(end - start for start, end in spans)
                    rows.append((len(words), n_hit, [{"start": a, "end": b} for a, b in spans], sorted(items)))
                    texts.append(without_spans(text, spans if n_hit <= max_coverage * len(words) else [(0, len(words))]) if last and n_hit else text)
                columns["text"] = pa.array(texts, columns["text"].type)
                columns |= {n: pa.array(c, t) for n, t, c in zip(added.names, types, zip(*rows) if rows else [()] * len(types))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        if number < total:
            texts = docs.select("text")
            hits = texts.mapInArrow(run, StructType([*texts.schema.fields, *added.fields])).where("n_hit > 0")
            found.append(stored(hits.select(*_text_key(), "spans", "items").dropDuplicates(["text_1", "text_2"]), "benchmark-hits"))
    schema = StructType([*docs.schema.fields, *added.fields])
    if found:
        docs = _with_findings(docs, reduce(DataFrame.unionByName, found))
    return docs.mapInArrow(run, schema)
