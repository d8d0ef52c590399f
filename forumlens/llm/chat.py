"""Format conversations for training: one marked-up text per conversation, with a loss mask.

A turn's content is a list of typed parts. A visitor flattens them in order: text is escaped,
and an image, audio or document part becomes a numbered placeholder with a record of the
attachment and of the tokens that the model will put in its place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

#: Strings that chat templates give a meaning, with any number of backslashes after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)

PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024


def escape(text: str) -> str:
    """Break up control strings with one more backslash than they already hold; ``unescape`` undoes it."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Flattens the parts of one conversation, numbering its attachments."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        """The part as text. An unknown or missing type with text counts as text, without text as nothing."""
        return getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        across, down = (max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height"))
        return self._attach(part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, max(1, part["pages"] or 0) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> str:
        placeholder = f"<|{part['type']}:{len(self.attachments)}|>"
        self.attachments.append({"placeholder": placeholder, "uri": part["uri"], "tokens": tokens})
        return placeholder


def format_turns(turns: list[dict], trained_role: str) -> dict:
    """The marked-up text, the code point ranges that bear loss, and the attachments."""
    visitor, pieces, length, loss = PartVisitor(), [], 0, []
    for turn in turns:
        head = f"<|turn|>{escape(turn['role'] or '')}<|says|>"
        body = "".join(map(visitor.visit, turn["parts"] or []))
        if turn["role"] == trained_role:
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        pieces += (head, body, "<|end|>")
        length += len(head) + len(body) + len("<|end|>")
    return {"formatted": "".join(pieces), "loss_spans": loss, "attachments": visitor.attachments,
            "expanded_tokens": sum(a["tokens"] for a in visitor.attachments)}


def _map_rows(df: DataFrame, function, columns: str) -> DataFrame:
    """Add the columns that ``function`` returns for each value of the last column, which it replaces."""
    schema = StructType.fromDDL(f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": r.pop("conv_id"), **function(**r)} for r in batch.to_pylist()], schema=arrow)

    return df.mapInArrow(run, schema)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: ``formatted``, ``loss_spans``, ``attachments`` and ``expanded_tokens``.

    ``turns`` has conv_id, turn, role and either ``parts`` (an array of PART) or ``text``. Turns are ordered by
    ``turn``, nulls first, then by role and content; repeated rows stay. Null texts and roles count as empty; rows
    with a null conv_id form one conversation. A conversation is one output row, so it has to fit in one task.
    """
    if "parts" in turns.columns:
        parts = F.col("parts").cast(f"array<{PART}>")
    else:
        parts = F.from_json(F.lit('[{"type":"text"}]'), f"array<{PART}>")
        parts = F.transform(parts, lambda part: part.withField("text", F.col("text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", parts.alias("parts")))).alias("turns"))
    return _map_rows(grouped, lambda turns: format_turns(turns, trained_role),
                     "formatted string, loss_spans array<struct<start:long,end:long>>, "
                     "attachments array<struct<placeholder:string,uri:string,tokens:long>>, expanded_tokens long")


def read_back(formatted: str, loss_spans: list[dict]) -> dict:
    """The turns and the loss-bearing texts that a formatted conversation holds."""
    return {"turns": [{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(formatted)],
            "trained": [unescape(formatted[s["start"]:s["end"]]) for s in loss_spans], "formatted_chars": len(formatted)}


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``trained`` texts per conv_id, from the output of ``format_conversations``."""
    return _map_rows(formatted.select("conv_id", "formatted", "loss_spans"), read_back,
                     "turns array<struct<role:string,text:string>>, trained array<string>, formatted_chars long")
