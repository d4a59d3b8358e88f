"""Chat formatting with a loss mask.

A declarative template says how a turn is marked, which roles may follow
each other and which roles are learned.  A finite-state machine reads the
turns of a conversation in order and emits text segments, each with its
loss flag.  Control strings inside a text are escaped so that the output
can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id long, segment long, text string, loss boolean, in_order boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the order of roles and the roles whose text is learned."""

    open: str = "<|turn|>"
    head_end: str = "<|text|>"
    close: str = "<|end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    # state -> role -> next state; a role that is missing is out of order.
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "ask", "user": "reply"},
        "ask": {"user": "reply"},
        "reply": {"assistant": "ask"},
    })

    def _controls(self, fill: str) -> re.Pattern[str]:
        """The marks with any number of tildes after their first character, as escaping leaves them."""
        marks = sorted({self.open, self.head_end, self.close}, key=len, reverse=True)
        return re.compile("|".join(f"(?<={re.escape(m[0])}){fill}(?={re.escape(m[1:])})" for m in marks))

    def escape(self, text: str) -> str:
        """Add a tilde inside everything that reads like a mark."""
        return self._controls("~*").sub(lambda m: m[0] + "~", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._controls("~+").sub(lambda m: m[0][1:], text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of all conversations, in order within each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn
    gives three segments: its opening mark with the role, its text and its
    closing mark.  ``in_order`` turns false at the first role that may not
    follow and stays false until the conversation ends; such conversations
    are formatted all the same.  Null roles and texts count as empty,
    repeated turns are turns of their own, and turns without a number come
    first.  The result is partitioned by conversation and sorted, so a
    ``mapInArrow`` right after it sees each conversation in one go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, segment = object(), "start", 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if conv_id != current:
                    current, state, segment = conv_id, "start", 0
                state = template.order.get(state, {}).get(role, "out of order")
                valid = state != "out of order"
                rows += [(conv_id, segment, template.open + template.escape(role) + template.head_end, False, valid),
                         (conv_id, segment + 1, template.escape(text), role in template.learned, valid),
                         (conv_id, segment + 2, template.close, False, valid)]
                segment += 3
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()], strict=True)],
                    ["conv_id", "segment", "text", "loss", "in_order"])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, SEGMENT_SCHEMA))


def read_turns(formatted: str, template: ChatTemplate) -> tuple[list[tuple[str, str]], str]:
    """The complete (role, text) turns at the start of a formatted text, and the rest of it."""
    turns, at = [], 0
    while (end := formatted.find(template.close, at)) >= 0:
        head, text = formatted[at + len(template.open):end].split(template.head_end, 1)
        turns.append((template.unescape(head), template.unescape(text)))
        at = end + len(template.close)
    return turns, formatted[at:]


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and give one row of checksums for each.

    ``segments`` comes straight from ``format_conversations``.  Turns are
    read from the joined text; the learned text is what the loss flags
    cover.  Only one turn is held at a time, however long a conversation is.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, in_order boolean")

    class Digest:
        def __init__(self, conv_id: int | None):
            self.conv_id, self.turns, self.loss_chars, self.chars, self.in_order = conv_id, 0, 0, 0, True
            self.all_turns, self.learned, self.rest = hashlib.sha256(), hashlib.sha256(), ""

        def add(self, text: str, loss: bool, in_order: bool) -> None:
            self.chars += len(text)
            self.in_order &= in_order
            if loss:
                learned = template.unescape(text)
                self.loss_chars += len(learned)
                self.learned.update(learned.encode())
            turns, self.rest = read_turns(self.rest + text, template)
            for role, said in turns:
                self.turns += 1
                self.all_turns.update(f"{role}\n{said}\n".encode())

        def row(self) -> tuple:
            return (self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars,
                    self.in_order)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              [part.split()[0] for part in schema.split(", ")])

        current = None
        for batch in batches:
            done = []
            for conv_id, _, text, loss, in_order in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Digest(conv_id)
                current.add(text, loss, in_order)
            if done:
                yield as_batch(done)
        if current is not None:
            yield as_batch([current.row()])

    return segments.mapInArrow(digest, schema)
