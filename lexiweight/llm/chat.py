"""Chat formatting: conversations become marked-up text with a training-loss flag per segment.

A ``Template`` declares how a turn is marked, which roles a model learns to
write, and which role may follow which: a finite-state machine whose state is
the role of the last turn. Control strings inside a text are broken up by
backslashes, so that the formatted text can be read back exactly.

Turns of a conversation are sorted and streamed, so a conversation of any length
needs little memory.

Defined cases: a null text or role is formatted as an empty one; turns are ordered
by number, null first, then role and text, and repeated rows stay; turns in a
wrong order are formatted all the same and counted as ``n_misplaced``; rows with a
null ``conv_id`` form one conversation; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``start`` role ``middle`` text ``end``.

    Each of the three marks has two characters at least and no backslash.
    """

    start: str = "### "
    middle: str = ": "
    end: str = "</turn>\n"
    learned: frozenset = frozenset({"assistant"})
    # The roles that may follow each role; None stands for the beginning.
    follows: dict = field(
        default_factory=lambda: {
            None: {"system", "user"},
            "system": {"user"},
            "user": {"assistant"},
            "assistant": {"user"},
        }
    )

    def __post_init__(self):
        for mark in (self.start, self.middle, self.end):
            if len(mark) < 2 or "\\" in mark:
                raise ValueError(f"a mark needs two characters and no backslash, not {mark!r}")


def escape(text: str, marks: tuple[str, ...]) -> str:
    """Double each backslash and put one behind the first character of every mark, so that none remains whole."""
    text = text.replace("\\", "\\\\")
    for mark in marks:
        mark = mark.strip() or mark
        text = re.sub(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})", lambda first: first[0] + "\\", text)
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


SEGMENT_SCHEMA = "conv_id bigint, turn_no bigint, segment_no int, text string, loss boolean, misplaced boolean"
CONVERSATION_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_misplaced bigint"
)


def _segments(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, turn_no, state = object(), 0, None
        for batch in batches:
            out: list[tuple] = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != conversation:
                    conversation, turn_no, state = conv_id, 0, None
                misplaced = role not in template.follows.get(state, ())
                # No role holds the middle mark, so the first one ends the role.
                opening = template.start + escape(role, (template.start, template.end, template.middle)) + template.middle
                loss = role in template.learned
                for k, (part, learned) in enumerate(((opening, False), (escape(text, (template.start, template.end)), loss), (template.end, False))):
                    out.append((conv_id, turn_no, k, part, learned, misplaced))
                state, turn_no = role, turn_no + 1
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
                names = ["conv_id", "turn_no", "segment_no", "text", "loss", "misplaced"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    return run


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """The text segments of every conversation, in order within each partition: ``SEGMENT_SCHEMA``."""
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_segments(template), SEGMENT_SCHEMA)


class _Reader:
    """Reads one conversation back from its segments and sums it up."""

    def __init__(self, conv_id, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.misplaced = 0
        self.waiting: list[str] = []

    def add(self, text: str, loss: bool, misplaced: bool) -> None:
        self.chars += len(text)
        self.waiting.append(text)
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        if text.endswith(self.template.end):
            self._turn("".join(self.waiting))
            self.misplaced += misplaced
            self.waiting = []

    def _turn(self, formatted: str) -> None:
        inner = formatted.removeprefix(self.template.start).removesuffix(self.template.end)
        role, _, text = inner.partition(self.template.middle)
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.n_turns += 1

    def row(self) -> tuple:
        found = self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.misplaced
        return (self.conv_id, self.n_turns, *found)


def _conversations(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        names = [column.split()[0] for column in CONVERSATION_SCHEMA.split(", ")]
        as_batch = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        reader = None
        for batch in batches:
            done = []
            for conv_id, text, loss, misplaced in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or conv_id != reader.conv_id:
                    if reader is not None:
                        done.append(reader.row())
                    reader = _Reader(conv_id, template)
                reader.add(text, loss, misplaced)
            if done:
                yield as_batch(done)
        if reader is not None:
            yield as_batch([reader.row()])

    return run


def summarize_formatted(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read conversations back from :func:`format_conversations`: one row each, ``CONVERSATION_SCHEMA``.

    Segments must come in order within their partitions, as they are returned there.
    """
    return segments.select("conv_id", "text", "loss", "misplaced").mapInArrow(_conversations(template), CONVERSATION_SCHEMA)
