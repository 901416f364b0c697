"""Chat turns as training examples: every reply, with all turns before it as context.

A conversation is written once, turn by turn. The example of a reply is the
prefix of that text which ends with the reply, and only the reply's own text
is trained on. ``examples`` writes these prefixes out, part by part.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = re.compile(r"<\|([^|]*)\|>(.*?)</s>", re.S)
# Strings that control chat models. Inside a text a backslash after the first
# character breaks them; a string that has backslashes there gets one more.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
TRAINED_ROLE = "assistant"
# Characters of one part of an example, unless a turn is longer.
PART = 1 << 20
# Bytes of a conversation that are held in memory.
HELD = 16 << 20


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and stops in it."""
    head, body = f"<|{quote(role or '', safe='')}|>", escape(text or "")
    return f"{head}{body}</s>", len(head), len(head) + len(body)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, at = object(), 0
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != current:
                current, at, turn = conv_id, 0, 0
            formatted, start, stop = format_turn(role, text)
            trained = role == TRAINED_ROLE
            rows.append((conv_id, turn, formatted, at, at + start if trained else None, at + stop if trained else None))
            at += len(formatted)
            turn += 1
        kinds = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 3]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["conv_id", "position", "formatted", "start", "loss_start", "loss_stop"],
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted turns of ``conv_id, turn, role, text``, in order within each conversation.

    ``formatted`` is the turn in the template and ``start`` its place in the
    conversation's text. A reply's row is also an example: its text is the
    conversation up to the end of this row, and the loss mask covers the
    characters from ``loss_start`` to ``loss_stop``; other rows have null
    there. Rows of one turn number are ordered by role and text. Null texts
    and roles count as empty. Rows without a conversation id form one of
    their own. Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*(F.col(c) for c in order)).withColumn("conv_id", F.col("conv_id").cast("long"))
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(
            _format,
            "conv_id long, position long, formatted string, start long, loss_start long, loss_stop long",
        )
    )


def _example_rows(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[tuple]:
    text, current, lengths, waiting = None, None, [], None

    def example(position: int, start: int | None, stop: int | None) -> Iterator[tuple]:
        text.seek(0)
        for k, length in enumerate(lengths):
            yield current, position, k, text.read(length), start, stop
        text.seek(0, 2)

    names = ("conv_id", "position", "formatted", "loss_start", "loss_stop")
    for batch in batches:
        for conv_id, position, formatted, a, b in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if text is None or conv_id != current:
                if waiting is not None:
                    yield from example(waiting, None, None)
                if text is not None:
                    text.close()
                # Long conversations go to a temporary file.
                text = tempfile.SpooledTemporaryFile(HELD, "w+", encoding="utf-8", newline="")
                current, lengths = conv_id, []
            text.write(formatted)
            if lengths and lengths[-1] + len(formatted) <= part:
                lengths[-1] += len(formatted)
            else:
                lengths.append(len(formatted))
            waiting = position
            if a is not None:
                yield from example(position, a, b)
                waiting = None
    if waiting is not None:
        yield from example(waiting, None, None)


def _expand(batches: Iterator[pa.RecordBatch], part: int = PART) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "example", "part", "text", "loss_start", "loss_stop"])

    for row in _example_rows(batches, part):
        rows.append(row)
        held += len(row[3])
        if held >= part:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def examples(formatted: DataFrame) -> DataFrame:
    """Examples with their whole text: ``conv_id, example, part, text, loss_start, loss_stop``.

    Long examples come in parts of whole turns; the loss mask counts from the
    start of the first part. Turns after the last reply make a last row set
    without a loss mask, which holds the whole conversation. The rows of a
    conversation are together and in order.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            lambda batches: _expand(batches),
            "conv_id long, example long, part long, text string, loss_start long, loss_stop long",
        )
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows, current, loss = [], None, None
    turns, n_turns, at, loss_chars, chars = None, 0, 0, 0, 0

    def finish() -> None:
        if loss is not None:
            rows.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    for batch in batches:
        columns = ("conv_id", "part", "text", "loss_start", "loss_stop")
        for conv_id, part, text, a, b in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
            if loss is None or conv_id != current:
                finish()
                current, loss, loss_chars, chars = conv_id, hashlib.sha256(), 0, 0
            if part == 0:  # the last example holds all turns
                turns, n_turns, at = hashlib.sha256(), 0, 0
            for role, body in TURN.findall(text):
                turns.update(f"{unquote(role)}\n{unescape(body)}\n".encode())
                n_turns += 1
            if a is not None:
                trained = unescape(text[max(a - at, 0) : max(b - at, 0)])
                loss_chars += len(trained)
                loss.update(trained.encode())
                chars += len(text)
            at += len(text)
    finish()
    arrays = [pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [[]] * 6, kinds, strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, names=names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its examples.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` covers all text under the loss masks, and
    ``formatted_chars`` counts the text of all examples of replies.
    """
    return examples(formatted).mapInArrow(
        _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
