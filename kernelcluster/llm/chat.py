r"""Format conversations for training and mark the text that counts for the loss.

A turn becomes ``<turn:role>text</turn>`` and a line feed. Inside a role or a
text every ``\``, ``<`` and ``>`` gets a backslash in front of it, so text never
looks like a control string, and removing the backslashes restores it.

A whole Arrow batch of turns is assembled at once: the lengths of all segments
give their offsets in the output, and headers, texts and ends are scattered
into one buffer.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.llm.words import text_bytes

TRAINED_ROLE = "assistant"

_ESCAPED = np.zeros(256, dtype=bool)
_ESCAPED[[ord(c) for c in "\\<>"]] = True
_OPEN, _MIDDLE, _CLOSE = b"<turn:", b">", b"</turn>\n"
_PART = r"(?:[^\\<>]|\\.)*+"
_TURN = re.compile(rf"<turn:({_PART})>({_PART})</turn>\n", re.S)
_FORMATTED = "conv_id long, part int, formatted string, loss_start array<int>, loss_stop array<int>"
_CHECKED = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _escape(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a backslash before every control character, and the offset of each text."""
    data, at = text_bytes(texts)
    marked = _ESCAPED[data]
    place = np.arange(len(data)) + np.cumsum(marked)
    out = np.full(len(data) + int(marked.sum()), ord("\\"), dtype=np.uint8)
    out[place] = data
    return out, at + np.concatenate([[0], np.cumsum(marked)])[at]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one byte buffer: ``(buffer, turn offsets, text starts, text ends)``."""
    segments = []
    for fixed, column in ((_OPEN, roles), (_MIDDLE, texts), (_CLOSE, None)):
        segments.append((np.tile(np.frombuffer(fixed, np.uint8), len(roles)), np.arange(len(roles) + 1) * len(fixed)))
        if column is not None:
            segments.append(_escape(column))
    lengths = np.stack([np.diff(at) for _, at in segments], axis=1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    buffer = np.empty(int(lengths.sum()), dtype=np.uint8)
    for (data, at), start in zip(segments, starts.T):
        buffer[np.arange(len(data)) + np.repeat(start - at[:-1], np.diff(at))] = data
    return buffer, np.append(starts[:, 0], len(buffer)), starts[:, 3], ends[:, 3]


def _format(batches):
    last, part = None, 0
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column(0).to_numpy(zero_copy_only=False)
        buffer, turns, starts, ends = assemble(batch.column(1), batch.column(2))
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        parts = np.zeros(len(first), np.int32)
        # A conversation that began in the batch before goes on in another part.
        parts[0] = part + 1 if conv[0] == last else 0
        last, part = conv[-1], parts[-1]
        edges = np.append(first, len(conv))
        # Masks count code points, which UTF-8 continues in bytes of the form 10xxxxxx.
        chars = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
        base = np.repeat(chars[turns[first]], np.diff(edges))
        trained = batch.column(1).fill_null("").to_numpy(zero_copy_only=False) == TRAINED_ROLE
        spans = np.concatenate([[0], np.cumsum(trained)])[edges].astype(np.int32)
        text = pa.Array.from_buffers(
            pa.large_string(), len(first), [None, pa.py_buffer(turns[edges].astype(np.int64)), pa.py_buffer(buffer)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(conv[first]), pa.array(parts), text.cast(pa.string()),
                *(pa.ListArray.from_arrays(pa.array(spans), pa.array((chars[x] - base)[trained].astype(np.int32)))
                  for x in (starts, ends)),
            ],
            names=["conv_id", "part", "formatted", "loss_start", "loss_stop"],
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation with its turns in order.

    Returns ``conv_id``, ``part``, ``formatted`` and the loss mask, the code
    point spans ``loss_start`` to ``loss_stop`` of all assistant texts. A very
    long conversation has several parts, which follow each other; no part
    cuts a turn. Null roles and texts count as empty. Turns with equal or
    null numbers are ordered by role and text, null numbers first; repeated
    turns all stay. Rows without a ``conv_id`` belong to no conversation and are
    left out. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are
    ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").where("conv_id is not null")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(_format, _FORMATTED)


def unescape(text: str) -> str:
    """The text or role as it was before formatting."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, or part of one."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def _check(batches):
    state = None

    def result():
        conv, turns, said, loss, trained, chars = state
        row = [conv, turns, said.hexdigest(), loss, trained.hexdigest(), chars]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[c.split()[0] for c in _CHECKED.split(", ")])

    for batch in batches:
        for conv, part, text, starts, stops in zip(*(c.to_pylist() for c in batch.columns)):
            if part == 0:
                if state:
                    yield result()
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(text):
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
            for a, b in zip(starts, stops):
                said = unescape(text[a:b])
                state[3] += len(said)
                state[4].update(said.encode())
            state[5] += len(text)
    if state:
        yield result()


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the result of ``format_conversations`` and digest what it holds, per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of every
    turn, ``loss_sha256`` the unescaped text under the loss mask. The rows may
    come in any order.
    """
    formatted = formatted.select([c.split()[0] for c in _FORMATTED.split(", ")])
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_check, _CHECKED)
