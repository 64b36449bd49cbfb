"""Words of Arrow text batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so the work
is done on the Arrow buffers without making a Python string per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Java and Python regular expression for one word.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
SPACES = " \t\n\x0b\f\r"

SLICE_BYTES = 1 << 20
_HASH_WORDS = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds64(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudorandom 64-bit numbers."""
    step = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(step + np.uint64(seed))


def pack_hashes(hashes: np.ndarray, size: int) -> bytes:
    """The upper ``size`` bytes of every 64-bit hash."""
    return hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, 8 - size :].tobytes()


def unpack_hashes(data: bytes, size: int) -> np.ndarray:
    """Undo ``pack_hashes``; the lower bytes are zero."""
    out = np.zeros((len(data) // size, 8), dtype=np.uint8)
    out[:, 8 - size :] = np.frombuffer(data, dtype=np.uint8).reshape(-1, size)
    return out.reshape(-1).view(np.uint64)


BYTE_CODES = seeds64(256, 1) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
LOWER_CODES = BYTE_CODES[_LOWER]
_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of a fixed odd multiplier."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1024), 0xD1342543DE82EF95, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


class Words(NamedTuple):
    """Byte spans of all words of a batch; text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, dtype=kind, count=len(texts) + 1, offset=texts.offset * np.dtype(kind).itemsize)
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][inside[at[:-1]]]
    begins[edges] = True
    starts = np.flatnonzero(begins)
    stop = ~inside
    stop[at] = True
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    return Words(data, starts, ends, np.searchsorted(starts, at))


def hash_words(words: Words, codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """A 64-bit hash of every word; the default codes make A-Z equal to a-z."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    for a in range(0, len(out), _HASH_WORDS):
        starts, ends = words.starts[a : a + _HASH_WORDS], words.ends[a : a + _HASH_WORDS]
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        values = codes[words.data[np.repeat(starts, sizes) + place]]
        values *= _powers(int(sizes.max()))[place]
        out[a : a + _HASH_WORDS] = np.add.reduceat(values, first)
    return mix64(out)


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES):
    """Cut a batch into runs of rows with about ``most`` bytes of text, so that memory stays bounded."""
    column = batch.column(batch.schema.get_field_index(text))
    _, at = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop
    # A worker lives longer than a task, and would keep what Arrow has freed.
    pa.default_memory_pool().release_unused()


def text_between(words: Words, text: int, start: int, stop: int) -> str:
    """The part of a text that holds its words ``start`` to ``stop``, with the white space between them."""
    a, b = words.first[text] + start, words.first[text] + stop
    return words.data[words.starts[a] : words.ends[b - 1]].tobytes().decode() if b > a else ""
