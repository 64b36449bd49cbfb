"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kernelcluster.llm.words import hash_words, mix64, seeds64, split_words

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text, A-Z lower-cased.

    A text with fewer than ``width`` words has its whole word sequence as
    its only shingle; a text without words, or null, has none.
    """
    words = split_words(texts)
    hashes = hash_words(words)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], shingles)
    stop = np.repeat(words.first[1:], shingles)
    total = np.zeros(at[-1], dtype=np.uint64)
    for j, factor in enumerate(seeds64(width, 2) | np.uint64(1)):
        place = start + j
        there = place < stop
        total[there] += hashes[place[there]] * factor
    total = mix64(total)
    return [np.unique(total[a:b]) for a, b in zip(at[:-1], at[1:])]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted sets have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
