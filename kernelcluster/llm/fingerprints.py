"""Document fingerprints that tell how two versions of a text differ.

A text is a bag of paragraph pieces: every line is one paragraph, and a long
one is cut where its own bytes say so, which keeps the cuts in place when text
elsewhere changes. The digests of the pieces go into an invertible Bloom lookup
table: each digest is added to three cells that hold a count, a sum of digests
and a sum of check values. The difference of two tables holds only what the
texts do not share. Peeling cells with a single digest left recovers those
digests one by one. A small table, the fingerprint, is enough for versions
with few changes; when peeling gets stuck, the pair is tried again with larger
tables until it succeeds.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kernelcluster.llm.words import BYTE_CODES, Words, hash_words, mix64, seeds64, slices, text_bytes

HASHES = 3
# Cells in each of the three parts of a fingerprint.
CELLS = 8
GROWTH = 8
# A paragraph is cut after one byte in so many.
PIECE_BYTES = 20
LONGEST_BYTES = 96

_PLACES = seeds64(HASHES, 4)
_CHECK = seeds64(1, 5)[0]


class Bags(NamedTuple):
    """The piece digests of a batch of texts; text i has ``digests[first[i]:first[i + 1]]``."""

    digests: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def piece_digests(texts: pa.Array) -> Bags:
    """Digests of the paragraph pieces of each text; the n-th copy of a piece has its own digest."""
    data, at = text_bytes(texts)
    last_four = data.astype(np.uint32)
    for back in (1, 2, 3):
        last_four[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:] = (last_four * np.uint32(0x9E3779B1) >> np.uint32(16)) % PIECE_BYTES == 0
    for ahead in (1, 2, 3):
        # These cuts would depend on the text before.
        early = at[:-1] + ahead
        cut[early[early < at[1:]]] = False
    cut[1:] |= data == ord("\n")
    cut[at] = True
    edges = np.flatnonzero(cut)
    # A long stretch without a cut, such as one repeated word, is cut at even distances from its start.
    more = np.diff(edges) // LONGEST_BYTES
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    cut[np.repeat(edges[:-1], more) + step * LONGEST_BYTES] = True
    edges = np.flatnonzero(cut)
    digests = hash_words(Words(data, edges[:-1], edges[1:], at), BYTE_CODES)
    bags = Bags(digests, np.searchsorted(edges, at))
    # Number the copies of a piece within its text.
    key = mix64(digests + bags.owners().astype(np.uint64) * _CHECK)
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    place = np.arange(len(key))
    copy = np.empty(len(key), dtype=np.uint64)
    copy[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return Bags(mix64(digests + copy), bags.first)


def _cells(digests: np.ndarray, table: np.ndarray, cells: int) -> np.ndarray:
    """The cell of every digest in each part of its table."""
    spread = (mix64(digests[None, :] ^ _PLACES[:, None]) >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)
    return spread.astype(np.int64) + np.arange(HASHES)[:, None] * cells + table * (HASHES * cells)


class Tables:
    """Invertible Bloom lookup tables of equal size for many texts or pairs."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.count = np.zeros(n * HASHES * cells, dtype=np.int64)
        self.digest = np.zeros(len(self.count), dtype=np.uint64)
        self.check = np.zeros(len(self.count), dtype=np.uint64)

    def add(self, digests: np.ndarray, table: np.ndarray, sign) -> None:
        """Add (sign 1) or subtract (sign -1) digests."""
        factor = np.full(len(digests), sign, dtype=np.int64)
        signed = digests * factor.view(np.uint64)
        checks = mix64(digests ^ _CHECK) * factor.view(np.uint64)
        for cell in _cells(digests, table, self.cells):
            np.add.at(self.count, cell, factor)
            np.add.at(self.digest, cell, signed)
            np.add.at(self.check, cell, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover digests: ``(digests, their table, their sign, tables that are not empty at the end)``."""
        found = []
        look = np.flatnonzero(np.abs(self.count) == 1)
        while len(look):
            sign = self.count[look]
            digests = self.digest[look] * sign.astype(np.uint64)
            pure = self.check[look] == mix64(digests ^ _CHECK) * sign.astype(np.uint64)
            look, sign, digests = look[pure], sign[pure], digests[pure]
            table = look // (HASHES * self.cells)
            cells = _cells(digests, table, self.cells)
            alone = np.zeros(len(self.count), dtype=bool)
            alone[look] = True
            # A digest that is alone in several cells is taken from the first of them.
            part = look // self.cells % HASHES
            again = (alone[cells] & (np.arange(HASHES)[:, None] < part)).any(axis=0)
            digests, table, sign, cells = digests[~again], table[~again], sign[~again], cells[:, ~again]
            self.add(digests, table, -sign)
            found.append((digests, table, sign))
            alone[:] = False
            alone[cells[np.abs(self.count[cells]) == 1]] = True
            look = np.flatnonzero(alone)
        left = (self.count != 0) | (self.digest != 0)
        stuck = np.flatnonzero(left.reshape(-1, HASHES * self.cells).any(axis=1))
        if not found:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), stuck
        return *(np.concatenate(x) for x in zip(*found)), stuck

    def strings(self) -> list[str]:
        """Each table as text: the counts, digest sums and check sums of its cells."""
        width = HASHES * self.cells
        raw = np.concatenate(
            [
                self.count.astype("<i4").view(np.uint8).reshape(-1, 4 * width),
                self.digest.astype("<u8").view(np.uint8).reshape(-1, 8 * width),
                self.check.astype("<u4").view(np.uint8).reshape(-1, 4 * width),
            ],
            axis=1,
        )
        return [base64.b64encode(x).decode() for x in raw]


def fingerprints(bags: Bags) -> list[str]:
    """The fixed-size table of every text."""
    tables = Tables(len(bags.first) - 1, CELLS)
    tables.add(bags.digests, bags.owners(), 1)
    return tables.strings()


def differences(a: Bags, b: Bags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What only one text of each pair has: ``(digests, pair, sign)``, sign 1 for ``a`` and -1 for ``b``."""
    sizes = np.diff(a.first), np.diff(b.first)
    pairs, cells, found = np.arange(len(sizes[0])), CELLS, []
    while len(pairs):
        number = np.full(len(sizes[0]), -1)
        number[pairs] = np.arange(len(pairs))
        tables = Tables(len(pairs), cells)
        for bag, sign in ((a, 1), (b, -1)):
            table = number[bag.owners()]
            tables.add(bag.digests[table >= 0], table[table >= 0], sign)
        digests, table, sign, stuck = tables.peel()
        done = ~np.isin(table, stuck)
        found.append((digests[done], pairs[table[done]], sign[done]))
        pairs, cells = pairs[stuck], cells * GROWTH
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def likeness(a: Bags, b: Bags) -> np.ndarray:
    """The share of pieces that two texts have in common, from 0 to 1; two empty texts are alike."""
    _, pair, sign = differences(a, b)
    n = len(a.first) - 1
    only_a, only_b = np.bincount(pair[sign > 0], minlength=n), np.bincount(pair[sign < 0], minlength=n)
    union = np.diff(a.first) + only_b
    return np.where(union > 0, (np.diff(a.first) - only_a) / np.maximum(union, 1), 1.0)


def _others(rows: DataFrame, names: list[str]) -> list[T.StructField]:
    """The columns with none of these names; Spark ignores case."""
    taken = {n.lower() for n in names}
    return [f for f in rows.schema.fields if f.name.lower() not in taken]


def compare_texts(rows: DataFrame, text: str, likenesses: dict[str, str], prints: dict[str, str]) -> DataFrame:
    """Fingerprint the texts of each row and compare ``text`` with others.

    ``prints`` maps new string columns to the text columns they fingerprint,
    ``likenesses`` maps new double columns to the text column that ``text``
    is compared with. All text columns are dropped, the others stay, but for
    those that have the name of a new one. A null text counts as empty; equal
    texts have equal fingerprints.
    """
    texts = dict.fromkeys([text, *likenesses.values(), *prints.values()])
    stay = _others(rows, [*texts, *likenesses, *prints])
    schema = T.StructType([*stay, *(T.StructField(c, T.StringType()) for c in prints),
                           *(T.StructField(c, T.DoubleType()) for c in likenesses)])

    def work(batches):
        for whole in batches:
            for batch in slices(whole, text):
                bags = {c: piece_digests(batch.column(c)) for c in texts}
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(f.name) for f in stay),
                        *(pa.array(fingerprints(bags[c]), pa.string()) for c in prints.values()),
                        *(pa.array(likeness(bags[text], bags[c])) for c in likenesses.values()),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(work, schema)


def changed_pieces(rows: DataFrame, old: str, new: str) -> DataFrame:
    """The digests of paragraph pieces that a new version removed and added.

    Keeps the columns other than the two texts and adds ``removed`` and
    ``added``, arrays of 64-bit digests, in place of columns with these names.
    A null text counts as empty.
    """
    stay = _others(rows, [old, new, "removed", "added"])
    lists = T.ArrayType(T.LongType())
    schema = T.StructType([*stay, T.StructField("removed", lists), T.StructField("added", lists)])

    def work(batches):
        for whole in batches:
            for batch in slices(whole, old):
                digests, pair, sign = differences(piece_digests(batch.column(old)), piece_digests(batch.column(new)))
                sides = []
                for side in (1, -1):
                    order = np.flatnonzero(sign == side)
                    order = order[np.argsort(pair[order], kind="stable")]
                    ends = np.searchsorted(pair[order], np.arange(len(batch) + 1))
                    sides.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests[order].view(np.int64))))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in stay), *sides], names=schema.names)

    return rows.mapInArrow(work, schema)
