"""Find stretches of a text that repeat the same words again and again.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, repeated at least four times. Every word of a run therefore occurs at
least four times, and that splits a text: a word that is rarer within its
segment belongs to no run, so the segment falls apart there. The parts are
counted anew, in which more words are rare, until none is. In ordinary prose
little survives. The surviving segments are scanned lag by lag.

A scan for one lag looks at every lag-th word only, since any run holds four of
those, all equal. So the scan of a segment of n words takes about n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelcluster.llm.words import BYTE_CODES, Words, hash_words, mix64, slices, split_words

LEAST_REPEATS = 4
LEAST_WORDS = 6
# A hard case could lose one word per round; what is left then is scanned as it is.
SPLIT_ROUNDS = 40
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _cut(places: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of neighbouring places of one segment begin, and how long they are."""
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (np.diff(segment) != 0)])) if len(places) else places
    return begins, np.diff(np.append(begins, len(places)))


def _segments(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every segment that may hold a run."""
    places, segment = np.arange(len(hashes)), text_of
    starts, sizes = [], []
    for _ in range(SPLIT_ROUNDS):
        if not len(places):
            break
        begins, lengths = _cut(places, segment)
        long = np.repeat(lengths >= LEAST_WORDS, lengths)
        part = np.repeat(np.arange(len(begins)), lengths)
        _, which, counts = np.unique(mix64(hashes[places] + part.astype(np.uint64) * _ODD), return_inverse=True, return_counts=True)
        # In a segment this short only one repeated word makes a run.
        needed = np.where(lengths < 2 * LEAST_REPEATS, LEAST_WORDS, LEAST_REPEATS)
        stays = long & (counts[which] >= needed[part])
        stable = np.logical_and.reduceat(stays, begins)
        starts.append(places[begins[stable]])
        sizes.append(lengths[stable])
        again = stays & ~stable[part]
        places, segment = places[again], part[again]
    begins, lengths = _cut(places, segment)
    return np.concatenate([*starts, places[begins]]).astype(np.int64), np.concatenate([*sizes, lengths]).astype(np.int64)


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays agree."""
    at, step = 0, 64
    while at < len(a):
        unlike = a[at : at + step] != b[at : at + step]
        if unlike.any():
            return at + int(unlike.argmax())
        at, step = at + step, 4 * step
    return len(a)


def _scan(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(first word, length, period)`` within the segments."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    # The end of the longest run so far that covers a word.
    reach = np.zeros(len(hashes) + 1, dtype=np.int64)
    found = []
    lag = 1
    while True:
        open_ = int(np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_REPEATS * lag), side="right"))
        if not open_:
            return found
        samples = (sizes[:open_] - 1) // lag - (LEAST_REPEATS - 2)
        owner = np.repeat(np.arange(open_), samples)
        at = starts[owner] + lag * (np.arange(len(owner)) - np.repeat(np.cumsum(samples) - samples, samples))
        for step in range(1, LEAST_REPEATS):
            equal = hashes[at] == hashes[at + step * lag]
            at, owner = at[equal], owner[equal]
        # Within a run of a smaller period, this lag is only a multiple of it.
        fresh = reach[at] <= at + (LEAST_REPEATS - 1) * lag
        for place, k in zip(at[fresh].tolist(), owner[fresh].tolist()):
            if reach[place] > place + (LEAST_REPEATS - 1) * lag:
                continue
            low, high = int(starts[k]), int(starts[k] + sizes[k])
            after = _same(hashes[place : high - lag], hashes[place + lag : high])
            if after <= (LEAST_REPEATS - 2) * lag:
                # The equal words do not all belong to one stretch.
                continue
            before = _same(hashes[low:place][::-1], hashes[low + lag : place + lag][::-1])
            start, stop = place - before, place + after + lag
            if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                found.append((start, stop - start, lag))
                np.maximum(reach[start:stop], stop, out=reach[start:stop])
        lag += 1


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text with one space between them."""
    last = np.full(len(words.first) - 1, -1, dtype=np.int64)
    places = np.flatnonzero(kept)
    text_of = np.searchsorted(words.first, places, side="right") - 1
    last[text_of] = places
    steps = np.zeros(len(words.data) + 2, dtype=np.int8)
    # White space follows every word but the last of a text.
    np.add.at(steps, words.starts[places], 1)
    follows = words.ends[places] + (last[text_of] != places)
    np.add.at(steps, follows, -1)
    inside = np.cumsum(steps[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.ends[places[last[text_of] != places]]] = ord(" ")
    sizes = np.bincount(text_of, weights=follows - words.starts[places], minlength=len(last)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(last), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes()))


def _find(batches):
    for whole in batches:
        for batch in slices(whole):
            words = split_words(batch.column(1))
            hashes = hash_words(words, BYTE_CODES)
            counts = np.diff(words.first)
            runs = np.array(_scan(hashes, *_segments(hashes, np.repeat(np.arange(len(counts)), counts))), dtype=np.int64).reshape(-1, 3)
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            repeats = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            text_of = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            offsets = np.searchsorted(text_of, np.arange(len(counts) + 1))
            fields = [runs[:, 0] - words.first[text_of], runs[:, 1], runs[:, 2]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_RUN))),
                    _joined(words, np.cumsum(repeats[:-1]) == 0).cast(pa.string()),
                ],
                names=["id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all runs of every text, and the text without the repeats.

    Returns one row per input row: ``key``, ``n_words``, ``runs`` (an array of
    ``start`` (word number from 0), ``length`` and smallest ``period``, by
    start and period) and ``collapsed``. A run repeats its words at least four
    times, is at least six words long and as long as it can be. ``collapsed``
    holds the words outside runs and the first period of each run, unless
    another run repeats it, with one space between words. A null text has no
    words. Rows with the same key, or none, stay rows of their own. Other
    columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _find, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", key)


def most_repeated(runs: Column) -> Column:
    """The run with the most repeats, the first of equals; null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row per text from ``periodic_runs``: its most repeated run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most_repeated(F.col("runs"))).select(
        *(c for c in found.columns if c not in ("runs", "collapsed")), F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
