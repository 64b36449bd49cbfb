"""Pack documents into fixed-length training sequences by best fit, under conflicts.

Documents longer than a sequence are cut into full sequences and a rest. The
documents are dealt to groups of bounded size, which pack independently. Inside
a group the longest comes first and goes to the fullest bin that it fits in and
does not conflict with. A bin remembers its sources and duplicate clusters in
bitmaps: it takes no two documents of one cluster, and at most ``PER_SOURCE`` of
one source, or somewhat more than an even share where a source has so many short
documents that sequences would stay empty otherwise. Bins are kept in the order of their free space, so the search starts
at the tightest fit and moves on to the next larger one on a conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.words import SPACES, split_words, text_between
from kernelcluster.sources.tables import read_table

SEQUENCE_WORDS = 2048
PER_SOURCE = 8
GROUP_DOCUMENTS = 4096
# A source may have this many times its even share of documents in a bin.
_SLACK = 1.25

_SCHEMA = (
    "sequence long, place int, start long, doc_id long, source string, first_word long, n_words long, text string")


def source_limits(lengths: list[int], sources: list[int], capacity: int, per_source: int = PER_SOURCE) -> list[int]:
    """How many documents of each source a bin may take."""
    bins = max(1, -(-sum(lengths) // capacity))
    return np.maximum(per_source, np.ceil(_SLACK * np.bincount(np.array(sources, np.int64)) / bins)).astype(int).tolist()


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int = PER_SOURCE) -> list[int]:
    """The bin of every item; lengths are at most ``capacity``. Longer items are placed first."""
    free: list[tuple[int, int]] = []
    # One bit per cluster; per source as many bits as it may have documents, filled from below.
    in_cluster, in_source = [], []
    bins = [0] * len(lengths)
    limits = source_limits(lengths, sources, capacity, per_source)
    shifts = [0, *accumulate(limits)]
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        cluster, shift, full = 1 << clusters[item], shifts[sources[item]], (1 << limits[sources[item]]) - 1
        at = bisect_left(free, (lengths[item], -1))
        while at < len(free):
            b = free[at][1]
            if not in_cluster[b] & cluster and in_source[b] >> shift & full != full:
                room = free.pop(at)[0]
                break
            at += 1
        else:
            b, room = len(in_cluster), capacity
            in_cluster.append(0)
            in_source.append(0)
        bins[item] = b
        in_cluster[b] |= cluster
        taken = in_source[b] >> shift & full
        in_source[b] |= (taken + 1) << shift
        if room > lengths[item]:
            insort(free, (room - lengths[item], b))
    return bins


def _pack_group(capacity: int, per_source: int):
    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        if not len(group):
            return pa.table([pa.array([], t) for t in _TYPES], names=_NAMES)
        words = split_words(group.column("text").combine_chunks())
        counts = np.diff(words.first)
        parts = np.maximum(-(-counts // capacity), 1)
        row = np.repeat(np.arange(len(group)), parts)
        first = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
        sizes = np.minimum(counts[row] - first, capacity)
        source = group.column("source").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        cluster = np.unique(group.column("cluster").to_numpy(), return_inverse=True)[1]
        real = np.flatnonzero(sizes > 0)
        bins = np.array(best_fit(sizes[real].tolist(), source[row[real]].tolist(), cluster[row[real]].tolist(), capacity,
                                 per_source), dtype=np.int64)
        order = np.lexsort((-sizes[real], bins))
        real, bins = real[order], bins[order]
        begins = np.searchsorted(bins, bins)
        used = np.cumsum(sizes[real]) - sizes[real]
        empty = np.flatnonzero(sizes == 0)
        at = np.concatenate([real, empty])
        rest = pa.nulls(len(empty), pa.int64())
        number = group.column("bin_group")[0].as_py() << 32
        texts = [text_between(words, r, f, f + n) for r, f, n in zip(row[at], first[at], sizes[at])]
        return pa.table(
            [
                pa.chunked_array([pa.array(number + bins), rest]),
                pa.chunked_array([pa.array((np.arange(len(real)) - begins).astype(np.int32)), rest.cast(pa.int32())]),
                pa.chunked_array([pa.array(used - used[begins]), rest]),
                group.column("doc_id").take(pa.array(row[at])),
                group.column("source").take(pa.array(row[at])),
                pa.array(first[at]),
                pa.array(sizes[at]),
                pa.array(texts, pa.string()),
            ],
            names=_NAMES,
        )

    return pack


_NAMES = ["sequence", "place", "start", "doc_id", "source", "first_word", "n_words", "text"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]


def same_text() -> Column:
    """A duplicate cluster for texts that are equal but for case and white space."""
    return F.xxhash64(F.translate(F.lower("text"), SPACES, ""))


def pack_documents(docs: DataFrame, cluster: Column | None = None, capacity: int = SEQUENCE_WORDS,
                   per_source: int = PER_SOURCE) -> DataFrame:
    """Pack all texts into sequences of ``capacity`` words.

    Returns a row for each document, or part of a long one: its ``sequence``,
    its ``place`` and ``start`` word there, ``doc_id``, ``source``, the
    ``first_word`` and ``n_words`` of the part, and its ``text``. ``cluster`` is
    a number that duplicates share; by default equal texts do. Null sources
    are one source. A text without words, or null, has a row without a sequence.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(same_text() if cluster is None else cluster, F.lit(0)).cast("long").alias("cluster"),
    )
    groups = 1 + docs.count() // GROUP_DOCUMENTS
    rows = rows.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)))
    return rows.groupBy("bin_group").applyInArrow(_pack_group(capacity, per_source), _SCHEMA)


def pack_mixed_documents(docs: DataFrame) -> DataFrame:
    """Pack a mix in which documents repeat; no sequence gets the same document twice."""
    return pack_documents(docs, cluster=F.col("doc_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
