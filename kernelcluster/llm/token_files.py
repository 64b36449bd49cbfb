"""Token ids as Parquet list columns.

Texts are encoded by a byte-level tokenizer and written in ascending id order,
one row per document: ``doc_id``, ``n_tokens`` and the list ``tokens``. The
files use dictionary encoding, row groups of a set size and small pages with
page indexes, so a reader can fetch a range of documents, or only the lengths,
without reading the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelcluster.llm.words import slices
from kernelcluster.sources.tables import fresh_output_dir, read_table

END_OF_DOCUMENT = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
TOKENIZER_FILE = "byte_bpe_50k.json"
# Large slices look up fewer words twice.
_SLICE_BYTES = 16 << 20
_KNOWN_WORDS = 600_000
_JOINED_WORDS = 1000
_MARK = "\x01"
# How byte-level vocabularies write a space.
_SPACE = "\u0120"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    A byte-level tokenizer starts a new piece at every space that has a
    visible character on either side, so the ids of a text are those of its
    words, each with the space before it. Texts with longer white space
    around a space, or with the text of a special token, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        plan = json.loads(self.tokenizer.to_str())
        split = plan["pre_tokenizer"] or {}
        self.by_word = not plan["normalizer"] and split.get("type") == "ByteLevel" and split.get(
            "use_regex", True) and not split["add_prefix_space"]
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spaces = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
        self.whole = "|".join([f"{spaces} (?:{spaces}|$)", _MARK, *(rf"\Q{s}\E" for s in special)])
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.opens = np.array([(piece or "")[:1] == _SPACE for piece in pieces])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> np.ndarray:
        """The number of each word among the known ones."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            # Words with their space make one text, in which every id that opens with a space starts a word.
            joined, alone = [], []
            for w in new:
                (joined if w[:1] == " " and not w[1:2].isspace() and len(w) > 1 else alone).append(w)
            texts = ["".join(joined[i : i + _JOINED_WORDS]) for i in range(0, len(joined), _JOINED_WORDS)]
            ids = np.fromiter(chain.from_iterable(self._ids(texts)), np.int32)
            first = np.flatnonzero(self.opens[ids])
            if len(first) != len(joined):
                alone, joined, ids, first = joined + alone, [], ids[:0], first[:0]
            each = self._ids(alone)
            self.known.update(zip(joined + alone, range(len(self.known), len(self.known) + len(new))))
            sizes = np.concatenate([np.diff(np.append(first, len(ids))), [len(x) for x in each]]).astype(np.int64)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(each), np.int32)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end: int) -> pa.ListArray:
        """The ids of each text, followed by ``end``; null counts as empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False) if self.by_word else np.ones(
            len(texts), bool)
        parts = pc.split_pattern(pc.replace_substring(texts.filter(pa.array(~whole)), " ", f"{_MARK} "), _MARK)
        words = parts.flatten().dictionary_encode()
        known = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
        sizes = np.diff(self.ends)[known]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(self.ends[known] - ends[:-1], sizes)
        place += np.arange(len(place))
        ids = self.ids.take(place)
        ends = ends[parts.offsets.to_numpy()]
        by_word = iter(zip(ends[:-1], ends[1:]))
        at_once = iter(self._ids(texts.filter(pa.array(whole)).to_pylist()))
        last = np.array([end], np.int32)
        out = []
        for w in whole:
            out += [np.array(next(at_once), np.int32) if w else ids[slice(*next(by_word))], last]
        counts = np.array([len(x) for x in out[::2]], np.int64) + 1
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out) if out else np.empty(0, np.int32)))


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END_OF_DOCUMENT
) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``key`` order.

    ``end`` is appended to each document, so an empty or null text has one
    id. Rows that repeat a key are all written, next to each other; rows
    without a key come first. Other columns of ``docs`` are not written.
    """

    def encode(batches):
        encoder = _encoder(tokenizer)
        for whole in batches:
            for batch in slices(whole, most=_SLICE_BYTES):
                ids = encoder.encode(batch.column(1), end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pc.list_value_length(ids).cast(pa.int64()), ids], names=["doc_id", "n_tokens", "tokens"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        rows.mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
        .write.option("compression", "zstd")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.size", str(PAGE_BYTES))
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id, n_tokens, tokens``."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(path)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the whole sequence of ids, with a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers). Sums over whole files come from the length column alone.
    """

    def checksums(batches):
        for batch in batches:
            lists = batch.column(3)
            ids = lists.flatten().to_numpy().astype("<u4", copy=False)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select(F.input_file_name().alias("file"), "doc_id", "n_tokens", "tokens")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    # One row per file.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.mapInArrow(checksums, "file string, doc_id long, n_tokens long, ids_crc32 long")
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read their offsets and checksums back.

    ``tokenizer`` is a tokenizer file; by default it is looked up in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = fresh_output_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_offsets(spark, path)
