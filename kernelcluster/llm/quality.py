"""A quality classifier: logistic regression on hashed word n-grams.

Features are words and pairs of neighbouring words, once as written and once
as shapes (``Word,`` and ``Text,`` have the same shape), plus a mark for a word
that repeats the one before. Their hashes index one weight table. A text's
score is the dot product of the table with the text's n-gram frequencies.
The weights are learned by follow-the-regularised-leader updates, one document
after the other, which leave the weights of rare n-grams at zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelcluster.llm.columns import unused_name
from kernelcluster.llm.words import BYTE_CODES, Words, hash_words, mix64, slices, split_words
from kernelcluster.sources.tables import read_table

TABLE_BITS = 18
# Training uses at most so many documents of each label, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 3000
EPOCHS = 3
ACCEPT = 0.7

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_CLASSES[0x80:] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_KINDS = np.array([1, 2, 3, 4], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_REPEAT = 5


def _shapes(words: Words) -> np.ndarray:
    """A hash of every word's shape: letters, digits and marks, each run counted once."""
    classes = _CLASSES[words.data]
    keep = np.ones(len(classes), dtype=bool)
    keep[1:] = classes[1:] != classes[:-1]
    keep[words.starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    return hash_words(Words(classes[keep], place[words.starts], place[words.ends], words.first), BYTE_CODES)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table positions of all n-grams, five per word, and the position where each text starts."""
    words = split_words(texts)
    out = np.empty((len(words.starts), 5), dtype=np.int64)
    opening = np.zeros(len(out) + 1, dtype=bool)
    opening[words.first] = True
    shift = np.uint64(64 - TABLE_BITS)
    for column, hashes in enumerate((hash_words(words, BYTE_CODES), _shapes(words))):
        before = np.roll(hashes, 1)
        before[opening[:-1]] = 0
        out[:, 2 * column] = mix64(hashes + _KINDS[2 * column]) >> shift
        out[:, 2 * column + 1] = mix64(hashes + before * _KINDS[2 * column + 1]) >> shift
        if not column:
            out[:, 4] = np.where(hashes == before, _REPEAT, 0)
    return out.reshape(-1), 5 * words.first


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is good; ``weights`` ends with the bias."""
    at, first = features(texts)
    sums = np.concatenate([[0], np.cumsum(weights[at], dtype=np.float64)])[first]
    return 1 / (1 + np.exp(-(np.diff(sums) / np.maximum(np.diff(first), 1) + weights[-1])))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, alpha: float = 20.0,
          beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Learn weights from ``(positions, frequencies, label)`` in the given order."""
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        part = z[at]
        return np.where(np.abs(part) > l1, (np.sign(part) * l1 - part) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for at, x, label in examples:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(size))


def _train_partition(batches):
    examples = []
    for batch in batches:
        at, first = features(batch.column(0))
        for label, a, b in zip(batch.column(1).to_pylist(), first[:-1], first[1:]):
            place, counts = np.unique(at[a:b], return_counts=True)
            examples.append((np.append(place, 1 << TABLE_BITS), np.append(counts / max(b - a, 1), 1.0), label))
    yield pa.RecordBatch.from_arrays([pa.array([train(examples)], pa.list_(pa.float64()))], names=["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> np.ndarray:
    """Learn from the labelled documents (``labels``: ``doc_id, quality``) for which ``use`` holds.

    At most ``TRAINING_DOCUMENTS`` of each label are used. Rows without a
    label or an id are ignored. Without any example every text scores 0.5.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if use is not None:
        known = known.where(use)
    numbers = dict(known.groupBy("quality").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    # The sample is bounded, and the updates go through it one by one.
    sample = sample.repartition(1).sortWithinPartitions(order, "doc_id", "text").select("text", "quality")
    row = sample.mapInArrow(_train_partition, "weights array<double>").first()
    if not row:
        return np.zeros((1 << TABLE_BITS) + 1)
    weights = np.array(row[0])
    if len(numbers) == 2:
        # The sample has too many of the rarer label; the bias brings back the true odds.
        taken = {q: min(n, TRAINING_DOCUMENTS) for q, n in numbers.items()}
        weights[-1] += np.log(numbers[1] / taken[1]) - np.log(numbers[0] / taken[0])
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the column ``name`` to every row, computed from the text alone; null counts as empty.

    A column that already has this name is replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()))
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])
    table = weights.astype(np.float32)

    def score(batches):
        for whole in batches:
            for batch in slices(whole, text):
                scores = score_texts(batch.column(batch.schema.get_field_index(text)), table)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects (a score below ``ACCEPT``); all columns stay as they are."""
    score = unused_name(docs, "quality_score")
    return score_quality(docs, fit_quality(docs, labels), name=score).where(F.col(score) >= ACCEPT).drop(score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen a quarter of the labels.

    ``held_out`` marks that quarter, on which the scores can be judged.
    """
    docs = read_table(spark, tables_dir, "documents")
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels"), _fold("doc_id", 4) != 2)
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )
