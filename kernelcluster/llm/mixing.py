"""Mix sources to target weights.

The words of a source lie on one long axis that is cut into blocks of a fixed
length. The mix is a sequence of output shards with the same number of slots.
Multinomial draws say how many slots of a shard each source gets, from what the
source still has to give, so the targets hold over the whole mix. A source's
slots count through its blocks in an order that a pseudorandom index
permutation defines, anew for each pass over the source. The plan of slots is
small; it is joined with the blocks by their index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelcluster.llm.columns import unused_name
from kernelcluster.llm.storage import written
from kernelcluster.llm.words import WORD_PATTERN, mix64, seeds64, slices, split_words, text_between
from kernelcluster.sources.tables import read_table

BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# Weights of the sources in code point order, repeated.
WEIGHTS = (5, 2, 1)
# No source is taken more often than this.
MOST_PASSES = 3
_PART_ROWS = 5000
_SLOTS_SCHEMA = "shard long, place long, source_no int, pass long, block long, take long"


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of all sizes by weight; what a source cannot give in ``most`` passes goes to the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def draw_counts(left: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """Multinomial counts that sum to ``slots`` and take no more than is left of any source."""
    drawn = np.zeros_like(left)
    while need := min(slots, left.sum()) - drawn.sum():
        room = left - drawn
        drawn += np.minimum(rng.multinomial(need, room / room.sum()), room)
    return drawn


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for every key, at the given positions.

    Four Feistel rounds shuffle the next power of four; positions that leave
    the range go through the rounds again until they are back inside.
    """
    out, todo = index.astype(np.uint64), np.arange(len(index))
    half = np.ones(len(index), dtype=np.uint64)
    while (small := (np.uint64(1) << (half + half)) < size.astype(np.uint64)).any():
        half[small] += np.uint64(1)
    low = (np.uint64(1) << half) - np.uint64(1)
    while len(todo):
        x, h, mask, k = out[todo], half[todo], low[todo], key[todo].astype(np.uint64)
        a, b = x >> h, x & mask
        for seed in seeds64(4, 6):
            a, b = b, a ^ (mix64(b + k * np.uint64(0x9E3779B97F4A7C15) + seed) & mask)
        out[todo] = a << h | b
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(block_words: int, sizes: list[int], targets: list[int]):
    """Expand ``(shard, source_no, first, count)`` to one row per slot."""
    sizes, targets = np.array(sizes, np.int64), np.array(targets, np.int64)

    def expand(batches):
        for batch in batches:
            for shard, source, first, count in zip(*(c.to_pylist() for c in batch.columns)):
                blocks = -(-sizes[source] // block_words)
                slot = np.arange(first, first + count)
                turn, at = np.divmod(slot, blocks)
                # The short last block of a source always comes last, so every pass takes exactly its words.
                whole = at < blocks - 1
                block = at.copy()
                block[whole] = permute(
                    at[whole], np.full(whole.sum(), blocks - 1), turn[whole] * len(sizes) + source)
                take = np.minimum(targets[source] - turn * sizes[source] - at * block_words, block_words)
                place = mix64(slot.astype(np.uint64) * np.uint64(len(sizes)) + np.uint64(source)) >> np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, shard)), pa.array(place.astype(np.int64)),
                        pa.array(np.full(count, source, np.int32)), pa.array(turn), pa.array(block), pa.array(take),
                    ],
                    names=["shard", "place", "source_no", "pass", "block", "take"],
                )

    return expand


def _mix(docs: DataFrame, seed: int, block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sources with their targets, the sized documents and the mix.

    The mix has a row for every part of a document in every slot: its place
    in the output, the document, the pass over its source, and its words.
    """
    spark = docs.sparkSession
    rows = written(
        docs.select(
            "doc_id", "source",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size")),
        "mixing_sizes")
    # One row per source.
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    schema = "source string, source_no int, source_size long, target double"
    sources = spark.createDataFrame([(r["source"], i, r["size"], t) for i, (r, t) in enumerate(zip(found, targets))], schema)

    # Positions on the axis of each source: sums over small parts first, then inside each part.
    parts = 1 + sum(r["n"] for r in found) // _PART_ROWS
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).select(
        rows["*"], "source_no", "source_size", "target", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.where("size > 0").withColumn("at", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["source_no", "part"]).withColumn("at", F.col("at") + F.col("offset"))
    size = F.lit(block_words).cast("long")
    pieces = placed.select(
        "doc_id", "source_no", "at", "size",
        F.explode(F.sequence(F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("size") - 1) / size))).alias("block"))

    words = [round(t) for t in targets]
    slots = np.array([w // n * -(-n // block_words) + -(-(w % n) // block_words) if n else 0 for w, n in zip(words, sizes)],
                     dtype=np.int64)
    rng, plan, given, shard = np.random.default_rng(seed), [], np.zeros_like(slots), 0
    while (slots - given).any():
        counts = draw_counts(slots - given, SHARD_SLOTS, rng)
        plan += [(shard, int(s), int(given[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        given, shard = given + counts, shard + 1
    plan = spark.createDataFrame(plan, "shard long, source_no int, first long, count long")
    slots = plan.mapInArrow(_slots(block_words, sizes, words), _SLOTS_SCHEMA)
    start = F.greatest(F.col("block") * size - F.col("at"), F.lit(0))
    stop = F.least((F.col("block") * size + F.col("take")) - F.col("at"), F.col("size"))
    mix = slots.join(pieces, ["source_no", "block"]).select(
        "shard", "place", "doc_id", "pass", start.alias("start"), stop.alias("stop")).where("stop > start")
    return sources, rows, mix


def plan_mix(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: ``shard, place, doc_id, pass, start, stop``, the words of a document in one slot.

    Sources are ordered by code point, null last, and weighted by
    ``WEIGHTS``. A text without words, or null, is never taken. Columns other
    than ``doc_id``, ``source`` and ``text`` are ignored.
    """
    return _mix(docs, seed, block_words)[2]


def mix_totals(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: its ``size`` in words, its source's size and target, and the words the mix takes from it.

    Rows that repeat a ``doc_id``, or have none, each show what is taken from all of them.
    """
    _, rows, mix = _mix(docs, seed, block_words)
    taken = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    return rows.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` in the mixed proportions: one row for each pass that takes words of a document.

    A text that a pass takes only in part is cut to the words taken, and
    ``n_chars`` follows. A ``doc_id`` may therefore appear up to
    ``MOST_PASSES`` times, or not at all. Rows without a ``doc_id`` count in
    their source but are not returned.
    """
    mix = _mix(docs, seed, block_words)[2]
    span = F.struct("start", "stop")
    spans_name, taken_name = unused_name(docs, "_spans"), unused_name(docs, "_taken")
    takes = mix.groupBy("doc_id", "pass").agg(
        F.sort_array(F.collect_list(span)).alias(spans_name), F.sum(F.col("stop") - F.col("start")).alias(taken_name))
    schema = T.StructType(docs.schema.fields)

    def cut(batches):
        for whole in batches:
            for batch in slices(whole):
                texts = batch.column(batch.schema.get_field_index("text"))
                words = split_words(texts)
                out = []
                for i, (text, spans, taken) in enumerate(
                        zip(texts.to_pylist(), batch.column(spans_name).to_pylist(), batch.column(taken_name).to_pylist())):
                    if taken == words.first[i + 1] - words.first[i]:
                        out.append(text)
                        continue
                    runs = []
                    for s in spans:
                        if runs and runs[-1][1] == s["start"]:
                            runs[-1][1] = s["stop"]
                        else:
                            runs.append([s["start"], s["stop"]])
                    out.append("\n".join(text_between(words, i, *run) for run in runs))
                new = {"text": pa.array(out, pa.string()), "n_chars": pa.array([len(t) for t in out], pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [new[f.name].cast(batch.column(f.name).type) if f.name in new else batch.column(f.name) for f in schema],
                    names=schema.names)

    return docs.join(takes.drop("pass"), "doc_id").select(*docs.columns, spans_name, taken_name).mapInArrow(cut, schema)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_totals(read_table(spark, tables_dir, "documents"))
