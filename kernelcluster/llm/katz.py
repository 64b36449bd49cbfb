"""Score texts with a Katz backoff language model.

A word sequence (n-gram) seen in training gets its Good-Turing discounted
relative frequency after its history, the words before the last one. Any other
backs off to the probability after a history that is one word shorter, times a
weight that makes the probabilities after every history sum to one exactly.
Words that training never saw share one probability. At the start of a text the
histories are shorter, and the first word follows an end.

Vocabulary and n-gram counts grow with the corpus, so they are never gathered in
one place. Documents are stored in blocks, a table bucketed by block. A block
sends each of its distinct n-grams once to the part of the count table that the
hash belongs to, and gets the corpus count back in the same order; backoff
weights go the same way. N-grams that hold a shorter one which only one block
has are counted right there. Parts hold a bounded number of entries, and no word
is common enough to fill one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.storage import written
from kernelcluster.llm.words import hash_words, mix64, pack_hashes, seeds64, slices, split_words, unpack_hashes
from kernelcluster.sources.tables import fresh_output_dir, read_table

BLOCK_TOKENS = 1 << 20
PART_TOKENS = 1 << 20
# Words in the longest n-grams.
ORDER = 3
# Counts up to this one get Good-Turing discounts.
GOOD_TURING = 5
_KEY_BYTES = 6
_END = seeds64(1, 7)[0]
_BLOCKS = "block long, n_tokens long, ids array<long>, learn array<boolean>, counts array<int>, vocabulary binary, tokens binary"
_ASKED = "block long, part int, keys binary, values binary, seen array<long>, wanted binary"
_ANSWERS = "block long, part int, totals binary, owned binary, seen array<long>"
_WEIGHTS = "block long, part int, totals binary"
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _row(schema: str, *values) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_()), "array<int>": pa.list_(pa.int32())}
    kinds = [types[c.split()[1]] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=_names(schema))


def _shut(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _open(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every hash, and the distinct hashes. Numbers follow the order in which hashes first occur."""
    return pd.factorize(hashes)


def _blocks(block_tokens: int):
    """Join documents to blocks: word hashes become numbers in a vocabulary of the block."""

    def work(batches):
        task, made, held = TaskContext.get().partitionId(), 0, []

        def block():
            ids, learn, counts, tokens = (np.concatenate(x) for x in zip(*held))
            tokens, vocabulary = _numbered(tokens)
            return _row(_BLOCKS, (task << 32) + made, len(tokens), ids, learn, counts, vocabulary.tobytes(),
                        _shut(tokens.astype(np.int32)))

        for whole in batches:
            for batch in slices(whole):
                words = split_words(batch.column(1))
                counts = np.diff(words.first) + 1
                tokens = np.full(counts.sum(), _END)
                word = np.ones(len(tokens), dtype=bool)
                word[np.cumsum(counts) - 1] = False
                tokens[word] = hash_words(words)
                held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False),
                             counts.astype(np.int32), tokens))
                if sum(len(x[3]) for x in held) >= block_tokens:
                    yield block()
                    made, held = made + 1, []
        if held:
            yield block()

    return work


def _by_part(keys: np.ndarray, chosen: np.ndarray, bits: int) -> np.ndarray:
    """Where the chosen keys are, in the order in which they are sent: by the part of a table, which is the first ``bits`` of a key."""
    places = np.flatnonzero(chosen)
    if not bits:
        return places
    parts = (keys[places] >> np.uint64(64 - bits)).astype(np.min_scalar_type((1 << bits) - 1))
    return places[np.argsort(parts, kind="stable")]


@dataclass
class Grams:
    """The distinct n-grams of a block, in the order in which they first occur. Words have neither history nor tail."""

    keys: np.ndarray
    at: np.ndarray  # which n-gram ends at each token, -1 where the text has too few before it
    history: np.ndarray | None  # the n-gram without its last word, among those one word shorter
    tail: np.ndarray | None  # the same without its first word
    own: np.ndarray  # counts in the block's training texts
    wide: np.ndarray  # whether other blocks may have it
    totals: np.ndarray | None = None  # counts in all training texts
    owned: np.ndarray | None = None  # whether this block is the one that adds it up

    def take_counts(self, totals: np.ndarray, owners: np.ndarray, bits: int) -> None:
        asked, self.totals, self.owned = _by_part(self.keys, self.wide, bits), self.own.copy(), np.ones(len(self.own), dtype=bool)
        self.totals[asked], self.owned[asked], self.wide[asked] = totals, owners > 0, owners < 2


class Block:
    """The tokens of some documents, and their n-grams of up to ``order`` words. All but the longest must have been counted."""

    def __init__(self, row: dict, order: int, bits: int):
        self.row, self.block = row, row["block"]
        self.counts = np.array(row["counts"])
        self.start = np.cumsum(self.counts) - self.counts
        self.place = np.arange(self.counts.sum()) - np.repeat(self.start, self.counts)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.tokens = _open(row["tokens"], np.int32)
        self.learn = np.repeat(np.array(row["learn"], dtype=bool), self.counts)
        own = np.bincount(self.tokens[self.learn], minlength=len(self.vocabulary))
        self.grams = [Grams(self.vocabulary, self.tokens, None, None, own, np.ones(len(own), dtype=bool))]
        for n in range(1, order + 1):
            if n > 1:
                self.grams.append(self._longer(self.grams[-1], n))
            if f"totals{n}" in row:
                self.grams[-1].take_counts(self.answer(f"totals{n}", np.int64), self.answer(f"owners{n}", np.uint8), bits)

    def _longer(self, shorter: Grams, n: int) -> Grams:
        # The end of the text before, or of the last one, stands for the start of a text.
        before = np.roll(shorter.at, 1)
        valid = np.flatnonzero(self.place >= n - 2)
        hashes = shorter.keys[before[valid]]
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += self.vocabulary[self.tokens[valid]]
        hashes = mix64(hashes)
        found, keys = _numbered(hashes)
        at = np.full(len(self.tokens), -1, dtype=np.int32)
        at[valid] = found
        place = np.empty(len(keys), dtype=np.int32)
        place[found] = valid
        history, tail = before[place], shorter.at[place]
        # Where no other block has a part of an n-gram, none has the whole.
        return Grams(keys, at, history, tail, np.bincount(found[self.learn[valid]], minlength=len(keys)),
                     shorter.wide[history] & shorter.wide[tail])

    def answer(self, name: str, kind) -> np.ndarray:
        return np.concatenate([np.empty(0, kind), *(_open(x, kind) for x in self.row[name] or ())])


def _each(work, order: int, bits: int):
    """Do ``work`` on one block after another. A block is freed before the next one is built."""

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield from work(Block({n: batch.column(n)[i].as_py() for n in batch.schema.names}, order, bits))

    return run


def _seen(counts: np.ndarray) -> np.ndarray:
    """How many entries occur once, twice, and so on, how many there are, and the sum of their counts."""
    low = np.bincount(np.minimum(counts, GOOD_TURING + 2), minlength=GOOD_TURING + 3)[1 : GOOD_TURING + 2]
    return np.array([*low, np.count_nonzero(counts), counts.sum()], dtype=np.int64)


def _ask(block: int, keys: np.ndarray, values: np.ndarray, bits: int, seen: np.ndarray | None = None,
         wanted: np.ndarray | None = None, table: int = 0):
    """Send keys in the order of ``_by_part``, and a row of values for each, to a table; tables have their parts one after another.

    ``seen`` describes entries that are counted already; the first part adds it to its own.
    ``wanted`` marks the keys that need an answer, where not all do.
    """
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits else [0, len(keys)]
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a or (seen is not None and not part):
            yield _row(_ASKED, block, (table << bits) + part, pack_hashes(keys[a:b] << np.uint64(bits), _KEY_BYTES), _shut(values[a:b]),
                       None if part else seen, None if wanted is None else _shut(wanted[a:b]))


def _grouped(table: pa.Table):
    """All keys of one part: ``(rows, number of each key, number of keys, first of each, ends of the rows)``."""
    rows = table.sort_by("block").to_pylist()
    keys = [unpack_hashes(r["keys"], _KEY_BYTES) for r in rows]
    number, distinct = _numbered(np.concatenate(keys))
    first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    return rows, number, len(distinct), first, np.cumsum([0, *map(len, keys)])


def _count(table: pa.Table) -> pa.Table:
    rows, number, n, first, ends = _grouped(table)
    given = np.concatenate([_open(r["values"], np.int32) for r in rows])
    totals = np.bincount(number, given, n).astype(np.int64)
    # 1 for the first block that has an entry, 2 if no other block has it.
    owned = np.zeros(len(number), dtype=np.uint8)
    owned[first] = np.where(np.bincount(number, minlength=n) == 1, 2, 1)
    seen = sum([np.array(r["seen"]) for r in rows if r["seen"]], _seen(totals))
    answers = totals[number].astype(np.int64)
    return pa.Table.from_batches(
        _row(_ANSWERS, r["block"], r["part"], _shut(answers[a:b]), _shut(owned[a:b]), None if i else seen)
        for i, (r, a, b) in enumerate(zip(rows, ends[:-1], ends[1:])))


def _weights(used: np.ndarray, covered: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.log10((1 - used) / (1 - covered))


def _backoff(table: pa.Table) -> pa.Table:
    """The logarithm of each history's backoff weight, from the shares that its seen n-grams take."""
    rows, number, n, _, ends = _grouped(table)
    given = np.concatenate([_open(r["values"], np.float64) for r in rows]).reshape(-1, 2)
    used, covered = (np.bincount(number, x, n) for x in given.T)
    weights = _weights(used, covered)[number]
    wanted = [_open(r["wanted"], bool) for r in rows]
    return pa.Table.from_batches(
        _row(_WEIGHTS, r["block"], r["part"], _shut(weights[a:b][w])) for r, w, a, b in zip(rows, wanted, ends[:-1], ends[1:]))


class Discounts:
    """Discounted counts, from how many entries occur once, twice, and so on."""

    def __init__(self, answers: DataFrame):
        seen = answers.select(F.explode("answers.seen").alias("seen")).where("seen is not null").select(F.posexplode("seen"))
        sums = seen.groupBy("pos").agg(F.sum("col")).collect()
        seen = [0] * (GOOD_TURING + 3)
        for pos, value in sums:
            seen[pos] = value
        *often, self.distinct, self.total = seen
        self.kept = self._good_turing(np.array([0, *often], dtype=np.float64))
        low = np.arange(1, GOOD_TURING + 1)
        n_low = np.array(often[:GOOD_TURING])
        rest = self.total - (low * n_low).sum() - (self.distinct - n_low.sum()) / 2
        self.unseen = 1 - ((self.kept[1:] * n_low).sum() + rest) / max(self.total, 1)

    @staticmethod
    def _good_turing(n: np.ndarray) -> np.ndarray:
        """What is left of the counts 0 to ``GOOD_TURING``; half a count less each where the estimate breaks down."""
        r = np.arange(GOOD_TURING + 1, dtype=np.float64)
        with np.errstate(all="ignore"):
            common = (GOOD_TURING + 1) * n[-1] / n[1]
            kept = ((r + 1) * n[1:] / n[:-1] - r * common) / (1 - common)
        kept[0] = 0
        return kept if np.all((kept[1:] > 0) & (kept[1:] < r[1:])) else np.maximum(r - 0.5, 0)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= GOOD_TURING, self.kept[np.minimum(counts, GOOD_TURING)], counts - 0.5)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of entries with these counts; all unseen ones are one entry."""
        return np.where(counts > 0, self(counts) / max(self.total, 1), self.unseen)


class Model:
    """Discounts of every length counted so far, and what follows from them for a block."""

    def __init__(self):
        self.discounts: list[Discounts] = []

    def seen_shares(self, block: Block, n: int) -> np.ndarray:
        """The probability of every n-gram's last word after its history, for n-grams seen in training."""
        grams, discount = block.grams[n - 1], self.discounts[n - 1]
        if n == 1:
            return discount.share(grams.totals)
        return discount(grams.totals) / np.maximum(block.grams[n - 2].totals[grams.history], 1)

    def taken(self, block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
        """What the n-grams that a block adds up take from each history, and whether it needs the weight from others.

        Each history has two sums: the shares of its n-grams, and those of their tails.
        """
        grams, shorter = block.grams[n - 1], block.grams[n - 2]
        mine = grams.owned & (grams.totals > 0)
        history, size = grams.history[mine], len(shorter.keys)
        own, tails = self.seen_shares(block, n)[mine], self.seen_shares(block, n - 1)[grams.tail[mine]]
        sums = np.stack([np.bincount(history, x, size) for x in (own, tails)], axis=1)
        backs_off = np.bincount(grams.history[grams.totals == 0], minlength=size) > 0
        return sums, shorter.wide & backs_off

    def scores(self, block: Block, bits: int) -> np.ndarray:
        """The log10 probability of every token."""
        with np.errstate(divide="ignore"):
            found = np.log10(self.seen_shares(block, 1))
        tokens, answers = found[block.tokens], block.answer("weights", np.float64)
        for n, grams in enumerate(block.grams[1:], 2):
            sums, wanted = self.taken(block, n)
            weights = _weights(*sums.T)
            asked = _by_part(block.grams[n - 2].keys, wanted, bits)
            weights[asked], answers = np.split(answers, [len(asked)])
            seen = grams.totals > 0
            found = weights[grams.history] + found[grams.tail]
            found[seen] = np.log10(self.seen_shares(block, n)[seen])
            ends = grams.at >= 0
            tokens[ends] = found[grams.at[ends]]
        return tokens


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = ORDER,
    block_tokens: int = BLOCK_TOKENS, part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Train on the rows where ``learn`` holds and score all rows.

    Returns per row: ``key``, ``held_out``, ``n_tokens`` (words, A-Z
    lower-cased, and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a smoothed word frequency model) and
    ``score``, both sums of log10 probabilities. ``order`` is the number of
    words in the longest n-grams. A null text counts as empty
    and has only its end. A null ``learn`` counts as false. Repeated rows
    count, and are scored, each time. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = []

    def by_block(df, job):
        """Write a table bucketed by block, so that no later step shuffles it again."""
        tables.append(f"{job}_{uuid.uuid4().hex}")
        df.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", fresh_output_dir(spark, job)).saveAsTable(
            tables[-1])
        return spark.table(tables[-1])

    blocks = by_block(rows.mapInArrow(_blocks(block_tokens), _BLOCKS), "katz_blocks")
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = (total // part_tokens).bit_length()
    model = Model()

    def exchange(ask, answer, schema, job):
        """Ask the parts of a table, and keep the answers to each block as one list, in the order of the parts."""
        answers = blocks.mapInArrow(ask, _ASKED).groupBy("part").applyInArrow(answer, schema)
        columns = [c for c in answers.columns if c != "block"]
        return by_block(answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("answers")), job)

    def attach(answers, **columns):
        return blocks.join(answers.select("block", *(F.col(f"answers.{c}").alias(n) for n, c in columns.items())), "block", "left")

    def ask_counts(b):
        grams = b.grams[-1]
        counted_here = None if len(b.grams) == 1 else _seen(grams.own[~grams.wide])
        sent = _by_part(grams.keys, grams.wide, bits)
        yield from _ask(b.block, grams.keys[sent], grams.own[sent].astype(np.int32), bits, counted_here)

    def ask_weights(b):
        for n in range(2, order + 1):
            sums, wanted = model.taken(b, n)
            shorter = b.grams[n - 2]
            sent = _by_part(shorter.keys, wanted | (shorter.wide & (sums[:, 0] > 0)), bits)
            yield from _ask(b.block, shorter.keys[sent], sums[sent], bits, wanted=wanted[sent], table=n - 2)

    for n in range(1, order + 1):
        counts = exchange(_each(ask_counts, n, bits), _count, _ANSWERS, f"katz_counts_{n}")
        model.discounts.append(Discounts(counts))
        blocks = attach(counts, **{f"totals{n}": "totals", f"owners{n}": "owned"})
    blocks = attach(exchange(_each(ask_weights, order, bits), _backoff, _WEIGHTS, "katz_weights"), weights="totals")

    def score(b):
        words, word = model.discounts[0], b.grams[0].totals
        base = np.log10((word + 0.1) / (words.total + 0.1 * (words.distinct + 1)))
        known = np.add.reduceat((word > 0)[b.tokens].astype(np.int64), b.start)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(b.row["ids"], pa.int64()), pa.array([not x for x in b.row["learn"]]),
                pa.array(b.counts.astype(np.int64)), pa.array(known), pa.array(np.full(len(b.start), words.total)),
                pa.array(np.add.reduceat(base[b.tokens], b.start)),
                pa.array(np.add.reduceat(model.scores(b, bits), b.start)),
            ],
            names=_names(_SCORES),
        )

    scores = written(blocks.mapInArrow(_each(score, order, bits), _SCORES), "katz_scores").withColumnRenamed("doc_id", key)
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return scores


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model trained on nine tenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score_texts(read_table(spark, tables_dir, "documents"), fold != 0)
