"""Near-duplicate documents by an LSH forest of MinHash signatures.

Every distinct shingle set gets ``TREES`` short signatures of ``DEPTH`` MinHash
values. One sorted order per tree brings sets with a long common signature
prefix next to each other, and neighbours in any order are candidates. How
deep a prefix must agree adapts to the region: where few sets share their
first values, two equal values are enough to be neighbours, while in a crowded
region only sets that agree further down are. Candidates become links when their
full shingle sets are similar enough, and links are followed to components.

A set in a crowded region may have its only similar partner beyond the
neighbours it meets. The Jaccard distance is a metric: if x is similar to y and y
to z, x and z still share half of what both distances leave. So candidates above
that lower bound join sets to families, and in a family with several components
the sets outside the largest one meet the whole family, in blocks.

Documents with equal shingle sets are one class from the start, so exact
copies never form pairs. The sorted orders are dealt out by range on the whole
signature, which splits regions that many documents share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.components import connected_components
from kernelcluster.llm.exact_dedup import keep_documents
from kernelcluster.llm.shingles import shared, shingle_sets
from kernelcluster.llm.storage import written
from kernelcluster.llm.words import mix64, pack_hashes, seeds64, slices, unpack_hashes
from kernelcluster.sources.tables import read_table

TREES = 16
DEPTH = 8
# Neighbours must agree in this many leading values of a tree.
LEAST_DEPTH = 2
# Each set meets so many of its successors in every order.
REACH = 2
# Sets and shingles in a block of a family, on average.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
# Parts of a class of equal sets, and of a family.
LEAVES = 32
# Stored shingles keep so many bytes of their hashes.
HASH_BYTES = 5

_FACTORS = seeds64(TREES * DEPTH, 3) | np.uint64(1)
_SETS_SCHEMA = "id long, n_shingles long, set_a long, set_b long, shingles binary, trees array<long>"


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers per tree that hold its MinHash values, 16 bits each, the first one on top."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[a : a + 2048, None] * _FACTORS).min(axis=0), out=least)
    values = (mix64(least) >> np.uint64(48)).reshape(TREES * DEPTH // 4, 4)
    return (values << np.array([48, 32, 16, 0], dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def _sets(batches):
    for whole in batches:
        for batch in slices(whole):
            sets = shingle_sets(batch.column(1))
            keys = np.array([(mix64(s).sum(), mix64(~s).sum()) for s in sets], dtype=np.uint64).reshape(-1, 2)
            keys = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0]),
                    pa.array(keys[:, 1]),
                    pa.array([pack_hashes(s, HASH_BYTES) for s in sets], pa.binary()),
                    pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "shingles", "trees"],
            )


def _neighbours(batches):
    """Pairs of near rows in one sorted order; the last rows of a batch also meet the next batch."""
    last = None
    for batch in batches:
        now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
        rows = now if last is None else np.concatenate([last, now])
        for step in range(1, REACH + 1):
            # Pairs within ``last`` were made with the batch before.
            begin = 0 if last is None else max(len(last) - step, 0)
            a, b = rows[begin : len(rows) - step], rows[begin + step :]
            same = (a[:, 0] == b[:, 0]) & ((a[:, 1] ^ b[:, 1]).view(np.uint64) >> np.uint64(64 - 16 * LEAST_DEPTH) == 0)
            ids = np.sort(np.stack([a[same, 3], b[same, 3]], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], names=["a", "b"])
        last = rows[-REACH:]


def _similar(percent: int):
    """Drop pairs that can't even have a common similar set; ``linked`` marks similar ones."""
    def confirm(batches):
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            overlap = []
            for x, y in pairs:
                x, y = unpack_hashes(x, HASH_BYTES), unpack_hashes(y, HASH_BYTES)
                both = shared(x, y)
                overlap.append((100 * both, len(x) + len(y) - both))
            both, either = np.array(overlap, np.int64).reshape(-1, 2).T
            out = batch.select(["a", "b"]).append_column("linked", pa.array(both >= percent * either))
            yield out.filter(pa.array(both >= (2 * percent - 100) * either))

    return confirm


def _links_between(percent: int):
    """Groups that a similar pair of sets connects, for some loose sets and a block of their family."""
    def compare(loose: pa.Table, block: pa.Table) -> pa.Table:
        found = set()
        if len(loose) and len(block):
            sets = [unpack_hashes(x, HASH_BYTES) for x in block.column("shingles").to_pylist()]
            sizes, group = np.array([len(x) for x in sets]), block.column("group").to_numpy()
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            for own, x in zip(loose.column("group").to_pylist(), loose.column("shingles").to_pylist()):
                x = unpack_hashes(x, HASH_BYTES)
                first = np.searchsorted(hashes, x)
                n = np.searchsorted(hashes, x, side="right") - first
                at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                both = np.bincount(owner[at], minlength=len(sets))
                near = (100 * both >= percent * (len(x) + sizes - both)) & (group != own)
                found.update((own, other) for other in np.unique(group[near]).tolist())
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _blocks(sets: str, shingles: str):
    return F.expr(f"1 + greatest({sets} div {BLOCK_SETS}, {shingles} div {BLOCK_SHINGLES})")


def _groups(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components ``(node, component)`` of all similar sets, from confirmed candidates ``(a, b, linked)``."""
    groups = connected_components(near.where("linked"))
    families = connected_components(near).withColumnRenamed("component", "family")
    placed = written(
        families.join(groups, "node", "left").join(sets.select(F.col("id").alias("node"), "n_shingles"), "node").select(
            "node", "family", F.coalesce("component", "node").alias("group"), "n_shingles"),
        "near_dedup_families")
    parts = placed.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("m"))
    # Smaller families have no set beyond the reach of another.
    open_ = parts.groupBy("family").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m"), F.count(F.lit(1)).alias("groups"),
        F.max(F.struct("n", "m", "group")).alias("main")).where(f"groups > 1 and n > {REACH + 1}")
    open_ = open_.select(
        "family", F.col("main.group").alias("main"), _blocks("n", "m").alias("blocks"),
        _blocks("(n - main.n)", "(m - main.m)").alias("loose_blocks"))
    # A large family is spread over several keys.
    spread = open_.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LEAVES - 1))))
    rows = placed.drop("n_shingles").withColumn("salt", F.pmod(F.hash("node"), F.lit(LEAVES))).join(spread, ["family", "salt"])
    rows = written(rows.join(sets.select(F.col("id").alias("node"), "shingles"), "node"), "near_dedup_open")
    key = ["family", "block", "loose_block"]

    def dealt(own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        """Every set in its own block, once for each block of the other side."""
        return rows.select(
            "family", "group", "main", "shingles", F.pmod(F.xxhash64("node"), F.col(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_other) - 1)).alias(other))

    loose = dealt("loose_block", "loose_blocks", "block", "blocks").where("group != main").drop("main")
    whole = dealt("block", "blocks", "loose_block", "loose_blocks").drop("main")
    more = loose.groupBy(*key).cogroup(whole.groupBy(*key)).applyInArrow(_links_between(percent), "a long, b long")
    return connected_components(groups.toDF("a", "b").union(more))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose sets of five-word shingles overlap by ``percent`` or more of their union.

    Returns one row per input row: ``key``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest key that can be reached over
    links) and ``kept`` (the row has that smallest key). A text with fewer
    than five words is one shingle. Texts that are null or have no words are
    linked with nothing and kept. Rows that repeat a key are one document.
    Rows without a key are left out. Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sets = written(source.mapInArrow(_sets, _SETS_SCHEMA), "near_dedup_sets")
    # Equal sets are one class, named by its smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    # A class may hold a large part of all documents, so it is found, and told to its members, leaf by leaf.
    dealt = sets.select("id", *same, F.pmod(F.hash("id"), F.lit(LEAVES)).alias("leaf"))
    leaves = dealt.where("n_shingles > 0").groupBy("leaf", *same).agg(F.min("id").alias("least"))
    classes = leaves.groupBy(*same).agg(F.min("least").alias("class"))
    classes = leaves.drop("least").join(classes, same)
    members = written(
        dealt.join(classes, ["leaf", *same], "left").select(
            "id", "n_shingles", F.coalesce("class", "id").alias("class")),
        "near_dedup_members")
    single = members.where("id = class and n_shingles > 0").select("id").distinct()
    whole = sets.select("id", "shingles")
    orders = sets.join(single, "id", "left_semi").select("id", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
            F.get("trees", 2 * t).alias("top"), F.get("trees", 2 * t + 1).alias("rest")))).alias("tree", "at"))
    orders = orders.select(F.col("tree").cast("long").alias("tree"), "at.top", "at.rest", "id")
    order = ["tree", "top", "rest", "id"]
    pairs = orders.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")
    pairs = written(pairs.where("a < b").distinct(), "near_dedup_pairs")
    links = (
        pairs.join(whole.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(whole.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_similar(percent), "a long, b long, linked boolean")
    )
    groups = _groups(written(links, "near_dedup_links"), sets, percent)
    return (
        members.join(groups.select(F.col("node").alias("class"), "component"), "class", "left")
        .select(
            F.col("id").alias(key), "n_shingles", F.coalesce("component", "class").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near copies; rows without a ``doc_id`` are dropped."""
    return keep_documents(docs, near_duplicates(docs).where("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
