"""The main directions of sparse rows with any number of features, such as words.

The Gram matrix of so wide a matrix X cannot be formed, and not even one
direction over all features may fit into a task. But most features are rare,
and say little about directions that many rows share. So the search uses common
features only: their number depends on how long rows are, not on how many there
are. Each product with X^T X then is one pass over blocks of rows, from which
every task sends one sum.

A few such products of random vectors span a block Krylov space, in which the
largest singular values are close to the true ones. A last product takes in all
features: every block says what its rows add to the weights of its features,
Spark adds that up, and every block gets the weights of its features back.
These weights travel as half-precision numbers with a scale for each feature.
They are rounded before anything is derived from them, so that stored weights
and coordinates agree to full precision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.sources.tables import cut_lineage

# Entries of the sparse matrix per block.
BLOCK_ENTRIES = 1 << 21
# Products in the search, and random vectors beyond the wanted number.
PRODUCTS = 5
SPARE = 8
# Squared lengths below this share of the largest are rounding errors.
TOLERANCE = 1e-11
# The search begins with the features that at least one row in so many has.
COMMON = 1000
# Features per row of the sums that tasks send.
SLICE = 4096


class Directions(NamedTuple):
    """``weights``: ``feature, weights``; ``placed``: ``id, coords``; and the singular values, largest first."""

    weights: DataFrame
    placed: DataFrame
    singular_values: np.ndarray


def _pack(batches: list, unit: bool, number: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = table["features"].combine_chunks()
    flat = pc.list_flatten(lists)
    known = flat.is_valid().to_numpy(zero_copy_only=False)
    values = np.ones(len(flat))
    if "values" in table.column_names:
        values = np.nan_to_num(pc.list_flatten(table["values"].combine_chunks()).to_numpy(zero_copy_only=False))
    named = flat.filter(pa.array(known)).dictionary_encode()
    codes, width = named.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(len(named.dictionary), 1)
    cells, at = np.unique(pc.list_parent_indices(lists).to_numpy()[known] * width + codes, return_inverse=True)
    values = np.bincount(at, weights=values[known], minlength=len(cells))
    rows, cols = cells // width, cells % width
    if unit:
        values = values / np.sqrt(np.bincount(rows, weights=values * values, minlength=1))[rows]
    lengths = np.bincount(rows, weights=values * values, minlength=1)
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _one(table["id"].combine_chunks()), _one(named.dictionary), _one(pa.array(rows, pa.int32())),
         _one(pa.array(cols, pa.int32())), _one(pa.array(values, pa.float64())), _one(pa.array(np.bincount(cols, minlength=len(named.dictionary)))),
         pa.array([float(lengths.max())])],
        names=["block", "ids", "features", "rows", "cols", "entries", "held", "longest"])


def _one(values: pa.Array) -> pa.Array:
    """A list column whose single row holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packer(unit: bool):
    def pack(batches):
        held, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += len(pc.list_flatten(batch["features"]))
            if size >= BLOCK_ENTRIES:
                yield _pack(held, unit, number)
                held, size, number = [], 0, number + 1
        if held:
            yield _pack(held, unit, number)

    return pack


class _Block:
    """Some rows of X, over the features that they have."""

    def __init__(self, row: dict):
        self.number = row["block"].as_py()
        self.rows, self.cols, self.entries = (row[c].values.to_numpy(zero_copy_only=False) for c in ("rows", "cols", "entries"))
        self.ids, self.features = row["ids"].values, row["features"].values

    def times(self, w: np.ndarray) -> np.ndarray:
        """X w"""
        return self._sums(self.rows, self.cols, w, len(self.ids))

    def back(self, y: np.ndarray) -> np.ndarray:
        """X^T y"""
        return self._sums(self.cols, self.rows, y, len(self.features))

    def _sums(self, to, of, x, size):
        out = np.empty((size, x.shape[1]))
        for j in range(x.shape[1]):
            out[:, j] = np.bincount(to, weights=self.entries * x[of, j], minlength=size)
        return out

    def only(self, names: pa.Array) -> tuple["_Block", np.ndarray]:
        """The block without other features than ``names``, and the place in ``names`` of those it has."""
        at = pc.index_in(self.features, names)
        has = at.is_valid().to_numpy(zero_copy_only=False)
        part, keep = _Block.__new__(_Block), has[self.cols]
        part.number, part.ids, part.features = self.number, self.ids, self.features.filter(pa.array(has))
        part.rows, part.cols, part.entries = self.rows[keep], (np.cumsum(has) - 1)[self.cols[keep]], self.entries[keep]
        return part, at.drop_null().to_numpy()


def _blocks(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block({c: batch[c][i] for c in batch.schema.names})


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix of bytes as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _short(w: np.ndarray) -> np.ndarray:
    """Rows of numbers as bytes: a scale and half-precision parts of it."""
    scale = np.abs(w).max(axis=1, keepdims=True).astype(np.float32)
    parts = (w / np.where(scale > 0, scale, 1.0)).astype(np.float16)
    return np.concatenate([scale.view(np.uint8), parts.view(np.uint8)], axis=1)


def _long(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows[:, 4:]).view(np.float16).astype(np.float64) * np.ascontiguousarray(rows[:, :4]).view(np.float32)


def _bytes(column, width: int) -> np.ndarray:
    """The rows that ``_short`` made of ``width`` numbers each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 4 + 2 * width)


def _gram(x: np.ndarray) -> pa.Array:
    return _one(pa.array((x.T @ x).reshape(-1)))


def _total(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the Gram matrices of all parts, ``size`` wide."""
    cells = parts.where("gram is not null").select(F.posexplode("gram").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    out = np.zeros(size * size)
    for r in cells.collect():
        out[r["at"]] = r["x"]
    return out.reshape(size, size)


def _inverse_root(gram: np.ndarray) -> np.ndarray:
    """T with T^T gram T = 1, without the directions that gram does not have."""
    lam, q = np.linalg.eigh((gram + gram.T) / 2)
    keep = lam > TOLERANCE * max(lam.max(initial=0.0), 1e-300)
    return q[:, keep] / np.sqrt(lam[keep])


def _product(blocks: DataFrame, names: pa.Array, w: np.ndarray) -> np.ndarray:
    """X^T X w over the features ``names``."""
    def work(batches):
        total = np.zeros(w.shape)
        for block in _blocks(batches):
            part, at = block.only(names)
            total[at] += part.back(part.times(w[at]))
        for first in range(0, len(total), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([total[first : first + SLICE].tobytes()])], names=["first", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table["sums"])
        return pa.table({"first": table["first"][:1], "sums": [total.tobytes()]})

    schema = "first long, sums binary"
    sums = blocks.select("block", "ids", "features", "rows", "cols", "entries").mapInArrow(work, schema).groupBy("first").applyInArrow(add, schema)
    out = np.zeros(w.shape)
    for r in sums.collect():
        out[r["first"] : r["first"] + SLICE] = np.frombuffer(r["sums"]).reshape(-1, w.shape[1])
    return out


def _search(blocks: DataFrame, names: pa.Array, wide: int, products: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values over the features ``names``, and their directions."""
    w = np.random.RandomState(0).choice([-1.0, 1.0], (len(names), min(wide, len(names))))
    before, after = [], []
    for _ in range(products + 1):
        w = w @ _inverse_root(w.T @ w)
        if not w.size:
            break
        before.append(w)
        w = _product(blocks, names, w)
        after.append(w)
    if not before:
        return np.zeros(0), np.zeros((len(names), 0))
    before, after = np.concatenate(before, axis=1), np.concatenate(after, axis=1)
    free = _inverse_root(before.T @ before)
    squares, q = _largest(free.T @ (before.T @ after) @ free, count)
    return squares, before @ (free @ q)


def _meet(width: int):
    """From what blocks say about features, sorted by feature: the sum, once with its name and once for each block if there are several."""
    def rows(held: pa.Table):
        names = held["feature"].combine_chunks()
        codes = names.dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        counts = np.diff(np.r_[starts, len(codes)])
        sums = _short(np.add.reduceat(_long(_bytes(held["sums"], width)), starts, axis=0))
        several = np.repeat(counts > 1, counts)
        first = np.isin(np.arange(len(codes)), starts)
        keep = several | first
        return pa.RecordBatch.from_arrays(
            [pa.array(held["block"].to_numpy()[keep], mask=~several[keep]), pa.array(held["place"].to_numpy()[keep]),
             pc.if_else(pa.array(first[keep]), names.filter(pa.array(keep)), pa.scalar(None, names.type)),
             _binary(np.repeat(sums, counts, axis=0)[keep])], names=["block", "place", "feature", "sums"])

    def meet(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            # The last feature may go on in the next batch.
            ends = pc.index(held["feature"], held["feature"][-1]).as_py()
            if ends:
                yield rows(held.slice(0, ends))
                held = held.slice(ends)
        if held:
            yield rows(held)

    return meet


def _largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    lam, q = np.linalg.eigh((matrix + matrix.T) / 2)
    order = [j for j in np.argsort(-lam)[:count] if lam[j] > TOLERANCE * lam.max()]
    return lam[order], q[:, order]


def top_directions(rows: DataFrame, rank: int = 20, unit: bool = False, products: int = PRODUCTS) -> Directions:
    """The top ``rank`` right singular vectors of sparse ``rows``, not centred, and each row's products with them.

    ``rows`` has ``id``, ``features`` (an array of numbers or strings that name
    the row's features) and optionally ``values`` (an equally long array; 1
    without it). Values of a feature named twice in a row add up. ``unit``
    scales every row to length 1. A row of zeros has zero coordinates, and
    there are fewer directions if the rows span no more. Rows with the same
    ``id`` stay rows of their own.
    """
    kinds = dict(rows.dtypes)
    id_kind, kind = kinds["id"], kinds["features"][6:-1]
    given = rows.select(*(c for c in ("id", "features", "values") if c in kinds)).where("features is not null")
    blocks = cut_lineage(given.mapInArrow(_packer(unit), (
        f"block long, ids array<{id_kind}>, features array<{kind}>, rows array<int>, cols array<int>, "
        "entries array<double>, held array<long>, longest double")))
    number, longest = blocks.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.max("longest"), F.lit(0.0))).first()
    held = blocks.select(F.explode(F.arrays_zip("features", "held")).alias("of")).groupBy(F.col("of.features").alias("feature")).agg(
        F.sum("of.held").alias("held"))
    least = number / COMMON
    while True:
        names = held.where(F.col("held") >= least).select("feature").toArrow()["feature"].combine_chunks()
        squares, found = _search(blocks, names, rank + SPARE, products, rank + 2)
        # As many rows of this length at least make up the weakest direction, so their features are in as many rows.
        enough = squares[rank - 1] / longest if len(squares) >= rank else 0.0
        if least <= max(enough, 1.0):
            break
        least = max(enough, least / 10) / 2
    width = found.shape[1]
    if not width:
        nothing = F.expr("cast(array() as array<double>)")
        return Directions(held.select("feature", nothing.alias("weights")).limit(0),
                          blocks.select(F.explode("ids").alias("id"), nothing.alias("coords")), squares)
    found = found / squares

    def weights(block: _Block) -> np.ndarray:
        part, at = block.only(names)
        return _short(block.back(part.times(found[at])))

    def ask(batches):
        for block in _blocks(batches):
            sums = weights(block)
            for at in range(0, len(sums), 1 << 16):
                part = sums[at : at + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block.number)), pa.array(np.arange(at, at + len(part), dtype=np.int32)),
                     block.features.slice(at, len(part)), _binary(part)], names=["block", "place", "feature", "sums"])

    def answer(table: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block({c: table[c][0] for c in table.column_names})
        w = weights(block)
        if len(told):
            w[told["place"].to_numpy()] = _bytes(told["sums"], width)
        y = block.times(_long(w))
        return pa.table({"ids": _one(block.ids), "placed": _one(pa.array(y.reshape(-1))), "gram": _gram(y)})

    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_gram(_long(_bytes(batch["sums"], width)))], names=["gram"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"block long, place int, feature {kind}, sums binary"
    of_rows = blocks.select("block", "ids", "features", "rows", "cols", "entries")
    met = cut_lineage(of_rows.mapInArrow(ask, schema).repartition(parts, "feature").sortWithinPartitions("feature").mapInArrow(_meet(width), schema))
    told = met.where("block is not null").select("block", "place", "sums")
    answered = cut_lineage(of_rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        answer, f"ids array<{id_kind}>, placed array<double>, gram array<double>"))
    named = met.where("feature is not null").select("feature", "sums")
    free = _inverse_root(_total(named.mapInArrow(lengths, "gram array<double>"), width))
    squares, q = _largest(free.T @ _total(answered, width) @ free, rank)
    turn = free @ q

    def turned(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["feature"], _rows(_long(_bytes(batch["sums"], width)) @ turn)], names=["feature", "weights"])

    def placed(batches):
        for batch in batches:
            for ids, y in zip(batch["ids"], batch["placed"]):
                yield pa.RecordBatch.from_arrays([ids.values, _rows(y.values.to_numpy().reshape(-1, width) @ turn)], names=["id", "coords"])

    return Directions(named.mapInArrow(turned, f"feature {kind}, weights array<double>"),
                      answered.select("ids", "placed").mapInArrow(placed, f"id {id_kind}, coords array<double>"), np.sqrt(squares))


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(matrix.reshape(-1)))


def place(rows: DataFrame, weights: DataFrame, unit: bool = False) -> DataFrame:
    """``id, coords`` of new rows under stored ``weights``; unknown features count for the length of a row only.

    ``rows`` is as for ``top_directions``, with an ``id`` of its own for every row.
    """
    value = F.get("values", F.col("at")) if "values" in rows.columns else F.when(F.col("feature").isNotNull(), 1.0)
    entries = rows.select("*", F.posexplode_outer("features").alias("at", "feature")).select("id", "feature", value.alias("value"))
    entries = entries.groupBy("id", "feature").agg(F.sum("value").alias("value"))
    n = weights.select(F.size("weights")).first()
    parts = entries.join(weights, "feature", "left").groupBy("id").agg(
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"),
        *(F.coalesce(F.sum(F.col("value") * F.get("weights", F.lit(j))), F.lit(0.0)).alias(f"c{j}") for j in range(n[0] if n else 0)))
    scale = F.when(F.col("length") > 0, F.col("length")).otherwise(1.0) if unit else F.lit(1.0)
    return parts.select("id", F.array(*(F.col(c) / scale for c in parts.columns[2:])).cast("array<double>").alias("coords"))
