"""A small sketch of the main directions of many vectors, which can be merged and carried on.

The sketch B of a matrix X has at most 100 rows (Frequent Directions). For
every unit vector u, ``|Xu|^2 - |Bu|^2`` lies between 0 and 1/101 of the sum of
X's squared entries, in whatever order vectors and sketches were merged: a
merge that leaves too many rows takes the same amount from the squared length
of over 100 directions, so all that is ever taken from one is bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_rows

SKETCH_ROWS = 100
# Numbers that one task holds before it hands on its sketches, and tasks that share the sketches of one group.
HELD_NUMBERS = 1 << 24
SHARES = 32
_SCHEMA = "gkey long, share int, sketch_row int, direction array<double>, deliveries long"


def shrink(rows: np.ndarray) -> np.ndarray:
    """At most ``SKETCH_ROWS`` rows that stand for all of ``rows``."""
    if len(rows) <= SKETCH_ROWS:
        return rows
    squares, turn = np.linalg.eigh(rows @ rows.T)
    squares, turn = squares[::-1], turn[:, ::-1]
    top = squares[:SKETCH_ROWS]
    # Directions at the level of rounding errors go, but never the only row.
    kept = max(int(np.count_nonzero(top > 1e-14 * top[0])), 1)
    left = np.maximum(top[:kept] - max(squares[SKETCH_ROWS], 0.0), 0.0)
    length = np.sqrt(np.divide(left, top[:kept], out=np.zeros(kept), where=top[:kept] > 0))
    return length[:, None] * (turn[:, :kept].T @ rows)


def _sketch(batches, sparse: bool, share: int):
    """Sketch the rows of every group, one row out per row of a sketch; the first one holds the number of deliveries."""
    held: dict = {}

    def flush():
        for key, (count, rows) in held.items():
            n = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, key)), pa.array(np.full(n, share, np.int32)), pa.array(np.arange(1, n + 1, dtype=np.int32)),
                 pa.array(list(rows), pa.list_(pa.float64())), pa.array([count] + [0] * (n - 1), pa.int64())],
                names=[c.split()[0] for c in _SCHEMA.split(", ")])
        held.clear()

    for batch in batches:
        keys = batch.column("gkey").to_numpy(zero_copy_only=False)
        for key in np.unique(keys):
            at = np.flatnonzero(keys == key)
            for part in np.array_split(at, -(-len(at) // (2 * SKETCH_ROWS))):
                if sparse:
                    x = dense_rows(batch.column("indices"), batch.column("values"), batch.column("width")[int(part[0])].as_py(), part)
                    count = len(part)
                else:
                    chosen = batch.take(pa.array(part))
                    x = pc.list_flatten(chosen.column("direction")).to_numpy(zero_copy_only=False).reshape(len(part), -1)
                    count = pc.sum(chosen.column("deliveries")).as_py()
                before, rows = held.get(int(key), (0, x[:0]))
                held[int(key)] = before + count, shrink(np.concatenate([rows, x]))
            if sparse and sum(rows.size for _, rows in held.values()) > HELD_NUMBERS:
                yield from flush()
    yield from flush()


def direction_sketches(vectors: DataFrame, key: str, width: str, earlier: DataFrame | None = None) -> DataFrame:
    """``key, sketch_row, direction, deliveries`` of every group of sparse vectors, merged with ``earlier`` sketches.

    ``deliveries`` is the number of vectors that the sketch stands for. Tasks
    sketch what they read, and sketches are merged in two steps, so no task
    depends on the size of a group.
    """
    def read(batches):
        yield from _sketch(batches, True, TaskContext.get().partitionId() % SHARES)

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_sketch(table.to_batches(), False, 0))

    rows = vectors.select(F.col(key).cast("long").alias("gkey"), F.col(width).alias("width"), "indices", "values")
    found = rows.mapInArrow(read, _SCHEMA).groupBy("gkey", "share").applyInArrow(merge, _SCHEMA)
    if earlier is not None:
        count = F.when(F.col("sketch_row") == 1, F.col("deliveries")).otherwise(0)
        found = found.unionByName(earlier.select(
            F.col(key).cast("long").alias("gkey"), F.lit(0).alias("share"), "sketch_row", "direction", count.alias("deliveries")))

    def finish(table: pa.Table) -> pa.Table:
        merged = merge(table)
        count = pa.array([pc.sum(merged.column("deliveries")).as_py()] * len(merged), pa.int64())
        return merged.set_column(merged.schema.get_field_index("deliveries"), "deliveries", count)

    return found.groupBy("gkey").applyInArrow(finish, _SCHEMA).select(
        F.col("gkey").alias(key), "sketch_row", "direction", "deliveries")
