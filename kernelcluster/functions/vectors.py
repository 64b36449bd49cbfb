"""Column expressions over sparse labelled vectors.

A stored vector is a pair of arrays: 1-based ``indices`` and the ``values`` at
those positions. Everything here is a plain Spark expression (or, for the one
scatter that SQL cannot do cheaply, an Arrow-batched UDF), so it stays on the
JVM side and inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Reasons a stored vector is rejected, in the order they are tested.
VECTOR_REASONS = (
    "null_vector",
    "unknown_collection",
    "length_mismatch",
    "index_order",
    "index_range",
    "non_finite",
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strictly_increasing(arr) -> Column:
    """True when every element is larger than the one before (empty and single arrays too)."""
    a = _c(arr)
    n = F.greatest(F.size(a) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(a, 1, n), F.slice(a, 2, n), lambda x, y: y > x)
    return F.coalesce(F.forall(pairs, lambda ok: ok), F.lit(False))


def all_finite(arr) -> Column:
    """True when no element is NaN, infinite or null."""
    return F.coalesce(
        F.forall(_c(arr), lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(INF))),
        F.lit(False),
    )


def indices_in_range(arr, width) -> Column:
    """True when every index lies in 1..width."""
    w = _c(width)
    return F.coalesce(F.forall(_c(arr), lambda i: (i >= 1) & (i <= w)), F.lit(False))


def vector_problem(indices="indices", values="values", width="num_features") -> Column:
    """First reason a vector is unusable, or null when it is valid.

    ``width`` is the collection's declared width, null when the collection is
    not catalogued. An empty pair of arrays is the zero vector and is valid.
    """
    i, v, w = _c(indices), _c(values), _c(width)
    return (
        F.when(i.isNull() | v.isNull(), F.lit("null_vector"))
        .when(w.isNull(), F.lit("unknown_collection"))
        .when(F.size(i) != F.size(v), F.lit("length_mismatch"))
        .when(~strictly_increasing(i), F.lit("index_order"))
        .when(~indices_in_range(i, w), F.lit("index_range"))
        .when(~all_finite(v), F.lit("non_finite"))
    )


def label_to_int(label="label") -> Column:
    """Truncate a raw double label toward zero; null, NaN and out-of-range values give null."""
    lab = _c(label)
    return F.when(~F.isnan(lab), lab.try_cast("int"))


def seeded_hash(key, seed) -> Column:
    """Lower-case hex md5 of the text ``seed:key``; orders rows reproducibly."""
    seed_text = seed if isinstance(seed, Column) else F.lit(str(int(seed)))
    return F.md5(F.concat(seed_text.cast("string"), F.lit(":"), _c(key).cast("string")))


def hash_unit(h) -> Column:
    """The first 8 hex digits of a seeded hash as a number in [0, 1)."""
    return F.conv(F.substring(_c(h), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def clean_source(source="source") -> Column:
    """Trim white space, lower-case and turn ``_`` into ``-``; null stays null."""
    s = F.regexp_replace(_c(source), r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(s), "_", "-")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / hour) * hour)


def sparse_norm(values="values") -> Column:
    """Euclidean length of a sparse vector."""
    return F.sqrt(F.aggregate(_c(values), F.lit(0.0), lambda acc, v: acc + v * v))


def sparse_nnz(values="values") -> Column:
    """Number of stored entries whose value is not zero."""
    return F.size(F.filter(_c(values), lambda v: v != 0))


# --- dense scatter ----------------------------------------------------------


def sparse_entries(indices: pa.Array, values: pa.Array, widths: np.ndarray):
    """``(row, zero-based position, value)`` of every entry of the well-formed rows of a batch.

    Spark may evaluate a UDF before a filter on the same rows (when filters
    on UDF output are combined), so rows with unequal arrays and entries
    outside 1..width are skipped here rather than trusted; such rows come
    out as zeros and are removed by the caller's filter.
    """
    if not len(indices):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    li = pc.fill_null(pc.list_value_length(indices), 0).to_numpy(zero_copy_only=False)
    lv = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
    ok_row = li == lv
    rows_i = pc.list_parent_indices(indices).to_numpy()
    rows_v = pc.list_parent_indices(values).to_numpy()
    idx = pc.fill_null(pc.list_flatten(indices), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    val = pc.list_flatten(values).to_numpy(zero_copy_only=False).astype(np.float64)
    idx, rows = idx[ok_row[rows_i]], rows_i[ok_row[rows_i]]
    val = val[ok_row[rows_v]]
    keep = (idx >= 1) & (idx <= widths[rows])
    return rows[keep], idx[keep] - 1, val[keep]


def scatter_dense(indices: pa.Array, values: pa.Array, width: np.ndarray):
    """Scatter an Arrow batch of sparse rows into one flat dense buffer.

    Returns ``(flat, offsets)`` where row r occupies
    ``flat[offsets[r]:offsets[r + 1]]``. Rows whose indices are null stay zero.
    """
    widths = np.nan_to_num(np.asarray(width, dtype=np.float64)).astype(np.int64)
    offsets = np.zeros(len(widths) + 1, dtype=np.int64)
    np.cumsum(widths, out=offsets[1:])
    flat = np.zeros(int(offsets[-1]), dtype=np.float64)
    rows, pos, val = sparse_entries(indices, values, widths)
    if len(pos):
        flat[offsets[rows] + pos] = val
    return flat, offsets


def dense_rows(indices: pa.Array, values: pa.Array, width: int, rows: np.ndarray) -> np.ndarray:
    """Dense ``len(rows) x width`` matrix of the chosen rows of an Arrow batch."""
    sub_i = indices.take(pa.array(rows))
    sub_v = values.take(pa.array(rows))
    flat, _ = scatter_dense(sub_i, sub_v, np.full(len(rows), width))
    return flat.reshape(len(rows), width)


def _dense_batch(indices: pa.Array, values: pa.Array, width: pa.Array) -> pa.Array:
    w = width.to_numpy(zero_copy_only=False)
    flat, offsets = scatter_dense(indices, values, w)
    mask = pc.or_(pc.is_null(indices), pc.is_null(width))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat), mask=mask)


def dense_vector(indices="indices", values="values", width="num_features") -> Column:
    """Dense ``width``-long array of a sparse vector: element i-1 holds the value at index i.

    One Arrow batch is scattered at a time; null arrays or width give null.
    """
    udf = F.arrow_udf(_dense_batch, "array<double>")
    return udf(_c(indices), _c(values), _c(width))
