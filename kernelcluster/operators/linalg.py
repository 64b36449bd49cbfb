"""Tall-matrix linear algebra per group: Gram matrix, truncated SVD, projection.

A group (a collection or a clustering run) stacks its rows into a tall matrix
X. The Gram matrix X^T X is summed in two levels: every partition adds up its
rows inside ``mapInArrow`` (BLAS on dense chunks, outer products cell by cell
on sparse rows) and emits its partial sum, then an aggregate adds the partials.
The shuffle carries at most width^2 / 2 cells per partition and group, never
one row per input vector. The eigen-decomposition then runs per group in
``applyInPandas``: its input is the width x width Gram matrix, bounded by the
declared width, not by the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_rows, sparse_entries

# Column block edge of the partial Gram matrices, and doubles per dense chunk of rows.
GRAM_BLOCK = 1024
CHUNK_DOUBLES = 1 << 22
# Products per chunk of sparse rows expanded into their outer-product cells.
PAIR_CHUNK = 1 << 22
# Sparse rows are expanded cell by cell when that many products, times this
# factor, stay below the dense flop count; measured, one product added cell by
# cell costs a few thousand BLAS flops, so the sparse path is only taken where
# it wins by an order of magnitude (very wide, very sparse rows).
SPARSE_COST = 16384

# Eigenvalues of a Gram matrix up to this share of the largest are rounding errors, which leaves
# singular values down to about 5e-7 of the largest.
RANK_TOL = 2e-13

GRAM_SCHEMA = "gkey bigint, i int, j int, value double"


def _chunks(batch, rows, width, dense_input):
    step = max(1, CHUNK_DOUBLES // max(width, 1))
    feats = batch.column("features") if dense_input else None
    for start in range(0, len(rows), step):
        part = rows[start : start + step]
        if dense_input:
            flat = pc.list_flatten(feats.take(pa.array(part))).to_numpy(zero_copy_only=False)
            yield np.asarray(flat, dtype=np.float64).reshape(len(part), width)
        else:
            yield dense_rows(batch.column("indices"), batch.column("values"), width, part)


def sparse_pairs(indices: pa.Array, values: pa.Array, rows: np.ndarray):
    """0-based ``(i, j, product)`` for every cell i <= j of each chosen sparse row's outer product.

    Indices rise strictly within a valid row, so pairing every entry with
    itself and the entries after it yields each upper cell exactly once.
    """
    sub_i = indices.take(pa.array(rows))
    sub_v = values.take(pa.array(rows))
    lens = pc.fill_null(pc.list_value_length(sub_i), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    idx = pc.list_flatten(sub_i).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    val = pc.list_flatten(sub_v).to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.repeat(np.cumsum(lens), lens)
    partners = ends - np.arange(len(idx))
    a = np.repeat(np.arange(len(idx)), partners)
    b = a + (np.arange(len(a)) - np.repeat(np.cumsum(partners) - partners, partners))
    return idx[a], idx[b], val[a] * val[b]


def _add_block(acc, k, g):
    if k in acc:
        acc[k] += g
    else:
        acc[k] = g


def _add_dense(acc, key, x, block):
    for lo in range(0, x.shape[1], block):
        for hi in range(lo, x.shape[1], block):
            _add_block(acc, (int(key), lo, hi), x[:, lo : lo + block].T @ x[:, hi : hi + block])


def _add_pairs(acc, key, width, block, i, j, v):
    """Add upper cells into the dense blocks of ``acc``; diagonal blocks are kept whole (both triangles)."""
    mirror = (i // block == j // block) & (i != j)
    i, j, v = np.concatenate([i, j[mirror]]), np.concatenate([j, i[mirror]]), np.concatenate([v, v[mirror]])
    nb = -(-width // block)
    code = (i // block) * nb + j // block
    order = np.argsort(code, kind="stable")
    code, i, j, v = code[order], i[order], j[order], v[order]
    starts = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], len(code)]):
        lo, hi = int(code[a] // nb) * block, int(code[a] % nb) * block
        r, w = min(block, width - lo), min(block, width - hi)
        g = np.bincount((i[a:b] - lo) * w + (j[a:b] - hi), weights=v[a:b], minlength=r * w).reshape(r, w)
        _add_block(acc, (int(key), lo, hi), g)


def _pair_chunks(rows, pairs):
    """Split ``rows`` into consecutive runs of about ``PAIR_CHUNK`` products (at least one row each)."""
    cum = np.cumsum(pairs)
    start = 0
    while start < len(rows):
        base = cum[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(cum, base + PAIR_CHUNK, side="right")))
        yield rows[start:stop]
        start = stop


def _partial_blocks(batches, dense_input, block):
    """One partition's partial X^T X per group, as dense upper blocks ``{(key, lo, hi): block}``.

    Dense rows (or sparse rows that are not sparse enough to pay off) go
    through BLAS a chunk at a time; sparse rows add their outer products cell
    by cell, which costs the squared non-zero count per row instead of the
    squared width.
    """
    acc: dict = {}
    for batch in batches:
        keys = np.asarray(batch.column("gkey").to_numpy(zero_copy_only=False))
        widths = np.asarray(batch.column("width").to_numpy(zero_copy_only=False))
        lens = None
        if not dense_input:
            lens = pc.fill_null(pc.list_value_length(batch.column("indices")), 0).to_numpy(
                zero_copy_only=False).astype(np.int64)
        for key in np.unique(keys):
            rows = np.nonzero(keys == key)[0]
            width = int(widths[rows[0]])
            if lens is not None:
                pairs = lens[rows] * (lens[rows] + 1) // 2
                if int(pairs.sum()) * SPARSE_COST < len(rows) * width * width:
                    # The last block is always there, so the blocks tell the declared width.
                    last = (width - 1) // block * block
                    _add_block(acc, (int(key), last, last), np.zeros((width - last, width - last)))
                    for part in _pair_chunks(rows, pairs):
                        i, j, v = sparse_pairs(batch.column("indices"), batch.column("values"), part)
                        _add_pairs(acc, key, width, block, i, j, v)
                    continue
            for x in _chunks(batch, rows, width, dense_input):
                _add_dense(acc, key, x, block)
    return acc


def gram_cells(df: DataFrame, key: str, width: str, features: str | None = None) -> DataFrame:
    """Non-zero cells ``(key, i, j, value)``, 1 <= i <= j <= width, of each group's X^T X.

    ``df`` holds sparse ``indices``/``values`` columns, or a dense array column
    named by ``features``. ``width`` is the group's vector width.
    """
    return (
        _partial_blocks_tree(df, key, width, features, GRAM_BLOCK, 32)
        .groupBy("gkey", "bi", "bj")
        .applyInArrow(_block_cells, GRAM_SCHEMA)
        .withColumnRenamed("gkey", key)
    )


BLOCK_SCHEMA = "gkey bigint, bi int, bj int, rows int, cols int, value array<double>"
# Partial blocks in flight: ``pos`` is null for a dense block, else the
# row-major positions of the non-zero ``value`` entries.
PARTIAL_SCHEMA = "gkey bigint, bi int, bj int, _salt int, rows int, cols int, pos array<int>, value array<double>"


def _block_row(key, bi, bj, salt, g, final=False):
    """One block as a record batch; sparse (positions and values) when that is smaller."""
    flat = g.reshape(-1)
    nz = np.flatnonzero(flat)
    sparse = not final and 3 * len(nz) < 2 * len(flat)
    arrays = [pa.array([key], pa.int64()), pa.array([bi], pa.int32()), pa.array([bj], pa.int32())]
    names = ["gkey", "bi", "bj"]
    if not final:
        arrays.append(pa.array([salt], pa.int32()))
        names.append("_salt")
    arrays += [pa.array([g.shape[0]], pa.int32()), pa.array([g.shape[1]], pa.int32())]
    names += ["rows", "cols"]
    if not final:
        arrays.append(pa.array([nz.astype(np.int32) if sparse else None], pa.list_(pa.int32())))
        names.append("pos")
    arrays.append(pa.array([flat[nz] if sparse else flat], pa.list_(pa.float64())))
    names.append("value")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _block_partition(batches, dense_input, block):
    """Per partition: the upper blocks of each group's partial X^T X, one block per row."""
    for (key, bi, bj), g in _partial_blocks(batches, dense_input, block).items():
        yield _block_row(key, bi, bj, 0, g)


def _block_total(table: pa.Table) -> np.ndarray:
    """The sum of the partial blocks of one cell range; dense rows through one reshape, sparse ones by position."""
    r, c = table.column("rows")[0].as_py(), table.column("cols")[0].as_py()
    pos = table.column("pos").combine_chunks()
    val = table.column("value").combine_chunks()
    dense = pc.is_null(pos)
    total = np.zeros(r * c)
    d_val = val.filter(dense)
    if len(d_val):
        total += pc.list_flatten(d_val).to_numpy(zero_copy_only=False).reshape(len(d_val), r * c).sum(axis=0)
    sparse = pc.invert(dense)
    s_pos = pc.list_flatten(pos.filter(sparse)).to_numpy(zero_copy_only=False)
    if len(s_pos):
        s_val = pc.list_flatten(val.filter(sparse)).to_numpy(zero_copy_only=False)
        total += np.bincount(s_pos, weights=s_val, minlength=r * c)
    return total.reshape(r, c)


def _sum_blocks(table: pa.Table, final: bool) -> pa.Table:
    first = [table.column(n)[0].as_py() for n in ("gkey", "bi", "bj", "_salt")]
    return pa.Table.from_batches([_block_row(*first, _block_total(table), final=final)])


def _block_cells(table: pa.Table) -> pa.Table:
    """The non-zero upper cells of one block."""
    key, lo, hi = (table.column(n)[0].as_py() for n in ("gkey", "bi", "bj"))
    total = _block_total(table)
    i, j = np.nonzero(np.triu(total) if lo == hi else total)
    return pa.table({"gkey": np.full(len(i), key, np.int64), "i": (i + lo + 1).astype(np.int32),
                     "j": (j + hi + 1).astype(np.int32), "value": total[i, j]})


def gram_blocks(df: DataFrame, key: str, width: str, features: str | None = None,
                block: int = GRAM_BLOCK, fan_in: int = 32) -> DataFrame:
    """Each group's X^T X as dense upper blocks ``(key, bi, bj, rows, cols, value)``.

    ``bi`` and ``bj`` are the 0-based row and column offsets of a block.

    Every partition adds up its rows into one partial block set per group;
    the partials are summed in a tree whose levels each add up at most
    ``fan_in`` partials of one cell range (partition ids divided by
    ``fan_in`` per level), so no task holds more than ``fan_in`` blocks
    however many partitions the input has; small inputs take one level.
    Partial blocks travel as non-zero positions and values while that is
    smaller than the dense block, which is the case for partitions holding
    few sparse rows.
    """
    return _block_sums(_partial_blocks_tree(df, key, width, features, block, fan_in)).withColumnRenamed("gkey", key)


def _block_sums(partials: DataFrame) -> DataFrame:
    return partials.groupBy("gkey", "bi", "bj").applyInArrow(lambda t: _sum_blocks(t, True), BLOCK_SCHEMA)


def derived_gram_blocks(df: DataFrame, derive, block: int = GRAM_BLOCK, fan_in: int = 32) -> DataFrame:
    """Like ``gram_blocks``, for dense matrices that are computed from ``df`` and never leave the task.

    ``derive(batch)`` yields ``(group, matrix)`` for an Arrow batch of ``df``,
    which may have several groups for the same rows.
    """
    def partial(batches):
        acc: dict = {}
        for batch in batches:
            for key, x in derive(batch):
                _add_dense(acc, key, x, block)
        for (key, bi, bj), g in acc.items():
            yield _block_row(key, bi, bj, 0, g)

    return _block_sums(_tree(df.mapInArrow(partial, PARTIAL_SCHEMA), fan_in))


def _partial_blocks_tree(df: DataFrame, key: str, width: str, features: str | None, block: int, fan_in: int) -> DataFrame:
    """All levels of the tree but the last."""
    dense_input = features is not None
    cols = [F.col(key).cast("long").alias("gkey"), F.col(width).cast("int").alias("width")]
    if dense_input:
        cols.append(F.col(features).cast("array<double>").alias("features"))
    else:
        cols += [F.col("indices"), F.col("values")]
    inputs = df.select(*cols)
    return _tree(inputs.mapInArrow(lambda it: _block_partition(it, dense_input, block), PARTIAL_SCHEMA), fan_in)


def _tree(partials: DataFrame, fan_in: int) -> DataFrame:
    # An estimate is enough: the count only sets how many levels the tree has.
    spark = partials.sparkSession
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    level = partials.withColumn("_salt", F.spark_partition_id())
    fan_in = max(2, int(fan_in))
    while count > fan_in:
        count = -(-count // fan_in)
        level = level.withColumn("_salt", F.floor(F.col("_salt") / F.lit(fan_in)).cast("int")).groupBy(
            "gkey", "bi", "bj", "_salt").applyInArrow(lambda t: _sum_blocks(t, False), PARTIAL_SCHEMA)
    return level


def truncated_svd_from_blocks(blocks: DataFrame, key: str, rank: int) -> DataFrame:
    """Top ``rank`` singular values and sign-fixed right singular vectors per group from Gram blocks.

    One task per group assembles its width x width Gram matrix (bounded by
    the declared width, not the row count) and decomposes it.
    """
    s = int(rank)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        d = int(max((pdf["bi"] + pdf["rows"]).max(), (pdf["bj"] + pdf["cols"]).max()))
        g = np.zeros((d, d))
        for bi, bj, r, c, v in zip(pdf["bi"], pdf["bj"], pdf["rows"], pdf["cols"], pdf["value"]):
            b = np.asarray(v, dtype=np.float64).reshape(r, c)
            g[bi : bi + r, bj : bj + c] = b
            if bi != bj:
                g[bj : bj + c, bi : bi + r] = b.T
        w, vec = top_eigenpairs(g, s)
        return pd.DataFrame({
            "gkey": np.full(len(w), int(pdf["gkey"].iloc[0]), dtype=np.int64),
            "rank": np.arange(1, len(w) + 1, dtype=np.int32),
            "singular_value": np.sqrt(np.maximum(w, 0.0)),
            "vector": [vec[:, r].tolist() for r in range(len(w))],
        })

    return blocks.withColumnRenamed(key, "gkey").groupBy("gkey").applyInPandas(solve, SVD_SCHEMA).withColumnRenamed(
        "gkey", key)


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude element (lowest position on ties) is positive."""
    out = vectors.copy()
    for r in range(out.shape[1]):
        col = out[:, r]
        pos = int(np.argmax(np.abs(col)))
        if col[pos] < 0:
            out[:, r] = -col
    return out


def pivoted_cholesky(gram: np.ndarray, rel_tol: float = 1e-12, max_rank: int | None = None) -> np.ndarray:
    """``L`` (d x r) with ``gram ~= L L^T``, taking the largest remaining diagonal first.

    Stops when the remaining diagonal is below ``rel_tol`` times the largest
    initial one, so for a Gram matrix of rank r it costs O(d r^2) rather
    than the O(d^3) of a full eigen-decomposition.
    """
    d = gram.shape[0]
    limit = d if max_rank is None else min(d, int(max_rank))
    diag = np.diag(gram).astype(np.float64).copy()
    if d == 0 or diag.max() <= 0:
        return np.zeros((d, 0))
    stop = diag.max() * rel_tol
    L = np.zeros((d, limit))
    for k in range(limit):
        j = int(np.argmax(diag))
        if diag[j] <= stop:
            return L[:, :k]
        col = (gram[:, j] - L[:, :k] @ L[j, :k]) / np.sqrt(diag[j])
        L[:, k] = col
        diag -= col * col
        diag[j] = 0.0
    return L


def top_eigenpairs(gram: np.ndarray, count: int, rank_tol: float = RANK_TOL):
    """Largest ``count`` eigenpairs of a symmetric PSD matrix, dropping numerically zero ones.

    Wide matrices of low rank (a Gram matrix with fewer rows than columns)
    are first factored by a pivoted Cholesky decomposition; the eigenpairs of
    the small r x r matrix L^T L then give those of the Gram matrix.
    """
    d = gram.shape[0]
    if d > 256:
        L = pivoted_cholesky(gram, max_rank=d // 4)
        if L.shape[1] < d // 4:
            w, u = np.linalg.eigh(L.T @ L)
            v = L @ u
            norms = np.linalg.norm(v, axis=0)
            v = v / np.where(norms > 0, norms, 1.0)
            return _top(w, v, count, rank_tol)
    w, v = np.linalg.eigh(gram)
    return _top(w, v, count, rank_tol)


def _top(w, v, count, rank_tol):
    order = np.argsort(w)[::-1]
    w, v = w[order], v[:, order]
    if len(w) == 0 or w[0] <= 0:
        return w[:0], v[:, :0]
    keep = w > w[0] * rank_tol
    t = min(int(count), int(keep.sum()))
    return w[:t], sign_fixed(v[:, :t])


SVD_SCHEMA = "gkey bigint, rank int, singular_value double, vector array<double>"


@dataclass
class Projection:
    """Per group key, a width x t matrix whose columns are the directions to project on."""

    matrices: dict


def collect_projection(svd: DataFrame, key: str, expected_cells: int | None = None,
                       max_bytes: int = 256 * 1024 * 1024) -> Projection:
    """Stack each group's right singular vectors into a width x t matrix on the driver.

    ``expected_cells`` bounds the numbers collected (rank times the sum of
    the widths); it is checked before the single collecting job. Without it
    the size is measured by an extra job first.
    """
    cells = expected_cells
    if cells is None:
        cells = svd.agg(F.sum(F.size("vector")).alias("c")).first()["c"] or 0
    if cells * 8 > max_bytes:
        raise ValueError(f"projection matrices need {cells * 8} bytes, above the {max_bytes} byte bound")
    mats: dict = {}
    for r in svd.select(key, "rank", "vector").collect():
        mats.setdefault(int(r[key]), []).append((int(r["rank"]), r["vector"]))
    return Projection(
        {k: np.array([v for _, v in sorted(rows)], dtype=np.float64).T for k, rows in mats.items()}
    )


def _project_batch(matrices, keys, a, b, dense_input):
    keys_np = np.asarray(keys.to_numpy(zero_copy_only=False))
    n = len(keys_np)
    lens = np.zeros(n, dtype=np.int64)
    for k, m in matrices.items():
        lens[keys_np == k] = m.shape[1]
    if not dense_input:
        lens[np.asarray(pc.is_null(a).to_numpy(zero_copy_only=False))] = 0
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    out = np.zeros(int(offsets[-1]))
    for k in np.unique(keys_np):
        m = matrices.get(int(k))
        if m is None or m.shape[1] == 0:
            continue
        rows = np.nonzero((keys_np == k) & (lens > 0))[0]
        if not len(rows):
            continue
        if dense_input:
            x = np.asarray(pc.list_flatten(a.take(pa.array(rows))).to_numpy(zero_copy_only=False), dtype=np.float64)
            y = x.reshape(len(rows), m.shape[0]) @ m
        else:
            sub_i, sub_v = a.take(pa.array(rows)), b.take(pa.array(rows))
            parent, idx, val = sparse_entries(sub_i, sub_v, np.full(len(rows), m.shape[0]))
            y = np.zeros((len(rows), m.shape[1]))
            np.add.at(y, parent, m[idx] * val[:, None])
        t = m.shape[1]
        pos = (offsets[rows][:, None] + np.arange(t)[None, :]).reshape(-1)
        out[pos] = y.reshape(-1)
    mask = pa.array(lens == 0) if not matrices else pa.array(np.isin(keys_np, list(matrices), invert=True))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out), mask=mask)


def projector(proj: Projection, dense_input: bool):
    """Arrow UDF returning ``x . v_r`` for each direction r of the row's group."""
    matrices = proj.matrices
    if dense_input:

        @F.arrow_udf("array<double>")
        def project_dense(keys: pa.Array, features: pa.Array) -> pa.Array:
            return _project_batch(matrices, keys, features, None, True)

        return project_dense

    @F.arrow_udf("array<double>")
    def project_sparse(keys: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        return _project_batch(matrices, keys, indices, values, False)

    return project_sparse
