"""Nyström features for the Gaussian kernel.

For a group (a collection or a clustering run) with m landmarks Z and kernel
κ(x, z) = exp(-|x - z|^2 / (2 σ^2)):

* W = κ(Z, Z) = Q Λ Q^T, eigenvalues descending;
* l = ceil(m / 2) pairs are kept, and of those only λ_r > m · ε · λ_1
  (ε = 2.22e-16) are inverted, so repeated landmarks cannot blow up;
* U = Q_l Λ_l^(-1/2) (zero columns for the dropped pairs);
* φ(x) = c_x U with c_x = κ(x, Z), so φ(x)·φ(y) ≈ κ(x, y).

Fitting factors the m x m matrix W of each group in a task of its own and
collects the result, whose size is bounded by the sketch size. Everything per row (c_x, φ, and
products with later factors) happens inside one Arrow UDF per batch, so the
n x m kernel block C is never materialized as rows or shuffled.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_rows
from kernelcluster.operators.centers import squared_distances
from kernelcluster.operators.linalg import sign_fixed
from kernelcluster.sources.tables import cut_lineage

EPS = 2.22e-16
CHUNK_DOUBLES = 1 << 19
DEFAULT_MAX_LANDMARK_BYTES = 512 * 1024 * 1024


@dataclass
class NystromGroup:
    """Fitted state of one group."""

    sigma: float
    landmarks: np.ndarray  # m x d
    center: np.ndarray  # mean landmark, subtracted before distances
    landmark_sq: np.ndarray  # |z - center|^2 per landmark
    eigenvalues: np.ndarray  # top l eigenvalues of W, descending
    eigenvectors: np.ndarray  # m x l, sign-fixed
    factor: np.ndarray  # U, m x l

    @property
    def width(self) -> int:
        return self.landmarks.shape[1]


def landmark_distances(x: np.ndarray, g: NystromGroup) -> np.ndarray:
    """|x - z|^2 for every row of ``x`` and every landmark of ``g``."""
    xc = x - g.center
    d2 = (xc * xc).sum(axis=1)[:, None] + g.landmark_sq
    d2 -= 2.0 * (xc @ (g.landmarks - g.center).T)
    return np.maximum(d2, 0.0, out=d2)


def gaussian_kernel_rows(x: np.ndarray, g: NystromGroup) -> np.ndarray:
    """κ(x, z) for every row of ``x`` and every landmark of ``g``."""
    return np.exp(landmark_distances(x, g) / (-2.0 * g.sigma * g.sigma))


def kernel_group(landmarks: np.ndarray, sigma: float) -> NystromGroup:
    """What kernel rows need, without a factor."""
    z = np.ascontiguousarray(landmarks, dtype=np.float64)
    m = z.shape[0]
    center = z.mean(axis=0)
    zc = z - center
    return NystromGroup(sigma, z, center, (zc * zc).sum(axis=1), np.zeros(0), np.zeros((m, 0)), np.zeros((m, 0)))


def fit_group(landmarks: np.ndarray, sigma: float) -> NystromGroup:
    """Factor the landmark kernel matrix of one group."""
    g = kernel_group(landmarks, sigma)
    z, m = g.landmarks, len(g.landmarks)
    w = gaussian_kernel_rows(z, g)
    w = (w + w.T) / 2.0
    np.fill_diagonal(w, 1.0)
    lam, q = np.linalg.eigh(w)
    order = np.argsort(lam)[::-1]
    lam, q = lam[order], q[:, order]
    l_keep = math.ceil(m / 2)
    lam, q = lam[:l_keep], sign_fixed(q[:, :l_keep])
    usable = lam > m * EPS * lam[0] if len(lam) else np.zeros(0, bool)
    factor = np.zeros_like(q)
    factor[:, usable] = q[:, usable] / np.sqrt(lam[usable])
    g.eigenvalues, g.eigenvectors, g.factor = lam, q, factor
    return g


def fit_landmarks(landmarks: DataFrame, key: str, fit, max_bytes: int = DEFAULT_MAX_LANDMARK_BYTES) -> dict:
    """``{key: fit(key, dense landmarks in rank order)}``, computed on the executors, one task per group.

    ``landmarks`` holds ``key``, ``landmark_rank`` and dense ``features``.
    A group has no more landmarks than rows, whatever its sketch size, so the
    landmarks there are get measured before any model is collected.
    """
    landmarks = cut_lineage(landmarks.select(F.col(key).cast("long").alias("gkey"), "landmark_rank", "features"))
    cells = landmarks.agg(F.sum(F.size("features")).alias("c")).first()["c"] or 0
    if cells * 8 > max_bytes:
        raise ValueError(f"landmarks need {cells * 8} bytes, above the {max_bytes} byte bound; lower the sketch size")

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("landmark_rank")
        group = table.column("gkey")[0].as_py()
        flat = pc.list_flatten(table.column("features").combine_chunks()).to_numpy(zero_copy_only=False)
        model = fit(group, np.asarray(flat, dtype=np.float64).reshape(len(table), -1))
        return pa.table({"gkey": pa.array([group], pa.int64()), "model": pa.array([pickle.dumps(model)], pa.binary())})

    models = landmarks.groupBy("gkey").applyInArrow(work, "gkey long, model binary")
    return {r["gkey"]: pickle.loads(r["model"]) for r in models.collect()}


def fit_nystrom(landmarks: DataFrame, key: str, sigma) -> dict:
    """Fit every group; ``sigma`` is one number or a ``{key: sigma}`` mapping."""
    return fit_landmarks(landmarks, key, lambda k, z: fit_group(z, sigma[k] if isinstance(sigma, dict) else float(sigma)))


def approximation_errors(rows: DataFrame, landmarks: DataFrame, key: str, sketch_sizes: tuple, sigmas: tuple) -> DataFrame:
    """What the kept eigenvectors miss of each group's kernel rows, for several sketch sizes and widths.

    ``rows`` are sparse (``key, indices, values``). The landmarks of a smaller
    sketch are the first of a larger one, so distances are computed once.
    Returns ``key, sketch_size, sigma, landmarks`` and the Frobenius norms
    ``error`` and ``norm``.
    """
    def fit(_, z):
        return z, {(c, s): fit_group(z[:c], s).eigenvectors for c in sketch_sizes for s in sigmas}

    models = fit_landmarks(landmarks, key, fit)

    def measure(batches):
        sums = {}
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for k in np.unique(keys):
                z, kept = models[int(k)]
                at = np.nonzero(keys == k)[0]
                step = max(1, CHUNK_DOUBLES // max(z.shape))
                for part in (at[i : i + step] for i in range(0, len(at), step)):
                    d2 = squared_distances(dense_rows(batch.column(1), batch.column(2), z.shape[1], part), z)
                    for (c, s), q in kept.items():
                        kernel = np.exp(-d2[:, :c] / (2.0 * s * s))
                        missed = kernel - (kernel @ q) @ q.T
                        total = sums.setdefault((int(k), c, s, len(q)), np.zeros(2))
                        total += (missed * missed).sum(), (kernel * kernel).sum()
        columns = list(zip(*((*k, *v) for k, v in sums.items()))) or [()] * 6
        types = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["gkey", "sketch_size", "sigma", "landmarks", "error", "norm"])

    parts = rows.select(F.col(key).cast("long").alias("gkey"), "indices", "values").mapInArrow(
        measure, "gkey long, sketch_size int, sigma double, landmarks long, error double, norm double")
    return parts.groupBy("gkey", "sketch_size", "sigma", "landmarks").agg(
        F.sqrt(F.sum("error")).alias("error"), F.sqrt(F.sum("norm")).alias("norm")).withColumnRenamed("gkey", key)


# --- per-row transforms -----------------------------------------------------

OUTPUTS = {
    "kernel": "array<double>",
    "features": "array<double>",
    "project": "array<double>",
    "norm2": "double",
    "residual": "double",
    "leverage": "double",
}


def _row_values(kernel: np.ndarray, g: NystromGroup, output: str, head):
    if output == "kernel":
        return kernel
    if output == "features":
        return kernel @ g.factor
    if output == "project":
        return kernel @ head
    if output == "norm2":
        f = kernel @ g.factor
        return (f * f).sum(axis=1)
    if output == "leverage":
        return 1.0 - ((kernel @ head) ** 2).sum(axis=1)
    proj = (kernel @ g.eigenvectors) @ g.eigenvectors.T
    r = kernel - proj
    return np.sqrt((r * r).sum(axis=1))


def _transform_batch(models, heads, output, keys, indices, values, dense_input):
    keys_np = np.asarray(keys.to_numpy(zero_copy_only=False))
    n = len(keys_np)
    null_rows = np.asarray(pc.is_null(indices).to_numpy(zero_copy_only=False)) if n else np.zeros(0, bool)
    present = np.isin(keys_np, list(models)) & ~null_rows
    scalar = output in ("norm2", "residual", "leverage")
    if scalar:
        out = np.zeros(n)
    else:
        lens = np.zeros(n, dtype=np.int64)
        for k, g in models.items():
            width = {"kernel": g.landmarks.shape[0], "features": g.factor.shape[1]}.get(output)
            if width is None:
                width = heads[k].shape[1] if k in heads else 0
            lens[(keys_np == k) & present] = width
        offsets = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(lens, out=offsets[1:])
        out = np.zeros(int(offsets[-1]))
    for k in np.unique(keys_np[present]):
        g = models[int(k)]
        head = heads.get(int(k)) if heads else None
        if output == "project" and head is None:
            continue
        rows = np.nonzero((keys_np == k) & present)[0]
        step = max(g.landmarks.shape[0], CHUNK_DOUBLES // max(g.width, g.landmarks.shape[0], 1))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            if dense_input:
                flat = pc.list_flatten(indices.take(pa.array(part))).to_numpy(zero_copy_only=False)
                x = np.asarray(flat, dtype=np.float64).reshape(len(part), g.width)
            else:
                x = dense_rows(indices, values, g.width, part)
            y = _row_values(gaussian_kernel_rows(x, g), g, output, head)
            if scalar:
                out[part] = y
            else:
                t = y.shape[1]
                out[(offsets[part][:, None] + np.arange(t)[None, :]).reshape(-1)] = y.reshape(-1)
    mask = pa.array(~present)
    if scalar:
        return pa.array(out, mask=~present)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out), mask=mask)


def nystrom_transform(models: dict, output: str, heads: dict | None = None, dense_input: bool = False):
    """Arrow UDF over ``(key, indices, values)`` or ``(key, features)``.

    ``output``: ``kernel`` (c_x in landmark order), ``features`` (φ),
    ``project`` (c_x times ``heads[key]``, e.g. U V for reduced features),
    ``norm2`` (|φ|^2, the approximated κ(x, x)), ``residual`` (length of
    c_x minus its projection on the kept eigenvectors) or ``leverage`` (see
    :func:`leverage_scores`). Rows of groups with no model give null.
    """
    heads = heads or {}
    rtype = OUTPUTS[output]
    if dense_input:

        @F.arrow_udf(rtype)
        def transform_dense(keys: pa.Array, features: pa.Array) -> pa.Array:
            return _transform_batch(models, heads, output, keys, features, None, True)

        return transform_dense

    @F.arrow_udf(rtype)
    def transform_sparse(keys: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        return _transform_batch(models, heads, output, keys, indices, values, False)

    return transform_sparse


def leverage_scores(pilots: DataFrame, key: str, sigma: float):
    """Arrow UDF over ``(key, indices, values)``: how badly the pilots of its group explain a vector, from 0 to 1.

    The score is ``1 - c (W + I)^-1 c^T`` with c the vector's kernel row and W
    the pilots' kernel matrix, an estimate of its ridge leverage. ``pilots``
    are landmarks as :func:`fit_landmarks` takes them.
    """
    def fit(_, z):
        g = kernel_group(z, sigma)
        lower = np.linalg.cholesky(gaussian_kernel_rows(g.landmarks, g) + np.eye(len(z)))
        return g, np.linalg.inv(lower).T

    fitted = fit_landmarks(pilots, key, fit)
    return nystrom_transform({k: g for k, (g, _) in fitted.items()}, "leverage", {k: head for k, (_, head) in fitted.items()})
