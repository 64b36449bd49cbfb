"""Small hand-made inputs with known answers, one per building block."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_vector
from kernelcluster.operators.linalg import (
    Projection,
    gram_blocks,
    gram_cells,
    projector,
    sparse_pairs,
    truncated_svd_from_blocks,
)
from kernelcluster.operators.nystrom import fit_group, nystrom_transform

LIBSVM_TEXT = "# c\n0 1:1.0 3:2.0\n\n1 2:0.5\n2.9 1:-1.0 4:3.0\n-1.9 4:1.0\n3\n1 0:1\n1 3:1 2:1\n"


FOUR = np.array([[0, 0], [1, 0], [0, 2], [3, 1]], dtype=float)


def test_four_point_nystrom_state():
    g = fit_group(FOUR, 1.0)
    assert np.allclose(g.eigenvalues, [1.649330, 1.002170], atol=1e-6)
    feats = (np.exp(-((FOUR[:, None, :] - FOUR[None, :, :]) ** 2).sum(-1) / 2.0)) @ g.factor
    assert np.allclose((feats ** 2).sum(1), [0.785377, 0.772036, 0.180618, 0.913469], atol=1e-6)
    two = fit_group(FOUR[:2], 1.0)
    k = np.exp(-((FOUR[:, None, :] - FOUR[None, :2, :]) ** 2).sum(-1) / 2.0)
    assert np.allclose((k @ two.factor).ravel(), [0.896251, 0.896251, 0.121294, 0.049553], atol=1e-6)


def test_four_point_transform_on_spark(spark):
    g = fit_group(FOUR, 1.0)
    df = spark.createDataFrame([(0, i, FOUR[i].tolist()) for i in range(4)], "g long, id long, x array<double>")
    udf = nystrom_transform({0: g}, "norm2", dense_input=True)
    got = [r.n for r in df.select("id", udf("g", "x").alias("n")).orderBy("id").collect()]
    assert np.allclose(got, [0.785377, 0.772036, 0.180618, 0.913469], atol=1e-6)
    kern = nystrom_transform({0: g}, "kernel", dense_input=True)
    row = df.where("id = 0").select(kern("g", "x").alias("k")).first().k
    assert np.allclose(row, [1, 0.606531, 0.135335, 0.006738], atol=1e-6)


def test_matrix_projection(spark):
    m = np.array([[1, 0], [0, 2], [1, -1]], dtype=float)
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0])], "g long, x array<double>")
    out = df.select(projector(Projection({0: m}), dense_input=True)("g", "x").alias("y")).first().y
    assert list(out) == [4.0, 1.0]


def test_svd_is_not_pca(spark):
    rows = [(0, [10.0, 1.0]), (0, [10.0, -1.0]), (0, [10.0, 2.0]), (0, [10.0, -2.0])]
    df = spark.createDataFrame(rows, "g long, x array<double>").withColumn("w", F.lit(2))
    for block in (1, 1024):
        svd = truncated_svd_from_blocks(gram_blocks(df, "g", "w", features="x", block=block), "g", 2)
        svd = svd.orderBy("rank").collect()
        assert np.allclose([r.singular_value for r in svd], [20.0, 3.162278], atol=1e-6)
        assert np.allclose(svd[0].vector, [1.0, 0.0])


def test_block_and_cell_gram_agree_with_numpy(spark):
    rng = np.random.RandomState(5)
    x = rng.normal(size=(40, 7))
    df = spark.createDataFrame([(i % 2, x[i].tolist()) for i in range(40)], "g long, x array<double>").withColumn(
        "w", F.lit(7)).repartition(3)
    for g in (0, 1):
        want = x[g::2].T @ x[g::2]
        u, sv, vt = np.linalg.svd(x[g::2], full_matrices=False)
        got = truncated_svd_from_blocks(gram_blocks(df, "g", "w", features="x", block=3), "g", 7).where(
            f"g = {g}").orderBy("rank").collect()
        assert np.allclose([r.singular_value for r in got], sv, atol=1e-9)
        v = np.array([r.vector for r in got]).T
        assert np.allclose(v @ np.diag([r.singular_value ** 2 for r in got]) @ v.T, want, atol=1e-8)


def _sparse_rows(rng, n, width, density):
    rows = []
    for _ in range(n):
        k = rng.binomial(width, density)
        idx = np.sort(rng.choice(width, k, replace=False)) + 1
        rows.append((idx.tolist(), rng.normal(size=k).tolist()))
    rows.append(([], []))
    return rows


def _dense_of(rows, width):
    x = np.zeros((len(rows), width))
    for r, (idx, val) in enumerate(rows):
        x[r, np.array(idx, dtype=int) - 1] = val
    return x


def test_sparse_outer_products_cover_each_upper_cell_once():
    import pyarrow as pa

    rows = [([1, 3, 4], [2.0, -1.0, 0.5]), ([], []), ([2], [3.0])]
    i, j, v = sparse_pairs(pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                           pa.array([r[1] for r in rows], pa.list_(pa.float64())), np.array([0, 1, 2]))
    got = sorted(zip(i.tolist(), j.tolist(), v.tolist()))
    assert got == [(0, 0, 4.0), (0, 2, -2.0), (0, 3, 1.0), (1, 1, 9.0), (2, 2, 1.0), (2, 3, -0.5), (3, 3, 0.25)]


@pytest.mark.parametrize("width,density,block", [(3000, 0.01, 1024), (60, 0.05, 16), (24, 0.8, 7)])
def test_sparse_and_dense_rows_give_the_same_gram(spark, width, density, block):
    rng = np.random.default_rng(width)
    rows = _sparse_rows(rng, 200, width, density)
    want = _dense_of(rows, width).T @ _dense_of(rows, width)
    df = spark.createDataFrame([(1, width, i, v) for i, v in rows],
                               "g long, w int, indices array<int>, values array<double>").repartition(7)
    # fan_in 2 over 7 partitions sums the partials in a three-level tree.
    for fan_in in (32, 2):
        got = np.zeros((width, width))
        for r in gram_blocks(df, "g", "w", block=block, fan_in=fan_in).collect():
            b = np.array(r.value).reshape(r.rows, r.cols)
            got[r.bi:r.bi + r.rows, r.bj:r.bj + r.cols] = b
            got[r.bj:r.bj + r.cols, r.bi:r.bi + r.rows] = b.T
        assert np.allclose(got, want, atol=1e-9)
    cells = np.zeros((width, width))
    for r in gram_cells(df, "g", "w").collect():
        cells[r.i - 1, r.j - 1] = r.value
    assert np.allclose(cells, np.triu(want), atol=1e-9)


def _blobs():
    rows = []
    centres = [(0, 0), (10, 0), (0, 10)]
    for i in range(300):
        lab, j = divmod(i, 100)
        cx, cy = centres[lab]
        rows.append((i, lab, [cx + 0.1 * (j % 10 - 4.5), cy + 0.1 * (j // 10 - 4.5)]))
    return rows


def _rings():
    rows = []
    for i in range(400):
        lab = i // 200
        t = 2 * math.pi * (i % 200) / 200
        r = 0.5 if lab == 0 else 4.0
        rows.append((i, lab, [r * math.cos(t), r * math.sin(t)]))
    return rows


def test_full_size_nystrom_reproduces_its_kernel_approximation(spark):
    rng = np.random.RandomState(3)
    x = rng.normal(size=(60, 5))
    z = x[:20]
    g = fit_group(z, 2.0)
    c = np.exp(-((x[:, None] - z[None]) ** 2).sum(-1) / 8.0)
    w = np.exp(-((z[:, None] - z[None]) ** 2).sum(-1) / 8.0)
    lam, q = np.linalg.eigh(w)
    top = np.argsort(lam)[::-1][:10]
    w_l_pinv = q[:, top] @ np.diag(1 / lam[top]) @ q[:, top].T
    df = spark.createDataFrame([(0, i, x[i].tolist()) for i in range(60)], "g long, id long, x array<double>")
    phi = np.array([r.f for r in df.select("id", nystrom_transform({0: g}, "features", dense_input=True)(
        "g", "x").alias("f")).orderBy("id").collect()])
    assert phi.shape == (60, 10)
    assert np.allclose(phi @ phi.T, c @ w_l_pinv @ c.T, atol=1e-8)
    assert np.all((phi ** 2).sum(1) <= 1 + 1e-9)
