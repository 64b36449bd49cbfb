"""Silhouettes and kernel approximation errors against plain NumPy on all pairs."""

import numpy as np

from kernelcluster.operators.nystrom import approximation_errors


def _sparse(spark, points):
    rows = [(1, i, [j + 1 for j in range(len(p))], [float(v) for v in p]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "gkey long, vec_id long, indices array<int>, values array<double>")


def test_approximation_error_matches_numpy(spark):
    x = np.random.RandomState(6).randn(40, 3)
    rows = _sparse(spark, x)
    marks = spark.createDataFrame([(1, i + 1, p.tolist()) for i, p in enumerate(x[:12])],
                                  "gkey long, landmark_rank int, features array<double>")
    got = {(r["sketch_size"], r["sigma"]): r for r in approximation_errors(rows, marks, "gkey", (5, 30), (1.0, 3.0)).collect()}
    assert len(got) == 4
    for (c, s), r in got.items():
        z = x[:12][:c]
        kernel = np.exp(-((x[:, None] - z) ** 2).sum(axis=2) / (2 * s * s))
        q = np.linalg.eigh(kernel[: len(z)])[1][:, ::-1][:, : -(-len(z) // 2)]
        assert r["landmarks"] == len(z)
        assert abs(r["error"] - np.linalg.norm(kernel - kernel @ q @ q.T)) < 1e-8
        assert abs(r["norm"] - np.linalg.norm(kernel)) < 1e-8
