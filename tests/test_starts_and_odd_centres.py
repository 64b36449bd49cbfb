"""Starts of k-means, clusters that would stay empty, centres that are not finite, and variances of large numbers."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.operators.centers import squared_distances
from kernelcluster.plans import vector_store


def plain_start(x, weights, k, seed):
    """k-means++ that computes all distances anew for every centre."""
    rng, chosen, near = np.random.RandomState(seed), [], weights.astype(float)
    while len(chosen) < k and near.sum() > 0:
        at = np.searchsorted(np.cumsum(near), rng.rand() * near.sum(), side="right")
        chosen.append(min(int(at), int(np.flatnonzero(near)[-1])))
        near = weights * ((x[:, None] - x[None, chosen]) ** 2).sum(axis=2).min(axis=1)
    return x[chosen]


def test_centres_that_are_not_finite_are_never_nearest():
    x = np.array([[1.0, 2.0], [30.0, 4.0]])
    d2 = squared_distances(x, np.array([[np.nan, 0.0], [1.0, 2.0], [np.inf, 1.0], [30.0, 0.0], [-np.inf, np.nan]]))
    assert d2.argmin(axis=1).tolist() == [1, 3] and np.isinf(d2[:, [0, 2, 4]]).all()


def test_variance_of_large_numbers_that_differ_little(spark, tmp_path):
    spark.createDataFrame([(i, 1, 1.0, [1], [1e8 + i], None, None, i) for i in range(3)] + [(3, 2, 1.0, [1], [6.0], None, None, 0), (4, 2, 1.0, [], [], None, None, 0)], (
        "vec_id long, collection_id long, label double, indices array<int>, values array<double>, source string, "
        "observed_at timestamp, n long")).withColumn("ingested_at", F.timestamp_seconds("n")).write.parquet(f"{tmp_path}/vectors.parquet")
    spark.createDataFrame([(1, 2), (2, 1)], "collection_id long, num_features int").write.parquet(f"{tmp_path}/collections.parquet")
    found = {r[:2]: r[2:] for r in vector_store.collection_feature_stats(spark, str(tmp_path)).collect()}
    assert found[1, 1] == (3, 1e8 + 1, pytest.approx(2 / 3)) and found[1, 2] == (0, 0.0, 0.0) and found[2, 1] == (1, 3.0, 9.0)
