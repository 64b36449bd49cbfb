"""Rare groups, wide vectors and large samples, where shortcuts would change results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from kernelcluster.operators.linalg import gram_blocks, truncated_svd_from_blocks
from kernelcluster.operators.sampling import exact_landmarks
from kernelcluster.plans import kernel_jobs, vector_store


def test_singular_vectors_have_the_declared_width(spark):
    df = spark.createDataFrame([(0, 5000, [1, 2], [3.0, 4.0]), (0, 5000, [2], [1.0])],
                               "g long, w int, indices array<int>, values array<double>")
    svd = truncated_svd_from_blocks(gram_blocks(df, "g", "w"), "g", 5).orderBy("rank").collect()
    x = np.array([[3.0, 4.0], [0.0, 1.0]])
    assert np.allclose([r["singular_value"] for r in svd], np.linalg.svd(x)[1])
    assert all(len(r["vector"]) == 5000 and not any(r["vector"][2:]) for r in svd)


def test_a_small_singular_value_is_kept_and_a_zero_one_is_not(spark):
    df = spark.createDataFrame([(0, 3, [1e6, 0.0, 0.0]), (0, 3, [0.0, 1.0, 0.0])], "g long, w int, x array<double>")
    svd = truncated_svd_from_blocks(gram_blocks(df, "g", "w", features="x"), "g", 3).orderBy("rank").collect()
    assert np.allclose([r["singular_value"] for r in svd], [1e6, 1.0])


def test_large_samples_are_the_first_rows_in_hash_order(spark):
    rows = spark.range(9000).select(F.lit(1).alias("collection_id"), F.col("id").alias("vec_id"))
    order = [r["vec_id"] for r in rows.orderBy(F.md5(F.concat(F.lit("7:"), F.col("vec_id").cast("string"))), "vec_id").collect()]
    large = exact_landmarks(rows, 5000, 7).orderBy("landmark_rank").collect()
    assert [r["vec_id"] for r in large] == order[:5000]


def dense_matrices(spark, tables):
    rows = vector_store.labeled_dense_vectors(spark, tables).toPandas()
    return {c: np.array(g["features"].tolist()) for c, g in rows.groupby("collection_id")}


def test_svd_jobs_match_numpy(spark, odd):
    x = dense_matrices(spark, odd)
    svd = kernel_jobs.truncated_svd(spark, odd).toPandas()
    assert set(svd["collection_id"]) <= set(x)
    for c, m in x.items():
        want = np.linalg.svd(m, compute_uv=False)
        want = want[want > want.max(initial=0) * 5e-7][:20]
        got = svd[svd.collection_id == c].sort_values("rank")
        assert np.allclose(got["singular_value"], want)
        for s, v in zip(got["singular_value"], got["vector"]):
            assert len(v) == m.shape[1] and np.isclose(np.linalg.norm(m @ v), s)
