"""Weighted landmarks, direction sketches and cluster matching against plain NumPy."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.operators.direction_sketch import SKETCH_ROWS, direction_sketches, shrink
from kernelcluster.operators.nystrom import fit_nystrom, leverage_scores, nystrom_transform
from kernelcluster.operators.sampling import exact_landmarks, weighted_landmarks
from kernelcluster.operators.scaling import feature_ranges, scale_vectors
from kernelcluster.plans import kernel_jobs, vector_store


def sparse(spark, x, group=0):
    rows = [(i, group, (np.flatnonzero(v) + 1).tolist(), [float(n) for n in v[v != 0]], len(v)) for i, v in enumerate(x)]
    return spark.createDataFrame(
        rows, "vec_id long, collection_id long, indices array<int>, values array<double>, num_features int")


def test_leverage_sample_matches_numpy(spark, odd):
    dense = vector_store.labeled_dense_vectors(spark, odd).toPandas()
    pilots = kernel_jobs.landmark_rows(spark, odd).toPandas()
    found = {r["vec_id"]: r for r in kernel_jobs.landmark_sample_leverage(spark, odd).collect()}
    units = {r["vec_id"]: int(r["h"][:8], 16) / 2**32 for r in vector_store.usable_vectors(spark, odd).select(
        "vec_id", F.md5(F.concat(F.lit("43:"), F.col("vec_id").cast("string"))).alias("h")).collect()}
    drawn = 0
    for c, rows in dense.groupby("collection_id"):
        x, z = np.array(rows["features"].tolist()), np.array(pilots[pilots.collection_id == c]["features"].tolist())
        kernel = lambda a, b: np.exp(-((a[:, None] - b[None]) ** 2).sum(axis=2) / 200)
        k = kernel(x, z)
        score = 1 - (k * np.linalg.solve(kernel(z, z) + np.eye(len(z)), k.T).T).sum(axis=1)
        probability = np.minimum(1, 200 * score / score.sum())
        for v, s, p in zip(rows["vec_id"], score, probability):
            assert (v in found) == (units[v] < p)
            if v in found:
                drawn += 1
                assert np.allclose([found[v]["score"], found[v]["probability"]], [s, p], atol=1e-9)
    assert drawn == len(found) > 0


def test_leverage_finds_the_rare_groups_that_a_uniform_sample_misses(spark):
    """One crowd and 20 far groups of 5: with 60 landmarks each, weighted ones leave less of the kernel unexplained."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 6)) * 60
    x = np.concatenate([rng.normal(size=(3000, 6)), np.repeat(centres, 5, axis=0) + rng.normal(size=(100, 6))])
    rows = sparse(spark, x)
    dense = rows.withColumn("features", vector_store.dense_vector())
    uniform = exact_landmarks(dense, 60, 42)
    score = leverage_scores(uniform, "collection_id", 10.0)
    draws = [weighted_landmarks(dense.repartition(n).withColumn("score", score("collection_id", "indices", "values")), 60, 43)
             for n in (2, 7)]
    assert {r[0] for r in draws[0].select("vec_id").collect()} == {r[0] for r in draws[1].select("vec_id").collect()}
    chosen = exact_landmarks(draws[0], 60, 1)
    missed = []
    for landmarks in (uniform, chosen):
        norm = nystrom_transform(fit_nystrom(landmarks, "collection_id", 10.0), "norm2")
        missed.append(rows.agg(F.sum(1 - norm("collection_id", "indices", "values"))).first()[0])
    assert missed[1] < 0.8 * missed[0]


def assert_bound(x, b):
    gap = np.linalg.eigvalsh(x.T @ x - b.T @ b)
    total = (x * x).sum()
    assert 1 <= len(b) <= SKETCH_ROWS and gap[0] >= -1e-9 * total and gap[-1] <= total / 100 + 1e-9 * total


def test_sketches_keep_their_bound_in_any_merge_order(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 150)) * rng.uniform(0, 2, 150) ** 4
    parts = np.array_split(x, 9)
    for order in (range(9), [4, 0, 8, 2, 6, 1, 7, 3, 5]):
        b = x[:0]
        for i in order:
            b = shrink(np.concatenate([shrink(parts[i]), b]))
        assert_bound(x, b)
    first = direction_sketches(sparse(spark, x[:1000]).repartition(5), "collection_id", "num_features")
    both = direction_sketches(sparse(spark, x[1000:]).repartition(40), "collection_id", "num_features", first).collect()
    assert {r["deliveries"] for r in both} == {3000}
    assert_bound(x, np.array([r["direction"] for r in both]))
    zeros = direction_sketches(sparse(spark, np.zeros((250, 3))), "collection_id", "num_features").collect()
    assert [(r["direction"], r["deliveries"]) for r in zeros] == [([0.0] * 3, 250)]


def test_scaling_keeps_its_ranges_for_later_vectors(spark):
    ranges = feature_ranges(sparse(spark, np.array([[2.0, -1.0, 0.0], [4.0, 0.0, 0.0]])))
    assert sorted((r["feature"], r["low"], r["high"]) for r in ranges.collect()) == [(1, 2.0, 4.0), (2, -1.0, 0.0), (3, 0.0, 0.0)]
    later = scale_vectors(sparse(spark, np.array([[3.0, -0.5, 7.0], [0.0, 0.0, 0.0]])), ranges).orderBy("vec_id").collect()
    assert [r["features"] for r in later] == [[0.5, 0.5, 0.0], [-1.0, 1.0, 0.0]]
