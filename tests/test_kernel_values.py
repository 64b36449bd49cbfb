"""Kernel features, fits and approximate reports against plain NumPy on whole collections."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.plans import kernel_jobs, tuning_jobs, vector_store


@pytest.fixture(scope="module")
def dense(spark, odd):
    rows = vector_store.labeled_dense_vectors(spark, odd).toPandas()
    return {c: (g["vec_id"].to_numpy(), np.array(g["features"].tolist())) for c, g in rows.groupby("collection_id")}


def kernel(x, z, sigma=10.0):
    return np.exp(-((x[:, None, :] - z[None, :, :]) ** 2).sum(axis=2) / (2 * sigma * sigma))


def per_vector(df, column):
    return {r["vec_id"]: r[column] for r in df.collect()}


def test_nystrom_jobs_match_numpy(spark, odd, dense):
    landmarks = kernel_jobs.landmark_sample_exact(spark, odd).toPandas().sort_values("landmark_rank")
    spectrum = kernel_jobs.nystrom_landmark_spectrum(spark, odd).toPandas().sort_values("rank")
    norms = per_vector(kernel_jobs.nystrom_feature_norms(spark, odd), "norm2")
    residuals = per_vector(kernel_jobs.nystrom_landmark_residual(spark, odd), "residual")
    features = per_vector(kernel_jobs.nystrom_features(spark, odd), "features")
    reduced = per_vector(kernel_jobs.kernel_svd_features(spark, odd), "features")
    for c, (ids, x) in dense.items():
        row = {v: i for i, v in enumerate(ids)}
        z = x[[row[v] for v in landmarks[landmarks.collection_id == c]["vec_id"]]]
        values, vectors = np.linalg.eigh(kernel(z, z))
        keep = math.ceil(len(z) / 2)
        values, vectors = values[::-1][:keep], vectors[:, ::-1][:, :keep]
        assert np.allclose(spectrum[spectrum.collection_id == c]["eigenvalue"], values)
        rows = kernel(x, z)
        missed = rows - rows @ vectors @ vectors.T
        assert np.allclose([residuals[v] for v in ids], np.linalg.norm(missed, axis=1), atol=1e-6)
        phi = np.array([features[v] for v in ids])
        assert phi.shape == (len(x), keep)
        assert np.allclose([norms[v] for v in ids], (phi**2).sum(axis=1))
        # Features of directions that are numerically null differ between solvers.
        sure = values > 1e-6 * values[0]
        assert np.allclose(np.abs(phi[:, sure]).sum(axis=0),
                           np.abs(rows @ vectors[:, sure] / np.sqrt(values[sure])).sum(axis=0), rtol=1e-4)
        top = np.linalg.svd(phi, compute_uv=False)
        b = np.array([reduced[v] for v in ids])
        assert np.allclose(np.linalg.norm(b, axis=0), top[: b.shape[1]], atol=1e-6)


def test_approximate_reports_keep_their_error_bounds(spark, odd, dense):
    quantiles = {r["collection_id"]: r for r in vector_store.norm_quantiles_approx(spark, odd).collect()}
    distinct = {r["collection_id"]: r for r in vector_store.approx_distinct_vectors(spark, odd).collect()}
    assert set(quantiles) == set(distinct) == set(dense)
    for c, (_, x) in dense.items():
        norms, n = np.sort(np.linalg.norm(x, axis=1)), len(x)
        assert quantiles[c]["n"] == distinct[c]["n"] == n
        for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            near = np.flatnonzero(np.isclose(norms, quantiles[c][name], rtol=1e-9)) + 1
            assert len(near) and near[0] <= math.ceil(p * n + 0.01 * n) and near[-1] >= math.floor(p * n - 0.01 * n)
        exact = len(np.unique(x, axis=0))
        assert abs(distinct[c]["distinct"] - exact) <= 0.05 * exact


def test_tuning_keeps_the_best_scored_setting(spark, odd, dense, tmp_path):
    out = str(tmp_path / "tuned")
    kept = tuning_jobs.kernel_kmeans_tune(spark, odd, out, sketch_sizes=(20, 40), width_factors=(0.5, 1.0))
    scores = spark.read.parquet(out + "/scores").toPandas()
    assert len(scores) == 4 * len(dense)
    best = scores.groupby("collection_id")["nmi"].max()
    rows = kept.groupBy("collection_id").agg(
        F.count_distinct("vec_id").alias("n"), F.count("*").alias("rows"), F.max("nmi").alias("nmi"),
        F.count_distinct("sigma", "sketch_size").alias("settings")).collect()
    assert {r["collection_id"]: r["n"] for r in rows} == {c: len(ids) for c, (ids, _) in dense.items()}
    for r in rows:
        assert r["rows"] == r["n"] and r["settings"] == 1
        assert r["nmi"] == best[r["collection_id"]] or (r["nmi"] is None and np.isnan(best[r["collection_id"]]))


def test_agreement_ignores_cluster_numbers(spark):
    runs = {1: [0, 0, 1, 1], 2: [1, 1, 0, 0], 3: [0, 1, 0, 1]}
    rows = [(7, run, v, p) for run, clusters in runs.items() for v, p in enumerate(clusters)]
    df = spark.createDataFrame(rows, "g long, run long, vec_id long, prediction int")
    (found,) = tuning_jobs.agreement(df, "g", "run").collect()
    # Runs 1 and 2 are the same clustering; run 3 shares nothing with either.
    assert found["pairs"] == 3 and abs(found["mean_nmi"] - 1 / 3) < 1e-9 and abs(found["least_nmi"]) < 1e-9


def test_stability_covers_every_collection(spark, odd, dense):
    found = tuning_jobs.kernel_kmeans_stability(spark, odd, seeds=(1, 2, 3), sketch_size=40).collect()
    assert {r["collection_id"]: r["n"] for r in found} == {c: len(ids) for c, (ids, _) in dense.items()}
    assert all(r["pairs"] == 3 and -1e-9 <= r["least_nmi"] <= r["mean_nmi"] <= 1 + 1e-9 for r in found)
