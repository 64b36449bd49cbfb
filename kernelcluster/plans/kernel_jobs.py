"""Per-collection kernel and spectral jobs: landmarks, kernel rows, Gram, SVD, Nystrom.

All of them start from the current valid vectors of each collection. The
fitted state (landmarks, the landmark kernel factor, singular vectors) is
bounded by the sketch size and the collection widths, never by the number of
vectors; it is measured before it is collected and is shipped to the
executors inside Arrow UDFs, which do every per-row product a batch at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_vector
from kernelcluster.operators.linalg import (
    collect_projection,
    gram_blocks,
    gram_cells,
    projector,
    truncated_svd_from_blocks,
)
from kernelcluster.operators.nystrom import approximation_errors, fit_nystrom, leverage_scores, nystrom_transform
from kernelcluster.operators.sampling import bernoulli_landmarks, exact_landmarks, sample_fraction as _fraction, weighted_landmarks
from kernelcluster.plans.vector_store import usable_vectors
from kernelcluster.sources.tables import cut_lineage, read_table

DEFAULT_SKETCH = 200
DEFAULT_SEED = 42
DEFAULT_SIGMA = 10.0
DEFAULT_RANK = 20


def _check_sigma(sigma: float) -> float:
    sigma = float(sigma)
    if not (sigma > 0 and math.isfinite(sigma)):
        raise ValueError("sigma must be finite and above 0")
    return sigma


def sample_fraction(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH) -> DataFrame:
    """Usable vectors per collection and the landmark fraction min(1, c / n)."""
    return _fraction(usable_vectors(spark, tables_dir), sketch_size)


def landmark_sample_bernoulli(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded Bernoulli landmarks with expected size c per collection."""
    v = usable_vectors(spark, tables_dir).select("vec_id", "collection_id")
    return bernoulli_landmarks(v, sketch_size, seed).select("vec_id", "collection_id")


def landmark_rows(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """The exact-size landmarks with their dense vectors: ``collection_id, landmark_rank, vec_id, features``."""
    return _landmarks_of(usable_vectors(spark, tables_dir), sketch_size, seed)


def _landmarks_of(usable: DataFrame, sketch_size: int, seed: int) -> DataFrame:
    return exact_landmarks(usable, sketch_size, seed).select(
        "collection_id", F.col("landmark_rank").cast("int"), "vec_id",
        dense_vector("indices", "values", "num_features").alias("features"),
    )


def landmark_sample_exact(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(c, n) landmarks per collection in seeded hash order."""
    v = usable_vectors(spark, tables_dir).select("vec_id", "collection_id")
    lm = exact_landmarks(v, sketch_size, seed)
    return lm.select("collection_id", F.col("landmark_rank").cast("int"), "vec_id")


def landmark_sample_leverage(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                             seed: int = DEFAULT_SEED, sigma: float = DEFAULT_SIGMA) -> DataFrame:
    """Landmarks drawn by how badly a first, uniform sample explains a vector, so that rare groups get some.

    About ``sketch_size`` rows per collection, or fewer where most vectors are
    sure to be drawn. Draws use the seed after the one of the first sample.
    """
    v = usable_vectors(spark, tables_dir)
    score = leverage_scores(landmark_rows(spark, tables_dir, sketch_size, seed), "collection_id", _check_sigma(sigma))
    scored = v.select("vec_id", "collection_id", score(F.col("collection_id"), F.col("indices"), F.col("values")).alias("score"))
    # Kept, since the scores are read twice: for their sums and for the draw.
    return weighted_landmarks(cut_lineage(scored), sketch_size, seed + 1).select(
        "vec_id", "collection_id", "score", "probability")


def width_sum(spark: SparkSession, tables_dir: str) -> int:
    """Sum of the declared widths of all catalogued collections (a bound on per-collection state)."""
    return int(read_table(spark, tables_dir, "collections").agg(F.sum("num_features")).first()[0] or 0)


def fitted_nystrom(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                   seed: int = DEFAULT_SEED, sigma: float = DEFAULT_SIGMA) -> dict:
    """Nystrom state per collection from its exact-size landmarks (at most c x width numbers each)."""
    return fit_nystrom(landmark_rows(spark, tables_dir, sketch_size, seed), "collection_id", _check_sigma(sigma))


def _per_vector(spark: SparkSession, tables_dir: str, output: str, name: str, heads: dict | None = None,
                models: dict | None = None) -> DataFrame:
    models = models if models is not None else fitted_nystrom(spark, tables_dir)
    v = usable_vectors(spark, tables_dir)
    udf = nystrom_transform(models, output, heads)
    return v.select("vec_id", "collection_id", udf(F.col("collection_id"), F.col("indices"), F.col("values")).alias(name))


def landmark_kernel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's kernel values against its collection's landmarks, in landmark order."""
    return _per_vector(spark, tables_dir, "kernel", "kernel")


def landmark_self_kernel(spark: SparkSession, tables_dir: str, sigma: float = DEFAULT_SIGMA) -> DataFrame:
    """Kernel of every ordered landmark pair per collection, diagonal included.

    A self-join of the landmarks on ``collection_id``; its input is bounded
    by the sketch size per collection, and the output is the quadratic matrix
    asked for. Distances are summed exactly in SQL, so the matrix is exactly
    symmetric with a diagonal of 1.
    """
    sigma = _check_sigma(sigma)
    lm = landmark_rows(spark, tables_dir)
    left = lm.select("collection_id", F.col("landmark_rank").alias("left_rank"), F.col("features").alias("a"))
    right = lm.select("collection_id", F.col("landmark_rank").alias("right_rank"), F.col("features").alias("b"))
    d2 = F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, t: s + t)
    return left.join(right, "collection_id").select(
        "collection_id", "left_rank", "right_rank", F.exp(-d2 / F.lit(2.0 * sigma * sigma)).alias("kernel"))


def sigma_median_heuristic(spark: SparkSession, tables_dir: str, sketch_size: int = DEFAULT_SKETCH,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Median Euclidean distance over unordered pairs of distinct landmarks, per collection.

    The median is the distance at position ceil(p / 2) of p pairs, which is
    ``percentile_disc(0.5)``; the pair count per collection is at most
    c (c - 1) / 2, bounded by the sketch size.
    """
    return median_distances(usable_vectors(spark, tables_dir), sketch_size, seed)


def median_distances(usable: DataFrame, sketch_size: int = DEFAULT_SKETCH, seed: int = DEFAULT_SEED) -> DataFrame:
    """``sigma_median_heuristic`` for vectors that are validated already."""
    # Both sides of the pairs and the counts need the landmarks, which are few; drawing them reads every vector.
    lm = cut_lineage(_landmarks_of(usable, sketch_size, seed))
    left = lm.select("collection_id", F.col("landmark_rank").alias("l"), F.col("features").alias("a"))
    right = lm.select("collection_id", F.col("landmark_rank").alias("r"), F.col("features").alias("b"))
    d = F.sqrt(F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, t: s + t))
    pairs = left.join(right, "collection_id").where(F.col("l") < F.col("r")).select("collection_id", d.alias("d"))
    med = pairs.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").alias("median_distance"))
    counts = lm.groupBy("collection_id").agg(F.count(F.lit(1)).alias("landmarks"))
    return counts.join(med, "collection_id", "left").select(
        "collection_id", "landmarks",
        F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"),
        "median_distance",
    )


def feature_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero cells (i <= j) of every collection's uncentred X^T X."""
    v = usable_vectors(spark, tables_dir)
    return gram_cells(v.select("collection_id", "num_features", "indices", "values"), "collection_id", "num_features")


def _svd(spark: SparkSession, tables_dir: str, rank: int) -> DataFrame:
    v = usable_vectors(spark, tables_dir).select("collection_id", "num_features", "indices", "values")
    return truncated_svd_from_blocks(gram_blocks(v, "collection_id", "num_features"), "collection_id", rank)


def truncated_svd(spark: SparkSession, tables_dir: str, rank: int = DEFAULT_RANK) -> DataFrame:
    """Top singular values and sign-fixed right singular vectors per collection, uncentred."""
    return _svd(spark, tables_dir, rank).select("collection_id", "rank", "singular_value", "vector")


def svd_reduce(spark: SparkSession, tables_dir: str, rank: int = DEFAULT_RANK) -> DataFrame:
    """Every vector projected on its collection's top right singular vectors."""
    proj = collect_projection(_svd(spark, tables_dir, rank), "collection_id",
                              expected_cells=int(rank) * width_sum(spark, tables_dir))
    v = usable_vectors(spark, tables_dir)
    udf = projector(proj, dense_input=False)
    return v.select("vec_id", "collection_id",
                    udf(F.col("collection_id"), F.col("indices"), F.col("values")).alias("reduced"))


def nystrom_landmark_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The l = ceil(m / 2) largest eigenvalues of each collection's landmark kernel matrix."""
    models = fitted_nystrom(spark, tables_dir)
    rows = [(k, r + 1, float(lam)) for k, g in models.items() for r, lam in enumerate(g.eigenvalues)]
    return spark.createDataFrame(rows, "collection_id bigint, rank int, eigenvalue double")


def nystrom_approximation_error(spark: SparkSession, tables_dir: str, sketch_sizes: tuple = (100, 200, 400),
                                sigmas: tuple = (5.0, 10.0, 20.0), seed: int = DEFAULT_SEED) -> DataFrame:
    """How much of each collection's kernel rows the kept landmark eigenvectors miss, per sketch size and width.

    Use it to choose both: ``error`` is the Frobenius norm of what is missed
    over all vectors, ``relative_error`` its share of the whole.
    """
    landmarks = landmark_rows(spark, tables_dir, max(sketch_sizes), seed)
    errors = approximation_errors(usable_vectors(spark, tables_dir), landmarks, "collection_id", sketch_sizes,
                                  tuple(map(_check_sigma, sigmas)))
    return errors.select("collection_id", "sketch_size", "sigma", "landmarks", "error",
                         (F.col("error") / F.col("norm")).alias("relative_error"))


def nystrom_feature_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|phi(x)|^2 per vector, the Nystrom approximation of kernel(x, x)."""
    return _per_vector(spark, tables_dir, "norm2", "norm2")


def nystrom_landmark_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each landmark kernel row outside the span of the kept eigenvectors."""
    return _per_vector(spark, tables_dir, "residual", "residual")


def nystrom_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phi(x) per vector: l features whose dot products approximate the Gaussian kernel."""
    return _per_vector(spark, tables_dir, "features", "features")


def kernel_svd_features(spark: SparkSession, tables_dir: str, rank: int = DEFAULT_RANK,
                        sketch_size: int = DEFAULT_SKETCH, seed: int = DEFAULT_SEED,
                        sigma: float = DEFAULT_SIGMA) -> DataFrame:
    """Nystrom features reduced to their top uncentred singular directions, per collection.

    Two passes over the vectors: the first sums the l x l Gram matrix of the
    Nystrom features per partition; the second projects every vector with
    the fused matrix U V, so that the n x l features are never stored.
    """
    models = fitted_nystrom(spark, tables_dir, sketch_size, seed, sigma)
    v = usable_vectors(spark, tables_dir)
    feats = nystrom_transform(models, "features")
    v = v.where(F.col("collection_id").isin(list(models)))
    phi = v.select("collection_id", feats(F.col("collection_id"), F.col("indices"), F.col("values")).alias("phi"))
    phi = phi.withColumn("l", F.size("phi"))
    svd = truncated_svd_from_blocks(gram_blocks(phi, "collection_id", "l", features="phi"), "collection_id", rank)
    proj = collect_projection(svd, "collection_id",
                              expected_cells=int(rank) * sum(g.factor.shape[1] for g in models.values()))
    heads = {k: models[k].factor @ proj.matrices[k] for k in proj.matrices if k in models}
    udf = nystrom_transform(models, "project", heads)
    return v.select("vec_id", "collection_id",
                    udf(F.col("collection_id"), F.col("indices"), F.col("values")).alias("features"))

