"""Choosing clustering parameters, and judging how much a clustering owes to chance.

Both jobs cluster every collection several times. All of these fits run
together, each under a key of its own, so the vectors are validated once and
every pass over them serves all fits.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.operators.metrics import contingency, nmi_from_contingency
from kernelcluster.plans.clustering_jobs import DEFAULTS, collection_params, fit_together, settled
from kernelcluster.plans.kernel_jobs import median_distances
from kernelcluster.plans.vector_store import usable_vectors
from kernelcluster.sources.tables import cut_lineage, fresh_output_dir, read_table


def _median_widths(usable: DataFrame) -> dict:
    """Median landmark distance per collection (one row each), where it is above 0."""
    found = median_distances(usable).where("median_distance > 0")
    return {r["collection_id"]: r["median_distance"] for r in found.collect()}


def _usable_and_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    usable = cut_lineage(usable_vectors(spark, tables_dir))
    return usable, cut_lineage(usable.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n")))


def kernel_kmeans_tune(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       sketch_sizes: tuple = (100, 200), width_factors: tuple = (0.25, 0.5, 1.0),
                       seed: int = DEFAULTS["seed"]) -> DataFrame:
    """Cluster every collection under several kernel widths and sketch sizes and keep the best setting.

    The widths are multiples of the collection's median landmark distance (of
    the default width where that is 0). Settings are scored by geometric NMI
    against the labels; ties, and collections without any label, go to the
    first setting. Writes the score of every setting to ``<out>/scores`` and
    returns the assignments under the best ones, from ``<out>/assignments``:
    ``collection_id, sketch_size, sigma, nmi, vec_id, label, prediction``.
    """
    out_dir = out_dir or fresh_output_dir(spark, "kernel_kmeans_tune")
    collections = read_table(spark, tables_dir, "collections")
    usable, counts = _usable_and_counts(spark, tables_dir)
    widths = _median_widths(usable)
    runs = {}
    for size in sketch_sizes:
        for cid, params in collection_params(collections, counts, size, DEFAULTS["sigma"], seed).items():
            for factor in width_factors:
                sigma = factor * widths.get(cid, DEFAULTS["sigma"])
                runs[len(runs)] = (cid, replace(params, sigma=sigma))
    model, assigned = fit_together(usable, runs)
    settings = spark.createDataFrame(
        [(rid, cid, p.sketch_size, p.sigma) for rid, (cid, p) in runs.items()],
        "run_id bigint, collection_id bigint, sketch_size int, sigma double")
    scores = nmi_from_contingency(contingency(assigned.where("label is not null"), "run_id"), "run_id")
    scores = settings.join(scores, "run_id", "left").select(
        *settings.columns, F.col("n_pairs").alias("n_labelled"), F.col("nmi_geometric").alias("nmi"))
    scores.write.parquet(os.path.join(out_dir, "scores"))
    scores = spark.read.parquet(os.path.join(out_dir, "scores"))
    order = F.struct(F.coalesce("nmi", F.lit(-1.0)), -F.col("run_id"))
    best = scores.groupBy("collection_id").agg(F.max_by(F.struct("run_id", "sketch_size", "sigma", "nmi"), order).alias("best"))
    # One row per collection.
    best = F.broadcast(best.select("collection_id", "best.*"))
    table = os.path.join(out_dir, "assignments")
    assigned.join(best, "run_id").select(
        "collection_id", "sketch_size", "sigma", "nmi", "vec_id", "label", "prediction").write.parquet(table)
    model.release()
    return spark.read.parquet(table)


def agreement(assigned: DataFrame, group: str, run: str, item: str = "vec_id") -> DataFrame:
    """How far several clusterings of the same items agree, whatever their cluster numbers.

    ``assigned`` has a ``prediction`` for each ``item`` under each ``run`` of
    a ``group``. Returns per group the number of pairs of runs compared and the
    mean and least NMI over them; a group with one run has no row.
    """
    runs = assigned.groupBy(group, item).agg(F.sort_array(F.collect_list(F.struct(run, "prediction"))).alias("p"))
    first = runs.select(group, "p", F.posexplode("p").alias("at", "a"))
    pairs = first.select(group, "a", F.explode(F.slice("p", F.col("at") + 2, F.size("p"))).alias("b"))
    cells = contingency(pairs.select(
        F.struct(F.col(group), F.col(f"a.{run}").alias("x"), F.col(f"b.{run}").alias("y")).alias("pair"),
        F.col("a.prediction").alias("label"), F.col("b.prediction").alias("prediction")), "pair")
    return nmi_from_contingency(cells, "pair").groupBy(F.col(f"pair.{group}").alias(group)).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("nmi_geometric").alias("mean_nmi"), F.min("nmi_geometric").alias("least_nmi"))


def kernel_kmeans_stability(spark: SparkSession, tables_dir: str, seeds: tuple = (1, 2, 3, 4, 5),
                            sketch_size: int = 200) -> DataFrame:
    """Cluster every collection once per seed and report how far the results agree.

    Landmarks and starts are random; a clustering that changes with them says
    little about the data. The kernel width is the collection's median landmark
    distance. Returns ``collection_id, k, n`` (vectors), ``pairs`` (of seeds),
    and the mean and least NMI between the clusterings of two seeds.
    """
    collections = read_table(spark, tables_dir, "collections")
    usable, counts = _usable_and_counts(spark, tables_dir)
    widths = _median_widths(usable)
    params = collection_params(collections, counts, sketch_size, DEFAULTS["sigma"], seeds[0])
    runs = {}
    for cid, p in params.items():
        for seed in seeds:
            runs[len(runs)] = (cid, replace(p, sigma=widths.get(cid, p.sigma), seed=seed))
    model, assigned = fit_together(usable, runs)
    info = spark.createDataFrame([(rid, cid, p.k) for rid, (cid, p) in runs.items()],
                                 "run_id bigint, collection_id bigint, k int")
    agreed = agreement(assigned.join(F.broadcast(info), "run_id"), "collection_id", "run_id")
    sizes = info.select("collection_id", "k").distinct().join(counts, "collection_id")
    return settled(sizes.join(agreed, "collection_id", "left"), model)
