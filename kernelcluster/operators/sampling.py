"""Landmark sampling.

Landmarks are chosen by a seeded hash of the row key, never by row order or
partitioning, so the same data and seed always give the same landmarks.

* Bernoulli form: keep a row when its hash unit ``u`` is below ``c / n``; the
  expected sample size is ``c``. One count per group, then a filter.
* Exact form: the ``min(c, n)`` rows with the smallest ``(hash, key)`` per
  group, numbered in that order. Written as ``row_number() <= c`` so that
  Spark inserts a per-partition group limit before the shuffle: each map task
  forwards at most ``c`` rows per group, however large or skewed the group.
* Weighted form: keep a row with a chance in proportion to its score, such as
  its leverage, so that rows unlike the others are not missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import hash_unit, seeded_hash


# Largest rank for which Spark cuts each partition of a window before the shuffle.
GROUP_LIMIT = 1000
PARTS = 64


def sample_fraction(df: DataFrame, sketch_size: int, group: str = "collection_id") -> DataFrame:
    """Per group: ``n`` rows, the sketch size and the sampling fraction ``min(1, c / n)``."""
    c = int(sketch_size)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n")).select(
        group,
        "n",
        F.lit(c).cast("int").alias("sketch_size"),
        F.least(F.lit(1.0), F.lit(float(c)) / F.col("n")).alias("fraction"),
    )


def bernoulli_landmarks(
    df: DataFrame, sketch_size: int, seed: int, group: str = "collection_id", key: str = "vec_id"
) -> DataFrame:
    """Rows with ``u < c / n`` in their group (every row when ``c >= n``)."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    u = hash_unit(seeded_hash(key, seed))
    return (
        df.join(counts, group)
        .where(u < F.lit(float(sketch_size)) / F.col("_n"))
        .drop("_n")
    )


def exact_landmarks(
    df: DataFrame,
    sketch_size,
    seed,
    group: str = "collection_id",
    key: str = "vec_id",
    rank_col: str = "landmark_rank",
    max_sketch_size: int | None = None,
) -> DataFrame:
    """The ``min(c, n)`` rows with the smallest ``(hash, key)`` per group, ranked from 1.

    ``sketch_size`` and ``seed`` may be numbers or columns (per-group values,
    as for clustering runs). With per-group sizes pass ``max_sketch_size``, a
    literal bound that lets Spark cut every partition to that many rows per
    group before the shuffle.
    """
    h = seeded_hash(key, seed if isinstance(seed, Column) else int(seed))
    order = Window.partitionBy(group).orderBy(h, F.col(key))
    bound = max_sketch_size if isinstance(sketch_size, Column) else int(sketch_size)
    if bound is None or bound > GROUP_LIMIT:
        # Spark no longer cuts partitions for so many rows: pick the first of small parts of each group, then of those.
        parts = Window.partitionBy(group, "_part").orderBy(h, F.col(key))
        df = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS))).withColumn("_first", F.row_number().over(parts))
        df = df.where(F.col("_first") <= sketch_size).drop("_part", "_first")
    ranked = df.withColumn(rank_col, F.row_number().over(order))
    if isinstance(sketch_size, Column):
        bound = int(max_sketch_size) if max_sketch_size is not None else None
        if bound is not None:
            ranked = ranked.where(F.col(rank_col) <= F.lit(bound))
        return ranked.where(F.col(rank_col) <= sketch_size)
    return ranked.where(F.col(rank_col) <= F.lit(int(sketch_size)))


def weighted_landmarks(
    scored: DataFrame, sketch_size: int, seed: int, group: str = "collection_id", key: str = "vec_id", score: str = "score"
) -> DataFrame:
    """Rows with ``u < probability``, where ``probability = min(1, c * score / sum of scores)`` in their group.

    Scores are added as decimals: a sum of doubles would depend on the order
    of the rows. A group whose scores are all 0 has no landmarks.
    """
    sums = scored.groupBy(group).agg(F.sum(F.col(score).cast("decimal(20,15)")).cast("double").alias("_sum"))
    chance = F.least(F.lit(1.0), F.try_divide(F.lit(float(sketch_size)) * F.col(score), F.col("_sum")))
    u = hash_unit(seeded_hash(key, seed))
    return scored.join(sums, group).withColumn("probability", chance).where(u < F.col("probability")).drop("_sum")
