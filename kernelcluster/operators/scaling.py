"""Scaling features to the range 0 to 1, so that none dominates a distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import dense_vector


def feature_ranges(vectors: DataFrame, key: str = "collection_id") -> DataFrame:
    """``key, feature, low, high`` of every feature from 1 to ``num_features``; absent entries are 0 and count.

    Stored entries are added up per partition first, so the shuffle follows
    the number of features and not of vectors.
    """
    entries = vectors.select(key, F.inline(F.arrays_zip("indices", "values")))
    stored = entries.groupBy(key, F.col("indices").alias("feature")).agg(
        F.min("values").alias("low"), F.max("values").alias("high"), F.count(F.lit(1)).alias("stored"))
    groups = vectors.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.max("num_features").alias("width"))
    features = groups.where("width > 0").select(key, "rows", F.explode(F.sequence(F.lit(1), "width")).alias("feature"))
    absent = F.when(F.coalesce("stored", F.lit(0)) < F.col("rows"), 0.0)
    return features.join(stored, [key, "feature"], "left").select(
        key, "feature", F.least("low", absent).alias("low"), F.greatest("high", absent).alias("high"))


def scale_vectors(vectors: DataFrame, ranges: DataFrame, key: str = "collection_id") -> DataFrame:
    """Add dense ``features``: ``(value - low) / (high - low)``, or 0 where a feature has one value only.

    ``ranges`` may come from earlier vectors; later ones can then lie outside
    0 to 1. Vectors of groups without ranges are left out.
    """
    bounds = ranges.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("feature", "low", "high"))).alias("_bounds"))

    def scaled(value, bound):
        return F.when(bound["high"] > bound["low"], (value - bound["low"]) / (bound["high"] - bound["low"])).otherwise(0.0)

    dense = vectors.withColumn("_dense", dense_vector("indices", "values", "num_features"))
    return dense.join(bounds, key).withColumn("features", F.zip_with("_dense", "_bounds", scaled)).drop("_dense", "_bounds")
