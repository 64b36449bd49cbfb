"""Current and historical views of the delivered vectors.

Vectors arrive as deliveries: the same ``vec_id`` can be delivered again as an
exact copy or as a later correction. The current row of a vector is its
delivery with the latest ``ingested_at``; deliveries that tie on it are equal.
Both views below are one hash aggregate keyed by ``vec_id`` with map-side
partial aggregation, so a vector delivered many times is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import label_to_int, vector_problem

VECTOR_COLUMNS = (
    "vec_id",
    "collection_id",
    "label",
    "indices",
    "values",
    "source",
    "observed_at",
    "ingested_at",
)


def latest_per_key(df: DataFrame, key: str = "vec_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the one with the largest ``order``, all columns unchanged."""
    others = [c for c in df.columns if c != key]
    row = F.max_by(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(key).agg(row).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


# What validation and the numeric jobs need; the scan then skips the other columns.
CONTENT_COLUMNS = ("vec_id", "collection_id", "label", "indices", "values", "ingested_at")


def current_vectors(vectors: DataFrame, columns: tuple = VECTOR_COLUMNS) -> DataFrame:
    """Merge re-deliveries and corrections into one current row per vector id.

    Only ``columns`` (which must include ``vec_id`` and ``ingested_at``) are
    carried, so the Parquet scan reads nothing else.
    """
    return latest_per_key(vectors.select(*columns))


def vectors_as_of(vectors: DataFrame, as_of) -> DataFrame:
    """The vector table as it stood at ``as_of``: deliveries up to then, latest per id."""
    cutoff = F.lit(as_of).cast("timestamp")
    return current_vectors(vectors.where(F.col("ingested_at") <= cutoff))


def checked_vectors(current: DataFrame, collections: DataFrame) -> DataFrame:
    """Current vectors with their collection's width and the first reason they fail, if any.

    The catalogue is a small dimension table; Catalyst broadcasts it when its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
    back to a shuffle join otherwise.
    """
    widths = collections.select("collection_id", "num_features")
    return current.join(widths, "collection_id", "left").withColumn(
        "reason", vector_problem("indices", "values", "num_features")
    )


def valid_vectors(vectors: DataFrame, collections: DataFrame, columns: tuple = CONTENT_COLUMNS) -> DataFrame:
    """Current valid vectors with ``num_features`` and the integer ``label_int``.

    Valid means non-null arrays of equal length, indices strictly increasing
    in 1..num_features of a catalogued collection and finite values.
    """
    checked = checked_vectors(current_vectors(vectors, columns), collections)
    return (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("label_int", label_to_int("label"))
    )
