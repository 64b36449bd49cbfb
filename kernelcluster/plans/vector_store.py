"""Jobs over the vector store: snapshots, validation, profiling and export.

Every job takes the folder holding the stored tables. "Current" means one row
per ``vec_id``, the latest delivery; "valid" means the vector can be used
(see ``kernelcluster.functions.vectors.vector_problem``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelcluster.functions.vectors import (
    clean_source,
    dense_vector,
    sparse_nnz,
    sparse_norm,
    utc_date,
)
from kernelcluster.operators.snapshot import (
    CONTENT_COLUMNS,
    VECTOR_COLUMNS,
    checked_vectors,
    current_vectors,
    valid_vectors,
    vectors_as_of as _as_of,
)
from kernelcluster.operators.scaling import feature_ranges, scale_vectors
from kernelcluster.sources import table_store
from kernelcluster.sources.tables import fresh_output_dir, read_table


def _tables(spark, tables_dir):
    return read_table(spark, tables_dir, "vectors"), read_table(spark, tables_dir, "collections")


def usable_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid vectors with ``num_features`` and ``label_int``."""
    return valid_vectors(*_tables(spark, tables_dir))


def vectors_current_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge re-delivered and corrected vectors into one current row per vector id.

    Upserts every delivery into a keyed table (later ``ingested_at`` wins)
    and returns that table. Rerunning on the same input writes the same rows.
    """
    target = target or fresh_output_dir(spark, "vectors_current")
    deliveries = read_table(spark, tables_dir, "vectors").select(*VECTOR_COLUMNS)
    return table_store.upsert(spark, target, deliveries, "vec_id", "ingested_at").select(*VECTOR_COLUMNS)


def vectors_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-04-01 00:00:00+00:00") -> DataFrame:
    """The vector table as it stood at ``as_of`` (UTC), for reruns and restarts."""
    return _as_of(read_table(spark, tables_dir, "vectors"), as_of).select(*VECTOR_COLUMNS)


def vector_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors whose deliveries disagree in content, with how often they were delivered.

    A version is a distinct (collection_id, label, indices, values); grouping
    treats nulls as equal and normalizes NaN. Two aggregation levels, both
    with map-side partial aggregation.
    """
    v = read_table(spark, tables_dir, "vectors")
    per_version = v.groupBy("vec_id", "collection_id", "label", "indices", "values").agg(
        F.count(F.lit(1)).alias("d"), F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")
    )
    return (
        per_version.groupBy("vec_id")
        .agg(
            F.sum("d").cast("long").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_ingested"),
            F.max("hi").alias("last_ingested"),
        )
        .where(F.col("versions") >= 2)
    )


def vector_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split current vectors into a clean table and a quarantine with the reason.

    Writes ``<out>/clean`` (valid rows, all columns) and ``<out>/quarantine``
    (invalid rows plus ``reason``), then reports every current vector from
    the written tables.
    """
    out_dir = out_dir or fresh_output_dir(spark, "vector_validation")
    checked = checked_vectors(current_vectors(read_table(spark, tables_dir, "vectors")),
                              read_table(spark, tables_dir, "collections"))
    staged = os.path.join(out_dir, "checked")
    checked.write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    checked.where(F.col("reason").isNull()).drop("reason", "num_features").write.mode("overwrite").parquet(
        os.path.join(out_dir, "clean"))
    checked.where(F.col("reason").isNotNull()).drop("num_features").write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    clean = spark.read.parquet(os.path.join(out_dir, "clean")).select(
        "vec_id", "collection_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(os.path.join(out_dir, "quarantine")).select(
        "vec_id", "collection_id", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)


def vectors_scaled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current valid vectors with every feature scaled to 0 to 1 over its collection.

    Writes the ranges to ``<out>/ranges``; ``scale_vectors`` applies them to later vectors.
    """
    ranges = os.path.join(out_dir or fresh_output_dir(spark, "vectors_scaled"), "ranges")
    vectors = usable_vectors(spark, tables_dir)
    feature_ranges(vectors).write.mode("overwrite").parquet(ranges)
    return scale_vectors(vectors, spark.read.parquet(ranges)).select("vec_id", "collection_id", "features")


def labeled_dense_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid vectors as integer-labelled dense arrays of their collection's width."""
    v = usable_vectors(spark, tables_dir)
    return v.select(
        "vec_id", "collection_id", F.col("label_int").alias("label"),
        dense_vector("indices", "values", "num_features").alias("features"),
    )


def ingest_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deliveries per collection, UTC observation day and cleaned source, with late arrivals."""
    v = read_table(spark, tables_dir, "vectors")
    late = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) > F.lit(86_400_000_000)
    return v.groupBy(
        "collection_id", utc_date("observed_at").alias("day"), clean_source("source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("vec_id").alias("vectors"),
        F.sum(late.cast("long")).alias("late"),
    )


def collection_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: deliveries, current vectors, valid and invalid ones, missing labels."""
    vectors, collections = _tables(spark, tables_dir)
    deliveries = vectors.groupBy("collection_id").agg(F.count(F.lit(1)).alias("deliveries"))
    checked = checked_vectors(current_vectors(vectors, CONTENT_COLUMNS), collections)
    current = checked.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("current"),
        F.sum(F.col("reason").isNull().cast("long")).alias("valid"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("invalid"),
        F.sum(F.col("label").isNull().cast("long")).alias("null_labels"),
    )
    known = collections.select("collection_id", F.lit(True).alias("known"))
    keys = known.select("collection_id").union(deliveries.select("collection_id")).distinct()
    out = keys.join(known, "collection_id", "left").join(deliveries, "collection_id", "left").join(
        current, "collection_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "collection_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("deliveries", zero).alias("deliveries"),
        F.coalesce("current", zero).alias("current"),
        F.coalesce("valid", zero).alias("valid"),
        F.coalesce("invalid", zero).alias("invalid"),
        F.coalesce("null_labels", zero).alias("null_labels"),
    )


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable vectors per collection and integer label, with each label's share."""
    counts = usable_vectors(spark, tables_dir).groupBy("collection_id", F.col("label_int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("collection_id"))
    return counts.withColumn("share", F.col("n") / total)


def vector_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean length and non-zero count of every usable vector."""
    v = usable_vectors(spark, tables_dir)
    return v.select("vec_id", "collection_id", sparse_nnz("values").alias("nnz"), sparse_norm("values").alias("norm"))


def norm_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vector length per collection.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; its rank error is at most n / accuracy.
    """
    v = usable_vectors(spark, tables_dir).select("collection_id", sparse_norm("values").alias("norm"))
    q = F.percentile_approx("norm", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "collection_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def _content_key(*start):
    """Hashable content of a vector; -0.0 is folded into 0.0 so equal values hash alike. Each ``start`` gives another hash."""
    return F.xxhash64(*start, F.col("indices"), F.transform("values", lambda x: x + F.lit(0.0)))


def approx_distinct_vectors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct vector contents per collection (HyperLogLog++)."""
    v = usable_vectors(spark, tables_dir)
    return v.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(_content_key(), rsd).cast("long").alias("distinct"),
    )


def duplicate_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different vector ids in one collection with identical content.

    Two independent 64-bit hashes stand for the content, so that grouping never
    shuffles the arrays. Among a billion vectors, the chance that any two
    different ones agree in both is about 1e-21.
    """
    v = usable_vectors(spark, tables_dir).select(
        "collection_id", "vec_id", "label", _content_key().alias("content"), _content_key(F.lit(1)).alias("content_again"))
    groups = v.groupBy("collection_id", "content", "content_again").agg(
        F.min("vec_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_distinct("label").alias("label_values"),
    )
    return groups.where(F.col("n_ids") >= 2).select("collection_id", "first_id", "n_ids", "label_values")


def collection_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and feature: non-zero count, mean and population variance (absent = 0).

    Entries are exploded and aggregated partially first, so each map task
    forwards at most one row per (collection, feature). Features never seen
    are filled in from the declared width.
    """
    v = usable_vectors(spark, tables_dir)
    n = v.groupBy("collection_id", "num_features").agg(F.count(F.lit(1)).alias("n"))
    entries = v.select("collection_id", F.inline(F.arrays_zip(F.col("indices").alias("feature"),
                                                             F.col("values").alias("x"))))
    sums = entries.groupBy("collection_id", "feature").agg(
        F.sum((F.col("x") != 0).cast("long")).alias("nonzeros"),
        F.count("x").alias("stored"),
        F.avg("x").alias("stored_mean"),
        F.var_pop("x").alias("stored_variance"),
    )
    grid = n.select("collection_id", "n", F.explode(F.sequence(F.lit(1), "num_features")).alias("feature"))
    out = grid.join(sums, ["collection_id", "feature"], "left")
    # The absent entries are a second group with mean 0 and no variance.
    share = F.coalesce("stored", F.lit(0)) / F.col("n")
    stored_mean = F.coalesce("stored_mean", F.lit(0.0))
    variance = share * (F.coalesce("stored_variance", F.lit(0.0)) + (1 - share) * stored_mean * stored_mean)
    return out.select(
        "collection_id",
        F.col("feature").cast("int").alias("feature"),
        F.coalesce("nonzeros", F.lit(0).cast("long")).alias("nonzeros"),
        (share * stored_mean).alias("mean"),
        variance.alias("variance"),
    )


def libsvm_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled usable vectors as LIBSVM text, one folder of files per collection.

    Numbers use Java's shortest round-trip decimal form, so parsing a line
    gives back exactly the stored label, indices and values.
    """
    out_dir = out_dir or fresh_output_dir(spark, "libsvm_export")
    v = usable_vectors(spark, tables_dir).where(F.col("label").isNotNull())
    tokens = F.transform(F.arrays_zip("indices", "values"),
                         lambda e: F.concat(e["indices"].cast("string"), F.lit(":"), e["values"].cast("string")))
    lines = v.select("vec_id", "collection_id",
                     F.concat_ws(" ", F.array(F.col("label").cast("string")), tokens).alias("line"))
    lines.write.mode("overwrite").parquet(os.path.join(out_dir, "lines"))
    written = spark.read.parquet(os.path.join(out_dir, "lines"))
    written.select("collection_id", "line").write.partitionBy("collection_id").mode("overwrite").text(
        os.path.join(out_dir, "text"))
    return written
