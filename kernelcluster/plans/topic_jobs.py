"""Jobs that treat text as vectors of word counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.operators.wide_svd import place, top_directions
from kernelcluster.sources.tables import fresh_output_dir, read_table


def words(text: str = "text") -> Column:
    """Lower-cased words between Unicode white space; punctuation belongs to them."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def word_rows(documents: DataFrame) -> DataFrame:
    """``id, features`` of every document that has a word."""
    return documents.select(F.col("doc_id").alias("id"), words().alias("features")).where("size(features) > 0")


def document_topic_space(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rank: int = 20) -> DataFrame:
    """Place every document in the space of the ``rank`` main directions of all word counts.

    A document is the count of each of its words, scaled to length 1. Writes
    the directions as ``<out>/word_weights`` (``feature, weights``), with which
    ``place_documents`` places later ones, and returns ``<out>/documents``.
    """
    out_dir = out_dir or fresh_output_dir(spark, "topic_space")
    found = top_directions(word_rows(read_table(spark, tables_dir, "documents")), rank, unit=True)
    found.weights.write.parquet(os.path.join(out_dir, "word_weights"))
    table = os.path.join(out_dir, "documents")
    found.placed.withColumnRenamed("id", "doc_id").write.parquet(table)
    return spark.read.parquet(table)


def place_documents(documents: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Coordinates of new documents in a stored topic space."""
    return place(word_rows(documents), word_weights, unit=True).withColumnRenamed("id", "doc_id")
