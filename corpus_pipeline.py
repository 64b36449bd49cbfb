"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``. It reads what the
stage before has written and returns the documents that go on, the last one
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelcluster.llm.exact_dedup import drop_exact_duplicates
from kernelcluster.llm.mixing import mix_documents
from kernelcluster.llm.near_dedup import drop_near_duplicates
from kernelcluster.llm.packing import pack_mixed_documents
from kernelcluster.llm.quality import keep_good_documents
from kernelcluster.llm.storage import written
from kernelcluster.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the table ``labels``."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents so that every source has its target share of words."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return pack_mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
