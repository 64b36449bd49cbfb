"""Reading the stored tables and resolving where a job may write.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder the
caller passes in. Scans are lazy, so Catalyst pushes filters and column
selections into them.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage and write their outputs below it, so the folder must be
    visible to every executor. When the session names none, a folder under
    the session's warehouse directory (the cluster's shared table storage)
    is used and recorded as the session's checkpoint folder. On a cluster
    that must not be a local folder, which every executor would have for itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        local_folder = warehouse.startswith(("file:", "/"))
        if local_folder and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = warehouse.rstrip("/") + "/_kernelcluster_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "kernelcluster", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from there.

    Used where an iterative or multi-step job would otherwise recompute a long
    plan after an executor is lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and 1-based line number: ``file_path, line_no, line``.

    Files are read split by split like any text input (compressed files
    that cannot be split are one split each), so a single large file is
    spread over many tasks. Line numbers come from a small table with one
    row per split: its line count and the lines before it in its file.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    raw = cut_lineage(raw)
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(
        Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_before", F.coalesce(before, F.lit(0)))
    return raw.join(splits, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
