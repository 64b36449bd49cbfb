"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kernelcluster.sources.tables import fresh_output_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Later steps then survive the loss of an executor without repeating the
    work before this point.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
