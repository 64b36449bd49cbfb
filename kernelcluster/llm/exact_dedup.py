"""Exact deduplication by merging sorted digest runs in a tree.

Documents are dealt to leaves. Each leaf keeps one run: a digest with its best
row so far and the number of rows behind it. In every round the runs of
``fan_in`` neighbours merge into one, until a single logical run is left, which
is spread over the cluster by digest. The winners then travel down the same
tree. A group of copies is cut to one row per leaf before anything is
shuffled by digest, so a text that makes up a third of all rows costs no task
more than ``leaves`` rows, on the way up or down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.storage import written
from kernelcluster.llm.words import SPACES
from kernelcluster.sources.tables import read_table

_TEXT_KEY = ["digest", "n_left"]
_KEPT = "row = -best.minus_row"


def _measures(text: str) -> tuple[Column, Column, Column]:
    """The length of a text in code points, and the bytes and the SHA-256 of what is left without white space."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate(whole, SPACES, "")
    return F.char_length(whole).cast("long"), F.octet_length(bare).cast("long"), F.unhex(F.sha2(bare.cast("binary"), 256))


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its length in code points and the SHA-256 of its text without white space."""
    n_chars, n_left, digest = _measures(text)
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("id"),
        n_chars.alias("n_chars"),
        n_left.alias("n_left"),
        digest.alias("digest"),
    )


def exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 8, rounds: int = 2
) -> DataFrame:
    """Find texts that are equal apart from white space and choose the row of each that stays.

    Returns one row per input row: ``key``, ``keep_id`` (the key of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``. The longest
    original text stays, then the smallest key. A null text counts as empty;
    empty texts are equal to each other. Of rows that repeat a key and a
    text exactly one is kept. A row without a key stays only if no copy has
    one. Other columns of ``docs`` are ignored.
    """
    settled = _settled(docs, key, text, fan_in, rounds)
    return settled.select(
        F.col("id").alias(key),
        (-F.col("best.minus_id")).alias("keep_id"),
        F.col("size").alias("group_size"),
        F.expr(_KEPT).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _settled(docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 8, rounds: int = 2) -> DataFrame:
    """The digests of all rows, each with the best row and the size of its group."""
    rows = written(text_digests(docs, key, text), "exact_dedup").withColumn(
        "node", F.pmod(F.xxhash64("row"), F.lit(fan_in**rounds)))
    best = F.struct("n_chars", (-F.col("id")).alias("minus_id"), (-F.col("row")).alias("minus_row"))
    runs = [rows.groupBy("node", *_TEXT_KEY).agg(F.max(best).alias("best"), F.count(F.lit(1)).alias("size"))]
    for _ in range(rounds):
        up = runs[-1].withColumn("node", F.floor(F.col("node") / fan_in))
        runs.append(up.groupBy("node", *_TEXT_KEY).agg(F.max("best").alias("best"), F.sum("size").alias("size")))
    settled = runs.pop()
    for run in [*reversed(runs), rows]:
        below = run.drop("best", "size")
        if run is not rows:
            below = below.withColumn("child", F.col("node")).withColumn("node", F.floor(F.col("node") / fan_in))
        settled = below.join(settled, ["node", *_TEXT_KEY])
        if run is not rows:
            settled = settled.drop("node").withColumnRenamed("child", "node")
    return settled


def keep_documents(docs: DataFrame, kept: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, one for each key."""
    return docs.join(kept.select(key), key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for every distinct text; rows without a ``doc_id`` are left out.

    Different texts under one ``doc_id`` all stay.
    """
    n_chars, _, digest = _measures("text")
    kept = _settled(docs).where(_KEPT).select(
        F.col("id").alias("doc_id"), F.col("n_chars").alias("_n_chars"), F.col("digest").alias("_digest"))
    same = ["doc_id", "_n_chars", "_digest"]
    rows = docs.withColumns({"_n_chars": n_chars, "_digest": digest})
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
