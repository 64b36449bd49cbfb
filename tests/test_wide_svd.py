"""Directions of very wide sparse rows, against NumPy."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.operators import wide_svd
from kernelcluster.operators.wide_svd import place, top_directions
from kernelcluster.plans import topic_jobs


def sparse(spark, x):
    rows = [(i, [int(j) for j in np.flatnonzero(r)], [float(v) for v in r[r != 0]]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, features array<int>, values array<double>")


@pytest.mark.parametrize("shape,rank", [((60, 40), 5), ((7, 50), 20), ((30, 3), 20), ((1, 4), 2)])
def test_small_matrices_match_numpy(spark, monkeypatch, shape, rank):
    monkeypatch.setattr(wide_svd, "BLOCK_ENTRIES", 40)
    # So few rows are no reason to search in common features only; this makes the first search do so.
    monkeypatch.setattr(wide_svd, "COMMON", 5)
    rng = np.random.RandomState(3)
    x = np.where(rng.rand(*shape) < 0.4, rng.randn(*shape), 0.0) + np.eye(*shape)
    found = top_directions(sparse(spark, x).repartition(3), rank)
    s = np.linalg.svd(x, compute_uv=False)
    s = s[s > 1e-9][:rank]
    assert np.allclose(found.singular_values, s, rtol=1e-3)
    v = np.zeros((shape[1], len(s)))
    for r in found.weights.collect():
        v[r["feature"]] = r["weights"]
    assert np.allclose(v.T @ v, np.eye(len(s)), atol=1e-6)
    coords = np.array([r["coords"] for r in found.placed.orderBy("id").collect()])
    assert np.allclose(coords, x @ v, atol=1e-8)
    again = np.array([r["coords"] for r in place(sparse(spark, x), found.weights).orderBy("id").collect()])
    assert np.allclose(again, coords, atol=1e-8)


def test_a_million_features(spark):
    """Twenty groups of rows, each with features of its own; the rarer a group, the smaller its singular value."""
    rows = spark.range(40_000).withColumn("g", F.floor(20 * F.pow(F.rand(1), 2)).cast("int"))
    rest = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda k: (F.xxhash64("id", k) % 500_000 + 500_000).cast("int"))
    rows = rows.select("id", "g", F.concat(F.array("g"), rest).alias("features"))
    rows = rows.withColumn("values", F.transform("features", lambda f: F.when(f < 20, 10.0).otherwise(0.1)))
    found = top_directions(rows.repartition(4), 20)
    sizes = sorted((r["count"] for r in rows.groupBy("g").count().collect()), reverse=True)
    assert np.allclose(found.singular_values, 10 * np.sqrt(sizes), rtol=0.01)
    assert found.weights.count() > 500_000


def test_words_nulls_repeats_and_no_rows(spark):
    texts = [("a", ["x", "y", "x", None]), ("b", []), ("c", None), ("a", ["z"]), ("d", ["x", "x", "y"])]
    docs = spark.createDataFrame(texts, "id string, features array<string>")
    found = top_directions(docs, 4, unit=True)
    coords = sorted((r["id"], np.round(np.linalg.norm(r["coords"]), 6)) for r in found.placed.collect())
    assert coords == [("a", 1.0), ("a", 1.0), ("b", 0.0), ("d", 1.0)] and np.allclose(found.singular_values, [2**0.5, 1.0])
    none = top_directions(docs.limit(0), 4)
    assert none.placed.count() == none.weights.count() == len(none.singular_values) == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_topic_space_matches_numpy(spark, data_root, tmp_path, tables):
    tables = os.path.join(data_root, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = {}
    for r in topic_jobs.document_topic_space(spark, tables, str(tmp_path)).collect():
        found.setdefault(r["doc_id"], []).append(r["coords"])
    counts = [(i, Counter(re.findall(r"[^\s]+", re.sub("[\x1c-\x1f]", "_", text.lower())))) for i, text in docs.select("doc_id", "text").collect() if text]
    counts = [(i, c) for i, c in counts if c]
    number = {w: j for j, w in enumerate(sorted({w for _, c in counts for w in c}))}
    x = np.zeros((len(counts), len(number)))
    for row, (_, c) in zip(x, counts):
        row[[number[w] for w in c]] = list(c.values())
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert sorted(found) == sorted({i for i, _ in counts})
    coords = np.array([c for i in sorted(found) for c in found[i]])
    s = np.linalg.svd(x, compute_uv=False)[:20]
    assert coords.shape == (len(counts), len(s)) and np.allclose(np.linalg.norm(coords, axis=0), s, rtol=0.01)
    assert np.linalg.norm(coords, axis=1).max() < 1 + 1e-9
    weights = spark.read.parquet(f"{tmp_path}/word_weights")
    if len(found) == len(counts):
        for r in topic_jobs.place_documents(docs, weights).collect():
            assert np.allclose(r["coords"], found[r["doc_id"]][0], atol=1e-9)


def test_rows_are_sent_once(spark, monkeypatch):
    """The search reads the rows where they are; only the last product groups them with the weights of their features."""
    frame, sent = type(spark.range(1)), []
    group = frame.groupBy
    monkeypatch.setattr(frame, "groupBy", lambda df, *by: sent.append(bool(by) and "entries" in df.columns) or group(df, *by))
    monkeypatch.setattr(wide_svd, "BLOCK_ENTRIES", 40)
    x = np.random.RandomState(1).rand(40, 12)
    found = top_directions(sparse(spark, x).repartition(2), 3)
    assert np.allclose(found.singular_values, np.linalg.svd(x, compute_uv=False)[:3], rtol=1e-4)
    assert found.placed.count() == 40 and sum(sent) == 1
