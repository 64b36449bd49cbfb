"""Models too large to ship to every task give what small ones give."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelcluster.operators import centers
from kernelcluster.operators.centers import apply_models, usable_models
from kernelcluster.plans.vector_store import usable_vectors


@pytest.mark.parametrize("mode", ["nearest", "distances", "scores"])
def test_the_size_of_a_model_changes_nothing(spark, odd, monkeypatch, mode):
    monkeypatch.setattr(centers, "CENTRE_BLOCK", 2000)
    monkeypatch.setattr(centers, "VECTOR_BLOCK", 50)
    vectors = usable_vectors(spark, odd).select("vec_id", "collection_id", "label_int", "indices", "values")
    models = usable_models(*(spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("centers", "collections")))
    small, large = (apply_models(vectors, models, mode, keep=("label_int",), max_bytes=n).toPandas() for n in (1 << 30, 0))
    order = [c for c in ("vec_id", "model_id", "cluster") if c in small.columns]
    small, large = (t.sort_values(order).reset_index(drop=True) for t in (small, large))
    assert len(small) and small[order].equals(large[order]) and small["label_int"].equals(large["label_int"])
    for c in {"d2", "scores"} & set(small.columns):
        assert all(np.allclose(a, b, rtol=1e-6, atol=1e-6) for a, b in zip(small[c], large[c]))


def test_many_centres_on_a_line(spark):
    """A million centres: centre c stands at 10 c, so a vector's nearest centre is its place divided by 10 and rounded."""
    models = spark.range(1_000_000).select(F.lit(1).alias("collection_id"), F.lit(7).cast("long").alias("model_id"), F.col("id").cast("int").alias("cluster"),
                                         F.array(F.col("id") * 10.0, F.lit(1.0)).alias("center"))
    vectors = spark.range(500).select(F.lit(1).alias("collection_id"), F.col("id").alias("vec_id"),
                                      F.array((F.col("id") * 19997) * 1.0 + F.col("id") % 4, F.lit(0.0)).alias("x"))
    found = apply_models(vectors, models, "nearest", dense_features="x", max_bytes=1 << 20).collect()
    want = {i: round((i * 19997 + i % 4) / 10 + 1e-9) for i in range(500) if (i * 19997 + i % 4) % 10 != 5}
    assert len(found) == 500 and all(r["cluster"] == want.get(r["vec_id"], r["cluster"]) for r in found)
