"""Kernel clustering models that are saved, and loaded by a process that did not fit them."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from kernelcluster.ml import KernelClustering, KernelClusteringModel

PREDICT = """
import sys
from pyspark.ml import PipelineModel
from kernelcluster.session import local_session
spark = local_session(cores=2)
PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


@pytest.fixture
def points(spark):
    ring = lambda f: f(F.col("id") * 0.7) * (1 + 4 * (F.col("id") % 3)) + 0.01 * F.sin("id")
    return spark.range(240).select("id", ring(F.sin).alias("a"), ring(F.cos).alias("b"))


def clusters(rows):
    return {r["id"]: r["prediction"] for r in rows.select("id", "prediction").collect()}


def test_another_process_predicts_the_same_clusters(points, tmp_path):
    stages = [VectorAssembler(inputCols=["a", "b"], outputCol="features"), KernelClustering(k=3, sigma=1.0, sketchSize=120)]
    model = Pipeline(stages=stages).fit(points)
    model.save(f"{tmp_path}/model")
    points.write.parquet(f"{tmp_path}/points")
    done = subprocess.run([sys.executable, "-c", PREDICT, *(f"{tmp_path}/{name}" for name in ("model", "points", "found"))],
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    want = clusters(model.transform(points))
    assert clusters(points.sparkSession.read.parquet(f"{tmp_path}/found")) == want and set(want.values()) == {0, 1, 2}
    assert clusters(PipelineModel.load(f"{tmp_path}/model").transform(points)) == want


def test_arrays_missing_vectors_and_own_column_names(spark, tmp_path):
    rows = spark.createDataFrame([(i, [float(i % 2) * 9, 0.0]) for i in range(20)] + [(20, None)], "id long, x array<double>")
    estimator = KernelClustering(featuresCol="x", predictionCol="c", sigma=2.0)
    estimator.save(f"{tmp_path}/estimator")
    model = KernelClustering.load(f"{tmp_path}/estimator").fit(rows)
    model.write().overwrite().save(f"{tmp_path}/model")
    found = {r["id"]: r["c"] for r in KernelClusteringModel.load(f"{tmp_path}/model").transform(rows).collect()}
    assert found.pop(20) is None and {(i % 2, c) for i, c in found.items()} in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
    assert model.clusterSizes() == [10, 10]
    with pytest.raises(ValueError, match="no vectors"):
        estimator.fit(rows.limit(0))
