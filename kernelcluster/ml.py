"""Kernel k-means as a stage of a ``pyspark.ml`` pipeline.

``KernelClustering`` fits rows of dense vectors (``pyspark.ml`` vectors or
arrays of numbers) and gives a ``KernelClusteringModel``. Both can be saved and
loaded, alone or inside a ``Pipeline``. The saved model holds landmarks,
projection and centres, so a later session predicts without the training data.
"""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelcluster.operators.kernel_kmeans import ClusterParams, KernelKMeans, KernelKMeansModel


class _KernelClusteringParams(HasFeaturesCol, HasPredictionCol, HasSeed, HasMaxIter):
    k = Param(Params._dummy(), "k", "number of clusters", typeConverter=TypeConverters.toInt)
    sigma = Param(Params._dummy(), "sigma", "width of the Gaussian kernel", typeConverter=TypeConverters.toFloat)
    sketchSize = Param(Params._dummy(), "sketchSize", "number of landmarks; 20 per cluster if not set", typeConverter=TypeConverters.toInt)
    targetDim = Param(Params._dummy(), "targetDim", "reduced dimensions; 2 per cluster, or fewer if the rows give no more, if not set",
                      typeConverter=TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(k=2, sigma=10.0, seed=42, maxIter=100)

    def _features(self, dataset: DataFrame) -> Column:
        name = self.getFeaturesCol()
        if isinstance(dataset.schema[name].dataType, VectorUDT):
            return vector_to_array(F.col(name))
        return F.col(name).cast("array<double>")


class KernelClustering(Estimator, _KernelClusteringParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator; rows without a vector take no part in the fit."""

    @keyword_only
    def __init__(self, *, featuresCol="features", predictionCol="prediction", k=2, sigma=10.0, sketchSize=None, targetDim=None,
                 seed=42, maxIter=100):
        super().__init__()
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol="features", predictionCol="prediction", k=2, sigma=10.0, sketchSize=None, targetDim=None,
                  seed=42, maxIter=100):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KernelClusteringModel":
        k = self.getOrDefault("k")
        sketch = self.getOrDefault("sketchSize") if self.isDefined("sketchSize") else 20 * k
        # Equal rows share an id, which changes nothing: they are the same landmark and the same start.
        rows = dataset.select(F.lit(0).cast("long").alias("gkey"), self._features(dataset).alias("features")).where(
            "features is not null").withColumn("vec_id", F.xxhash64("features"))
        if self.isDefined("targetDim"):
            target = self.getOrDefault("targetDim")
        else:
            target = max(1, min(2 * k, -(-rows.limit(sketch).count() // 2)))
        params = ClusterParams(k, target, sketch, self.getOrDefault("sigma"), self.getSeed(), self.getMaxIter())
        fitted = KernelKMeans({0: params}, sparse=False).fit(rows)
        fitted.release()
        if not fitted.groups:
            raise ValueError("there are no vectors to cluster")
        return self._copyValues(KernelClusteringModel(fitted))


class KernelClusteringModel(Model, _KernelClusteringParams, MLReadable, MLWritable):
    """Adds the cluster of every row; null where a row has no vector."""

    def __init__(self, fitted: KernelKMeansModel | None = None):
        super().__init__()
        self.fitted = fitted

    def clusterSizes(self) -> list:
        """Rows that each cluster held at the end of the fit."""
        return [int(n) for n in self.fitted.groups[0].sizes]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        found = self.fitted.predict(F.lit(0).cast("long"), self._features(dataset))
        return dataset.withColumn(self.getPredictionCol(), found["prediction"])

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: KernelClusteringModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.fitted.save(self.sparkSession, os.path.join(path, "data"))


class _ModelReader(MLReader):
    def load(self, path: str) -> KernelClusteringModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = KernelClusteringModel(KernelKMeansModel.load(self.sparkSession, os.path.join(path, "data")))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
