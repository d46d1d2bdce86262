"""Which profile fields drive a saved score model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession


def feature_importance(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """One row per model and feature: its share of the squared error that all splits of all trees remove.

    A categorical feature is one entry of the feature vector, so it has one row,
    as does a feature that no tree uses. Ranks run from 1 by importance, equal
    ones by feature name.
    """
    rows = []
    for target, model in models.items():
        inputs = next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
        shares = dict(zip((c.rsplit("__", 1)[0] for c in inputs), model.stages[-1].featureImportances.toArray().tolist()))
        ranked = sorted(shares, key=lambda f: (-shares[f], f))
        rows += [(target, f, shares[f], rank) for rank, f in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "target string, feature string, importance double, importance_rank int")
