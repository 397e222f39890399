"""Turns a model's scores into probabilities that match what happened on rows it hasn't seen."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.workspace import materialize


def fit_calibration(scored: DataFrame, score: str = "p_fatal", label: str = "label") -> IsotonicRegressionModel:
    """The function that never falls as the score rises and has the least squared distance from the labels.

    Rows of one score are grouped first. Each task then pools neighbouring
    scores whose shares fall, and only the pools, far fewer than scores, are put together.
    """
    shares = materialize(scored.groupBy(score).agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("n")))
    return IsotonicRegression(featuresCol=score, labelCol="share", weightCol="n", predictionCol="p_calibrated").fit(shares)
