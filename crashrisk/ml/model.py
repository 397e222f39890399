"""The multinomial naive Bayes fatality model.

Two equivalent ways to fit it are provided:

* ``fit_naive_bayes``: the stock ``pyspark.ml`` estimator, used for the
  saved model that scores new rows;
* ``class_statistics`` + ``nb_parameters``: the model's sufficient statistics
  (per-class row counts and per-feature sums) from one grouped aggregation.
  Naive Bayes is additive in them, so the model of any union of folds is a
  sum of fold statistics: cross-validation and smoothing search cost one
  pass over the data instead of one fit per fold and setting.

With N rows, n[c] rows of class c, S[c,j] the sum of feature j over class c,
D features and smoothing a:

    log_prior[c]   = ln(n[c] + a) - ln(N + 2a)
    log_theta[c,j] = ln(S[c,j] + a) - ln(sum_j S[c,j] + D a)
    P(fatal)       = 1 / (1 + exp(z[0] - z[1])),  z[c] = log_prior[c] + sum_j x[j] log_theta[c,j]
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashrisk.schema import INDEX_COLUMNS

SMOOTHING = 1.0
CLASSES = (0.0, 1.0)


class MissingClassError(ValueError):
    """Raised when training rows do not hold both fatality classes."""


def fit_naive_bayes(training: DataFrame, smoothing: float = SMOOTHING, weight: str | None = None) -> NaiveBayesModel:
    """Fit on (label, features vector) rows, each counted ``weight`` times (default: once); refuse when a class is missing."""
    bayes = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label", featuresCol="features")
    model = (bayes.setWeightCol(weight) if weight else bayes).fit(training)
    if model.pi.size != len(CLASSES):
        raise MissingClassError("training rows must hold both the fatal and the non-fatal class")
    return model


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds p_fatal, p_safe and prediction (1.0 when p_fatal > 0.5) to encoded-ready rows."""
    scored = model.transform(df)
    prob = vector_to_array("probability")
    return scored.withColumn("p_fatal", prob[1]).withColumn("p_safe", prob[0]).withColumn(
        "prediction", F.when(F.col("p_fatal") > 0.5, 1.0).otherwise(0.0)
    )


def summed_rows(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """A few rows (label, features, weight) with the row count and feature sums of all rows behind ``counts`` (label, slot, value, n).

    Naive Bayes needs no more, so a fit on them equals one on the encoded rows. Per class, one row
    holds the sums and one of zeros stands for the other rows.
    """
    sizes = {r["slot"]: r["count"] for r in vocabulary.groupBy("slot").count().collect()}  # one row per feature
    size = F.get(F.array(*(F.lit(sizes.get(i, 0)) for i in range(len(INDEX_COLUMNS)))), F.col("slot"))
    placed = counts.join(vocabulary.select("slot", "value", "idx"), ["slot", "value"], "left")
    sums = placed.groupBy("label", "slot").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.coalesce("idx", size)).alias("sum")).collect()
    found = {(r["label"], r["slot"]): r for r in sums}
    rows = []
    for label in sorted({r["label"] for r in sums}):
        features = [float(found[label, i]["sum"]) for i in range(len(INDEX_COLUMNS))]
        rows += [(label, Vectors.dense(features), 1.0), (label, Vectors.dense([0.0] * len(features)), found[label, 0]["rows"] - 1.0)]
    return counts.sparkSession.createDataFrame(rows, T.StructType().add("label", "double").add("features", VectorUDT()).add("weight", "double"))


def nb_model_from(pipeline: PipelineModel) -> NaiveBayesModel:
    return next(s for s in pipeline.stages if isinstance(s, NaiveBayesModel))


def model_parameter_rows(model: NaiveBayesModel) -> list[tuple[float, int, float]]:
    """(label, slot, log_prob): slot -1 holds the log prior, 0..19 the log weights."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = []
    for c, label in enumerate(CLASSES):
        rows.append((label, -1, float(pi[c])))
        rows.extend((label, j, float(theta[c][j])) for j in range(theta.shape[1]))
    return rows


# --- sufficient statistics ---------------------------------------------------------


def class_statistics(indexed: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Per group and class: row count and the sum of every feature index."""
    return indexed.groupBy(*group_cols, "label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{j}") for j, c in enumerate(INDEX_COLUMNS)]
    )


@dataclass(frozen=True)
class NBParameters:
    log_prior: tuple[float, float]
    log_theta: tuple[tuple[float, ...], tuple[float, ...]]

    def log_odds(self, feature_cols: list[str] = INDEX_COLUMNS) -> Column:
        """z[1] - z[0] as a native column expression over the index columns."""
        expr = F.lit(self.log_prior[1] - self.log_prior[0])
        for j, c in enumerate(feature_cols):
            expr = expr + F.col(c) * F.lit(self.log_theta[1][j] - self.log_theta[0][j])
        return expr


def nb_parameters(stats: dict[float, tuple[int, list[float]]], smoothing: float = SMOOTHING) -> NBParameters:
    """Closed-form model from {label: (n, [S_j])}; both classes are required."""
    if any(stats.get(c, (0, None))[0] == 0 for c in CLASSES):
        raise MissingClassError("training rows must hold both the fatal and the non-fatal class")
    total = sum(stats[c][0] for c in CLASSES)
    d = len(stats[CLASSES[0]][1])
    log_prior = tuple(math.log(stats[c][0] + smoothing) - math.log(total + len(CLASSES) * smoothing) for c in CLASSES)
    log_theta = []
    for c in CLASSES:
        sums = stats[c][1]
        denom = math.log(sum(sums) + d * smoothing)
        log_theta.append(tuple(math.log(s + smoothing) - denom for s in sums))
    return NBParameters(log_prior, tuple(log_theta))


def p_fatal_from_log_odds(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
