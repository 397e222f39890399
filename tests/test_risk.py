"""Jobs for quotes against independent solutions worked out with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crashrisk.functions.timestamps import crash_timestamp
from crashrisk.ml.backtest import yearly_backtest
from crashrisk.ml.features import feature_assembler, indexer_from_vocabulary, vocabulary_table
from crashrisk.ml.model import MissingClassError, fit_naive_bayes
from crashrisk.ml.risk_factors import fatality_risk_factors
from crashrisk.plans.model_store import prepared_table


def newton_weights(columns: list[np.ndarray], y: np.ndarray) -> dict[tuple[int, str], float]:
    """Weights of each column's values by Newton's method, with a penalty of half their squares and a free intercept."""
    names = [(i, v) for i, column in enumerate(columns) for v in sorted(set(column))]
    x = np.stack([np.ones(len(y)), *(columns[i] == v for i, v in names)], axis=1).astype(float)
    w, penalty = np.zeros(x.shape[1]), np.append(0.0, np.ones(len(names)))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return dict(zip(names, w[1:]))


def test_risk_factors_need_both_outcomes(spark, small_dir):
    with pytest.raises(MissingClassError):
        fatality_risk_factors(prepared_table(spark, small_dir).where("FATALITY_BIN = 0"))


def test_backtest_of_a_year_equals_a_stock_model(spark, small_dir):
    prepared = prepared_table(spark, small_dir, with_datetime=True).withColumn("year", F.year(crash_timestamp("raw_CRASH_DATETIME")))
    found = {r["year"]: r for r in yearly_backtest(prepared).collect()}
    years = sorted(r[0] for r in prepared.where("year is not null").select("year").distinct().collect())
    assert sorted(found) == years[1:]
    rows = prepared.withColumn("DISTRICT_NUM", F.col("DISTRICT_NUM").cast("string")).withColumn("label", F.col("FATALITY_BIN").cast("double"))
    for year in (years[1], years[-1]):
        past, now = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        indexer = indexer_from_vocabulary(vocabulary_table(past))
        encoded = [feature_assembler().transform(indexer.transform(part)) for part in (past, now)]
        scored = fit_naive_bayes(encoded[0]).transform(encoded[1])
        own = found[year]
        assert own["mean_p_fatal"] == pytest.approx(scored.agg(F.avg(vector_to_array("probability")[1])).first()[0], rel=1e-9)
        assert (own["train_rows"], own["test_rows"]) == (past.count(), now.count())
        raw = vector_to_array("rawPrediction")
        area = BinaryClassificationEvaluator(rawPredictionCol="odds", numBins=0).evaluate(scored.withColumn("odds", raw[1] - raw[0]))
        assert own["area_under_roc"] == pytest.approx(area, abs=1e-6)


def test_later_years_dont_change_a_backtest(spark, small_dir):
    prepared = prepared_table(spark, small_dir, with_datetime=True).withColumn("year", F.year(crash_timestamp("raw_CRASH_DATETIME")))
    early = {tuple(r) for r in yearly_backtest(prepared.where("year < 2019")).collect()}
    assert early and early == {tuple(r) for r in yearly_backtest(prepared).where("year < 2019").collect()}
    assert yearly_backtest(prepared.where("FATALITY_BIN = 0")).count() == 0


def pooled(scores: np.ndarray, labels: np.ndarray) -> dict[float, float]:
    """The rising function with the least squared distance from the labels, by pooling neighbours that fall."""
    pools: list[list] = []
    for value in np.unique(scores):
        own = labels[scores == value]
        pools.append([own.sum(), len(own), [value]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, values = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + values]
    return {value: total / n for total, n, values in pools for value in values}
