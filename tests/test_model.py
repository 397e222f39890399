"""The fatality model: vocabularies, naive Bayes in closed form, scoring and persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crashrisk.ml.features import decode_table, indexer_from_vocabulary, vocabulary_table
from crashrisk.ml.model import MissingClassError, fit_naive_bayes, nb_parameters
from crashrisk.plans import jobs
from crashrisk.plans.model_store import fatality_model


def test_vocabulary_ranks_by_count_then_code_point(spark):
    df = spark.createDataFrame(
        [("b", 10), ("a", 2), ("c", 3), ("c", 3), (None, None)], "a string, n int"
    )
    vocab = vocabulary_table(df, ["a", "n"])
    got = {(r["feature"], r["idx"]): (r["value"], r["n"]) for r in vocab.collect()}
    assert [got[("a", i)][0] for i in range(3)] == ["c", "a", "b"]
    assert [got[("n", i)][0] for i in range(3)] == ["3", "10", "2"]
    indexer = indexer_from_vocabulary(vocab, ["a", "n"])
    probe = spark.createDataFrame([("zzz", 7), (None, None), ("a", 10)], "a string, n int")
    out = [tuple(r) for r in indexer.transform(probe).select("a_index", "n_index").collect()]
    assert out == [(3.0, 3.0), (3.0, 3.0), (1.0, 1.0)]
    decoded = {(r["feature"], r["idx"]): r["value"] for r in decode_table(vocab).collect()}
    assert decoded[("a", 3)] == "__unknown" and decoded[("n", 0)] == "3"


GOLDEN = [(0.0, [0, 1]), (0.0, [1, 0]), (0.0, [0, 2]), (1.0, [2, 0]), (1.0, [3, 1])]


def test_naive_bayes_golden(spark):
    df = spark.createDataFrame([(y, Vectors.dense(x)) for y, x in GOLDEN], ["label", "features"])
    model = fit_naive_bayes(df)
    assert np.allclose(np.exp(model.pi.toArray()), [4 / 7, 3 / 7])
    assert np.allclose(np.exp(model.theta.toArray()), [[1 / 3, 2 / 3], [3 / 4, 1 / 4]])
    probe = spark.createDataFrame([(Vectors.dense(x),) for x in ([0, 0], [1, 0], [1, 1])], ["features"])
    probs = [round(float(r["probability"][1]), 4) for r in model.transform(probe).collect()]
    assert probs == [0.4286, 0.6279, 0.3876]
    stats = {y: (sum(1 for l, _ in GOLDEN if l == y), [float(sum(x[j] for l, x in GOLDEN if l == y)) for j in range(2)]) for y in (0.0, 1.0)}
    params = nb_parameters(stats)
    assert np.allclose(params.log_prior, model.pi.toArray())
    assert np.allclose(params.log_theta, model.theta.toArray())


def test_training_refuses_a_missing_class(spark):
    df = spark.createDataFrame([(1.0, Vectors.dense([1.0, 2.0])), (1.0, Vectors.dense([0.0, 1.0]))], ["label", "features"])
    with pytest.raises(MissingClassError):
        fit_naive_bayes(df)
    with pytest.raises(MissingClassError):
        nb_parameters({1.0: (2, [1.0, 3.0])})


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fatality_model(spark, small_dir, refit=True)


def test_holdout_split_is_about_a_third_and_repeatable(spark, small_dir):
    split = jobs.holdout_split_job(spark, small_dir)
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.34) <= 0.01
    again = jobs.holdout_split_job(spark, small_dir).repartition(3)
    a = sorted(tuple(r) for r in split.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b


def test_saved_model_scores_like_the_original(spark, small_dir):
    out = jobs.model_roundtrip_job(spark, small_dir)
    worst = out.agg(F.max(F.abs(F.col("p_saved") - F.col("p_loaded")) / F.col("p_saved"))).first()[0]
    assert worst <= 1e-12
    assert out.count() == out.select("SCENARIO_ID").distinct().count()


def test_cross_validation_folds_match_a_stock_fit(spark, small_dir, model):
    from crashrisk.plans.jobs import _encoded_with_folds, _fold_parameters

    encoded = _encoded_with_folds(spark, small_dir)
    params = _fold_parameters(encoded, (1.0,), 5)[(1.0, 2)]
    others = model.pipeline.stages[1].transform(encoded.filter(F.col("fold") != 2))
    stock = fit_naive_bayes(others.select("label", "features"))
    assert np.allclose(params.log_prior, stock.pi.toArray(), atol=1e-12)
    assert np.allclose(params.log_theta, stock.theta.toArray(), atol=1e-12)
    folds = jobs.cross_validated_metrics_job(spark, small_dir).collect()
    total = sum(r["test_rows"] for r in folds)
    assert total == model.split.count()
    assert all(abs(r["test_rows"] / total - 0.2) <= 0.01 for r in folds)
    assert all(0 <= r["area_under_roc"] <= 1 and 0 <= r["accuracy"] <= 1 for r in folds)


def test_smoothing_grid_marks_one_best(spark, small_dir):
    rows = jobs.smoothing_grid_search_job(spark, small_dir).collect()
    assert sorted(r["smoothing"] for r in rows) == [0.1, 0.5, 1.0, 2.0, 5.0]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in rows)


def test_train_job_reports_metrics_in_range(spark, small_dir):
    m = {r["metric"]: r["value"] for r in jobs.train_fatality_model_job(spark, small_dir).collect()}
    prepared = jobs.prepare_records_job(spark, small_dir).count()
    assert m["train_rows"] + m["test_rows"] == prepared
    assert abs(m["test_rows"] / prepared - 0.34) <= 0.02
    for k in ("accuracy", "precision", "recall", "f1", "f05", "area_under_pr", "area_under_roc"):
        assert 0.0 <= m[k] <= 1.0


def test_area_condition_scores_cover_every_record(spark, small_dir, model):
    rows = jobs.area_condition_scores_job(spark, small_dir).collect()
    assert sum(r["records"] for r in rows) == model.split.count()
    assert all(0.0 <= r["mean_p_fatal"] <= 1.0 and 0.0 <= r["fatal_share"] <= 1.0 for r in rows)
    rates = {tuple(r[:3]): r["fatal_share"] for r in jobs.area_condition_rates_job(spark, small_dir).collect()}
    assert {tuple(r[:3]): r["fatal_share"] for r in rows} == rates


def test_holdout_share_holds_in_every_large_locality(spark, data_root):
    split = jobs.holdout_split_job(spark, f"{data_root}/sf0.1")
    prepared = jobs.prepare_records_job(spark, f"{data_root}/sf0.1").select("CRASH_NUMB", "PERS_NUMB", "LCLTY_NAME")
    assert split.count() == prepared.count()
    from crashrisk.operators.sampling import holdout_split
    from crashrisk.plans.model_store import prepared_table

    share = (
        holdout_split(prepared_table(spark, f"{data_root}/sf0.1"))
        .groupBy("LCLTY_NAME")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("share"))
        .where(F.col("n") >= 10_000)
        .collect()
    )
    assert share, "expected at least one locality with 10,000 rows"
    assert all(abs(r["share"] - 0.34) <= 0.05 for r in share)
