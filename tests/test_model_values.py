"""Results of the scoring jobs against the model worked out by hand from the prepared records."""

from __future__ import annotations

import math

import pytest

from crashrisk.ml.features import value_counts, vocabulary_table
from crashrisk.ml.model import fit_naive_bayes, nb_model_from, summed_rows
from crashrisk.plans import jobs
from crashrisk.plans.model_store import fatality_model, labelled_for_training


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return [r.asDict() for r in fatality_model(spark, small_dir).split.collect()]


def test_a_fit_on_sums_equals_one_on_encoded_rows(spark, small_dir):
    model = fatality_model(spark, small_dir)
    training = labelled_for_training(model.training_rows)
    sums = summed_rows(value_counts(training, keys=("label",)), vocabulary_table(model.split))
    assert sums.count() == 4  # whatever the number of records
    encoded = model.pipeline.stages[1].transform(model.pipeline.stages[0].transform(training))
    stock = fit_naive_bayes(encoded.select("label", "features"))
    for fitted in (fit_naive_bayes(sums, weight="weight"), nb_model_from(model.pipeline)):
        assert fitted.pi.toArray() == pytest.approx(stock.pi.toArray(), abs=1e-12)
        assert fitted.theta.toArray().ravel() == pytest.approx(stock.theta.toArray().ravel(), abs=1e-12)
