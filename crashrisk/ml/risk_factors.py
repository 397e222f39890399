"""What raises the odds of a fatal outcome, with everything else held equal.

A logistic regression gives each value of each factor a weight. Weights are
pulled towards 0 by half the sum of their squares, so rare values stay close to
the average and the best weights are unique. Equal rows are grouped before
fitting: every pass reads one row per combination of values, not per record.

Newton's method needs few passes. In each, Spark adds up the loss, its slopes and
its curvature for every two values that occur together; the equations for
the next weights are solved on the driver. Their number is that of the values, so factors are categories, not open text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.ml.dictionary import look_up
from crashrisk.ml.model import MissingClassError
from crashrisk.ml.newton import least_loss
from crashrisk.workspace import materialize

QUOTE_FACTORS = ["LCLTY_NAME", "AGE_DRVR_YNGST", "AGE_DRVR_OLDEST", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR"]


@dataclass
class FatalityOdds:
    """A fitted model: log-odds are ``intercept`` plus the ``weight`` of each factor's value in ``weights`` (factor, value, weight)."""

    intercept: float
    weights: DataFrame


def combinations(prepared: DataFrame, factors: list[str]) -> DataFrame:
    """``records`` and ``fatal_records`` of every combination of the factors' values."""
    return prepared.groupBy(*factors).agg(F.count("*").alias("records"), F.sum("FATALITY_BIN").cast("bigint").alias("fatal_records"))


def loss_of(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss at ``weights``, its slope by weight and its curvature by every two weights, without the penalty.

    ``groups`` has the places ``at`` of each combination's weights, ``records`` and ``fatal_records``.
    """
    known = F.array(*map(F.lit, weights.tolist()))
    odds = groups.withColumn("odds", F.aggregate("at", F.lit(0.0), lambda total, i: total + F.get(known, i)))
    p = 1 / (1 + F.exp(-F.col("odds")))
    missed = F.greatest("odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds")))  # what a non-fatal record costs
    pairs = F.flatten(F.transform("at", lambda i: F.transform(F.filter("at", lambda j: j >= i), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    rows = odds.select(
        F.inline(pairs),
        (F.col("records") * missed - F.col("fatal_records") * F.col("odds")).alias("loss"),
        (F.col("records") * p - F.col("fatal_records")).alias("slope"),
        (F.col("records") * p * (1 - p)).alias("curve"),
    )
    sums = rows.groupBy("i", "j").agg(F.sum("loss").alias("loss"), F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toPandas()
    i, j, curve = sums["i"].to_numpy(), sums["j"].to_numpy(), np.zeros((len(weights), len(weights)))
    curve[i, j] = curve[j, i] = sums["curve"]
    own = sums[i == j].set_index("i").sort_index()
    return float(own["loss"].iloc[-1]), own["slope"].to_numpy(), curve  # the last weight is the intercept's, which all records have


def fit_fatality_odds(groups: DataFrame, factors: list[str]) -> FatalityOdds:
    """The weights with the least loss over ``combinations``; nulls must be filled."""
    totals = groups.agg(F.sum("records").alias("n"), F.sum("fatal_records").alias("fatal")).first()
    if not totals["fatal"] or totals["fatal"] == totals["n"]:
        raise MissingClassError("records must hold both fatal and non-fatal outcomes")
    values = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(factors)))
    names = sorted(tuple(r) for r in groups.select(F.inline(values)).distinct().collect())  # as many as the model has weights
    places = groups.sparkSession.createDataFrame([(*name, i) for i, name in enumerate(names)], "slot int, value string, at int")
    placed = look_up(groups, places, "at", factors)
    placed = materialize(placed.select(F.array(*(f"{c}_at" for c in factors), F.lit(len(names))).alias("at"), "records", "fatal_records"))

    penalty = np.append(np.ones(len(names)), 0.0)
    start = np.append(np.zeros(len(names)), np.log(totals["fatal"] / (totals["n"] - totals["fatal"])))
    weights = least_loss(lambda weights: loss_of(placed, weights), start, penalty)
    table = [(factors[slot], value, float(weight)) for (slot, value), weight in zip(names, weights)]
    return FatalityOdds(float(weights[-1]), groups.sparkSession.createDataFrame(table, "factor string, value string, weight double"))


def fatality_risk_factors(prepared: DataFrame, factors: list[str] = QUOTE_FACTORS) -> DataFrame:
    """``factor``, ``value``, ``records``, ``fatal_records`` and ``odds_factor``, by which the value multiplies the odds of a fatal outcome."""
    groups = materialize(combinations(prepared, factors))
    weights = fit_fatality_odds(groups, factors).weights
    values = F.array(*(F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in factors))
    sizes = groups.select("records", "fatal_records", F.inline(values)).groupBy("factor", "value")
    sizes = sizes.agg(F.sum("records").alias("records"), F.sum("fatal_records").alias("fatal_records"))
    return sizes.join(weights, ["factor", "value"]).select("factor", "value", "records", "fatal_records", F.exp("weight").alias("odds_factor"))
