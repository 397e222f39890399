"""How well a fatality model of past years predicts the next year.

A year's model may know earlier years only: their values, their ranks and their
outcomes. All of that follows from how often each value occurs by year and
outcome, so one aggregation over the records is enough for every year's vocabulary
and naive Bayes model, and no model is fitted on rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.ml.dictionary import look_up
from crashrisk.ml.features import ranked_values
from crashrisk.ml.metrics import area_under_roc, threshold_counts
from crashrisk.ml.model import CLASSES, SMOOTHING, nb_parameters, p_fatal_from_log_odds
from crashrisk.schema import FEATURES
from crashrisk.workspace import materialize


def _values_before(counts: DataFrame, years: list[int]) -> DataFrame:
    """For each of ``years``, every value of earlier years with its number ``n``, those with label 1 (``fatal``), and its ``idx``; null values have none."""
    later = F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("year"))
    earlier = counts.select("slot", "value", "n", "fatal", F.explode(later).alias("year"))
    earlier = earlier.groupBy("year", "slot", "value").agg(F.sum("n").alias("n"), F.sum("fatal").alias("fatal"))
    earlier = materialize(earlier)
    known = ranked_values(earlier.where("value is not null"), ("year", "slot"))
    return known.unionByName(earlier.where("value is null").withColumn("idx", F.lit(None).cast("int")))


def _models(values: DataFrame, rows: dict[int, tuple[int, int]], features: list[str]) -> list[tuple]:
    """Year, feature place, weight of one index step, index of unknown values, and the log prior odds."""
    sums = [F.sum(F.col("idx") * F.col(n).cast("double")).alias(f"sum_{n}") for n in ("n", "fatal")]
    nulls = [F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(n))), F.lit(0)).alias(f"null_{n}") for n in ("n", "fatal")]
    found = values.groupBy("year", "slot").agg(F.count("idx").alias("size"), *sums, *nulls).collect()  # one row per year and feature
    table = {(r["year"], r["slot"]): r for r in found}
    models = []
    for year, (n, fatal) in rows.items():
        stats: dict[float, tuple[int, list[float]]] = {label: (count, []) for label, count in zip(CLASSES, (n - fatal, fatal))}
        for slot in range(len(features)):
            r = table[year, slot]
            every = (r["sum_n"] or 0.0) + r["size"] * r["null_n"]
            ones = (r["sum_fatal"] or 0.0) + r["size"] * r["null_fatal"]
            stats[CLASSES[0]][1].append(every - ones)
            stats[CLASSES[1]][1].append(ones)
        model = nb_parameters(stats, SMOOTHING)
        prior = model.log_prior[1] - model.log_prior[0]
        models += [(year, slot, model.log_theta[1][slot] - model.log_theta[0][slot], table[year, slot]["size"], prior) for slot in range(len(features))]
    return models


def yearly_backtest(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``year``, ``train_rows``, ``test_rows``, ``fatal_share``, ``mean_p_fatal`` and ``area_under_roc`` of each year with both outcomes before it.

    ``rows`` has the features, ``FATALITY_BIN`` and ``year``; rows without a year are left out.
    """
    rows = rows.where("year is not null").select("year", F.col("FATALITY_BIN").cast("double").alias("label"), *(F.col(c).cast("string").alias(c) for c in features))
    pairs = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(features)))
    counts = rows.select("year", "label", F.inline(pairs)).groupBy("year", "slot", "value").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("fatal"))
    counts = materialize(counts)
    before, tested = (0, 0), {}
    for r in counts.where("slot = 0").groupBy("year").agg(F.sum("n").alias("n"), F.sum("fatal").alias("fatal")).orderBy("year").collect():  # one row per year
        if 0 < before[1] < before[0]:
            tested[r["year"]] = before
        before = before[0] + r["n"], before[1] + r["fatal"]
    spark = rows.sparkSession
    if not tested:
        return spark.createDataFrame([], "year int, train_rows bigint, test_rows bigint, fatal_share double, mean_p_fatal double, area_under_roc double")
    values = _values_before(counts, sorted(tested))
    models = _models(values, tested, features)
    steps = spark.createDataFrame([m[:3] for m in models], "year int, slot int, step double")
    weights = values.where("idx is not null").join(F.broadcast(steps), ["year", "slot"]).withColumn("weight", F.col("idx") * F.col("step"))

    unknown: dict[int, list[float]] = {}
    for year, _, step, size, _ in models:
        unknown.setdefault(year, []).append(step * size)
    defaults = [(year, tested[year][0], next(m[4] for m in models if m[0] == year), own) for year, own in unknown.items()]
    by_year = spark.createDataFrame(defaults, "year int, train_rows bigint, prior double, unknown array<double>")
    found = look_up(rows.join(F.broadcast(by_year), "year"), weights, "weight", features, ("year",))
    log_odds = F.col("prior")
    for i, c in enumerate(features):
        log_odds = log_odds + F.coalesce(F.col(f"{c}_weight"), F.get("unknown", F.lit(i)))
    scored = materialize(found.select("year", "train_rows", "label", log_odds.alias("score")))
    summary = scored.groupBy("year", "train_rows").agg(
        F.count("*").alias("test_rows"), F.avg("label").alias("fatal_share"), F.avg(p_fatal_from_log_odds(F.col("score"))).alias("mean_p_fatal")
    )
    areas = area_under_roc(threshold_counts(scored, "score", "label", ["year"]), ["year"])
    return summary.join(areas, "year").select("year", "train_rows", "test_rows", "fatal_share", "mean_p_fatal", "area_under_roc")
