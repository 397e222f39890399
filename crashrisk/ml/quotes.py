"""Quote factors of what-if scenarios: how likely a crash is where they take place, times how likely it ends fatally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.text import fold_case
from crashrisk.ml.dictionary import look_up
from crashrisk.ml.risk_factors import QUOTE_FACTORS, combinations, fit_fatality_odds
from crashrisk.operators.segments import RATE_KM
from crashrisk.workspace import materialize

NOT_GIVEN = "NA"


def scenario_quote_factors(scenarios: DataFrame, prepared: DataFrame, expected: DataFrame, segments: DataFrame) -> DataFrame:
    """``SCENARIO_ID``, ``area_rate`` (crashes per million vehicle-kilometres), ``p_fatal`` and ``quote_factor``, where 1 is the average risk.

    ``expected`` has the ``expected_crashes`` and ``vehicle_km`` of road segments.
    Scenarios without a locality, or with one that has no such segment, take the rate of all segments.
    """
    rate = F.try_divide(RATE_KM * F.sum("expected_crashes"), F.sum("vehicle_km"))
    average = expected.agg(rate).first()[0]
    area = fold_case(F.trim("LCLTY_NAME")).alias("area")
    places = segments.groupBy("SEGMENT_ID").agg(F.min("LCLTY_NAME").alias("LCLTY_NAME"))
    areas = expected.join(places, "SEGMENT_ID").groupBy(area).agg(rate.alias("own_rate")).where("area is not null")

    groups = materialize(combinations(prepared, QUOTE_FACTORS))
    odds = fit_fatality_odds(groups, QUOTE_FACTORS)
    share = groups.agg(F.sum("fatal_records") / F.sum("records")).first()[0]
    slots = F.array_position(F.array(*map(F.lit, QUOTE_FACTORS)), F.col("factor")) - 1
    given = scenarios.select("SCENARIO_ID", *(F.coalesce(c, F.lit(NOT_GIVEN)).alias(c) for c in QUOTE_FACTORS))
    found = look_up(given, odds.weights.withColumn("slot", slots), "weight", QUOTE_FACTORS)
    log_odds = sum((F.coalesce(f"{c}_weight", F.lit(0.0)) for c in QUOTE_FACTORS), F.lit(odds.intercept))
    found = found.withColumn("p_fatal", 1 / (1 + F.exp(-log_odds))).withColumn("area", F.when(F.col("LCLTY_NAME") != NOT_GIVEN, area))
    rated = found.join(areas, "area", "left").withColumn("area_rate", F.coalesce("own_rate", F.lit(average).cast("double")))
    factor = F.try_divide("area_rate", F.lit(average).cast("double")) * F.col("p_fatal") / F.lit(share)
    return rated.select("SCENARIO_ID", "area_rate", "p_fatal", factor.alias("quote_factor"))
