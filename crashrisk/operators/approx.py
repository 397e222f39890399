"""Approximate aggregates for very large groups.

HyperLogLog++ and Greenwald-Khanna sketches merge map-side, so a locality
holding a third of all rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most 1 / QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_crashes_by_locality(persons: DataFrame) -> DataFrame:
    """Estimated distinct crash numbers per locality (null is its own locality)."""
    return persons.groupBy("LCLTY_NAME").agg(
        F.approx_count_distinct("CRASH_NUMB", DISTINCT_RSD).cast("bigint").alias("crashes")
    )


def approx_driver_age_quantiles(persons: DataFrame) -> DataFrame:
    """Approximate quartiles of driver age per locality, over rows with an age."""
    q = F.percentile_approx("DRIVER_AGE", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        persons.where(F.col("DRIVER_AGE").isNotNull())
        .groupBy("LCLTY_NAME")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "LCLTY_NAME",
            "n",
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )
