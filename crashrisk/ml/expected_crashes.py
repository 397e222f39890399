"""Expected crashes of road segments, from their traffic, length, class and own record.

Few crashes happen on one segment, so its own rate mostly shows luck. A Poisson
regression tells what is typical of segments like it; the segment's own record then counts
the more, the more crashes it should have had and the more alike segments differ.

Every pass of the fit is one aggregation into a few sums per road class and year.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.ml.newton import least_loss
from crashrisk.workspace import materialize

CELL = ["ROAD_CLASS", "year"]


def typical_crashes(rows: DataFrame) -> DataFrame:
    """``rows`` (``aadt``, ``LENGTH_KM``, ``ROAD_CLASS``, ``year``, ``crashes``) with ``typical``, what a Poisson regression expects.

    The logarithm of ``typical`` is linear in those of traffic and length, with a weight for each class (null is one) and year.
    """
    cells = rows.groupBy(*CELL).agg(F.sum(F.col("aadt") * F.col("LENGTH_KM")).alias("traffic"), F.sum("crashes").alias("crashes")).collect()  # one row per road class and year
    total = sum(c["crashes"] for c in cells)
    if not total:
        return rows.withColumn("typical", F.lit(0.0))
    classes, years = (list(dict.fromkeys(c[name] for c in cells)) for name in CELL)
    design = np.zeros((len(cells), 3 + len(classes) + len(years)))  # intercept, traffic, length, classes, years
    for i, c in enumerate(cells):
        design[i, [0, 3 + classes.index(c["ROAD_CLASS"]), 3 + len(classes) + years.index(c["year"])]] = 1
    numbered = rows.sparkSession.createDataFrame([(*(c[name] for name in CELL), i) for i, c in enumerate(cells)], "own_class string, own_year int, cell int")
    placed = rows.join(F.broadcast(numbered), F.col("ROAD_CLASS").eqNullSafe(F.col("own_class")) & (F.col("year") == F.col("own_year"))).drop("own_class", "own_year")
    placed = materialize(placed.withColumn("x1", F.log("aadt")).withColumn("x2", F.log("LENGTH_KM")))

    def log_typical(weights: np.ndarray):
        base = F.get(F.array(*map(F.lit, (design @ weights).tolist())), F.col("cell"))
        return base + weights[1].item() * F.col("x1") + weights[2].item() * F.col("x2")

    def loss_of(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        m, x = F.exp(F.col("log_m")), [F.lit(1.0), F.col("x1"), F.col("x2")]
        sums = [F.sum(m - F.col("crashes") * F.col("log_m")), *(F.sum((m - F.col("crashes")) * v) for v in x), *(F.sum(m * v * w) for v in x for w in x)]
        found = placed.withColumn("log_m", log_typical(weights)).groupBy("cell").agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).collect()
        loss, slope, curve = 0.0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for cell, own_loss, *own in found:
            to_weights = np.stack([design[cell], *np.eye(len(weights))[1:3]])  # where a row's 1, x1 and x2 count
            loss += own_loss
            slope += np.array(own[:3]) @ to_weights
            curve += to_weights.T @ np.reshape(own[3:], (3, 3)) @ to_weights
        return loss, slope, curve

    start = np.zeros(design.shape[1])
    start[:3] = np.log(total / sum(c["traffic"] for c in cells)), 1, 1  # in proportion to the distance driven
    weights = least_loss(loss_of, start, np.append(0.0, np.ones(len(start) - 1)))
    return placed.withColumn("typical", F.exp(log_typical(weights))).drop("cell", "x1", "x2")


def expected_crashes(rows: DataFrame) -> DataFrame:
    """Per ``SEGMENT_ID``: ``crashes``, ``vehicle_km``, ``typical_crashes`` and ``expected_crashes``, which lies between the two counts.

    ``rows`` has one row per segment and year, as ``typical_crashes`` takes them.
    """
    sums = [F.sum("crashes").cast("bigint").alias("crashes"), F.sum("vehicle_km").alias("vehicle_km"), F.sum("typical").alias("typical_crashes")]
    segments = materialize(typical_crashes(rows).groupBy("SEGMENT_ID").agg(*sums))
    x, u = F.col("crashes"), F.col("typical_crashes")
    spread = segments.agg(F.try_divide(F.sum((x - u) * (x - u) - u), F.sum(u * u))).first()[0]  # how much alike segments differ
    k = max(spread or 0.0, 0.0)
    return segments.withColumn("expected_crashes", u * (1 + k * x) / (1 + k * u))
