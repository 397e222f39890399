"""Geographic crash hotspots: k-means over one point per crash.

Points come from one grouped aggregation (a crash's smallest valid location
and whether any of its rows records a fatality). Centres are fitted with the
stock distributed ``KMeans`` (k-means|| initialisation), then refined with
Lloyd steps written as DataFrame passes until they are a fixed point: every
point belongs to its nearest centre (ties to the lower id) and every centre
is the mean of its points. Only the k centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.workspace import materialize

KMEANS_SEED = 20
MAX_ITERATIONS = 1000
CENTRE_TOLERANCE = 1e-7


def crash_points(persons: DataFrame) -> DataFrame:
    """CRASH_NUMB, LAT, LON, fatal for every crash with a non-null, non-zero location."""
    valid = F.col("LAT").isNotNull() & F.col("LON").isNotNull() & (F.col("LAT") != 0.0) & (F.col("LON") != 0.0)
    per_crash = persons.groupBy("CRASH_NUMB").agg(
        F.min(F.when(valid, F.struct("LAT", "LON"))).alias("loc"),
        F.max((F.col("NUMB_FATAL_INJR") > 0).cast("int")).alias("fatal"),
    )
    return per_crash.where(F.col("loc").isNotNull()).select(
        "CRASH_NUMB", F.col("loc.LAT").alias("LAT"), F.col("loc.LON").alias("LON"), F.coalesce("fatal", F.lit(0)).alias("fatal")
    )


def nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Squared distance ``d`` and index ``i`` of the nearest centre, ties to the lower index."""
    cands = [
        F.struct(((F.col("LAT") - F.lit(a)) ** 2 + (F.col("LON") - F.lit(b)) ** 2).alias("d"), F.lit(i).alias("i"))
        for i, (a, b) in enumerate(centres)
    ]
    return F.least(*cands)


def crash_places(points: DataFrame) -> DataFrame:
    """LAT, LON, ``crashes`` and ``fatal`` crashes of every distinct location."""
    return points.groupBy("LAT", "LON").agg(F.count("*").alias("crashes"), F.sum("fatal").alias("fatal"))


def _means(places: DataFrame, centres: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """The mean location of each centre's crashes; a centre without any moves to the place farthest from its nearest centre."""
    near, n = nearest_centre(centres), F.col("crashes")
    sums = places.groupBy(near["i"].alias("c")).agg((F.sum(F.col("LAT") * n) / F.sum(n)).alias("a"), (F.sum(F.col("LON") * n) / F.sum(n)).alias("b"))
    found = {r["c"]: (r["a"], r["b"]) for r in sums.collect()}  # one row per centre
    if len(found) < len(centres):
        far = places.select("LAT", "LON", near["d"].alias("d")).orderBy(F.desc("d"), "LAT", "LON").limit(len(centres) - len(found)).collect()
        empty = [i for i in range(len(centres)) if i not in found]
        found |= {i: (r["LAT"], r["LON"]) for i, r in zip(empty, far)}
    return [found[i] for i in range(len(centres))]


def stable_centres(places: DataFrame, k: int, seed: int = KMEANS_SEED) -> list[tuple[float, float]]:
    """k centres at which Lloyd's iteration is a fixed point, none empty.

    ``KMeans`` runs until no centre moves by more than ``CENTRE_TOLERANCE``;
    exact passes then go on until every centre is the mean of the crashes
    nearest to it, ties to the lower id. Each pass that moves a centre brings
    crashes nearer to their centres, so the passes come to an end.
    """
    if places.limit(k).count() < k:
        raise ValueError(f"{k} hotspots need at least {k} different locations")
    # Sorting within partitions fixes the row order the seeded initialisation
    # samples from, so a rerun over the same places finds the same centres.
    ordered = places.sortWithinPartitions("LAT", "LON")
    rows = VectorAssembler(inputCols=["LAT", "LON"], outputCol="xy").transform(ordered).select("xy", F.col("crashes").cast("double").alias("crashes"))
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE, featuresCol="xy", weightCol="crashes").fit(rows)
    centres, moved = [(float(a), float(b)) for a, b in model.clusterCenters()], 1.0
    while moved > CENTRE_TOLERANCE or len(centres) < k:
        means = _means(places, centres + [centres[0]] * (k - len(centres)))
        moved = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(means, centres)) if len(centres) == k else 1.0
        centres = means
    return centres


def crash_location_hotspots(persons: DataFrame, k: int = 20) -> DataFrame:
    """centre_id, lat, lon, crashes and fatal_share of k stable k-means centres.

    Every pass reads one row per distinct location, from a table written once.
    """
    places = materialize(crash_places(crash_points(persons)))
    centres = stable_centres(places, k)
    table = persons.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(centres)], "centre_id int, lat double, lon double")
    sizes = places.groupBy(nearest_centre(centres)["i"].alias("centre_id")).agg(F.sum("crashes").alias("crashes"), (F.sum("fatal") / F.sum("crashes")).alias("fatal_share"))
    return F.broadcast(table).join(sizes, "centre_id").select("centre_id", "lat", "lon", "crashes", "fatal_share")
