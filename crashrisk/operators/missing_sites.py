"""Likely road segments of crashes that have none: that of the nearest crash whose segment is known.

The nearest one may be at any distance, so no fixed search radius will do. Known
locations are put into square cells, and every location searched for keeps the cells
that may hold its nearest one. Level by level these are exchanged for their 16 parts,
until cells hold few locations; only then are single distances worked out.

Cells are judged by the box around their own locations: none that could hold
the nearest is ever left out, and those left per search stay few at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.workspace import materialize

PARTS = 4  #: parts of a cell along each side
CELL_LOCATIONS = 64  #: cells are divided until none holds more locations
DEEPEST = 26  #: beyond this level a double can't tell parts of a cell apart
SAME_DISTANCE_M = 0.001


def crash_locations(persons: DataFrame) -> DataFrame:
    """``CRASH_NUMB`` and the smallest finite location ``x``, ``y`` of its rows, for every crash that has one."""
    finite = (F.abs("X") < float("inf")) & (F.abs("Y") < float("inf"))  # nulls and NaN aren't
    return persons.where(finite).groupBy("CRASH_NUMB").agg(F.min(F.struct(F.col("X").alias("x"), F.col("Y").alias("y"))).alias("at")).select("CRASH_NUMB", "at.*")


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def nearest_segments(searched: DataFrame, known: DataFrame) -> DataFrame:
    """``px``, ``py``, ``SEGMENT_ID`` and ``distance_m`` of the nearest of ``known`` (``x``, ``y``, ``SEGMENT_ID``) to each of ``searched`` (``px``, ``py``).

    Locations of either table are distinct. Of several at the same distance, the smallest segment counts.
    """
    ends = known.agg(F.min("x"), F.min("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()
    if ends[0] is None:
        return searched.select("px", "py", F.lit(None).cast("bigint").alias("SEGMENT_ID"), F.lit(None).cast("double").alias("distance_m"))
    left, bottom, width = ends[0], ends[1], 2 * ends[2] or 1.0  # twice the extent, so that the last location is in the first cell too
    known = materialize(known.select("*", ((F.col("x") - left) / width).alias("u"), ((F.col("y") - bottom) / width).alias("v")))
    own = Window.partitionBy("px", "py")
    px, py = F.col("px"), F.col("py")
    first = [F.lit(0).cast("bigint").alias(c) for c in "ij"]
    found = materialize(searched.select("px", "py", *first))  # read back, the cell is a join key, not a constant that would make the join a nested loop
    level, most = 0, CELL_LOCATIONS + 1
    while most > CELL_LOCATIONS and level < DEEPEST:
        level += 1
        box = [F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.count("*").alias("locations")]
        place = [F.floor(F.col(c) * float(PARTS**level)).alias(name) for c, name in (("u", "part_i"), ("v", "part_j"))]
        cells = materialize(known.groupBy(*place).agg(*box))
        most = cells.agg(F.max("locations")).first()[0]
        whole = [F.floor(F.col(f"part_{c}") / PARTS) == F.col(c) for c in "ij"]
        least = _distance(F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0)), F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0)))
        largest = _distance(F.greatest(px - F.col("x0"), F.col("x1") - px), F.greatest(py - F.col("y0"), F.col("y1") - py))
        parts = found.join(cells, whole).select("px", "py", F.col("part_i").alias("i"), F.col("part_j").alias("j"), least.alias("least"), F.min(largest).over(own).alias("within"))
        found = materialize(parts.where(F.col("least") <= F.col("within") + 2 * SAME_DISTANCE_M).select("px", "py", "i", "j"))
    place = [F.floor(F.col(c) * float(PARTS**level)).alias(name) for c, name in (("u", "i"), ("v", "j"))]
    near = found.join(known.select("x", "y", "SEGMENT_ID", *place), ["i", "j"])
    near = near.select("px", "py", "SEGMENT_ID", _distance(F.col("x") - px, F.col("y") - py).alias("distance"))
    near = near.withColumn("distance_m", F.min("distance").over(own)).where(F.col("distance") <= F.col("distance_m") + SAME_DISTANCE_M)
    return near.groupBy("px", "py").agg(F.min("SEGMENT_ID").alias("SEGMENT_ID"), F.min("distance_m").alias("distance_m"))


def missing_crash_sites(persons: DataFrame, sites: DataFrame, segments: DataFrame) -> DataFrame:
    """``CRASH_NUMB``, likely ``SEGMENT_ID`` and ``distance_m`` for every crash that has a location but no known road segment.

    Both are null if no crash has both a location and a known segment.
    """
    placed = sites.join(segments, "SEGMENT_ID", "left_semi").groupBy("CRASH_NUMB").agg(F.min("SEGMENT_ID").alias("SEGMENT_ID"))
    crashes = materialize(crash_locations(persons).join(placed, "CRASH_NUMB", "left"))
    known = crashes.where("SEGMENT_ID is not null").groupBy("x", "y").agg(F.min("SEGMENT_ID").alias("SEGMENT_ID"))
    missing = crashes.where("SEGMENT_ID is null").select("CRASH_NUMB", F.col("x").alias("px"), F.col("y").alias("py"))
    found = nearest_segments(missing.select("px", "py").distinct(), known)
    return missing.join(found, ["px", "py"], "left").select("CRASH_NUMB", "SEGMENT_ID", "distance_m")


# Reference SQL (DuckDB dialect), which compares every missing crash with every known one.
MISSING_CRASH_SITES_SQL = f"""
WITH located AS (
  SELECT CRASH_NUMB, min({{'x': X, 'y': Y}}) AS p FROM crash_persons WHERE isfinite(X) AND isfinite(Y) GROUP BY CRASH_NUMB
), placed AS (
  SELECT CRASH_NUMB, min(SEGMENT_ID) AS SEGMENT_ID FROM crash_sites WHERE SEGMENT_ID IN (SELECT SEGMENT_ID FROM road_segments) GROUP BY CRASH_NUMB
), pairs AS (
  SELECT m.CRASH_NUMB, k.SEGMENT_ID, sqrt((m.p.x - k.p.x) ** 2 + (m.p.y - k.p.y) ** 2) AS d
  FROM (FROM located ANTI JOIN placed USING (CRASH_NUMB)) m LEFT JOIN (FROM located JOIN placed USING (CRASH_NUMB)) k ON true
), nearest AS (SELECT CRASH_NUMB, min(d) AS distance_m FROM pairs GROUP BY CRASH_NUMB)
SELECT CRASH_NUMB, min(SEGMENT_ID) FILTER (d <= distance_m + {SAME_DISTANCE_M}) AS SEGMENT_ID, any_value(distance_m) AS distance_m
FROM pairs JOIN nearest USING (CRASH_NUMB) GROUP BY CRASH_NUMB
"""
