"""Crash rates of road segments: how likely a crash is per distance driven.

Fatal shares tell how bad crashes are, not how often they happen. Here crashes
meet the traffic of the road they happened on. A crash belongs to the segment that
the site table gives it and to the year of its earliest parsable crash time.

Scale: both sides are grouped before they are joined, crashes by number and
counts by segment and year, so a busy segment reaches a task as a few partial
sums. Only three columns of the person table are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.labels import fatality_label
from crashrisk.functions.timestamps import crash_timestamp, crash_timestamp_sql

DAYS_OF_YEAR = 365
RATE_KM = 1_000_000


def segment_exposure(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """``SEGMENT_ID``, ``year``, mean ``aadt`` and ``vehicle_km`` of segments of known length, for years with a usable count.

    A count is usable if it has a year and traffic above 0; repeated rows of a count are one.
    """
    usable = counts.groupBy("COUNT_ID").agg(F.min(F.struct("SEGMENT_ID", "YEAR", "AADT")).alias("c")).select("c.*")
    usable = usable.where("YEAR is not null and AADT > 0").groupBy("SEGMENT_ID", F.col("YEAR").alias("year")).agg(F.avg("AADT").alias("aadt"))
    known = segments.where((F.col("LENGTH_KM") > 0) & ~F.isnan("LENGTH_KM")).groupBy("SEGMENT_ID").agg(F.min("LENGTH_KM").alias("LENGTH_KM"))
    return usable.join(known, "SEGMENT_ID").select("SEGMENT_ID", "year", "aadt", (F.col("aadt") * DAYS_OF_YEAR * F.col("LENGTH_KM")).alias("vehicle_km"))


def dated_crashes(persons: DataFrame) -> DataFrame:
    """``CRASH_NUMB``, ``year`` of the earliest parsable crash time, and ``fatal``, for every crash that has one."""
    rows = persons.select("CRASH_NUMB", crash_timestamp("CRASH_DATETIME").alias("ts"), fatality_label("NUMB_FATAL_INJR").alias("fatal"))
    crashes = rows.groupBy("CRASH_NUMB").agg(F.min("ts").alias("ts"), F.max("fatal").alias("fatal"))
    return crashes.where("ts is not null").select("CRASH_NUMB", F.year("ts").alias("year"), "fatal")


def segment_crash_rates(persons: DataFrame, sites: DataFrame, segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Per segment and year with traffic: exposure, ``crashes``, ``fatal_crashes`` and ``crash_rate`` per million vehicle-kilometres.

    Segments without a crash have zeros. Crashes without a site, a year or a
    usable traffic count are left out.
    """
    placed = dated_crashes(persons).join(sites.where("SEGMENT_ID is not null").distinct(), "CRASH_NUMB")
    crashes = placed.groupBy("SEGMENT_ID", "year").agg(F.count("*").alias("crashes"), F.sum("fatal").alias("fatal_crashes"))
    rates = segment_exposure(segments, counts).join(crashes, ["SEGMENT_ID", "year"], "left")
    n = F.coalesce("crashes", F.lit(0))
    return rates.select(
        "SEGMENT_ID",
        "year",
        "aadt",
        "vehicle_km",
        n.cast("bigint").alias("crashes"),
        F.coalesce("fatal_crashes", F.lit(0)).cast("bigint").alias("fatal_crashes"),
        (RATE_KM * n / F.col("vehicle_km")).alias("crash_rate"),
    )


def segment_years(rates: DataFrame, segments: DataFrame) -> DataFrame:
    """``segment_crash_rates`` with each segment's ``LENGTH_KM`` and ``ROAD_CLASS``."""
    known = segments.where("LENGTH_KM > 0").groupBy("SEGMENT_ID").agg(F.min("LENGTH_KM").alias("LENGTH_KM"), F.min("ROAD_CLASS").alias("ROAD_CLASS"))
    return rates.join(known, "SEGMENT_ID")


# Reference SQL (DuckDB dialect) for the rates.
SEGMENT_CRASH_RATES_SQL = f"""
WITH exposure AS (
  SELECT s.SEGMENT_ID, c.YEAR AS year, avg(c.AADT) AS aadt, avg(c.AADT) * {DAYS_OF_YEAR} * any_value(s.LENGTH_KM) AS vehicle_km
  FROM road_segments s JOIN (SELECT DISTINCT * FROM traffic_counts) c USING (SEGMENT_ID)
  WHERE s.LENGTH_KM > 0 AND c.YEAR IS NOT NULL AND c.AADT > 0
  GROUP BY s.SEGMENT_ID, c.YEAR
), crashes AS (
  SELECT CRASH_NUMB, year(min({crash_timestamp_sql('CRASH_DATETIME')})) AS year,
         max(CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END) AS fatal
  FROM crash_persons GROUP BY CRASH_NUMB
), placed AS (
  SELECT SEGMENT_ID, year, count(*) AS crashes, sum(fatal) AS fatal_crashes
  FROM crashes JOIN crash_sites USING (CRASH_NUMB) GROUP BY SEGMENT_ID, year
)
SELECT SEGMENT_ID, e.year::INT AS year, aadt, vehicle_km, coalesce(crashes, 0)::BIGINT AS crashes,
       coalesce(fatal_crashes, 0)::BIGINT AS fatal_crashes, {RATE_KM} * coalesce(crashes, 0) / vehicle_km AS crash_rate
FROM exposure e LEFT JOIN placed p USING (SEGMENT_ID, year)
"""
