"""Exposure-adjusted area risk: crashes per unit of traffic, not only severity.

The fatal share of an area says how bad its crashes are once they happen;
it says nothing about how often they happen. Traffic volume is the natural
denominator: the export carries AADT, the annual average daily traffic at
the crash site. For each locality:

* spellings of a locality or street that differ in capitals or outer spaces
  are one (names are given in capitals);
* a site is a street of the locality (crash rows without a street carry no
  site traffic and are left out of the rate, but still counted in
  ``crashes``);
* a site's traffic is the mean AADT reported for its crashes, and its
  exposure is that traffic times the number of days the export covers (the
  span of parsed crash dates, inclusive);
* the crash rate is the locality's crashes at counted sites per million
  vehicle-days of exposure; the fatal rate is the same for crashes with a
  fatality, per hundred million vehicle-days.

Everything is grouped aggregation: crash level first (so a crash with many
person rows counts once), then site, then locality; each step combines
map-side, and the one global value (the covered span) is a two-number
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.timestamps import crash_timestamp
from crashrisk.schema import MISSING


def crash_sites(persons: DataFrame) -> DataFrame:
    """One row per crash: locality, street, mean reported AADT, fatal flag, crash date."""
    return persons.groupBy("CRASH_NUMB").agg(
        F.coalesce(F.min(F.upper(F.trim("LCLTY_NAME"))), F.lit(MISSING)).alias("LCLTY_NAME"),
        F.min(F.upper(F.trim("STREETNAME"))).alias("STREETNAME"),
        F.avg("AADT").alias("aadt"),
        F.coalesce(F.max((F.col("NUMB_FATAL_INJR") > 0).cast("int")), F.lit(0)).alias("fatal"),
        F.min(F.to_date(crash_timestamp("CRASH_DATETIME"))).alias("crash_date"),
    )


def exposure_adjusted_area_risk(persons: DataFrame) -> DataFrame:
    """Per locality: crashes, fatal crashes, counted sites, vehicle-days and crash rates."""
    crashes = crash_sites(persons)
    span = crashes.agg(F.min("crash_date").alias("lo"), F.max("crash_date").alias("hi")).first()
    days = (span["hi"] - span["lo"]).days + 1 if span["lo"] is not None else 0

    sites = (
        crashes.where(F.col("STREETNAME").isNotNull() & F.col("aadt").isNotNull())
        .groupBy("LCLTY_NAME", "STREETNAME")
        .agg(F.count(F.lit(1)).alias("site_crashes"), F.sum("fatal").alias("site_fatal"), F.avg("aadt").alias("aadt"))
    )
    exposure = sites.groupBy("LCLTY_NAME").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("site_crashes").alias("rated_crashes"),
        F.sum("site_fatal").alias("rated_fatal"),
        (F.sum("aadt") * F.lit(float(days))).alias("vehicle_days"),
    )
    totals = crashes.groupBy("LCLTY_NAME").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("fatal").cast("bigint").alias("fatal_crashes")
    )
    vd = F.col("vehicle_days")
    return totals.join(exposure, "LCLTY_NAME", "left").select(
        "LCLTY_NAME",
        "crashes",
        "fatal_crashes",
        F.coalesce("sites", F.lit(0)).cast("bigint").alias("sites"),
        F.coalesce("rated_crashes", F.lit(0)).cast("bigint").alias("rated_crashes"),
        vd.alias("vehicle_days"),
        F.when(vd > 0, F.col("rated_crashes") / vd * 1e6).alias("crashes_per_million_vehicle_days"),
        F.when(vd > 0, F.col("rated_fatal") / vd * 1e8).alias("fatal_crashes_per_100m_vehicle_days"),
        (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share"),
    )
