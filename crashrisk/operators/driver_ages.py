"""How often drivers of each age cause crashes, compared with their share of traffic.

Nobody counts kilometres by age. But in a crash of two drivers where only one is at
fault, the other was merely there, so blameless drivers show who is on the road.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.text import clean_driver_entry, driver_entries, driver_number

BLAMELESS = "No improper driving"
UNCLEAR = ["Unknown", ""]
AGES = (10, 110)
#: The first age of each band after the youngest.
BAND_STARTS = [16, 18, 21, 25, 35, 45, 55, 65, 75, 85]


def age_band(age: Column) -> Column:
    """The band of a driver's age, such as ``25-34``."""
    bands = [(start, f"{start}-{after - 1}") for start, after in zip(BAND_STARTS, BAND_STARTS[1:])] + [(BAND_STARTS[-1], f">{BAND_STARTS[-1] - 1}")]
    return reduce(lambda rest, band: F.when(age >= band[0], band[1]).otherwise(rest), bands, F.lit(f"<{BAND_STARTS[0]}"))


def driver_age_crash_risk(persons: DataFrame) -> DataFrame:
    """``age_band``, its drivers ``at_fault`` and ``blameless``, and ``crash_risk``: 1 means as many crashes caused as traffic suggests.

    Only crashes of two drivers count where one is at fault, the other isn't, and both ages are
    known. So both sides have equally many drivers, and the ratio of their shares is that of the counts.
    """
    person = F.when(F.col("DRIVER_AGE").between(*AGES), F.struct("PERS_NUMB", "DRIVER_AGE"))
    vehicles = persons.groupBy("CRASH_NUMB", "VEHC_UNIT_NUMB").agg(F.min("DRVR_CNTRB_CIRC_CL").alias("text"), F.min(person).alias("driver"))
    driver = F.when(F.col("driver").isNotNull(), F.struct(F.col("VEHC_UNIT_NUMB").alias("number"), F.col("driver.DRIVER_AGE").alias("age")))
    crashes = vehicles.groupBy("CRASH_NUMB").agg(F.min("text").alias("text"), F.collect_list(driver).alias("drivers"))  # as many as the crash has vehicles
    two = crashes.withColumn("entries", driver_entries("text")).where("size(entries) = 2")
    entry = F.col("entry")
    people = two.select("CRASH_NUMB", "drivers", F.explode("entries").alias("entry")).select(
        "CRASH_NUMB", driver_number(entry).alias("number"), clean_driver_entry(entry).alias("factor"), "drivers"
    )
    age = F.get(F.filter("drivers", lambda d: d["number"] == F.col("number")), F.lit(0))["age"]
    people = people.where(~F.col("factor").isin(UNCLEAR)).select("CRASH_NUMB", "number", (F.col("factor") != BLAMELESS).alias("at_fault"), age.alias("age"))
    fault, other = (F.max(F.when(F.col("at_fault") == value, F.struct("number", "age"))) for value in (True, False))
    pairs = people.where("age is not null").groupBy("CRASH_NUMB").agg(fault.alias("fault"), other.alias("other")).where("fault.number != other.number")
    sides = pairs.select(F.inline(F.array(F.struct(F.col("fault.age"), F.lit(1).alias("at_fault")), F.struct(F.col("other.age"), F.lit(0).alias("at_fault")))))
    bands = sides.groupBy(age_band(F.col("age")).alias("age_band")).agg(F.sum("at_fault").alias("at_fault"), F.sum(1 - F.col("at_fault")).alias("blameless"))
    return bands.withColumn("crash_risk", F.try_divide("at_fault", "blameless"))
