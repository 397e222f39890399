"""Label and score expressions shared by the reports and the model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fatality_label(fatal_injuries: Column | str = "NUMB_FATAL_INJR") -> Column:
    """The default rule: 0 when the count is 0, otherwise 1 (so null gives 1)."""
    c = F.col(fatal_injuries) if isinstance(fatal_injuries, str) else fatal_injuries
    return F.when(c == 0, F.lit(0)).otherwise(F.lit(1))


def fatality_label_strict(fatal_injuries: Column | str = "NUMB_FATAL_INJR") -> Column:
    """The corrected option: 0 for 0, 1 above 0, null for null or negative counts."""
    c = F.col(fatal_injuries) if isinstance(fatal_injuries, str) else fatal_injuries
    return F.when(c == 0, F.lit(0)).when(c > 0, F.lit(1))


def impairment_score(
    alcohol: str = "ALC_SUSPD_TYPE_DESCR", drugs: str = "DRUG_SUSPD_TYPE_DESCR", age: str = "DRIVER_AGE"
) -> Column:
    """A transparent stand-in risk score for exercising the metric jobs.

    1 for suspected alcohol, 1 for suspected drugs, plus driver age / 1000
    (a missing age adds nothing), so scores order by impairment, then age.
    """
    return (
        F.when(F.col(alcohol) == "Yes", 1.0).otherwise(0.0)
        + F.when(F.col(drugs) == "Yes", 1.0).otherwise(0.0)
        + F.coalesce(F.col(age).cast("double"), F.lit(0.0)) / 1000.0
    )


def fatal_share_aggs(label: str = "FATALITY_BIN") -> list[Column]:
    """records, fatal_records and fatal_share of a group of labelled rows."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col(label)).cast("bigint").alias("fatal_records"),
        (F.sum(F.col(label)) / F.count(F.lit(1))).cast("double").alias("fatal_share"),
    ]
