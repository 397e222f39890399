"""Fatal-share reports over prepared records.

Each report is one grouped aggregation of count and sum, both algebraic, so
Spark combines map-side before the shuffle and a hot group (a locality with a
third of all rows) costs one partial row per task, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.functions.labels import fatal_share_aggs
from crashrisk.functions.timestamps import crash_timestamp, crash_timestamp_sql
from crashrisk.operators.prepare import with_prepared


def fatal_share_by(prepared: DataFrame, *keys: str) -> DataFrame:
    """records, fatal_records and fatal_share per distinct key combination."""
    return prepared.groupBy(*keys).agg(*fatal_share_aggs())


def area_condition_rates(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "LCLTY_NAME", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR")


def hourly_fatality_profile(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "CRASH_HOUR")


def driver_factor_frequencies(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "First_DRVR_CNTRB_CIRC_CL")


def age_band_fatality_rates(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "AGE_DRVR_YNGST", "AGE_DRVR_OLDEST")


def impairment_fatality_rates(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "ALC_SUSPD_TYPE_DESCR", "DRUG_SUSPD_TYPE_DESCR")


def vehicle_config_fatality_rates(prepared: DataFrame) -> DataFrame:
    return fatal_share_by(prepared, "VEHC_CONFG_DESCR", "FIRST_HRMF_EVENT_DESCR")


def locality_fatal_counts(prepared: DataFrame) -> DataFrame:
    """records, fatal_records and fatal_share per locality."""
    return fatal_share_by(prepared, "LCLTY_NAME")


def locality_risk_ranking(prepared: DataFrame, min_records: int = 500, top: int = 10) -> DataFrame:
    """The ``top`` localities by fatal share among those with ``min_records`` rows.

    Ties go to more records, then to the name in code-point order. The
    grouped table is small (one row per locality) and the top-k keeps only
    ``top`` rows per task before the final merge.
    """
    order = [F.col("fatal_share").desc(), F.col("records").desc(), F.col("LCLTY_NAME").asc()]
    ranked = locality_fatal_counts(prepared).filter(F.col("records") >= min_records).orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "LCLTY_NAME",
        "records",
        "fatal_records",
        "fatal_share",
    )


def district_condition_rollup(prepared: DataFrame) -> DataFrame:
    """Fatal share by district and weather, with district subtotals and a grand total.

    One ``rollup``; ``grouping_id`` tells a subtotal's null from a null district.
    """
    g = prepared.rollup("DISTRICT_NUM", "WEATH_COND_DESCR").agg(
        *fatal_share_aggs(), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "district_weather").when(F.col("gid") == 1, "district").otherwise("all")
    return g.select(
        level.alias("level"), "DISTRICT_NUM", "WEATH_COND_DESCR", "records", "fatal_records", "fatal_share"
    )


def monthly_fatality_trend(records: DataFrame, datetime_col: str = "CRASH_DATETIME") -> DataFrame:
    """Records and fatal records per calendar month of the parsed crash time.

    ``records`` are labelled distinct records that carry the raw crash
    date-time text in ``datetime_col``; rows whose text does not parse are
    left out.
    """
    ts = crash_timestamp(datetime_col)
    return (
        records.select(F.date_trunc("month", ts).cast("date").alias("month"), "FATALITY_BIN")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(*fatal_share_aggs())
    )


def _rates_sql(*keys: str) -> str:
    k = ", ".join(keys)
    return with_prepared(
        f"SELECT {k}, count(*) AS records, sum(FATALITY_BIN)::BIGINT AS fatal_records, "
        f"sum(FATALITY_BIN) / count(*) AS fatal_share FROM prepared GROUP BY {k}"
    )


# Reference SQL (DuckDB dialect) for the reports above.
AREA_CONDITION_RATES_SQL = _rates_sql("LCLTY_NAME", "WEATH_COND_DESCR", "ROAD_SURF_COND_DESCR")
HOURLY_FATALITY_PROFILE_SQL = _rates_sql("CRASH_HOUR")
DRIVER_FACTOR_FREQUENCIES_SQL = _rates_sql("First_DRVR_CNTRB_CIRC_CL")
AGE_BAND_FATALITY_RATES_SQL = _rates_sql("AGE_DRVR_YNGST", "AGE_DRVR_OLDEST")
IMPAIRMENT_FATALITY_RATES_SQL = _rates_sql("ALC_SUSPD_TYPE_DESCR", "DRUG_SUSPD_TYPE_DESCR")
VEHICLE_CONFIG_FATALITY_RATES_SQL = _rates_sql("VEHC_CONFG_DESCR", "FIRST_HRMF_EVENT_DESCR")

LOCALITY_RISK_RANKING_SQL = with_prepared(
    """
SELECT row_number() OVER (ORDER BY fatal_share DESC, records DESC, LCLTY_NAME)::INT AS rank, *
FROM (
  SELECT LCLTY_NAME, count(*) AS records, sum(FATALITY_BIN)::BIGINT AS fatal_records,
         sum(FATALITY_BIN) / count(*) AS fatal_share
  FROM prepared GROUP BY LCLTY_NAME HAVING count(*) >= 500
)
ORDER BY rank LIMIT 10
"""
)

DISTRICT_CONDITION_ROLLUP_SQL = with_prepared(
    """
SELECT CASE grouping(DISTRICT_NUM, WEATH_COND_DESCR) WHEN 0 THEN 'district_weather' WHEN 1 THEN 'district' ELSE 'all' END AS level,
       DISTRICT_NUM, WEATH_COND_DESCR, count(*) AS records, sum(FATALITY_BIN)::BIGINT AS fatal_records,
       sum(FATALITY_BIN) / count(*) AS fatal_share
FROM prepared GROUP BY ROLLUP (DISTRICT_NUM, WEATH_COND_DESCR)
"""
)

MONTHLY_FATALITY_TREND_SQL = f"""
WITH rec AS (
  SELECT DISTINCT * EXCLUDE (CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS)
  FROM crash_persons
), m AS (
  SELECT date_trunc('month', {crash_timestamp_sql('CRASH_DATETIME')})::DATE AS month,
         CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END AS FATALITY_BIN
  FROM rec
)
SELECT month, count(*) AS records, sum(FATALITY_BIN)::BIGINT AS fatal_records, sum(FATALITY_BIN) / count(*) AS fatal_share
FROM m WHERE month IS NOT NULL GROUP BY month
"""
