"""Data-quality jobs: invalid rows, repeated rows, crash-level labels, late reports.

All of them are grouped aggregations or row-level filters. None collects a
group into one task: repeated rows are counted through nested aggregations
that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.labels import fatality_label, fatality_label_strict
from crashrisk.functions.timestamps import crash_timestamp, crash_timestamp_sql, delay_micros
from crashrisk.operators.prepare import drop_unused_columns, row_digest
from crashrisk.schema import FEATURES

DAY_MICROS = 86_400 * 1_000_000

# Validity rules and the reason each records.
MIN_PLAUSIBLE_AGE = 10
MAX_PLAUSIBLE_AGE = 110


def failed_rules(persons: DataFrame):
    """An array column naming every validity rule a raw row fails."""
    age = F.col("DRIVER_AGE")
    ts = crash_timestamp("CRASH_DATETIME")
    checks = [
        ("age_range", age.isNotNull() & ((age < MIN_PLAUSIBLE_AGE) | (age > MAX_PLAUSIBLE_AGE))),
        ("zero_location", F.coalesce((F.col("LAT") == 0.0) | (F.col("LON") == 0.0), F.lit(False))),
        ("bad_datetime", F.col("CRASH_DATETIME").isNotNull() & ts.isNull()),
        ("no_label", F.col("NUMB_FATAL_INJR").isNull()),
    ]
    # A null in a comparison would read as "passes"; coalesce makes failures explicit.
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def quarantine_invalid_records(persons: DataFrame) -> DataFrame:
    """One row per raw row and failed rule: CRASH_NUMB, PERS_NUMB, rule."""
    return persons.select("CRASH_NUMB", "PERS_NUMB", F.explode(failed_rules(persons)).alias("rule"))


def split_valid(persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows failing no rule, unchanged; quarantine rows with reasons)."""
    valid = persons.filter(F.size(failed_rules(persons)) == 0)
    return valid, quarantine_invalid_records(persons)


def duplicate_report(persons: DataFrame) -> DataFrame:
    """Persons held by more than one raw row: raw rows, record versions, exact copies.

    Rows are told apart by hashes of their columns, so the columns themselves are
    never shuffled. Three nested aggregations, each on a superset of the next one's
    keys: full rows (collapsing exact copies map-side), then distinct records, then persons.
    """
    person = ["CRASH_NUMB", "PERS_NUMB"]
    rows = persons.select(*person, row_digest(drop_unused_columns(persons).columns).alias("record"), row_digest(persons.columns).alias("full"))
    full = rows.groupBy(*person, "record", "full").agg(F.count(F.lit(1)).alias("copies"))
    versions = full.groupBy(*person, "record").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("full_rows"))
    per_person = versions.groupBy(*person).agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum("full_rows").cast("bigint").alias("distinct_full_rows"),
    )
    return per_person.filter(F.col("raw_rows") > 1).select(
        "CRASH_NUMB",
        "PERS_NUMB",
        "raw_rows",
        "versions",
        (F.col("raw_rows") - F.col("distinct_full_rows")).alias("exact_copies"),
    )


def crash_level_labels(labelled: DataFrame) -> DataFrame:
    """One row per crash: distinct persons, distinct records, fatal flag, label conflict.

    Two aggregations (person, then crash) instead of a distinct count, so a
    crash with very many rows still combines map-side.
    """
    per_person = labelled.groupBy("CRASH_NUMB", "PERS_NUMB").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("FATALITY_BIN").alias("hi"),
        F.min("FATALITY_BIN").alias("lo"),
    )
    per_crash = per_person.groupBy("CRASH_NUMB").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"),
        F.sum("records").cast("bigint").alias("records"),
        F.max("hi").alias("hi"),
        F.min("lo").alias("lo"),
    )
    return per_crash.select(
        "CRASH_NUMB", "persons", "records", F.col("hi").cast("int").alias("fatal"), (F.col("hi") != F.col("lo")).alias("mixed")
    )


def scenario_dedup(scenarios: DataFrame) -> DataFrame:
    """Each scenario with the smallest id of its identical group and the group's size.

    Scenarios are identical when all 20 features are equal, nulls equal. The
    groups are aggregated first (min and count combine map-side, so one hot
    scenario repeated millions of times is still cheap), then joined back on
    null-safe equality of the 20 features; adaptive execution splits a hot
    key's partition on the scenario side of that join.
    """
    groups = scenarios.groupBy(*FEATURES).agg(
        F.min("SCENARIO_ID").alias("canonical_id"), F.count(F.lit(1)).alias("group_size")
    )
    s, g = scenarios.alias("s"), groups.alias("g")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in FEATURES]
    return s.join(g, cond).select("s.SCENARIO_ID", "g.canonical_id", "g.group_size")


def late_report_summary(persons: DataFrame) -> DataFrame:
    """Per crash year: rows, rows reported over 30 and 365 days late, and negative delays.

    Both times are read as UTC wall-clock times; rows without a parsable crash
    time are left out.
    """
    parsed = persons.select(crash_timestamp("CRASH_DATETIME").alias("ts"), "RPT_RECEIVED_TS").where(
        F.col("ts").isNotNull()
    )
    rows = parsed.select(F.year("ts").alias("year"), delay_micros(F.col("RPT_RECEIVED_TS"), F.col("ts")).alias("delay"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > 30 * DAY_MICROS).cast("bigint").alias("late_30d"),
        F.count_if(F.col("delay") > 365 * DAY_MICROS).cast("bigint").alias("late_365d"),
        F.count_if(F.col("delay") < 0).cast("bigint").alias("negative"),
    )


def fatality_labels(persons: DataFrame) -> DataFrame:
    """Raw rows per fatal-injury count with the default and the strict label."""
    return persons.groupBy("NUMB_FATAL_INJR").agg(F.count(F.lit(1)).alias("records")).select(
        "NUMB_FATAL_INJR",
        "records",
        fatality_label("NUMB_FATAL_INJR").alias("label_default"),
        fatality_label_strict("NUMB_FATAL_INJR").alias("label_strict"),
    )


# --- reference SQL (DuckDB dialect) ---------------------------------------------------

_UNUSED_SQL = "CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS"

FATALITY_LABELS_SQL = """
SELECT NUMB_FATAL_INJR, count(*) AS records,
       CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END AS label_default,
       CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 WHEN NUMB_FATAL_INJR > 0 THEN 1 END AS label_strict
FROM crash_persons GROUP BY NUMB_FATAL_INJR
"""

DUPLICATE_REPORT_SQL = f"""
WITH raw AS (SELECT CRASH_NUMB, PERS_NUMB, count(*) AS raw_rows FROM crash_persons GROUP BY 1, 2),
full_rows AS (SELECT CRASH_NUMB, PERS_NUMB, count(*) AS n FROM (SELECT DISTINCT * FROM crash_persons) GROUP BY 1, 2),
ver AS (SELECT CRASH_NUMB, PERS_NUMB, count(*) AS versions
        FROM (SELECT DISTINCT * EXCLUDE ({_UNUSED_SQL}) FROM crash_persons) GROUP BY 1, 2)
SELECT CRASH_NUMB, PERS_NUMB, raw_rows::BIGINT AS raw_rows, versions::BIGINT AS versions,
       (raw_rows - full_rows.n)::BIGINT AS exact_copies
FROM raw JOIN ver USING (CRASH_NUMB, PERS_NUMB) JOIN full_rows USING (CRASH_NUMB, PERS_NUMB)
WHERE raw_rows > 1
"""

CRASH_LEVEL_LABELS_SQL = f"""
WITH rec AS (
  SELECT *, CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END AS fb
  FROM (SELECT DISTINCT * EXCLUDE ({_UNUSED_SQL}) FROM crash_persons)
)
SELECT CRASH_NUMB, count(DISTINCT PERS_NUMB)::BIGINT AS persons, count(*)::BIGINT AS records,
       max(fb)::INT AS fatal, max(fb) <> min(fb) AS mixed
FROM rec GROUP BY CRASH_NUMB
"""

SCENARIO_DEDUP_SQL = f"""
SELECT SCENARIO_ID, min(SCENARIO_ID) OVER w AS canonical_id, count(*) OVER w AS group_size
FROM crash_scenarios
WINDOW w AS (PARTITION BY {', '.join(FEATURES)})
"""

LATE_REPORT_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {crash_timestamp_sql('CRASH_DATETIME')} AS ts, RPT_RECEIVED_TS FROM crash_persons
), d AS (
  SELECT year(ts) AS year, epoch_us(RPT_RECEIVED_TS) - epoch_us(ts) AS delay FROM t WHERE ts IS NOT NULL
)
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_30d,
       count(*) FILTER (WHERE delay > 365 * 86400000000) AS late_365d,
       count(*) FILTER (WHERE delay < 0) AS negative
FROM d GROUP BY year
"""

QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH t AS (SELECT *, {crash_timestamp_sql('CRASH_DATETIME')} AS ts FROM crash_persons)
SELECT CRASH_NUMB, PERS_NUMB, 'age_range' AS rule FROM t
  WHERE DRIVER_AGE IS NOT NULL AND (DRIVER_AGE < {MIN_PLAUSIBLE_AGE} OR DRIVER_AGE > {MAX_PLAUSIBLE_AGE})
UNION ALL SELECT CRASH_NUMB, PERS_NUMB, 'zero_location' FROM t WHERE LAT = 0.0 OR LON = 0.0
UNION ALL SELECT CRASH_NUMB, PERS_NUMB, 'bad_datetime' FROM t WHERE CRASH_DATETIME IS NOT NULL AND ts IS NULL
UNION ALL SELECT CRASH_NUMB, PERS_NUMB, 'no_label' FROM t WHERE NUMB_FATAL_INJR IS NULL
"""
