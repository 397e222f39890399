"""From raw person rows to distinct, labelled, model-ready records.

The pipeline runs in a fixed order, which determines the result: drop the unused export
columns, de-duplicate whole rows (nulls equal), label, project, extract date
parts and the first driver factor, and fill missing text with 'NA'.

Scale notes: de-duplication is the one wide shuffle. Rows are dealt out by all
their columns first, so no single value (not even a locality holding a third of
the rows) lands in one task. The number of tasks follows that of the rows, so
each compares its share in memory, however large the export is, but stays as
long as possible where Spark deals rows out without gathering them first. Everything after
it is a narrow projection inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.functions.labels import fatality_label
from crashrisk.functions.text import datetime_parts, first_driver_factor
from crashrisk.schema import FEATURES, MISSING, PREPARED_COLUMNS, UNUSED_EXPORT_COLUMNS

#: Rows that one task compares, apart from chance; they take about 150 MB of memory.
TASK_ROWS = 100_000
#: Rows are written straight to the files of up to so many tasks (Spark's ``spark.shuffle.sort.bypassMergeThreshold``).
#: For more tasks, Spark first gathers and sorts all rows of an input split in memory, or on disk.
DIRECT_TASKS = 200
#: Rows that one task compares at most, where ``DIRECT_TASKS`` don't do; they take about 900 MB of memory.
MOST_TASK_ROWS = 600_000

_STRING_PREPARED = set(PREPARED_COLUMNS) - {"CRASH_NUMB", "PERS_NUMB", "DISTRICT_NUM", "DRIVER_AGE", "FATALITY_BIN"}


def drop_unused_columns(persons: DataFrame, names: list[str] = UNUSED_EXPORT_COLUMNS) -> DataFrame:
    """Remove the export columns the analysis never uses; absent names are ignored."""
    return persons.drop(*names)


def comparing_tasks(rows: int, least: int) -> int:
    """The number of tasks, ``least`` or more, that compare so many rows."""
    return max(least, min(-(-rows // TASK_ROWS), DIRECT_TASKS), -(-rows // MOST_TASK_ROWS))


def distinct_records(persons: DataFrame) -> DataFrame:
    """Each distinct row of the export, once, after the unused columns are removed.

    Rows differing only in an unused column (a re-export with a new status or
    traffic count) collapse into one record.

    Few rows are copies, so comparing them before the shuffle as well would hold
    nearly all rows of an input file in one task's memory, or on disk.
    """
    records = drop_unused_columns(persons)
    tasks = comparing_tasks(records.count(), records.sparkSession.sparkContext.defaultParallelism)
    return records.repartition(tasks, *records.columns).dropDuplicates()


def row_digest(columns: list[str]) -> Column:
    """A 128-bit hash of the columns, to tell rows apart without moving them. Nulls count by their place."""
    values = [*map(F.col, columns), *map(F.isnull, columns)]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))


def record_key(records: DataFrame) -> Column:
    """A 64-bit hash of every column of a distinct record, unique per record in practice."""
    return F.xxhash64(*[F.col(c) for c in records.columns])


def prepare_columns() -> list[Column]:
    """The projection from a distinct record to a prepared record."""
    parts = datetime_parts("CRASH_DATETIME")
    derived = {
        **parts,
        "First_DRVR_CNTRB_CIRC_CL": first_driver_factor("DRVR_CNTRB_CIRC_CL"),
        "FATALITY_BIN": fatality_label("NUMB_FATAL_INJR"),
    }
    out = []
    for name in PREPARED_COLUMNS:
        c = derived.get(name, F.col(name))
        if name in _STRING_PREPARED:
            c = F.coalesce(c, F.lit(MISSING))
        out.append(c.alias(name))
    return out


def prepare_records(persons: DataFrame, keep_record_key: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct, labelled records with the 20 model features, 'NA' for missing text.

    One row per distinct record; two records that differ only in columns the
    model does not use give two equal rows. DISTRICT_NUM and DRIVER_AGE keep
    their nulls. With ``keep_record_key`` a ``record_key`` column identifies
    the distinct record each row came from (for sampling without bias);
    ``carry`` names raw record columns to keep alongside, unchanged.
    """
    records = distinct_records(persons)
    cols = prepare_columns()
    if keep_record_key:
        cols.append(record_key(records).alias("record_key"))
    cols.extend(F.col(c).alias(f"raw_{c}") for c in carry)
    return records.select(*cols)


def fill_scenario_features(scenarios: DataFrame) -> DataFrame:
    """Read a missing scenario value as 'NA', as training rows do."""
    return scenarios.select(
        *[c for c in scenarios.columns if c not in FEATURES],
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in FEATURES],
    )


# Reference SQL (DuckDB dialect) for the prepared records, over a view named
# crash_persons; other reports build on it as a CTE named ``prepared``.
PREPARED_RECORDS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT * EXCLUDE (CRASH_STATUS, X, Y, AADT, STREETNAME, POLC_AGNCY_TYPE_DESCR, CRASH_RPT_IDS, RMV_DOC_IDS)
  FROM crash_persons
), parts AS (
  SELECT *, string_split(CRASH_DATETIME, '/') AS dt, string_split(string_split(CRASH_DATETIME, '/')[3], ' ') AS yt
  FROM rec
)
SELECT CRASH_NUMB, PERS_NUMB, DISTRICT_NUM,
  coalesce(LCLTY_NAME, 'NA') AS LCLTY_NAME,
  coalesce(OWNER_ADDR_CITY_TOWN, 'NA') AS OWNER_ADDR_CITY_TOWN,
  coalesce(OWNER_ADDR_STATE, 'NA') AS OWNER_ADDR_STATE,
  coalesce(VEHC_REG_STATE, 'NA') AS VEHC_REG_STATE,
  coalesce(WEATH_COND_DESCR, 'NA') AS WEATH_COND_DESCR,
  coalesce(ROAD_SURF_COND_DESCR, 'NA') AS ROAD_SURF_COND_DESCR,
  coalesce(FIRST_HRMF_EVENT_DESCR, 'NA') AS FIRST_HRMF_EVENT_DESCR,
  coalesce(VEHC_CONFG_DESCR, 'NA') AS VEHC_CONFG_DESCR,
  coalesce(AGE_DRVR_YNGST, 'NA') AS AGE_DRVR_YNGST,
  coalesce(AGE_DRVR_OLDEST, 'NA') AS AGE_DRVR_OLDEST,
  coalesce(DRIVER_DISTRACTED_TYPE_DESCR, 'NA') AS DRIVER_DISTRACTED_TYPE_DESCR,
  coalesce(DRVR_LCN_STATE, 'NA') AS DRVR_LCN_STATE,
  coalesce(DRUG_SUSPD_TYPE_DESCR, 'NA') AS DRUG_SUSPD_TYPE_DESCR,
  coalesce(ALC_SUSPD_TYPE_DESCR, 'NA') AS ALC_SUSPD_TYPE_DESCR,
  translate(regexp_replace(split_part(coalesce(DRVR_CNTRB_CIRC_CL, 'D1:()'), '/', 1),
            '[D1:]*[D2:]*[D3:]*[D4:]', '', 'g'), '()', '') AS First_DRVR_CNTRB_CIRC_CL,
  coalesce(dt[1], 'NA') AS CRASH_MONTH,
  coalesce(dt[2], 'NA') AS CRASH_DAY,
  coalesce(yt[1], 'NA') AS CRASH_YEAR,
  coalesce(string_split(yt[2], ':')[1], 'NA') AS CRASH_HOUR,
  coalesce(MANR_COLL_DESCR, 'NA') AS MANR_COLL_DESCR,
  DRIVER_AGE,
  CASE WHEN NUMB_FATAL_INJR = 0 THEN 0 ELSE 1 END AS FATALITY_BIN
FROM parts
"""


def with_prepared(sql: str) -> str:
    """Prefix a query over ``prepared`` with the prepared-records CTE."""
    return f"WITH prepared AS ({PREPARED_RECORDS_SQL})\n{sql}"
