"""Streaming jobs: the final tables do not depend on batch sizes, stops or restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from crashrisk.operators.prepare import distinct_records, prepare_records
from crashrisk.operators.reports import locality_fatal_counts
from crashrisk.streaming.person_stream import (
    ingest_person_stream,
    locality_fatal_counts as stream_locality_counts,
    person_stream,
    read_aggregate,
    run_aggregate,
    weekly_timely_counts,
)
from crashrisk.functions.labels import fatality_label
from crashrisk.functions.timestamps import crash_timestamp, delay_micros
from crashrisk.sources.tables import persons_in

PARTS = 4


def _stage_in_parts(spark, persons, folder, parts):
    """Write the table as ``parts`` files in table order, returned as file paths."""
    # A small test table, so one ordered window is fine here.
    order = Window.orderBy("RPT_RECEIVED_TS", "CRASH_NUMB", "PERS_NUMB")
    ordered = persons.withColumn("_part", F.floor(F.percent_rank().over(order) * parts * 0.9999).cast("int"))
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(spark, src, dst):
    spark.read.parquet(src).write.mode("append").parquet(dst)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_survives_stops_and_restarts(spark, odd_dir):
    persons = persons_in(spark, odd_dir)
    staged = tempfile.mkdtemp(prefix="run-")
    parts = _stage_in_parts(spark, persons, staged, PARTS)
    inbox = tempfile.mkdtemp(prefix="run-") + "/inbox"
    out = tempfile.mkdtemp(prefix="run-")
    # First run sees two files, one per micro-batch; the job then stops.
    for p in parts[:2]:
        _copy_into(spark, p, inbox)
    ingest_person_stream(person_stream(spark, inbox, max_files_per_trigger=1), f"{out}/curated", f"{out}/ck")
    # The rest arrives while it is down; a restart picks up where it stopped.
    for p in parts[2:]:
        _copy_into(spark, p, inbox)
    ingest_person_stream(person_stream(spark, inbox, max_files_per_trigger=2), f"{out}/curated", f"{out}/ck")
    # A restart with nothing new changes nothing.
    ingest_person_stream(person_stream(spark, inbox), f"{out}/curated", f"{out}/ck")

    curated = spark.read.parquet(f"{out}/curated")
    expected = distinct_records(persons)
    cols = expected.columns
    assert curated.columns == cols
    assert curated.count() == expected.count()
    assert curated.exceptAll(expected.select(*cols)).count() == 0


def test_locality_counts_equal_the_batch_report(spark, odd_dir):
    persons = persons_in(spark, odd_dir)
    staged = tempfile.mkdtemp(prefix="run-")
    parts = _stage_in_parts(spark, persons, staged, 3)
    inbox = tempfile.mkdtemp(prefix="run-") + "/inbox"
    out = tempfile.mkdtemp(prefix="run-")
    _copy_into(spark, parts[0], inbox)
    run_aggregate(stream_locality_counts(person_stream(spark, inbox)), f"{out}/table", f"{out}/ck")
    for p in parts[1:]:
        _copy_into(spark, p, inbox)
    run_aggregate(stream_locality_counts(person_stream(spark, inbox, max_files_per_trigger=1)), f"{out}/table", f"{out}/ck")
    got = read_aggregate(spark, f"{out}/table")
    expected = locality_fatal_counts(prepare_records(persons))
    cols = ["LCLTY_NAME", "records", "fatal_records", "fatal_share"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_weekly_counts_leave_out_late_rows(spark, odd_dir):
    persons = persons_in(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="run-")
    persons.write.parquet(f"{folder}/in")
    run_aggregate(weekly_timely_counts(person_stream(spark, f"{folder}/in")), f"{folder}/table", f"{folder}/ck")
    got = read_aggregate(spark, f"{folder}/table")
    ts = crash_timestamp("CRASH_DATETIME")
    delay = delay_micros(F.col("RPT_RECEIVED_TS"), ts)
    timely = persons.where(ts.isNotNull() & (delay <= 30 * 86_400 * 1_000_000))
    expected = (
        distinct_records(timely)
        .select(
            F.date_trunc("week", crash_timestamp("CRASH_DATETIME")).cast("date").alias("week"),
            F.coalesce("LCLTY_NAME", F.lit("NA")).alias("LCLTY_NAME"),
            fatality_label().alias("f"),
        )
        .groupBy("week", "LCLTY_NAME")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("f").alias("fatal_records"))
    )
    cols = ["week", "LCLTY_NAME", "records", "fatal_records"]
    assert _rows(got, cols) == _rows(expected, cols)
    assert all(r["week"].weekday() == 0 for r in got.select("week").distinct().collect())
