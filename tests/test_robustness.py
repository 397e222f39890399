"""Loading odd CSV folders, streaming from part files, reuse of saved work, and time zones."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from crashrisk.operators.exposure import exposure_adjusted_area_risk
from crashrisk.operators.quality import late_report_summary
from crashrisk.plans import jobs, model_store, stream_jobs
from crashrisk.sources.tables import persons_in
from crashrisk.workspace import completed_version, job_dir, mark_finished, new_version


def test_streams_read_a_table_of_part_files(spark, odd_dir, tmp_path):
    persons_in(spark, odd_dir).repartition(3).write.parquet(str(tmp_path / "crash_persons.parquet"))
    for job in (stream_jobs.stream_locality_fatal_counts_job, stream_jobs.stream_weekly_timely_counts_job):
        parts, whole = job(spark, str(tmp_path)), job(spark, odd_dir)
        assert whole.count() > 0
        assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_unfinished_versions_are_ignored_and_the_newest_finished_one_is_taken(spark):
    base = job_dir(spark, "versions")
    first, second, third = (new_version(base) for _ in range(3))
    for path in (first, second):
        mark_finished(spark, path)
    spark.range(1).write.parquet(f"{third}/metadata")  # an interrupted save
    assert completed_version(spark, base, "_FINISHED").endswith(second.rpartition("/")[2])


def test_format_is_part_of_the_key(spark, small_dir, monkeypatch):
    path = f"{small_dir}/crash_persons.parquet"
    before = model_store.input_signature(spark, path)
    monkeypatch.setattr("crashrisk.workspace.FORMAT", "other")
    assert model_store.input_signature(spark, path) != before


def test_newest_export_is_found_at_its_place(spark, small_dir):
    exported = jobs.export_cleaned_csv_job(spark, small_dir)
    newest = completed_version(spark, job_dir(spark, "exports", "cleaned_csv"))
    assert newest.rpartition("/")[2] in exported.inputFiles()[0]


def test_report_delays_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.sql("select '3/8/20 2:30' CRASH_DATETIME, timestamp_micros(1583634600000000 + 30 * 86400000000) RPT_RECEIVED_TS")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = late_report_summary(rows).first()
            assert (found["late_30d"], found["negative"]) == (0, 0)
            assert late_report_summary(rows.withColumn("RPT_RECEIVED_TS", F.expr("RPT_RECEIVED_TS + interval 1 second"))).first()["late_30d"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_spellings_of_a_locality_are_one_area(spark):
    rows = [(i, name, "MAIN ST", 100, 0, "1/1/20 1:00") for i, name in enumerate(["HARBORVIEW", "Harborview", "HARBORVIEW "])]
    persons = spark.createDataFrame(rows, "CRASH_NUMB long, LCLTY_NAME string, STREETNAME string, AADT int, NUMB_FATAL_INJR int, CRASH_DATETIME string")
    (area,) = exposure_adjusted_area_risk(persons).collect()
    assert (area["LCLTY_NAME"], area["crashes"], area["sites"], area["vehicle_days"]) == ("HARBORVIEW", 3, 1, 100.0)
    assert area["crashes_per_million_vehicle_days"] == 3 / 100 * 1e6
