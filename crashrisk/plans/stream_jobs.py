"""The streaming jobs run over a data folder's crash table until it is fully read.

Each run gets a fresh output and checkpoint folder under the session's
checkpoint folder, streams ``crash_persons`` to completion (available-now
trigger) and returns the final table. A production deployment runs the same
functions with a continuous trigger and fixed folders, and restarts resume
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashrisk.sources.tables import persons_path
from crashrisk.streaming.person_stream import (
    ingest_person_stream,
    locality_fatal_counts,
    read_aggregate,
    run_aggregate,
    stored_person_stream,
    weekly_timely_counts,
)
from crashrisk.workspace import ensure_checkpoint_dir, job_dir


def ingest_person_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    base = job_dir(spark, "streams/ingest")
    ingest_person_stream(stored_person_stream(spark, persons_path(data_dir)), f"{base}/curated", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/curated")


def stream_locality_fatal_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    base = job_dir(spark, "streams/locality_counts")
    run_aggregate(locality_fatal_counts(stored_person_stream(spark, persons_path(data_dir))), f"{base}/out", f"{base}/checkpoint")
    return read_aggregate(spark, f"{base}/out")


def stream_weekly_timely_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    base = job_dir(spark, "streams/weekly_counts")
    run_aggregate(weekly_timely_counts(stored_person_stream(spark, persons_path(data_dir))), f"{base}/out", f"{base}/checkpoint")
    return read_aggregate(spark, f"{base}/out")
