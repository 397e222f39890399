"""Readers for the crash export and its companion tables.

Every reader passes a declared schema, so Parquet files are read without
inference and only the columns a query uses reach the scan (column pruning
and filter push-down come from Catalyst as long as callers stay declarative).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashrisk.schema import (
    CRASH_SITE_SCHEMA,
    PERSON_SCHEMA,
    ROAD_SEGMENT_SCHEMA,
    SCENARIO_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
    TRAFFIC_COUNT_SCHEMA,
)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_persons(spark: SparkSession, path: str) -> DataFrame:
    """Person-level crash rows from a Parquet file or folder, declared schema."""
    return spark.read.schema(PERSON_SCHEMA).parquet(path)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """What-if scenarios from a Parquet file or folder, declared schema."""
    return spark.read.schema(SCENARIO_SCHEMA).parquet(path)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stored search requests from a Parquet file or folder, declared schema."""
    return spark.read.schema(SEARCH_REQUEST_SCHEMA).parquet(path)


def persons_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``crash_persons`` table of a data folder."""
    return read_persons(spark, _table_path(data_dir, "crash_persons"))


def scenarios_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``crash_scenarios`` table of a data folder."""
    return read_scenarios(spark, _table_path(data_dir, "crash_scenarios"))


def search_requests_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``crash_searches`` table of a data folder."""
    return read_search_requests(spark, _table_path(data_dir, "crash_searches"))


def persons_path(data_dir: str) -> str:
    return _table_path(data_dir, "crash_persons")


def segments_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``road_segments`` table of a data folder."""
    return spark.read.schema(ROAD_SEGMENT_SCHEMA).parquet(_table_path(data_dir, "road_segments"))


def traffic_counts_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``traffic_counts`` table of a data folder."""
    return spark.read.schema(TRAFFIC_COUNT_SCHEMA).parquet(_table_path(data_dir, "traffic_counts"))


def crash_sites_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``crash_sites`` table of a data folder."""
    return spark.read.schema(CRASH_SITE_SCHEMA).parquet(_table_path(data_dir, "crash_sites"))
