"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashrisk.operators import prepare
from crashrisk.operators.prepare import distinct_records
from crashrisk.operators.quality import duplicate_report
from crashrisk.plans import jobs
from crashrisk.sources.tables import persons_in


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_search_criteria_reach_the_parquet_scan(spark, small_dir):
    plan = _plan(jobs.search_crashes_job(spark, small_dir))
    assert "StringContains(LCLTY_NAME,HARBORVIEW)" in plan
    assert "StringContains(WEATH_COND_DESCR,Clear)" in plan


def test_reports_read_only_their_columns(spark, small_dir):
    plan = _plan(jobs.area_condition_rates_job(spark, small_dir))
    schema = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<") :].split(">")[0]
    assert schema.count(":") == 4
    assert "partial_count" in plan and "partial_sum" in plan


def test_batch_search_pairs_without_crossing(spark, small_dir):
    plan = _plan(jobs.batch_search_counts_job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scoring_adds_no_shuffle_before_the_final_aggregate(spark, small_dir):
    plan = _plan(jobs.area_risk_job(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_records_are_compared_only_after_they_are_dealt_out(spark, small_dir):
    plan = _plan(distinct_records(persons_in(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_tasks_that_compare_records_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(prepare, "TASK_ROWS", 100)
    rows = spark.range(5000).selectExpr("id % 4000 as CRASH_NUMB", "if(id % 2 = 0, null, 'x') as LCLTY_NAME")
    records = distinct_records(rows)
    sizes = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and records.rdd.getNumPartitions() == 50 and max(sizes) < 200


def test_records_are_dealt_out_directly_while_tasks_can_hold_them(spark, monkeypatch):
    monkeypatch.setattr(prepare, "TASK_ROWS", 10)
    rows = spark.range(5000).selectExpr("id % 4000 as CRASH_NUMB")
    records = distinct_records(rows)
    assert records.count() == 4000 and records.rdd.getNumPartitions() == prepare.DIRECT_TASKS
    monkeypatch.setattr(prepare, "MOST_TASK_ROWS", 20)
    assert distinct_records(rows).rdd.getNumPartitions() == 250


def test_duplicate_report_shuffles_no_record_columns(spark, small_dir):
    plan = _plan(duplicate_report(persons_in(spark, small_dir)))
    before_shuffles = plan[: plan.rindex("Exchange hashpartitioning")]
    assert "CRASH_NUMB" in before_shuffles and "STREETNAME" not in before_shuffles and "LCLTY_NAME" not in before_shuffles
