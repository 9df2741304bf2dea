"""Plan checks: filters and projections reach the Parquet scans, and read
jobs carry no Cartesian product, nested-loop join or row-wise Python."""

import pytest

from tests.jobs import job

READ_JOBS = ["slot_availability", "day_rules", "agenda_grid", "daily_summary", "closure_conflicts",
             "block_conflicts", "reschedule_options", "day_agenda", "customer_history", "notification_replay",
             "dispatch_claim_run", "queue_health", "snapshot_constraint_check", "request_ingest"]


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength", "100")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_cartesian_or_row_python(spark, sf001, name):
    plan = plan_of(job(name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_status_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(job("slot_occupancy")(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,confirmed)" in plan
    assert "ReadSchema: struct<site_id:bigint,booking_date:date,slot_min:int,status:string>" in plan


def test_request_kind_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(job("validate_broadcasts")(spark, sf001))
    assert "EqualTo(kind,broadcast)" in plan


def test_due_claims_push_status_and_time(spark, sf001):
    plan = plan_of(job("due_jobs")(spark, sf001))
    assert "EqualTo(status,pending)" in plan and "LessThanOrEqual(scheduled_for" in plan
    assert "WindowGroupLimit" in plan
