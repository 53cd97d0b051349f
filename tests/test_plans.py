"""Physical plans: scoring stays on the JVM, day filters reach the scan, no nested loops."""

from sensorlake.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_runs_without_python(spark, sf001):
    plan = _plan(jobs.anomalies(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan


def test_day_reports_push_the_day_to_the_scan(spark, sf001):
    for df in (jobs.device_health(spark, sf001), jobs.recent_anomalies(spark, sf001), jobs.data_quality(spark, sf001)):
        plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
        assert "EqualTo(dt,2024-03-06)" in plan


def test_silent_devices_avoids_nested_loop_join(spark, sf001):
    plan = _plan(jobs.silent_devices(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_curated_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.daily_record_counts(spark, sf001))
    schemas = [line.split("ReadSchema: ")[1].split(",")[0] for line in plan.split("\n") if "ReadSchema: " in line]
    read = " ".join(plan.split("ReadSchema: ")[i].split("\n")[0] for i in range(1, len(schemas) + 1))
    assert schemas and "location" not in read and "timestamp" not in read and "device_id" not in read


def test_top_devices_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_devices_per_hour(spark, sf001))
    before_exchange = plan.split("Exchange hashpartitioning(dt")[1] if "Exchange hashpartitioning(dt" in plan else ""
    assert "WindowGroupLimit" in before_exchange
