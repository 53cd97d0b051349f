"""Alerts, hour statuses, the hourly pipeline and the anomalies merge."""

import json

import pytest
from sensorlake.plans import jobs, pipeline
from sensorlake.schema import ANOMALY_SCHEMA, RAW_SCHEMA
from sensorlake.session import run_dir

FIELDS = ["timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location"]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(hour, device, a, b="50", c="1000", fields=FIELDS, ts="2024-03-06T05:00:00Z"):
    return (ts, device, a, b, c, "l0", "2024-03-06", hour, "f", list(fields))


def _table_rows(spark, path, schema):
    return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())


def test_run_hours_is_idempotent_and_hours_are_independent(spark, sf0001):
    objects = jobs.table(spark, sf0001, "landing_objects")
    out = run_dir(spark, "test-run")
    first = sorted(tuple(r) for r in pipeline.run_hours(spark, objects, out, "2024-03-04T00", "2024-03-04T05").collect())
    layout = pipeline.RunLayout(out)
    tables = _table_rows(spark, layout.anomalies, ANOMALY_SCHEMA)
    again = sorted(tuple(r) for r in pipeline.run_hours(spark, objects, out, "2024-03-04T00", "2024-03-04T05").collect())
    assert again == first and _table_rows(spark, layout.anomalies, ANOMALY_SCHEMA) == tables
    statuses = {r[6] for r in first}
    assert "no_data" in statuses and len(first) == 6
    # Single-hour runs into another folder give the same anomalies table.
    out2 = run_dir(spark, "test-run-single")
    singles = []
    for h in range(6):
        slot = f"2024-03-04T{h:02d}"
        singles += [tuple(r) for r in pipeline.run_hours(spark, objects, out2, slot, slot).collect()]
    assert sorted(singles) == first
    assert _table_rows(spark, pipeline.RunLayout(out2).anomalies, ANOMALY_SCHEMA) == tables


def test_rerun_with_higher_threshold_clears_hours(spark, sf0001):
    objects = jobs.table(spark, sf0001, "landing_objects")
    out = run_dir(spark, "test-clear")
    pipeline.run_hours(spark, objects, out, "2024-03-04T00", "2024-03-04T05")
    status = pipeline.run_hours(spark, objects, out, "2024-03-04T00", "2024-03-04T05", threshold=1e12).collect()
    assert all(r.status in ("no_data", "no_anomalies", "no_rows", "missing_columns") for r in status)
    assert _table_rows(spark, pipeline.RunLayout(out).anomalies, ANOMALY_SCHEMA) == []


def test_merge_replaces_clears_and_keeps(spark):
    existing = spark.createDataFrame(
        [(None, "old", 1.0, 1.0, 1.0, "sensor_a", 0.0, 1.0, 9.0, "2024-03-06", h) for h in ("01", "02", "03", "03")],
        ANOMALY_SCHEMA,
    )
    new = spark.createDataFrame([(None, "new", 1.0, 1.0, 1.0, "sensor_a", 0.0, 1.0, 8.0, "2024-03-06", "01")], ANOMALY_SCHEMA)
    status = spark.createDataFrame(
        [("2024-03-06", "01", "anomalies"), ("2024-03-06", "02", "no_anomalies"), ("2024-03-06", "03", "no_data")],
        "dt string, hour string, status string",
    )
    merged = sorted((r.device_id, r.hour) for r in pipeline.merge_anomalies(existing, new, status).collect())
    assert merged == [("new", "01"), ("old", "03"), ("old", "03")]
    root = run_dir(spark, "test-merge")
    from sensorlake.sources.tables import write_partitioned

    write_partitioned(existing, root)
    once = sorted(tuple(r) for r in pipeline.write_merge(spark, root, new, status).collect())
    twice = sorted(tuple(r) for r in pipeline.write_merge(spark, root, new, status).collect())
    assert once == twice and sorted((r[1], r[10]) for r in once) == merged


def test_steps_run_together_and_failures_are_raised(spark):
    done = []
    assert pipeline.together(spark, lambda: spark.range(3).count(), lambda: "b") == [3, "b"]
    with pytest.raises(ZeroDivisionError):
        pipeline.together(spark, lambda: 1 / 0, lambda: done.append(spark.range(2).count()))
    assert done == [2]
