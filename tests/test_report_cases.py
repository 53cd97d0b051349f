"""Hand-computed report cases on rows built here (made up for the tests)."""

from datetime import datetime

from sensorlake.operators import reports as rep
from sensorlake.schema import ANOMALY_SCHEMA, CURATED_SCHEMA

DAY = "2024-03-06"


def _curated(spark, rows):
    return spark.createDataFrame(
        [(datetime(2024, 3, 6, int(h)), d, a, 1.0, 1.0, loc, dt, h) for d, loc, dt, h, a in rows], CURATED_SCHEMA
    )


def _anomalies(spark, rows):
    return spark.createDataFrame(
        [(ts, d, 1.0, 1.0, 1.0, "sensor_a", 0.0, 1.0, z, dt, h) for d, z, dt, h, ts in rows], ANOMALY_SCHEMA
    )


def test_device_health_fan_out(spark):
    curated = _curated(spark, [("d", "l", DAY, "01", 1.0)] * 4 + [("d", "l", DAY, "02", 1.0)] * 3 + [(None, "l", DAY, "01", 1.0)])
    anomalies = _anomalies(spark, [("d", 4.0, DAY, "01", None)] * 2)
    got = {(r.device_id, r.location): tuple(r)[2:] for r in rep.device_health(curated, anomalies, DAY).collect()}
    assert got == {("d", "l"): (11, 8, 72.73), (None, "l"): (0, 0, None)}


def test_severity_bands_first_match_wins(spark):
    zs = [2.9, 3.0, 4.0, 6.0, 8.0, 8.1, -3.5, float("nan")]
    anomalies = _anomalies(spark, [("d", z, DAY, "01", None) for z in zs])
    got = {r.severity_level: r.anomaly_count for r in rep.severity_distribution(anomalies, DAY).collect()}
    assert got == {None: 2, "Low (3-4)": 3, "Medium (4-6)": 1, "High (6-8)": 1, "Critical (>8)": 1}


def test_severity_thresholds_are_strict(spark):
    rows = [("a", 5.0, DAY, "01", datetime(2024, 3, 6, 1)), ("b", -5.01, DAY, "01", datetime(2024, 3, 6, 1)),
            ("c", 6.0, DAY, "02", datetime(2024, 3, 6, 2)), ("d", 6.5, DAY, "02", datetime(2024, 3, 6, 2))]
    anomalies = _anomalies(spark, rows)
    assert [r.device_id for r in rep.most_severe_anomalies(anomalies, DAY).collect()] == ["d", "c", "b"]
    assert [r.device_id for r in rep.recent_critical_anomalies(anomalies, DAY).collect()] == ["d"]


def test_single_figures_on_an_empty_day(spark):
    anomalies = _anomalies(spark, [("d", 4.0, "2024-03-05", "01", None)])
    curated = _curated(spark, [("d", "l", "2024-03-05", "01", 1.0)])
    assert rep.total_anomalies_today(anomalies, DAY).first()[0] == 0
    assert rep.active_devices_today(curated, DAY).first()[0] == 0
    assert rep.avg_severity_today(anomalies, DAY).first()[0] is None
    assert [tuple(r) for r in rep.table_row_counts(curated, anomalies, DAY).collect()] == [("iot_curated", 0), ("iot_anomalies", 0)]


def test_one_reading_has_null_deviation(spark):
    (row,) = rep.sensor_distribution(_curated(spark, [("d", "l", DAY, "01", 21.5)]), DAY).collect()
    assert row.avg_sensor_a == 21.5 and row.stddev_sensor_a is None and row.min_sensor_a == row.max_sensor_a == 21.5


def test_silent_devices_not_in_semantics(spark):
    before = [("x", "l0", "2024-03-05", "01", 1.0), ("y", "l0", "2024-03-05", "01", 1.0), ("y", "l1", "2024-03-05", "02", 1.0)]
    later = [("x", "l0", DAY, "01", 1.0)]
    got = sorted(tuple(r) for r in rep.silent_devices(_curated(spark, before + later), "2024-03-05", DAY).collect())
    assert got == [("y", "l0"), ("y", "l1")]
    with_null = _curated(spark, before + later + [(None, "l0", DAY, "01", 1.0)])
    assert rep.silent_devices(with_null, "2024-03-05", DAY).collect() == []
