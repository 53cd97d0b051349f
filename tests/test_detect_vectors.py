"""Hand-computed scoring vectors: one device, hour and sensor per case."""

import math

import pytest

from sensorlake.operators.detect import detect_anomalies, robust_scores


def _curated(spark, values, other=(0.0, 0.0)):
    rows = [
        (None, "dev", float(v), other[0], other[1], "location_0", "2024-03-06", "05")
        for v in values
    ]
    return spark.createDataFrame(
        rows,
        "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, "
        "location string, dt string, hour string",
    )


CASES = [
    ("odd", [10, 11, 12, 13, 50], 12.0, 1.0, 3.5, {50.0: 25.631}),
    ("even", [1, 2, 3, 4, 5, 100], 3.5, 1.5, 3.5, {100.0: 43.39283333333333}),
    ("negative", [960, 1012, 1013, 1014, 1015], 1013.0, 1.0, 3.5, {960.0: -35.7485}),
    ("zero mad", [5, 5, 5, 5, 6], 5.0, 1e-9, 3.5, {6.0: 6.745e8}),
    ("constant", [7, 7, 7], 7.0, 1e-9, 3.5, {}),
    ("one row", [3], 3.0, 1e-9, 3.5, {}),
    ("two rows", [1, 1000], 500.5, 499.5, 3.5, {}),
    ("inclusive", [-2, -1, 0, 1, 2], 0.0, 1.0, 1.349, {-2.0: -1.349, 2.0: 1.349}),
    ("infinity", [1, 2, 3, math.inf], 2.5, 1.0, 3.5, {math.inf: math.inf}),
]


@pytest.mark.parametrize("name,values,median,mad,threshold,flagged", CASES, ids=[c[0] for c in CASES])
def test_scoring_vector(spark, name, values, median, mad, threshold, flagged):
    out = detect_anomalies(_curated(spark, values), threshold=threshold).where("metric = 'sensor_a'").collect()
    got = {r.sensor_a: r.robust_z for r in out}
    assert set(got) == set(flagged)
    for v, z in flagged.items():
        assert got[v] == pytest.approx(z, rel=1e-12)
    for r in out:
        assert r.median == median and r.mad == pytest.approx(mad, rel=1e-15)


def test_nan_score_is_never_flagged(spark):
    out = detect_anomalies(_curated(spark, [1, math.inf, math.inf])).where("metric = 'sensor_a'").collect()
    assert out == []


def test_two_rows_score_plus_minus(spark):
    got = sorted(r.robust_z for r in robust_scores(_curated(spark, [1, 1000])).where("metric='sensor_a'").collect())
    assert got == pytest.approx([-0.6745, 0.6745])


def test_extreme_on_all_sensors_gives_three_rows(spark):
    rows = [(None, "d", 20.0 + i % 2, 50.0 + i % 2, 1000.0 + i % 2, None, "2024-03-06", "05") for i in range(10)]
    rows.append((None, "d", 99.0, 99.0, 9999.0, None, "2024-03-06", "05"))
    df = spark.createDataFrame(
        rows,
        "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, "
        "location string, dt string, hour string",
    )
    out = detect_anomalies(df).collect()
    assert sorted(r.metric for r in out) == ["sensor_a", "sensor_b", "sensor_c"]


def test_null_device_is_not_scored_and_groups_are_independent(spark):
    rows = [(None, d, v, 0.0, 0.0, None, "2024-03-06", "05") for d in ("x", None) for v in (1.0, 2.0, 3.0, 50.0)]
    rows += [(None, "x", 1.0, 0.0, 0.0, None, "2024-03-06", "06")] * 3
    df = spark.createDataFrame(
        rows,
        "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, "
        "location string, dt string, hour string",
    )
    out = detect_anomalies(df).collect()
    assert [(r.device_id, r.hour, r.sensor_a) for r in out] == [("x", "05", 50.0)]


def test_raising_threshold_gives_subset(spark, sf001):
    from sensorlake.plans import jobs

    low = {tuple(r) for r in jobs.anomalies(spark, sf001, 3.5).collect()}
    high = {tuple(r) for r in jobs.anomalies(spark, sf001, 5.0).collect()}
    assert high and high < low
