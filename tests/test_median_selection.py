"""Exact medians against Spark's own aggregate and a plain-Python median."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import median
from sensorlake.operators.detect import detect_anomalies, device_hour_baselines
from sensorlake.operators.median import exact_medians


def test_selection_equals_exact_median(spark):
    rnd = random.Random(7)
    groups = {
        "hot": [rnd.gauss(20, 3) for _ in range(20000)],
        "ties": [5.0] * 3000 + [4.0] * 10 + [6.0] * 2990,
        "even": [1, 2, 3, 4, 5, 100],
        "odd": [10, 11, 12, 13, 50],
        "one": [3],
        "inf": [1, 2, 3, math.inf],
        "mostly_inf": [1, math.inf, math.inf],
        "nan": [1, math.nan, math.nan],
        "rounded": [round(rnd.uniform(0, 10), 1) for _ in range(5001)],
    }
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    expected = {r.g: (r.n, r.m) for r in df.groupBy("g").agg(F.count("*").alias("n"), F.median("v").alias("m")).collect()}
    # Without a margin the range misses one of two middle values, and the group is searched again.
    for accuracy, margin in ((20, 2.0), (10_000, 2.0), (10_000, 0.0)):
        got = {r.g: (r.n, r.v) for r in exact_medians(df, ["g"], ["v"], accuracy, margin).collect()}
        assert got.keys() == expected.keys()
        for g in groups:
            assert got[g][0] == expected[g][0]
            a, b = got[g][1], expected[g][1]
            assert a == b or (math.isnan(a) and math.isnan(b)), (g, accuracy, margin, a, b)


def test_small_groups_need_one_pass(spark, monkeypatch):
    rnd = random.Random(5)
    sizes = [*range(1, 60), 998, 999, 4998, 4999]
    values = {n: [rnd.choice((rnd.gauss(0, 1), round(rnd.gauss(0, 1), 1))) for _ in range(n)] for n in sizes}
    df = spark.createDataFrame([(n, v) for n in sizes for v in values[n]], "g long, v double").repartition(7)
    monkeypatch.setattr(median, "_middle_of_ranges", None)
    got = {r.g: (r.n, r.v) for r in exact_medians(df, ["g"], ["v"]).collect()}
    assert got == {n: (n, pytest.approx(statistics.median(values[n]), rel=1e-12)) for n in sizes}


@pytest.fixture
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_busy_device_is_split_and_scored_exactly(spark, no_broadcast):
    """Nine tenths of the rows come from one device; the rest from fifty others."""
    rnd = random.Random(3)
    rows = []
    for i in range(40_000):
        device = "busy" if i % 10 else f"device_{i % 50}"
        rows.append((None, device, rnd.gauss(20, 1), rnd.gauss(50, 5), rnd.gauss(1000, 2), None, "2024-03-06", "05"))
    schema = "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, location string, dt string, hour string"
    curated = spark.createDataFrame(rows, schema).repartition(8)
    got = {(r.device_id, r.metric): (r.median, r.mad) for r in device_hour_baselines(curated).collect()}
    for device in {r[1] for r in rows}:
        for place, metric in enumerate(("sensor_a", "sensor_b", "sensor_c"), start=2):
            values = [r[place] for r in rows if r[1] == device]
            middle = statistics.median(values)
            assert got[device, metric] == pytest.approx((middle, statistics.median(abs(v - middle) for v in values)), rel=1e-12)
    anomalies = detect_anomalies(curated)
    anomalies.collect()
    assert "skew=true" in anomalies._jdf.queryExecution().executedPlan().toString()
