"""Scores over sliding windows, against statistics computed anew for every reading."""

import math
import random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.functions.rolling import median_and_mad, medians_and_mads, score_windows
from sensorlake.operators import rolling
from sensorlake.plans import jobs

DAY = 24 * rolling.HOUR_MICROS


def by_sorting(values):
    middle = median(values)
    if not math.isfinite(middle):
        return middle, math.nan
    return middle, median(abs(v - middle) for v in values)


def same(a, b):
    return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)


def test_deviation_by_bisection():
    rng = random.Random(1)
    for _ in range(20_000):
        values = rng.choices([0.0, 1.0, 1.5, 2.0, 7.25, -3.0, 1e9, math.inf, -math.inf, rng.random()], k=rng.randint(1, 9))
        assert all(map(same, median_and_mad(sorted(values)), by_sorting(values))), values


def test_many_windows_at_once():
    rng = np.random.default_rng(2)
    for n, most in [(40, 40), (3000, 900), (3000, 30)]:
        values = rng.choice([0.0, 1.5, 1e9, math.inf, -math.inf, *rng.normal(size=9)], n)
        starts = np.sort(rng.integers(0, n, n))
        ends = np.maximum.accumulate(np.minimum(starts + rng.integers(1, most, n), n))
        for start, end, *found in zip(starts, ends, *medians_and_mads(values, starts, ends)):
            assert all(map(same, found, by_sorting(values[start:end].tolist())))


def test_windows_reach_over_batches_and_chunks(monkeypatch):
    monkeypatch.setattr("sensorlake.functions.rolling.CHUNK_ROWS", 50)
    rng = random.Random(3)
    rows = [{"device": d, "slice": s, "time_micros": t, "own": t >= 300, "x": float(rng.randint(0, 50))}
            for d, size in (("a", 1), ("b", 700), ("c", 20), ("d", 300)) for s in (0, 1) for t in sorted(rng.choices(range(600), k=size))]
    batches = (pa.RecordBatch.from_pylist(rows[i : i + 7]) for i in range(0, len(rows), 7))
    found = [tuple(r.values()) for b in score_windows(100, ("device", "slice"), "time", "own", ("x",), ["n", "median", "mad"])(batches) for r in b.to_pylist()]
    expected = []
    for r in filter(lambda r: r["own"], rows):
        window = [o["x"] for o in rows if (o["device"], o["slice"]) == (r["device"], r["slice"]) and r["time_micros"] - 100 < o["time_micros"] <= r["time_micros"]]
        expected.append((r["device"], r["x"], len(window), *by_sorting(window)))
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_equal_those_of_whole_windows(spark, data_root, folder):
    curated = jobs.curated(spark, f"{data_root}/{folder}").where("timestamp IS NOT NULL AND device_id IS NOT NULL")
    micros = F.unix_micros("timestamp").alias("t")
    devices = {}
    for r in curated.select("device_id", micros, "sensor_a", "sensor_b", "sensor_c").collect():
        devices.setdefault(r.device_id, []).append(r)
    expected = []
    for device, rows in devices.items():
        times, values = np.array([r.t for r in rows]), np.array([tuple(r)[2:] for r in rows])
        for r in rows:
            window = values[(times > r.t - DAY) & (times <= r.t)]
            middle = np.median(window, axis=0)
            mad = np.where(np.isfinite(middle), np.median(np.abs(window - middle), axis=0), np.nan)
            for metric, x, m, d in zip(("sensor_a", "sensor_b", "sensor_c"), tuple(r)[2:], middle.tolist(), (mad + 1e-9 * (mad == 0)).tolist()):
                z = 0.6745 * (x - m) / d
                expected.append((device, r.t, metric, x, len(window), m, d, z, abs(z) >= 3.5))
    found = jobs.rolling_device_baseline(spark, f"{data_root}/{folder}")
    found = [tuple(r) for r in found.select("device_id", micros, "metric", "value", "n", "median", "mad", "robust_z", "flagged").collect()]
    assert len(found) == len(expected) > 0
    for a, b in zip(sorted(found, key=repr), sorted(expected, key=repr)):
        assert a[:3] == b[:3] and a[4] == b[4] and a[8] == b[8] and all(map(same, a[3:8], b[3:8])), (a, b)


def test_a_busy_device_is_spread_over_tasks(spark):
    start = 1_709_510_400_000_000  # one device, a reading a minute for ten days
    rows = spark.range(14_400).select(
        F.timestamp_micros(F.lit(start) + F.col("id") * 60_000_000).alias("timestamp"), F.lit("hub").alias("device_id"),
        *(F.sin("id").alias(m) for m in ("sensor_a", "sensor_b", "sensor_c")), F.lit("x").alias("location"), F.lit("2024-03-04").alias("dt"), F.lit("00").alias("hour"))
    scored = rolling.rolling_statistics(rows)
    assert scored.count() == 14_400
    assert scored.select(F.spark_partition_id()).distinct().count() >= 4
    assert scored.agg(F.max("n")).first()[0] == 1440
    assert rolling.rolling_device_baseline(rows.limit(0)).count() == 0
