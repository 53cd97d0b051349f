"""Devices split by the spelling of their ids, and forecasts of their sensors."""

import math
from collections import Counter, defaultdict
from statistics import median

import pytest

from helpers import rows_of
from sensorlake.operators.detect import detect_anomalies
from sensorlake.operators.forecast import daily_curves, forecast_day
from sensorlake.plans import jobs
from sensorlake.plans.pipeline import repair_device_ids
from sensorlake.schema import CURATED_SCHEMA, METRICS
from sensorlake.session import run_dir
from sensorlake.sources import tables as tbl


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_devices_are_merged(spark, data_root, scale):
    def repaired(device):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in device.strip(" \t"))

    curated = jobs.curated_once(spark, f"{data_root}/{scale}")
    old = detect_anomalies(curated).checkpoint()
    fixed = spark.createDataFrame(curated.rdd.map(lambda r: tuple(repaired(v) if f == "device_id" and v is not None else v for f, v in r.asDict().items())), curated.schema)
    new = rows_of(detect_anomalies(fixed.checkpoint()))
    place = [old.columns.index(c) for c in ("dt", "hour", "device_id")]

    groups = defaultdict(Counter)
    for dt, hour, device in curated.where("device_id IS NOT NULL").select("dt", "hour", "device_id").collect():
        groups[dt, hour, repaired(device)][device] += 1
    groups = {k: ids for k, ids in groups.items() if set(ids) != {k[2]}}
    key = lambda row: (row[place[0]], row[place[1]], repaired(row[place[2]]))
    before, after = Counter(map(key, rows_of(old))), Counter(map(key, new))
    expected = sorted((*k, sum(ids.values()), sum(ids.values()) - ids[k[2]], len(ids), before[k], after[k]) for k, ids in groups.items())
    assert expected

    base = run_dir(spark, "repair-test")
    tbl.write_partitioned(old, f"{base}/anomalies")
    report = repair_device_ids(curated, f"{base}/curated", f"{base}/anomalies")
    assert sorted(map(tuple, report.collect())) == expected
    # The table now holds what a detection over repaired readings finds, and a second repair finds nothing.
    assert Counter(map(key, rows_of(tbl.scan_anomalies(spark, f"{base}/anomalies"), old.columns))) == after
    again = repair_device_ids(tbl.scan_curated(spark, f"{base}/curated"), f"{base}/curated-again", f"{base}/anomalies")
    assert again.isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_median(spark, data_root, scale):
    root, dt = f"{data_root}/{scale}", jobs.REPORT_DAY
    forecast = {(r.hour, r.device_id, r.metric): r.forecast for r in jobs.sensor_forecast(spark, root).collect()}
    rows = jobs.curated(spark, root).where("device_id IS NOT NULL").select("dt", "hour", "device_id", *METRICS).collect()
    known, actual = defaultdict(list), defaultdict(list)
    for r in rows:
        for metric in METRICS:
            if r.dt < dt:
                known[r.device_id, metric].append(r[metric])
            elif r.dt == dt:
                actual[r.hour, r.device_id, metric].append(r[metric])
    assert set(forecast) == {(f"{h:02d}", *k) for k in known for h in range(24)}
    assert all(map(math.isfinite, forecast.values()))
    for metric in METRICS:
        errors = [(forecast[k], median(known[k[1:]]), median(v)) for k, v in actual.items() if k in forecast and k[2] == metric]
        errors = [e for e in errors if all(map(math.isfinite, e))]
        assert median(abs(f - a) for f, _, a in errors) <= 0.9 * median(abs(n - a) for _, n, a in errors)


def test_forecast_of_odd_devices(spark):
    """Made-up devices: one with a perfect wave, one with a single reading, one with nothing but infinities."""
    wave = [5 + 2 * math.cos(2 * math.pi * (h - 3) / 24) for h in range(24)]
    rows = [(None, "w", v, 1.0, math.inf, None, "2024-03-05", f"{h:02d}") for h, v in enumerate(wave) for _ in range(200)]
    rows += [(None, "one", 7.0, 1e308, math.inf, None, "2024-03-05", "04"), (None, "none", math.inf, -math.inf, math.inf, None, "2024-03-05", "04"), (None, None, 9.0, 9.0, 9.0, None, "2024-03-05", "04")]
    curves = daily_curves(spark.createDataFrame(rows, CURATED_SCHEMA))
    found = {(r.device_id, r.metric, int(r.hour)): r.forecast for r in forecast_day(curves, "2024-03-06").collect()}
    assert len(found) == 3 * 3 * 24
    for h, v in enumerate(wave):
        assert found["w", "sensor_a", h] == pytest.approx(v, abs=0.02)
        assert found["one", "sensor_a", h] == 7.0 and found["one", "sensor_b", h] == 1e308
        assert math.isfinite(found["none", "sensor_a", h]) and math.isfinite(found["none", "sensor_b", h])
        assert found["w", "sensor_c", h] == 0.0
    assert forecast_day(daily_curves(spark.createDataFrame([], CURATED_SCHEMA)), "2024-03-06").isEmpty()
