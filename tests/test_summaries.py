"""Range figures within their error bounds, and tables whose hours are replaced."""

import os
from collections import defaultdict

import pytest

from sensorlake.plans import jobs
from sensorlake.session import run_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_figures_are_close(spark, data_root, folder):
    days = defaultdict(list)
    for r in jobs.curated(spark, f"{data_root}/{folder}").collect():
        days[r.dt].append(r)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.day_range_figures(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == 3 * len(days) * (len(days) + 1) // 2
    for (first, last, metric), (n, devices, *quantiles) in found.items():
        rows = [r for dt, of_day in days.items() if first <= dt <= last for r in of_day]
        exact = len({r.device_id for r in rows} - {None})
        values = [r[metric] for r in rows]
        assert n == len(rows) and abs(devices - exact) <= 0.05 * exact + 1
        for q, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * n + 1 and sum(v <= value for v in values) >= (q - 0.01) * n - 1


def test_a_second_run_replaces_only_its_hours(spark, sf0001):
    """One hour is run again with all sensors made unreadable: it is emptied, and the files of other hours stay."""
    root = run_dir(spark, "test-rerun")
    raw = spark.read.parquet(f"{sf0001}/readings.parquet")
    damaged = raw.where("dt = '2024-03-05' AND hour = '10'").selectExpr(*("'bad' AS sensor_a" if c == "sensor_a" else c for c in raw.columns))
    damaged.write.parquet(f"{root}/readings.parquet")
    for job in (jobs.curate_readings, jobs.detect_anomalies, jobs.day_range_figures):
        out = run_dir(spark, "test-table")
        before = job(spark, sf0001, out)
        rows = before.collect()
        files = {os.path.join(d, f) for d, _, names in os.walk(out.removeprefix("file:")) for f in names if "hour=" in d}
        after = job(spark, root, out)
        if "hour" in before.columns:
            assert {(r.dt, r.hour) for r in rows} - {(r.dt, r.hour) for r in after.collect()} == {("2024-03-05", "10")}
        else:
            assert max(r.n for r in after.collect()) < max(r.n for r in rows)
        gone = {f for f in files if not os.path.exists(f)}
        assert gone and all("dt=2024-03-05/hour=10" in f for f in gone)
