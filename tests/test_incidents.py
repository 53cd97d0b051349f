"""Causes of incidents, outages of sites and recovered objects, against plain loops over the same rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.detect import flagged_readings
from sensorlake.operators.devices import HOUR_MICROS, site_outages
from sensorlake.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def flagged(spark, folder):
    rows = flagged_readings(jobs.curated_once(spark, folder)).where("timestamp IS NOT NULL")
    return [tuple(r) for r in rows.select("device_id", F.unix_micros("timestamp"), "location", "pattern").collect()]


def found(df, *times):
    return sorted(tuple(r) for r in df.withColumns({t: F.unix_micros(t) for t in times}).collect())


def test_causes_of_incidents(spark, folder, flagged):
    devices = defaultdict(list)
    for device, at, _, pattern in flagged:
        devices[device].append((at, pattern))
    expected = []
    for device, rows in devices.items():
        incidents = []
        for at, pattern in sorted(rows):
            if not incidents or at - incidents[-1][-1][0] > HOUR_MICROS:
                incidents.append([])
            incidents[-1].append((at, pattern))
        for rows in incidents:
            for pattern, n in Counter(p for _, p in rows).items():
                expected.append((device, rows[0][0], rows[-1][0], pattern, n, n / len(rows)))
    assert found(jobs.incident_causes(spark, folder), "started_at", "ended_at") == sorted(expected)


def sweep(rows, least=3):
    """Start, end, peak and devices of each outage, by a sweep that keeps every mark."""
    result = []
    places = defaultdict(list)
    for device, at, location, _ in rows:
        if location is not None:
            places[location] += [(at, 0, device), (at + HOUR_MICROS, 1, device)]
    for location, events in places.items():
        marks, current = Counter(), None
        for at, ends, device in sorted(events, key=lambda e: e[:2]):
            if not ends:
                marks[device] += 1
                if len(marks) >= least:
                    current = current or [location, at, at, 0, set()]
                    current[3], current[4] = max(current[3], len(marks)), current[4] | set(marks)
            else:
                marks[device] -= 1
                marks += Counter()
                if current and len(marks) < least:
                    result.append((location, current[1], at, current[3], len(current[4])))
                    current = None
    return sorted(result)


def test_outages_of_sites(spark, folder, flagged):
    assert found(jobs.site_outages(spark, folder), "started_at", "ended_at") == sweep(flagged)


def test_outages_that_touch(spark):
    """Made-up faults: marks that meet at one instant, a device down twice, and one that leaves as another comes."""
    hour = HOUR_MICROS
    rows = [("a", 0, "x", ""), ("b", hour, "x", ""), ("c", hour, "x", ""), ("a", 5 * hour, "x", ""), ("b", 5 * hour, "x", ""), ("c", 5 * hour + 9, "x", ""), ("a", 6 * hour, "x", ""), ("d", 6 * hour + 5, "x", ""), ("a", 5 * hour, "y", ""), ("z", 5 * hour, None, "")]
    made = spark.createDataFrame(rows, "device_id string, at bigint, location string, pattern string").withColumn("timestamp", F.timestamp_micros("at"))
    expected = [("x", hour, hour, 3, 3), ("x", 5 * hour + 9, 6 * hour, 3, 3), ("x", 6 * hour + 5, 6 * hour + 9, 3, 3)]
    assert found(site_outages(made), "started_at", "ended_at") == sweep(rows) == expected


def test_recovered_objects(spark, folder):
    runs = [r for r in spark.read.parquet(f"{folder}/hour_runs.parquet").collect() if r.state == "success"]
    hours = defaultdict(list)
    for r in jobs.list_landing_objects(spark, folder, "0000-01-01T00", "9999-12-31T23").collect():
        own = [run for run in runs if (run.dt, run.hour) == (r.dt, r.hour)]
        if own and r.last_modified > min(run.started_at for run in own):
            ends = [run.finished_at for run in own if run.started_at >= r.last_modified and run.finished_at]
            hours[r.dt, r.hour].append((min(ends), (min(ends) - r.last_modified).total_seconds()) if ends else None)
    expected = []
    for hour, objects in hours.items():
        done = [o for o in objects if o]
        delays = [d for _, d in done]
        expected.append((*hour, len(objects), len(done), pytest.approx(sum(delays) / len(done)) if done else None, max(delays, default=None), max(done)[0] if len(done) == len(objects) else None))
    assert sorted(map(tuple, jobs.landing_hour_recovery(spark, folder).collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert expected
