"""Incidents, moves, patterns, suppression and late objects against plain Python over the same rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import isnan

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import devices
from sensorlake.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_incidents(spark, folder):
    history = defaultdict(list)
    for r in jobs.table(spark, folder, "stored_anomalies").where("timestamp IS NOT NULL").collect():
        history[r.device_id].append((r.timestamp, r.metric, abs(r.robust_z)))
    expected = set()
    for device, rows in history.items():
        rows.sort(key=lambda r: r[0])
        incidents = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > timedelta(hours=1):
                incidents.append([])
            incidents[-1].append(row)
        for i in incidents:
            largest = max((z for *_, z in i if not isnan(z)), default=None)
            expected.add((device, i[0][0], i[-1][0], len(i), tuple(sorted({m for _, m, _ in i})), largest))
    got = [(*r[:4], tuple(r.metrics), r.max_abs_robust_z) for r in jobs.anomaly_incidents(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_gap_of_exactly_an_hour_continues_an_incident(spark):
    start = datetime(2024, 3, 5, 23, 30)
    times = [start, start + timedelta(hours=1), start + timedelta(hours=2, microseconds=1)]
    rows = spark.createDataFrame([("d", t, "sensor_a", 4.0) for t in times], "device_id string, timestamp timestamp, metric string, robust_z double")
    assert sorted(r.anomaly_rows for r in devices.anomaly_incidents(rows).collect()) == [1, 2]


def test_location_changes(spark, folder):
    seen = defaultdict(set)
    for r in jobs.curated(spark, folder).where("timestamp IS NOT NULL AND device_id IS NOT NULL AND location IS NOT NULL").collect():
        seen[r.device_id].add((r.timestamp, r.location))
    expected = {}
    for device, places in seen.items():
        places, last = sorted(places), None
        for time, location in places:
            day = expected.setdefault((device, f"{time:%Y-%m-%d}"), (set(), []))
            day[0].add(location)
            if last not in (None, location):
                day[1].append(time)
            last = location
    got = {(r.device_id, r.event_dt): tuple(r)[2:] for r in jobs.device_location_changes(spark, folder).collect()}
    assert got == {k: (len(p), len(m), min(m, default=None), max(m, default=None)) for k, (p, m) in expected.items()}


def test_patterns_and_suppression_follow_the_anomalies(spark, folder):
    anomalies = jobs.anomalies(spark, folder).collect()
    hours = defaultdict(set)
    for r in anomalies:
        hours[datetime.strptime(f"{r.dt}T{r.hour}", "%Y-%m-%dT%H")].add(r.device_id)
    got = {(r.dt, r.hour): (r.devices, r.new_devices, r.suppressed) for r in jobs.alert_suppression(spark, folder).collect()}
    new = {h: len(d - hours.get(h - timedelta(hours=1), set())) for h, d in hours.items()}
    assert got == {(f"{h:%Y-%m-%d}", f"{h:%H}"): (len(d), new[h], new[h] == 0) for h, d in hours.items()}

    flagged = Counter()
    for r in jobs.fault_patterns(spark, folder).collect():
        for part in r.pattern.split(" "):
            flagged[r.dt, part] += r.readings
    assert flagged == Counter((r.dt, r.metric + ("+" if r.robust_z > 0 else "-")) for r in anomalies)


def test_late_objects(spark, folder):
    first = {}
    for r in jobs.table(spark, folder, "hour_runs").where("state = 'success'").collect():
        first[r.dt, r.hour] = min(r.started_at, first.get((r.dt, r.hour), r.started_at))
    expected = defaultdict(lambda: [0, 0])
    for r in jobs.list_landing_objects(spark, folder).collect():
        expected[r.dt, r.hour][0] += 1
        expected[r.dt, r.hour][1] += (r.dt, r.hour) in first and r.last_modified > first[r.dt, r.hour]
    got = {(r.dt, r.hour): (r.first_processed, [r.objects, r.late_objects]) for r in jobs.late_objects_by_hour(spark, folder).collect()}
    assert got == {k: (first.get(k), v) for k, v in expected.items()}


def test_rerun_preview_adds_up_to_the_merge(spark, folder):
    changes = jobs.rerun_changes(spark, folder).agg(F.sum("new_rows") - F.sum("stored_rows")).first()[0]
    assert jobs.merge_anomalies(spark, folder).count() - jobs.table(spark, folder, "stored_anomalies").count() == changes


def test_day_report_holds_the_single_reports(spark, folder):
    rows = jobs.day_report(spark, folder).collect()
    health = {(r.device_id, r.location): r.value for r in rows if (r.report, r.measure) == ("device_health", "anomaly_count")}
    assert health == {(r.device_id, r.location): r.anomaly_count for r in jobs.device_health(spark, folder).collect()}
    severity = [r.value for r in rows if r.report == "avg_severity_today"]
    assert severity == [jobs.avg_severity_today(spark, folder).first()[0]]
    today = {r.report: r.value for r in jobs.day_report(spark, folder, None).where("report = 'total_anomalies_today'").collect()}
    assert today == {"total_anomalies_today": 0}


def test_landed_stream_gives_a_row_per_decoded_message(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = {(r.dt, r.hour): r.raw_rows for r in jobs.run_landed_stream(spark, folder).collect() if r.raw_rows}
    assert raw == {(r.dt, r.hour): r.decoded for r in jobs.stream_data_quality(spark, folder).collect() if r.decoded}
