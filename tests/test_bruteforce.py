"""Queries without reference SQL, checked against brute force and exact round trips."""

import gzip
import json
import math
import os
from collections import defaultdict

import duckdb

from sensorlake.plans import jobs


def test_approx_medians_within_rank_bound(spark, sf001):
    approx = {
        (r.dt, r.hour, r.device_id, r.metric): (r.n, r.approx_median)
        for r in jobs.approx_device_hour_medians(spark, sf001).collect()
    }
    values = defaultdict(list)
    for r in jobs.curated(spark, sf001).where("device_id IS NOT NULL").collect():
        for m in ("sensor_a", "sensor_b", "sensor_c"):
            values[(r.dt, r.hour, r.device_id, m)].append(r[m])
    assert approx.keys() == values.keys()
    for key, (n, v) in approx.items():
        vals = values[key]
        assert n == len(vals)
        below = sum(1 for x in vals if x < v)
        at_most = sum(1 for x in vals if x <= v)
        assert v in vals
        assert below <= n / 2 + 0.01 * n + 1 and at_most >= n / 2 - 0.01 * n - 1


def test_approx_active_devices_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in jobs.curated(spark, sf001).where("device_id IS NOT NULL").select("dt", "device_id").collect():
        exact[r.dt].add(r.device_id)
    got = {r.dt: r.approx_devices for r in jobs.approx_active_devices(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for dt, devices in exact.items():
        n = len(devices)
        assert math.floor(n * 0.95) <= got[dt] <= math.ceil(n * 1.05)


def test_publish_round_trip(spark, sf001):
    published = jobs.publish_readings(spark, sf001).collect()
    curated = jobs.curated(spark, sf001).collect()
    assert len(published) == len(curated)

    def from_message(m):
        body = json.loads(bytes(m.value).decode("utf-8"))
        assert set(body) == {"timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location"}
        assert m.key == body["device_id"]
        return (body["timestamp"], body["device_id"], body["sensor_a"], body["sensor_b"], body["sensor_c"], body["location"])

    def from_row(r):
        ts = r.timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if r.timestamp else None
        return (ts, r.device_id, r.sensor_a, r.sensor_b, r.sensor_c, r.location)

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted(map(from_message, published), key=key) == sorted(map(from_row, curated), key=key)


def test_gzip_and_utf8_figures(spark, sf001):
    con = duckdb.connect()
    objects = con.execute(f"SELECT object_key, body FROM '{os.path.join(sf001, 'landing_objects.parquet')}'").fetchall()
    expected_gz, expected_text = {}, {}
    for key, body in objects:
        if key.endswith("/"):
            continue
        body = bytes(body)
        if key.endswith(".gz"):
            try:
                body = gzip.decompress(body)
                expected_gz[key] = (True, len(body))
            except (OSError, EOFError):
                expected_gz[key] = (False, None)
                continue
        text = body.decode("utf-8", errors="replace")
        expected_text[key] = (len(text), text.count("\ufffd") - body.count("\ufffd".encode()))
    assert {r.object_key: (r.ok, r.content_bytes) for r in jobs.ingest_gzip_objects(spark, sf001).collect()} == expected_gz
    assert {r.object_key: (r.chars, r.replaced) for r in jobs.ingest_lossy_utf8(spark, sf001).collect()} == expected_text


def test_approx_detection_agrees_with_exact_detection(spark, sf001):
    def key(r):
        return (r.device_id, r.dt, r.hour, r.timestamp, r.metric, r.sensor_a, r.sensor_b, r.sensor_c)

    exact = {key(r) for r in jobs.anomalies(spark, sf001).collect()}
    approx = {key(r) for r in jobs.approx_anomaly_detection(spark, sf001).collect()}
    # Held-out comparison: the sketch medians find nearly every exact anomaly.
    assert len(exact & approx) >= 0.95 * len(exact)
    assert len(exact & approx) >= 0.8 * len(exact | approx)


def test_stream_decoding_matches_python_on_all_messages(spark, sf001):
    import re

    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    infinity = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)

    def sensor(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return None if isinstance(v, float) and math.isnan(v) else float(v)
        if isinstance(v, str):
            t = v.strip(" \t")
            if number.match(t):
                return float(t)
            if infinity.match(t):
                return -math.inf if t.startswith("-") else math.inf
        return None

    expected, bad = {}, {}
    quality = defaultdict(lambda: [0, 0, 0, set()])
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    query = (
        "SELECT sequence_number, data, strftime(arrival_time AT TIME ZONE 'UTC', '%Y-%m-%d'), "
        f"strftime(arrival_time AT TIME ZONE 'UTC', '%H') FROM '{os.path.join(sf001, 'messages.parquet')}'"
    )
    for seq, data, dt, hour in con.execute(query).fetchall():
        q = quality[(dt, hour)]
        q[0] += 1
        try:
            obj = json.loads(bytes(data).decode("utf-8", errors="replace"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad[seq] = "not_json_object"
            continue
        q[1] += 1
        values = tuple(sensor(obj.get(m)) for m in ("sensor_a", "sensor_b", "sensor_c"))
        if any(v is None for v in values):
            bad[seq] = "missing_sensor"
            continue
        strings = tuple(obj.get(k) if isinstance(obj.get(k), str) else None for k in ("device_id", "location"))
        expected[seq] = strings + values
        q[2] += 1
        if strings[0] is not None:
            q[3].add(strings[0])

    got = {r.sequence_number: (r.device_id, r.location, r.sensor_a, r.sensor_b, r.sensor_c)
           for r in jobs.stream_readings(spark, sf001).collect()}
    assert got == expected
    quarantined = {r.sequence_number: r.reason for r in jobs.quarantine_bad_messages(spark, sf001).collect()}
    assert quarantined == bad
    per_hour = {(r.dt, r.hour): (r.messages, r.decoded, r.curated, r.devices)
                for r in jobs.stream_data_quality(spark, sf001).collect()}
    assert per_hour == {k: (m, d, c, len(devs)) for k, (m, d, c, devs) in quality.items()}
