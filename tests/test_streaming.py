"""Message decoding, the stream jobs and batch parity of the windowed detection."""

import gzip
import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import detect as det
from sensorlake.functions.jsontext import parse_one_object
from sensorlake.plans import jobs
from sensorlake.plans.pipeline import run_hours
from sensorlake.schema import ANOMALY_SCHEMA, MESSAGE_SCHEMA
from sensorlake.session import configure, run_dir
from sensorlake.sources.landing import ingest_jsonl, scan_landing
from sensorlake.streaming import messages as sm
from sensorlake.streaming import windows as sw

T0 = datetime(2024, 3, 6, 5, 0, 0)


def _messages(spark, payloads, arrivals=None):
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, bytes) else json.dumps(p).encode()
        arrival = arrivals[i] if arrivals else T0 + timedelta(seconds=i)
        rows.append((f"{i:06d}", "shard-0", "k", arrival, data))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Payloads made up for the tests.
GOOD = {"timestamp": "2024-03-06T05:00:00Z", "device_id": "d1", "sensor_a": 21.5, "sensor_b": "45.5", "sensor_c": 1013, "location": "l"}


def test_decode_and_quarantine(spark):
    payloads = [
        GOOD,
        {**GOOD, "sensor_b": None},
        {**GOOD, "sensor_c": True},
        {**GOOD, "device_id": 7, "location": 3, "timestamp": "junk"},
        {k: v for k, v in GOOD.items() if k != "sensor_a"},
        b'{"timestamp": "2024-03-06T05:00:00Z", "sensor_a": 1',
        json.dumps(GOOD).encode() + json.dumps(GOOD).encode(),
        b"[1, 2]",
        json.dumps({**GOOD, "device_id": "dé"}).encode()[:-2] + b'\xff"}',
    ]
    msgs = _messages(spark, payloads)
    kept = {r.sequence_number: r for r in sm.stream_readings(msgs).collect()}
    assert set(kept) == {"000000", "000003", "000008"}
    assert (kept["000000"].sensor_a, kept["000000"].sensor_b, kept["000000"].sensor_c) == (21.5, 45.5, 1013.0)
    assert kept["000003"].device_id is None and kept["000003"].location is None and kept["000003"].timestamp is None
    bad = {r.sequence_number: r.reason for r in sm.quarantine_bad_messages(msgs).collect()}
    assert bad == {
        "000001": "missing_sensor",
        "000002": "missing_sensor",
        "000004": "missing_sensor",
        "000005": "not_json_object",
        "000006": "not_json_object",
        "000007": "not_json_object",
    }
    assert set(bad).isdisjoint(kept) and len(bad) + len(kept) == len(payloads)


def test_publish_round_trip(spark):
    curated = spark.createDataFrame(
        [(T0 + timedelta(microseconds=250000), "d1", 21.5, math.inf, -1.0, None, "2024-03-06", "05")],
        "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, "
        "location string, dt string, hour string",
    )
    (m,) = sm.publish_readings(curated).collect()
    body = json.loads(bytes(m.value).decode())
    assert m.key == "d1"
    assert body == {
        "timestamp": "2024-03-06T05:00:00.250000Z",
        "device_id": "d1",
        "sensor_a": 21.5,
        "sensor_b": math.inf,
        "sensor_c": -1.0,
        "location": None,
    }


def _window_readings(spark):
    rows = []
    for h, vals in ((5, [10, 11, 12, 13, 50]), (6, [1, 2, 3, 4, 5, 100]), (8, [5, 5, 5])):
        for i, v in enumerate(vals):
            ts = T0.replace(hour=h) + timedelta(minutes=i)
            rows.append(("s", "0", ts + timedelta(seconds=1), ts, "dev", float(v), 0.0, 0.0, "l"))
    # Arrives more than three hours after its window opened: left out.
    late = T0.replace(hour=5, minute=30)
    rows.append(("s", "0", late + timedelta(hours=4), late, "dev", 1e6, 0.0, 0.0, "l"))
    return spark.createDataFrame(
        rows,
        "sequence_number string, shard_id string, arrival_time timestamp, timestamp timestamp, device_id string, "
        "sensor_a double, sensor_b double, sensor_c double, location string",
    )


def test_windowed_detection_matches_batch_on_closed_windows(spark):
    readings = _window_readings(spark)
    got = sorted((r.hour, r.sensor_a, r.robust_z) for r in sw.stream_anomalies(readings).collect())
    on_time = readings.where(F.col("arrival_time") <= F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 3 HOURS"))
    batch = on_time.withColumn("dt", F.date_format("timestamp", "yyyy-MM-dd")).withColumn(
        "hour", F.date_format("timestamp", "HH")
    )
    expected = sorted((r.hour, r.sensor_a, r.robust_z) for r in det.detect_anomalies(batch).collect())
    assert got == expected == [("05", 50.0, pytest.approx(25.631)), ("06", 100.0, pytest.approx(43.39283333333333))]


def test_streamed_windows_emit_only_closed_windows_and_survive_restart(spark, tmp_path):
    readings = _window_readings(spark)
    src = str(tmp_path / "src")
    readings.where(F.hour("timestamp") < 8).write.parquet(src + "/part1")
    schema = readings.schema
    run = run_dir(spark, "test-windows")
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    sw.run_window_detection(spark, stream, f"{run}/data", f"{run}/checkpoint", f"{run}/state")
    first = sw.read_window_output(spark, f"{run}/data", ANOMALY_SCHEMA).collect()
    # Largest event time so far is 06:05, so only the 05:00 window (05+2h <= 06:05? no) may be open.
    assert [r.hour for r in first] == []
    readings.where(F.hour("timestamp") >= 8).write.parquet(src + "/part2")
    stream = spark.readStream.schema(schema).parquet(src + "/*")
    sw.run_window_detection(spark, stream, f"{run}/data", f"{run}/checkpoint", f"{run}/state")
    second = sorted((r.hour, r.sensor_a) for r in sw.read_window_output(spark, f"{run}/data", ANOMALY_SCHEMA).collect())
    assert second == [("05", 50.0), ("06", 100.0)]


def test_exactly_one_json_object(spark):
    texts = ['{"a":1}', '{"a":1}]', '{"a":1}] junk', '{"a":1,"a":2}', '{"sensor_a":-Infinity}', '{"a":1},{"b":2}', "[1]", "7", '{"a":']
    df = configure(spark).createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    ok = df.select("i", parse_one_object(F.col("text"))[0].alias("ok")).orderBy("i").collect()
    assert [r.ok for r in ok] == [True, False, False, True, True, False, False, False, False]


def test_message_tables_may_be_folders_or_empty(spark, data_root, tmp_path):
    """A folder of files gives the same readings as one file; a table without rows gives none."""
    messages = spark.read.parquet(f"{data_root}/sf0.001/messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/many/messages.parquet")
    messages.limit(0).write.parquet(f"{tmp_path}/none/messages.parquet")
    one, many = (jobs.stream_readings(spark, root) for root in (f"{data_root}/sf0.001", f"{tmp_path}/many"))
    assert one.count() == many.count() > 0 and one.exceptAll(many).isEmpty()
    assert jobs.run_landed_stream(spark, f"{tmp_path}/none").isEmpty()


def test_hours_without_folders_have_no_data(spark, tmp_path):
    objects = scan_landing(spark, str(tmp_path), "2024-03-06T05", "2024-03-06T06")
    assert [r.status for r in run_hours(spark, objects, f"{tmp_path}/out", "2024-03-06T05", "2024-03-06T06").collect()] == ["no_data"] * 2


def test_bare_numbers_read_alike_however_a_file_is_stored(spark):
    """Made-up lines with words that only some JSON writers use for numbers."""
    text = b'{"sensor_a": NaN, "device_id": "d"}\n{"sensor_a":-Infinity,"sensor_b":Infinity}\n{"a":1},"end of the object"\n'
    rows = [(f"dt=2024-03-06/hour=05/x.jsonl{suffix}", body) for suffix, body in (("", text), (".gz", gzip.compress(text)))]
    read = ingest_jsonl(spark.createDataFrame(rows, "object_key string, body binary")).drop("source_file").collect()
    assert len(read) == 4 and len(set(map(str, read))) == 2


def test_batches_read_only_the_hours_that_are_due(spark):
    """Hours staged long ago are made unreadable: later batches don't notice, and the log holds open windows only."""
    run = run_dir(spark, "test-due")
    schema = "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, arrival_time timestamp"
    for i in range(5):
        start = T0 + timedelta(hours=4 * i)
        rows = [(start + timedelta(minutes=m), "d1", 99.0 if m == 9 else 20.0 + m % 3, 1.0, 1.0, start + timedelta(minutes=m)) for m in range(20)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/src/batch={i}")
        stream = spark.readStream.schema(schema).parquet(f"{run}/src/batch=*")
        sw.run_window_detection(spark, stream, f"{run}/data", f"{run}/checkpoint", f"{run}/state")
        if i == 1:
            spark.createDataFrame([("no readings",)], "value string").write.mode("append").text(f"{run}/state/rows/dt=2024-03-06/hour=05/batch_id=0")
    assert sorted(r.hour for r in sw.read_window_output(spark, f"{run}/data", ANOMALY_SCHEMA).collect()) == ["05", "09", "13", "17"]
    assert sw.read_log(spark, f"{run}/state/log", 4)[1] == {("2024-03-06", "21")}
