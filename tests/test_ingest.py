"""Landing-object ingest: format rules, damaged objects, CSV binding, report."""

import gzip
import json
from datetime import datetime

import pyarrow as pa
import pytest

from sensorlake.functions import records as rec
from sensorlake.session import configure
from sensorlake.sources import landing as land

# Readings made up for the tests.
A = {"timestamp": "2024-03-06T05:00:01Z", "device_id": "d1", "sensor_a": 21.5, "sensor_b": 45.0, "sensor_c": 1013.0, "location": "l0"}
B = {"timestamp": "2024-03-06T05:00:02Z", "device_id": "d2", "sensor_a": "22.5", "sensor_b": None, "sensor_c": 1012, "location": "l1"}
C = {"timestamp": "2024-03-06T05:00:03Z", "device_id": "d}{3", "sensor_a": 1e400, "sensor_b": True, "location": "x"}


def j(o, **kw):
    return json.dumps(o, **kw)


def devices(parsed):
    return [values[1] for values, _ in parsed.records]


@pytest.mark.parametrize(
    "text,fmt,expected",
    [
        (f"{j(A)}\n\njunk\n{j(B)}\n", rec.JSONL, ["d1", "d2"]),
        (f"[{j(A)},{j(B)}]", rec.JSON_ARRAY, ["d1", "d2"]),
        (f"{j(A)}{j(B)} {j(C)}", rec.CONCATENATED, ["d1", "d2", "d}{3"]),
        (f'{j(A)}{j(B)}{{"timestamp":', rec.CONCATENATED, ["d1", "d2"]),
        (f"{j(A)} junk {j(B)}", rec.CONCATENATED, ["d1"]),
        (j(A), rec.CONCATENATED, ["d1"]),
        (j(A, indent=2), rec.CONCATENATED, ["d1"]),
        (f"{j(A)}\n{j(B)}{j(C)}", rec.JSONL, ["d1"]),
        (f"[\n{j(A)},\n{j(B)}\n]", rec.JSON_ARRAY, ["d1", "d2"]),
        ("", rec.NONE, []),
        ("[]", rec.NONE, []),
        ("junk", rec.NONE, []),
    ],
)
def test_format_rules(text, fmt, expected):
    parsed = rec.parse(text)
    assert parsed.format == fmt
    assert devices(parsed) == expected


def test_jsonl_counts_skipped_lines():
    parsed = rec.parse(f"{j(A)}\n\njunk\n{{\"a\":\n{j(B)}")
    assert parsed.skipped_lines == 2


def test_values_become_text():
    (values, fields), = rec.parse(j(C)).records
    assert values == ["2024-03-06T05:00:03Z", "d}{3", "inf", "true", None, "x"]
    assert fields == ["timestamp", "device_id", "sensor_a", "sensor_b", "location"]
    (values, _), = rec.parse(j(A)).records
    assert float(values[2]) == 21.5 and values[4] == "1013.0"


def test_csv_bound_by_header_name():
    one = "timestamp,device_id,sensor_a,sensor_b,sensor_c,location\n2024-03-06T05:00:00Z,d1,1,2,3,l\n"
    two = '"device_id","sensor_c","sensor_b","sensor_a","timestamp","firmware"\nd2,3,,1,2024-03-06T05:00:00Z,v9\n\n'
    r1, r2 = rec.parse(one), rec.parse(two)
    assert r1.format == r2.format == rec.CSV
    assert r1.records[0][0] == ["2024-03-06T05:00:00Z", "d1", "1", "2", "3", "l"]
    assert r2.records[0][0] == ["2024-03-06T05:00:00Z", "d2", "1", None, "3", None]
    assert r2.records[0][1] == ["device_id", "sensor_c", "sensor_b", "sensor_a", "timestamp", "firmware"]


def test_decode_gzip_and_bad_bytes():
    body = j(A).encode()
    ok = rec.decode("k.json.gz", gzip.compress(body) + gzip.compress(b"\n"))
    assert ok.readable and ok.text == j(A) + "\n" and ok.content_bytes == len(body) + 1
    assert not rec.decode("k.json.gz", gzip.compress(body)[:-6]).readable
    assert not rec.decode("k.json.gz", b"not gzip").readable
    bad = rec.decode("k.json", b'{"device_id": "d\xff\xfe", "x": "\xef\xbf\xbd"}')
    assert bad.readable and bad.replaced == 2 and "d\ufffd\ufffd" in bad.text


def _objects(spark, items):
    rows = [(k, len(b), datetime(2024, 3, 6, 6, 0), b) for k, b in items]
    return spark.createDataFrame(rows, "object_key string, size_bytes bigint, last_modified timestamp, body binary")


def test_ingest_objects_end_to_end(spark):
    good = j(A).encode() + b"\n" + j(B).encode()
    items = [
        ("iot/ingest/dt=2024-03-06/hour=05/", b""),
        ("iot/ingest/dt=2024-03-06/hour=05/a.jsonl", good),
        ("iot/ingest/dt=2024-03-06/hour=05/sub/b.json.gz", gzip.compress(f"[{j(A)}]".encode())),
        ("iot/ingest/dt=2024-03-06/hour=05/c.csv.gz", gzip.compress(b"device_id,timestamp\nd9,x\n")[:-5]),
        ("iot/ingest/dt=2024-03-06/hour=06/d.json", b""),
    ]
    objects = _objects(spark, items)
    raw = land.ingest_landing_objects(objects).collect()
    assert sorted((r.device_id, r.dt, r.hour) for r in raw) == [("d1", "2024-03-06", "05")] * 2 + [("d2", "2024-03-06", "05")]
    report = {r.object_key.rsplit("/", 1)[-1]: r for r in land.ingest_object_report(objects).collect()}
    assert set(report) == {"a.jsonl", "b.json.gz", "c.csv.gz", "d.json"}
    assert (report["a.jsonl"].format, report["a.jsonl"].records) == ("jsonl", 2)
    assert (report["b.json.gz"].format, report["b.json.gz"].records) == ("json_array", 1)
    assert not report["c.csv.gz"].readable and report["c.csv.gz"].records == 0
    assert (report["d.json"].format, report["d.json"].readable) == ("none", True)
    listed = land.list_landing_objects(objects, "2024-03-06T05", "2024-03-06T05").collect()
    assert sorted(r.object_key.rsplit("/", 1)[-1] for r in listed) == ["a.jsonl", "b.json.gz", "c.csv.gz"]


def test_format_specific_readers(spark):
    items = [
        ("iot/ingest/dt=2024-03-06/hour=05/a.jsonl", f"{j(A)}\njunk\n{j(B)}".encode()),
        ("iot/ingest/dt=2024-03-06/hour=05/b.json", f"{j(A)}{j(C)}".encode()),
        ("iot/ingest/dt=2024-03-06/hour=05/c.json", f"[{j(B)}, 3]".encode()),
        ("iot/ingest/dt=2024-03-06/hour=05/d.csv", b"sensor_a,device_id\n1,d7\n"),
    ]
    objects = _objects(spark, items)
    assert sorted(r.device_id for r in land.ingest_jsonl(objects).collect()) == ["d1", "d2"]
    assert sorted(r.device_id for r in land.ingest_concatenated_json(objects).collect()) == ["d1", "d}{3"]
    assert sorted(r.device_id for r in land.ingest_json_array(objects).collect()) == ["d2"]
    assert [(r.device_id, r.sensor_a, r.fields) for r in land.ingest_csv(objects).collect()] == [
        ("d7", "1", ["sensor_a", "device_id"])
    ]


def test_jvm_json_lines_equal_object_parse(spark, sf001):
    from collections import Counter

    from sensorlake.plans import jobs

    objects = jobs.table(spark, sf001, "landing_objects")

    def key(r):
        def num(x):
            try:
                return float(x)
            except (TypeError, ValueError):
                return x

        return (r.source_file, r.timestamp, r.device_id, num(r.sensor_a), num(r.sensor_b), num(r.sensor_c),
                r.location, r.dt, r.hour, tuple(r.fields))

    jvm = Counter(map(key, land.ingest_jsonl(objects).collect()))
    python = Counter(
        map(key, land.raw_rows(land.parse_objects(land._with_suffix(objects, land.JSONL_SUFFIXES), rec.JSONL)).collect())
    )
    assert jvm == python and sum(jvm.values()) > 0


def test_read_jsonl_files_splits_lines(spark, tmp_path):
    path = tmp_path / "dt=2024-03-06" / "hour=05" / "a.jsonl"
    path.parent.mkdir(parents=True)
    path.write_text(f"{j(A)}\n\n  {j(B)}  \njunk\n{j(A)}{j(B)}\n")
    rows = land.read_jsonl_files(spark, str(path)).collect()
    assert sorted(r.device_id for r in rows) == ["d1", "d2"]
    assert {(r.dt, r.hour) for r in rows} == {("2024-03-06", "05")}


def test_scan_landing_reads_only_existing_hours(spark, tmp_path):
    root = tmp_path / "iot" / "ingest"
    deep = root / "dt=2024-03-06" / "hour=05" / "gw1"
    deep.mkdir(parents=True)
    (deep / "a.jsonl").write_text(j(A) + "\n" + j(B))
    (root / "dt=2024-03-06" / "hour=07").mkdir(parents=True)
    (root / "dt=2024-03-06" / "hour=07" / "b.json").write_text(j(C))
    (root / "dt=2024-03-06" / "hour=09").mkdir(parents=True)
    (root / "dt=2024-03-06" / "hour=09" / "c.json").write_text(j(C))
    objects = land.scan_landing(spark, str(root), "2024-03-06T04", "2024-03-06T08")
    rows = land.ingest_landing_objects(objects).collect()
    assert sorted((r.device_id, r.hour) for r in rows) == [("d1", "05"), ("d2", "05"), ("d}{3", "07")]
    assert land.scan_landing(spark, str(root), "2024-03-07T00", "2024-03-07T01").isEmpty()


def test_damaged_objects_keep_their_other_records():
    half_escape = '{"device_id": "a\\ud83d"}{"device_id": "}{"}'
    assert [r[0][1] for r in rec.parse(half_escape).records] == ["a�", "}{"]
    assert [r[0][1] for r in rec.parse('{"device_id": "a"}' + "[" * 100_000).records] == ["a"]
    assert rec.parse("[" * 100_000).records == []
    long = "x" * 200_000
    for end in ("\n", "\r\n", "\r"):
        text = "﻿" + end.join(["device_id,location", f"d1,{long}", "", '"d2","a' + end + 'b"', "d3"])
        assert [(r[0][1], r[0][5]) for r in rec.parse_csv(text)] == [("d1", long), ("d2", "a" + end + "b"), ("d3", None)]


def test_csv_exports_with_any_mark_and_line_ends(spark, tmp_path):
    for i, (mark, end) in enumerate([("", "\n"), ("\ufeff", "\r\n"), ("\ufeff", "\r")]):
        folder = tmp_path / f"tool{i}" / "dt=2024-03-06" / "hour=05"
        folder.mkdir(parents=True)
        lines = [mark + "device_id,timestamp,location", f'd{i},t,"a{end}b"', f"e{i},,"]
        (folder / "part.txt").write_bytes(end.join(lines).encode())
    rows = land.read_csv_exports(spark, str(tmp_path)).collect()
    assert {(r.device_id, r.timestamp, r.location, r.dt, r.hour) for r in rows} == {
        (f"{d}{i}", *rest, "2024-03-06", "05") for i, end in enumerate(["\n", "\r\n", "\r"]) for d, rest in [("d", ("t", f"a{end}b")), ("e", (None, None))]}


def test_large_csv_exports_are_parsed_piece_by_piece():
    text = ("﻿device_id,location\r" + "".join(f'd{i},"é,\r{i}"\r' for i in range(50_000))).encode()
    size, taken = 1001, []

    def batches():
        for start in range(0, len(text), size):
            taken.append(start)
            yield pa.RecordBatch.from_pydict({"object_key": ["a.csv"], "piece": [text[start : start + size]]})

    parsed = rec.parse_csv_pieces(batches())
    found = next(parsed).to_pylist()
    assert len(taken) * size < len(text) / 5
    found += [row for batch in parsed for row in batch.to_pylist()]
    assert [(r["device_id"], r["location"]) for r in found] == [(f"d{i}", f"é,\r{i}") for i in range(50_000)]


def test_csv_exports_of_several_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(land, "PIECE_BYTES", 7)
    folder = tmp_path / "dt=2024-03-06" / "hour=05"
    folder.mkdir(parents=True)
    text = "device_id,location\r\nd1,é\r\n\r\nd2,\"a\r\nb\"\r\n"
    packed = gzip.compress(text.encode())
    for name, body in {"a.csv": text.encode(), "b.gz": packed, "cut.gz": packed[:-9], "empty.csv": b"", "header.csv": b"device_id\n \n"}.items():
        (folder / name).write_bytes(body)
    rows = land.read_csv_exports(spark, str(tmp_path)).collect()
    assert sorted((r.source_file[-5:], r.device_id, r.location) for r in rows) == [(f, d, v) for f in ("/b.gz", "a.csv") for d, v in (("d1", "é"), ("d2", "a\r\nb"))]


def test_many_files_are_looked_up_by_few_tasks(spark, tmp_path):
    configure(spark)
    paths = [tmp_path / f"{i}.json" for i in range(300)]
    for path in paths:
        path.write_text("{}")
    spark.sparkContext.setJobGroup("look-up", "look-up")
    try:
        files = land.read_landing_folder(spark, [str(path) for path in paths])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("look-up") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 100 for s in stages)
    assert files.count() == 300
