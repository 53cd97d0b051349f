"""Partitioned tables: writes replace hours, scans keep text partitions, catalog steps."""

from sensorlake.schema import ANOMALY_SCHEMA, CURATED_SCHEMA
from sensorlake.session import run_dir
from sensorlake.sources import tables as tbl


def _anomalies(spark, rows):
    return spark.createDataFrame(
        [(None, d, 1.0, 2.0, 3.0, "sensor_a", 0.0, 1.0, z, dt, h) for d, z, dt, h in rows], ANOMALY_SCHEMA
    )


def test_write_replaces_only_present_hours_and_keeps_text_hours(spark):
    root = run_dir(spark, "test-table")
    tbl.write_partitioned(_anomalies(spark, [("a", 4.0, "2024-03-06", "05"), ("b", 5.0, "2024-03-06", "06")]), root)
    tbl.write_partitioned(_anomalies(spark, [("c", 6.0, "2024-03-06", "05")]), root)
    rows = sorted((r.device_id, r.dt, r.hour) for r in tbl.scan_anomalies(spark, root).collect())
    assert rows == [("b", "2024-03-06", "06"), ("c", "2024-03-06", "05")]
    tbl.clear_hours(spark, root, [("2024-03-06", "06")], ANOMALY_SCHEMA)
    assert [r.device_id for r in tbl.scan_anomalies(spark, root).collect()] == ["c"]
    assert tbl.scan_anomalies(spark, root, since="2024-03-07").count() == 0


def test_catalog_tables_partitions_and_add(spark):
    base = run_dir(spark, "test-catalog")
    anomalies_root = f"{base}/iot/anomalies"
    tbl.write_partitioned(_anomalies(spark, [("a", 4.0, "2024-03-06", "05"), ("b", 5.0, "2024-03-05", "23")]), anomalies_root)
    suffix = base.rsplit("-", 1)[-1]
    db = f"testdb_{suffix}"
    tbl.create_database(spark, db, base)
    name = f"{db}.{tbl.ANOMALIES_TABLE}"
    tbl.create_anomalies_table(spark, anomalies_root, name)
    tbl.create_curated_table(spark, f"{base}/iot/curated", f"{db}.{tbl.CURATED_TABLE}")
    assert spark.table(name).count() == 0
    tbl.add_partition(spark, name, "2024-03-06", "05")
    tbl.add_partition(spark, name, "2024-03-06", "05")
    visible = spark.table(name).collect()
    assert [(r.device_id, r.hour) for r in visible] == [("a", "05")]
    tbl.repair_partitions(spark, name)
    tbl.repair_partitions(spark, name)
    parts = sorted(r.partition for r in tbl.show_partitions(spark, name).collect())
    assert parts == ["dt=2024-03-05/hour=23", "dt=2024-03-06/hour=05"]
    described = tbl.describe_columns(spark, name).orderBy("position").collect()
    assert [(r.column_name, r.data_type, r.is_partition) for r in described][-3:] == [
        ("robust_z", "double", False), ("dt", "string", True), ("hour", "string", True)
    ]
    assert [r.column_name for r in tbl.describe_columns(spark, f"{db}.{tbl.CURATED_TABLE}").collect()] == [
        f.name for f in CURATED_SCHEMA.fields
    ]


def test_readers_see_an_hour_before_or_after_a_switch(spark):
    location = run_dir(spark, "test-switch")
    name = f"switched_{location.rsplit('-', 1)[-1]}"
    tbl.create_anomalies_table(spark, location, name)
    tbl.switch_hours(_anomalies(spark, [("a", 4.0, "2024-03-06", "05"), ("b", 5.0, "2024-03-06", "06"), ("c", 5.0, "2024-03-06", "07")]), name, location, [])
    running = spark.table(name).toLocalIterator()  # reads one hour's file after another
    seen = [next(running).device_id]
    tbl.switch_hours(_anomalies(spark, [("d", 4.0, "2024-03-06", "05"), ("e", 4.0, "2024-03-06", "05")]), name, location, [("2024-03-06", "06"), ("2024-03-06", "08")])
    assert sorted(seen + [r.device_id for r in running]) == ["a", "b", "c"]
    assert sorted((r.device_id, r.hour) for r in spark.table(name).collect()) == [("c", "07"), ("d", "05"), ("e", "05")]
