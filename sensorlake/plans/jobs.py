"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables as
``<name>.parquet`` (``readings``, ``landing_objects``, ``messages``,
``stored_anomalies``), applies the session settings the package relies on,
and returns the result as a DataFrame. Jobs that produce tables write them
under a fresh folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what was written.

Jobs that read curated rows several times (scoring, multi-branch reports)
materialize them once with a reliable checkpoint, restricted to the days they
need, so the raw text is parsed once.

Report days are parameters. The defaults below are the last two landing days
of the bundled sample period; pass other days for other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import alerts as al
from sensorlake.operators import curate as cur
from sensorlake.operators import detect as det
from sensorlake.operators import devices as dev
from sensorlake.operators import forecast as cast
from sensorlake.operators import reports as rep
from sensorlake.operators import rolling as roll
from sensorlake.operators.median import approx_medians
from sensorlake.operators import summaries as summ
from sensorlake.plans import pipeline as pipe
from sensorlake.schema import ANOMALY_SCHEMA, GROUP_KEYS, METRICS
from sensorlake.session import configure, run_dir, work_dir
from sensorlake.sources import landing as land
from sensorlake.sources import tables as tbl
from sensorlake.streaming import jobs as sj
from sensorlake.streaming import messages as sm
from sensorlake.streaming import silences as sil
from sensorlake.streaming import windows as sw

# Default report parameters: the report day ("as of"), the day before it,
# and the first landing day of the sample period.
REPORT_DAY = "2024-03-06"
PREVIOUS_DAY = "2024-03-05"
FIRST_DAY = "2024-03-04"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one input table from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return table(spark, root, "readings")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return table(spark, root, "stored_anomalies")


def curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows derived from the raw readings (not written)."""
    return cur.curate_readings(_readings(spark, root))


def curated_once(spark: SparkSession, root: str, days: tuple[str, ...] | None = None) -> DataFrame:
    """Curated rows (of some days only, if given), materialized once in the shared checkpoint folder.

    Scoring and multi-branch reports read their input several times; a
    reliable checkpoint parses the raw text once and cuts the lineage. The
    day filter is applied before, so it still reaches the scan.
    """
    work_dir(spark)
    rows = curated(spark, root)
    if days is not None:
        rows = rows.where(F.col("dt").isin(*days))
    return rows.checkpoint(eager=True)


# ---------------------------------------------------------------- curation


def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading typed (sensors as doubles, timestamp as UTC), none dropped."""
    return cur.typed_readings(_readings(spark, root))


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour, the required columns that no record of the hour carries."""
    return cur.required_columns_check(_readings(spark, root))


def curate_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curate the raw readings, write the curated table, and read it back.

    In an existing table at ``out`` exactly the hours of the input are replaced;
    those that come out empty are emptied, and those without a required column
    fail and stay as they were.
    """
    if out is None:
        out = run_dir(spark, "curated")
        tbl.write_partitioned(curated(spark, root), out)
    else:
        tbl.replace_hours(curated_once(spark, root), out, _complete_hours(spark, root))
    return tbl.scan_curated(spark, out)


def _complete_hours(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The landing hours that carry all required columns; 24 a day."""
    return [tuple(r) for r in cur.complete_hours(_readings(spark, root)).collect()]


def event_hour_partition(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings with the UTC day and hour of their event time beside the landing ones."""
    return cur.event_hour_partition(cur.typed_readings(_readings(spark, root)))


def late_readings_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: curated rows, and those whose event time is before, after or missing."""
    return cur.late_readings_by_hour(curated(spark, root))


def duplicate_readings_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: raw rows, distinct readings and repeats."""
    return cur.duplicate_readings_by_hour(_readings(spark, root))


def data_quality_raw(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour of uncleaned typed readings: records, devices and missing sensor values."""
    return cur.data_quality_raw(_readings(spark, root))


# --------------------------------------------------------------- detection


def device_hour_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and MAD of each sensor per device and landing hour."""
    return det.device_hour_baselines(curated_once(spark, root))


def robust_scores(spark: SparkSession, root: str) -> DataFrame:
    """The signed robust z-score of every curated reading on every sensor."""
    return det.robust_scores(curated_once(spark, root))


def anomalies(spark: SparkSession, root: str, threshold: float = det.DEFAULT_THRESHOLD) -> DataFrame:
    """Anomaly rows derived from the raw readings (not written)."""
    return det.detect_anomalies(curated_once(spark, root), threshold)


def detect_anomalies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flagship job: detect, write the anomalies table, and read it back.

    In an existing table at ``out`` the processed hours are replaced, and those
    left without anomalies are emptied.
    """
    if out is None:
        out = run_dir(spark, "anomalies")
        tbl.write_partitioned(anomalies(spark, root), out, sort_by=("timestamp",))
    else:
        tbl.replace_hours(anomalies(spark, root).checkpoint(), out, _complete_hours(spark, root), sort_by=("timestamp",))
    return tbl.scan_anomalies(spark, out)


def detect_by_event_hour(spark: SparkSession, root: str) -> DataFrame:
    """Detection grouped by the event-time hour instead of the landing hour."""
    return det.detect_by_event_hour(cur.event_hour_partition(curated_once(spark, root)))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rows per sensor at a list of thresholds, to choose one."""
    return det.threshold_sweep(curated_once(spark, root))


def fault_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings per day by which sensors deviate and in which direction."""
    return det.fault_patterns(curated_once(spark, root))


def rolling_device_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-scores of every reading against its device's last 24 hours."""
    return roll.rolling_device_baseline(curated(spark, root))


def repair_device_ids(spark: SparkSession, root: str) -> DataFrame:
    """Merge devices split by the spelling of their ids, in both tables, and rescore the hours concerned."""
    rows = curated_once(spark, root)
    base = run_dir(spark, "repaired-ids")
    tbl.write_partitioned(det.detect_anomalies(rows), f"{base}/anomalies", sort_by=("timestamp",))
    return pipe.repair_device_ids(rows, f"{base}/curated", f"{base}/anomalies")


def sensor_forecast(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Expected sensor medians of every device and hour of a day, from a stored model of the days before."""
    learned = curated_once(spark, root).where(F.col("dt") < dt)
    curves = pipe.stage(cast.daily_curves(learned), run_dir(spark, "daily-curves"), cast.CURVE_SCHEMA)
    return cast.forecast_day(curves, dt)


def approx_device_hour_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per device, hour and sensor: a sketch median with bounded rank error."""
    rows = curated(spark, root).where(F.col("device_id").isNotNull())
    middle = approx_medians(rows, GROUP_KEYS, METRICS)
    return middle.unpivot([*GROUP_KEYS, "n"], list(METRICS), "metric", "approx_median").select(*GROUP_KEYS, "metric", "n", "approx_median")


def approx_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Detection with sketch medians and MADs, in bounded memory per group."""
    return det.detect_anomalies(curated_once(spark, root), medians=approx_medians)


# ----------------------------------------------------------------- reports


def recent_readings(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """The ten newest curated readings of a day."""
    return rep.recent_readings(curated(spark, root), dt)


def recent_anomalies(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """The ten newest stored anomaly rows of a day."""
    return rep.recent_anomalies(_stored(spark, root), dt)


def daily_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings per day."""
    return rep.daily_record_counts(curated(spark, root))


def anomalies_by_hour(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Stored anomaly rows per hour of a day."""
    return rep.anomalies_by_hour(_stored(spark, root), dt)


def top_anomalous_devices(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """The ten devices with the most stored anomaly rows on a day."""
    return rep.top_anomalous_devices(_stored(spark, root), dt)


def anomalies_by_metric(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Stored anomaly rows per sensor on a day."""
    return rep.anomalies_by_metric(_stored(spark, root), dt)


def most_severe_anomalies(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """The twenty most severe stored anomalies of a day above |z| 5."""
    return rep.most_severe_anomalies(_stored(spark, root), dt)


def hourly_anomaly_trend(spark: SparkSession, root: str, since: str = PREVIOUS_DAY) -> DataFrame:
    """Stored anomaly count and mean |z| per hour since a day."""
    return rep.hourly_anomaly_trend(_stored(spark, root), since)


def daily_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: stored anomaly rows, devices affected, mean and largest |z|."""
    return rep.daily_anomaly_summary(_stored(spark, root))


def device_health(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Per device and location: readings joined to stored anomalies by device-hour, with the rate."""
    return rep.device_health(curated(spark, root), _stored(spark, root), dt)


def device_health_per_reading(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Per device and location: readings flagged on any sensor by a fresh detection, and their share."""
    return rep.device_health_per_reading(curated_once(spark, root, (dt,)), dt)


def flagged_share_by_location(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Per location: readings flagged on any sensor by a fresh detection, and their share."""
    return rep.flagged_share_by_location(curated_once(spark, root, (dt,)), dt)


def device_last_seen(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Per device: last landing hour and event time, readings, and hours silent up to a day."""
    return rep.device_last_seen(curated(spark, root), as_of)


def silent_devices(
    spark: SparkSession, root: str, prev_dt: str = PREVIOUS_DAY, dt: str = REPORT_DAY
) -> DataFrame:
    """Devices heard on one day but not the next, once per location (NOT IN semantics)."""
    return rep.silent_devices(curated_once(spark, root, (prev_dt, dt)), prev_dt, dt)


def sensor_distribution(spark: SparkSession, root: str, since: str = PREVIOUS_DAY) -> DataFrame:
    """Daily mean, sample deviation and extremes of the sensors since a day."""
    return rep.sensor_distribution(curated(spark, root), since)


def severity_distribution(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Stored anomaly rows of a day per severity band."""
    return rep.severity_distribution(_stored(spark, root), dt)


def anomaly_timeseries(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Stored anomaly rows of a day per exact timestamp."""
    return rep.anomaly_timeseries(_stored(spark, root), dt)


def sensor_timeseries(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Mean of each sensor per exact timestamp of a day."""
    return rep.sensor_timeseries(curated(spark, root), dt)


def total_anomalies_today(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """One figure: stored anomaly rows on the as-of day."""
    return rep.total_anomalies_today(_stored(spark, root), as_of)


def active_devices_today(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """One figure: distinct devices with curated readings on the as-of day."""
    return rep.active_devices_today(curated(spark, root), as_of)


def avg_severity_today(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """One figure: mean |z| of the as-of day's stored anomalies, two decimals."""
    return rep.avg_severity_today(_stored(spark, root), as_of)


def recent_critical_anomalies(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """The fifty newest stored anomalies of the as-of day above |z| 6."""
    return rep.recent_critical_anomalies(_stored(spark, root), as_of)


def table_row_counts(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Rows of the curated and anomalies tables on a day, as two labelled rows."""
    return rep.table_row_counts(curated(spark, root), _stored(spark, root), dt)


def data_quality(spark: SparkSession, root: str, dt: str = REPORT_DAY) -> DataFrame:
    """Per hour of a day's curated rows: records, devices and null sensor counts."""
    return rep.data_quality(curated(spark, root), dt)


def partition_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and rough bytes per curated partition."""
    return rep.partition_volume(curated(spark, root))


def approx_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per day by HyperLogLog, within a few percent."""
    return rep.approx_active_devices(curated(spark, root))


def scan_stored_anomalies(
    spark: SparkSession, root: str, since: str = FIRST_DAY, until: str = PREVIOUS_DAY
) -> DataFrame:
    """Stored anomaly rows of a day range, dt and hour kept as text."""
    df = _stored(spark, root)
    return df.where((F.col("dt") >= since) & (F.col("dt") <= until))


def day_report(spark: SparkSession, root: str, dt: str | None = REPORT_DAY) -> DataFrame:
    """Write both tables and derive all aggregate reports of a day from them; today if ``dt`` is None."""
    curated_root, anomalies_root = _registered_tables(spark, root)
    return rep.day_report(tbl.scan_curated(spark, curated_root), tbl.scan_anomalies(spark, anomalies_root), dt)


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Stored anomaly rows grouped into faults with a start and an end."""
    return dev.anomaly_incidents(_stored(spark, root))


def incident_causes(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fault pattern in every incident of a fresh detection."""
    return dev.incident_causes(det.flagged_readings(curated_once(spark, root)))


def site_outages(spark: SparkSession, root: str) -> DataFrame:
    """Times at which several devices of one location misbehave at once."""
    work_dir(spark)
    return dev.site_outages(det.flagged_readings(curated_once(spark, root)).checkpoint())


def day_range_figures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a summary of each landing hour, and answer every range of days from the stored summaries.

    In an existing table at ``out`` only the summaries of the input's hours are replaced.
    """
    work_dir(spark)
    out = out or run_dir(spark, "hour-summaries")
    summaries = summ.hour_summaries(curated(spark, root)).checkpoint()
    tbl.replace_hours(summaries, out, _complete_hours(spark, root))
    return summ.day_range_figures(tbl.scan_table(spark, out, summaries.schema))


def device_location_changes(spark: SparkSession, root: str) -> DataFrame:
    """Locations and moves per device and day; every move is also written to a table of its own."""
    rows = curated_once(spark, root)
    moves = pipe.stage(dev.location_moves(rows), run_dir(spark, "location-moves"), "device_id string, moved_at timestamp, old_location string, new_location string")
    return dev.device_location_changes(rows, moves)


# ------------------------------------------------------------- landing zone

# The landing hours of the sample period, as yyyy-MM-ddTHH.
FIRST_HOUR = "2024-03-04T00"
LAST_HOUR = "2024-03-06T23"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return table(spark, root, "landing_objects")


def list_landing_objects(spark: SparkSession, root: str, start: str = FIRST_HOUR, end: str = LAST_HOUR) -> DataFrame:
    """Landing objects under the hour folders of a range, without folder markers."""
    return land.list_landing_objects(_objects(spark, root), start, end)


def late_objects_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour, the objects that its first successful run missed."""
    configure(spark)
    return land.late_objects_by_hour(table(spark, root, "landing_objects"), table(spark, root, "hour_runs"))


def landing_hour_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour with late objects, how long reruns took to bring them into the tables."""
    configure(spark)
    return land.landing_hour_recovery(table(spark, root, "landing_objects"), table(spark, root, "hour_runs"))


def ingest_landing_objects(spark: SparkSession, root: str) -> DataFrame:
    """Raw reading rows of every landing object, whatever its format."""
    return land.ingest_landing_objects(_objects(spark, root))


def ingest_object_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing object: format found, records, skipped lines, readable."""
    return land.ingest_object_report(_objects(spark, root))


def ingest_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of JSON Lines objects, line by line."""
    return land.ingest_jsonl(_objects(spark, root))


def ingest_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of objects holding one JSON array of readings."""
    return land.ingest_json_array(_objects(spark, root))


def ingest_concatenated_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of objects with JSON objects written back to back."""
    return land.ingest_concatenated_json(_objects(spark, root))


def ingest_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of CSV objects, bound by each file's header names."""
    return land.ingest_csv(_objects(spark, root))


def ingest_gzip_objects(spark: SparkSession, root: str) -> DataFrame:
    """Per gzipped object: whether it decompresses whole, and its size."""
    return land.ingest_gzip_objects(_objects(spark, root))


def ingest_lossy_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Per readable object: characters decoded and bad byte sequences replaced."""
    return land.ingest_lossy_utf8(_objects(spark, root))


# ------------------------------------------------------- alerts and status


def top_devices_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour, the three devices with the most anomaly rows."""
    return al.top_devices_per_hour(anomalies(spark, root))


def alert_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One alert row per landing hour with anomaly rows."""
    return al.alert_summaries(anomalies(spark, root))


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages, published one per alerting hour and read back from the sink."""
    out = run_dir(spark, "alerts")
    pipe.write_alerts(al.alert_messages(al.alert_summaries(anomalies(spark, root))), out)
    return spark.read.schema("subject string, body string, dt string, hour string").json(out).select(
        "dt", "hour", "subject", "body"
    )


def alert_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Which alerts only repeat the devices of the hour before; the others are published."""
    work_dir(spark)
    found = anomalies(spark, root).checkpoint()
    hours = al.alert_suppression(found).checkpoint()
    sent = al.alert_summaries(found).join(F.broadcast(hours.where("NOT suppressed")), ["dt", "hour"], "left_semi")
    pipe.write_alerts(al.alert_messages(sent), run_dir(spark, "alerts"))
    return hours


def hour_status(spark: SparkSession, root: str, start: str = FIRST_HOUR, end: str = LAST_HOUR) -> DataFrame:
    """The outcome of every landing hour of a range."""
    raw = _readings(spark, root)
    cur_rows = curated_once(spark, root)
    return al.hour_status(
        spark, start, end, raw, cur.required_columns_check(raw), cur_rows, det.detect_anomalies(cur_rows)
    )


def run_hours(spark: SparkSession, root: str, start: str = FIRST_HOUR, end: str = LAST_HOUR) -> DataFrame:
    """The whole hourly job over the landing objects, into a fresh output folder."""
    return pipe.run_hours(spark, _objects(spark, root), run_dir(spark, "run-hours"), start, end)


def catch_up_hours(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly job for the landing hours whose tables miss stored objects."""
    return pipe.catch_up_hours(spark, _objects(spark, root), table(spark, root, "hour_runs"), run_dir(spark, "catch-up"))


def merge_anomalies(spark: SparkSession, root: str, start: str = FIRST_HOUR, end: str = LAST_HOUR) -> DataFrame:
    """Merge a fresh detection over the readings into the stored anomalies table.

    The stored table is first laid out as a dt/hour-partitioned folder (as it
    lives in storage); the merge then rewrites only the affected hours.
    """
    table_root = run_dir(spark, "anomalies-merge")
    tbl.write_partitioned(_stored(spark, root), table_root)
    return pipe.write_merge(spark, table_root, *_detection_run(spark, root, start, end))


def _detection_run(spark: SparkSession, root: str, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Anomaly rows of a fresh detection, and the outcome of every hour."""
    raw = _readings(spark, root)
    cur_rows = curated_once(spark, root)
    new = det.detect_anomalies(cur_rows).checkpoint()
    return new, al.hour_status(spark, start, end, raw, cur.required_columns_check(raw), cur_rows, new)


def rerun_changes(spark: SparkSession, root: str, start: str = FIRST_HOUR, end: str = LAST_HOUR) -> DataFrame:
    """Preview what ``merge_anomalies`` would change in the stored table."""
    return pipe.rerun_changes(_stored(spark, root), *_detection_run(spark, root, start, end))


# ------------------------------------------------------------------ catalog

DATABASE = "iotdb"


def _registered_tables(spark: SparkSession, root: str) -> tuple[str, str]:
    base = run_dir(spark, "warehouse")
    curated_root, anomalies_root = f"{base}/iot/curated", f"{base}/iot/anomalies"
    tbl.write_partitioned(curated(spark, root), curated_root)
    tbl.write_partitioned(_stored(spark, root), anomalies_root)
    return curated_root, anomalies_root


def register_tables(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Create the database and both external tables, register partitions, describe them."""
    curated_root, anomalies_root = _registered_tables(spark, root)
    tbl.create_database(spark, database, curated_root.rsplit("/iot/", 1)[0])
    tbl.create_curated_table(spark, curated_root, f"{database}.{tbl.CURATED_TABLE}")
    tbl.create_anomalies_table(spark, anomalies_root, f"{database}.{tbl.ANOMALIES_TABLE}")
    for t in (tbl.CURATED_TABLE, tbl.ANOMALIES_TABLE):
        tbl.repair_partitions(spark, f"{database}.{t}")
    return tbl.describe_columns(spark, f"{database}.{tbl.CURATED_TABLE}").unionByName(
        tbl.describe_columns(spark, f"{database}.{tbl.ANOMALIES_TABLE}")
    )


def show_table_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions registered for both tables after writing them (fresh tables per call)."""
    curated_root, anomalies_root = _registered_tables(spark, root)
    suffix = curated_root.rsplit("/", 3)[-3].rsplit("-", 1)[-1]
    c, a = f"{tbl.CURATED_TABLE}_{suffix}", f"{tbl.ANOMALIES_TABLE}_{suffix}"
    tbl.create_curated_table(spark, curated_root, c)
    tbl.create_anomalies_table(spark, anomalies_root, a)
    for t in (c, a):
        tbl.repair_partitions(spark, t)
    parts = tbl.show_partitions(spark, c).unionByName(tbl.show_partitions(spark, a))
    return parts.select(
        F.regexp_replace("table_name", "_" + suffix + "$", "").alias("table_name"), "partition"
    )


def add_partition(spark: SparkSession, root: str, dt: str = REPORT_DAY, hour: str = "05") -> DataFrame:
    """Register one partition of a fresh anomalies table, twice; read what is visible."""
    anomalies_root = run_dir(spark, "anomalies-table")
    tbl.write_partitioned(_stored(spark, root), anomalies_root)
    name = f"{tbl.ANOMALIES_TABLE}_{anomalies_root.rsplit('-', 1)[-1]}"
    tbl.create_anomalies_table(spark, anomalies_root, name)
    tbl.add_partition(spark, name, dt, hour)
    tbl.add_partition(spark, name, dt, hour)
    return spark.table(name)


# ---------------------------------------------------------------- streaming


def _message_stream(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return sj.message_stream(spark, f"{root.rstrip('/')}/messages.parquet*")  # a pattern takes a file as well as a folder


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decode and curate the message stream into a checkpointed Parquet sink."""
    run = run_dir(spark, "stream-readings")
    sj.run_to_files(sm.stream_readings(_message_stream(spark, root)), f"{run}/data", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/data")


def stream_unique_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the message stream, with resent messages counted once."""
    run = run_dir(spark, "unique-readings")
    sj.run_to_files(sm.stream_unique_readings(_message_stream(spark, root)), f"{run}/data", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/data")


def stream_silences(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of more than 15 minutes in which a device of the message stream sent nothing."""
    run = run_dir(spark, "silences")
    sil.watch_silences(_message_stream(spark, root), f"{run}/state", f"{run}/checkpoint")
    return sil.read_silences(spark, f"{run}/state")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become readings, written to their own table."""
    run = run_dir(spark, "quarantine")
    sj.run_to_files(sm.quarantine_bad_messages(_message_stream(spark, root)), f"{run}/data", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/data")


def land_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stream written into hourly landing folders by arrival hour, read back."""
    run = run_dir(spark, "landed")
    sj.land_stream(_message_stream(spark, root), f"{run}/data", f"{run}/checkpoint")
    return sj.read_landed(spark, f"{run}/data").select(
        "sequence_number", "timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location", "dt", "hour", "fields"
    )


def run_landed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the message stream as hourly files, and run the hourly job on these files."""
    run = run_dir(spark, "landed-stream")
    landing = f"{run}/{land.LANDING_PREFIX.strip('/')}"
    sj.land_stream(_message_stream(spark, root), landing, f"{run}/checkpoint")
    arrival = F.date_format("arrival_time", "yyyy-MM-dd'T'HH")
    start, end = table(spark, root, "messages").agg(F.min(arrival), F.max(arrival)).first()
    if start is None:
        return spark.createDataFrame([], pipe.OUTCOME_SCHEMA).drop("objects")
    return pipe.run_hours(spark, land.scan_landing(spark, landing, start, end), run, start, end).drop("objects")


def stream_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Windowed streaming detection, each closed event-time hour emitted once."""
    run = run_dir(spark, "stream-anomalies")
    readings = sm.stream_readings(_message_stream(spark, root))
    sw.run_window_detection(spark, readings, f"{run}/data", f"{run}/checkpoint", f"{run}/state")
    return sw.read_window_output(spark, f"{run}/data", ANOMALY_SCHEMA)


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for each closed window of the streaming detection, each written once."""
    run = run_dir(spark, "stream-alerts")
    readings = sm.stream_readings(_message_stream(spark, root))
    sw.run_window_detection(
        spark, readings, f"{run}/data", f"{run}/checkpoint", f"{run}/state",
        alerts_out=f"{run}/alerts", anomalies_root=f"{run}/data",
    )
    return sw.read_window_output(spark, f"{run}/alerts", al.ALERT_SCHEMA)


def stream_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour: messages, decodable, curated and distinct devices."""
    run = run_dir(spark, "stream-quality")
    sj.write_stream_quality(_message_stream(spark, root), f"{run}/data", f"{run}/checkpoint")
    return sj.read_stream_quality(spark, f"{run}/data")


def publish_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings as keyed JSON messages, written to a message sink and read back."""
    out = run_dir(spark, "published")
    sj.write_messages(sm.publish_readings(curated(spark, root)), out)
    return spark.read.schema("key string, value binary").parquet(out)
