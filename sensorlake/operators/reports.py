"""Analytical reports over the curated table and the anomalies table.

Each report is a function of DataFrames and plain parameters. Filters on
``dt`` compare the partition's text, so on a partitioned table they prune
folders at scan time. Top-k reports add a total order (the stated key, then
the remaining output columns ascending, nulls last) so their result is
deterministic.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sensorlake.functions.numeric import percent_2dp, round_2dp, severity_band
from sensorlake.operators.detect import DEFAULT_THRESHOLD, GROUP_KEYS, any_flagged, score_readings
from sensorlake.schema import ANOMALY_COLUMNS, CURATED_COLUMNS

CURATED_TABLE = "iot_curated"
ANOMALIES_TABLE = "iot_anomalies"


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _rest(all_cols, first) -> list[str]:
    return [c for c in all_cols if c not in first]


def recent_readings(curated: DataFrame, dt: str, k: int = 10) -> DataFrame:
    """The k newest curated readings of one day; null timestamps last."""
    order = [F.col("timestamp").desc_nulls_last()] + _asc(_rest(CURATED_COLUMNS, ["timestamp"]))
    return curated.where(F.col("dt") == dt).orderBy(*order).limit(k).select(*CURATED_COLUMNS)


def recent_anomalies(anomalies: DataFrame, dt: str, k: int = 10) -> DataFrame:
    """The k newest anomaly rows of one day; null timestamps last."""
    order = [F.col("timestamp").desc_nulls_last()] + _asc(_rest(ANOMALY_COLUMNS, ["timestamp"]))
    return anomalies.where(F.col("dt") == dt).orderBy(*order).limit(k).select(*ANOMALY_COLUMNS)


def daily_record_counts(curated: DataFrame) -> DataFrame:
    """Curated readings per day."""
    return curated.groupBy("dt").agg(F.count(F.lit(1)).alias("record_count"))


def anomalies_by_hour(anomalies: DataFrame, dt: str) -> DataFrame:
    """Anomaly rows per hour of one day; hours without any are absent."""
    return (
        anomalies.where(F.col("dt") == dt)
        .groupBy("dt", "hour")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def top_anomalous_devices(anomalies: DataFrame, dt: str, k: int = 10) -> DataFrame:
    """The k devices with the most anomaly rows on one day."""
    counts = (
        anomalies.where(F.col("dt") == dt)
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )
    return counts.orderBy(F.col("anomaly_count").desc(), F.col("device_id").asc_nulls_last()).limit(k)


def anomalies_by_metric(anomalies: DataFrame, dt: str) -> DataFrame:
    """Anomaly rows per sensor on one day."""
    return (
        anomalies.where(F.col("dt") == dt)
        .groupBy("metric")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def most_severe_anomalies(anomalies: DataFrame, dt: str, above: float = 5.0, k: int = 20) -> DataFrame:
    """The k anomaly rows of one day with the largest |robust_z| above a bound."""
    z = F.abs("robust_z")
    cols = ["device_id", "metric", "robust_z", "timestamp"]
    return (
        anomalies.where((F.col("dt") == dt) & ~F.isnan("robust_z") & (z > F.lit(float(above))))
        .orderBy(z.desc(), *_asc(cols))
        .limit(k)
        .select(*cols)
    )


def hourly_anomaly_trend(anomalies: DataFrame, since: str) -> DataFrame:
    """Anomaly count and mean |robust_z| per hour from a day on."""
    return (
        anomalies.where(F.col("dt") >= since)
        .groupBy("dt", "hour")
        .agg(F.count(F.lit(1)).alias("anomaly_count"), F.avg(F.abs("robust_z")).alias("avg_severity"))
    )


def daily_anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Per day: anomaly rows, distinct devices, mean and largest |robust_z|."""
    return anomalies.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_anomalies"),
        F.count_distinct("device_id").alias("affected_devices"),
        F.avg(F.abs("robust_z")).alias("avg_severity"),
        F.max(F.abs("robust_z")).alias("max_severity"),
    )


def device_health(curated: DataFrame, anomalies: DataFrame, dt: str) -> DataFrame:
    """Readings joined to anomaly rows by device-hour, per device and location.

    Keeps the semantics of the literal left join on (device_id, dt, hour):
    a reading in a device-hour with m anomaly rows adds max(m, 1) to
    ``total_readings`` and m to ``anomaly_count``, so the rate is not a share
    of readings (see ``device_health_per_reading`` for that). Both sides are
    aggregated to one row per device-hour before joining, so the join never
    materializes the n * m fan-out.
    """
    keys = list(GROUP_KEYS)
    readings = (
        curated.where(F.col("dt") == dt)
        .groupBy(*keys, "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_hour = (
        anomalies.where((F.col("dt") == dt) & F.col("device_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("m"))
    )
    joined = readings.join(per_hour, keys, "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    matched = F.col("device_id").isNotNull()
    summed = joined.groupBy("device_id", "location").agg(
        F.sum(F.when(matched, F.col("n") * F.greatest(m, F.lit(1))).otherwise(0)).cast("long").alias("total_readings"),
        F.sum(F.when(matched, F.col("n") * m).otherwise(0)).cast("long").alias("anomaly_count"),
    )
    return summed.select(
        "device_id",
        "location",
        "total_readings",
        "anomaly_count",
        percent_2dp(F.col("anomaly_count"), F.col("total_readings")).alias("anomaly_rate_percent"),
    )


def device_health_per_reading(curated: DataFrame, dt: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per device and location: readings, readings flagged on any sensor, share.

    Each curated row of the day is scored once (a score depends only on the
    row's group and value), so repeated readings count separately without
    any row identifier. Rows with a null device are never scored or flagged.
    """
    day = curated.where(F.col("dt") == dt)
    scored = score_readings(day).select("device_id", "location", any_flagged(threshold).alias("flagged"))
    unscored = day.where(F.col("device_id").isNull()).select("device_id", "location", F.lit(False).alias("flagged"))
    return (
        scored.unionByName(unscored)
        .groupBy("device_id", "location")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if("flagged").alias("flagged"))
        .select(
            "device_id",
            "location",
            "readings",
            "flagged",
            percent_2dp(F.col("flagged"), F.col("readings")).alias("flagged_percent"),
        )
    )


def flagged_share_by_location(curated: DataFrame, dt: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per location on one day: readings, readings flagged on any sensor, and their share.

    Locations are drawn per reading, not per device, so this shows whether
    outliers cluster at a site rather than at a device. Rows with a null
    device are never scored or flagged; a null location is its own group.
    """
    day = curated.where(F.col("dt") == dt)
    scored = score_readings(day).select("location", any_flagged(threshold).alias("flagged"))
    unscored = day.where(F.col("device_id").isNull()).select("location", F.lit(False).alias("flagged"))
    return (
        scored.unionByName(unscored)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if("flagged").alias("flagged"))
        .select(
            "location",
            "readings",
            "flagged",
            percent_2dp(F.col("flagged"), F.col("readings")).alias("flagged_percent"),
        )
    )


def device_last_seen(curated: DataFrame, as_of: str) -> DataFrame:
    """Per device: its last landing hour up to ``as_of``, last event time, readings, silent hours.

    ``silent_hours`` counts the whole landing hours after the device's last
    one, up to the end of ``as_of``: 0 for a device heard in the day's last
    hour. One partial aggregation over the curated rows.
    """
    rows = curated.where(F.col("device_id").isNotNull() & (F.col("dt") <= as_of))
    slot = F.concat("dt", F.lit("T"), "hour")
    last = rows.groupBy("device_id").agg(
        F.max(slot).alias("_slot"),
        F.max("timestamp").alias("last_event_time"),
        F.count(F.lit(1)).alias("readings"),
    )
    last_start = F.concat("_slot", F.lit(":00:00Z")).try_cast("timestamp")
    day_end = F.lit(f"{as_of}T23:00:00Z").try_cast("timestamp")
    silent = ((F.unix_seconds(day_end) - F.unix_seconds(last_start)) / 3600).cast("long")
    return last.select(
        "device_id",
        F.substring("_slot", 1, 10).alias("last_dt"),
        F.substring("_slot", 12, 2).alias("last_hour"),
        "last_event_time",
        "readings",
        silent.alias("silent_hours"),
    )


def silent_devices(curated: DataFrame, prev_dt: str, dt: str) -> DataFrame:
    """Devices seen on ``prev_dt`` but not on ``dt``, once per location.

    SQL ``NOT IN`` semantics: if any curated row of ``dt`` has a null device,
    nothing is certain to be absent and the result is empty.

    Planned as a keyed anti join on ``device_id`` (hash-partitioned, so it
    scales with the number of devices) plus a null guard: whether the later
    day has a null device is a scalar subquery, evaluated once and applied as
    a filter. This avoids the nested-loop plan Spark uses for a ``NOT IN``
    subquery that is too large to broadcast.
    """
    before = curated.where((F.col("dt") == prev_dt) & F.col("device_id").isNotNull()).select(
        "device_id", "location"
    )
    later_day = curated.where(F.col("dt") == dt)
    later = later_day.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    has_null = later_day.agg(F.coalesce(F.bool_or(F.col("device_id").isNull()), F.lit(False))).scalar()
    # Deduplicate before the join: a busy device shrinks to a few rows per task.
    return before.distinct().join(later, "device_id", "left_anti").where(~has_null).select("device_id", "location")


def sensor_distribution(curated: DataFrame, since: str) -> DataFrame:
    """Daily mean, sample standard deviation and extremes of the sensors."""
    return (
        curated.where(F.col("dt") >= since)
        .groupBy("dt")
        .agg(
            F.avg("sensor_a").alias("avg_sensor_a"),
            F.stddev_samp("sensor_a").alias("stddev_sensor_a"),
            F.min("sensor_a").alias("min_sensor_a"),
            F.max("sensor_a").alias("max_sensor_a"),
            F.avg("sensor_b").alias("avg_sensor_b"),
            F.stddev_samp("sensor_b").alias("stddev_sensor_b"),
            F.avg("sensor_c").alias("avg_sensor_c"),
            F.stddev_samp("sensor_c").alias("stddev_sensor_c"),
        )
    )


def severity_distribution(anomalies: DataFrame, dt: str) -> DataFrame:
    """Anomaly rows of one day per severity band of |robust_z|."""
    return (
        anomalies.where(F.col("dt") == dt)
        .groupBy(severity_band(F.abs("robust_z")).alias("severity_level"))
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def anomaly_timeseries(anomalies: DataFrame, dt: str) -> DataFrame:
    """Anomaly rows of one day per exact timestamp."""
    return (
        anomalies.where(F.col("dt") == dt)
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def sensor_timeseries(curated: DataFrame, dt: str) -> DataFrame:
    """Mean of each sensor per exact timestamp of one day."""
    return (
        curated.where(F.col("dt") == dt)
        .groupBy("timestamp")
        .agg(
            F.avg("sensor_a").alias("avg_sensor_a"),
            F.avg("sensor_b").alias("avg_sensor_b"),
            F.avg("sensor_c").alias("avg_sensor_c"),
        )
    )


def total_anomalies_today(anomalies: DataFrame, as_of: str) -> DataFrame:
    """One row: anomaly rows on the as-of day (0 if none)."""
    return anomalies.where(F.col("dt") == as_of).agg(F.count(F.lit(1)).alias("total_anomalies"))


def active_devices_today(curated: DataFrame, as_of: str) -> DataFrame:
    """One row: distinct devices with curated readings on the as-of day."""
    return curated.where(F.col("dt") == as_of).agg(F.count_distinct("device_id").alias("active_devices"))


def avg_severity_today(anomalies: DataFrame, as_of: str) -> DataFrame:
    """One row: mean |robust_z| on the as-of day, 2 decimals; null if none."""
    return anomalies.where(F.col("dt") == as_of).agg(round_2dp(F.avg(F.abs("robust_z"))).alias("avg_severity"))


def recent_critical_anomalies(anomalies: DataFrame, as_of: str, above: float = 6.0, k: int = 50) -> DataFrame:
    """The k newest anomaly rows of the as-of day with |robust_z| above a bound."""
    cols = ["timestamp", "device_id", "metric", "robust_z"]
    return (
        anomalies.where((F.col("dt") == as_of) & ~F.isnan("robust_z") & (F.abs("robust_z") > F.lit(float(above))))
        .orderBy(F.col("timestamp").desc_nulls_last(), *_asc(cols[1:]))
        .limit(k)
        .select(*cols)
    )


def table_row_counts(curated: DataFrame, anomalies: DataFrame, dt: str) -> DataFrame:
    """Rows of both tables on one day, as two labelled rows."""
    c = curated.where(F.col("dt") == dt).agg(F.count(F.lit(1)).alias("row_count"))
    a = anomalies.where(F.col("dt") == dt).agg(F.count(F.lit(1)).alias("row_count"))
    return c.select(F.lit(CURATED_TABLE).alias("table_name"), "row_count").unionByName(
        a.select(F.lit(ANOMALIES_TABLE).alias("table_name"), "row_count")
    )


def data_quality(curated: DataFrame, dt: str) -> DataFrame:
    """Per hour of one day: records, distinct devices and null sensor counts."""
    from sensorlake.operators.curate import quality_by_hour

    return quality_by_hour(curated.where(F.col("dt") == dt))


DAY_REPORT_LABELS = {"timestamp": "timestamp"} | dict.fromkeys(("hour", "device_id", "location", "metric", "severity_level", "table_name"), "string")


def day_report(curated: DataFrame, anomalies: DataFrame, dt: str | None = None) -> DataFrame:
    """All aggregate reports of one day in a single table, a row for each figure.

    ``dt`` is today in UTC by default. ``report`` and ``measure`` name the figure,
    and the label columns say what it is about.
    """
    dt = dt or datetime.now(UTC).strftime("%Y-%m-%d")
    of_anomalies = (anomalies_by_hour, top_anomalous_devices, anomalies_by_metric, severity_distribution, anomaly_timeseries, total_anomalies_today, avg_severity_today)
    reports = {r.__name__: r(anomalies, dt) for r in of_anomalies}
    reports |= {r.__name__: r(curated, dt) for r in (sensor_timeseries, active_devices_today, data_quality)}
    reports |= {r.__name__: r(curated, anomalies, dt) for r in (device_health, table_row_counts)}
    return reduce(DataFrame.union, (_figures(name, report) for name, report in reports.items()))


def _figures(name: str, report: DataFrame) -> DataFrame:
    """One row for each row and numeric column of a report."""
    labels = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in DAY_REPORT_LABELS.items()]
    numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType)]
    figures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers))
    return report.select(F.lit(name).alias("report"), *labels, F.inline(figures))


def partition_volume(curated: DataFrame, bytes_per_row: int = 100) -> DataFrame:
    """Rows and rough bytes per curated partition."""
    return (
        curated.groupBy("dt", "hour")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .withColumn("estimated_bytes", F.col("record_count") * F.lit(int(bytes_per_row)))
    )


def approx_active_devices(curated: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Distinct devices per day by HyperLogLog++, in a few KB per task."""
    return curated.groupBy("dt").agg(
        F.approx_count_distinct("device_id", rsd=relative_error).alias("approx_devices")
    )


def _per_reading_sql(curated_sql: str, day: str) -> str:
    from sensorlake.operators.detect import _scored_sql

    flag = " OR ".join(
        f"(NOT isnan(0.6745 * ({m} - median_{m}) / mad_{m}) AND abs(0.6745 * ({m} - median_{m}) / mad_{m}) >= 3.5)"
        for m in ("sensor_a", "sensor_b", "sensor_c")
    )
    day_sql = f"SELECT * FROM ({curated_sql}) WHERE dt = '{day}'"
    return _scored_sql(day_sql) + f""",
flags AS (
  SELECT device_id, location, ({flag}) AS flagged FROM scored
  UNION ALL
  SELECT device_id, location, FALSE FROM curated WHERE device_id IS NULL
)
SELECT device_id, location, count(*) AS readings, count(*) FILTER (WHERE flagged) AS flagged,
       round(CAST(100 * count(*) FILTER (WHERE flagged) AS DECIMAL(38, 10)) / count(*), 2)::DOUBLE AS flagged_percent
FROM flags GROUP BY device_id, location"""


def _per_location_sql(curated_sql: str, day: str) -> str:
    per_reading = _per_reading_sql(curated_sql, day)
    head, _ = per_reading.rsplit("SELECT device_id, location, count(*) AS readings", 1)
    return head + """SELECT location, count(*) AS readings, count(*) FILTER (WHERE flagged) AS flagged,
       round(CAST(100 * count(*) FILTER (WHERE flagged) AS DECIMAL(38, 10)) / count(*), 2)::DOUBLE AS flagged_percent
FROM flags GROUP BY location"""


# Reference SQL (DuckDB) for the reports, over views named ``readings`` and
# ``stored_anomalies``, with the default report days. Used to test the plans.
def _reference_sql() -> dict[str, str]:
    from sensorlake.operators.curate import CURATED_READINGS_SQL

    c = f"WITH curated AS ({CURATED_READINGS_SQL}) "
    day, prev = "2024-03-06", "2024-03-05"
    a = "stored_anomalies"
    band = (
        "CASE WHEN isnan(robust_z) THEN NULL WHEN abs(robust_z) BETWEEN 3 AND 4 THEN 'Low (3-4)' "
        "WHEN abs(robust_z) > 4 AND abs(robust_z) <= 6 THEN 'Medium (4-6)' "
        "WHEN abs(robust_z) > 6 AND abs(robust_z) <= 8 THEN 'High (6-8)' "
        "WHEN abs(robust_z) > 8 THEN 'Critical (>8)' END"
    )
    return {
        "recent_readings": c + f"SELECT * FROM curated WHERE dt = '{day}' ORDER BY timestamp DESC NULLS LAST, "
        "device_id NULLS LAST, sensor_a NULLS LAST, sensor_b NULLS LAST, sensor_c NULLS LAST, location NULLS LAST, "
        "dt, hour LIMIT 10",
        "recent_anomalies": f"SELECT * FROM {a} WHERE dt = '{day}' ORDER BY timestamp DESC NULLS LAST, "
        "device_id NULLS LAST, sensor_a, sensor_b, sensor_c, metric, median, mad, robust_z, dt, hour LIMIT 10",
        "daily_record_counts": c + "SELECT dt, count(*) AS record_count FROM curated GROUP BY dt",
        "anomalies_by_hour": f"SELECT dt, hour, count(*) AS anomaly_count FROM {a} WHERE dt = '{day}' GROUP BY dt, hour",
        "top_anomalous_devices": f"SELECT device_id, count(*) AS anomaly_count FROM {a} WHERE dt = '{day}' "
        "GROUP BY device_id ORDER BY anomaly_count DESC, device_id NULLS LAST LIMIT 10",
        "anomalies_by_metric": f"SELECT metric, count(*) AS anomaly_count FROM {a} WHERE dt = '{day}' GROUP BY metric",
        "most_severe_anomalies": f"SELECT device_id, metric, robust_z, timestamp FROM {a} WHERE dt = '{day}' "
        "AND NOT isnan(robust_z) AND abs(robust_z) > 5.0 ORDER BY abs(robust_z) DESC, device_id NULLS LAST, "
        "metric NULLS LAST, robust_z, timestamp NULLS LAST LIMIT 20",
        "hourly_anomaly_trend": f"SELECT dt, hour, count(*) AS anomaly_count, avg(abs(robust_z)) AS avg_severity "
        f"FROM {a} WHERE dt >= '{prev}' GROUP BY dt, hour",
        "daily_anomaly_summary": f"SELECT dt, count(*) AS total_anomalies, count(DISTINCT device_id) AS affected_devices, "
        f"avg(abs(robust_z)) AS avg_severity, max(abs(robust_z)) AS max_severity FROM {a} GROUP BY dt",
        "silent_devices": c + f"SELECT DISTINCT device_id, location FROM curated WHERE dt = '{prev}' "
        f"AND device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM curated WHERE dt = '{day}')",
        "sensor_distribution": c + "SELECT dt, avg(sensor_a) AS avg_sensor_a, stddev_samp(sensor_a) AS stddev_sensor_a, "
        "min(sensor_a) AS min_sensor_a, max(sensor_a) AS max_sensor_a, avg(sensor_b) AS avg_sensor_b, "
        "stddev_samp(sensor_b) AS stddev_sensor_b, avg(sensor_c) AS avg_sensor_c, stddev_samp(sensor_c) AS stddev_sensor_c "
        f"FROM curated WHERE dt >= '{prev}' GROUP BY dt",
        "severity_distribution": f"SELECT {band} AS severity_level, count(*) AS anomaly_count FROM {a} "
        f"WHERE dt = '{day}' GROUP BY 1",
        "anomaly_timeseries": f"SELECT timestamp, count(*) AS anomaly_count FROM {a} WHERE dt = '{day}' GROUP BY timestamp",
        "sensor_timeseries": c + "SELECT timestamp, avg(sensor_a) AS avg_sensor_a, avg(sensor_b) AS avg_sensor_b, "
        f"avg(sensor_c) AS avg_sensor_c FROM curated WHERE dt = '{day}' GROUP BY timestamp",
        "total_anomalies_today": f"SELECT count(*) AS total_anomalies FROM {a} WHERE dt = '{day}'",
        "active_devices_today": c + f"SELECT count(DISTINCT device_id) AS active_devices FROM curated WHERE dt = '{day}'",
        "table_row_counts": c + f"SELECT 'iot_curated' AS table_name, count(*) AS row_count FROM curated WHERE dt = '{day}' "
        f"UNION ALL SELECT 'iot_anomalies', count(*) FROM {a} WHERE dt = '{day}'",
        "data_quality": c + "SELECT dt, hour, count(*) AS total_records, count(DISTINCT device_id) AS unique_devices, "
        "CAST(count(*) FILTER (WHERE sensor_a IS NULL) AS BIGINT) AS null_sensor_a, "
        "CAST(count(*) FILTER (WHERE sensor_b IS NULL) AS BIGINT) AS null_sensor_b, "
        "CAST(count(*) FILTER (WHERE sensor_c IS NULL) AS BIGINT) AS null_sensor_c "
        f"FROM curated WHERE dt = '{day}' GROUP BY dt, hour",
        "partition_volume": c + "SELECT dt, hour, count(*) AS record_count, count(*) * 100 AS estimated_bytes "
        "FROM curated GROUP BY dt, hour",
        "device_health": c + f"""SELECT c.device_id, c.location,
  CAST(count(*) FILTER (WHERE c.device_id IS NOT NULL) AS BIGINT) AS total_readings,
  CAST(count(a.metric) AS BIGINT) AS anomaly_count,
  CASE WHEN count(*) FILTER (WHERE c.device_id IS NOT NULL) = 0 THEN NULL
       ELSE round(CAST(100 * count(a.metric) AS DECIMAL(38, 10))
                  / count(*) FILTER (WHERE c.device_id IS NOT NULL), 2)::DOUBLE END AS anomaly_rate_percent
FROM curated c LEFT JOIN {a} a ON c.device_id = a.device_id AND c.dt = a.dt AND c.hour = a.hour
WHERE c.dt = '{day}' GROUP BY c.device_id, c.location""",
        "scan_stored_anomalies": f"SELECT * FROM {a} WHERE dt >= '2024-03-04' AND dt <= '{prev}'",
        "device_health_per_reading": _per_reading_sql(CURATED_READINGS_SQL, day),
        "flagged_share_by_location": _per_location_sql(CURATED_READINGS_SQL, day),
        "device_last_seen": c + f"""SELECT device_id,
  substr(max(dt || 'T' || hour), 1, 10) AS last_dt, substr(max(dt || 'T' || hour), 12, 2) AS last_hour,
  max(timestamp) AS last_event_time, count(*) AS readings,
  CAST((epoch(TIMESTAMP '{day} 23:00:00') - epoch(CAST(max(dt || 'T' || hour) || ':00:00' AS TIMESTAMP))) / 3600 AS BIGINT)
    AS silent_hours
FROM curated WHERE device_id IS NOT NULL AND dt <= '{day}' GROUP BY device_id""",
        "recent_critical_anomalies": f"SELECT timestamp, device_id, metric, robust_z FROM {a} WHERE dt = '{day}' "
        "AND NOT isnan(robust_z) AND abs(robust_z) > 6.0 ORDER BY timestamp DESC NULLS LAST, device_id NULLS LAST, "
        "metric NULLS LAST, robust_z LIMIT 50",
    }


REPORT_REFERENCE_SQL = _reference_sql()
