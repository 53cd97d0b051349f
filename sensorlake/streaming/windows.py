"""Robust z-score detection on the reading stream, one event-time hour at a time.

A window [w, w + 1h) holds the readings whose event time falls in that UTC
hour. It closes once an event at w + 2h or later has been seen (the largest
event time trails by one hour, as a watermark would), and is then scored with
every on-time reading it received, exactly as the batch detection scores a
landing hour. On-time readings that arrive later have it scored again. A reading that arrives more than three hours after
its window opened is too late and is left out, so the result does not depend
on how the stream is batched.

The open windows are not kept in the streaming state store: each micro-batch
stages its on-time readings by hour, and logs the largest event time seen and
which windows are still open. The windows that are due are then scored by the
batch detection, whose statistics are partial aggregates and joins, so a device
that sends a large share of the readings is spread over many tasks instead of
being held in one state entry. A batch reads the log of the one before it and
the hours that are due, nothing else, so its cost doesn't grow as the stream runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import alerts as al
from sensorlake.operators.detect import DEFAULT_THRESHOLD, detect_anomalies
from sensorlake.schema import ANOMALY_COLUMNS, METRICS
from sensorlake.session import work_dir
from sensorlake.sources.tables import folder_exists, hour_folder, replace_hours

CLOSE_AFTER_HOURS = 2
MAX_ARRIVAL_DELAY_HOURS = 3

HOUR_MICROS = 3_600_000_000

STAGED_SCHEMA = (
    "timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double, "
    "arrival_time timestamp, w timestamp, dt string, hour string, batch_id bigint"
)


def window_rows(readings: DataFrame) -> DataFrame:
    """On-time readings tagged with their window start ``w`` and its dt/hour."""
    w = F.date_trunc("hour", "timestamp")
    rows = readings.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    return rows.select(
        "timestamp",
        "device_id",
        *METRICS,
        "arrival_time",
        w.alias("w"),
        F.date_format(w, "yyyy-MM-dd").alias("dt"),
        F.date_format(w, "HH").alias("hour"),
    ).where(F.col("arrival_time") <= F.col("w") + F.expr(f"INTERVAL {MAX_ARRIVAL_DELAY_HOURS} HOURS"))


def closes_between(low: datetime | None, high: datetime | None) -> Column:
    """Windows that close after event time ``low`` had been seen, and by ``high``."""
    if high is None:
        return F.lit(False)
    closes_at = F.col("w") + F.expr(f"INTERVAL {CLOSE_AFTER_HOURS} HOURS")
    cond = closes_at <= F.lit(high)
    if low is not None:
        cond = cond & (closes_at > F.lit(low))
    return cond


def closed_window_anomalies(
    rows: DataFrame, low: datetime | None, high: datetime | None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Anomaly rows of the windows closing between ``low`` and ``high``.

    ``rows`` are window rows (``window_rows``); groups are (window, device).
    """
    return detect_anomalies(rows.where(closes_between(low, high)), threshold).select(*ANOMALY_COLUMNS)


def stream_anomalies(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Anomaly rows of every window a finished stream has closed (batch form).

    For a table of readings read at once: the windows closed by the largest
    event time present.
    """
    rows = window_rows(readings)
    scored = readings.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
    high = scored.agg(F.max("timestamp")).first()[0]
    return closed_window_anomalies(rows, None, high, threshold)


def closes_at(dt: str, hour: str) -> int:
    """The event time, in microseconds, that closes a window."""
    start = datetime.strptime(f"{dt}T{hour}", "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
    return int(start.timestamp()) * 1_000_000 + CLOSE_AFTER_HOURS * HOUR_MICROS


LOG_SCHEMA = "latest bigint, waiting array<struct<dt: string, hour: string>>"


def read_log(spark: SparkSession, log_root: str, batch_id: int) -> tuple[int | None, set[tuple[str, str]]]:
    """The largest event time up to a batch, and the windows with readings that were open after it."""
    folder = f"{log_root}/batch_id={batch_id}"
    if not folder_exists(spark, folder):
        return None, set()
    latest, waiting = spark.read.schema(LOG_SCHEMA).parquet(folder).first()
    return latest, {tuple(window) for window in waiting}


def run_window_detection(
    spark: SparkSession,
    readings: DataFrame,
    out: str,
    checkpoint: str,
    state_root: str,
    threshold: float = DEFAULT_THRESHOLD,
    alerts_out: str | None = None,
    anomalies_root: str = al.ANOMALIES_FOLDER,
) -> None:
    """Run the windowed detection over a stream of curated readings until drained.

    A batch scores the windows that its event times close, and scores again
    those closed before that still received on-time readings: a device with a
    fast clock may close a window before others have reported. Results are
    written by the window's day and hour and replace what was there, so they do
    not depend on how the stream was divided into batches. With ``alerts_out``
    the windows' alerts are kept in the same way.
    """
    staged_root = f"{state_root.rstrip('/')}/rows"
    log_root = f"{state_root.rstrip('/')}/log"
    work_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull()).checkpoint()
        rows = window_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # A retried batch replaces its own rows.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "hour", "batch_id").parquet(staged_root)
        arrived = {tuple(r) for r in rows.select("dt", "hour").distinct().collect()}  # at most a few hours
        latest, waiting = read_log(spark, log_root, batch_id - 1)
        latest = max(filter(None, (latest, batch.agg(F.max(F.unix_micros("timestamp"))).first()[0])), default=None)
        waiting = waiting | arrived
        due = {window for window in waiting if latest is not None and closes_at(*window) <= latest}
        if due:
            folders = [hour_folder(staged_root, *window) for window in sorted(due)]
            staged = spark.read.schema(STAGED_SCHEMA).option("basePath", staged_root).parquet(*folders)
            found = detect_anomalies(staged.where(F.col("batch_id") <= batch_id), threshold).select(*ANOMALY_COLUMNS).checkpoint()
            replace_hours(found, out, due)
            if alerts_out is not None:
                replace_hours(al.alert_summaries(found, threshold, anomalies_root).checkpoint(), alerts_out, due)
        # Written last: a batch that fails before is retried with the log that it started from.
        log = spark.createDataFrame([(latest, sorted(waiting - due))], LOG_SCHEMA)
        log.write.mode("overwrite").parquet(f"{log_root}/batch_id={batch_id}")

    readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(
        availableNow=True
    ).start().awaitTermination()


def read_window_output(spark: SparkSession, out: str, schema) -> DataFrame:
    """Everything a window detection run has written to ``out``; nothing if no window has closed."""
    if not folder_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", out).parquet(out)
