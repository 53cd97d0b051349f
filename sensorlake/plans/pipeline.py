"""The hourly job over any range of landing hours, and the anomalies-table merge.

``run_hours`` ingests the landing objects of a range of hours, curates and
scores them, writes both tables and the alerts, and reports each hour's
outcome. Hours are independent: a range run writes the same rows as running
each hour alone, and a rerun gives the same tables.

Stages are separated by written tables, not by caching: each run stages its
raw, curated and anomaly rows in a fresh folder and reads them back. A lost
executor then costs at most one stage, and the Python parsing runs once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import alerts as al
from sensorlake.operators import curate as cur
from sensorlake.operators import detect as det
from sensorlake.operators import devices as dev
from sensorlake.schema import ANOMALY_SCHEMA, CURATED_SCHEMA, PARTITION_COLUMNS, RAW_SCHEMA
from sensorlake.session import run_dir, work_dir
from sensorlake.sources import landing as land
from sensorlake.sources import tables as tbl


OUTCOME_SCHEMA = "dt string, hour string, objects bigint, raw_rows bigint, curated_rows bigint, anomaly_rows bigint, status string"


@dataclass(frozen=True)
class RunLayout:
    """Folders of one output root."""

    root: str

    @property
    def curated(self) -> str:
        return f"{self.root.rstrip('/')}/iot/curated"

    @property
    def anomalies(self) -> str:
        return f"{self.root.rstrip('/')}/iot/anomalies"

    @property
    def alerts(self) -> str:
        return f"{self.root.rstrip('/')}/iot/alerts"


def _in_range(start: str, end: str) -> F.Column:
    slot = F.concat(F.col("dt"), F.lit("T"), F.col("hour"))
    return (slot >= start) & (slot <= end)


def stage(df: DataFrame, path: str, schema) -> DataFrame:
    """Write a run's intermediate rows once and read them back (cuts the lineage).

    Staged rows are always read back whole, so they are not partitioned.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def stage_raw(spark: SparkSession, objects: DataFrame, start: str, end: str, staging: str) -> DataFrame:
    """Parse the range's objects once and keep the raw rows as a staging table."""
    listed = land.with_landing_hour(objects.where(~F.col("object_key").endswith("/")))
    in_range = listed.where((F.col("dt") != "") & _in_range(start, end)).select("object_key", "body")
    return stage(land.ingest_landing_objects(in_range), staging, RAW_SCHEMA)


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of steps that don't need each other, run at the same time; a failure is raised once all have ended."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        # Where Spark doesn't pin threads there is nothing to inherit, and the session itself comes back.
        running = [pool.submit(step if inherit is spark else inherit(step)) for step in steps]
    return [step.result() for step in running]


def run_hours(
    spark: SparkSession,
    objects: DataFrame,
    out_root: str,
    start: str,
    end: str,
    threshold: float = det.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Process every landing hour from ``start`` to ``end`` (``yyyy-MM-ddTHH``).

    Writes the curated and anomalies tables (partitioned by dt and hour) and
    one JSON alert per alerting hour under ``out_root``, and returns one row
    per hour: ``dt, hour, objects, raw_rows, curated_rows, anomaly_rows,
    status``. Hours that end with no rows or no anomalies are cleared in the
    tables they have nothing for; ``no_data`` and ``missing_columns`` hours
    are left untouched. A failed write raises.

    Every stage is first written to a fresh staging folder of this run (in
    the session's shared work folder) and read back from there, so the
    statistics, statuses and alerts see exactly this run's rows, never rows
    an earlier run left in the tables.
    """
    layout = RunLayout(out_root)
    staging = run_dir(spark, "run-staging")
    listed = land.list_landing_objects(objects, start, end)
    raw = stage_raw(spark, objects, start, end, f"{staging}/raw")

    curated = stage(cur.curate_readings(raw), f"{staging}/curated", CURATED_SCHEMA)
    anomalies = stage(det.detect_anomalies(curated, threshold), f"{staging}/anomalies", ANOMALY_SCHEMA)

    checks = cur.required_columns_check(raw)
    status = al.hour_status(spark, start, end, raw, checks, curated, anomalies, objects=listed)
    # One row per hour of the range: small enough to bring to the driver.
    outcome = status.collect()

    processed = [(r.dt, r.hour) for r in outcome if r.status in (al.ANOMALIES, al.NO_ROWS, al.NO_ANOMALIES)]
    together(
        spark,
        lambda: tbl.replace_hours(curated, layout.curated, processed),
        lambda: tbl.replace_hours(anomalies, layout.anomalies, processed, sort_by=("timestamp",)),
        lambda: write_alerts(al.alert_messages(al.alert_summaries(anomalies, threshold, layout.anomalies)), layout.alerts, processed),
    )

    return spark.createDataFrame(
        [(r.dt, r.hour, r.objects, r.raw_rows, r.curated_rows, r.anomaly_rows, r.status) for r in outcome],
        OUTCOME_SCHEMA,
    )


RUN_SCHEMA = "run_id string, dt string, hour string, started_at timestamp, finished_at timestamp, state string"


def catch_up_hours(spark: SparkSession, objects: DataFrame, runs: DataFrame, out_root: str, threshold: float = det.DEFAULT_THRESHOLD) -> DataFrame:
    """Run the hourly job for just the hours whose tables miss stored objects, and log these runs.

    ``runs`` is the log of earlier runs. Those of this one are added to the
    folder ``_runs`` under ``out_root``, as successful or, if the job raises, as
    failed; with them in ``runs`` the next catch-up skips the hours. Returns for
    each hour found when it was last processed, its objects and those missed, and
    what came of it. All other hours stay as they are.
    """
    work_dir(spark)
    started = datetime.now(timezone.utc)
    found = land.missed_hours(objects, runs).checkpoint()
    hours = [(r.dt, r.hour) for r in found.select("dt", "hour").collect()]  # at most 24 a day
    if not hours:
        return found.select("dt", "hour", "last_processed", "objects", "missed_objects", *(F.lit(0).cast("bigint").alias(c) for c in ("raw_rows", "curated_rows", "anomaly_rows")), F.lit("").alias("status"))
    wanted = land.with_landing_hour(objects).join(F.broadcast(found), ["dt", "hour"], "left_semi").select(*objects.columns)
    first, last = (f"{dt}T{hour}" for dt, hour in (min(hours), max(hours)))
    state = "failed"
    try:
        outcome = run_hours(spark, wanted, out_root, first, last, threshold)
        state = "success"
    finally:
        finished = datetime.now(timezone.utc)
        log = [(uuid.uuid4().hex, dt, hour, started, finished, state) for dt, hour in hours]
        spark.createDataFrame(log, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/_runs")
    return found.join(F.broadcast(outcome.drop("objects")), ["dt", "hour"]).select(
        "dt", "hour", "last_processed", "objects", "missed_objects", "raw_rows", "curated_rows", "anomaly_rows", "status")


def write_alerts(messages: DataFrame, root: str, processed: Iterable[tuple[str, str]] = ()) -> None:
    """One JSON message per alerting hour; a processed hour that no longer alerts loses its earlier message."""
    work_dir(messages.sparkSession)
    tbl.replace_hours(messages.checkpoint(), root, processed, file_format="json")


def merge_anomalies(existing: DataFrame, new_anomalies: DataFrame, status: DataFrame) -> DataFrame:
    """The anomalies table after merging a new detection run.

    Hours with status ``anomalies`` take the new rows; ``no_rows`` and
    ``no_anomalies`` hours are emptied; every other hour keeps its stored rows.
    ``status`` has one row per hour, so it is broadcast.
    """
    replaced = status.where(F.col("status").isin(al.ANOMALIES, al.NO_ROWS, al.NO_ANOMALIES)).select("dt", "hour")
    filled = status.where(F.col("status") == al.ANOMALIES).select("dt", "hour")
    kept = existing.join(F.broadcast(replaced), list(PARTITION_COLUMNS), "left_anti")
    added = new_anomalies.join(F.broadcast(filled), list(PARTITION_COLUMNS), "left_semi")
    cols = [f.name for f in ANOMALY_SCHEMA.fields]
    return kept.select(*cols).unionByName(added.select(*cols))


def rerun_changes(existing: DataFrame, new_anomalies: DataFrame, status: DataFrame) -> DataFrame:
    """What merging a new detection run would change, per hour, device and metric.

    Only the hours that the merge replaces or clears are compared. ``change`` is
    ``added``, ``removed`` or ``kept``, by which side has rows.
    """
    keys = ["dt", "hour", "device_id", "metric"]
    replaced = status.where(F.col("status").isin(al.ANOMALIES, al.NO_ROWS, al.NO_ANOMALIES)).select("dt", "hour")
    sides = existing.select(*keys, F.lit(1).alias("stored"), F.lit(0).alias("new")).union(new_anomalies.select(*keys, F.lit(0), F.lit(1)))
    compared = sides.join(F.broadcast(replaced), list(PARTITION_COLUMNS), "left_semi").groupBy(*keys)
    counts = compared.agg(F.sum("stored").alias("stored_rows"), F.sum("new").alias("new_rows"))
    return counts.withColumn("change", F.when(F.col("stored_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("kept"))


def write_merge(
    spark: SparkSession, table_root: str, new_anomalies: DataFrame, status: DataFrame
) -> DataFrame:
    """Apply a detection run to an anomalies table in place, hour by hour.

    Only the affected partitions are touched: hours with new rows are
    replaced by dynamic overwrite, and emptied hours are cleared. Running it
    twice gives the same table.
    """
    work_dir(spark)
    status, new_anomalies = status.checkpoint(), new_anomalies.checkpoint()
    processed = status.where(F.col("status").isin(al.ANOMALIES, al.NO_ROWS, al.NO_ANOMALIES)).select("dt", "hour")
    filled = status.where(F.col("status") == al.ANOMALIES).select("dt", "hour")
    added = new_anomalies.join(F.broadcast(filled), list(PARTITION_COLUMNS), "left_semi")
    added = added.select(*[f.name for f in ANOMALY_SCHEMA.fields])
    tbl.replace_hours(added, table_root, [(r.dt, r.hour) for r in processed.collect()], sort_by=("timestamp",))
    return tbl.scan_anomalies(spark, table_root)


def repair_device_ids(curated: DataFrame, curated_root: str, anomalies_root: str, threshold: float = det.DEFAULT_THRESHOLD) -> DataFrame:
    """Merge devices that were split by the spelling of their ids, and rescore the hours in which they were.

    Writes the curated rows with repaired ids to ``curated_root``. In the
    anomalies table the rows of the affected device-hours are replaced; only the
    hours with such devices are read and written. ``curated`` is read several
    times, so it should be stored.

    Returns one row per affected device-hour: those of ``split_devices``, with
    the anomaly rows before (``old_anomaly_rows``) and after (``new_anomaly_rows``).
    """
    spark = curated.sparkSession
    work_dir(spark)
    keys = [*PARTITION_COLUMNS, "device_id"]
    split = dev.split_devices(curated).checkpoint()
    hours = [tuple(r) for r in split.select(*PARTITION_COLUMNS).distinct().collect()]  # 24 a day
    repaired = curated.withColumn("device_id", dev.repaired_id())
    tbl.write_partitioned(repaired, curated_root)

    new = det.detect_anomalies(repaired.join(split, keys, "left_semi"), threshold).checkpoint()
    old = tbl.scan_anomalies(spark, anomalies_root).where(F.concat(*PARTITION_COLUMNS).isin([dt + hour for dt, hour in hours]))
    old = old.withColumn("spelled", F.col("device_id")).withColumn("device_id", dev.repaired_id())
    before = old.join(split, keys, "left_semi").groupBy(*keys).agg(F.count("*").alias("old_anomaly_rows")).checkpoint()
    kept = old.join(split, keys, "left_anti").withColumn("device_id", F.col("spelled")).select(*new.columns)
    tbl.replace_hours(kept.union(new).checkpoint(), anomalies_root, hours, sort_by=("timestamp",))

    after = new.groupBy(*keys).agg(F.count("*").alias("new_anomaly_rows"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("old_anomaly_rows", "new_anomaly_rows")]
    return split.join(before, keys, "left").join(after, keys, "left").select(*split.columns, *counts)


# Reference SQL (DuckDB) for merging a fresh detection over ``readings`` into a
# ``stored_anomalies`` view, for the sample range of hours.
def _merge_sql() -> str:
    from sensorlake.operators.alerts import ALERT_REFERENCE_SQL
    from sensorlake.operators.detect import DETECT_ANOMALIES_SQL

    cols = ", ".join(f.name for f in ANOMALY_SCHEMA.fields)
    return f"""
WITH fresh AS ({DETECT_ANOMALIES_SQL}),
status AS ({ALERT_REFERENCE_SQL["hour_status"]})
SELECT {cols} FROM stored_anomalies s
WHERE NOT EXISTS (SELECT 1 FROM status t WHERE t.dt = s.dt AND t.hour = s.hour
                  AND t.status IN ('anomalies', 'no_rows', 'no_anomalies'))
UNION ALL
SELECT {cols} FROM fresh n
WHERE EXISTS (SELECT 1 FROM status t WHERE t.dt = n.dt AND t.hour = n.hour AND t.status = 'anomalies')
"""



MERGE_ANOMALIES_SQL = _merge_sql()
