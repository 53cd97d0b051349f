"""Scores of each reading against the same device's last 24 hours.

Scoring a landing hour by itself misses a device that drifts slowly; against a
day's readings the drift shows. Median and deviation are exact for every single
reading, so they come from a window that slides along the device's readings.

The time of a device is cut into slices, each with the 24 hours before it, and
every slice is scored by itself. So a device that sends a large share of all
readings is spread over tasks, and a task holds no more than 24 hours of one.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import rolling
from sensorlake.operators.detect import DEFAULT_THRESHOLD, MAD_SCALE, ZERO_MAD_SUBSTITUTE, is_flagged
from sensorlake.schema import METRICS

HOUR_MICROS = 3_600_000_000
WINDOW_HOURS = 24
# Longer slices repeat fewer readings as history, shorter ones spread a busy device further.
SLICE_HOURS = 12

# As for landing objects, executors need only PySpark and PyArrow.
cloudpickle.register_pickle_by_value(rolling)


def sliced(rows: DataFrame, window_hours: int, slice_hours: int) -> DataFrame:
    """Each reading in its own slice of time (``own``), and in the later slices whose windows reach back to it."""
    first = F.floor(F.col("timestamp_micros") / (slice_hours * HOUR_MICROS))
    last = F.floor((F.col("timestamp_micros") + window_hours * HOUR_MICROS - 1) / (slice_hours * HOUR_MICROS))
    rows = rows.withColumn("timestamp_micros", F.unix_micros("timestamp"))
    return rows.select("*", first.alias("first"), F.explode(F.sequence(first, last)).alias("slice")).withColumn("own", F.col("slice") == F.col("first")).drop("first")


def rolling_statistics(curated: DataFrame, window_hours: int = WINDOW_HOURS, slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Curated readings with ``n``, ``median_<m>`` and ``mad_<m>`` of the window that ends with each.

    The window of a reading at T has all readings of its device after T - 24 h
    and up to T, itself and others at T included. Readings without a time or a
    device are left out. The deviation is 1e-9 where it would be 0, and NaN
    where the median is not finite.
    """
    rows = curated.where("timestamp IS NOT NULL AND device_id IS NOT NULL").select("device_id", "timestamp", "dt", "hour", *METRICS)
    cut = sliced(rows, window_hours, slice_hours)
    # Windows take much time for few bytes, so small partitions are not merged: that is why their number is given.
    partitions = int(curated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = cut.repartition(partitions, "device_id", "slice").sortWithinPartitions("device_id", "slice", "timestamp_micros")
    figures = ["n", *(f"{figure}_{m}" for m in METRICS for figure in ("median", "mad"))]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema] + ["n bigint"] + [f"{name} double" for name in figures[1:]])
    run = rolling.score_windows(window_hours * HOUR_MICROS, ("device_id", "slice"), "timestamp", "own", METRICS, figures)
    scored = cut.mapInArrow(run, schema)
    return scored.withColumns({f"mad_{m}": F.when(F.col(f"mad_{m}") == 0, ZERO_MAD_SUBSTITUTE).otherwise(F.col(f"mad_{m}")) for m in METRICS})


def rolling_device_baseline(curated: DataFrame, threshold: float = DEFAULT_THRESHOLD, window_hours: int = WINDOW_HOURS, slice_hours: int = SLICE_HOURS) -> DataFrame:
    """One row per reading and sensor: its value, the window's figures, the robust z-score, and whether that is flagged."""
    scored = rolling_statistics(curated, window_hours, slice_hours)
    figures = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col("n"), F.col(f"median_{m}").alias("median"), F.col(f"mad_{m}").alias("mad")) for m in METRICS))
    z = F.lit(MAD_SCALE) * (F.col("value") - F.col("median")) / F.col("mad")
    return scored.select("timestamp", "device_id", "dt", "hour", F.inline(figures)).withColumn("robust_z", z).withColumn("flagged", is_flagged(F.col("robust_z"), threshold))
