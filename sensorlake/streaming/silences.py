"""Devices that stop sending: every silence on the message stream, while it lasts and after.

What is kept are stretches: times within which a device never paused for longer
than allowed. The silences lie between them. Stretches of two batches merge into
those of both, in any order, so neither late messages nor the division into
batches change the result. A batch first reduces its messages to one row per
device and quarter of an hour, so a busy device costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.sources.tables import folder_exists
from sensorlake.streaming.jobs import run_batches

# The longest pause that is no silence, in microseconds.
LONGEST_PAUSE = 15 * 60 * 1_000_000
# The key of messages that name no device.
NO_DEVICE = "unknown"

STRETCH_SCHEMA = "device_id string, first bigint, last bigint"


def stretches_of(messages: DataFrame) -> DataFrame:
    """First and last arrival per key and span of time, in microseconds; no silence fits into a span."""
    seen = messages.where("arrival_time IS NOT NULL").select(F.col("partition_key").alias("device_id"), F.unix_micros("arrival_time").alias("at"))
    spans = seen.groupBy("device_id", F.expr(f"at div {LONGEST_PAUSE}").alias("span"))
    return spans.agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("span")


def merge_stretches(stretches: DataFrame) -> DataFrame:
    """Join the stretches of a device that no silence parts."""
    before = Window.partitionBy("device_id").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.withColumn("starts", F.coalesce(F.col("first") - reached > LONGEST_PAUSE, F.lit(True)).cast("int"))
    numbered = starts.withColumn("stretch", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")


def silences(stretches: DataFrame) -> DataFrame:
    """Silences between merged stretches: ``device_id``, ``silent_from`` and ``silent_until``.

    The end is null while a device is silent, which it is once any message has
    arrived more than the longest pause after its last.
    """
    latest = stretches.agg(F.max("last").alias("latest"))  # one row
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    parted = stretches.where(F.col("device_id") != NO_DEVICE).withColumn("next", following).join(F.broadcast(latest))
    silent = parted.where(F.col("next").isNotNull() | (F.col("latest") - F.col("last") > LONGEST_PAUSE))
    return silent.select("device_id", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"))


def watch_silences(messages: DataFrame, state_root: str, checkpoint: str) -> None:
    """Follow a message stream until it is drained; ``read_silences`` tells the silences after every batch.

    A batch merges its stretches into those of the batch before. The two take
    turns in two folders, so a batch that is retried starts from the same state,
    and the state takes no more room as the stream runs than the silences do.
    """
    spark = messages.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        stretches = stretches_of(batch)
        if batch_id:
            stretches = stretches.union(spark.read.schema(STRETCH_SCHEMA).parquet(_folder(state_root, batch_id - 1)))
        merge_stretches(stretches).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_folder(state_root, batch_id))

    run_batches(messages, checkpoint, process)


def _folder(state_root: str, batch_id: int) -> str:
    return f"{state_root.rstrip('/')}/{'odd' if batch_id % 2 else 'even'}"


def read_silences(spark: SparkSession, state_root: str) -> DataFrame:
    """All silences up to the last finished batch of ``watch_silences``; none before the first."""
    finished = {}
    for folder in (_folder(state_root, 0), _folder(state_root, 1)):
        if folder_exists(spark, f"{folder}/_SUCCESS"):
            state = spark.read.schema(f"{STRETCH_SCHEMA}, batch_id int").parquet(folder)
            finished[state.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]] = state.drop("batch_id")
    return silences(finished[max(finished)] if finished else spark.createDataFrame([], STRETCH_SCHEMA))


# Reference SQL (DuckDB) over a ``messages`` view.
STREAM_SILENCES_SQL = """
SELECT device_id, silent_from, silent_until
FROM (
    SELECT partition_key AS device_id, arrival_time AS silent_from,
           lead(arrival_time) OVER (PARTITION BY partition_key ORDER BY arrival_time) AS silent_until,
           max(arrival_time) OVER () AS latest
    FROM messages
)
WHERE device_id <> 'unknown' AND coalesce(silent_until, latest) - silent_from > INTERVAL 15 MINUTE
"""
