"""What single devices did over time: faults with a start and an end, and moves between locations.

A device's history is first summarized per UTC hour, and only the summaries are
put in order per device. So the rows of a busy device are spread over tasks, and
what one task orders grows with the hours, not with the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.functions.parsing import utc_day

HOUR_MICROS = 3_600_000_000


def anomaly_incidents(anomalies: DataFrame) -> DataFrame:
    """Anomaly rows of each device grouped into incidents; more than an hour without any ends one.

    Rows within one UTC hour are never further apart, so they share an incident.
    Rows without a timestamp are left out. ``max_abs_robust_z`` ignores NaN.
    """
    size = F.abs("robust_z")
    hours = (
        anomalies.where("timestamp IS NOT NULL")
        .groupBy("device_id", F.date_trunc("hour", "timestamp").alias("slot"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("rows"),
            F.collect_set("metric").alias("metrics"),
            F.max(F.when(~F.isnan(size), size)).alias("size"),
        )
    )
    return _with_incident(hours).groupBy("device_id", "incident").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("rows").alias("anomaly_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("metrics")))).alias("metrics"),
        F.max("size").alias("max_abs_robust_z"),
    ).drop("incident")


def _with_incident(hours: DataFrame) -> DataFrame:
    """Number the incidents of each device, given the ``first`` and ``last`` time in each hour (``slot``) that has any."""
    order = Window.partitionBy("device_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    return hours.withColumn("starts", F.when(gap > HOUR_MICROS, 1).otherwise(0)).withColumn("incident", F.sum("starts").over(order))


def incident_causes(flagged: DataFrame) -> DataFrame:
    """Share of each fault pattern in every incident, from flagged readings (``operators.detect.flagged_readings``).

    Readings within an hour share an incident, so they are counted by hour and
    pattern, and only these counts are put in order.
    """
    slots = flagged.where("timestamp IS NOT NULL").groupBy("device_id", F.date_trunc("hour", "timestamp").alias("slot"), "pattern")
    counts = slots.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("readings"))
    hours = counts.groupBy("device_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct("pattern", "readings")).alias("causes"))
    parts = _with_incident(hours).select("device_id", "incident", "first", "last", F.inline("causes"))
    causes = parts.groupBy("device_id", "incident", "pattern").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"))
    whole = Window.partitionBy("device_id", "incident")
    return causes.select(
        "device_id", F.min("first").over(whole).alias("started_at"), F.max("last").over(whole).alias("ended_at"), "pattern", "readings",
        (F.col("readings") / F.sum("readings").over(whole)).alias("share"))


def _located(curated: DataFrame) -> DataFrame:
    """Where each device was and when, without repeats."""
    return curated.where("timestamp IS NOT NULL AND device_id IS NOT NULL AND location IS NOT NULL").select("device_id", "timestamp", "location").distinct()


def location_moves(curated: DataFrame) -> DataFrame:
    """Every reading whose location differs from that of the device's previous one.

    Columns: device_id, moved_at, old_location, new_location. Readings of equal
    time are ordered by location.
    """
    seen = _located(curated).withColumn("slot", F.date_trunc("hour", "timestamp"))
    within = Window.partitionBy("device_id", "slot").orderBy("timestamp", "location")
    inside = seen.select("device_id", F.col("timestamp").alias("moved_at"), F.lag("location").over(within).alias("old_location"), F.col("location").alias("new_location"))
    place = F.struct("timestamp", "location")
    hours = seen.groupBy("device_id", "slot").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    before = F.lag("last.location").over(Window.partitionBy("device_id").orderBy("slot"))
    between = hours.select("device_id", F.col("first.timestamp"), before, F.col("first.location"))
    return inside.union(between).where("old_location != new_location")


def device_location_changes(curated: DataFrame, moves: DataFrame) -> DataFrame:
    """Per device and UTC day of its readings: distinct locations, moves, and the first and last of these."""
    days = _located(curated).groupBy("device_id", utc_day("timestamp").alias("event_dt")).agg(F.count_distinct("location").alias("locations"))
    moved = moves.groupBy("device_id", utc_day("moved_at").alias("event_dt")).agg(
        F.count("*").alias("moves"), F.min("moved_at").alias("first_moved_at"), F.max("moved_at").alias("last_moved_at")
    )
    return days.join(moved, ["device_id", "event_dt"], "left").select(
        "device_id", "event_dt", "locations", F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"), "first_moved_at", "last_moved_at"
    )


def site_outages(flagged: DataFrame, least_devices: int = 3, down_micros: int = HOUR_MICROS) -> DataFrame:
    """Times at which ``least_devices`` or more devices of a location are down at once.

    A flagged reading marks its device as down at its location for an hour, both
    ends included. The marks of a device are merged into stretches, and starts and
    ends of all stretches of a location are counted up and down in order of time:
    an outage lasts as long as the count stays high enough. Only changes of a
    device's state take part in that, not readings.
    """
    marks = flagged.where("timestamp IS NOT NULL AND location IS NOT NULL").select("location", "device_id", F.unix_micros("timestamp").alias("at"))
    marks = marks.groupBy("location", "device_id", F.floor(F.col("at") / down_micros).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("location", "device_id").orderBy("slot")
    marks = marks.withColumn("apart", F.col("first") - F.lag("last").over(order) > down_micros)
    marks = marks.withColumn("stretch", F.sum(F.when(F.col("apart"), 1).otherwise(0)).over(order))
    down = marks.groupBy("location", "device_id", "stretch").agg(F.min("first").alias("start"), (F.max("last") + down_micros).alias("end"))

    # At one instant starts count before ends, since both belong to their stretch.
    changes = down.select("location", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("location", "at", "change").agg(F.sum("change").alias("by"))
    time = Window.partitionBy("location").orderBy("at", F.desc("change"))
    counted = changes.withColumn("devices", F.sum("by").over(time)).withColumn("before", F.col("devices") - F.col("by"))
    begins = (F.col("devices") >= least_devices) & (F.col("before") < least_devices)
    counted = counted.withColumn("outage", F.sum(F.when(begins, 1).otherwise(0)).over(time)).where(F.greatest("devices", "before") >= least_devices)
    outages = counted.groupBy("location", "outage").agg(F.min("at").alias("from"), F.max("at").alias("until"), F.max("devices").alias("peak_devices"))

    # Stretches that overlap an outage, found by the hours that both touch.
    def hours(start: str, end: str):
        return F.explode(F.sequence(F.floor(F.col(start) / down_micros), F.floor(F.col(end) / down_micros))).alias("slot")

    touched = outages.select("location", "outage", "from", "until", hours("from", "until")).join(down.select("location", "device_id", "start", "end", hours("start", "end")), ["location", "slot"])
    devices = touched.where("start <= until AND end >= from").groupBy("location", "outage").agg(F.count_distinct("device_id").alias("devices"))
    return outages.join(devices, ["location", "outage"]).select(
        "location", F.timestamp_micros("from").alias("started_at"), F.timestamp_micros("until").alias("ended_at"), "peak_devices", "devices")


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repaired_id(device_id: str = "device_id") -> Column:
    """A device id without outer spaces and tabs, A-Z in lower case; accents and inner spaces stay."""
    return F.translate(F.btrim(device_id, F.lit(" \t")), UPPER, LOWER)


def split_devices(curated: DataFrame) -> DataFrame:
    """Device-hours in which some reading spells the id of its device differently from ``repaired_id``.

    ``device_id`` is the repaired id, ``renamed`` counts the readings whose id
    differs from it, and ``spellings`` the ids found. Readings without an id are left out.
    """
    spelled = curated.where("device_id IS NOT NULL").groupBy("dt", "hour", "device_id").agg(F.count("*").alias("n"))
    groups = spelled.withColumn("repaired", repaired_id()).groupBy("dt", "hour", "repaired")
    renamed = F.coalesce(F.sum(F.when(F.col("device_id") != F.col("repaired"), F.col("n"))), F.lit(0)).alias("renamed")
    found = groups.agg(F.sum("n").alias("readings"), renamed, F.count("*").alias("spellings"))
    return found.where("renamed > 0").withColumnRenamed("repaired", "device_id")
