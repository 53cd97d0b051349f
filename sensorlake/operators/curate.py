"""From raw text readings to the curated table, and quality checks on the way.

Raw rows hold the six reading fields as text plus the landing ``dt``/``hour``
(the folder the record landed in), its ``source_file`` and ``fields``, the
keys the record carried. Curation types the values, keeps the landing hour,
and drops a row when any sensor is missing. It never deduplicates: repeated
readings are kept, as the downstream statistics expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parsing import hour_start, parse_sensor, parse_timestamp, utc_day, utc_hour
from sensorlake.schema import CURATED_COLUMNS, METRICS, PARTITION_COLUMNS, REQUIRED_COLUMNS


def typed_readings(raw: DataFrame) -> DataFrame:
    """Type every raw row without dropping any.

    Sensors become doubles (null when unparsable or NaN; infinities stay),
    the timestamp a UTC instant (null when unparsable). Device, location and
    the landing partition are copied unchanged, so case and spaces matter.
    """
    return raw.select(
        parse_timestamp("timestamp").alias("timestamp"),
        F.col("device_id"),
        *[parse_sensor(m).alias(m) for m in METRICS],
        F.col("location"),
        F.col("dt"),
        F.col("hour"),
    )


def required_columns_check(raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Per landing hour, the required columns that no row of the hour carries.

    A column counts as present when it is in some row's ``fields`` list, even
    if its value is null there. Output: ``dt, hour, missing, ok``, one row per
    hour present in the input. This is a partial aggregation: each task
    reduces its rows to one row per hour before the (tiny) shuffle.
    """
    seen = raw.groupBy(*PARTITION_COLUMNS).agg(
        *[F.bool_or(F.array_contains("fields", c)).alias(f"has_{c}") for c in required]
    )
    missing = F.filter(
        F.array(*[F.when(~F.col(f"has_{c}"), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return seen.select(
        "dt",
        "hour",
        missing.alias("missing"),
        (F.size(missing) == 0).alias("ok"),
    )


def complete_hours(raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The ``(dt, hour)`` pairs whose rows carry every required column somewhere.

    One row per landing hour: 24 per day of data, so it is small enough to
    broadcast to every task for any realistic date range.
    """
    return required_columns_check(raw, required).where("ok").select(*PARTITION_COLUMNS)


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep rows whose three sensors are all present (null and NaN are missing)."""
    cond = None
    for m in METRICS:
        ok = F.col(m).isNotNull() & ~F.isnan(m)
        cond = ok if cond is None else cond & ok
    return typed.where(cond)


def curate_readings(raw: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The curated table: typed rows with all three sensors, landing dt/hour kept.

    An hour in which some required column is absent from every record yields
    no rows at all (it fails validation; see ``required_columns_check``).
    """
    typed = drop_incomplete(typed_readings(raw))
    good_hours = F.broadcast(complete_hours(raw, required))
    return typed.join(good_hours, list(PARTITION_COLUMNS), "left_semi").select(*CURATED_COLUMNS)


def event_hour_partition(typed: DataFrame) -> DataFrame:
    """Add ``event_dt``/``event_hour``: the UTC day and hour of the event time.

    For input that has no landing folder. Both are null when the timestamp is.
    """
    floored = F.date_trunc("hour", "timestamp")
    return typed.withColumn("event_dt", utc_day(floored)).withColumn("event_hour", utc_hour(floored))


def late_readings_by_hour(curated: DataFrame) -> DataFrame:
    """Per landing hour: rows, and how many carry an event time outside it."""
    start = hour_start("dt", "hour")
    end = start + F.expr("INTERVAL 1 HOUR")
    ts = F.col("timestamp")
    return curated.groupBy("dt", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts < start).alias("late"),
        F.count_if(ts >= end).alias("early"),
        F.count_if(ts.isNull()).alias("null_timestamp"),
    )


def duplicate_readings_by_hour(raw: DataFrame) -> DataFrame:
    """Per landing hour: raw rows, distinct readings and repeats.

    Two rows are the same reading when their six field texts are equal
    (nulls equal), whatever file they came from. Counted in two partial
    aggregations: distinct readings per hour, then their multiplicities.
    """
    fields = ["timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location"]
    per_reading = raw.groupBy("dt", "hour", *fields).agg(F.count(F.lit(1)).alias("copies"))
    return per_reading.groupBy("dt", "hour").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_readings"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
    )


def quality_by_hour(df: DataFrame) -> DataFrame:
    """Per (dt, hour): records, distinct devices and null count of each sensor."""
    return df.groupBy("dt", "hour").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("device_id").alias("unique_devices"),
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in METRICS],
    )


def data_quality_raw(raw: DataFrame) -> DataFrame:
    """Quality of uncleaned typed readings, every landing hour."""
    return quality_by_hour(typed_readings(raw))


# Reference SQL (DuckDB) for the typed and curated readings, over a view
# named ``readings``. Used to test the Spark plans above.
_SENSOR_SQL = """CASE
      WHEN regexp_full_match(trim({c}, ' \t'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(trim({c}, ' \t') AS DOUBLE)
      WHEN regexp_full_match(lower(trim({c}, ' \t')), '[+-]?(inf|infinity)')
        THEN CASE WHEN starts_with(trim({c}, ' \t'), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
    END"""

TYPED_READINGS_SQL = f"""
SELECT
  CASE WHEN regexp_full_match(timestamp,
         '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
       THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN timestamp
                          ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  END AS timestamp,
  device_id,
  {_SENSOR_SQL.format(c='sensor_a')} AS sensor_a,
  {_SENSOR_SQL.format(c='sensor_b')} AS sensor_b,
  {_SENSOR_SQL.format(c='sensor_c')} AS sensor_c,
  location, dt, hour
FROM readings
"""

CURATED_READINGS_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL}),
good_hours AS (
  SELECT dt, hour FROM readings GROUP BY dt, hour
  HAVING bool_or(list_contains(fields, 'timestamp')) AND bool_or(list_contains(fields, 'device_id'))
     AND bool_or(list_contains(fields, 'sensor_a')) AND bool_or(list_contains(fields, 'sensor_b'))
     AND bool_or(list_contains(fields, 'sensor_c'))
)
SELECT t.timestamp, t.device_id, t.sensor_a, t.sensor_b, t.sensor_c, t.location, t.dt, t.hour
FROM typed t SEMI JOIN good_hours g ON t.dt = g.dt AND t.hour = g.hour
WHERE t.sensor_a IS NOT NULL AND NOT isnan(t.sensor_a)
  AND t.sensor_b IS NOT NULL AND NOT isnan(t.sensor_b)
  AND t.sensor_c IS NOT NULL AND NOT isnan(t.sensor_c)
"""

REQUIRED_COLUMNS_CHECK_SQL = """
WITH seen AS (
  SELECT dt, hour,
         bool_or(list_contains(fields, 'timestamp')) AS has_timestamp,
         bool_or(list_contains(fields, 'device_id')) AS has_device_id,
         bool_or(list_contains(fields, 'sensor_a')) AS has_sensor_a,
         bool_or(list_contains(fields, 'sensor_b')) AS has_sensor_b,
         bool_or(list_contains(fields, 'sensor_c')) AS has_sensor_c
  FROM readings GROUP BY dt, hour
)
SELECT dt, hour,
       list_filter([CASE WHEN NOT has_timestamp THEN 'timestamp' END, CASE WHEN NOT has_device_id THEN 'device_id' END,
                    CASE WHEN NOT has_sensor_a THEN 'sensor_a' END, CASE WHEN NOT has_sensor_b THEN 'sensor_b' END,
                    CASE WHEN NOT has_sensor_c THEN 'sensor_c' END], lambda x: x IS NOT NULL) AS missing,
       has_timestamp AND has_device_id AND has_sensor_a AND has_sensor_b AND has_sensor_c AS ok
FROM seen
"""

LATE_READINGS_BY_HOUR_SQL = f"""
WITH curated AS ({CURATED_READINGS_SQL}),
c AS (SELECT *, CAST(dt || ' ' || hour || ':00:00' AS TIMESTAMP) AS hs FROM curated)
SELECT dt, hour, count(*) AS rows,
       count(*) FILTER (WHERE timestamp < hs) AS late,
       count(*) FILTER (WHERE timestamp >= hs + INTERVAL 1 HOUR) AS early,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp
FROM c GROUP BY dt, hour
"""

DUPLICATE_READINGS_BY_HOUR_SQL = """
WITH per AS (
  SELECT dt, hour, count(*) AS copies FROM readings
  GROUP BY dt, hour, timestamp, device_id, sensor_a, sensor_b, sensor_c, location
)
SELECT dt, hour, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_readings,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated
FROM per GROUP BY dt, hour
"""

DATA_QUALITY_RAW_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL})
SELECT dt, hour, count(*) AS total_records, count(DISTINCT device_id) AS unique_devices,
       count(*) FILTER (WHERE sensor_a IS NULL OR isnan(sensor_a)) AS null_sensor_a,
       count(*) FILTER (WHERE sensor_b IS NULL OR isnan(sensor_b)) AS null_sensor_b,
       count(*) FILTER (WHERE sensor_c IS NULL OR isnan(sensor_c)) AS null_sensor_c
FROM typed GROUP BY dt, hour
"""

EVENT_HOUR_PARTITION_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL})
SELECT *, strftime(timestamp, '%Y-%m-%d') AS event_dt, strftime(timestamp, '%H') AS event_hour FROM typed
"""
