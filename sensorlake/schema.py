"""Column names and Spark schemas of the raw, curated and anomalies tables."""

from pyspark.sql import types as T

# The three numeric channels: temperature, humidity and pressure.
METRICS = ("sensor_a", "sensor_b", "sensor_c")

# The six fields of a reading as it travels on the wire.
READING_FIELDS = ("timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location")

# Columns an hour must carry somewhere for it to be processed (location is optional).
REQUIRED_COLUMNS = ("timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c")

# Scoring group: the landing hour and the device.
GROUP_KEYS = ("dt", "hour", "device_id")

PARTITION_COLUMNS = ("dt", "hour")

RAW_COLUMNS = READING_FIELDS + ("dt", "hour", "source_file", "fields")

CURATED_COLUMNS = READING_FIELDS + ("dt", "hour")

ANOMALY_COLUMNS = (
    "timestamp",
    "device_id",
    "sensor_a",
    "sensor_b",
    "sensor_c",
    "metric",
    "median",
    "mad",
    "robust_z",
    "dt",
    "hour",
)

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in READING_FIELDS]
    + [
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

CURATED_DATA_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("sensor_a", T.DoubleType()),
        T.StructField("sensor_b", T.DoubleType()),
        T.StructField("sensor_c", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)

ANOMALY_DATA_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("sensor_a", T.DoubleType()),
        T.StructField("sensor_b", T.DoubleType()),
        T.StructField("sensor_c", T.DoubleType()),
        T.StructField("metric", T.StringType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mad", T.DoubleType()),
        T.StructField("robust_z", T.DoubleType()),
    ]
)

_PARTITION_FIELDS = [T.StructField("dt", T.StringType()), T.StructField("hour", T.StringType())]

CURATED_SCHEMA = T.StructType(CURATED_DATA_SCHEMA.fields + _PARTITION_FIELDS)
ANOMALY_SCHEMA = T.StructType(ANOMALY_DATA_SCHEMA.fields + _PARTITION_FIELDS)

LANDING_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)
