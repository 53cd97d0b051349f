"""Sensor telemetry analytics on Spark.

Raw readings land in hourly folders as JSON Lines, JSON arrays, back-to-back
JSON objects or CSV, optionally gzipped, or arrive on a message stream. The
package turns them into a curated Parquet table, flags outlying sensor values
per device and landing hour with an exact median/MAD robust z-score, writes an
anomalies table and per-hour alerts, and answers reports over both tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so one landing hour and a multi-year backfill run the same plan.
"""

from sensorlake.schema import (
    ANOMALY_COLUMNS,
    CURATED_COLUMNS,
    METRICS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
)

__all__ = [
    "ANOMALY_COLUMNS",
    "CURATED_COLUMNS",
    "METRICS",
    "RAW_COLUMNS",
    "REQUIRED_COLUMNS",
]
