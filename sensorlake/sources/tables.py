"""The curated and anomalies tables: partitioned Parquet folders and catalog entries.

Both tables are partitioned by ``dt`` (yyyy-MM-dd) and ``hour`` (HH), held
as text. Writes replace whole hours: dynamic partition overwrite replaces
the hours present in the output and leaves every other hour alone; hours a
run processed but that came out empty are cleared explicitly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schema import ANOMALY_SCHEMA, CURATED_SCHEMA, PARTITION_COLUMNS

CURATED_TABLE = "iot_curated"
ANOMALIES_TABLE = "iot_anomalies"

CURATED_COMMENT = "Curated sensor readings: typed, rows missing a sensor dropped"
ANOMALIES_COMMENT = "Anomalous sensor readings with robust z-score statistics"

COLUMN_COMMENTS = {
    "timestamp": "Event time of the reading (UTC)",
    "device_id": "Device identifier",
    "sensor_a": "Sensor A (temperature)",
    "sensor_b": "Sensor B (humidity)",
    "sensor_c": "Sensor C (pressure)",
    "location": "Location reported with the reading",
    "metric": "Sensor whose value was flagged",
    "median": "Group median of the metric",
    "mad": "Group median absolute deviation of the metric",
    "robust_z": "Signed robust z-score",
    "dt": "Landing day (yyyy-MM-dd)",
    "hour": "Landing hour (HH)",
}


def scan_table(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Read a dt/hour-partitioned Parquet folder with a fixed schema.

    The explicit schema keeps ``dt`` and ``hour`` as text ("05", not 5).
    Bounds on ``dt`` are inclusive and prune partitions at planning time.
    """
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    if since is not None:
        df = df.where(F.col("dt") >= since)
    if until is not None:
        df = df.where(F.col("dt") <= until)
    return df


def scan_curated(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    return scan_table(spark, root, CURATED_SCHEMA, since, until)


def scan_anomalies(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    return scan_table(spark, root, ANOMALY_SCHEMA, since, until)


def write_partitioned(df: DataFrame, root: str, sort_by: Sequence[str] = (), file_format: str = "parquet") -> None:
    """Replace the hours present in ``df`` under ``root``; keep all other hours.

    Rows are rebalanced by (dt, hour) with adaptive execution, which splits a
    large hour into several files instead of funnelling it through one task.
    Failures propagate: a failed write fails the job.
    """
    out = df.hint("rebalance", *PARTITION_COLUMNS)
    if sort_by:
        out = out.sortWithinPartitions(*PARTITION_COLUMNS, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .format(file_format)
        .save(root)
    )


def replace_hours(df: DataFrame, root: str, processed: Iterable[tuple[str, str]], sort_by: Sequence[str] = (), file_format: str = "parquet") -> None:
    """Make the ``processed`` hours of a table hold exactly the rows of ``df``, and keep all other hours.

    ``df`` is read twice, so it should be stored. A processed hour without rows
    is emptied if the table has a folder for it. Only the folders of processed
    hours are looked up, so the cost doesn't grow with the table.
    """
    filled = {(r.dt, r.hour) for r in df.select(*PARTITION_COLUMNS).distinct().collect()}  # 24 a day
    write_partitioned(df, root, sort_by, file_format)
    emptied = [hour for hour in sorted(set(processed) - filled) if folder_exists(df.sparkSession, hour_folder(root, *hour))]
    clear_hours(df.sparkSession, root, emptied, df.schema, file_format)


def switch_hours(df: DataFrame, table: str, location: str, processed: Iterable[tuple[str, str]], sort_by: Sequence[str] = ()) -> None:
    """Like ``replace_hours`` for a table of the catalog, but a reader never sees half of an hour.

    The new rows are written to a fresh folder under ``location``, and only then
    is each hour's partition pointed there, in one step. The files that it had
    before stay, so queries that are already running finish with them.
    """
    spark = df.sparkSession
    fresh = f"{location.rstrip('/')}/_version={uuid.uuid4().hex[:12]}"
    filled = {(r.dt, r.hour) for r in df.select(*PARTITION_COLUMNS).distinct().collect()}  # 24 a day
    write_partitioned(df, fresh, sort_by)
    data = [f for f in df.schema.fields if f.name not in PARTITION_COLUMNS]
    spark.createDataFrame([], T.StructType(data)).write.parquet(f"{fresh}/empty")
    for dt, hour in sorted(filled | set(processed)):
        folder = hour_folder(fresh, dt, hour) if (dt, hour) in filled else f"{fresh}/empty"
        partition = f"PARTITION (dt='{dt}', hour='{hour}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")


def hour_folder(root: str, dt: str, hour: str) -> str:
    return f"{root.rstrip('/')}/dt={dt}/hour={hour}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def clear_hours(spark: SparkSession, root: str, hours: Iterable[tuple[str, str]], schema: T.StructType, file_format: str = "parquet") -> None:
    """Empty the given (dt, hour) partitions of a table written by this package.

    Each hour's folder is overwritten with an empty result of the table's data
    schema, so a rerun that finds nothing leaves no stale rows behind. The
    list is one entry per processed hour (24 per day).
    """
    data_schema = T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
    empty = spark.createDataFrame([], data_schema)
    for dt, hour in hours:
        empty.write.mode("overwrite").format(file_format).save(hour_folder(root, dt, hour))


def _ddl_columns(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        if f.name in PARTITION_COLUMNS:
            continue
        comment = COLUMN_COMMENTS.get(f.name, "").replace("'", "")
        cols.append(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{comment}'")
    for p in PARTITION_COLUMNS:
        cols.append(f"`{p}` string COMMENT '{COLUMN_COMMENTS[p]}'")
    return ",\n  ".join(cols)


def create_database(spark: SparkSession, name: str, location: str, comment: str = "Sensor telemetry analytics") -> None:
    """Create the database if absent, with a comment and location, and select it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` COMMENT '{comment}' LOCATION '{location}'")
    spark.sql(f"USE `{name}`")


def create_partitioned_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, comment: str
) -> None:
    """Create an external Parquet table partitioned by dt and hour, if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (\n  {_ddl_columns(schema)}\n) USING parquet "
        f"PARTITIONED BY (dt, hour) COMMENT '{comment}' LOCATION '{location}'"
    )


def create_curated_table(spark: SparkSession, location: str, name: str = CURATED_TABLE) -> None:
    create_partitioned_table(spark, name, CURATED_SCHEMA, location, CURATED_COMMENT)


def create_anomalies_table(spark: SparkSession, location: str, name: str = ANOMALIES_TABLE) -> None:
    create_partitioned_table(spark, name, ANOMALY_SCHEMA, location, ANOMALIES_COMMENT)


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder found in storage."""
    spark.sql(f"MSCK REPAIR TABLE {table}")


def add_partition(spark: SparkSession, table: str, dt: str, hour: str) -> None:
    """Register one partition, if not yet registered."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (dt='{dt}', hour='{hour}')")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """The table's columns as it describes itself, partition columns last.

    Columns: table_name, position (from 1), column_name, data_type, is_partition.
    """
    t = spark.catalog.getTable(table) if "." not in table else None
    cols = spark.catalog.listColumns(table)
    name = t.name if t is not None else table.split(".")[-1]
    data = [c for c in cols if not c.isPartition]
    parts = [c for c in cols if c.isPartition]
    rows = [(name, i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(data + parts)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_partition boolean"
    )


def show_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Registered partitions of a table, as ``dt=yyyy-MM-dd/hour=HH`` text."""
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        F.lit(table.split(".")[-1]).alias("table_name"), F.col("partition")
    )


# Reference SQL (DuckDB) over ``readings`` and ``stored_anomalies`` views.
def _reference_sql() -> dict[str, str]:
    from sensorlake.operators.curate import CURATED_READINGS_SQL

    columns = []
    for table, schema in ((CURATED_TABLE, CURATED_SCHEMA), (ANOMALIES_TABLE, ANOMALY_SCHEMA)):
        data = [f for f in schema.fields if f.name not in PARTITION_COLUMNS]
        for i, f in enumerate(data + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS]):
            is_part = "TRUE" if f.name in PARTITION_COLUMNS else "FALSE"
            columns.append(f"('{table}', {i + 1}, '{f.name}', '{f.dataType.simpleString()}', {is_part})")
    return {
        "register_tables": "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, is_partition "
        "FROM (VALUES " + ", ".join(columns) + ") t(table_name, position, column_name, data_type, is_partition)",
        "show_table_partitions": f"WITH curated AS ({CURATED_READINGS_SQL}) "
        "SELECT DISTINCT 'iot_curated' AS table_name, 'dt=' || dt || '/hour=' || hour AS partition FROM curated "
        "UNION SELECT DISTINCT 'iot_anomalies', 'dt=' || dt || '/hour=' || hour FROM stored_anomalies",
        "add_partition": "SELECT * FROM stored_anomalies WHERE dt = '2024-03-06' AND hour = '05'",
    }


TABLE_REFERENCE_SQL = _reference_sql()
