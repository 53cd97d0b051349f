"""Robust z-score outlier detection per device and hour.

For each group (by default the landing hour and the device) and each sensor x:

    median   = exact median of x (mean of the two middle values for even n)
    mad      = exact median of |x - median|, replaced by 1e-9 when exactly 0
    robust_z = 0.6745 * (x - median) / mad
    flagged  = robust_z is not NaN and |robust_z| >= threshold (3.5)

This is the modified z-score of Iglewicz and Hoaglin. A reading can be
flagged on several sensors and then yields one anomaly row per sensor.

Plan shape: the group statistics are aggregations (``operators.median``), not
window functions over the rows. A window would gather every row of a group into
one task, and one device (a gateway, say) can send a large share of all
readings. The statistics are stored and then joined back to the rows, so that
adaptive execution broadcasts them when they are small and otherwise splits the
rows of a busy device over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.median import Medians, exact_medians
from sensorlake.schema import ANOMALY_COLUMNS, GROUP_KEYS, METRICS

DEFAULT_THRESHOLD = 3.5

# Scale that makes the MAD of normal data comparable to a standard deviation.
MAD_SCALE = 0.6745

# The MAD used when the exact MAD is zero (a flat series).
ZERO_MAD_SUBSTITUTE = 1e-9


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def group_statistics(
    rows: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = METRICS,
    medians: Medians = exact_medians,
) -> DataFrame:
    """One row per group with ``n``, ``median_<m>`` and ``mad_<m>`` of each metric.

    Rows with a null key belong to no group. ``medians`` finds the medians:
    ``exact_medians``, or ``approx_medians`` in a single pass.
    """
    keys = list(keys)
    rows = _non_null_keys(rows, keys)
    middle = medians(rows, keys, metrics).withColumnsRenamed({m: f"median_{m}" for m in metrics})
    away = [F.abs(F.col(m) - F.col(f"median_{m}")).alias(m) for m in metrics]
    mads = medians(rows.join(middle, keys).select(*keys, *away), keys, metrics)
    mad = [F.when(F.col(m) == 0, ZERO_MAD_SUBSTITUTE).otherwise(F.col(m)).alias(f"mad_{m}") for m in metrics]
    return middle.join(mads.drop("n"), keys).select(*keys, "n", *(f"median_{m}" for m in metrics), *mad).checkpoint()


def device_hour_baselines(
    curated: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = METRICS,
    medians: Medians = exact_medians,
) -> DataFrame:
    """One row per group and metric: ``n``, ``median`` and ``mad``."""
    stats = group_statistics(curated, keys, metrics, medians)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"median_{m}").alias("median"),
                F.col(f"mad_{m}").alias("mad"),
            )
            for m in metrics
        ]
    )
    return stats.select(*keys, "n", F.inline(entries)).select(*keys, "metric", "n", "median", "mad")


def _score(rows: DataFrame, stats: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Rows with ``median_<m>``, ``mad_<m>`` and ``z_<m>`` for each metric (wide form).

    One join of the rows with the per-group statistics (a row per group).
    """
    scored = _non_null_keys(rows, keys).join(stats.drop("n"), list(keys), "inner")
    for m in metrics:
        z = (F.lit(MAD_SCALE) * (F.col(m) - F.col(f"median_{m}"))) / F.col(f"mad_{m}")
        scored = scored.withColumn(f"z_{m}", z)
    return scored


def score_readings(
    curated: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = METRICS,
    medians: Medians = exact_medians,
) -> DataFrame:
    """Every scored row once, with ``median_<m>``, ``mad_<m>`` and ``z_<m>`` columns."""
    stats = group_statistics(curated, keys, metrics, medians)
    return _score(curated, stats, list(keys), metrics)


def _unpivot(scored: DataFrame, metrics: Sequence[str], value_col: bool) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    *([F.col(m).alias("value")] if value_col else []),
                    F.col(f"median_{m}").alias("median"),
                    F.col(f"mad_{m}").alias("mad"),
                    F.col(f"z_{m}").alias("robust_z"),
                )
                for m in metrics
            ]
        )
    )


def robust_scores(
    curated: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = METRICS,
    medians: Medians = exact_medians,
) -> DataFrame:
    """The signed score of every reading on every metric, flagged or not."""
    scored = score_readings(curated, keys, metrics, medians)
    return scored.select(
        "timestamp", "device_id", "dt", "hour", _unpivot(scored, metrics, value_col=True)
    ).select("timestamp", "device_id", "dt", "hour", "metric", "value", "median", "mad", "robust_z")


def is_flagged(z: Column, threshold: float) -> Column:
    """Two-sided, inclusive test; a NaN score (e.g. from infinities) is never flagged."""
    return ~F.isnan(z) & (F.abs(z) >= F.lit(float(threshold)))


def any_flagged(threshold: float = DEFAULT_THRESHOLD, metrics: Sequence[str] = METRICS) -> Column:
    """True when any metric's score of a wide scored row passes the threshold."""
    cond = None
    for m in metrics:
        f = is_flagged(F.col(f"z_{m}"), threshold)
        cond = f if cond is None else cond | f
    return cond


def detect_anomalies(
    curated: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = GROUP_KEYS,
    metrics: Sequence[str] = METRICS,
    medians: Medians = exact_medians,
) -> DataFrame:
    """The anomalies table: one row per (reading, offending metric).

    ``keys`` default to the landing hour and device. Columns follow the
    anomalies table; ``dt``/``hour`` are the group's hour columns.
    """
    scored = score_readings(curated, keys, metrics, medians)
    return (
        scored.where(any_flagged(threshold, metrics))
        .select("timestamp", "device_id", *metrics, "dt", "hour", _unpivot(scored, metrics, value_col=False))
        .where(is_flagged(F.col("robust_z"), threshold))
        .select(*ANOMALY_COLUMNS)
    )


def detect_by_event_hour(typed_with_event_hour: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Detection grouped by the event-time hour instead of the landing hour.

    Input: curated rows with ``event_dt``/``event_hour`` (see
    ``event_hour_partition``). Rows with a null timestamp are left out; the
    output's ``dt``/``hour`` hold the event day and hour.
    """
    rows = typed_with_event_hour.drop("dt", "hour").withColumnsRenamed(
        {"event_dt": "dt", "event_hour": "hour"}
    )
    return detect_anomalies(rows, threshold)


def flagged_readings(curated: DataFrame, threshold: float = DEFAULT_THRESHOLD, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Every reading flagged on any sensor once, with its ``pattern``: the sensors that deviate and their direction.

    A pattern reads like ``sensor_a+ sensor_c-``; it tells a spike of one sensor
    from a surge of all.
    """
    scored = score_readings(curated, metrics=metrics).where(any_flagged(threshold, metrics))
    sides = [F.when(is_flagged(F.col(f"z_{m}"), threshold), F.concat(F.lit(m), F.when(F.col(f"z_{m}") > 0, "+").otherwise("-"))) for m in metrics]
    return scored.select("timestamp", "device_id", "location", "dt", "hour", F.concat_ws(" ", *sides).alias("pattern"))


def fault_patterns(curated: DataFrame, threshold: float = DEFAULT_THRESHOLD, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Flagged readings per landing day and pattern, and their devices; each reading counts once."""
    devices = flagged_readings(curated, threshold, metrics).groupBy("dt", "pattern", "device_id").agg(F.count("*").alias("n"))
    return devices.groupBy("dt", "pattern").agg(F.sum("n").alias("readings"), F.count("*").alias("devices"))


def threshold_sweep(
    curated: DataFrame,
    thresholds: Sequence[float] = (3.0, 3.5, 4.0, 5.0, 6.0, 8.0),
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Anomaly rows per metric at each threshold, in one pass over the scores.

    One aggregation without keys counts every (threshold, metric) pair on the
    wide scored rows (map-side partial counts, one row out); that row is then
    turned into one row per pair, so every pair appears, with 0 where nothing
    is flagged.
    """
    scored = score_readings(curated, metrics=metrics)
    pairs = [(float(t), m) for t in thresholds for m in metrics]
    counts = scored.agg(
        *[F.count_if(is_flagged(F.col(f"z_{m}"), t)).alias(f"c{i}") for i, (t, m) in enumerate(pairs)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("threshold"), F.lit(m).alias("metric"), F.col(f"c{i}").alias("anomaly_count"))
            for i, (t, m) in enumerate(pairs)
        ]
    )
    return counts.select(F.inline(rows)).select("threshold", "metric", F.col("anomaly_count").cast("long"))


def _median_of_sorted(lst: str, n: str) -> str:
    # Mean of the two middle values of a sorted list (1-based indexing).
    return f"(({lst})[({n} + 1) // 2] + ({lst})[{n} // 2 + 1]) / 2"


def _scored_sql(curated_sql: str, keys: str = "dt, hour, device_id", where: str = "device_id IS NOT NULL") -> str:
    """CTEs ending in ``unpivoted``: every scored reading and metric with value, median, mad, robust_z."""
    med = ",\n  ".join(
        _median_of_sorted(f"list_sort(list({m}))", "count(*)") + f" AS median_{m}" for m in METRICS
    )
    mad = ",\n  ".join(
        f"CASE WHEN {_median_of_sorted(f'list_sort(list(abs({m} - median_{m})))', 'count(*)')} = 0 THEN 1e-9 "
        f"ELSE {_median_of_sorted(f'list_sort(list(abs({m} - median_{m})))', 'count(*)')} END AS mad_{m}"
        for m in METRICS
    )
    unions = "\nUNION ALL\n".join(
        f"SELECT timestamp, device_id, sensor_a, sensor_b, sensor_c, '{m}' AS metric, {m} AS value, n, "
        f"median_{m} AS median, mad_{m} AS mad, 0.6745 * ({m} - median_{m}) / mad_{m} AS robust_z, dt, hour "
        "FROM scored"
        for m in METRICS
    )
    return f"""
WITH curated AS ({curated_sql}),
rows AS (SELECT * FROM curated WHERE {where}),
med AS (SELECT {keys}, count(*) AS n,
  {med}
  FROM rows GROUP BY {keys}),
with_med AS (SELECT * FROM rows JOIN med USING ({keys})),
mads AS (SELECT {keys},
  {mad}
  FROM with_med GROUP BY {keys}),
scored AS (SELECT * FROM with_med JOIN mads USING ({keys})),
unpivoted AS ({unions})
"""


def _detect_sql(curated_sql: str, keys: str = "dt, hour, device_id", where: str = "device_id IS NOT NULL") -> str:
    return _scored_sql(curated_sql, keys, where) + (
        "SELECT timestamp, device_id, sensor_a, sensor_b, sensor_c, metric, median, mad, robust_z, dt, hour "
        "FROM unpivoted WHERE NOT isnan(robust_z) AND abs(robust_z) >= {threshold}"
    )


def _curated_sql() -> str:
    from sensorlake.operators.curate import CURATED_READINGS_SQL

    return CURATED_READINGS_SQL


# Reference SQL (DuckDB) for the anomalies derived from a ``readings`` view.
DETECT_ANOMALIES_SQL = _detect_sql(_curated_sql()).replace("{threshold}", "3.5")

# Reference SQL (DuckDB) for the other detection queries over a ``readings`` view.
DEVICE_HOUR_BASELINES_SQL = _scored_sql(_curated_sql()) + (
    "SELECT DISTINCT dt, hour, device_id, metric, n, median, mad FROM unpivoted"
)

ROBUST_SCORES_SQL = _scored_sql(_curated_sql()) + (
    "SELECT timestamp, device_id, dt, hour, metric, value, median, mad, robust_z FROM unpivoted"
)

THRESHOLD_SWEEP_SQL = _scored_sql(_curated_sql()) + """,
grid AS (SELECT t AS threshold, m AS metric
         FROM (VALUES (3.0), (3.5), (4.0), (5.0), (6.0), (8.0)) a(t),
              (VALUES ('sensor_a'), ('sensor_b'), ('sensor_c')) b(m))
SELECT g.threshold, g.metric,
       (SELECT count(*) FROM unpivoted u WHERE u.metric = g.metric AND NOT isnan(u.robust_z)
          AND abs(u.robust_z) >= g.threshold) AS anomaly_count
FROM grid g
"""

DETECT_BY_EVENT_HOUR_SQL = _detect_sql(
    "SELECT timestamp, device_id, sensor_a, sensor_b, sensor_c, location, "
    f"strftime(timestamp, '%Y-%m-%d') AS dt, strftime(timestamp, '%H') AS hour FROM ({_curated_sql()})",
    where="device_id IS NOT NULL AND timestamp IS NOT NULL",
).replace("{threshold}", "3.5")
