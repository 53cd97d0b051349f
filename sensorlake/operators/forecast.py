"""Expected sensor levels for every hour of a day, from what earlier days taught.

Each sensor of a device follows a daily curve: a level, and one wave a day whose
height and time of day differ from device to device. The curve is fitted by
least squares to the device's readings, without faults, and drawn towards the
plain level where a device has few of them. All that the fit needs are sums, so
a device that sends a third of all readings costs no more than a few of them.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.detect import MAD_SCALE, group_statistics
from sensorlake.operators.median import approx_medians
from sensorlake.schema import METRICS

# Readings further from the device's median than so many deviations don't shape its curve.
FAULT_SCORE = 5.0
# How strongly the wave and the shift of the level are drawn to zero, in readings.
WAVE_PRIOR, SHIFT_PRIOR = 3.0, 1.0

CURVE_SCHEMA = "device_id string, metric string, level double, shift double, cosine double, sine double"


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def _determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
    return a[0] * (b[1] * c[2] - b[2] * c[1]) - a[1] * (b[0] * c[2] - b[2] * c[0]) + a[2] * (b[0] * c[1] - b[1] * c[0])


def daily_curves(curated: DataFrame) -> DataFrame:
    """The fitted curve of each device and metric: ``level``, ``shift``, ``cosine`` and ``sine``.

    Readings without a device and values that aren't finite teach nothing. A
    device without any finite value of a metric has the middle level of all
    devices there, or 0 if none has one.
    """
    rows = curated.where("device_id IS NOT NULL").select("device_id", "hour", *(_finite(F.col(m)).alias(m) for m in METRICS))
    levels = group_statistics(rows, ["device_id"], METRICS, approx_medians)
    entries = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(f"median_{m}").alias("level")) for m in METRICS))
    devices = levels.select("device_id", F.inline(entries))

    away = [F.when(F.abs(F.col(m) - F.col(f"median_{m}")) * MAD_SCALE <= FAULT_SCORE * F.col(f"mad_{m}"), F.col(m) - F.col(f"median_{m}")) for m in METRICS]
    away = F.array(*(F.struct(F.lit(m).alias("metric"), a.alias("away")) for m, a in zip(METRICS, away, strict=True)))
    hours = rows.join(levels, "device_id").select("device_id", "hour", F.inline(away)).where("away IS NOT NULL")
    hours = hours.groupBy("device_id", "metric", "hour").agg(F.count("*").alias("n"), F.sum("away").alias("away"))

    angle = F.col("hour").cast("int") * (2 * pi / 24)
    terms = {"one": F.lit(1.0), "cosine": F.cos(angle), "sine": F.sin(angle)}
    names = list(terms)
    products = [F.sum(F.col("n") * terms[a] * terms[b]).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    sums = hours.groupBy("device_id", "metric").agg(*products, *(F.sum(F.col("away") * t).alias(f"{a}_away") for a, t in terms.items()))

    prior = {"one": SHIFT_PRIOR, "cosine": WAVE_PRIOR, "sine": WAVE_PRIOR}
    matrix = [[F.col("_".join(sorted((a, b), key=names.index))) + (prior[a] if a == b else 0.0) for b in names] for a in names]
    right = [F.col(f"{a}_away") for a in names]
    whole = _determinant(*matrix)
    solved = [_determinant(*(right if i == j else matrix[j] for j in range(3))) / whole for i in range(3)]  # the matrix is symmetric
    fitted = sums.select("device_id", "metric", *(s.alias(a) for s, a in zip(solved, ("shift", "cosine", "sine"), strict=True)))

    middle = devices.groupBy("metric").agg(F.percentile_approx("level", 0.5).alias("middle"))  # a row per metric
    curve = [F.coalesce(_finite(F.col(c)), F.lit(0.0)).alias(c) for c in ("shift", "cosine", "sine")]
    return devices.join(F.broadcast(middle), "metric").join(fitted, ["device_id", "metric"], "left").select("device_id", "metric", F.coalesce("level", "middle", F.lit(0.0)).alias("level"), *curve)


def forecast_day(curves: DataFrame, dt: str) -> DataFrame:
    """The expected median of every device and metric in each hour of the day ``dt``."""
    hours = curves.withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
    angle = F.col("h") * (2 * pi / 24)
    expected = F.col("level") + F.col("shift") + F.col("cosine") * F.cos(angle) + F.col("sine") * F.sin(angle)
    return hours.select(F.lit(dt).alias("dt"), F.lpad(F.col("h").cast("string"), 2, "0").alias("hour"), "device_id", "metric", F.coalesce(_finite(expected), "level").alias("forecast"))
