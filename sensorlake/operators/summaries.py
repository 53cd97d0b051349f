"""Distinct devices and sensor quantiles for any range of days, from small summaries of each landing hour.

A summary holds mergeable sketches, about 60 KB an hour. So a long range is
answered without reading its readings again, and a rerun hour replaces its own
summary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.schema import METRICS, PARTITION_COLUMNS

# Distinct counts are off by about 0.8 % (2 to the power of this many registers), quantiles by at most 0.5 % of the ranks.
DEVICE_REGISTERS = 14
QUANTILE_SIZE = 800
QUANTILES = {"approx_p05": 0.05, "approx_median": 0.5, "approx_p95": 0.95}


def hour_summaries(curated: DataFrame) -> DataFrame:
    """One row per landing hour: the number of readings, a sketch of its devices, and one of each sensor's values."""
    sensors = [F.kll_sketch_agg_double(m, F.lit(QUANTILE_SIZE)).alias(m) for m in METRICS]
    return curated.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n"), F.hll_sketch_agg("device_id", DEVICE_REGISTERS).alias("devices"), *sensors)


def day_range_figures(summaries: DataFrame) -> DataFrame:
    """Figures of every range of days that have readings, from their hours' summaries alone.

    ``n`` is exact; the others are estimates. For each first day the later days
    are merged one after another, so each range costs one merge.
    """
    merged = [F.sum("n").alias("n"), F.hll_union_agg("devices").alias("devices"), *(F.kll_merge_agg_double(m).alias(m) for m in METRICS)]
    days = summaries.groupBy("dt").agg(*merged)
    ranges = days.select(F.col("dt").alias("first_dt")).join(days, F.col("first_dt") <= F.col("dt"))  # a row per day
    so_far = Window.partitionBy("first_dt").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.select(
        "first_dt", F.col("dt").alias("last_dt"), F.sum("n").over(so_far).alias("n"), F.hll_union_agg("devices").over(so_far).alias("devices"),
        *(F.kll_merge_agg_double(m).over(so_far).alias(m) for m in METRICS))
    figures = [F.struct(F.lit(m).alias("metric"), *(F.kll_sketch_get_quantile_double(m, F.lit(q)).alias(name) for name, q in QUANTILES.items())) for m in METRICS]
    return ranges.select("first_dt", "last_dt", "n", F.hll_sketch_estimate("devices").alias("approx_devices"), F.inline(F.array(*figures))).select(
        "first_dt", "last_dt", "metric", "n", "approx_devices", *QUANTILES)
