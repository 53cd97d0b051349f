"""Group medians that no task has to gather a group for.

Exact medians are found in at most two passes over the rows, whatever the size
of a group:

1. A sketch of each group gives its middle values themselves if the group is
   small, since the sketch is then off by less than one rank. For any other
   group it gives a narrow range of values that is certain to hold them.
2. For those other groups, rows below that range are only counted; values inside
   it are counted one by one, by (group, value). Both combine before the shuffle,
   so a group that holds a third of all rows sends no more than a few counts per
   task. The middle values then follow from a running sum.

The range holds about one value in 2,500 of a group. Its running sum spills to
disk if it must.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.session import work_dir

# The sketch is off by at most one rank in this many.
ACCURACY = 10_000

Medians = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def mean_of_middle(lo: Column, hi: Column) -> Column:
    """The mean of the two middle values, without overflow."""
    return F.when(lo == hi, lo).otherwise(F.lit(0.5) * lo + F.lit(0.5) * hi)


def approx_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str], accuracy: int = ACCURACY) -> DataFrame:
    """Like ``exact_medians``, but off by at most one rank in ``accuracy``, in a single pass."""
    work_dir(rows.sparkSession)
    middle = [F.percentile_approx(v, 0.5, accuracy).alias(v) for v in values]
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *middle).checkpoint()


def exact_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str], accuracy: int = ACCURACY, margin: float = 2.0) -> DataFrame:
    """``keys``, the number of rows ``n``, and the median of each value column under its own name.

    Keys and values must not be null. The searched range reaches ``margin``
    sketch errors to either side of the middle. A group whose middle still lies
    outside is searched again over all its values.
    """
    work_dir(rows.sparkSession)
    infinity = F.lit(float("inf"))
    ends = [max(0.0, 0.5 - margin / accuracy), min(1.0, 0.5 + margin / accuracy)]
    # The ranks between the ends are the two middle ones, if the group has fewer rows than half the accuracy.
    places = [ends[0], 0.5, 0.5 + 1 / accuracy, ends[1]]
    ranges = [F.percentile_approx(F.nanvl(F.col(v), infinity), places, accuracy).alias(f"range_{v}") for v in values]
    # Stored ranges, unlike ones still to be computed, let Spark split a busy group's rows in the join.
    sketched = rows.groupBy(*keys).agg(F.count("*").alias("n"), *ranges).checkpoint()
    known = F.col("n") < accuracy / 2
    for v in values:
        known &= F.col(f"range_{v}")[2] < infinity  # it may stand for NaN
    # Adding zero turns -0.0 into 0.0.
    small = sketched.where(known).select(*keys, "n", *((mean_of_middle(F.col(f"range_{v}")[1], F.col(f"range_{v}")[2]) + F.lit(0.0)).alias(v) for v in values))
    others = sketched.where(~known)
    if others.isEmpty():
        return small
    found = _middle_of_ranges(rows, others, keys, values).checkpoint()
    lost = " OR ".join(f"{v} IS NULL" for v in values)
    missed = found.where(lost)
    if missed.isEmpty():
        return small.union(found)
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    again = missed.select(*keys, "n", *(everything.alias(f"range_{v}") for v in values))
    return small.union(found.where(f"NOT ({lost})")).union(_middle_of_ranges(rows, again, keys, values)).checkpoint()


def _middle_of_ranges(rows: DataFrame, ranges: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The medians of the groups in ``ranges``; null where the range does not hold the middle."""

    def placed(v: str) -> Column:
        low, high = F.element_at(f"range_{v}", 1), F.element_at(f"range_{v}", -1)
        high = F.when(high == float("inf"), float("nan")).otherwise(high)  # NaN sorts after infinity
        inside = F.when((F.col(v) >= low) & (F.col(v) <= high), F.col(v))
        return F.struct(F.lit(v).alias("name"), inside.alias("value"), (F.col(v) <= high).alias("counts"))

    searched = rows.select(*keys, *values).join(ranges, list(keys))
    searched = searched.select(*keys, "n", F.inline(F.array(*map(placed, values)))).where("counts")
    # Everything below the range shares the value null, which sorts first.
    counted = searched.groupBy(*keys, "n", "name", "value").agg(F.count("*").alias("count")).repartition(*keys)
    order = Window.partitionBy(*keys, "n", "name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumn("upto", F.sum("count").over(order)).withColumn("from", F.col("upto") - F.col("count"))

    def ranked(v: str, rank: str) -> Column:
        return F.max(F.when((F.col("name") == v) & F.expr(f"from < {rank} AND {rank} <= upto"), F.col("value")))

    middle = [mean_of_middle(ranked(v, "(n + 1) div 2"), ranked(v, "n div 2 + 1")).alias(v) for v in values]
    return counted.groupBy(*keys, "n").agg(*middle)
