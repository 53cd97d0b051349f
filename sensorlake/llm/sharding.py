"""A uniform shuffle of all rows into shards of exact size.

Rows start in cells. How many rows each cell sends to each shard is drawn from
the multivariate hypergeometric distribution, which is how a uniform shuffle
of everything would have dealt them. Each cell then permutes its own rows and
hands them out by these counts, and each shard permutes what it received. The
result is a uniformly random order with shard sizes that are at most one apart,
although no row was ever compared with rows of another cell.
"""

from __future__ import annotations

from math import isqrt, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.common import free_names, stored, text_or_empty

SHARDS = 16
SEED = 7


def hypergeometric(draw: np.random.Generator, wanted: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn from ``wanted`` and ``others``, are wanted ones.

    Each probability follows from the one before it by a ratio, so numbers of
    any size work. Values over 12 deviations from the mean are left out: their
    chance is below the rounding of the sum.
    """
    total = wanted + others
    low, high = max(0, taken - others), min(wanted, taken)
    if low == high:
        return low
    mean = taken * (wanted / total)
    reach = 12 * sqrt(mean * (others / total) * ((total - taken) / (total - 1))) + 30
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    ratios = (wanted - k) / (k + 1) * ((taken - k) / (others - taken + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(np.log(ratios))))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return min(high, low + int(np.searchsorted(chances, draw.random() * chances[-1], side="right")))


def communication_matrix(cell_rows: list[int], shards: int = SHARDS, seed: int = SEED) -> np.ndarray:
    """Rows that each cell sends to each shard; shard sizes are at most one apart."""
    total = sum(cell_rows)
    left = np.full(shards, total // shards)
    left[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(cell_rows), shards), np.int64)
    for cell, rows in enumerate(cell_rows):
        others = int(left.sum())
        for shard, room in enumerate(left.tolist()):
            others -= room
            matrix[cell, shard] = sent = hypergeometric(draw, room, others, rows)
            rows -= sent
        left -= matrix[cell]
    return matrix


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place within its shard, without gaps.

    ``keys`` tell rows apart; they may be null and may repeat, in which case
    equal rows take their places in any order. Columns named shard or slot are
    replaced. The number of cells is about the root of the number of rows, so a
    cell has about as many rows, and the matrix as many lines. ``rows`` is read
    twice and should be narrow.
    """
    rows = rows.drop("shard", "slot")
    cell, ends, place, stretch, within, before = free_names(rows, "cell", "ends", "place", "stretch", "within", "before")
    cells = max(1, isqrt(rows.count()))

    def draw(step: int):
        return F.xxhash64(F.lit(seed), F.lit(step), *keys)

    # Equal keys would share a cell, so those are dealt out by a running number per input task.
    placed = stored(rows.withColumn(cell, F.pmod(F.xxhash64(draw(0), F.monotonically_increasing_id()), F.lit(cells)).cast("int")), "cells")
    counts = dict(placed.groupBy(cell).count().collect())  # one small row per cell
    matrix = communication_matrix([counts.get(c, 0) for c in range(cells)], shards, seed)
    until = rows.sparkSession.createDataFrame([(c, row) for c, row in enumerate(np.cumsum(matrix, axis=1).tolist())], f"{cell} int, {ends} array<bigint>")

    sent = placed.withColumn(place, F.row_number().over(Window.partitionBy(cell).orderBy(draw(1), *keys))).join(F.broadcast(until), cell)
    sent = sent.withColumn("shard", F.size(F.filter(ends, lambda end: end < F.col(place))))
    # A shard is put in order of a fresh draw, one stretch of the draws at a time.
    sent = stored(sent.drop(cell, place, ends).withColumn(stretch, F.pmod(draw(2), F.lit(cells)).cast("int")), "shards")
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1))
    stretches = sent.groupBy("shard", stretch).count().select("shard", stretch, F.coalesce(earlier, F.lit(0)).alias(before))
    numbered = sent.withColumn(within, F.row_number().over(Window.partitionBy("shard", stretch).orderBy(draw(3), *keys)))
    return numbered.join(stretches, ["shard", stretch]).withColumn("slot", F.col(before) + F.col(within) - 1).drop(stretch, within, before)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (one for its end) and a checksum of its text."""
    text = text_or_empty("text")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
