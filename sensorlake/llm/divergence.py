"""How far the word use of each source lies from that of the other sources of its language.

The counts of each term in each source form a matrix of sources by terms, most
of it empty. It is kept as a quadtree (K-squared tree, K = 2): a quadrant is
divided further only if it holds a count. To compare all pairs of sources, the
tree is walked for both at once. Where both have an empty quadrant, all terms in
it differ by the same amount, so their number gives the sum; only leaves with
counts are compared term by term.

The matrix is cut into tiles of some terms and sources, which tasks compare
independently, so no task holds more than a tile. All figures are whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import stored, text_bytes, text_or_empty

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Shares of terms are given in parts of a billion, with this many occurrences added to each.
PARTS = 1_000_000_000
ADDED = 5

# A task's counts before it hands them on, and the tiles of the matrix: together up to about 200 MB.
HELD_TERMS = 600_000
TILE_TERMS = 512
TILE_SOURCES = 128
LEAF = 8

# Letters and all bytes of characters beyond ASCII make up terms; everything else separates them.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else ord(" ") for c in range(256)).lower()
# Long texts are read in parts of this many bytes.
PART_BYTES = 1 << 20


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, part by part."""
    start = 0
    while start < len(text):
        end = start + PART_BYTES
        while end < len(text) and TERM_BYTES[text[end]] != ord(" "):
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, for each language and source, summed over many documents."""
    names = ["lang", "source", "term", "n", "docs"]
    kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        columns: list[list] = [[] for _ in names]
        for group, words in counts.items():
            for column, values in zip(columns, ([group[0]] * len(words), [group[1]] * len(words), words, words.values(), map(docs[group].__getitem__, words)), strict=True):
                column.extend(values)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            met = set()
            for words in terms(text.as_py()):
                counts[lang, source].update(words)
                met.update(words)
            docs[lang, source].update(met)
            if sum(map(len, docs.values())) >= HELD_TERMS:
                yield rows()
                counts.clear()
                docs.clear()
    yield rows()


class Quadtree:
    """A sparse matrix of sources by terms: which quadrants of each size hold counts, and the leaves that do."""

    def __init__(self, row: np.ndarray, column: np.ndarray, share: np.ndarray, absent: np.ndarray, columns: int):
        self.rows, self.columns, self.absent = len(absent), columns, absent
        side = LEAF
        while side < max(self.rows, columns):
            side *= 2
        held = np.zeros((side // LEAF, side // LEAF), bool)
        held[row // LEAF, column // LEAF] = True
        self.held = [held]  # from leaves to the root
        while len(held) > 1:
            held = held.reshape(len(held) // 2, 2, -1, 2).any(axis=(1, 3))
            self.held.append(held)
        # Leaf 0 stands for all empty ones of any source; see ``leaf``.
        self.number = np.cumsum(self.held[0]).reshape(self.held[0].shape) * self.held[0]
        self.leaves = np.zeros((self.number.max() + 1, LEAF, LEAF), np.int64)
        self.leaves[self.number[row // LEAF, column // LEAF], row % LEAF, column % LEAF] = share
        self.padded = np.zeros(-(-self.rows // LEAF) * LEAF, np.int64)  # sources up to the end of the last leaf
        self.padded[: self.rows] = absent

    def leaf(self, quadrant_row: np.ndarray, quadrant_column: np.ndarray) -> np.ndarray:
        """Shares in the given leaves; terms that a source lacks have its share of an absent term."""
        found = self.leaves[self.number[quadrant_row, quadrant_column]]
        return np.where(found > 0, found, self.padded.reshape(-1, LEAF)[quadrant_row][:, :, None])

    def differences(self) -> np.ndarray:
        """For each pair of rows the sum over all columns of how much their shares differ."""
        total = np.zeros((len(self.padded), len(self.padded)), np.int64)
        empty = np.zeros_like(total)  # columns that neither row has
        a = b = c = np.zeros(1, np.int64)
        for level in reversed(range(len(self.held))):
            side, held = LEAF << level, self.held[level]
            there = (a * side < self.rows) & (b * side < self.rows) & (c * side < self.columns)
            a, b, c = a[there], b[there], c[there]
            both_empty = ~held[a, c] & ~held[b, c]
            widths = np.zeros((len(held), len(held)), np.int64)
            np.add.at(widths, (a[both_empty], b[both_empty]), np.minimum(self.columns - c[both_empty] * side, side))
            for x, y in np.argwhere(widths):
                empty[x * side : (x + 1) * side, y * side : (y + 1) * side] += widths[x, y]
            a, b, c = a[~both_empty], b[~both_empty], c[~both_empty]
            if level:
                halves = np.indices((2, 2, 2)).reshape(3, -1)
                a, b, c = ((2 * q[:, None] + half).reshape(-1) for q, half in zip((a, b, c), halves, strict=True))
                upper = a <= b
                a, b, c = a[upper], b[upper], c[upper]
        sums = total.reshape(len(total) // LEAF, LEAF, -1, LEAF)
        for start in range(0, len(a), 1024):
            x, y, z = a[start : start + 1024], b[start : start + 1024], c[start : start + 1024]
            inside = z[:, None] * LEAF + np.arange(LEAF) < self.columns
            apart = np.abs(self.leaf(x, z)[:, :, None] - self.leaf(y, z)[:, None]) * inside[:, None, None]
            np.add.at(sums, (x, slice(None), y), apart.sum(axis=3))
        total += empty * np.abs(self.padded[:, None] - self.padded)
        return total[: self.rows, : self.rows]


def tile_differences(tile: pa.Table) -> pa.Table:
    """How much more all pairs of sources differ within a tile than if none of its terms occurred.

    A row without a term (-1) holds a source's share of absent terms.
    """
    source, term, share = (tile[c].to_numpy() for c in ("number", "term_id", "share"))
    heads = term < 0
    numbers, order = np.unique(source[heads], return_index=True)
    known, column, uses = np.unique(term[~heads], return_inverse=True, return_counts=True)
    place = np.empty(len(known), np.int64)
    place[np.argsort(-uses, kind="stable")] = np.arange(len(known))  # rare terms together, so that large quadrants are empty
    tree = Quadtree(np.searchsorted(numbers, source[~heads]), place[column], share[~heads], share[heads][order], len(known))
    found = tree.differences() - len(known) * np.abs(tree.absent[:, None] - tree.absent)
    a, b = np.triu_indices(len(numbers), 1)
    groups = tile["own"].to_numpy()[heads][order]
    # A tile of two groups of sources compares one group with the other.
    wanted = (groups[a] != groups[b]) | (groups.min() == groups.max())
    a, b = a[wanted], b[wanted]
    lang = pa.array([tile["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": numbers[a], "b": numbers[b], "value": found[a, b]})


def share(n: str, total: str) -> Column:
    """The share of a term in parts of a billion, at least one; exact, whatever the size of the counts."""
    return F.expr(f"1 + CASE WHEN {total} + {ADDED} * terms > 0 THEN (CAST({PARTS} AS DECIMAL(10, 0)) * CAST({n} + {ADDED} AS DECIMAL(20, 0))) div CAST({total} + {ADDED} * terms AS DECIMAL(20, 0)) ELSE 0 END")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, tile_terms: int = TILE_TERMS, tile_sources: int = TILE_SOURCES) -> DataFrame:
    """Compare the word use of the sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings
    and other columns are ignored. A term is a run of letters and characters
    beyond ASCII, with A to Z in lower case; those in at least
    ``least_documents`` documents of a language count.

    For each language and source, rows with ``part`` 'pair' rank the other
    sources by how far their word use lies from its own: ``value`` is the sum over
    all terms of the difference of their shares. Rows with ``part`` 'term' give
    the ``top_terms`` terms that the source uses more than its language does, by
    the difference. Without terms all differences are 0, and an empty table gives
    no rows.
    """
    docs = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"), text_bytes("text").alias("text"))
    counted = docs.mapInArrow(count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    # The tasks have summed their own counts, so these are dealt out before they are summed again.
    counted = counted.repartition("lang", "source", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = stored(counted, "counted-terms")
    columns = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    columns = stored(columns.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")), "kept-terms")
    cells = stored(counted.drop("docs").join(columns, ["lang", "term"]).withColumn("term", F.col("term").cast("string")), "term-counts")

    langs = columns.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    order = Window.partitionBy("lang")
    groups = groups.withColumn("number", F.row_number().over(order.orderBy("source")).cast("bigint") - 1).withColumn("sources", F.count("*").over(order))
    groups = stored(groups, "source-totals")

    cells = cells.join(groups, ["lang", "source"]).withColumn("share", share("n", "total"))
    last_tile = F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / tile_terms)
    heads = groups.select("lang", "number", "sources", F.lit(-1).cast("bigint").alias("term_id"), share("0", "total").alias("share"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_tile)).alias("tile"))
    tiled = cells.select("lang", "number", "sources", "term_id", "share", F.pmod(F.xxhash64("term_id"), last_tile + 1).alias("tile")).union(heads)
    own = F.floor(F.col("number") / tile_sources)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("sources") - 1) / tile_sources))).alias("other")
    tiled = tiled.select("*", own.alias("own"), other).select("lang", "tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "number", "term_id", "share")
    apart = tiled.groupBy("lang", "tile", "low", "high").applyInArrow(tile_differences, "lang string, a bigint, b bigint, value bigint")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = apart.toDF("lang", "number", "other", "value").union(apart.select("lang", "b", "a", "value"))
    names = groups.select("lang", "number", "source", "terms", share("0", "total").alias("absent"))
    others = names.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    value = (F.col("value") + F.col("terms") * F.abs(F.col("absent") - F.col("other_absent"))).alias("value")
    pairs = both.join(names, ["lang", "number"]).join(others, ["lang", "other"]).select("lang", "source", "item", value)

    more = cells.withColumn("value", F.col("share") - share("lang_n", "lang_total")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank)
    top = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.union(top)


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents, and the terms that set them apart."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
