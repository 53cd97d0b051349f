"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles, so texts with few differences have fingerprints that differ in few
bits. All pairs of fingerprints within the allowed distance are found with a
binary trie that is joined with itself: pairs of nodes are followed down
together, differing bits add up, and a pair is dropped as soon as it exceeds
the distance.

The trie is spread over the cluster by bands of bits. Two fingerprints within
d bits agree in full on at least one of d + 1 bands, so it is enough to join
the fingerprints that share a band. A band that very many fingerprints share
is divided by bands of the remaining bits, by the same argument.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import stored, text_bytes
from sensorlake.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints sharing a band, above which the band is divided further.
LARGE_BAND = 20_000
# Node pairs that one step of the trie join handles at once.
FRONTIER = 250_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS, block: int = 50_000) -> int:
    """Fingerprint of a text: words separated by ASCII white space, A-Z in lower case.

    A text with fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, block):
        part = words[start : min(start + block, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(words)))), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``simhash`` (long, the 64 bits) to every row. Null texts count as empty."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch], np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.withColumn("simhash", hashed.asNondeterministic()(text_bytes(text)))


def trie_pairs(band: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values of the same band that differ in at most ``distance`` bits.

    Rows are sorted by band and value, without repeats. A trie node is then a
    range of rows that agree on their leading bits, and its children meet where
    the next bit turns from 0 to 1.
    """

    @cache
    def ones_before(depth: int) -> np.ndarray:
        bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
        return np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))

    starts = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1])))
    ends = np.append(starts[1:], len(band))
    stack = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        same = a == b
        single = (a_end - a == 1) & (b_end - b == 1)
        leaf = single & ~same
        x, y = a[leaf], b[leaf]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a) or depth == BITS:
            continue
        ones = ones_before(depth)
        a_mid = a_end - (ones[a_end] - ones[a])
        b_mid = b_end - (ones[b_end] - ones[b])
        other = a != b  # a node paired with itself needs its two children paired only once
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other],
        ], axis=1)
        full = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        stack.append((depth + 1, children[:, full]))


def _spanning(x: np.ndarray, y: np.ndarray, leader: dict[int, int]) -> Iterator[tuple[int, int]]:
    """The pairs that join two groups of rows not joined before; ``leader`` keeps the groups."""

    def top(i: int) -> int:
        while (up := leader.get(i, i)) != i:
            leader[i] = leader.get(up, up)
            i = up
        return i

    for i, j in zip(x.tolist(), y.tolist(), strict=True):
        a, b = top(i), top(j)
        if a != b:
            leader[max(a, b)] = min(a, b)
            yield i, j


def _whole_bands(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no band is divided between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        band = batch.column("band").to_numpy()
        if held and sum(map(len, held)) >= rows and band[0] != band[-1]:
            new = int(np.argmax(band != band[0]))
            yield pa.Table.from_batches([*held, batch.slice(0, new)])
            held, batch = [], batch.slice(new)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _band_links(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_bands(b for b in batches if b.num_rows):
            node = table.column("node").to_numpy()
            found, leader = [], {}
            for x, y in trie_pairs(table.column("band").to_numpy(), table.column("value").to_numpy().view(np.uint64), distance):
                found += _spanning(x, y, leader)
            if found:
                x, y = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(node[x]), pa.array(node[y])], ["a", "b"])

    return links


def near_links(nodes: DataFrame, distance: int = MAX_DISTANCE, large_band: int = LARGE_BAND) -> DataFrame:
    """Links (a, b) that connect all nodes whose values are within ``distance`` bits.

    ``nodes`` has ``node`` and ``value`` (long), each value once. Links that
    join nothing new within a band are left out; what can be reached is the same.
    """
    bands = distance + 1
    width = BITS // bands
    part = (BITS - width) // bands

    def bits(start: int, length: int) -> str:
        return f"shiftrightunsigned(shiftleft(turned, {start}), {BITS - length})"

    # Each band in turn comes first, the others follow it.
    turned = ", ".join(f"struct({i} AS i, shiftleft(value, {i * width}) | if({i} = 0, 0L, shiftrightunsigned(value, {BITS - i * width})) AS turned)" for i in range(bands))
    banded = nodes.selectExpr("node", "value", f"inline(array({turned}))").withColumn("top", F.expr(bits(0, width)))
    large = banded.groupBy("i", "top").count().where(F.col("count") > large_band).select("i", "top", F.lit(True).alias("large"))
    # In a large band the bits outside it differ by as much, so they too agree on one of as many parts.
    parts = ", ".join(f"struct({j} AS j, {bits(width + j * part, part)} AS part)" for j in range(bands))
    divided = banded.join(large, ["i", "top"], "left").selectExpr("node", "value", "i", "top", f"inline(if(large, array({parts}), array(struct(-1 AS j, 0L AS part))))")
    keyed = divided.select(F.xxhash64("i", "top", "j", "part").alias("band"), "value", "node")
    in_order = keyed.repartition("band").sortWithinPartitions("band", F.col("value") < 0, "value")  # unsigned
    return in_order.mapInArrow(_band_links(distance), "a bigint, b bigint")


def _with_component(marked: DataFrame, node: str, distance: int) -> DataFrame:
    """Add ``component_id``, the smallest ``node`` in reach, to rows that have a ``simhash``."""
    # Equal texts share a fingerprint, so from here on a group of copies is one row.
    nodes = stored(marked.groupBy(F.col("simhash").alias("value")).agg(F.min(node).cast("bigint").alias("node")), "simhash")
    links = near_links(nodes.where("node IS NOT NULL"), distance)
    groups = nodes.join(connected_components(links), "node", "left").select(F.col("value").alias("simhash"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "simhash")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``simhash`` and
    ``component_id``, the smallest id that can be reached. A row without an id
    joins the group of its fingerprint; a group without any id has none. No
    rows give no rows.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash"), "simhash")
    return _with_component(marked, "doc_id", distance).select("doc_id", "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near copies: one row of each group stays, with all its columns.

    It is one with the smallest id; rows without an id come last. Rows are told
    apart by a number of their own, so repeated ids and missing ones lose no
    group and keep no copy.
    """
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    marked = stored(fingerprints(numbered, shingle_words, "doc.text").select(F.col("doc.doc_id").alias("doc_id"), "row", "simhash"), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = _with_component(marked, "row", distance).groupBy("component_id").agg(first.alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
