"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and
deviation. From these alone follows an upper bound of the inner product of two
vectors, and so a lower bound of their distance: the means multiply, and the
deviations add at most their product. Coarse segments rule out most
candidates, finer ones more, and only the survivors are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 256
NEIGHBOURS = 5
# Candidates that one task holds at a time, at most so many and so many components, and queries compared with them at once.
CHUNK_ROWS = 100_000
CHUNK_COMPONENTS = 16_000_000
QUERY_BLOCK = 64
# Chunks at least, so that a small table still uses the whole cluster.
LEAST_CHUNKS = 32
SEGMENTS = (4, 16)


def quantized(vector: str, scale: int = SCALE):
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, whole)


def segment_statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Per segment, the sum over the root of its length, and the norm of what deviates from its mean.

    The dot product of two vectors is at most that of the first plus that of the second parts.
    """
    edges = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    lengths = np.diff(np.append(edges, vectors.shape[1]))
    sums = np.add.reduceat(vectors, edges, axis=1)
    squares = np.add.reduceat(vectors * vectors, edges, axis=1)
    return sums / np.sqrt(lengths), np.sqrt(np.maximum(0, squares - sums * sums / lengths))


def compact(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers as doubles where all products of two such vectors stay exact, and else as they are."""
    exact = vectors.astype(np.float64)
    return exact if np.linalg.norm(exact, axis=1).max(initial=0) < 2**26 else vectors


class Chunk:
    """Candidates in the order of their ids, with the statistics of their segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], compact(vectors[order])
        self.levels = [segment_statistics(self.vectors.astype(np.float64, copy=False), n) for n in SEGMENTS]
        self.norm = np.linalg.norm(self.vectors.astype(np.float64, copy=False), axis=1).max(initial=0)

    def products(self, queries: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Inner products of all queries with the candidates at some places."""
        vectors = self.vectors if len(places) == len(self.ids) else self.vectors[places]
        if queries.dtype != vectors.dtype:
            queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        return queries @ vectors.T


def best_in_chunk(chunk: Chunk, query_ids: np.ndarray, queries: np.ndarray, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best candidates of a chunk for each query: query ids, candidate ids and scores.

    All values are whole numbers. A query's own row, the one with its id, is no
    candidate. Queries are taken in blocks; candidates that no query of a block
    needs are left out, and the others are scored with one matrix product. So a
    block takes as much memory however few candidates can be ruled out.
    """
    for start in range(0, len(queries), QUERY_BLOCK):
        asked_ids, asked = query_ids[start : start + QUERY_BLOCK], compact(queries[start : start + QUERY_BLOCK])
        precise = asked.astype(np.float64, copy=False)
        slack = 1e-9 * chunk.norm * np.linalg.norm(precise, axis=1) + 1e-6  # covers rounding of the bounds
        near, reached = np.arange(len(chunk.ids)), None
        for segments, (means, spreads) in zip(SEGMENTS, chunk.levels, strict=True):
            asked_means, asked_spreads = segment_statistics(precise, segments)
            bound = asked_means @ means[near].T + asked_spreads @ spreads[near].T + slack[:, None]
            bound[asked_ids[:, None] == chunk.ids[near]] = -np.inf
            if reached is None:
                # The scores of the most promising candidates set what others must reach.
                count = min(k, len(near))
                first = np.argpartition(-bound, count - 1, axis=1)[:, :count]
                scores = np.einsum("qd,qkd->qk", precise, chunk.vectors[first].astype(np.float64, copy=False)) - slack[:, None]
                reached = np.where(np.isneginf(np.take_along_axis(bound, first, axis=1)), -np.inf, scores).min(axis=1)
            near = near[(bound >= reached[:, None]).any(axis=0)]
        scores = chunk.products(asked, near)
        own = asked_ids[:, None] == chunk.ids[near]
        scores[own] = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
        last = max(0, len(near) - k)
        q, c = np.nonzero((scores >= np.partition(scores, last, axis=1)[:, last, None]) & ~own)
        found = scores[q, c].astype(np.int64)
        order = np.lexsort((c, -found, q))
        q, c, found = q[order], c[order], found[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield asked_ids[q[top]], chunk.ids[near[c[top]]], found[top]


def _search(k: int):
    """Each chunk's candidates come first and are held; its queries follow and stream past them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, chunk = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(n).to_numpy() for n in ("chunk", "size")], axis=1)
            asks = batch.column("is_query").to_numpy(zero_copy_only=False)
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *change], [*change, batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                part_ids = part.column("vec_id").to_numpy()
                part_vectors = part.column("vector").flatten().to_numpy().reshape(len(part_ids), -1)
                if (key := tuple(keys[start])) != group:
                    group, held, chunk = key, [], None
                if not asks[start]:
                    held.append((part_ids, part_vectors))
                    continue
                if held:
                    chunk, held = Chunk(*(np.concatenate(x) for x in zip(*held, strict=True))), []
                if chunk is None:
                    continue
                for query, candidate, score in best_in_chunk(chunk, part_ids, part_vectors, k):
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(candidate), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query, k: int = NEIGHBOURS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long, or null: takes no
    part); ``is_query`` is a condition on them. Every row is a candidate for all
    queries but those with its own id, and only vectors of equal length are
    compared. Ties go to the smaller id; a query without candidates has no rows.

    Candidates are dealt to chunks and each chunk gets a copy of the queries,
    which stream past the candidates in blocks, so that a task holds one chunk
    and one batch of queries at most.
    """
    usable = vectors.where("vector IS NOT NULL AND size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("size"), is_query.alias("asks"))
    rows, components = usable.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    chunks = max(LEAST_CHUNKS, -(-rows // chunk_rows), -(-components // CHUNK_COMPONENTS))
    candidates = usable.select(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), "size", F.lit(False).alias("is_query"), "vec_id", "vector")
    queries = usable.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "size", F.lit(True).alias("is_query"), "vec_id", "vector")
    dealt = candidates.union(queries).repartition("chunk").sortWithinPartitions("chunk", "size", "is_query")
    best = dealt.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantized("embedding").alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
