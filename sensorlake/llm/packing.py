"""Pack tokenized documents into rows of equal length for training.

Documents are sorted by length and each goes to the fullest row that still has
room for it (best fit decreasing). A segment tree over the free room of the
open rows finds that row in a few steps. Documents longer than a row are split
into pieces that follow each other without loss.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import load, tokenizer_file
from sensorlake.llm.common import text_bytes

ROW_TOKENS = 2048
# Tokens that a task gathers before it packs them: 1,000 rows and more fill up well, in 20 MB.
PACK_TOKENS = 4_000_000
BYTE_VOCABULARY = "byte_bpe_50k"
END_TOKEN = "<|endoftext|>"
# The published split pattern of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class FreeRoom:
    """Open rows by their free room, in a segment tree that counts the rows under each node."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """The row with the smallest free room of at least ``least``, and that room."""
        node = self.leaves + least
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def pack(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Which pieces go into each row, the longest first; no length may exceed ``row_tokens``."""
    rows: list[list[int]] = []
    free = FreeRoom(row_tokens)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, room = free.take(lengths[piece]) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(row, room - lengths[piece])
    return rows


PACKED = "pack_id bigint, n_tokens int, doc_ids array<bigint>, pieces array<int>, cu_seqlens array<int>, token_ids binary, position_ids binary"


def narrowest(values: int) -> str:
    """Little-endian unsigned type that holds as many values."""
    return "<u2" if values <= 1 << 16 else "<u4"


def packed_rows(docs: list[tuple[int, np.ndarray]], row_tokens: int, end: int, first_id: int) -> pa.RecordBatch:
    """Matrix rows of the given documents. Room left over holds the end token at position 0."""
    owner, number, pieces = [], [], []
    for doc_id, ids in docs:
        for start in range(0, len(ids), row_tokens):
            owner.append(doc_id)
            number.append(start // row_tokens)
            pieces.append(ids[start : start + row_tokens])
    columns: dict[str, list] = {name: [] for name in ("pack_id", "n_tokens", "doc_ids", "pieces", "cu_seqlens", "token_ids", "position_ids")}
    for row in pack([len(p) for p in pieces], row_tokens):
        lengths = [len(pieces[i]) for i in row]
        edges = np.concatenate(([0], np.cumsum(lengths)))
        ids = np.full(row_tokens, end, pieces[0].dtype)
        ids[: edges[-1]] = np.concatenate([pieces[i] for i in row])
        positions = np.zeros(row_tokens, narrowest(row_tokens))
        positions[: edges[-1]] = np.arange(edges[-1]) - np.repeat(edges[:-1], lengths)
        values = (first_id + len(columns["pack_id"]), edges[-1], [owner[i] for i in row], [number[i] for i in row], edges, ids.tobytes(), positions.tobytes())
        for column, value in zip(columns.values(), values, strict=True):
            column.append(value)
    ints = pa.list_(pa.int32())
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), ints, ints, pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns.values(), kinds, strict=True)], list(columns))


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for the byte-level vocabulary whose ranks are in ``path``.tiktoken; control strings are ordinary text."""
    with open(f"{path}.tiktoken", "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_documents(docs: DataFrame, path: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Training rows of ``row_tokens`` ids each, holding every token of every document once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document ends in the end token; a null or empty text is that token alone.
    A result row has the ids and their positions, which start again at 0 with
    each segment (binary, little-endian, two bytes each where the values
    allow), the cumulative segment lengths, and for each segment its document
    and which piece of it this is; documents of equal id can't be told apart. Each task packs its own part of the input in
    groups of ``PACK_TOKENS``, so nothing is shuffled.
    """

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        end = load(f"{path}.json").token_to_id(END_TOKEN)
        id_type = narrowest(load(f"{path}.json").get_vocab_size())
        next_id, held, tokens = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encoding.encode_ordinary(text.as_py().decode()), end], id_type)
                held.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= PACK_TOKENS:
                    yield (rows := packed_rows(held, row_tokens, end, next_id))
                    next_id, held, tokens = next_id + rows.num_rows, [], 0
        if held:
            yield packed_rows(held, row_tokens, end, next_id)

    return docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")).mapInArrow(packs, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(BYTE_VOCABULARY))
