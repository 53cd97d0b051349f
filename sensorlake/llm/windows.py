"""Pack tokenized documents into sequences of near-equal length by multiway differencing.

The Karmarkar-Karp method starts with one partial partition for each piece of
text and merges the two most uneven ones until one is left, the fullest window
of one always with the emptiest of the other, so that their imbalances cancel.
The windows come out almost equal. If one exceeds the capacity, the pieces are
divided again among one window more.

What room is then left is filled from the emptiest window, and what remains of
that is cut into lengths of powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import tokenizer_file
from sensorlake.llm.common import text_bytes
from sensorlake.llm.words import word_encoder

CAPACITY = 4096
END_ID = 2
# Tokens that a task gathers before it packs them: about 120 windows, in 5 MB.
GATHERED_TOKENS = 500_000
# A document isn't cut to save less padding than this.
LEAST_CUT = 16

# A document, where in it the piece starts, and its length.
Piece = tuple[int, int, int]


def divide(lengths: Sequence[int], windows: int) -> list[list[int]]:
    """Divide the items among ``windows`` by differencing; returns the items of each window that has any."""
    # A partial partition lists its windows, fullest first, as a sum and a tree of items; empty ones are left out.
    order = count()
    heap = [(-length, next(order), [(length, item)]) for item, length in enumerate(lengths)]
    heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heappop(heap), heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        pairs = zip(a[len(a) - shared :], reversed(b[len(b) - shared :]), strict=True)
        merged = a[: len(a) - shared] + b[: len(b) - shared] + [(x + y, (left, right)) for (x, left), (y, right) in pairs]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heappush(heap, (least - merged[0][0], next(order), merged))
    return [leaves(tree) for _, tree in heap[0][2]] if heap else []


def leaves(tree) -> list[int]:
    found, open_ = [], [tree]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple):
            open_ += node
        else:
            found.append(node)
    return sorted(found)


def near_equal_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """As few windows as differencing can fill without exceeding the capacity; no item may exceed it."""
    windows = max(-(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths))
    while True:
        divided = divide(lengths, windows)
        if all(sum(lengths[i] for i in window) <= capacity for window in divided):
            return divided
        windows += 1


def cut_off(window: list[Piece], length: int) -> list[Piece]:
    """Take ``length`` tokens from the end of a window, which may cut a piece."""
    taken = []
    while length:
        doc, start, size = window.pop()
        if size > length:
            window.append((doc, start, size - length))
            start, size = start + size - length, length
        taken.append((doc, start, size))
        length -= size
    return taken[::-1]


def tokens(window: list[Piece]) -> int:
    return sum(size for _, _, size in window)


def fill(windows: list[list[Piece]], capacity: int, least: int = LEAST_CUT) -> list[list[Piece]]:
    """Fill the room of the windows from the emptiest; cut what remains of that at powers of two."""
    windows = sorted(windows, key=tokens)
    full = []
    while windows:
        window = windows.pop()
        while windows and (room := capacity - tokens(window)) >= least:
            window += cut_off(windows[0], min(room, tokens(windows[0])))
            if not windows[0]:
                windows.pop(0)
        while capacity - (left := tokens(window)) >= least and left & (left - 1):
            full.append(cut_off(window, 1 << (left.bit_length() - 1)))
        full.append(window)
    return full


def sequences(lengths: Sequence[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """All tokens of documents of the given lengths, as pieces in sequences of at most ``capacity`` tokens."""
    whole = [[(doc, start, capacity)] for doc, length in enumerate(lengths) for start in range(0, length - capacity + 1, capacity)]
    rests = [(doc, length - length % capacity, length % capacity) for doc, length in enumerate(lengths) if length % capacity]
    windows = near_equal_windows([size for _, _, size in rests], capacity)
    return whole + fill([[rests[i] for i in window] for window in windows], capacity)


SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


def pack_near_equal(docs: DataFrame, path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Every token of every document in exactly one piece of a sequence; returns one row per piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is
    encoded with the tokenizer at ``path`` and ends in ``end_id``; a null or
    empty text is that id alone. A piece has its document, where in it it
    starts, how many tokens the document has, its sequence, where in that it
    starts, and its ids (little-endian unsigned 32-bit integers). Rows that share
    a ``doc_id`` are packed as documents of their own, which the pieces don't
    tell apart. Each task packs its own part of the input, so nothing is shuffled.
    """

    def packed(held: list[tuple[int, np.ndarray]], first: int) -> tuple[int, pa.RecordBatch]:
        rows = []
        found = sequences([len(ids) for _, ids in held], capacity)
        for sequence, window in enumerate(found, first):
            offset = 0
            for doc, start, size in window:
                doc_id, ids = held[doc]
                rows.append((doc_id, start, len(ids), sequence, offset, ids[start : start + size].tobytes()))
                offset += size
        kinds = (*[pa.int64()] * 5, pa.binary())
        names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "token_ids"]
        return first + len(found), pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        next_id, held, gathered = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_texts(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                held.append((doc_id, ids))
                gathered += len(ids)
                if gathered >= GATHERED_TOKENS:
                    next_id, rows = packed(held, next_id)
                    yield rows
                    held, gathered = [], 0
        if held:
            yield packed(held, next_id)[1]

    return docs.select(F.col("doc_id").cast("bigint"), text_bytes("text").alias("text")).mapInArrow(pack, SCHEMA)


def document_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_near_equal(docs, tokenizer or tokenizer_file())
    length = (F.octet_length("token_ids") / 4).cast("bigint").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
