"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

Some pairs of neighbouring bytes never occur inside any token of a vocabulary.
Where such a pair also ends one word for the tokenizer's split pattern, no
token can reach across, so the text may be cut there for certain. The
fragments are encoded independently and their ids concatenated; the result is
that of encoding the whole text at once. Most fragments are single words that
recur, so each task encodes a fragment once and then looks it up.

Ids are kept as little-endian unsigned 32-bit integers in one binary value per
text, a quarter of the size of an array of longs.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sensorlake.llm.common import text_bytes

WORD_VOCABULARY = "word_bpe_49k.json"
# Distinct fragments that a task remembers before it starts afresh; at about
# 200 bytes each this bounds the memory, whatever the texts hold.
REMEMBERED_FRAGMENTS = 150_000
# Texts whose results a task holds at a time.
TEXTS_AT_ONCE = 200


def tokenizer_file(name: str = WORD_VOCABULARY, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def dropped_bytes(tokenizer: Tokenizer) -> list[int]:
    """ASCII characters that the tokenizer drops: white space, for one that marks word ends instead."""
    return [c for c in range(128) if not tokenizer.encode(chr(c), add_special_tokens=False).ids]


def forced_boundaries(tokenizer: Tokenizer) -> np.ndarray:
    """For each pair of bytes (first * 256 + second), whether a text may be cut between them.

    Only pairs of ASCII bytes are judged, since normalization may join other
    characters. A tokenizer that drops white space also allows a cut between
    white space and any character. One that keeps it groups runs of white space
    by what follows them, so there no cut follows white space.
    """
    alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
    normal = []
    for code in range(128):
        char = chr(code)
        normal.append(tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char)
    symbol = [alphabet.pre_tokenize_str(c)[0][0] if len(c) == 1 else None for c in normal]

    inside = set()
    for token in tokenizer.get_vocab(with_added_tokens=True):
        inside.update(pairwise(token))

    def one_word(text: str) -> bool:
        return any(start == 0 and end > 1 for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text))

    spaces = dropped_bytes(tokenizer)
    kept_spaces = [c for c in range(128) if chr(c).isspace() and c not in spaces]
    table = np.zeros((256, 256), bool)
    for a in range(128):
        for b in range(128):
            if symbol[a] is None or symbol[b] is None or a in kept_spaces:
                continue
            if (symbol[a], symbol[b]) in inside or (chr(a), chr(b)) in inside:
                continue
            # The letters after the pair may complete a contraction such as 're.
            table[a, b] = not any(one_word(normal[a] + normal[b] + more) for more in ("", "e", "l"))
    table[spaces, 0xC2:0xF5] = True
    return table.reshape(-1)


def library_ids(tokenizer: Tokenizer) -> Callable[[list[str]], Iterator[list[int]]]:
    """Encodes a list of fragments with the tokenizer's own library."""
    return lambda fragments: (e.ids for e in tokenizer.encode_batch_fast(fragments, add_special_tokens=False))


class FragmentEncoder:
    """Encodes texts fragment by fragment.

    ``ids_of`` encodes a list of new fragments. Fragments met before are looked
    up; when as many as ``remembered`` are held, those not used since the last
    such moment are forgotten.
    """

    SEPARATOR = 0xFF  # never part of UTF-8

    def __init__(self, tokenizer: Tokenizer, ids_of: Callable | None = None, remembered: int = REMEMBERED_FRAGMENTS):
        self.ids_of = ids_of or library_ids(tokenizer)
        self.cuts = forced_boundaries(tokenizer)
        self.dropped = np.zeros(256, bool)
        self.dropped[dropped_bytes(tokenizer)] = True
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("AMZ") == "amz"
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        """The text in pieces that no token spans, without the white space that the tokenizer drops."""
        if self.ignores_case:
            lower = text.lower()
            if all(lower.count(t) == text.count(t) for t in self.special):
                text = lower
        codes = np.frombuffer(text, np.uint8).copy()
        pairs = codes[:-1].astype(np.uint16)
        pairs <<= 8
        pairs |= codes[1:]
        cut = np.ones(len(codes) + 1, bool)  # before each byte, and at the end
        cut[1:-1] = self.cuts[pairs]
        alone = np.flatnonzero(self.dropped[codes] & cut[:-1] & cut[1:])
        codes[alone] = self.SEPARATOR
        cut[alone] = cut[alone + 1] = cut[0] = False
        return np.insert(codes, np.flatnonzero(cut[:-1]), self.SEPARATOR).tobytes().split(bytes([self.SEPARATOR]))

    def encode(self, text: bytes) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        pieces = self.fragments(text)
        new = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known, self.older = {}, self.known
            new = list(set(pieces))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.known.update((p, self.older[p]) for p in part if p in self.older)
            part = [p for p in part if p not in self.older]
            ids = self.ids_of([p.decode("utf-8", "replace") for p in part])
            self.known.update((p, array("I", i).tobytes()) for p, i in zip(part, ids, strict=True))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def fragment_encoder(path: str) -> FragmentEncoder:
    """The encoder that the tasks of one Python worker share, with the fragments they have met."""
    return FragmentEncoder(load(path))


def few_at_a_time(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in short slices, so that a task holds few results beside its input."""
    for batch in batches:
        yield from (batch.slice(start, TEXTS_AT_ONCE) for start in range(0, len(batch), TEXTS_AT_ONCE))


def encode(text: Column | str, path: str) -> Column:
    """Token ids of each text (binary, little-endian unsigned 32-bit); null and empty texts have none."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = fragment_encoder(path)
        for part in few_at_a_time(batches):
            yield pa.array([encoder.encode(text.as_py()) for text in part], pa.binary())

    return encoded.asNondeterministic()(text_bytes(text))


def decode(ids: Column | str, path: str) -> Column:
    """The text of encoded ids, special tokens included; no ids give the empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load(path)
        for part in few_at_a_time(batches):
            yield pa.array([tokenizer.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist(), skip_special_tokens=False) for ids in part], pa.string())

    return decoded.asNondeterministic()(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every document; columns of these names are replaced."""
    return docs.withColumn("token_ids", encode(text, path)).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def round_trip_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all documents; per document the token count and digests of the ids and the decoded text.

    Two runs, tokenizer versions or clusters agree exactly when these digests do.
    """
    path = tokenizer or tokenizer_file()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, path).select("doc_id", "n_tokens", "token_ids")
    coded = coded.withColumn("decoded", decode("token_ids", path))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
