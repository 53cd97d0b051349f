"""Encoding of many texts at once, each distinct word of them once.

A tokenizer that drops white space lets no token reach across it, so the words
between white space are encoded by themselves. Arrow numbers the distinct words
of some megabytes of text; only those are looked up or encoded, and one take by
number puts the ids of all texts together.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sensorlake.llm.bpe import FragmentEncoder, load

REMEMBERED_WORDS = 400_000
# Text whose words are numbered together; this bounds what a task holds beside its input.
BYTES_AT_ONCE = 8_000_000
WHITE_SPACE = b" \t\n\v\f\r"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = "!-/:-@[-`{-~"
only_letters = re.compile(f"[{LETTERS}]+").fullmatch
letters_and_marks = re.compile(f"([{LETTERS}]+)([{MARKS}]+)").fullmatch
mark_before_letter = re.compile(rf"\S*[{MARKS}]\S*[{LETTERS}]\S*").fullmatch


class WordEncoder(FragmentEncoder):
    """Encodes texts word by word, and remembers many words: up to 150 MB.

    Normalization and splitting leave a word of Latin letters whole and change
    each letter by itself, so it goes straight to the merges. Marks that follow
    it are encoded apart, and other words by fragments. So are whole texts, if
    the tokenizer keeps white space or has special tokens that look like words.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED_WORDS):
        super().__init__(tokenizer, remembered=remembered)
        self.merges = tokenizer.model
        self.by_words = self.dropped[list(WHITE_SPACE)].all() and all(mark_before_letter(t.decode()) for t in self.special)
        alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.symbols = {ord(c): alphabet.pre_tokenize_str(normal(c))[0][0] for c in map(chr, range(256)) if only_letters(c)}

    def encode(self, text: bytes) -> bytes:
        """Token ids of the text as little-endian unsigned 32-bit integers."""
        return next(self.encode_texts(pa.array([text], pa.binary()))).tobytes()

    def encode_texts(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if not self.by_words:
            yield from (np.frombuffer(super(WordEncoder, self).encode(text.as_py()), "<u4") for text in texts)
            return
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
        for start, end in zip(edges, edges[1:], strict=False):
            yield from self.encode_together(texts.slice(start, end - start))

    def encode_together(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(self.lowered(texts.view(pa.string())))
        numbered = words.flatten().dictionary_encode()
        distinct = pa.array(self.look_up(numbered.dictionary.view(pa.binary()).to_pylist()), pa.large_binary())
        ids = distinct.take(numbered.indices)
        ends = np.cumsum(pc.binary_length(ids).to_numpy() // 4)
        last = np.cumsum(pc.list_value_length(words).to_numpy())
        flat = np.frombuffer(ids.buffers()[2] or b"", "<u4")
        return np.split(flat, np.concatenate(([0], ends))[last])[:-1]

    def lowered(self, texts: pa.StringArray) -> pa.StringArray:
        """The texts in lower case, where case doesn't matter and no special token appears or vanishes by it."""
        if not self.ignores_case:
            return texts
        lower = pc.ascii_lower(texts)
        same = all(pc.sum(pc.count_substring(lower, t)) == pc.sum(pc.count_substring(texts, t)) for t in self.special)
        return lower if same else texts

    def look_up(self, words: list[bytes]) -> list[bytes]:
        """Token ids of distinct words; new ones are remembered, and when there are too many, those not used lately forgotten."""
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self.word_ids(words[i])
        return found

    def word_ids(self, word: bytes) -> bytes:
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            text = word.decode("utf-8", "replace")
            if parts := letters_and_marks(text):
                return self.word_ids(parts[1].encode()) + self.word_ids(parts[2].encode())
            if not only_letters(text):
                return super().encode(word)
            ids = array("I", [token.id for token in self.merges.tokenize(text.translate(self.symbols))]).tobytes()
        self.known[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that the tasks of one Python worker share, with the words they have met."""
    return WordEncoder(load(path))
