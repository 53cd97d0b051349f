"""Near-equal windows. All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import bpe, packing, windows, words


@pytest.mark.parametrize("typical", [2, 80, 900, 5000])
def test_sequences_hold_every_token_once_with_little_padding(typical):
    rng = random.Random(typical)
    for docs in (0, 1, 7, 300):
        lengths = [1 + int(rng.expovariate(1 / typical)) for _ in range(docs)]
        pieces, padding = defaultdict(list), 0
        for window in windows.sequences(lengths, 4096):
            size = sum(n for _, _, n in window)
            assert 0 < size <= 4096
            padding += 4096 - size if size & (size - 1) else 0
            for doc, start, n in window:
                pieces[doc].append((start, start + n))
        for doc, length in enumerate(lengths):
            edges = sorted(pieces[doc])
            assert [a for a, _ in edges] == [0] + [b for _, b in edges][:-1] and edges[-1][1] == length
        assert padding <= 0.004 * sum(lengths)


def test_divided_items_weigh_the_same():
    rng = random.Random(2)
    weights = [rng.randint(1, 1000) for _ in range(500)]
    sums = [sum(weights[i] for i in window) for window in windows.divide(weights, 9)]
    assert len(sums) == 9 and sum(sums) == sum(weights) and max(sums) - min(sums) <= 2
    assert sorted(map(len, windows.divide([5, 4, 3], 7))) == [1, 1, 1]
    assert len(windows.near_equal_windows([60] * 5, 100)) == 5  # three would hold their sum, but no two fit together


def test_words_encode_like_whole_texts():
    tokenizer, encoder = bpe.load(bpe.tokenizer_file()), windows.word_encoder(bpe.tokenizer_file())
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([*"aeinst  '.,1ABé", "the", "ing", "'s", "日", "<|endoftext|>"], k=rng.randint(1, 60)))
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", [bpe.WORD_VOCABULARY, packing.BYTE_VOCABULARY + ".json"])
def test_texts_encoded_together_are_like_each_alone(name, monkeypatch):
    monkeypatch.setattr(words, "BYTES_AT_ONCE", 2000)
    tokenizer, rng = bpe.load(bpe.tokenizer_file(name)), random.Random(7)
    encoder = words.WordEncoder(tokenizer, remembered=300)
    parts = [*"aeinXZ  .,!*=_1\n\t\x1c\x85ÀéßÖİσΣ日한\u0301\u0338", "The", "ing", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(2000)]
    encoded = encoder.encode_texts(pa.array([text.encode() for text in texts], pa.binary()))
    for text, ids in zip(texts, encoded, strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert list(encoder.encode_texts(pa.array([], pa.binary()))) == []


def test_each_distinct_word_is_merged_once():
    encoder, merged = words.WordEncoder(bpe.load(bpe.tokenizer_file())), []

    class Merges:
        def tokenize(self, word, model=encoder.merges):
            merged.append(word)
            return model.tokenize(word)

    encoder.merges = Merges()
    texts = ["élan vital, éLAN", "vital! Vital élan.", "VITAL élan?!"] * 50
    assert len(list(encoder.encode_texts(pa.array([text.encode() for text in texts], pa.binary())))) == 150
    assert len(merged) == len(set(merged)) == 2


def test_pieces_join_to_the_encoded_documents(spark):
    texts = [None, "", " \n", "one word", "Same text.", "Same text.", "long words " * 9000, "日本 é <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start string, offset int")
    rows = windows.pack_near_equal(docs, bpe.tokenizer_file()).collect()
    tokenizer, found, filled = bpe.load(bpe.tokenizer_file()), defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) // 4
        found[r.doc_id] += r.token_ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += len(r.token_ids) // 4
    assert max(filled.values()) <= 4096
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert {(r.doc_id, r.doc_tokens) for r in rows} == {(i, len(ids) // 4) for i, ids in found.items()}
    assert windows.pack_near_equal(docs.limit(0), bpe.tokenizer_file()).count() == 0
