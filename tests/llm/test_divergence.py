"""Differences between sources against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sensorlake.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(docs, least, top):
    """The same figures from dense counts of all terms."""
    met, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        met[lang or ""].update(set(words))
        uses[lang or "", source or ""].update(words)
    rows = set()
    for lang, documents in met.items():
        kept = sorted(t for t, n in documents.items() if n >= least)

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        sources = {s: counts for (of, s), counts in uses.items() if of == lang}
        whole, each = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, own in each.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, other in each.items() if s != source)
            terms = sorted((whole[t] - own[t], t.encode()) for t in kept if sources[source][t] and own[t] > whole[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("tile_sources, tile_terms", [(128, 4096), (4, 16)])
def test_differences_equal_a_plain_count(spark, tile_sources, tile_terms):
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉé漢ß", k=rng.randint(1, 3))) for _ in range(90)]
    docs = [(rng.choice([" ", "1", "  ", "_"]).join(rng.choices(words[i % 30 :], k=rng.randint(0, 20))), rng.choice(["en", "de"]), f"src{i % 11}") for i in range(400)]
    docs += [(None, None, None), ("", "en", "empty"), ("12 !?", "xx", "one"), (None, "xx", "two"), ("A a " * 200_000, "en", None)]
    table = spark.createDataFrame([(i, *doc, "own", "own") for i, doc in enumerate(docs)], SCHEMA)
    found = [tuple(r) for r in divergence.source_divergence(table, least_documents=3, top_terms=5, tile_terms=tile_terms, tile_sources=tile_sources).collect()]
    assert len(found) == len(set(found)) and set(found) == counted(docs, 3, 5)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PART_BYTES", 7)
    text = "One two, three! fourfivesix é日本 x".encode()
    assert [w for part in divergence.terms(text) for w in part] == [b"one", b"two", b"three", b"fourfivesix", "é日本".encode(), b"x"]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
