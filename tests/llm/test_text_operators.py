"""The operators on documents, against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import bpe, components, fingerprints, language, mixing, nearest, packing, perplexity, sharding, simhash
from sensorlake.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, fingerprint string"
ODD_TEXTS = [None, "", " \n\t", "word", "A b C", "éé <|endoftext|> it's 12  !?　x", "same text twice here now", "same text twice here now", "long " * 30_000]


def rows(spark, texts, lang="en"):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, lang, None, "own", "own") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


@pytest.mark.parametrize("name", [bpe.WORD_VOCABULARY, packing.BYTE_VOCABULARY + ".json"])
def test_fragments_encode_like_whole_texts(name):
    tokenizer = bpe.load(bpe.tokenizer_file(name))
    encoder = bpe.FragmentEncoder(tokenizer, remembered=500)
    rng = random.Random(3)
    pieces = [*" \n\t'\"abcREst1,.!?<|>é́ß漢😀\x1c ", "<|endoftext|>", "'re", "'S", "the", "  "]
    for _ in range(5_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encode_and_decode_odd_texts(spark):
    path = bpe.tokenizer_file()
    tokenizer = bpe.load(path)
    coded = bpe.encode_documents(rows(spark, ODD_TEXTS), path)
    for r in coded.withColumn("decoded", bpe.decode("token_ids", path)).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.decoded) == (len(ids), tokenizer.decode(ids, skip_special_tokens=False))


def test_packed_rows_hold_every_document_once(spark):
    path = bpe.tokenizer_file(packing.BYTE_VOCABULARY)
    texts = ODD_TEXTS + [sentence(random.Random(i), ["an", "be", "co"], i) for i in range(200)]
    pieces = {}
    for r in packing.pack_documents(rows(spark, texts), path, row_tokens=64).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.n_tokens == r.cu_seqlens[-1]
        for doc, piece, a, b in zip(r.doc_ids, r.pieces, r.cu_seqlens, r.cu_seqlens[1:]):
            assert (doc, piece) not in pieces and positions[a:b].tolist() == list(range(b - a))
            pieces[doc, piece] = ids[a:b].tolist()
    tokenizer = bpe.load(f"{path}.json")
    for i, text in enumerate(texts):
        ids = [t for k in sorted(k for k in pieces if k[0] == i) for t in pieces[k]]
        assert ids[-1] == tokenizer.token_to_id(packing.END_TOKEN) and tokenizer.decode(ids[:-1], skip_special_tokens=False) == (text or "")


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    free, expected = [], []
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):
        room = min((f for f in free if f >= lengths[i]), default=None)
        if room is None:
            free.append(100 - lengths[i])
        else:
            free[free.index(room)] -= lengths[i]
        expected.append(i)
    packed = packing.pack(lengths, 100)
    assert sorted(i for row in packed for i in row) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in row) for row in packed) == sorted(free)


def test_language_is_learned_and_held_out_texts_are_recognized(spark):
    rng = random.Random(5)
    syllables = {"aa": ["the", "an", "ing"], "bb": ["ich", "der", "ung"], "cc": ["eau", "que", "tion"]}
    made = [(i, sentence(rng, syllables[k], 30), k) for i, k in enumerate(sorted(syllables) * 60)]
    known = spark.createDataFrame(made + [(900, None, "aa"), (901, "no label", None)], "doc_id bigint, text string, lang string")
    model = language.train_language_model(known.where("doc_id < 120 OR doc_id >= 900"))
    found = language.with_language(known.where("doc_id >= 120 AND doc_id < 900"), model).collect()
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.with_language(rows(spark, [None, "", "12 !?", "the thing"]), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und", "und", "und", "aa"]
    nothing = language.train_language_model(known.limit(0))
    assert nothing.predict("the thing") == ("und", 0.0)


def test_scores_add_up_and_beat_single_words(spark):
    rng = random.Random(7)
    texts = [sentence(rng, [["the", "an"], ["ich", "der"]][i % 2], 40) for i in range(120)] + ODD_TEXTS
    docs = rows(spark, texts)
    train = docs.where("doc_id % 5 != 0")
    model, vocabulary = perplexity.train_class_model(train)
    scored = {r.doc_id: r for r in perplexity.score_documents(docs, model, vocabulary).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in perplexity.words((t or "").encode()))
    each = math.log10(sum(counts.values()) + len(counts) + 1)
    for i, text in enumerate(texts):
        tokens = perplexity.words((text or "").encode())
        assert (scored[i].n_tokens, scored[i].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert scored[i].base_score == pytest.approx(sum(math.log10(counts[w] + 1) for w in tokens) - len(tokens) * each)
        assert scored[i].score < 0
    assert sum(scored[i].score - scored[i].base_score for i in range(0, 120, 5)) > 0


def test_scores_without_training_text(spark):
    docs = rows(spark, ["the thing", None])
    model, vocabulary = perplexity.train_class_model(docs.limit(0))
    found = {r.doc_id: r for r in perplexity.score_documents(docs, model, vocabulary).collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].base_score) for i in range(2)] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in found.values())
    assert perplexity.score_documents(docs.limit(0), model, vocabulary).count() == 0


def test_every_word_of_some_frequency_is_clustered_by_its_neighbours(spark):
    rng = random.Random(8)
    # Two kinds of words that take turns; their endings tell nothing.
    kinds = [[f"{kind}{i}xx" for i in range(1_000)] for kind in "ab"]
    columns = [rng.sample(kind, 1_000) for _ in range(60) for kind in kinds]
    model, _ = perplexity.train_class_model(rows(spark, [" ".join(pair) for pair in zip(*columns)]))
    one, other = (Counter(model.class_of[model.table.units([w.encode() for w in kind])].tolist()) for kind in kinds)
    assert sum((one & other).values()) < 20


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(9)
    values = {0}
    for _ in range(60):
        start = rng.getrandbits(64)
        values |= {start ^ sum({1 << rng.randrange(64) for _ in range(n)}) for n in (0, 1, 2, 3, 4, 5)}
    values = sorted(values)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "node bigint, value bigint")
    for large_band in (10_000, 2):
        found = dict(connected_components(simhash.near_links(nodes, 3, large_band)).collect())
        assert [found.get(i, i) for i in range(len(values))] == group


def test_hub_of_links_is_split(spark, monkeypatch):
    """Nine tenths of the links share one node; the joins that hang its neighbours elsewhere take several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    plans, write = [], components.stored

    def observed(df, name):
        if name == "hung":
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(components, "stored", observed)
    before = {k: spark.conf.get(k, None) for k in settings}
    links = spark.range(1, 400_000).selectExpr("if(id % 10 = 0, id - 1, 0) AS a", "id AS b").repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = connected_components(links)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert found.where("component != 0").isEmpty() and found.count() == 399_999
    assert "skew=true" in plans[0]


def test_simhash_of_odd_texts(spark):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(rows(spark, ODD_TEXTS)).collect()}
    assert [found[i].simhash for i in range(3)] == [0, 0, 0] and found[2].component_id == 0
    assert found[7].component_id == 6 and found[5].component_id == 5
    assert simhash.near_duplicate_groups(rows(spark, []).limit(0)).count() == 0
    kept = simhash.keep_one_of_each_group(rows(spark, ODD_TEXTS))
    assert {r.doc_id for r in kept.collect()} == {0, 3, 4, 5, 6, 8}


def test_repeated_and_missing_ids_keep_one_row_of_each_group(spark):
    made = [(None, "a b c d", "x"), (None, "a b c d", "y"), (None, "some other text", "x"), (4, "twice the same row", "x"), (4, "twice the same row", "x"), (4, "one id for two texts", "x"), (None, "one id for two texts", "x")]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, simhash string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c d"), (0, "some other text"), (4, "one id for two texts"), (4, "twice the same row")]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(2)
    long = sentence(rng, ["ka", "lo", "mi", "ne"], 6_000)
    part = " ".join(long.split()[:1_500])
    docs = fingerprints.add_fingerprint(spark.createDataFrame([(long, part, None)], "text string, part string, nothing string"))
    for name in ("part", "nothing"):
        docs = fingerprints.add_fingerprint(docs, name, f"{name}_print")
    r = docs.select(
        fingerprints.containment("part_print", "fingerprint").alias("inside"), fingerprints.containment("fingerprint", "part_print").alias("covered"),
        fingerprints.likeness("fingerprint", "nothing_print").alias("none"), fingerprints.likeness("nothing_print", "nothing_print").alias("both"),
        (fingerprints.merged("fingerprint", "part_print") == F.col("fingerprint")).alias("whole")).first()
    assert r.inside > 0.99 and r.covered == pytest.approx(0.25, abs=0.06) and (r.none, r.both) == (0.0, 1.0)
    odd = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprint(rows(spark, ODD_TEXTS)).collect()}
    assert odd[0] == odd[1] == odd[2] == [] and odd[6] == odd[7] and all(odd[i] for i in range(3, 9))


def test_mix_fills_siblings_before_other_branches(spark):
    leaves = [("web", "en", "a", 100), ("web", "en", "b", 1_000), ("web", "de", "c", 1_000), ("books", "en", "d", 50)]
    docs = [(i, *leaf[:3], 1) for i, leaf in enumerate(leaf for leaf in leaves for _ in range(leaf[3]))]
    docs = spark.createDataFrame(docs + [(9_999, None, None, None, 1)], "doc_id bigint, domain string, lang string, source string, tokens bigint")
    drawn = mixing.draw_mix(docs.where("doc_id < 9999"), share=0.5, weights={}, max_epochs=2).collect()
    taken = Counter(r.source for r in drawn)
    # Of 1,075 tokens the books can give 100; the web makes up the rest, half in each language, and there a gives 200 at most.
    assert taken["d"] == 100 and abs(taken["c"] - 487) <= 1 and taken["a"] == 200 and abs(taken["b"] - 287) <= 1
    assert len({(r.doc_id, r.epoch) for r in drawn}) == len(drawn)
    assert {r.domain for r in mixing.draw_mix(docs.where("doc_id = 9999"), weights={}).collect()} == {"unknown"}
    assert mixing.draw_mix(docs.limit(0), weights={}).count() == 0


def test_shards_are_exact_and_gapless(spark):
    docs = spark.createDataFrame([(i if i else None, "x") for i in range(1_003)] + [(5, "x")] * 3, "key bigint, shard string")
    placed = sharding.shuffle_into_shards(docs, ["key"], shards=7).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 7 and {len(s) for s in slots.values()} <= {143, 144}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.key for r in placed) == Counter(r.key for r in docs.collect())
    assert sharding.shuffle_into_shards(docs.limit(0), ["key"]).count() == 0


def test_columns_of_any_name_are_kept(spark):
    names = ["words", "hashes", "Kept", "language", "cell", "ends", "place", "stretch", "within", "before", "count"]
    docs = spark.createDataFrame([(i, f"some text {i}", *names) for i in range(40)], ["doc_id", "text", *names])
    model = language.train_language_model(docs.select("doc_id", "text", F.lit("en").alias("lang")))
    for result in (fingerprints.add_fingerprint(docs), language.with_language(docs, model), sharding.shuffle_into_shards(docs, ["doc_id"], 3)):
        assert sorted(map(tuple, result.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_counts_sent_to_shards_follow_the_hypergeometric_law():
    draw = np.random.default_rng(2)
    for wanted, others, taken in [(7, 5, 6), (3, 900, 40), (50, 10, 55)]:
        found = Counter(sharding.hypergeometric(draw, wanted, others, taken) for _ in range(20_000))
        for k in range(taken + 1):
            chance = math.comb(wanted, k) * math.comb(others, taken - k) / math.comb(wanted + others, taken)
            assert found[k] / 20_000 == pytest.approx(chance, abs=0.02) and (chance or not found[k])
    rows = [3 * 10**9, 0, 1, 2 * 10**9 + 5]
    matrix = sharding.communication_matrix(rows, 7)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == rows and np.ptp(matrix.sum(axis=0)) == 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[100:130] = vectors[7]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 12), (902, [1.0, None]), (903, [2.0, 1.0])]
    table = spark.createDataFrame(made, "vec_id bigint, embedding array<float>").select("vec_id", nearest.quantized("embedding").alias("vector"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_matches(table, F.col("vec_id") % 10 == 0).collect()}
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [found.pop((q, k + 1)) for k in range(5)] == [(i, scores[i]) for i in best]
    assert not found
    assert nearest.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_scores_beyond_doubles_stay_exact():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-(2**29), 2**29, size=(500, 8))
    ids = rng.permutation(500)
    found = list(zip(*map(np.concatenate, zip(*nearest.best_in_chunk(nearest.Chunk(ids, vectors), ids[:70], vectors[:70])))))
    for q in range(70):
        scores = vectors @ vectors[q]
        best = [(ids[q], ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert [r for r in found if r[0] == ids[q]] == best


def test_round_trip_digests(spark, sf0001):
    tokenizer = bpe.load(bpe.tokenizer_file())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in bpe.round_trip_digests(spark, sf0001).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
