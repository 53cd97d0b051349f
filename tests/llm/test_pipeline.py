"""The corpus pipeline over the sample documents."""

from collections import Counter

import corpus_pipeline


def test_stages_take_odd_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    english = docs.where("lang = 'en'").limit(3).collect()
    odd = [(None, english[0].text, None, None, None), (None, english[1].text, "en", "src1", 1), (7, english[2].text, "en", "src1", 1), (7, english[2].text, "en", "src1", 1)]
    odd = spark.createDataFrame([(*row, "own", "own", "own") for row in odd], "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, simhash string, row string")
    for table in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            kept = stage(spark, table, sf0001)
            assert kept.columns == table.columns
            assert kept.count() <= table.count()
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, sf0001).collect()
    assert corpus_pipeline.remove_near_duplicates(spark, odd, sf0001).count() == 3


def test_mixed_sources_reach_their_weights(spark):
    # Made up for the test; ids are missing or repeat.
    sources = ["src0"] * 550 + ["src1"] * 200 + ["src5"] * 250
    made = [(None if i % 3 else i % 10, f"text number {i}", "en", source) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    taken = Counter(r.source for r in mixed)
    assert all(abs(taken[source] - wanted) <= 1 for source, wanted in {"src0": 500, "src1": 300, "src5": 200}.items())
    assert {tuple(r) for r in mixed} <= set(made) and {r.text for r in mixed if r.source == "src1"} == {f"text number {i}" for i in range(550, 750)}
