"""Prepare a training corpus from the document table, one stage after another.

Every stage takes all documents that the one before it kept. Its result is
written to the shared work folder and read again, so that a lost executor
repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import encode_documents, tokenizer_file
from sensorlake.llm.common import held_out, stored
from sensorlake.llm.language import UNKNOWN, train_language_model, with_language
from sensorlake.llm.mixing import draw_mix, with_mix_columns
from sensorlake.llm.simhash import keep_one_of_each_group

# A document of no known language has no letters; one whose best language is less likely than this is noise.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language."""
    model = train_language_model(docs.where(~held_out(5, 0)))
    judged = with_language(docs, model)
    return judged.where(f"lang_pred != '{UNKNOWN}' AND score >= {LEAST_LANGUAGE_SCORE}").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, with as many tokens as before.

    Documents of short sources are read several times and have a row for each;
    of long sources some are left out. Ids may repeat or be missing, so rows
    are known by their content, and equal ones are drawn together.
    """
    known_by = F.xxhash64("doc_id", "text", "lang", "source")
    known = with_mix_columns(docs.withColumn("doc_id", known_by))
    mix = draw_mix(known.groupBy("doc_id", "domain", "lang", "source").agg(F.sum("tokens").alias("tokens")))
    return docs.join(mix.select(F.col("doc_id").alias("_drawn")), known_by == F.col("_drawn")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, tokenizer_file()).select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES = [
    ("identify language", identify_language),
    ("remove near duplicates", remove_near_duplicates),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
