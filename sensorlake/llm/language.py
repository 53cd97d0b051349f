"""Language identification with a sparse multinomial logistic regression.

Features are character n-grams weighted by TF-IDF. The model is trained with
follow-the-regularized-leader, whose elastic-net penalty leaves most weights
at zero, and its probabilities are calibrated with one temperature.

Document frequencies cover every training document. The weights are fitted on
a bounded sample: of each language about ``SAMPLE_DOCUMENTS`` training
documents, chosen by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_names, held_out, text_bytes

FEATURES = 1 << 15
LONGEST_NGRAM = 3
SAMPLE_DOCUMENTS = 1_200
SEED = 11
UNKNOWN = "und"

EPOCHS = 3
STEP, SMOOTHING, L1, L2 = 2.0, 1.0, 0.02, 0.01

# Everything in the Latin blocks that is no letter separates words.
_SEPARATES = np.array([not chr(c).isalpha() for c in range(0x250)])


def ngram_counts(text: str, block: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Which n-gram features the text has, by hashed number, and how often each."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), block):
        part = text[max(0, start - LONGEST_NGRAM + 1) : start + block].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_SEPARATES[np.minimum(codes, len(_SEPARATES) - 1)] & (codes < len(_SEPARATES)), np.uint32(32), codes)
        gram = codes
        for n in range(1, LONGEST_NGRAM + 1):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
    present = np.flatnonzero(counts)
    return present, counts[present]


@dataclass
class LanguageModel:
    """Learned languages, the inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row for each feature and one for the bias
    temperature: float = 1.0

    def vector(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of unit length, and 1 for the bias."""
        values = (1 + np.log(counts)) * self.idf[present]
        return np.append(values / max(np.sqrt(values @ values), 1e-12), 1.0)

    def logits(self, present: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[np.append(present, FEATURES)]

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability; a text without letters has neither."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        present, counts = ngram_counts(text)
        chances = softmax(self.logits(present, self.vector(present, counts)) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(min(1.0, chances[best]))


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Train the weights by follow-the-regularized-leader, then the temperature on every fifth example."""
    held_out, train = examples[::5], [e for i, e in enumerate(examples) if i % 5] or examples
    gradients, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    penalty = np.full((FEATURES + 1, 1), L1)
    penalty[FEATURES] = 0  # the bias is free
    for _ in range(EPOCHS):
        for present, values, label in train:
            rows = np.append(present, FEATURES)
            z, n = gradients[rows], squares[rows]
            weights = -np.sign(z) * np.maximum(0, np.abs(z) - penalty[rows]) / ((SMOOTHING + np.sqrt(n)) / STEP + L2)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            grown = n + slope * slope
            gradients[rows] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / STEP * weights
            squares[rows] = grown
    model.weights[:] = -np.sign(gradients) * np.maximum(0, np.abs(gradients) - penalty) / ((SMOOTHING + np.sqrt(squares)) / STEP + L2)

    logits = np.array([model.logits(present, values) for present, values, _ in held_out])
    # One more example of each other language keeps certainty in proportion to what was tested.
    languages = len(model.languages)
    wanted = np.full(logits.shape, 1 / (len(held_out) + languages))
    wanted[np.arange(len(held_out)), [label for *_, label in held_out]] += 1 - languages / (len(held_out) + languages)
    temperatures = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    losses = [-(wanted * np.log(softmax(logits / t) + 1e-300)).sum() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])


def train_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled``: ``doc_id``, ``text`` and ``lang``, rows with a null text or language left out.

    Without any such row the model knows no language and answers ``und`` to everything.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", text_bytes("text").alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen[ngram_counts(text.as_py().decode("utf-8", "replace"))[0]] += 1
                documents += 1
        seen[FEATURES] = documents
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], ["feature", "documents"])

    found = labelled.select("text").mapInArrow(frequencies, "feature int, documents bigint").groupBy("feature").agg(F.sum("documents")).toPandas().to_numpy()
    documents = np.zeros(FEATURES + 1)
    documents[found[:, 0].astype(int)] = found[:, 1]
    idf = np.log((1 + documents[FEATURES]) / (1 + documents[:FEATURES])) + 1

    in_language = labelled.groupBy("lang").agg(F.least(F.lit(1.0), sample_documents / F.count("*")).alias("share"))
    place = F.xxhash64(F.lit(SEED), "doc_id") / 2.0**64 + 0.5  # from 0 to 1
    chosen = labelled.join(F.broadcast(in_language), "lang").where(place < F.col("share"))  # a row for each language

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py().decode("utf-8", "replace")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *(pa.array([x[i].astype("<i4").tobytes() for x in found], pa.binary()) for i in (0, 1))], ["lang", "present", "counts"])

    sample = chosen.select("lang", "text").mapInArrow(counted, "lang string, present binary, counts binary")
    rows = sorted(sample.collect(), key=lambda r: (crc32(r.present), r.present, r.lang))  # a fixed order that mixes the languages
    languages = sorted({r.lang for r in rows})
    model = LanguageModel(languages, idf, np.zeros((FEATURES + 1, len(languages))))
    examples = []
    for r in rows:
        present = np.frombuffer(r.present, "<i4")
        examples.append((present, model.vector(present, np.frombuffer(r.counts, "<i4")), languages.index(r.lang)))
    if examples:
        fit(model, examples)
    model.weights = model.weights.astype(np.float32)
    return model


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the probability of that language), replacing columns of these names."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.predict(t.as_py().decode("utf-8", "replace")) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    (found,) = free_names(docs, "language")
    return docs.select(*rest, predicted.asNondeterministic()(text_bytes(text)).alias(found)).select(*rest, f"{found}.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs.where(~held_out(5, 0)))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
