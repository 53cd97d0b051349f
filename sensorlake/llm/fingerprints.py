"""Fingerprints of documents that also tell how much of a short text a long one contains.

A fingerprint keeps every hash of a five-word shingle that lies below a fixed
share of all hash values, so it grows with the text. The union of two
fingerprints stands for both texts together, and the share of one fingerprint
found in another estimates the share of the text, however unequal the two are.
The smallest hash is always kept, so that no text with a word has an empty one;
from a text without any hash below the share, a union has that one hash more.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import free_names, text_or_empty

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 4


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> DataFrame:
    """Add the fingerprint of ``text`` as a sorted array of hashes, replacing a column of that name.

    Words are separated by white space and compared in lower case. A text with
    fewer words than a shingle is one shingle; a null text or one without words
    has an empty fingerprint. Equal texts have equal fingerprints.
    """
    found, hashed, chosen = free_names(docs, "words", "hashes", "kept")
    below = int(-(2**63) + share * 2**64)
    words = F.split(F.trim(F.lower(F.translate(text_or_empty(text), "\t\n\x0b\x0c\r", "     "))), " +")
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (shingle_words - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, shingle_words)))
    kept = F.array_sort(F.array_union(F.array(F.array_min(hashed)), F.filter(hashed, lambda h: h < below)))
    empty = F.array().cast("array<bigint>")
    rest = [c for c in docs.columns if c != name]
    return (
        docs.withColumn(found, words)
        .withColumn(hashed, hashes)
        .withColumn(chosen, F.when(F.element_at(found, 1) == "", empty).otherwise(kept))
        .select(*rest, F.col(chosen).alias(name))
    )


def merged(first: Column | str, second: Column | str) -> Column:
    """The fingerprint of two texts taken together."""
    return F.array_sort(F.array_union(first, second))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too; all of an empty text."""
    size = F.size(part)
    return F.when(size == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / size)


def likeness(first: Column | str, second: Column | str) -> Column:
    """How much of the smaller text the larger one contains, from 0 to 1. An empty text is like another empty one only."""
    smaller, larger = F.least(F.size(first), F.size(second)), F.greatest(F.size(first), F.size(second))
    return F.when(larger == 0, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(first, second)) / smaller)


def as_text(fingerprint: Column | str) -> Column:
    """The fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")
