"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import run_dir


def text_or_empty(text: Column | str) -> Column:
    """The text, or the empty string where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for columns of an operator's own, changed where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def text_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text; null gives no bytes. Python functions take these."""
    return text_or_empty(text).cast("binary")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to the shared work folder, and read it back.

    This cuts the lineage, so a lost executor repeats only the steps after it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
