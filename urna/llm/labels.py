"""Choosing labelled rows for training and holding others out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for the fold of documents that training never sees, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == fold


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, the same ones on every run: those whose hashed key is smallest."""
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(max_rows)
