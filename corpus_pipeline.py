"""From raw documents to packed training sequences.

Five stages in a fixed order: drop low-quality documents, keep one document of
each near-duplicate group, drop documents contaminated with benchmark passages,
replace personal identifiers, and pack what is left into sequences. Each stage
is a function ``(spark, docs, base_dir) -> DataFrame`` over all documents that the
one before it kept; all but the last return the columns of ``docs``. ``base_dir``
holds the tables ``documents``, ``labels`` and ``benchmark``.

Every stage takes null and empty texts, repeated rows and empty tables. Rows
without a ``doc_id``, and different texts under one, count as documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm import decontaminate, identifiers, packing, quality, simhash
from urna.llm.queries import TOKENIZER, labelled_documents
from urna.session import checkpointed
from urna.sources.lake import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Empty and null texts are scored like any other."""
    return quality.keep_good(docs, quality.train(labelled_documents(spark, base_dir, "quality")))


def _row_key() -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; one without an id only if none has any.

    Texts without words form one group.
    """
    rows = docs.withColumn("__row", _row_key())
    groups = simhash.near_duplicates(rows, shingle_words=3, max_distance=2, id_col="__row")
    ids = rows.select("__row", "doc_id").distinct()
    first = groups.select("__row", "component_id").distinct().join(ids, "__row").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row"))
    return rows.join(first, "__row", "left_semi").dropDuplicates(["doc_id", "__row"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of whose words fewer than one in twenty lie in benchmark passages; those without words stay."""
    rows = docs.withColumn("__row", _row_key())
    found = decontaminate.find_passages(rows.select(F.col("__row").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    contaminated = found.filter("contaminated").select(F.col("doc_id").alias("__row"))
    return rows.join(contaminated, "__row", "left_anti").select(*docs.columns)


def replace_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind and ``n_chars`` brought up to date."""
    clean = identifiers.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("identifiers", replace_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written once and read back by the next stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
