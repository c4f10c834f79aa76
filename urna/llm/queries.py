"""Jobs over the landed corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, base_dir)`` and returns a DataFrame. Where training
labels are needed they come from documents outside the held-out fold only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm import (
    decontaminate,
    hyperminhash,
    identifiers,
    language,
    licences,
    packing,
    quality,
    ranking,
    simhash,
    toxicity,
    whitening,
)
from urna.llm.labels import held_out
from urna.sources.lake import read_table

TOKENIZER = "word_bpe_49k.json"


def labelled_documents(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """Documents with a label, without the held-out third."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col(label).alias("label"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.filter(~held_out("doc_id", 3, 1)).join(labels, "doc_id")


def _with_fold(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: probability, the decision at 0.7, and the kinds of clauses behind it."""
    grammar = toxicity.train(labelled_documents(spark, base_dir, "toxic"))
    return _with_fold(toxicity.score(read_table(spark, base_dir, "documents"), grammar), 0.7)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: probability of being good, and the decision at 0.5."""
    model = quality.train(labelled_documents(spark, base_dir, "quality"))
    return _with_fold(quality.score(read_table(spark, base_dir, "documents"), model), 0.5)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = language.train(docs.filter(~held_out("doc_id", 5, 0)))
    return language.predict(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they make it contaminated."""
    found = decontaminate.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def personal_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts per format, a digest of their places, and all places."""
    found = identifiers.find_identifiers(read_table(spark, base_dir, "documents"))
    known = list(identifiers.FORMATS)
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in known],
                        F.sha2(identifiers.span_list(known), 256).alias("base_sha256"),
                        identifiers.span_list([*known, identifiers.OTHER]).alias("spans"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every paragraph of the documents that is a known licence notice, with its family."""
    return licences.scan_licences(read_table(spark, base_dir, "documents"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 main components of every vector, whitened; each distinct vector counts once in the fit."""
    vectors = whitening.whole_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", 64, 1_000_000)
    return whitening.whiten(vectors, 16).withColumnRenamed("id", "vec_id") \
        .withColumn("deviation", F.col("deviation").try_cast("long"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item's words best."""
    return ranking.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), 10)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, one document of each marked to keep."""
    return hyperminhash.near_duplicates(read_table(spark, base_dir, "documents"), 80)
