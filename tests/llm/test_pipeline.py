"""Each stage of the corpus pipeline on odd rows, and the whole pipeline against its stages' plain versions."""

import os
from collections import Counter

import pytest
from test_decontaminate import plain_passages
from test_simhash import plain_components, plain_fingerprint

import corpus_pipeline
from urna.llm import quality
from urna.llm.queries import labelled_documents

PROSE = " ".join(f"sentence {i} tells of river {i * 7} and its bridges." for i in range(60))
SCHEMA = "doc_id long, text string, lang string, n_chars int, component_id string, fingerprint string"


@pytest.fixture(scope="module")
def passage(spark, sf001):
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).filter("text is not null").collect()
    return max((r.text for r in items), key=len)


@pytest.fixture(scope="module")
def rows(passage):
    # Made-up documents: copies, rows without an id, different texts under one id, wordless and long texts, an address.
    texts = [(1, PROSE), (2, PROSE), (2, PROSE), (None, PROSE), (3, None), (4, ""), (None, "no number, own text"), (5, "first of two texts"),
             (5, "and here is the second of them"), (None, passage), (6, passage + " end"), (7, "write to a@b.org today"),
             (8, " ".join(f"w{i}" for i in range(50_000)))]
    return [(i, t, "en", len(t or ""), "x", "y") for i, t in texts]


def texts(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_near_duplicates_leave_one_row_of_each_group(spark, sf001, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    groups = plain_components({k: plain_fingerprint(r[1]) for k, r in enumerate(rows)})
    expected = Counter()
    for group in set(groups.values()):
        members = [rows[k] for k in groups if groups[k] == group]
        expected[min(((r[0], r[1]) for r in members), key=lambda r: (r[0] is None, r[0] or 0))] += 1
    assert kept.columns == docs.columns and texts(kept) == expected
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), sf001).count() == 0


def test_contaminated_rows_go_and_others_stay(spark, sf001, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    plain = plain_passages([(k, r[1]) for k, r in enumerate(rows)], items)
    kept = corpus_pipeline.drop_contaminated(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert texts(kept) == Counter((r[0], r[1]) for k, r in enumerate(rows) if not plain[k][3])
    assert sum(e[3] for e in plain.values()) == 2


def test_identifiers_go_and_rows_stay(spark, sf001, rows):
    docs = spark.createDataFrame(rows[:-1], SCHEMA)
    clean = corpus_pipeline.replace_identifiers(spark, docs, sf001).collect()
    assert len(clean) == len(rows) - 1
    assert "write to [EMAIL] today" in {r.text for r in clean}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in clean)


def test_whole_pipeline_on_a_small_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    model = quality.train(labelled_documents(spark, sf001, "quality"))
    good = {i: t for i, t in docs.items() if model.probability(model.margin(quality.shape_ngrams(t))) >= 0.5}
    group = plain_components({i: plain_fingerprint(t) for i, t in good.items()})
    first = [(i, t) for i, t in good.items() if group[i] == i]
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    plain = plain_passages(first, items)
    packed = corpus_pipeline.run(spark, sf001).collect()
    assert {r.doc_id for r in packed} == {i for i, _ in first if not plain[i][3]}
    assert 0 < len({r.doc_id for r in packed}) < len(first) < len(good) < len(docs)
