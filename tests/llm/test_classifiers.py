"""Toxicity, quality and language: held-out accuracy on the tables, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from urna.llm import language, quality, queries, toxicity

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !!"), (5, "word " * 60_000), (6, "é"), (6, "é")]


@pytest.fixture(scope="module")
def sf1(sf01):
    return os.path.join(os.path.dirname(sf01), "sf0.1")


def held_out_results(spark, folder, scored, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("label")).collect()
    caught = [r.predicted for r in rows if r.label == 1]
    wrong = [r.predicted for r in rows if r.label == 0]
    return sum(caught) / len(caught), sum(wrong) / len(wrong)


def test_held_out_toxicity(spark, sf1):
    caught, wrong = held_out_results(spark, sf1, queries.toxicity_scores(spark, sf1), "toxic")
    assert caught > 0.85 and wrong < 0.03


def test_held_out_quality(spark, sf1):
    caught, wrong = held_out_results(spark, sf1, queries.quality_scores(spark, sf1), "quality")
    assert caught > 0.98 and wrong < 0.05


def test_held_out_language(spark, sf1):
    known = spark.read.parquet(os.path.join(sf1, "documents.parquet")).select("doc_id", "lang").filter("lang is not null")
    rows = queries.document_languages(spark, sf1).filter("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.99 * len(rows)


def test_odd_rows_and_empty_training(spark):
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in ODD], "doc_id long, text string, score double")
    nothing = spark.createDataFrame([], "doc_id long, text string, label int, lang string")
    for module in (toxicity, quality):
        scores = [r.score for r in module.score(docs, module.train(nothing)).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        assert module.score(docs.limit(0), module.train(nothing)).count() == 0
    model = language.fit(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and found[5] in ("en", "de")
    assert {r.lang_pred for r in language.predict(docs, language.train(nothing)).collect()} == {"und"}


def test_clauses_are_scored_as_a_whole():
    grammar = toxicity.Grammar({"you": "target", "not": "negation", "said": "report", "hurt": "threat"}, {"idiot": "insult"})
    kinds = grammar.clause_kinds("You idiots! He said idiot. You are not an idiot; I hurt my foot. I hurt you")
    assert kinds == ["insult, at target", "insult, reported", "insult, at target, negated", "threat, at target"]


def test_threats_before_and_after_their_target(spark):
    # Made-up threats.
    grammar = toxicity.train(spark.createDataFrame([], "doc_id long, text string, label int"))
    for text in ("I will hurt you", "You will burn", "he deserves to be shot"):
        assert grammar.clause_kinds(text) == ["threat, at target"], text
    assert grammar.clause_kinds("You will not burn") == ["threat, at target, negated"]
    assert grammar.clause_kinds("The toast will burn. You will see") == []


def test_softened_clauses_weigh_less(spark, sf1):
    # Made-up insults and threats, said, denied and reported; scored without training and as the documents teach it.
    plain = ["You are an idiot", "They are idiots", "I will kill you"]
    soft = ["You are not an idiot", "He said they are idiots", "I will not kill you", "She never called you stupid"]
    untrained = toxicity.train(spark.createDataFrame([], "doc_id long, text string, label int"))
    for grammar in (untrained, toxicity.train(queries.labelled_documents(spark, sf1, "toxic"))):
        scores = {t: grammar.probability(grammar.clause_kinds(t)) for t in plain + soft}
        assert min(scores[t] for t in plain) >= 0.7 > max(scores[t] for t in soft), scores
        both = grammar.probability(grammar.clause_kinds(". ".join(plain + soft)))
        assert both >= max(scores.values())


def test_languages_are_learned_from_whole_texts(spark):
    # Each text opens with the same long header; its own language shows only later.
    header, words = "lorem ipsum dolor sit amet " * 200, {"en": "the cat and the dog that were here ", "de": "der Hund und die Katze waren nicht hier "}
    rows = [(i, header + words[name] * 100, name) for i, name in enumerate(["en", "de"] * 10)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict([header + words["de"] * 100, words["en"], words["de"]])[0] == ["de", "en", "de"]


def test_words_repeat_only_if_all_of_them_is_equal():
    same, other = (quality.shape_ngrams(f"a {w} b").tolist() for w in ("longwording longwording", "longwording longwordish"))
    assert same != other and other == quality.shape_ngrams("a firstwording otherwordish b").tolist()
