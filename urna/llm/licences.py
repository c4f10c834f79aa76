"""Finding licence notices in a corpus with a trained paragraph classifier.

Word pairs of the texts are looked up in known notice wordings. Where most pairs
of a wording stand in their order, there may be a notice, however its lines are
wrapped; the wording that fits best names the licence. A sparse logistic
regression over word n-grams then reads the place with a few words around it.
It learned the families from varied wordings, and the unknown class from other
paragraphs and from sentences that deny a licence. Its probability of a notice is calibrated
on rows that it was not fitted to. A notice counts if both agree on the family.
Search, scoring and confirmation are DataFrame expressions; the fits are Spark's own.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.llm.identifiers import running
from urna.llm.labels import bounded_sample
from urna.session import checkpointed

UNKNOWN = "unknown"
# Names of related licences; each family's usual wordings are built from them.
GNU = {"GPL": "general", "LGPL": "lesser general", "AGPL": "affero general"}
CREATIVE_COMMONS = {
    "CC-BY": "attribution",
    "CC-BY-SA": "attribution-sharealike",
    "CC-BY-ND": "attribution-noderivatives",
    "CC-BY-NC": "attribution-noncommercial",
    "CC-BY-NC-SA": "attribution-noncommercial-sharealike",
    "CC-BY-NC-ND": "attribution-noncommercial-noderivatives",
}
# Usual wordings of licence notices, by family (SPDX identifiers where there is one).
NOTICES = {
    "Apache-2.0": [
        "licensed under the apache license, version 2.0",
        "you may not use this file except in compliance with the license",
        "released under the apache license 2.0",
    ],
    "MIT": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "BSD": [
        "redistribution and use in source and binary forms, with or without modification, are permitted",
        "licensed under the bsd license",
    ],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license, v. 2.0"],
    "proprietary": ["all rights reserved"],
    **{family: [
        f"licensed under the gnu {name} public license",
        f"this program is free software: you can redistribute it and/or modify it under the terms of the gnu {name} public license",
        f"this library is free software; you can redistribute it and/or modify it under the terms of the gnu {name} public license",
    ] for family, name in GNU.items()},
    **{family: [
        f"licensed under {family}",
        f"licensed under a creative commons {name}",
    ] for family, name in CREATIVE_COMMONS.items()},
}
# What turns a wording into its opposite, and the words it stands before.
DENIALS = ["not", "never", "no longer", "neither", "not yet"]
_DENIED = {"licensed", "released", "free", "hereby", "permitted", "subject", "all", "redistribution", "you"}
# Corpus texts that lend words to the training rows, at most, and the words taken from each.
MAX_UNKNOWN = 2_000
SAMPLE_WORDS = 24
SAMPLE_CHARS = 400
# Words on either side of a place that the classifier reads too.
AROUND = 4
MIN_PROBABILITY = 0.5
# Share of a known wording's word pairs that a notice must hold.
MIN_SHARED = 0.8
# Words that may be added to or missing from a wording before its parts no longer count as one notice.
MAX_SHIFT = 4
_WORD = r"[\p{L}\p{N}]+"
_VOCABULARY = r"licen[cs]e|rights reserved|permission|redistribut|mozilla|compliance|gnu"


def _tokens(folded: Column) -> Column:
    return F.array_remove(F.split(folded, r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column) -> Column:
    """Distinct words and word pairs."""
    after = F.slice(words, F.lit(2), F.size(words))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def wordings() -> list[tuple[str, list[str]]]:
    """Family and words of every known wording."""
    return [(family, re.findall(r"[^\W_]+", text.lower())) for family, texts in NOTICES.items() for text in texts]


def closest_family(words: list[str]) -> str:
    """The family whose wording shares the most word pairs with ``words``; among equals, that of the longest wording."""
    own = set(zip(words, words[1:]))
    return max((sum(p in own for p in zip(w, w[1:])) / (len(w) - 1), len(w), family) for family, w in wordings())[2]


def telling_words() -> list[str]:
    """Words of which every notice holds at least one.

    Of a wording's n pairs a notice may lack n - MIN_SHARED * n, so among one
    more than that it must hold one; the longest pairs are the rarest in other texts.
    """
    found = set()
    for _, words in wordings():
        pairs = sorted(zip(words, words[1:]), key=lambda p: (-len(p[0] + p[1]), p))
        found.update(max(p, key=len) for p in pairs[:len(pairs) - math.ceil(MIN_SHARED * len(pairs)) + 1])
    return sorted(found)


def training_rows(samples: list[list[str]]) -> list[tuple[str, str, list[str]]]:
    """``family, kind, words``: wordings whole and without any one word, denied wordings, and other paragraphs.

    Wordings stand between words of the samples. One that lost the word telling
    it from a related licence is left out.
    """
    rows = [(UNKNOWN, "other", words) for words in samples]

    def nearby(step: int) -> list[str]:
        sample = samples[len(rows) * step % len(samples)] if samples else []
        at = len(rows) % max(len(sample) - AROUND + 1, 1)
        return sample[at:at + len(rows) % (AROUND + 1)]

    def add(family: str, kind: str, words: list[str]) -> None:
        rows.append((family, kind, nearby(7) + words + nearby(11)))

    for family, words in wordings():
        for out in range(len(words) + 1):
            variant = words[:out] + words[out + 1:]
            if closest_family(variant) == family:
                add(family, "notice", variant)
                add(family, "notice", ["is", *variant])
        at = next(i for i, w in enumerate(words) if w in _DENIED)
        for denial in DENIALS:
            for lead in ([], ["is"], ["was"], ["are"]):
                add(UNKNOWN, "denied", words[:at] + lead + denial.split() + words[at:])
    return rows


def _class_scores(rows: DataFrame, weights: DataFrame, intercepts: list[float], by: list[str]) -> DataFrame:
    """``by`` and ``scores``, one for each class, of rows with ``words``."""
    # The weights belong to n-grams of the bounded training rows.
    hits = rows.select(*by, F.explode(_grams(F.col("words"))).alias("gram")).join(F.broadcast(weights), "gram", "left")
    return hits.groupBy(*by).agg(F.array(*[
        F.coalesce(F.sum(F.get("weights", F.lit(k))), F.lit(0.0)) + b for k, b in enumerate(intercepts)]).alias("scores"))


def _margin(scores: Column, unknown: int) -> Column:
    """Log odds of all families together against the unknown class."""
    top = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda a, s: a + F.exp(s - top)) - F.exp(F.get(scores, F.lit(unknown)) - top)
    return F.log(F.greatest(total, F.lit(1e-300))) + top - F.get(scores, F.lit(unknown))


def train(docs: DataFrame) -> tuple[list[str], DataFrame, list[float], tuple[float, float]]:
    """Classes, weights of each n-gram, intercepts, and slope and intercept of the calibrated log odds of a notice."""
    spark = docs.sparkSession
    text = F.lower(F.col("text").cast("string"))
    # A passage that starts anywhere in its text stands for it, so that no whole text is sorted.
    passages = docs.select(text.alias("text")).filter((F.length("text") > 0) & ~F.col("text").rlike(_VOCABULARY)).select(
        F.substring("text", (F.pmod(F.xxhash64("text"), F.length("text")) + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    words = bounded_sample(passages, "text", MAX_UNKNOWN).select(_tokens(F.col("text")).alias("w")).filter(F.size("w") > 0)
    samples = [r[0] for r in words.select(F.slice("w", 1, SAMPLE_WORDS)).collect()]
    made = training_rows(samples)
    counts: dict[tuple[str, str], int] = {}
    for family, kind, _ in made:
        counts[family, kind] = counts.get((family, kind), 0) + 1
    families = sorted({family for family, _, _ in made} | {UNKNOWN})
    # Every fourth row is kept for calibration.
    rows = checkpointed(spark.createDataFrame(
        [(i, float(families.index(f)), 1.0 / counts[f, k], i % 4 == 3, w) for i, (f, k, w) in enumerate(made)],
        "id int, label double, weight double, held_out boolean, words array<string>").coalesce(1), "training")
    fitted = rows.filter("not held_out").withColumn("grams", _grams(F.col("words")))
    # An n-gram of a single row says nothing about others.
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2, vocabSize=2**31 - 1).fit(fitted)
    fit = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=0.0005, weightCol="weight", maxIter=25, tol=1e-4).fit(
        vocabulary.transform(fitted).select("features", "label", "weight"))
    found = fit.coefficientMatrix.toArray().T
    weights = spark.createDataFrame([(gram, [float(x) for x in found[i]]) for i, gram in enumerate(vocabulary.vocabulary) if found[i].any()],
                                    "gram string, weights array<double>")
    intercepts = [float(b) for b in fit.interceptVector]
    unknown = families.index(UNKNOWN)
    scored = _class_scores(rows.filter("held_out"), weights, intercepts, ["id", "label", "weight"])
    curve = LogisticRegression(regParam=0.001, weightCol="weight", maxIter=10).fit(scored.select(
        array_to_vector(F.array(_margin(F.col("scores"), unknown))).alias("features"),
        (F.col("label") != unknown).cast("double").alias("label"), "weight"))
    return families, weights, intercepts, (float(curve.coefficients[0]), float(curve.intercept))


def wording_places(docs: DataFrame) -> DataFrame:
    """Where texts hold most of a known wording: ``doc_id, text_key, start, end`` in words, ``family`` and ``shared``.

    Pairs count together while the words between them are those of the wording,
    but for MAX_SHIFT. Of overlapping places the one that fits best is kept,
    and among equals the longest wording.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(n, family, len(w) - 1, place, a, b) for n, (family, w) in enumerate(wordings()) for place, (a, b) in enumerate(zip(w, w[1:]))],
        "wording int, family string, size int, place int, word string, after string")
    words = docs.select("doc_id", "text_key", _tokens(F.lower("text")).alias("word")) \
        .withColumn("after", F.slice("word", F.lit(2), F.size("word")))
    pairs = words.select("doc_id", "text_key", F.posexplode(F.arrays_zip("word", "after")).alias("at", "pair")) \
        .select("doc_id", "text_key", "at", "pair.word", "pair.after")
    hits = pairs.join(F.broadcast(known), ["word", "after"])  # a few hundred pairs
    # Cells of twice the allowed shift, laid out twice, so that every notice lies within one.
    cells = F.explode(F.array(*[F.floor((F.col("at") - F.col("place")) / (2 * MAX_SHIFT) + half) * 2 + int(2 * half) for half in (0.0, 0.5)]))
    places = hits.withColumn("cell", cells).groupBy("doc_id", "text_key", "wording", "family", "size", "cell").agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, place)"))).alias("held"), F.min("at").alias("start"), (F.max("at") + 2).alias("end")) \
        .withColumn("shared", F.col("held") / F.col("size")).filter(F.col("shared") >= MIN_SHARED)
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "wording", "cell")
    apart = F.coalesce(F.col("start") >= F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return places.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(in_text)) \
        .groupBy("doc_id", "text_key", "group").agg(F.max(F.struct("shared", "size", "family", "start", "end")).alias("best")) \
        .select("doc_id", "text_key", "best.start", "best.end", "best.family", "best.shared")


def possible_notices(docs: DataFrame) -> DataFrame:
    """Places of known wordings with their lines: ``doc_id, paragraph, family, shared, text``, and the ``words`` there.

    Only texts containing some telling word are split into words.
    """
    low = F.lower("text")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .filter(reduce(or_, [low.contains(w) for w in telling_words()])).withColumn("text_key", F.xxhash64("text"))
    places = wording_places(texts).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "family", "shared"))).alias("found"))
    both = texts.alias("t").join(places.alias("p"), F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.text_key") == F.col("p.text_key"))) \
        .select("t.doc_id", "text", "found", F.split(low, _WORD, -1).alias("gaps"), _tokens(low).alias("w"), F.split("text", "\n").alias("lines"))

    def breaks(first: Column, last: Column) -> Column:
        """Line breaks before the words from ``first`` to ``last``."""
        gaps = F.array_join(F.slice("gaps", first + 1, last - first + 1), "")
        return F.length(gaps) - F.length(F.replace(gaps, F.lit("\n"), F.lit("")))

    # Counted from one place to the next, so that many places in a long text take linear time.
    steps = F.transform("found", lambda f, i: breaks(F.when(i > 0, F.get("found", i - 1)["start"] + 1).otherwise(0), f["start"]))
    placed = both.withColumn("first", running(steps, lambda a, b: a + b)) \
        .select("doc_id", "gaps", "w", "lines", F.explode(F.arrays_zip("found", "first")).alias("n")) \
        .select("doc_id", "gaps", "w", "lines", "n.found.*", F.col("n.first").alias("paragraph"))
    begin = F.greatest(F.col("start") - AROUND, F.lit(0))
    return placed.select(
        "doc_id", "paragraph", "family", "shared",
        F.array_join(F.slice("lines", F.col("paragraph") + 1, breaks(F.col("start") + 1, F.col("end") - 1) + 1), "\n").alias("text"),
        F.slice("w", begin + 1, F.col("end") + AROUND - begin).alias("words"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices: ``doc_id, paragraph, family, probability, shared, text``, one row per notice.

    ``paragraph`` is the number of the notice's first line, from 0, and ``text``
    its whole lines. ``shared`` is the part of the known wording that it holds.
    Of several notices of one family that start in a line, the best is reported.
    Null and empty texts have none; repeated rows are reported once; an empty table gives no rows.
    """
    families, weights, intercepts, (slope, shift) = train(docs)
    kept = ["doc_id", "paragraph", "family", "shared", "text"]
    notices = checkpointed(possible_notices(docs), "notices").withColumn("words_key", F.xxhash64("words"))
    scored = _class_scores(notices, weights, intercepts, [*kept, "words_key"])
    unknown = families.index(UNKNOWN)
    named = [F.struct(F.get("scores", F.lit(k)).alias("score"), F.lit(f).alias("family")) for k, f in enumerate(families) if k != unknown]
    probability = 1 / (1 + F.exp(-(slope * _margin(F.col("scores"), unknown) + shift)))
    return scored.withColumn("probability", probability) \
        .filter((F.col("probability") >= MIN_PROBABILITY) & (F.array_max(F.array(*named))["family"] == F.col("family"))) \
        .groupBy("doc_id", "paragraph", "family").agg(F.max(F.struct("probability", "shared", "text")).alias("best")) \
        .select("doc_id", "paragraph", "family", "best.*")
