"""Ranked search against scoring every document for every item."""

import math
import random
import re

from urna.llm import ranking

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    """``docs``: [(id, text)]; ``items``: {id: [texts]}."""
    split = [(i, plain_words(t)) for i, t in docs]
    filled, length = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    out = []
    for item, texts in items.items():
        terms, scored = {w for t in texts for w in plain_words(t)}, []
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in w for _, w in split) + 1))) for t in terms}
        for i, w in split:
            if w:
                m = 10 + 90 * len(w) * filled // length
                scored.append((-sum(weight[t] * (10 ** 9 * w.count(t) // (1000 * w.count(t) + 8 * m)) for t in terms), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1) if s < 0]
    return sorted(out, key=str)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(ranking, "ITEM_BLOCK", 9)
    monkeypatch.setattr(ranking, "LEAF", 4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "ÜBER", "naïve", "x1", "日本"]
    # Made-up texts; frequent words come first in the vocabulary. Copies give ties.
    texts = [" ,.\n"[draw.randrange(4)].join(vocabulary[int(draw.random() ** 3 * 65)] for _ in range(draw.randint(0, 40))) for _ in range(400)]
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts + texts[:30] + ["W1 w2"] * 20 + [None, "", "!?", "w3 " * 50_000])]
    items = {i: [" ".join(draw.sample(vocabulary, draw.randint(1, 12)))] for i in range(20)} | {50: ["W1-w2 w1"], 51: [None], 52: ["unheard of"], 53: ["w5", "x1"]}
    table = spark.createDataFrame([(i, t, 3) for i, t in docs] + [(None, "w1 w2", 3)], "doc_id long, text string, n int")
    wanted = spark.createDataFrame([(i, t, 5) for i, ts in items.items() for t in ts], "item_id int, text string, rank int")
    got = sorted(map(tuple, ranking.rank_documents(table, wanted, 10).collect()), key=str)
    assert got == plain_ranking(docs, items, 10)
    monkeypatch.setattr(ranking, "ITEM_BLOCK", 500)
    assert ranking.rank_documents(table.limit(0), wanted, 10).count() == 0
    assert ranking.rank_documents(table, wanted.limit(0), 10).count() == 0
