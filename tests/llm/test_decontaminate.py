"""Benchmark passages against a version that looks up every window in every text."""

import os
import re

from pyspark.sql import Row

from urna.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_passages(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    lengths = sorted({len(w) for w in windows})
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out[doc_id] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def found(docs, items):
    rows = decontaminate.find_passages(docs, items).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows}


PASSAGE = " ".join(f"term{i}" for i in range(20))
# Made-up documents around the passage, and odd rows.
DOCS = [
    (1, PASSAGE), (2, f"before, {PASSAGE.upper()}! after"), (3, " ".join(PASSAGE.split()[:12])), (4, None), (5, ""),
    (6, "short answer"), (7, "a short answer, a short answer"), (8, "filler " * 5000 + PASSAGE), (9, "the " * 40),
    (10, "ÄPFEL und İstanbul und Äpfel"), (11, "...!?"), (12, " ".join(PASSAGE.split()[:6] + ["x"] + PASSAGE.split()[7:13])),
    (13, PASSAGE + " " + PASSAGE), (14, "äpfel und istanbul"),
]
ITEMS = [(1, PASSAGE), (2, "Short answer"), (3, None), (4, ""), (5, "the " * 14), (6, "Äpfel und"), (7, "short answer"),
         (10, "ÄPFEL")]


def test_odd_documents_and_items(spark):
    docs = spark.createDataFrame([Row(doc_id=i, text=t, items="x", pos=1, term=2) for i, t in DOCS],
                                 "doc_id long, text string, items string, pos int, term int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert found(docs, items) == plain_passages(DOCS, ITEMS)
    assert found(docs, items.limit(0)) == plain_passages(DOCS, [])
    assert found(docs.limit(0), items) == {}


def test_proximity_match_is_reported_apart(spark):
    common = PASSAGE.replace("term6", "the")
    docs = spark.createDataFrame([(1, common), (2, common.replace(" the ", " a ")), (3, "the " * 9), (4, PASSAGE[:60])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, common)], "item_id long, text string")
    rows = decontaminate.find_passages(docs, items).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in rows} == {1: (["1"], []), 2: (["1"], []), 3: ([], []), 4: ([], [])} | {
        2: (["1"], [])}


def test_documents_table(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    items = spark.read.parquet(os.path.join(sf01, "benchmark.parquet"))
    expected = plain_passages([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(docs, items) == expected
    assert any(e[3] for e in expected.values())
