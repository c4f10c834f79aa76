"""Fingerprints and near-duplicate components against versions that compare all pairs."""

import os
import random

import xxhash

from urna.llm import simhash
from urna.operators.components import connected_components

# Made-up texts: copies, near copies, case and white-space variants, and odd rows.
BASE = " ".join(f"word{i}" for i in range(400))
TEXTS = [
    BASE, BASE, BASE.upper(), BASE.replace(" ", "\t\n"), BASE + " end", BASE.replace("word7 ", "other "),
    None, "", " \n ", "one", "one two", "One  Two", "one two three", "zwei ÄPFEL zwei ÄPFEL zwei", "nb sp", "a b c " * 30_000,
]


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c
                                for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=2):
    """Smallest id reachable, for ``{id: fingerprint}``."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_fingerprints_equal_the_plain_definition():
    for text in TEXTS:
        assert simhash.simhash(text, 3) == plain_fingerprint(text), (text or "")[:40]


def test_components_of_odd_texts(spark):
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = plain_components({i: plain_fingerprint(t) for i, t, _ in rows})
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == expected and len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == {i: plain_fingerprint(t) for i, t, _ in rows}
    twice = simhash.near_duplicates(docs.unionAll(docs)).collect()
    assert len(twice) == 2 * len(rows) and {r.doc_id: r.component_id for r in twice} == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_crowded_blocks_reach_the_same_components(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(250)}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    expected = plain_components({p: p % 2**64 for p, in signed})
    for crowded in (1, 10, 10_000):
        links = simhash.close_links(table, 2, crowded=crowded)
        low = {r.node: r.component for r in connected_components(links).collect()}
        assert {p: low.get(p, p) for p, in signed} == expected, crowded


def test_components_of_a_long_chain(spark):
    ids = list(range(500))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (901, 901)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in ids} | {900: 900, 901: 900}


def test_components_of_the_documents_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.select("doc_id", "text").collect()}
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == plain_components(prints)
