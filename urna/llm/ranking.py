"""Ranked lexical search with a prefix tree of documents.

Documents are restricted to the words that some search item uses. With its words
in order of frequency, each document is a path, and documents with equal
beginnings share it: a frequent-pattern tree. Every node knows, for all documents
below it, the highest count of each word and the least length measure, which
bound the score any of them can reach for an item. The search goes depth first,
best child first, and leaves out subtrees that can't enter the item's best list.

A task builds one tree per batch of its documents and carries the best lists from
tree to tree, so it holds a bounded number of documents and returns a bounded
number of rows per item. Items are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urna.session import checkpointed

ITEM_BLOCK = 256
# A subtree of at most this many documents isn't split further.
LEAF = 32
UNIT = 1_000_000_000

# ASCII letters are lower-cased; digits and bytes of other characters stay; all else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def restricted_vectors(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """``doc_id``, its number of words ``n``, and the ``codes`` and ``counts`` of its words in the vocabulary."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = {word: k for k, word in enumerate(vocabulary, 1)}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                codes, counts = np.unique(np.fromiter(filter(None, map(code.get, found)), np.int32), return_counts=True)
                rows.append((doc_id, len(found), codes - 1, counts.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "codes", "counts"])

    return docs.mapInPandas(run, "doc_id long, n long, codes array<int>, counts array<int>")


def part_scores(weight: np.ndarray, count: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a word adds to a document's score: more for higher counts and for shorter documents."""
    return weight * (UNIT * count // (1000 * count + 8 * measure))


@dataclass
class Tree:
    """Documents in path order, and nodes that each cover a range of them.

    ``codes`` and ``counts`` hold all documents' words one after another, those of
    document ``d`` from ``begins[d]`` to ``begins[d + 1]``.
    """

    ids: np.ndarray
    measure: np.ndarray
    begins: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    spans: list[tuple[int, int]] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, size: int) -> None:
        """Split the documents at the words where their paths part, and note each node's bounds for ``size`` words."""
        lengths = np.diff(self.begins)
        waiting = [(0, len(self.ids), 0, -1)]
        while waiting:
            low, high, depth, parent = waiting.pop()
            cuts = np.zeros(0, int)
            while high - low > LEAF and not len(cuts) and lengths[low:high].max() > depth:
                # Documents whose path ends here come first.
                at = np.minimum(self.begins[low:high] + depth, max(len(self.codes) - 1, 0))
                word = np.where(lengths[low:high] > depth, self.codes[at], -1)
                cuts, depth = np.flatnonzero(np.diff(word)) + low + 1, depth + 1
            node = len(self.spans)
            self.spans.append((low, high))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            edges = [low, *cuts.tolist(), high]
            if len(cuts):
                waiting += [(a, b, depth, node) for a, b in zip(edges, edges[1:])]
        self.most = np.zeros((len(self.spans), size), np.int32)
        self.least = np.zeros(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):  # children come after their parents
            low, high = self.spans[node]
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
            else:
                part = slice(self.begins[low], self.begins[high])
                np.maximum.at(self.most[node], self.codes[part], self.counts[part])
            self.least[node] = self.measure[low:high].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this tree's documents as ``(-score, id)``, in order; scores are above 0."""
        bound = part_scores(weights[terms], self.most[:, terms].astype(np.int64), self.least[:, None]).sum(axis=1)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bound[node] < (-best[-1][0] if len(best) == k else 1):
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bound.__getitem__)
                continue
            low, high = self.spans[node]
            part = slice(self.begins[low], self.begins[high])
            measure = np.repeat(self.measure[low:high], np.diff(self.begins[low:high + 1]))
            total = np.concatenate(([0], np.cumsum(part_scores(weights[self.codes[part]], self.counts[part], measure))))
            scores = np.diff(total[self.begins[low:high + 1] - self.begins[low]])
            good = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
            best = sorted(best + list(zip((-scores[good]).tolist(), self.ids[low + good].tolist())))[:k]
        return best


def build_tree(rows: pd.DataFrame, place: np.ndarray, measure: np.ndarray) -> Tree:
    """A tree of ``rows(doc_id, codes, counts)``; ``place`` is each word's place in the order of frequency."""
    paths = []
    for codes, counts in zip(rows["codes"], rows["counts"]):
        own = place[codes]
        order = np.argsort(own)
        paths.append((own[order].astype(">i4").tobytes(), own[order], counts[order]))
    order = sorted(range(len(paths)), key=lambda i: paths[i][0])
    begins = np.concatenate(([0], np.cumsum([len(paths[i][1]) for i in order]))).astype(np.int64)
    tree = Tree(rows["doc_id"].to_numpy()[order], measure[order], begins,
                np.concatenate([paths[i][1] for i in order]), np.concatenate([paths[i][2] for i in order]).astype(np.int64))
    tree.grow(len(place))
    return tree


def _search_block(docs: DataFrame, items: Mapping[object, set[bytes]], k: int) -> DataFrame:
    """``number, doc_id, score``: for the item of each number, at least its ``k`` best documents."""
    vocabulary = sorted(set().union(*items.values()))
    vectors = checkpointed(restricted_vectors(docs, vocabulary), "vectors")
    filled, length = vectors.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        frequency[r["code"]] = r["count"]
    order = np.argsort(-frequency, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(frequency[c]) + 1))) for c in order], np.int64)
    code = {word: k for k, word in enumerate(vocabulary)}
    terms = [np.array(sorted(place[code[w]] for w in own), np.int64) for own in items.values()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in terms]
        for batch in batches:
            if len(batch):
                tree = build_tree(batch, place, 10 + 90 * batch["n"].to_numpy() * filled // length)
                for i, own in enumerate(terms):
                    mine = np.zeros(len(weights), np.int64)
                    mine[own] = weights[own]
                    best[i] = tree.search(own, mine, k, best[i])
        yield pd.DataFrame([(i, doc_id, -score) for i, found in enumerate(best) for score, doc_id in found],
                           columns=["number", "doc_id", "score"])

    return vectors.filter(F.size("codes") > 0).mapInPandas(run, "number int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` best documents: ``item_id, rank, doc_id, score``, highest score first, ties to the smaller id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Rare words and repeated ones count more, long
    documents less; scores are whole numbers and only those above 0 are returned.
    Null and empty texts have no words. Documents without an id are left out. A
    repeated document counts and is ranked as often as it occurs; an item id that
    occurs several times is searched once, with the words of all its rows. Empty
    tables give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    for block in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item_id, set()).update(words(text))
        if any(terms.values()):
            names = spark.createDataFrame(list(enumerate(terms)), f"number int, {found.schema['item_id'].simpleString().replace(':', ' ')}")
            found = found.unionByName(_search_block(docs, terms, k).join(F.broadcast(names), "number").select(*found.columns))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
