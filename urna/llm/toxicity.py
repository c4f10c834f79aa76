"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon assigns words to classes: insults, threats, targets (whom a clause is
about), negations and reported speech. Five small transducers each follow one of
these through a clause; composed, they form one machine whose final state names
the kind of clause it read, such as "insult, at target, negated". A kind's
weight is the log ratio of how often toxic and clean documents contain it, so a
clause counts for what it says as a whole and not for single words. Negation and
reported speech take weight off all kinds alike. Where few documents show what a
kind is worth, its weight stays near a starting value.

Insults are learned as word stems: beginnings of words that occur, in many
different contexts, almost only in toxic documents. They join a short general
lexicon, whose weights are learned in the same way.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.llm.labels import bounded_sample
from urna.session import checkpointed

# The grammar's lexicon and weights are fitted on at most this many labelled rows.
MAX_LABELLED = 20_000
# How surprising (G-squared statistic) a stem's lean towards toxic documents must be, and its least odds there.
MIN_SURPRISE = 32.0
MIN_ODDS = 20.0
# Weights that parts of a clause start with, and how many documents count as much as they do.
START = {"insult": 3.0, "insults": 4.0, "threat": 4.0, "at target": 1.0}
SOFTENING = {"negated": -6.0, "reported": -6.0}
START_ROWS = 20

# General words per class; a final * marks a stem.
LEXICON = {
    "insult": ["idiot*", "moron*", "scum*", "stupid*", "pathetic*", "worthless*", "disgusting*", "trash*",
               "loser*", "clown*"],
    "threat": ["kill*", "hurt*", "destroy*", "murder*", "burn*", "shoot*", "shot"],
    "target": ["you", "your", "yours", "he", "she", "they", "them", "him", "her", "those", "du", "dich", "ihr",
               "tu", "vous", "ils", "usted", "ellos"],
    "negation": ["not", "no", "never", "none", "isn't", "aren't", "nicht", "kein*", "nie", "pas", "jamais", "nunca"],
    "report": ["said", "says", "say", "called", "calls", "quoted", "wrote", "claimed", "sagte", "dit", "dijo"],
}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")

Arcs = Mapping[tuple[str, str], str]

# (state, word class) -> state; a class without an arc leaves the state as it is.
TRANSDUCERS: dict[str, Arcs] = {
    "insult": {("none", "insult"): "insult", ("insult", "insult"): "insults"},
    "threat": {("none", "threat"): "open", ("open", "target"): "threat", ("none", "target"): "aimed", ("aimed", "threat"): "threat"},
    "target": {("none", "target"): "at target"},
    "negation": {("none", "negation"): "negating", ("negating", "insult"): "negated", ("negating", "threat"): "negated"},
    "report": {("none", "report"): "reporting", ("reporting", "insult"): "reported", ("reporting", "threat"): "reported"},
}


def compose(machines: Iterable[Arcs]) -> dict[tuple, dict[str, tuple]]:
    """The machine that runs all given ones in step: joint state -> word class -> joint state."""
    machines = list(machines)
    classes = sorted({c for arcs in machines for _, c in arcs})
    start = ("none",) * len(machines)
    joint: dict[tuple, dict[str, tuple]] = {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if state not in joint:
            joint[state] = {c: tuple(arcs.get((s, c), s) for arcs, s in zip(machines, state)) for c in classes}
            waiting += joint[state].values()
    return joint


@dataclass
class Grammar:
    """Word classes, the composed machine, and a weight for every kind of clause."""

    words: dict[str, str]
    stems: dict[str, str]
    weights: dict[str, float] = field(default_factory=dict)
    softening: dict[str, float] = field(default_factory=lambda: dict(SOFTENING))
    prior: float = 0.0

    def __post_init__(self) -> None:
        self.machine = compose(TRANSDUCERS.values())
        self.start = ("none",) * len(TRANSDUCERS)
        self.lengths = sorted({len(s) for s in self.stems})
        self._finder = None

    def word_class(self, word: str) -> str | None:
        found = self.words.get(word)
        for n in self.lengths:
            found = found or self.stems.get(word[:n])
        return found

    def clause_kind(self, clause: str) -> str | None:
        """What the machine says of a clause in lower case; None without an insult or a threat at a target."""
        state = self.start
        for word in _WORD.findall(clause):
            name = self.word_class(word)
            if name:
                state = self.machine[state][name]
        if state[0] == "none" and state[1] != "threat":
            return None
        return ", ".join(s for s in state if s not in ("none", "open", "aimed", "negating", "reporting"))

    def clause_kinds(self, text: str | None) -> list[str]:
        """Kinds of all matching clauses of a whole text. Only clauses holding an insult or threat are read."""
        low = (text or "").lower()
        kinds, done = [], 0
        for at in self._hits(low):
            if at < done:
                continue
            begin = max(low.rfind(c, done, at) for c in ".!?;:\n") + 1
            end = _CLAUSE_END.search(low, at)
            stop = end.start() if end else len(low)
            kind = self.clause_kind(low[max(begin, done):stop])
            if kind:
                kinds.append(kind)
            done = stop
        return kinds

    def _hits(self, low: str) -> Iterator[int]:
        """Where words of the classes insult and threat begin."""
        if self._finder is None:
            import ahocorasick
            self._finder = ahocorasick.Automaton()
            for entry, name in [*self.words.items(), *self.stems.items()]:
                if name in ("insult", "threat"):
                    self._finder.add_word(entry, len(entry))
            self._finder.make_automaton()
        if len(self._finder):
            for last, size in self._finder.iter(low):
                at = last - size + 1
                if at == 0 or not low[at - 1].isalpha():
                    yield at

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}

    def weight(self, kind: str) -> float:
        """What a clause of this kind adds to the log odds; never less than nothing."""
        parts = kind.split(", ")
        plain = [p for p in parts if p not in self.softening]
        full = self.weights.get(", ".join(plain), sum(START[p] for p in plain))
        return max(0.0, full + sum(self.softening[p] for p in parts if p in self.softening))

    def probability(self, kinds: Iterable[str]) -> float:
        """Probability that a document with these clauses is toxic; each kind counts once."""
        odds = self.prior + sum(map(self.weight, set(kinds)))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def toxic_stems(sample: DataFrame, min_surprise: float = MIN_SURPRISE, min_odds: float = MIN_ODDS) -> list[str]:
    """Beginnings of words (4 to 8 letters) found almost only in toxic rows of ``sample(doc_id, text, label)``.

    Support is the smaller of two counts, of toxic documents with the stem and of
    different words before it, so neither a passage copied into many documents
    nor one very long document makes its words toxic.
    """
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean_rows, toxic_rows = totals.get(0, 0), totals.get(1, 0)
    if not clean_rows or not toxic_rows:
        return []
    words = sample.select("doc_id", "label", F.split(F.lower("text"), r"[^\p{L}]+").alias("w"))
    stems = F.explode(F.array(*[F.substring("word", 1, n) for n in range(4, 9)])).alias("stem")

    in_context = F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))
    toxic = words.filter("label = 1").select("doc_id", F.explode(in_context).alias("p")) \
        .select("doc_id", "p.word", "p.before").filter(F.length("word") >= 4) \
        .select("doc_id", "before", stems).distinct()
    support = toxic.groupBy("stem").agg(F.least(F.count_distinct("doc_id"), F.count_distinct("before")).alias("toxic"))
    least = min_surprise / (2 * math.log1p(clean_rows / toxic_rows))
    candidates = checkpointed(support.filter(F.col("toxic") >= least), "stems")
    clean = words.filter("label = 0").select("doc_id", F.explode(F.array_distinct("w")).alias("word")) \
        .filter(F.length("word") >= 4).select("doc_id", stems).join(candidates, "stem", "left_semi") \
        .groupBy("stem").agg(F.count_distinct("doc_id").alias("clean"))
    counted = candidates.join(clean, "stem", "left").fillna(0, ["clean"])
    share = toxic_rows / (clean_rows + toxic_rows)
    t, c = F.col("toxic"), F.col("clean")
    surprise = 2 * (t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0))
    kept = counted.filter((surprise >= min_surprise) & (t / toxic_rows >= min_odds * (c + 0.5) / clean_rows)) \
        .select("stem", "toxic")
    return _shortest_telling({r["stem"]: r["toxic"] for r in kept.collect()})


def _shortest_telling(support: Mapping[str, int]) -> list[str]:
    """Of nested stems the shortest, but spelled out as far as nearly all its support goes on."""
    fullest: dict[str, int] = defaultdict(int)
    for stem, n in support.items():
        for cut in range(4, len(stem)):
            fullest[stem[:cut]] = max(fullest[stem[:cut]], n)
    found: set[str] = set()
    for stem in sorted(support, key=lambda s: (len(s), s)):
        if fullest[stem] < 0.9 * support[stem] and not any(stem[:n] in found for n in range(4, len(stem))):
            found.add(stem)
    return sorted(found)


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> Grammar:
    """Fit lexicon and weights on ``doc_id, text, label`` (1: toxic; rows with a null label are ignored)."""
    known = labelled.filter(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"), "text")
    ids = bounded_sample(known.select("doc_id"), "doc_id", max_rows).distinct()
    sample = checkpointed(known.join(ids, "doc_id", "left_semi"), "labelled")
    words, stems = {}, {s: "insult" for s in toxic_stems(sample)}
    for name, entries in LEXICON.items():
        for entry in entries:
            (stems if entry.endswith("*") else words).setdefault(entry.rstrip("*"), name)
    grammar = Grammar(words, stems)

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "kinds": [sorted(set(grammar.clause_kinds(t))) for t in batch["text"]]})

    read = checkpointed(sample.select("label", "text").mapInPandas(kinds, "label int, kinds array<string>"), "kinds")

    def all_softened(modifier: str) -> Column:
        return F.when((F.size("kinds") > 0) & F.forall("kinds", lambda k: k.contains(modifier)), F.lit(modifier))

    by_kind = read.select("label", F.explode(F.concat("kinds", F.array(F.lit("all"), *map(all_softened, SOFTENING)))).alias("kind")) \
        .filter("kind is not null").groupBy("kind").pivot("label", [0, 1]).count().fillna(0).collect()
    rows = {r["kind"]: (r["0"], r["1"]) for r in by_kind}
    clean, toxic = rows.pop("all", (0, 0))
    grammar.prior = float(np.log((toxic + 1) / (clean + 1)))

    def learned(start: float, seen: tuple[int, int], value: float) -> float:
        return (START_ROWS * start + sum(seen) * value) / (START_ROWS + sum(seen))

    for kind, n in rows.items():
        parts = kind.split(", ")
        if not set(parts) & set(SOFTENING):
            ratio = float(np.log((n[1] + 0.5) / (toxic + 1)) - np.log((n[0] + 0.5) / (clean + 1)))
            grammar.weights[kind] = learned(sum(START[p] for p in parts), n, ratio)
    # Documents with nothing but softened clauses show how much of a clause's weight is left.
    usual = max(grammar.weights.values(), default=START["insult"])
    for modifier, start in SOFTENING.items():
        n = rows.get(modifier, (0, 0))
        left = float(np.log((n[1] + 0.5) / (n[0] + 0.5))) - grammar.prior
        grammar.softening[modifier] = learned(start, n, min(0.0, left - usual))
    return grammar


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id``, the probability ``score`` that the text is toxic, and ``clauses``, the kinds of its matching clauses.

    Every row is scored over its whole text, repeated ones as often as they occur;
    null and empty texts match nothing and other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = [grammar.clause_kinds(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [grammar.probability(k) for k in kinds],
                                "clauses": kinds})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInPandas(run, "doc_id long, score double, clauses array<string>")
