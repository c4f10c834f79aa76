"""Language identification with string kernels.

Two texts are compared by the byte n-grams of one to three letters that both
contain (a blended-spectrum presence kernel, scaled to 1 for equal sets). The
kernel values against a fixed set of landmark texts give each text Nystroem
features, on which one ridge regression per language is fitted. Texts are read
in segments so that long ones do not contain every n-gram; a text's scores are
the means over its segments. Scoring a batch is two matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.llm.labels import bounded_sample

BUCKETS = 4096
SEGMENT_BYTES = 2048
# Texts whose n-gram sets are held at once; the sets take eight times as much.
PORTION_CHARS = 1 << 20
# The model is fitted on at most this many labelled texts and as many landmarks as given here.
MAX_LABELLED = 4_000
LANDMARKS = 256
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.full(256, 32, np.uint32)  # everything but letters counts as a blank
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def segment_ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Presence of hashed n-grams (segments x BUCKETS, 0 or 1) and the text each segment belongs to."""
    raw = [np.frombuffer(b" " + (t or "").encode("utf-8", "surrogatepass") + b" ", np.uint8) for t in texts]
    segments = [-(-len(r) // SEGMENT_BYTES) for r in raw]
    owner = np.repeat(np.arange(len(raw)), segments)
    present = np.zeros((len(owner), BUCKETS), np.float32)
    first = np.concatenate(([0], np.cumsum(segments)[:-1])) if len(raw) else []
    for r, at in zip(raw, first):
        letters = _FOLD[r]
        row = (at + np.arange(len(r)) // SEGMENT_BYTES) * BUCKETS
        code = np.zeros(len(r), np.uint32)
        for n in range(min(3, len(r))):
            code = code[:len(r) - n] * np.uint32(257) + letters[n:]
            mixed = code * np.uint32(2654435761)
            present.ravel()[row[:len(r) - n] + (mixed >> np.uint32(20))] = 1
    return present, owner


def portions(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The texts in parts of bounded size together, and the number of each part's text."""
    rows, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), PORTION_CHARS):
            part = text[at:at + PORTION_CHARS]
            rows.append(i)
            parts.append(part)
            size += len(part) + SEGMENT_BYTES
            if size > PORTION_CHARS:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if parts:
        yield np.array(rows), parts


@dataclass
class KernelModel:
    """Landmark n-gram sets and, per language, one weight for each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        shared = present @ self.landmarks.T
        sizes = np.sqrt(np.outer(present.sum(axis=1), self.landmarks.sum(axis=1)))
        return shared / np.maximum(sizes, 1)

    def text_kernels(self, texts: Sequence[str | None]) -> np.ndarray:
        """Kernel values of whole texts: the means over their segments."""
        total, segments = np.zeros((len(texts), len(self.landmarks))), np.zeros(len(texts))
        for rows, parts in portions(texts):
            present, owner = segment_ngrams(parts)
            np.add.at(total, rows[owner], self.kernel(present))
            np.add.at(segments, rows[owner], 1)
        return total / np.maximum(segments, 1)[:, None]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.text_kernels(texts) @ self.weights
        odds = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
        best = scores.argmax(axis=1)
        sure = odds[np.arange(len(texts)), best] / odds.sum(axis=1)
        worded = [bool(t) and _LETTER.search(t) is not None for t in texts]
        return [self.languages[b] if w else UNDETERMINED for b, w in zip(best, worded)], np.where(worded, sure, 0.0)


def fit_weights(landmarks: np.ndarray, kernels: np.ndarray, languages: Sequence[str], ridge: float = 1e-2) -> KernelModel:
    """Nystroem features from kernel values against landmarks, then ridge regression of +1 / -1 for each language."""
    names = sorted(set(languages))
    model = KernelModel(names, landmarks, np.zeros((0, 0)))
    if not names:
        return model
    value, vector = np.linalg.eigh(model.kernel(landmarks).astype(float))
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    features = kernels @ root
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * len(languages) / len(names) * np.eye(features.shape[1]),
                             features.T @ target)
    model.weights = root @ solved
    return model


def landmark_sets(texts: Sequence[str]) -> np.ndarray:
    """N-gram sets of short texts, one segment each."""
    present, owner = segment_ngrams(texts)
    return present[np.searchsorted(owner, np.arange(len(texts)))]


def fit(texts: Sequence[str], languages: Sequence[str]) -> KernelModel:
    """Fit on short texts that are all landmarks."""
    landmarks = landmark_sets(texts)
    return fit_weights(landmarks, KernelModel([], landmarks, np.zeros((0, 0))).text_kernels(texts), languages)


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> KernelModel:
    """Fit on the whole texts of ``doc_id, text, lang``; rows without a language or text are ignored.

    At most ``max_rows`` rows are used, in equal shares of all languages, chosen
    by hashed id. The first of each share give the landmarks, by a segment from
    their middle. Texts stay where they are; their kernel values come to the driver.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    names = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not names:
        return KernelModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0)))
    middle = F.greatest((F.length("text") / 2 - SEGMENT_BYTES / 2).cast("int"), F.lit(0)) + 1
    parts, chosen = [], []
    for name in names:
        own = known.filter(F.col("lang") == name)
        ids = bounded_sample(own.select("doc_id"), "doc_id", max(1, max_rows // len(names))).distinct()
        parts.append(own.join(ids, "doc_id", "left_semi").select("lang", "text"))
        first = bounded_sample(own.select("doc_id", F.substring("text", middle, F.lit(SEGMENT_BYTES)).alias("text")), "doc_id",
                               max(1, LANDMARKS // len(names)))
        chosen += sorted(r["text"] for r in first.collect())
    model = KernelModel([], landmark_sets(chosen), np.zeros((0, 0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "kernels": list(model.text_kernels(batch["text"].tolist()))})

    rows = sorted(reduce(DataFrame.unionAll, parts).mapInPandas(run, "lang string, kernels array<double>").collect())
    return fit_weights(model.landmarks, np.array([r["kernels"] for r in rows]), [r["lang"] for r in rows])


def predict(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` with score 0 where there are no letters.

    Repeated rows are read as often as they occur; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            language, sure = model.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": language, "score": sure})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInPandas(run, "doc_id long, lang_pred string, score double")
