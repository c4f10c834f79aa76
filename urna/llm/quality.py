"""Text quality by a linear classifier on word-shape n-grams.

Words are reduced to shapes (kinds of their first, second and last characters,
whether the word repeats the one before, whether it opens a line), and a text is
the set of its shape n-grams. Each indicator is scaled by the log ratio of its
counts in the two classes (naive Bayes), and a linear hinge-loss model is fitted
on the scaled indicators by dual coordinate descent. Margins become
probabilities through a logistic curve fitted on rows the model did not see.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.llm.labels import bounded_sample

FEATURE_BITS = 18
ORDERS = 3
# The model is fitted on at most this many labelled rows.
MAX_LABELLED = 20_000

_KIND = np.zeros(256, np.uint64)  # lower-case letters 0; each ASCII mark has a kind of its own
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[128:] = 3
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_MARKS] = np.arange(4, 4 + len(_MARKS))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE, _INVERSE = np.uint64(0x5851F42D4C957F2D), np.uint64(pow(0x5851F42D4C957F2D, -1, 2**64))


def shape_ngrams(text: str | None) -> np.ndarray:
    """The distinct hashed shape n-grams of a whole text, up to ORDERS words long; feature 0 is always there."""
    raw = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass") + b" " * 8, np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(1, np.int64)
    ends = np.flatnonzero(~space[:-1] & space[1:])
    length = ends - starts + 1
    # A word's hash is the difference of two running sums, shifted to where words start.
    sums = np.cumsum(np.cumprod(np.full(len(raw), _BASE)) * raw)
    words = (sums[ends] - sums[starts - 1]) * np.cumprod(np.full(len(raw), _INVERSE))[starts]
    again = np.zeros(len(starts), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (length[1:] == length[:-1])
    lines = np.cumsum(raw == 10)[starts]
    opens = np.ones(len(starts), np.uint64)
    opens[1:] = lines[1:] != lines[:-1]
    second = np.where(length > 1, _KIND[raw[starts + 1]], np.uint64(63))
    shape = (((_KIND[raw[starts]] * 64 + second) * 64 + _KIND[raw[ends]]) * 2 + again) * 2 + opens + 1
    grams, rolled = [], np.zeros(len(shape), np.uint64)
    for n in range(min(ORDERS, len(shape))):
        rolled = (rolled[:len(shape) - n] + shape[n:]) * _MIX
        rolled ^= rolled >> np.uint64(29)
        grams.append((rolled * _MIX) >> np.uint64(64 - FEATURE_BITS))
    return np.union1d(np.concatenate(grams).astype(np.int64), [0])


@dataclass
class LinearModel:
    """Weights per feature, and the logistic curve from margins to probabilities."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features)))

    def probability(self, margin: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def log_count_ratios(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per feature, the log ratio of its smoothed shares in the two classes."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for features, label in zip(rows, labels):
        counts[int(label), features] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              epochs: int = 10, seed: int = 0) -> np.ndarray:
    """Dual coordinate descent for the L1-loss linear support vector machine on ratio-scaled indicators."""
    sign = np.where(labels > 0, 1.0, -1.0)
    values = [ratios[f] / np.sqrt(len(f)) for f in rows]
    square = [float(v @ v) or 1.0 for v in values]
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slack / square[i], 0.0), cost)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights * ratios


def fit_logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (margin, label), by Newton's method with smoothed targets."""
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    design, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * theta)
        theta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def fit_model(rows: Sequence[np.ndarray], labels: np.ndarray) -> LinearModel:
    """Fit on four rows in five and set the curve on the fifth. With one class or none, all scores are its share."""
    labels = np.asarray(labels)
    test = np.arange(len(rows)) % 5 == 4
    learn, rest = np.flatnonzero(~test), np.flatnonzero(test)
    if len(rest) == 0 or len(set(labels[learn])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LinearModel(np.zeros(1 << FEATURE_BITS), 1.0, float(np.log(share / (1 - share))))
    known = [rows[i] for i in learn]
    ratios = log_count_ratios(known, labels[learn])
    model = LinearModel(fit_hinge(known, labels[learn], ratios))
    margins = np.array([model.margin(rows[i]) for i in rest])
    model.slope, model.shift = fit_logistic_curve(margins, labels[rest])
    return model


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> LinearModel:
    """Fit the classifier on ``doc_id, text, label`` (0 or 1; rows with a null label are ignored).

    At most ``max_rows`` rows are used, chosen by hashed id; their feature sets
    (not their texts) come to the driver.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "features": [shape_ngrams(t).astype(np.int32).tobytes() for t in batch["text"]]})

    known = labelled.filter(F.col("label").isin(0, 1))
    ids = bounded_sample(known.select("doc_id"), "doc_id", max_rows).distinct()
    sample = known.join(ids, "doc_id", "left_semi").select(F.col("label").cast("int").alias("label"), "text") \
        .mapInPandas(features, "label int, features binary")
    rows = sorted((r["label"], bytes(r["features"])) for r in sample.collect())
    mixed = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    return fit_model([np.frombuffer(f, np.int32) for _, f in mixed], np.array([label for label, _ in mixed], int))


def score(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id`` and the probability ``score`` of label 1 for every row.

    Null texts count as empty, repeated rows are scored as often as they occur, and other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            margins = np.array([model.margin(shape_ngrams(t)) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.probability(margins)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInPandas(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` is good with at least this probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([model.margin(shape_ngrams(t.as_py())) for t in batch.column("text")])
            yield batch.filter(pa.array(model.probability(margins) >= threshold))

    return docs.mapInArrow(run, docs.schema)
