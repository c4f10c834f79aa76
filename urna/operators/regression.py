"""Linear and logistic regression with treatment-coded factors, fitted on Spark aggregates.

The rows never leave the executors. Spark groups them by the values of all model
columns and stores these cells once. From the cells it sums each model's normal
equations: OLS needs one pass, the logit one pass per Newton step, and a pass
serves all models still being fitted. Only matrices of a model's coefficients
reach the driver, which solves them with NumPy, whatever the size of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.operators.distributions import normal_two_sided_p, t_two_sided_p
from urna.operators.gram import Design, aliased_from_gram, cross_products, designs, linear_predictor
from urna.session import checkpointed

INTERCEPT = "(Intercept)"
# A finite maximum keeps fitted probabilities away from 0 and 1: no linear predictor beyond this.
MAX_PREDICTOR = 30.0


@dataclass
class ModelSpec:
    """One model: outcome, 0/1 or numeric regressors, factor regressors and the sample filter."""
    name: str
    family: str  # "gaussian" (OLS) or "binomial" (logit)
    outcome: str
    numeric: list[str] = field(default_factory=list)
    factors: list[str] = field(default_factory=list)
    subset: dict | None = None  # equality filters on the frame, e.g. {"mixed_gender": 1}

    @property
    def columns(self) -> list[str]:
        return [self.outcome, *self.numeric, *self.factors]


@dataclass
class FitResult:
    name: str
    family: str
    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    stat: list[float | None]
    p_value: list[float | None]
    n: int
    p: int | None
    stats: dict[str, float | None]
    separated: bool = False


def _sample(cells: DataFrame, spec: ModelSpec) -> Column:
    """Which cells the spec uses: subset filter, then listwise deletion on the model's own columns."""
    used = F.lit(True)
    for column, value in (spec.subset or {}).items():
        used &= F.col(column).eqNullSafe(F.lit(value))
    for column in spec.columns:
        used &= F.col(column).isNotNull()
        if cells.schema[column].dataType.typeName() in ("float", "double"):
            used &= ~F.isnan(column)
    return used


def _result(spec, names, beta_full, se_full, stat_full, p_full, n, p, stats, separated=False):
    def clean(a):
        return [None if (v is None or not np.isfinite(v)) else float(v) for v in a]

    return FitResult(spec.name, spec.family, names, clean(beta_full), clean(se_full),
                     clean(stat_full), clean(p_full), int(n), p, stats, separated)


def _ols_result(spec: ModelSpec, names: list[str], keep: np.ndarray, beta: np.ndarray,
                gram_kept: np.ndarray, rss: float, tss: float, n: float) -> FitResult:
    """Inference and fit statistics of an OLS solution on the kept (non-aliased) terms."""
    rss = max(rss, 0.0)
    p = int(keep.sum())
    df_resid = n - p
    sigma2 = rss / df_resid if df_resid > 0 else float("nan")
    cov = sigma2 * np.linalg.inv(gram_kept)
    se = np.sqrt(np.diag(cov))
    tval = beta / se
    pval = np.array([t_two_sided_p(t, df_resid) for t in tval])
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    loglik = -0.5 * n * (math.log(2 * math.pi) + math.log(rss / n) + 1.0) if rss > 0 else float("nan")
    stats = {
        "r_squared": r2,
        "adj_r_squared": 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else None,
        "residual_se": math.sqrt(sigma2) if df_resid > 0 else None,
        "f_statistic": (((tss - rss) / (p - 1)) / sigma2) if p > 1 and df_resid > 0 else None,
        "log_likelihood": loglik,
        "aic": -2.0 * loglik + 2.0 * (p + 1),
        "deviance": rss,
    }
    return _result(spec, names, *_expand(keep, beta, se, tval, pval), n, p, stats)


def _expand(keep, *arrays):
    out = []
    for a in arrays:
        full = np.full(len(keep), np.nan)
        full[keep] = a
        out.append(full)
    return out


def _logit_result(spec: ModelSpec, names: list[str], keep: np.ndarray, beta: np.ndarray,
                  info: np.ndarray, loglik: float, n: float) -> FitResult:
    """Inference and fit statistics of a logit's maximum-likelihood solution."""
    p = int(keep.sum())
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    z = beta / se
    pval = np.array([normal_two_sided_p(v) for v in z])
    stats = dict(NO_STATS, log_likelihood=loglik, aic=-2.0 * loglik + 2.0 * p, deviance=-2.0 * loglik)
    return _result(spec, names, *_expand(keep, beta, se, z, pval), n, p, stats)


NO_STATS = dict.fromkeys(("r_squared", "adj_r_squared", "residual_se", "f_statistic",
                          "log_likelihood", "aic", "deviance"))


def _separated_result(spec: ModelSpec, names: list[str], n: float) -> FitResult:
    """A logit whose likelihood has no finite maximum: all null but the number of rows."""
    empty = np.full(len(names), np.nan)
    return _result(spec, names, empty, empty, empty, empty, n, None, dict(NO_STATS), separated=True)


def _level_decides(spec: ModelSpec, design: Design, gram: np.ndarray, xty: np.ndarray) -> bool:
    """True if all rows with one level of a factor, or one value of a 0/1 regressor, have the same outcome.

    Its coefficient then has no finite maximum, which shows before any Newton step.
    """
    n, successes = gram[0], xty
    groups = [[j] for j in design.indicators] + [design.levels[f] for f in spec.factors]
    for terms in groups:
        rows, ones = [n[j] for j in terms], [successes[j] for j in terms]
        rows, ones = [n[0] - sum(rows), *rows], [successes[0] - sum(ones), *ones]
        if any(r > 0 and (abs(o) < 1e-9 or abs(r - o) < 1e-9) for r, o in zip(rows, ones)):
            return True
    return False


@dataclass
class _Newton:
    """A logit on its way to the maximum."""
    keep: np.ndarray
    beta: np.ndarray
    n: float
    converged: bool = False
    separated: bool = False
    info: np.ndarray | None = None
    loglik: float = math.nan


def _near_maximum(linear: np.ndarray) -> np.ndarray:
    """A start for a logit from the linear fit of its 0/1 outcome: the logistic curve rises by a quarter at its middle."""
    start = 4 * linear
    start[0] -= 2
    return start


def _fit_logits(cells: DataFrame, specs: Sequence[ModelSpec], found: Sequence[Design], starts: Sequence[_Newton],
                max_iter: int = 100, tol: float = 1e-10) -> None:
    """Newton-Raphson for several logits at once, each step one scan of the cells."""
    w = F.col("__w").cast("double")
    for _ in range(max_iter):
        open_ = [k for k, s in enumerate(starts) if not s.converged and not s.separated]
        if not open_:
            return
        parts = []
        for k in open_:
            sy = F.col(specs[k].outcome).cast("double") * w
            eta = linear_predictor(found[k].entries, starts[k].beta)
            mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            # log(1 + exp(eta)) without overflow
            softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
            parts.append((_sample(cells, specs[k]), found[k], w * mu * (F.lit(1.0) - mu), sy - w * mu,
                          {"ll": sy * eta - w * softplus}, {"eta": F.abs(eta)}))
        for k, (info, score, extra) in zip(open_, cross_products(cells, parts)):
            s = starts[k]
            s.info, s.loglik = info[np.ix_(s.keep, s.keep)], extra["ll"]
            if extra["eta"] > MAX_PREDICTOR:
                s.separated = True
                continue
            try:
                step = np.linalg.solve(s.info, score[s.keep])
            except np.linalg.LinAlgError:
                s.separated = True
                continue
            if np.max(np.abs(step)) < tol * (1.0 + np.max(np.abs(s.beta))):
                s.converged = True  # info and log-likelihood belong to these coefficients
            else:
                s.beta[s.keep] += step
    for s in starts:
        s.separated |= not s.converged


def fit_many(frame: DataFrame, specs: Sequence[ModelSpec]) -> list[FitResult]:
    """Fit several specs from one aggregation of ``frame``.

    A spec's sample is its subset after listwise deletion on its own columns. Terms
    that depend linearly on earlier ones have null estimates. A logit without a
    finite maximum (separation) has only ``n``.
    """
    columns = list(dict.fromkeys(c for s in specs for c in [*s.columns, *(s.subset or {})]))
    cells = checkpointed(frame.groupBy(*columns).agg(F.count(F.lit(1)).alias("__w")), "cells")
    samples = [_sample(cells, s) for s in specs]
    found = designs(cells, samples, INTERCEPT, [(s.numeric, s.factors) for s in specs])
    w, outcomes = F.col("__w").cast("double"), [F.col(s.outcome).cast("double") for s in specs]
    sums = cross_products(cells, [(rows, d, w, y * w, {"yy": y * y * w}, {}) for rows, d, y in zip(samples, found, outcomes)])
    results: dict[int, FitResult] = {}
    logits: dict[int, _Newton] = {}
    for k, (spec, design, (gram, xty, extra)) in enumerate(zip(specs, found, sums)):
        n = float(gram[0, 0])
        if n <= 0:
            raise ValueError(f"{spec.name}: empty model sample")
        keep = ~aliased_from_gram(gram)
        kept = gram[np.ix_(keep, keep)]
        beta = np.linalg.solve(kept, xty[keep])
        if spec.family == "gaussian":
            rss = float(extra["yy"] - 2.0 * beta @ xty[keep] + beta @ kept @ beta)
            results[k] = _ols_result(spec, design.names, keep, beta, kept, rss, float(extra["yy"] - xty[0] ** 2 / n), n)
        elif spec.family == "binomial":
            start = np.zeros(len(design.names))
            start[keep] = _near_maximum(beta)
            logits[k] = _Newton(keep, start, n, separated=_level_decides(spec, design, gram, xty))
        else:
            raise ValueError(f"unknown family {spec.family!r}")
    _fit_logits(cells, [specs[k] for k in logits], [found[k] for k in logits], list(logits.values()))
    for k, s in logits.items():
        names = found[k].names
        results[k] = _separated_result(specs[k], names, s.n) if s.separated else \
            _logit_result(specs[k], names, s.keep, s.beta[s.keep], s.info, s.loglik, s.n)
    return [results[k] for k in range(len(specs))]


def fit(frame: DataFrame, spec: ModelSpec) -> FitResult:
    """Fit one spec on ``frame``."""
    return fit_many(frame, [spec])[0]


COEFFICIENT_SCHEMA = ("term string, estimate double, std_error double, stat double, "
                      "p_value double, n bigint")
FIT_STAT_SCHEMA = ("model string, n bigint, p int, r_squared double, adj_r_squared double, "
                   "residual_se double, f_statistic double, log_likelihood double, aic double, "
                   "deviance double")


def coefficient_rows(result: FitResult) -> list[tuple]:
    return [(t, e, s, z, pv, result.n) for t, e, s, z, pv in
            zip(result.terms, result.estimate, result.std_error, result.stat, result.p_value)]


def fit_stat_row(result: FitResult) -> tuple:
    s = result.stats

    def num(v):
        return None if v is None or (isinstance(v, float) and not math.isfinite(v)) else float(v)
    return (result.name, result.n, result.p, num(s["r_squared"]), num(s["adj_r_squared"]),
            num(s["residual_se"]), num(s["f_statistic"]), num(s["log_likelihood"]),
            num(s["aic"]), num(s["deviance"]))
