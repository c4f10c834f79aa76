"""Linear regression within groups: one effect per group, errors clustered by group.

A group's effect takes out the group's means, so the coefficients of the other
terms are those of rows measured from their group's means. With many thousands
of groups neither dummies nor a dense matrix would do. Here Spark sums each
group's rows per term, which gives the means' share of the normal equations, and
the driver only receives matrices of the other terms, whatever the number of groups.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urna.operators.distributions import t_two_sided_p
from urna.operators.gram import Design, aliased_from_gram, cross_products, designs, linear_predictor
from urna.session import checkpointed

# A term whose variation within groups is below this share of its squares doesn't vary there.
NO_VARIATION = 1e-9


@dataclass
class WithinFit:
    """Per term: estimate, clustered standard error, t statistic and p-value (null where they don't exist)."""
    terms: list[str]
    rows: list[tuple[float | None, float | None, float | None, float | None]]
    n: int
    n_groups: int


def _group_totals(rows: DataFrame, group: str, design: Design, value: Column) -> DataFrame:
    """Per group an array ``e`` with each term's number ``i``, its sum ``v`` and that of its products with ``value``, ``u``.

    Term 0 is the constant, so its sums are the group's size and total. An array has at most one entry per term.
    """
    return rows.select(group, value.cast("double").alias("value"), F.explode(design.entries).alias("t")) \
        .groupBy(group, F.col("t.i").alias("i")).agg(F.sum("t.v").alias("v"), F.sum(F.col("t.v") * F.col("value")).alias("u")) \
        .groupBy(group).agg(F.array_sort(F.collect_list(F.struct("i", "v", "u"))).alias("e"))


def fit_within(frame: DataFrame, group: str, outcome: str, numeric: list[str], factors: list[str]) -> WithinFit | None:
    """Least squares of ``outcome`` with an effect per ``group``, on the rows without nulls; None if there are none.

    Factors are treatment-coded. Terms that depend linearly on the groups or on earlier
    terms have no estimate. Standard errors allow rows of a group to depend on one
    another; they take a factor G / (G - 1) for G groups, so a single group has none.
    """
    used = [group, outcome, *numeric, *factors]
    rows = checkpointed(frame.select(*used).dropna(), "within")
    everything = F.lit(True)
    (design,) = designs(rows, [everything], "group", [(numeric, factors)])
    y, one, nothing = F.col(outcome).cast("double"), F.lit(1.0), F.lit(0.0)

    totals = checkpointed(_group_totals(rows, group, design, y), "totals")
    size, total = F.col("e")[0]["v"], F.col("e")[0]["u"]
    of_groups = replace(design, entries=F.col("e"))
    ((squares, products, _),) = cross_products(rows, [(everything, design, one, y, {}, {})])
    ((of_means, with_means, extra),) = cross_products(totals, [(everything, of_groups, one / size, total / size, {"groups": one}, {})])
    n, n_groups = int(squares[0, 0]), int(extra["groups"])
    if n == 0:
        return None

    within = squares - of_means
    flat = np.diag(within) <= NO_VARIATION * np.diag(squares)
    within[flat, :] = within[:, flat] = 0.0
    keep = ~aliased_from_gram(within)
    inverse = np.linalg.inv(within[np.ix_(keep, keep)])
    beta = np.zeros(len(design.names))
    beta[keep] = inverse @ (products - with_means)[keep]

    # A residual is what the terms leave of the outcome, measured from its group's mean.
    left = checkpointed(_group_totals(rows, group, design, y - linear_predictor(design.entries, beta)), "residuals")
    scores = F.transform("e", lambda t: F.struct(t["i"].alias("i"), (t["u"] - t["v"] * total / size).alias("v")))
    ((spread, _, _),) = cross_products(left, [(everything, replace(design, entries=scores), one, nothing, {}, {})])
    errors = np.full(len(beta), np.nan)
    if n_groups > 1:
        covariance = inverse @ spread[np.ix_(keep, keep)] @ inverse * n_groups / (n_groups - 1)
        errors[keep] = np.sqrt(np.maximum(np.diag(covariance), 0.0))

    def row(k: int) -> tuple[float | None, float | None, float | None, float | None]:
        if not keep[k]:
            return None, None, None, None
        if not errors[k] > 0:
            return float(beta[k]), None if np.isnan(errors[k]) else 0.0, None, None
        t = float(beta[k] / errors[k])
        return float(beta[k]), float(errors[k]), t, float(t_two_sided_p(t, n_groups - 1))

    return WithinFit(design.names[1:], [row(k) for k in range(1, len(beta))], n, n_groups)
