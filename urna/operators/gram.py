"""Normal-equation sums of treatment-coded designs, aggregated on Spark.

Every regressor here is an intercept, a numeric column or a 0/1 dummy of one
factor level, so a row has at most (1 + numeric + factors) non-zero design
entries. Each row emits the products of its own entries, which a partially
aggregated ``groupBy(model, i, j)`` sums into X'WX and X'Wr. The shuffle carries
at most p^2 + p rows per task and model, and the driver receives p x p numbers,
however many rows there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Design:
    """A model's terms: intercept, numeric columns, then each factor's levels but the first, sorted."""
    names: list[str]
    entries: Column  # a row's non-zero design entries, array<struct<i int, v double>>
    indicators: list[int]  # terms that are numeric columns holding only 0 and 1
    levels: dict[str, list[int]]  # per factor, the terms of its levels


def designs(cells: DataFrame, samples: Sequence[Column], intercept: str,
            regressors: Sequence[tuple[list[str], list[str]]]) -> list[Design]:
    """The design of each sample for its (numeric, factor) columns; levels are those the sample holds.

    A sample is a condition on ``cells``.
    """
    seen = []
    for k, (sample, (numeric, factors)) in enumerate(zip(samples, regressors)):
        marks = [F.when(~F.col(c).cast("double").isin(0.0, 1.0), F.lit(f"other {c}")) for c in numeric]
        marks += [F.concat(F.lit(f"level {i}="), F.col(f).cast("string")) for i, f in enumerate(factors)]
        seen += [F.when(sample, F.struct(F.lit(k).alias("model"), mark.alias("v"))) for mark in marks]
    found = cells.select(F.explode(F.array(*seen)).alias("s")).select("s.*").filter(F.col("v").isNotNull()).distinct().collect() \
        if seen else []
    values = {(r.model, r.v) for r in found}
    out = []
    for k, (numeric, factors) in enumerate(regressors):
        names = [intercept, *numeric]
        entries = [F.struct(F.lit(0).alias("i"), F.lit(1.0).alias("v"))]
        entries += [F.struct(F.lit(j).alias("i"), F.col(c).cast("double").alias("v")) for j, c in enumerate(numeric, 1)]
        terms = {}
        for i, f in enumerate(factors):
            mark = f"level {i}="
            rest = sorted(v.removeprefix(mark) for m, v in values if m == k and v.startswith(mark))[1:]
            terms[f] = list(range(len(names), len(names) + len(rest)))
            if rest:
                index = F.create_map(*chain.from_iterable((F.lit(v), F.lit(j)) for v, j in zip(rest, terms[f])))
                entries.append(F.struct(index[F.col(f).cast("string")].alias("i"), F.lit(1.0).alias("v")))
            names += [f"{f}={v}" for v in rest]
        active = F.filter(F.array(*entries), lambda e: e["i"].isNotNull() & (e["v"] != 0))
        out.append(Design(names, active, [j for j, c in enumerate(numeric, 1) if (k, f"other {c}") not in values], terms))
    return out


def linear_predictor(entries: Column, beta: np.ndarray) -> Column:
    """x'beta of each row from its design entries, with beta as a literal array."""
    coef = F.array(*[F.lit(float(b)) for b in beta])
    return F.aggregate(entries, F.lit(0.0),
                       lambda acc, e: acc + F.element_at(coef, e["i"] + 1) * e["v"])


Part = tuple[Column, Design, Column, Column, Mapping[str, Column], Mapping[str, Column]]


def cross_products(cells: DataFrame, parts: Sequence[Part]) -> list[tuple[np.ndarray, np.ndarray, dict[str, float]]]:
    """``X'diag(weight)X``, ``X'response`` and further sums and maxima of several models, in one scan of ``cells``.

    A part is ``(sample, design, weight, response, sums, maxima)``, its sample a condition on ``cells``.
    """
    def products(k: int, part: Part) -> Column:
        sample, design, weight, response, sums, maxima = part

        def entry(i: Column, j: Column, x: Column) -> Column:
            return F.struct(F.lit(k).alias("model"), i.cast("int").alias("i"), j.cast("int").alias("j"), x.cast("double").alias("x"))

        def of_cell(c: Column) -> Column:
            pairs = F.flatten(F.transform(c["e"], lambda a: F.transform(
                c["e"], lambda b: entry(a["i"], b["i"], a["v"] * b["v"] * c["w"]))))
            singles = F.transform(c["e"], lambda a: entry(a["i"], F.lit(-1), a["v"] * c["r"]))
            return F.concat(pairs, singles, F.transform(c["more"], lambda x, j: entry(F.lit(-1), j, x)))

        # The cell's values are bound once, so that its many products don't compute them anew.
        cell = F.struct(design.entries.alias("e"), weight.alias("w"), response.alias("r"),
                        F.array(*[x.cast("double") for x in [*sums.values(), *maxima.values()]]).cast("array<double>").alias("more"))
        return F.flatten(F.transform(F.when(sample, F.array(cell)).otherwise(F.filter(F.array(cell), lambda c: F.lit(False))), of_cell))

    emitted = F.concat(*[products(k, part) for k, part in enumerate(parts)])
    total = cells.select(F.explode(emitted).alias("s")).select("s.*").groupBy("model", "i", "j") \
        .agg(F.sum("x").alias("x"), F.max("x").alias("most")).collect()
    out = []
    for _, design, _, _, sums, maxima in parts:
        p = len(design.names)
        out.append((np.zeros((p, p)), np.zeros(p), dict.fromkeys([*sums, *maxima], 0.0)))
    for r in total:
        gram, vector, extra = out[r.model]
        if r.i < 0:
            name = list(extra)[r.j]
            extra[name] = r.most if name in parts[r.model][5] else r.x
        elif r.j < 0:
            vector[r.i] = r.x
        else:
            gram[r.i, r.j] = r.x
    return out


def aliased_from_gram(gram: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Terms linearly dependent on earlier ones, swept in term order on X'WX.

    A term is aliased when its squared residual norm after projecting out the
    kept earlier terms is below ``tolerance`` times its own squared norm.
    """
    p = gram.shape[0]
    alias = np.zeros(p, dtype=bool)
    kept: list[int] = []
    for j in range(p):
        own = gram[j, j]
        if own <= 0:
            alias[j] = True
            continue
        resid = own
        if kept:
            g = gram[kept, j]
            resid = own - g @ np.linalg.solve(gram[np.ix_(kept, kept)], g)
        if resid <= tolerance * own:
            alias[j] = True
        else:
            kept.append(j)
    return alias
