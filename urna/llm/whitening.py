"""Whitening embedding vectors with a covariance weighted by multiplicity.

Vectors are made whole numbers first, and equal ones are grouped. Each distinct
vector enters the fit once, weighted by its number of copies or by one. Means are
exact; the covariance is a sum of products of centred blocks, one matrix product
per batch. Only sums over dimensions and pairs of dimensions reach the driver,
which finds the components. Each distinct vector is whitened once and joined back
to its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urna.operators.grouping import join_group_table
from urna.session import checkpointed

RESULT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
# Directions with less than this part of the whole variance can't be told from rounding and have no component.
LEAST_VARIANCE = 1e-12


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int, shift: int) -> DataFrame:
    """``id`` and ``v`` with entries floor(scale * x) + shift; vectors that are null or hold null or non-finite ones go.

    Shorter vectors are filled up with zeros.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = table.select(F.col(id_col).cast("long").alias("id"), x.alias("x")) \
        .filter(F.col("x").isNotNull() & ~F.exists("x", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))))
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x")))
    return usable.select("id", F.transform(filled, lambda e: F.floor(e * scale).cast("long") + F.lit(shift)).alias("v"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def weighted_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Total weight and the weighted sum of each dimension of ``vectors(v, weight)``; exact for whole numbers."""
    kind = vectors.schema["v"].dataType.elementType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                total = batch["weight"].to_numpy() @ _matrix(batch["v"])
                yield pd.DataFrame({"dimension": range(len(total)), "total": total})

    found = vectors.mapInPandas(run, f"dimension int, total {kind}").groupBy("dimension").agg(F.sum("total").alias("total")).collect()
    return vectors.agg(F.sum("weight")).first()[0] or 0, np.array([r["total"] for r in sorted(found)])


def weighted_covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of ``vectors(v, weight)``, centred before multiplying."""
    upper = np.triu_indices(len(sums))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if len(batch):
                centred = (n * _matrix(batch["v"]) - sums) / n
                total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "total": total[upper]})

    found = vectors.mapInPandas(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((len(sums), len(sums)))
    for i, j, total in found:
        out[i, j] = out[j, i] = total / n
    return out


def squared_lengths(rows: np.ndarray) -> list[int]:
    """Exact sums of squares of whole numbers, beyond 64 bits too."""
    if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 2 ** 62:
        return (rows * rows).sum(axis=1).tolist()
    return [sum(x * x for x in row) for row in rows.tolist()]


def whiten(vectors: DataFrame, components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` per row of ``vectors(id, v)`` and component.

    Components are the directions of greatest variance, numbered from 1; along each
    the whitened vectors have variance 1 and no correlation with the others.
    ``n`` is the weight of the fit, ``deviation`` the exact sum over dimensions of
    (n * v - sum)^2, ``explained`` the component's part of the whole variance and
    ``identity_error`` the largest error of the whitened covariance. With
    ``weigh_copies`` a vector counts as often as it occurs, else once.

    All vectors need the same length. Repeated rows are returned as often as they
    occur. Directions without variance have no component, so equal vectors only,
    or an empty table, give no rows.
    """
    spark = vectors.sparkSession
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = checkpointed(vectors.groupBy("v").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight), "distinct")
    n, sums = weighted_sums(distinct)
    if not n or not len(sums):
        return spark.createDataFrame([], RESULT)
    variance, direction = np.linalg.eigh(weighted_covariance(distinct, n, sums))
    whole = float(variance.sum())
    order = [i for i in np.argsort(-variance) if variance[i] > LEAST_VARIANCE * whole][:components]
    if not order:
        return spark.createDataFrame([], RESULT)
    projection = direction[:, order] / np.sqrt(variance[order])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred = n * _matrix(batch["v"]) - sums
                yield pd.DataFrame({"key": batch["v"], "copies": batch["copies"], "weight": batch["weight"],
                                    "deviation": [str(d) for d in squared_lengths(centred)], "v": list(centred / n @ projection)})

    white = checkpointed(distinct.mapInPandas(
        run, "key array<long>, copies long, weight long, deviation string, v array<double>"), "whitened")
    error = float(np.abs(weighted_covariance(white, *weighted_sums(white)) - np.eye(len(order))).max())
    # A vector with more than a thousandth of all rows is spread over several tasks; there are at most a thousand of them.
    rows = white.agg(F.sum("copies")).first()[0]
    table = white.select(F.col("key").alias("v"), "copies", "deviation", F.col("v").alias("values"))
    joined = join_group_table(vectors, table, ["v"], "copies", hot_threshold=max(1, rows // 1000), stable_input=True)
    parts = F.array(*[F.lit(float(variance[i]) / whole) for i in order])
    return joined.select("id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.get(parts, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
