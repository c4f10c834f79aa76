"""Whitened vectors against exact sums and NumPy's eigenvectors."""

import math

import numpy as np
import pytest

from urna.llm import whitening


def plain_whitening(rows, weigh_copies, components=16):
    """``rows``: whole-number vectors. Returns n, sums and whitened rows up to the sign of each component."""
    fit = rows if weigh_copies else [list(v) for v in sorted({tuple(r) for r in rows})]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in fit])
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    white = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in rows]) @ vector / np.sqrt(value)
    return n, sums, white, value / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors(spark, weigh_copies):
    draw = np.random.default_rng(3)
    mix = draw.normal(size=(20, 20))
    made = [list(map(float, v)) for v in draw.normal(size=(200, 20)) @ mix]
    vectors = dict(enumerate(made + made[:5] + [made[0]] * 100 + [made[1][:7]]))
    bad = {900: None, 901: [1.0, None], 902: [float("nan")] * 20, 903: [math.inf] * 20}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | bad).items()], "vec_id long, embedding array<double>, v string")
    got = whitening.whiten(whitening.whole_vectors(table, "vec_id", "embedding", 64, 1000), 16, weigh_copies).collect()
    rows = [[math.floor(64 * x) + 1000 for x in v + [0.0] * (20 - len(v))] for v in vectors.values()]
    n, sums, white, explained = plain_whitening(rows, weigh_copies)
    found = np.zeros((len(rows), 16))
    for r in got:
        assert r.n == n and r.deviation == sum((n * x - s) ** 2 for x, s in zip(rows[r.id], sums)) and r.identity_error < 1e-9
        assert abs(r.explained - explained[r.component - 1]) < 1e-9
        found[r.id, r.component - 1] = r.whitened
    assert len(got) == found.size and np.allclose(np.abs(found), np.abs(white), atol=1e-8)
    assert all(np.allclose(found[:, c], white[:, c], atol=1e-8) or np.allclose(found[:, c], -white[:, c], atol=1e-8) for c in range(16))


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, x array<double>")
    for rows in (table, table.limit(0)):
        assert whitening.whiten(whitening.whole_vectors(rows, "id", "x", 64, 0)).count() == 0
    assert whitening.squared_lengths(np.array([[2 ** 40, 1]])) == [2 ** 80 + 1]
