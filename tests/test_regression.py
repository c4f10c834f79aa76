"""Model fits on aggregated patterns agree with direct row-level solutions."""

import math

import numpy as np
import pytest

from urna.operators.distributions import normal_two_sided_p, t_two_sided_p
from pyspark.sql import functions as F

from urna.operators.regression import ModelSpec, fit, fit_many


def _frame(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    lag = rng.integers(0, 2, n)
    year = rng.choice(["2004", "2008", "2012"], n)
    region = rng.choice(["1", "2", "3"], n)
    eta = -0.3 + 0.8 * lag + (year == "2008") * 0.4 - (region == "3") * 0.5
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(int(a), str(b), str(c), int(d)) for a, b, c, d in zip(lag, year, region, y)]
    rows.append((None, "2004", "1", 1))  # dropped by listwise deletion
    return spark.createDataFrame(rows, "lag int, year string, region string, y int"), rows[:-1]


def _design(rows, factors):
    X = []
    for lag, year, region, _ in rows:
        x = [1.0, float(lag)]
        if "year" in factors:
            x += [float(year == "2008"), float(year == "2012")]
        if "region" in factors:
            x += [float(region == "2"), float(region == "3")]
        X.append(x)
    return np.array(X), np.array([r[3] for r in rows], dtype=float)


def test_ols_matches_least_squares(spark):
    df, rows = _frame(spark)
    res = fit(df, ModelSpec("m", "gaussian", "y", ["lag"], ["year", "region"]))
    X, y = _design(rows, ["year", "region"])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    n, p = X.shape
    sigma2 = float(rss[0]) / (n - p)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    assert res.terms == ["(Intercept)", "lag", "year=2008", "year=2012", "region=2", "region=3"]
    assert res.n == n and res.p == p
    np.testing.assert_allclose(res.estimate, beta, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(res.std_error, se, rtol=1e-9)
    t = beta[1] / se[1]
    assert res.p_value[1] == pytest.approx(t_two_sided_p(t, n - p), rel=1e-9)


def test_logit_matches_newton_on_rows(spark):
    df, rows = _frame(spark)
    res = fit(df, ModelSpec("m", "binomial", "y", ["lag"], ["year", "region"]))
    X, y = _design(rows, ["year", "region"])
    beta = np.zeros(X.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        info = X.T @ (X * (mu * (1 - mu))[:, None])
        beta = beta + np.linalg.solve(info, X.T @ (y - mu))
    mu = 1 / (1 + np.exp(-X @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (mu * (1 - mu))[:, None]))))
    np.testing.assert_allclose(res.estimate, beta, rtol=1e-8)
    np.testing.assert_allclose(res.std_error, se, rtol=1e-8)
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    assert res.stats["log_likelihood"] == pytest.approx(ll, rel=1e-10)
    assert res.stats["aic"] == pytest.approx(-2 * ll + 2 * X.shape[1], rel=1e-10)
    assert res.p_value[1] == pytest.approx(normal_two_sided_p(beta[1] / se[1]), rel=1e-8)


def test_collinear_term_is_null(spark):
    rows = [(i % 2, "2004" if i % 2 else "2008", float(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "lag int, year string, y double")
    res = fit(df, ModelSpec("m", "gaussian", "y", ["lag"], ["year"]))
    assert res.terms[-1] == "year=2008"
    assert res.estimate[-1] is None and res.std_error[-1] is None
    assert res.p == 2 and res.estimate[1] is not None


def test_separated_logit_has_no_estimates(spark):
    # Every row with lag = 1 has outcome 1: the likelihood has no finite maximum.
    rows = [(1, 1)] * 20 + [(0, 0)] * 15 + [(0, 1)] * 10
    df = spark.createDataFrame(rows, "lag int, y int")
    res = fit(df, ModelSpec("m", "binomial", "y", ["lag"]))
    assert res.separated
    assert all(v is None for v in res.estimate)
    assert res.n == 45 and res.p is None and res.stats["aic"] is None


def test_simple_ols_fit_statistics(spark):
    rows = [(x % 2, float(2 * (x % 2) + (x % 5) * 0.1)) for x in range(50)]
    df = spark.createDataFrame(rows, "lag int, y double")
    res = fit(df, ModelSpec("m", "gaussian", "y", ["lag"]))
    X = np.column_stack([np.ones(50), [r[0] for r in rows]])
    y = np.array([r[1] for r in rows])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    tss = float(np.sum((y - y.mean()) ** 2))
    r2 = 1 - float(rss[0]) / tss
    assert res.stats["r_squared"] == pytest.approx(r2, rel=1e-9)
    assert res.stats["residual_se"] == pytest.approx(math.sqrt(float(rss[0]) / 48), rel=1e-9)
    f = (tss - float(rss[0])) / (float(rss[0]) / 48)
    assert res.stats["f_statistic"] == pytest.approx(f, rel=1e-9)


def test_fit_many_equals_separate_fits(spark):
    df, _ = _frame(spark)
    df = df.withColumn("half", (F.col("lag") + F.length("year")) % 2)
    specs = [ModelSpec("a", "gaussian", "y", ["lag"], ["year"], {"half": 1}),
             ModelSpec("b", "binomial", "y", ["lag"], ["region"]),
             ModelSpec("c", "gaussian", "y", [], ["region", "year"])]
    together = fit_many(df, specs)
    for spec, res in zip(specs, together):
        alone = fit(df, spec)
        assert res.terms == alone.terms and res.n == alone.n
        nan = float("nan")
        for got, want in ((res.estimate, alone.estimate), (res.std_error, alone.std_error)):
            np.testing.assert_allclose([nan if v is None else v for v in got],
                                       [nan if v is None else v for v in want], rtol=1e-9)


def test_numeric_regressor_and_subset_match_least_squares(spark):
    df, rows = _frame(spark)
    df = df.withColumn("score", (F.length("year") + F.col("lag") * 0.5 + F.col("region").cast("int") ** 2).cast("double"))
    res = fit(df, ModelSpec("m", "gaussian", "y", ["lag", "score"], ["year"], {"lag": 1}))
    kept = [r for r in rows if r[0] == 1]
    X = np.array([[1.0, 4.5 + int(r[2]) ** 2, r[1] == "2008", r[1] == "2012"] for r in kept], float)
    beta, *_ = np.linalg.lstsq(X, np.array([r[3] for r in kept], float), rcond=None)
    # Within the subset the lag is constant, so it says nothing beyond the intercept.
    assert res.terms[1] == "lag" and res.estimate[1] is None and res.n == len(kept)
    np.testing.assert_allclose([res.estimate[i] for i in (0, 2, 3, 4)], beta, rtol=1e-7, atol=1e-10)


def test_combined_levels_separate_a_logit(spark):
    # No single level decides the outcome, but a weighted sum of both regressors does.
    rows = [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 1), (0, 0, 0), (1, 1, 1)] * 5
    df = spark.createDataFrame(rows, "a int, b int, y int").filter("a + b > 0")
    res = fit(df, ModelSpec("m", "binomial", "y", ["a", "b"]))
    assert res.separated and all(v is None for v in res.estimate) and res.p is None and res.n == 20


def test_factor_with_very_many_levels(spark):
    df = spark.range(9000).selectExpr("cast(id % 300 as string) g", "cast(id % 7 as double) y")
    res = fit(df, ModelSpec("m", "gaussian", "y", [], ["g"]))
    means = {r.g: r.m for r in df.groupBy("g").agg(F.avg("y").alias("m")).collect()}
    base = res.estimate[0]
    assert base == pytest.approx(means["0"]) and len(res.terms) == 300
    assert all(base + e == pytest.approx(means[t[2:]]) for t, e in zip(res.terms[1:], res.estimate[1:]))


def test_t_distribution(spark):
    # Closed forms: one degree of freedom is the Cauchy law, two have an algebraic one.
    for t in (0.0, 0.5, -2.0, 30.0):
        assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-9)
        assert t_two_sided_p(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-9)
