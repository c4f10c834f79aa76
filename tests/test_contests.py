"""Races set side by side, and the published comparison table; rows here are made up for the tests."""

import numpy as np
import pytest

from urna.operators.regression import FitResult
from urna.plans import contests, models


def test_effect_at_a_tie_matches_least_squares(spark):
    draw = np.random.default_rng(5)
    margin = draw.uniform(-0.4, 0.4, 200)
    won = (margin > 0).astype(int)
    following = (draw.random(200) < 0.4 + 0.2 * won).astype(int)
    rows = [(int(w), float(m), int(y)) for w, m, y in zip(won, margin, following)]
    races = spark.createDataFrame([*rows, (1, None, 1), (0, -0.1, None)],
                                  "woman_won int, margin_female double, next_mixed_gender int")
    found = {r.term: r for r in contests.close_race_effect_from(races).collect()}
    x = np.column_stack([np.ones(200), won, margin, won * margin])
    beta, rss, *_ = np.linalg.lstsq(x, following, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / 196)
    assert list(found) == ["(Intercept)", "woman_won", "margin_female", "woman_won:margin_female"]
    assert [r.estimate for r in found.values()] == pytest.approx(list(beta))
    assert [r.std_error for r in found.values()] == pytest.approx(list(errors))
    assert {r.n for r in found.values()} == {200}


def test_effect_without_usable_races_is_null(spark):
    races = spark.createDataFrame([(1, None, 1)], "woman_won int, margin_female double, next_mixed_gender int")
    found = contests.close_race_effect_from(races).collect()
    assert [(r.estimate, r.n) for r in found] == [(None, 0)] * 4


def test_effect_with_one_sided_races_leaves_collinear_terms_null(spark):
    races = spark.createDataFrame([(1, 0.1, 1), (1, 0.2, 0), (1, 0.4, 1)],
                                  "woman_won int, margin_female double, next_mixed_gender int")
    found = {r.term: r.estimate for r in contests.close_race_effect_from(races).collect()}
    assert found["woman_won"] is None and found["woman_won:margin_female"] is None
    assert found["(Intercept)"] is not None and found["margin_female"] is not None


def _result(name, family, estimate, p_value, n, stats):
    return FitResult(name, family, [models.INTERCEPT, models.LAG], estimate, [0.25, 0.0004], [None] * 2, p_value, n, 2,
                     {"adj_r_squared": None, "residual_se": None, "f_statistic": None} | stats)


def test_published_table_cells():
    logit = _result("a", "binomial", [-0.0004, 1.23456], [0.5, 0.03], 1234567, {})
    separated = FitResult("b", "binomial", logit.terms, [None] * 2, [None] * 2, [None] * 2, [None] * 2, 12, None, logit.stats)
    linear = _result("d", "gaussian", [2000.5, -0.5], [0.001, 0.07], 900,
                     {"adj_r_squared": 0.12345, "residual_se": 0.5, "f_statistic": 1234.5678})
    rows = models.published_rows([logit, separated, logit, linear])
    assert [r[0] for r in rows] == list(range(1, 12))
    assert [(r[1], r[2], r[3], r[5]) for r in rows] == [
        ("lag_elected_female", "1.235**", "", "-0.500*"), ("", "(0.000)", "", "(0.000)"),
        ("Constant", "0.000", "", "2000.500***"), ("", "(0.250)", "", "(0.250)"),
        ("Year FE", "No", "Yes", "Yes"), ("Region FE", "No", "Yes", "Yes"), ("Party FE", "No", "No", "Yes"),
        ("Observations", "1,234,567", "12", "900"), ("Adjusted R2", "", "", "0.123"),
        ("Residual Std. Error", "", "", "0.500"), ("F Statistic", "", "", "1234.568")]


def test_published_table_is_written(spark, sf001, tmp_path):
    out = str(tmp_path / "table")
    table = models.model_suite_layout(spark, sf001, out)
    stored = spark.read.option("header", True).csv(out).fillna("")
    assert [tuple(map(str, r)) for r in stored.collect()] == [tuple(map(str, r)) for r in table.collect()]
    fitted = {r.term: r for r in models.ols_mixed_full_effects(spark, sf001).collect()}
    lag = fitted[models.LAG]
    assert table.first().model_4 == ("" if lag.estimate is None else models._rounded(lag.estimate) + models.stars(lag.p_value))
