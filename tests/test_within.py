"""Regression within groups against one with a dummy per group, solved on the rows."""

import os

import numpy as np
import pytest

from urna.operators.distributions import t_two_sided_p
from urna.operators.within import fit_within
from urna.plans.models import LAG, locality_effects_model, model_frame

SCHEMA = "place string, y int, x int, year string, party string"


def plain_fit(rows):
    """``{term: (estimate, std_error)}`` for rows of (group, y, x, factor, factor), with named dummies for all."""
    rows = [r for r in rows if None not in r]
    groups = sorted({r[0] for r in rows})
    columns = {("group", g): [float(r[0] == g) for r in rows] for g in groups}
    columns["x"] = [float(r[2]) for r in rows]
    for name, at in (("year", 3), ("party", 4)):
        columns |= {f"{name}={v}": [float(r[at] == v) for r in rows] for v in sorted({r[at] for r in rows})[1:]}
    kept, basis = [], []
    for name, column in columns.items():
        rest = np.array(column)
        for _ in range(2):
            for b in basis:
                rest = rest - (b @ rest) * b
        if np.linalg.norm(rest) > 1e-7 * max(np.linalg.norm(column), 1):
            kept.append(name)
            basis.append(rest / np.linalg.norm(rest))
    design, y = np.array([columns[k] for k in kept]).T, np.array([r[1] for r in rows], float)
    inverse = np.linalg.inv(design.T @ design)
    beta = inverse @ design.T @ y
    scores = design * (y - design @ beta)[:, None]
    sums = np.array([scores[[r[0] == g for r in rows]].sum(axis=0) for g in groups])
    many = len(groups) / (len(groups) - 1) if len(groups) > 1 else np.nan
    errors = np.sqrt(many * np.diag(inverse @ sums.T @ sums @ inverse))
    found = dict(zip(kept, zip(beta, errors)))
    return {k: found.get(k) for k in columns if not isinstance(k, tuple)}, len(rows), len(groups)


def check(terms, rows, expected, n_groups):
    assert terms == list(expected)
    for term, (estimate, error, stat, p) in zip(terms, rows):
        if expected[term] is None:
            assert (estimate, error, stat, p) == (None,) * 4, term
            continue
        assert estimate == pytest.approx(expected[term][0], rel=1e-7, abs=1e-9), term
        assert error == pytest.approx(expected[term][1], rel=1e-6, abs=1e-9), term
        if error > 1e-6:
            assert p == pytest.approx(t_two_sided_p(estimate / error, n_groups - 1), rel=1e-6), term


def test_equals_dummies_for_every_group(spark):
    rng = np.random.default_rng(5)
    rows = [(f"p{g}", int(rng.random() < 0.3 + 0.4 * (g % 2)), int(rng.integers(0, 2)), str(2004 + 4 * int(rng.integers(0, 4))),
             "only here" if g == 3 else str(int(rng.integers(10, 15)))) for g in rng.integers(0, 25, 600)]
    # Half the rows lie in one group, another has a single row, and some hold nulls.
    rows += [("big", i % 3 // 2, i % 2, str(2004 + 4 * (i % 4)), str(10 + i % 5)) for i in range(600)]
    rows += [("single", 1, 0, "2008", "12"), (None, 1, 1, "2004", "10"), ("p1", None, 1, "2004", "10"), ("p2", 1, 1, None, "99")]
    found = fit_within(spark.createDataFrame(rows, SCHEMA), "place", "y", ["x"], ["year", "party"])
    expected, n, groups = plain_fit(rows)
    assert (found.n, found.n_groups) == (n, groups)
    assert expected["party=only here"] is None
    check(found.terms, found.rows, expected, groups)


def test_one_group_and_no_rows(spark):
    rows = [("a", i % 3 // 2, i % 2, "2004", "10") for i in range(20)]
    found = fit_within(spark.createDataFrame(rows, SCHEMA), "place", "y", ["x"], ["year", "party"])
    assert found.terms == ["x"] and found.n_groups == 1
    assert found.rows[0][0] == pytest.approx(plain_fit(rows)[0]["x"][0]) and found.rows[0][1:] == (None, None, None)
    assert fit_within(spark.createDataFrame([], SCHEMA), "place", "y", ["x"], ["year", "party"]) is None


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_locality_effects_on_the_tables(spark, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], table)
    frame = model_frame(spark, base).select("id_tse_loca", "mixed_gender", LAG, "year", "ballot_num").collect()
    expected, n, groups = plain_fit([tuple(r) for r in frame])
    got = {r.term: r for r in locality_effects_model(spark, base).collect()}
    assert {(r.n, r.n_localities) for r in got.values()} == {(n, groups)}
    names = [LAG if k == "x" else k.replace("party=", "ballot_num=") for k in expected]
    check(names, [(got[k].estimate, got[k].std_error, got[k].stat, got[k].p_value) for k in names],
          dict(zip(names, expected.values())), groups)
