"""Queries without a SQL statement, checked on the tables against brute-force versions."""

import math
import os
import struct

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from urna.plans import geo, models, panel, races


def _parse_wkb(buf):
    """Polygon and multipolygon counts by reading every coordinate of the geometry."""
    def geometry(pos):
        endian = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
        pos += 5
        dims = 2
        if code & 0x80000000:
            dims += 1
        if code & 0x40000000:
            dims += 1
        if code & 0x20000000:
            pos += 4
        code &= 0x0FFFFFFF
        if code >= 1000:
            dims += {1: 1, 2: 1, 3: 2}[code // 1000]
            code %= 1000
        if code == 3:
            (rings,) = struct.unpack_from(endian + "I", buf, pos)
            pos += 4
            points = 0
            for _ in range(rings):
                (n,) = struct.unpack_from(endian + "I", buf, pos)
                pos += 4
                struct.unpack_from(endian + "d" * (n * dims), buf, pos)
                pos += 8 * n * dims
                points += n
            return "Polygon", 1, rings, points, pos
        if code == 6:
            (parts,) = struct.unpack_from(endian + "I", buf, pos)
            pos += 4
            rings = points = 0
            for _ in range(parts):
                _, _, r, p, pos = geometry(pos)
                rings += r
                points += p
            return "MultiPolygon", parts, rings, points, pos
        raise ValueError(code)
    kind, parts, rings, points, end = geometry(0)
    assert end == len(buf)
    return kind, parts, rings, points


def _numeric_code(value):
    try:
        x = float(value)
    except (TypeError, ValueError):
        return None
    return int(x) if math.isfinite(x) and x == math.floor(x) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_boundary_ingest_matches_full_parse(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    boundary_rows = geo.boundary_ingest(spark, d).collect()
    shapes = duckdb.connect().execute(
        f"SELECT CD_MUN, geometry, crs FROM read_parquet('{d}/muni_shapes.parquet')").fetchall()
    assert len(boundary_rows) == len(shapes)
    expected = sorted(
        ((_numeric_code(code),) + (_parse_wkb(bytes(g)) if g is not None else (None,) * 4)
         + (bytes(g) if g is not None else None, crs)) for code, g, crs in shapes)
    actual = sorted((r.codigo_ibge, r.geom_type, r.n_polygons, r.n_rings, r.n_points,
                     bytes(r.geometry) if r.geometry is not None else None, r.crs)
                    for r in boundary_rows)
    assert actual == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_candidates_within_five_percent(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = dict(((y, o), n) for y, o, n in duckdb.connect().execute(
        f"SELECT ANO_ELEICAO, DS_CARGO, count(DISTINCT SQ_CANDIDATO) "
        f"FROM read_parquet('{d}/cand_zone_votes.parquet') GROUP BY ALL").fetchall())
    got = {(r.year, r.office): r.approx_candidates
           for r in races.approx_distinct_candidates(spark, d).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_are_shares_of_the_right_rank(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    results = races.race_results(spark, d).filter(F.col("round") == "1")
    totals = panel.municipality_totals(spark, d).select(*panel.RACE, "valid_votes_m")
    shares = {}
    for r in results.join(totals, panel.RACE, "left").collect():
        if r.winner_votes is not None and r.valid_votes_m:
            shares.setdefault(r.year, []).append(r.winner_votes / r.valid_votes_m)
    got = {r.year: r for r in races.approx_winner_share_quantiles(spark, d).collect()}
    assert got.keys() == shares.keys()
    for year, values in shares.items():
        values.sort()
        n = len(values)
        assert got[year].n == n
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.25, got[year].q25), (0.5, got[year].q50), (0.75, got[year].q75)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-12)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= slack, (year, q)


def test_complete_rows_are_the_panel_rows_without_nulls(spark, sf001):
    rows = panel.panel_literal(spark, sf001).collect()
    expected = sorted((tuple(r) for r in rows if all(v is not None for v in r)), key=repr)
    got = sorted((tuple(r) for r in panel.complete_rows(spark, sf001).collect()), key=repr)
    assert got == expected


def test_panel_with_boundaries_adds_code_region_and_shape(spark, sf001):
    base = {(r.year, r.ballot_num, r.id_tse_loca): r.id_tse_muni
            for r in panel.panel_literal(spark, sf001).collect()}
    con = duckdb.connect()
    xwalk = dict(((t, (i, str(i)[0] if i is not None else None)) for t, i in con.execute(
        f"SELECT codigo_tse, codigo_ibge FROM read_parquet('{sf001}/muni_codes.parquet')"
    ).fetchall()))
    shapes = {_numeric_code(c): bytes(g) if g is not None else None for c, g in con.execute(
        f"SELECT CD_MUN, geometry FROM read_parquet('{sf001}/muni_shapes.parquet')").fetchall()}
    panel_rows = geo.panel_with_boundaries(spark, sf001).collect()
    assert len(panel_rows) == len(base)
    for r in panel_rows:
        code = _numeric_code(base[(r.year, r.ballot_num, r.id_tse_loca)])
        ibge, region = xwalk.get(code, (None, None))
        assert (r.codigo_tse, r.codigo_ibge, r.region) == (code, ibge, region)
        want = shapes.get(ibge) if ibge is not None else None
        assert (bytes(r.geometry) if r.geometry is not None else None) == want


def _treatment_design(rows, spec):
    """Intercept, numeric terms, then one dummy per non-first level, dropping aliased terms."""
    cols = [np.ones(len(rows))]
    names = ["(Intercept)"]
    for c in spec.numeric:
        cols.append(np.array([float(r[c]) for r in rows]))
        names.append(c)
    for f in spec.factors:
        levels = sorted({str(r[f]) for r in rows})
        for level in levels[1:]:
            cols.append(np.array([float(str(r[f]) == level) for r in rows]))
            names.append(f"{f}={level}")
    X = np.column_stack(cols)
    keep = []
    for j in range(X.shape[1]):
        if np.linalg.matrix_rank(X[:, keep + [j]]) == len(keep) + 1:
            keep.append(j)
    return X, names, keep


@pytest.mark.parametrize("name", sorted(models.SPECS))
def test_model_query_matches_row_level_fit(spark, sf001, name):
    spec = models.SPECS[name]
    frame = models.model_frame(spark, sf001).collect()
    rows = [r.asDict() for r in frame
            if all(r[c] == v for c, v in (spec.subset or {}).items())
            and all(r[c] is not None for c in spec.columns)]
    X, names, keep = _treatment_design(rows, spec)
    y = np.array([float(r[spec.outcome]) for r in rows])
    Xk = X[:, keep]
    if spec.family == "gaussian":
        beta = np.linalg.lstsq(Xk, y, rcond=None)[0]
        rss = float(np.sum((y - Xk @ beta) ** 2))
        se = np.sqrt(np.diag(rss / (len(y) - len(keep)) * np.linalg.inv(Xk.T @ Xk)))
    else:
        beta = np.zeros(len(keep))
        converged = False
        with np.errstate(over="ignore"):
            for _ in range(100):
                mu = 1 / (1 + np.exp(-(Xk @ beta)))
                try:
                    step = np.linalg.solve(Xk.T @ (Xk * (mu * (1 - mu))[:, None]),
                                           Xk.T @ (y - mu))
                except np.linalg.LinAlgError:
                    break
                beta = beta + step
                if np.max(np.abs(step)) < 1e-10 * (1 + np.max(np.abs(beta))):
                    converged = True
                    break
        got = {r.term: r for r in getattr(models, name)(spark, sf001).collect()}
        if not converged or np.max(np.abs(Xk @ beta)) > 30:
            # No finite maximum: every estimate is null.
            assert all(r.estimate is None and r.n == len(rows) for r in got.values())
            return
        mu = 1 / (1 + np.exp(-(Xk @ beta)))
        se = np.sqrt(np.diag(np.linalg.inv(Xk.T @ (Xk * (mu * (1 - mu))[:, None]))))
    got = {r.term: r for r in getattr(models, name)(spark, sf001).collect()}
    assert list(got) == names
    for k, j in enumerate(keep):
        r = got[names[j]]
        assert r.n == len(rows)
        assert r.estimate == pytest.approx(beta[k], rel=1e-6, abs=1e-9), names[j]
        assert r.std_error == pytest.approx(se[k], rel=1e-6), names[j]
    for j in set(range(len(names))) - set(keep):
        assert got[names[j]].estimate is None
