"""Every query that has a plain-SQL statement returns the same rows as DuckDB running it."""

import pytest

from compare import diff, duckdb_result
from urna.plans import audit, contests, council, current, electorate, geo, history, ingest, models, panel, plain_sql, quality, races

MODULES = (ingest, audit, panel, geo, models, races, quality, current, electorate, contests, history, council)
# Each job with a statement: LOAD_VOTES_SQL states load_votes, and so on.
SQL = {name[:-len("_SQL")].lower(): getattr(plain_sql, name)
       for name in dir(plain_sql) if name.endswith("_SQL") and not name.startswith("_")}
# Checked in test_streaming, with landing files of its own.
SQL.pop("race_standings")
SQL.pop("lead_changes")


def library_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = sorted(SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    result = library_function(name)(spark, odd)
    assert diff(result, duckdb_result(odd, SQL[name])) is None


@pytest.mark.parametrize("name", ["load_votes", "join_audit", "row_lag", "model_frame",
                                  "race_results", "votes_upsert_latest", "panel_literal_checks",
                                  "electorate_municipality_profile", "orphan_votes_causes",
                                  "woman_man_races", "supplementary_elections", "recount_impact"])
def test_matches_sql_on_smallest_scale(spark, sf001, name):
    result = library_function(name)(spark, sf001)
    assert diff(result, duckdb_result(sf001, SQL[name])) is None
