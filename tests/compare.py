"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("cand_zone_votes", "zone_turnout", "candidacies", "muni_codes", "muni_shapes",
          "elections", "electorate_profiles")


def duckdb_result(data_dir: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                                 or v is pd.NA else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, expected: pd.DataFrame, limit: int = 5) -> str | None:
    """None when the two results hold the same rows (as multisets); otherwise a summary."""
    got_pdf = spark_df.toPandas()
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return f"columns missing from expected: {missing}"
    got, exp = rows(got_pdf, cols), rows(expected, cols)
    if got == exp:
        return None
    from collections import Counter
    g, e = Counter(got), Counter(exp)
    extra, lack = list((g - e).elements()), list((e - g).elements())
    return (f"{len(got)} rows vs {len(exp)} expected; extra {extra[:limit]}; "
            f"missing {lack[:limit]}")
