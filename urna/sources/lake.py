"""Reading the landed tables.

Each landed table is a Parquet dataset ``<base_dir>/<name>.parquet`` whose
electoral fields are kept as published text, plus ``src_file``, ``src_row``
(position of the line in its file) and ``ingested_at``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

VOTES = "cand_zone_votes"
TURNOUT = "zone_turnout"
REGISTRY = "candidacies"
MUNI_CODES = "muni_codes"
MUNI_SHAPES = "muni_shapes"
ELECTIONS = "elections"
ELECTORATE = "electorate_profiles"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table; column pruning and filters push into the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail the run when an expected column is missing from a layout."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: expected columns missing from the layout: {missing}")
