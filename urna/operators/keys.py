"""Null-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping the left key columns.

    Group keys such as gender or region can be null; a plain ``on=keys`` join
    would silently lose those groups.
    """
    renamed = {k: f"__rk_{k}" for k in keys}
    right_sel = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = [left[k].eqNullSafe(right_sel[renamed[k]]) for k in keys]
    joined = left.join(right_sel, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())
