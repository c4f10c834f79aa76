"""0/1 indicators derived from candidate attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urna.functions.text import col

FEMALE = "FEMININO"
MALE = "MASCULINO"
ELECTED = "ELEITO"
# Candidacy statuses that leave a candidate able to win.
VALID_CANDIDACY_STATUSES = ("DEFERIDO", "DEFERIDO COM RECURSO", "SUB JUDICE")


def female_or_zero(gender: str | Column = "gender") -> Column:
    """1 for 'FEMININO', else 0 (unknown and null give 0), as the panel defines it."""
    return F.when(col(gender) == FEMALE, 1).otherwise(0).cast("int")


def female_known(gender: str | Column = "gender") -> Column:
    """1 for 'FEMININO', 0 for 'MASCULINO', null for anything else."""
    g = col(gender)
    return F.when(g == FEMALE, 1).when(g == MALE, 0).cast("int")


def reelection(reelect: str | Column = "reelect") -> Column:
    """1 for 'S', 0 for 'N', null otherwise."""
    r = col(reelect)
    return F.when(r == "S", 1).when(r == "N", 0).cast("int")


def elected_female(gender: str | Column = "gender",
                   outcome: str | Column = "cand_status4") -> Column:
    """1 when the candidate is a woman and the outcome is exactly 'ELEITO'; never null."""
    return F.when((col(gender) == FEMALE) & (col(outcome) == ELECTED), 1).otherwise(0).cast("int")


def valid_candidacy(status: str | Column) -> Column:
    """True when the candidacy status lets the candidate win; null status is not valid."""
    return F.coalesce(col(status).isin(*VALID_CANDIDACY_STATUSES), F.lit(False))
