"""File families of the electoral source, recognised by file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urna.functions.text import col

# Whole-name, case-sensitive patterns of each file family.
FAMILY_PATTERNS = {
    "votes": r"^votacao_candidato_munzona_.*csv$",
    "turnout": r"^detalhe_votacao_munzona_.*csv$",
    "registry": r"^consulta_cand_.*csv$",
    "electorate": r"^perfil_eleitorado_.*csv$",
}
# Families read by the jobs (the electorate profiles are listed but not landed here).
LANDED_FAMILIES = ("votes", "turnout", "registry")


def family_of(name: str | Column, families=LANDED_FAMILIES) -> Column:
    """The family whose pattern matches the file name, or null."""
    expr = F.lit(None).cast("string")
    for family in reversed(families):
        expr = F.when(col(name).rlike(FAMILY_PATTERNS[family]), F.lit(family)).otherwise(expr)
    return expr
