"""Ingest: the three electoral families as clean, keyed mayor tables.

* votes    - one row per candidate, zone and round (``load_votes``)
* turnout  - one row per zone and round (``load_turnout``)
* registry - the candidate registry, each candidate's last round with a known
  outcome (``load_registry``)

Layouts drift between election years. Every year is read with its own expected
layout: the layout names where the harmonised value lives for that year, and a
column the layout expects but the table lacks fails the run. All years are
harmonised in one scan with per-year column choices, so filters and column
pruning still reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.text import (REGISTRY_NULL_TOKENS, TURNOUT_NULL_TOKENS,
                                 VOTES_NULL_TOKENS, composite_key, null_if_token,
                                 whole_number)
from urna.operators.grouping import DEFAULT_HOT_THRESHOLD, attach_group_stats
from urna.session import scratch_dir
from urna.sources.lake import REGISTRY, TURNOUT, VOTES, read_table, require_columns

# Office text per family: vote and turnout files write mayors as 'Prefeito',
# the registry as 'PREFEITO'. Matching is case-sensitive.
VOTES_MAYOR = "Prefeito"
TURNOUT_MAYOR = "Prefeito"
REGISTRY_MAYOR = "PREFEITO"

ID_CAND_PARTS = ("ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_CANDIDATO")
ID_AREA_PARTS = ("ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_ZONA")
ID_TOTAL_PARTS = ID_AREA_PARTS + ("NR_CANDIDATO",)


@dataclass(frozen=True)
class VoteLayout:
    """Where a vote file keeps the candidacy status and the candidate's vote count."""
    status: str
    votes: str


@dataclass(frozen=True)
class TurnoutLayout:
    """Where a turnout file keeps the zone's nominal-vote count."""
    nominal: str


# 2000 files carry the detailed status and the valid-vote count in other columns.
VOTE_LAYOUTS = {"2000": VoteLayout("DS_SITUACAO_CANDIDATURA", "QT_VOTOS_NOMINAIS_VALIDOS")}
DEFAULT_VOTE_LAYOUT = VoteLayout("DS_DETALHE_SITUACAO_CAND", "QT_VOTOS_NOMINAIS")
# 2020 turnout files moved the nominal-vote count.
TURNOUT_LAYOUTS = {"2020": TurnoutLayout("QT_VOTOS_NOMINAIS_VALIDOS")}
DEFAULT_TURNOUT_LAYOUT = TurnoutLayout("QT_VOTOS_NOMINAIS")

TURNOUT_COUNTS = {
    "t_electorate_z": "QT_APTOS",
    "t_turnoff_z": "QT_COMPARECIMENTO",
    "t_abstention_z": "QT_ABSTENCOES",
    "t_whit_votes_z": "QT_VOTOS_BRANCOS",
    "t_null_votes_z": "QT_VOTOS_NULOS",
}

# What every year's files must hold, beside the columns that moved.
VOTE_COLUMNS = [*ID_TOTAL_PARTS, "DS_CARGO", "CD_MUNICIPIO", "DS_SIT_TOT_TURNO"]
TURNOUT_COLUMNS = [*ID_AREA_PARTS, "DS_CARGO", "CD_MUNICIPIO", *TURNOUT_COUNTS.values()]

REGISTRY_ATTRIBUTES = {
    "cand_status2": "DS_DETALHE_SITUACAO_CAND",
    "gender": "DS_GENERO",
    "cand_educ": "DS_GRAU_INSTRUCAO",
    "cand_mari": "DS_ESTADO_CIVIL",
    "cand_prof": "DS_OCUPACAO",
    "cand_status4": "DS_SIT_TOT_TURNO",
    "reelect": "ST_REELEICAO",
}


def by_year(year: Column, layouts: dict, default, field: str) -> Column:
    """Pick, per row, the column the row's year layout names for ``field``."""
    expr = F.col(getattr(default, field))
    for y, layout in layouts.items():
        expr = F.when(year == y, F.col(getattr(layout, field))).otherwise(expr)
    return expr


def _with_layout_columns(raw: DataFrame, layouts: dict, default) -> DataFrame:
    """Add the columns of other years' layouts that these rows don't have, as nulls."""
    known = {c for layout in (default, *layouts.values()) for c in vars(layout).values()}
    return raw.withColumns({c: F.lit(None).cast("string") for c in sorted(known - set(raw.columns))})


def check_layouts(raw: DataFrame, layouts: dict, default, columns: Sequence[str], what: str) -> None:
    """Fail the run when a year lacks a column that its own layout expects.

    ``columns`` are needed in every year, beside those that moved between years.
    A column missing from a year's files is null in all rows of that year, so one
    count per year shows it. Null tokens are text and count as present.
    """
    rows = _with_layout_columns(raw, layouts, default)
    year = F.col("ANO_ELEICAO")
    present = rows.groupBy("ANO_ELEICAO").agg(
        *[F.count(by_year(year, layouts, default, field)).alias(field) for field in vars(default)],
        *[F.count(F.col(c) if c in rows.columns else F.lit(None)).alias(c) for c in columns])
    missing = []
    for r in present.collect():
        names = {field: getattr(layouts.get(r["ANO_ELEICAO"], default), field) for field in vars(default)} | {c: c for c in columns}
        missing += [(r["ANO_ELEICAO"], name) for field, name in names.items() if r[field] == 0]
    if missing:
        raise ValueError(f"{what}: expected columns missing from a year's layout: {sorted(missing)}")


# ---------------------------------------------------------------- votes

def harmonise_votes(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Mayor vote rows in one layout, keyed, with ``extra`` columns as they are.

    Repeats and republished rows are all kept.
    """
    require_columns(raw, [*VOTE_COLUMNS, "src_file", "src_row"], "votes")
    raw = _with_layout_columns(raw, VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT)
    tok = VOTES_NULL_TOKENS
    mayors = raw.filter(F.col("DS_CARGO") == VOTES_MAYOR)
    year = F.col("ANO_ELEICAO")
    return mayors.select(
        composite_key(null_if_token(c, tok) for c in ID_TOTAL_PARTS).alias("id_total"),
        composite_key(null_if_token(c, tok) for c in ID_CAND_PARTS).alias("id_cand"),
        composite_key(null_if_token(c, tok) for c in ID_AREA_PARTS).alias("id_area"),
        null_if_token("ANO_ELEICAO", tok).alias("year"),
        null_if_token("NR_TURNO", tok).alias("round"),
        null_if_token("CD_ELEICAO", tok).alias("id_tse_elet"),
        null_if_token("SG_UE", tok).alias("id_tse_loca"),
        null_if_token("CD_MUNICIPIO", tok).alias("id_tse_muni"),
        null_if_token("NR_ZONA", tok).alias("id_tse_zone"),
        null_if_token("NR_CANDIDATO", tok).alias("ballot_num"),
        null_if_token(by_year(year, VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, "status"), tok)
        .alias("cand_status1"),
        null_if_token("DS_SIT_TOT_TURNO", tok).alias("cand_status3"),
        whole_number(null_if_token(by_year(year, VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, "votes"), tok))
        .alias("votes_won_z"),
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"), *extra,
    )


def load_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year's candidate vote rows for mayors, harmonised and keyed."""
    return harmonise_votes(read_table(spark, base_dir, VOTES))


# ---------------------------------------------------------------- turnout

def harmonise_turnout(raw: DataFrame) -> DataFrame:
    """Mayor turnout rows in one layout, keyed by zone; repeats kept."""
    require_columns(raw, [*TURNOUT_COLUMNS, "src_file", "src_row"], "turnout")
    raw = _with_layout_columns(raw, TURNOUT_LAYOUTS, DEFAULT_TURNOUT_LAYOUT)
    tok = TURNOUT_NULL_TOKENS
    mayors = raw.filter(F.col("DS_CARGO") == TURNOUT_MAYOR)
    year = F.col("ANO_ELEICAO")
    counts = {name: whole_number(null_if_token(src, tok)) for name, src in TURNOUT_COUNTS.items()}
    counts["t_nomi_votes_z"] = whole_number(null_if_token(
        by_year(year, TURNOUT_LAYOUTS, DEFAULT_TURNOUT_LAYOUT, "nominal"), tok))
    return mayors.select(
        composite_key(null_if_token(c, tok) for c in ID_AREA_PARTS).alias("id_area"),
        null_if_token("ANO_ELEICAO", tok).alias("year"),
        null_if_token("NR_TURNO", tok).alias("round"),
        null_if_token("CD_ELEICAO", tok).alias("id_tse_elet"),
        null_if_token("SG_UE", tok).alias("id_tse_loca"),
        null_if_token("CD_MUNICIPIO", tok).alias("id_tse_muni"),
        null_if_token("NR_ZONA", tok).alias("id_tse_zone"),
        counts["t_electorate_z"].alias("t_electorate_z"),
        counts["t_turnoff_z"].alias("t_turnoff_z"),
        counts["t_abstention_z"].alias("t_abstention_z"),
        counts["t_nomi_votes_z"].alias("t_nomi_votes_z"),
        counts["t_whit_votes_z"].alias("t_whit_votes_z"),
        counts["t_null_votes_z"].alias("t_null_votes_z"),
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
    )


def load_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year's zone turnout rows for mayors, harmonised and keyed."""
    return harmonise_turnout(read_table(spark, base_dir, TURNOUT))


# ---------------------------------------------------------------- registry

def registry_mayor_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Mayor registry rows in every round with null tokens applied and ``extra`` columns as they are; repeats kept."""
    require_columns(raw, set(ID_CAND_PARTS) | {"DS_CARGO", "src_file", "src_row"}
                    | set(REGISTRY_ATTRIBUTES.values()), "registry")
    tok = REGISTRY_NULL_TOKENS
    mayors = raw.filter(F.col("DS_CARGO") == REGISTRY_MAYOR)
    return mayors.select(
        composite_key(null_if_token(c, tok) for c in ID_CAND_PARTS).alias("id_cand"),
        null_if_token("ANO_ELEICAO", tok).alias("year"),
        null_if_token("NR_TURNO", tok).alias("round"),
        null_if_token("CD_ELEICAO", tok).alias("id_tse_elet"),
        null_if_token("SG_UE", tok).alias("id_tse_loca"),
        null_if_token("NR_CANDIDATO", tok).alias("ballot_num"),
        *[null_if_token(src, tok).alias(name) for name, src in REGISTRY_ATTRIBUTES.items()],
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"), *extra,
    )


def with_last_round_flag(rows: DataFrame,
                         hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                         stable_input: bool = False) -> DataFrame:
    """``last_run``: 1 when the row's round is the candidate's highest round that year.

    Rounds compare as text, the election code is ignored, ties all get 1, and a
    group with any null round gets null on every row. ``stable_input`` says the
    rows come straight from a file scan (see ``urna.operators.grouping``).
    """
    keyed = attach_group_stats(rows, ["year", "id_tse_loca", "ballot_num"], {
        "__max_round": F.max("round"),
        "__null_rounds": F.count(F.lit(1)) - F.count("round"),
    }, hot_threshold, stable_input)
    flag = F.when(F.col("__null_rounds") == 0,
                  (F.col("round") == F.col("__max_round")).cast("int"))
    return keyed.withColumn("last_run", flag).drop("__max_round", "__null_rounds")


def registry_from(raw: DataFrame, hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                  stable_input: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Each mayor candidate's last round with a known outcome.

    ``raw`` is a scanned registry table (landed Parquet or published files);
    pass ``stable_input=False`` for rows that went through a shuffle.
    """
    flagged = with_last_round_flag(registry_mayor_rows(raw, extra), hot_threshold, stable_input)
    kept = flagged.filter((F.col("last_run") == 1) & F.col("cand_status4").isNotNull())
    return kept.select("id_cand", "year", "round", "id_tse_elet", "id_tse_loca", "ballot_num",
                       *REGISTRY_ATTRIBUTES.keys(), "src_file", "src_row", *extra)


def load_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate registry: each mayor candidate's last round with a known outcome."""
    return registry_from(read_table(spark, base_dir, REGISTRY))


def last_round_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mayor registry row with its last-round flag (1, 0 or null)."""
    rows = registry_mayor_rows(read_table(spark, base_dir, REGISTRY))
    return with_last_round_flag(rows, stable_input=True).select("src_file", "src_row", "id_cand", "last_run")


# ---------------------------------------------------------------- writers

def write_by_year(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a harmonised table partitioned by election year.

    Dynamic partition overwrite replaces only the years present in ``df``,
    so reloading one year leaves the others in place.
    """
    # No repartition by year: that would give six writer tasks at any scale.
    # Sorting within each task keeps one open file per task and year. The
    # overwrite mode is an option of this write only, not of the session.
    df.sortWithinPartitions("year").write.mode(mode) \
        .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def written_by_year(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` partitioned by year and return the table as written, columns in order."""
    spark = df.sparkSession
    path = out_dir or scratch_dir(spark, name)
    write_by_year(df, path)
    # The schema keeps the year as text rather than letting partition discovery retype it.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_votes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harmonise every year's mayor vote rows and write them partitioned by year.

    ``out_dir`` defaults to a fresh folder under the checkpoint directory; the
    table is returned as written.
    """
    raw = read_table(spark, base_dir, VOTES)
    check_layouts(raw, VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, VOTE_COLUMNS, "votes")
    return written_by_year(harmonise_votes(raw), out_dir, "votes")


def ingest_turnout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harmonise every year's mayor turnout rows and write them partitioned by year."""
    raw = read_table(spark, base_dir, TURNOUT)
    check_layouts(raw, TURNOUT_LAYOUTS, DEFAULT_TURNOUT_LAYOUT, TURNOUT_COLUMNS, "turnout")
    return written_by_year(harmonise_turnout(raw), out_dir, "turnout")


def ingest_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive the last-round mayor registry and write it partitioned by year."""
    return written_by_year(load_registry(spark, base_dir), out_dir, "registry")


def ingest_all(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Load the three families and write each, partitioned by year, under ``out_dir``."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("votes", "turnout", "registry")}
    ingest_votes(spark, base_dir, paths["votes"])
    ingest_turnout(spark, base_dir, paths["turnout"])
    ingest_registry(spark, base_dir, paths["registry"])
    return paths
