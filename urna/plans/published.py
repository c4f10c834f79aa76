"""Jobs over published files that landed whole, before anyone split them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.text import first_char, numeric_code
from urna.plans import ingest
from urna.plans.panel import mixed_gender_races, period_lag
from urna.session import scratch_dir
from urna.sources.files import FAMILY_PATTERNS
from urna.sources.lake import MUNI_SHAPES, read_table
from urna.sources.published import PUBLISHED_FILES, named_columns, read_lines, require_headers

BALLOT_NAME = "NM_URNA_CANDIDATO"
VOTE_FIELDS = [*ingest.ID_TOTAL_PARTS, "CD_MUNICIPIO", "DS_CARGO", "DS_SIT_TOT_TURNO", BALLOT_NAME]
TURNOUT_FIELDS = [*ingest.ID_AREA_PARTS, "CD_MUNICIPIO", "DS_CARGO", *ingest.TURNOUT_COUNTS.values()]
# Registry files of 2000 don't say who ran for re-election.
REELECTION = "ST_REELEICAO"
REGISTRY_FIELDS = [*ingest.ID_CAND_PARTS, "DS_CARGO", BALLOT_NAME,
                   *[c for c in ingest.REGISTRY_ATTRIBUTES.values() if c != REELECTION]]

CROSSWALK_FILES = r"^municipios_brasileiros_tse.*csv$"


def _needed(fields: list[str], layouts: dict, default) -> tuple[dict[str, list[str]], list[str]]:
    """The columns that years with a layout of their own need, and those of all other years."""
    return {year: [*fields, *vars(layout).values()] for year, layout in layouts.items()}, [*fields, *vars(default).values()]


def _family_rows(files: DataFrame, family: str, needed: dict[str, list[str]], usual: list[str]) -> DataFrame:
    """All lines of a family's files as text columns, once every header has passed its year's layout."""
    own = files.filter(F.col("file_name").rlike(FAMILY_PATTERNS[family]))
    require_headers(own, needed, usual, ";", "ISO-8859-1")
    return named_columns(read_lines(own, ";", "ISO-8859-1"), sorted({*usual, *sum(needed.values(), [])}))


def published_files_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mayor votes, turnout and registry rows read from the published files, each year in its own layout.

    Writes one harmonised table per family, partitioned by year, and returns the key,
    ballot name, status and count of every row written. ``out_dir`` defaults to a fresh scratch folder.
    """
    files = read_table(spark, base_dir, PUBLISHED_FILES)
    out = (out_dir or scratch_dir(spark, "published")).rstrip("/")
    votes = ingest.harmonise_votes(_family_rows(
        files, "votes", *_needed(VOTE_FIELDS, ingest.VOTE_LAYOUTS, ingest.DEFAULT_VOTE_LAYOUT)), [BALLOT_NAME])
    turnout = ingest.harmonise_turnout(_family_rows(
        files, "turnout", *_needed(TURNOUT_FIELDS, ingest.TURNOUT_LAYOUTS, ingest.DEFAULT_TURNOUT_LAYOUT)))
    registry = ingest.registry_from(_family_rows(
        files, "registry", {"2000": REGISTRY_FIELDS}, [*REGISTRY_FIELDS, REELECTION]), extra=[BALLOT_NAME])
    votes = ingest.written_by_year(votes, f"{out}/votes", "votes")
    turnout = ingest.written_by_year(turnout, f"{out}/turnout", "turnout")
    registry = ingest.written_by_year(registry, f"{out}/registry", "registry")

    def digest(rows: DataFrame, family: str, key: str, name, status, amount) -> DataFrame:
        return rows.select(F.lit(family).alias("family"), F.col("src_file").alias("file_name"),
                           F.col(key).alias("row_key"), name.cast("string").alias("ballot_name"),
                           status.cast("string").alias("status"), amount.cast("long").alias("amount"))

    none = F.lit(None)
    return digest(votes, "votes", "id_total", F.col(BALLOT_NAME), F.col("cand_status1"), F.col("votes_won_z")) \
        .unionByName(digest(turnout, "turnout", "id_area", none, none, F.col("t_turnoff_z"))) \
        .unionByName(digest(registry, "registry", "id_cand", F.col(BALLOT_NAME), F.col("cand_status2"), none))


def published_crosswalk(files: DataFrame) -> DataFrame:
    """Municipality code to census code, state and name from comma-separated text; the first line of a code counts."""
    lines = read_lines(files.filter(F.col("file_name").rlike(CROSSWALK_FILES)), ",", "UTF-8")
    rows = named_columns(lines, ["codigo_tse", "codigo_ibge", "uf", "nome_municipio"]) \
        .withColumns({"codigo_tse": numeric_code("codigo_tse"), "codigo_ibge": numeric_code("codigo_ibge")})
    # A code has one line per edition of the file, so its window is small.
    first = Window.partitionBy("codigo_tse").orderBy("src_file", "src_row")
    return rows.filter(F.col("codigo_tse").isNotNull()).withColumn("at", F.row_number().over(first)) \
        .filter("at = 1").select("codigo_tse", "codigo_ibge", "uf", "nome_municipio")


def municipal_map_layer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boundary, census attributes and mayoral outcomes per municipality and election year, for maps.

    The layer is written sorted by municipality code as a number, unknown codes last, and
    returned as written. ``out_dir`` defaults to a fresh scratch folder.
    """
    races = mixed_gender_races(spark, base_dir).select("year", "id_tse_loca", "mixed_gender")
    won = period_lag(spark, base_dir).select("year", "id_tse_loca", "elected_female")
    shapes = read_table(spark, base_dir, MUNI_SHAPES).select(
        numeric_code("CD_MUN").alias("codigo_ibge"), F.col("AREA_KM2").alias("area_km2"), "geometry", "crs") \
        .filter(F.col("codigo_ibge").isNotNull())
    layer = races.join(won, ["year", "id_tse_loca"], "left") \
        .withColumn("codigo_tse", numeric_code("id_tse_loca")) \
        .join(published_crosswalk(read_table(spark, base_dir, PUBLISHED_FILES)), "codigo_tse", "left") \
        .withColumn("region", first_char("codigo_ibge")) \
        .join(shapes, "codigo_ibge", "left") \
        .select("year", "id_tse_loca", "codigo_tse", "codigo_ibge", "region", "uf", "nome_municipio", "area_km2",
                "mixed_gender", "elected_female", "geometry", "crs")
    path = out_dir or scratch_dir(spark, "map-layer")
    layer.orderBy(F.col("codigo_tse").asc_nulls_last(), "year", "id_tse_loca").write.mode("overwrite").parquet(path)
    return spark.read.schema(layer.schema).parquet(path)
