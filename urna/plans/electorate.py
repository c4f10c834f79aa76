"""Electorate profiles: the fourth published file family, read and harmonised.

Profile files count registered voters per zone and voter profile (gender, age
band, schooling). Two header generations exist: the current upper-case layout
and an older one with other names. Each vintage is scanned on its own (see
``read_family_csv``) and the per-vintage names are folded into one layout here,
so a year may use either generation.

``electorate_by_municipality`` rolls the zone rows up per year and municipality
with a map-side partial aggregate, so the shuffle carries one row per task and
municipality however many profile rows the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.text import null_if_token, numeric_code, whole_number
from urna.plans.ingest import written_by_year
from urna.sources.csv_scan import read_family_csv
from urna.sources.lake import ELECTORATE, read_table

# Null tokens the profile files publish for a missing value.
ELECTORATE_NULL_TOKENS = ("#NULO#", "#NE#", "#NE", "#NULO")

# Harmonised name -> the column that holds it, current layout first, then the
# older layout's name.
ELECTORATE_FIELDS = {
    "year": ("ANO_ELEICAO", "PERIODO"),
    "id_tse_state": ("SG_UF", "UF"),
    "id_tse_muni": ("CD_MUNICIPIO", "COD_MUNICIPIO_TSE"),
    "muni_name": ("NM_MUNICIPIO", "MUNICIPIO"),
    "id_tse_zone": ("NR_ZONA",),
    "gender": ("DS_GENERO", "SEXO"),
    "age_band": ("DS_FAIXA_ETARIA", "FAIXA_ETARIA"),
    "educ": ("DS_GRAU_ESCOLARIDADE", "GRAU_DE_ESCOLARIDADE"),
    "n_voters_text": ("QT_ELEITORES_PERFIL", "QTD_ELEITORES_NO_PERFIL"),
}
REQUIRED_FIELDS = ("year", "id_tse_muni", "n_voters_text")


def _field(raw: DataFrame, names: tuple[str, ...]):
    """The first present layout column for a field, folded across vintages."""
    present = [F.col(n) for n in names if n in raw.columns]
    if not present:
        return None
    return present[0] if len(present) == 1 else F.coalesce(*present)


def harmonise_electorate_profiles(raw: DataFrame) -> DataFrame:
    """Profile rows in one layout with null tokens applied and the voter count as bigint.

    A count that is not a whole number becomes null rather than failing the
    run; ``count_text`` keeps the published text so such rows can be audited.
    """
    fields = {name: _field(raw, names) for name, names in ELECTORATE_FIELDS.items()}
    missing = [name for name in REQUIRED_FIELDS if fields[name] is None]
    if missing:
        raise ValueError(f"electorate profiles: no column for {missing}")
    tok = ELECTORATE_NULL_TOKENS
    cols = {name: (null_if_token(expr, tok) if expr is not None
                   else F.lit(None).cast("string"))
            for name, expr in fields.items()}
    return raw.select(
        cols["year"].alias("year"),
        cols["id_tse_state"].alias("id_tse_state"),
        cols["id_tse_muni"].alias("id_tse_muni"),
        cols["muni_name"].alias("muni_name"),
        cols["id_tse_zone"].alias("id_tse_zone"),
        cols["gender"].alias("gender"),
        cols["age_band"].alias("age_band"),
        cols["educ"].alias("educ"),
        whole_number(cols["n_voters_text"]).alias("n_voters"),
        cols["n_voters_text"].alias("count_text"),
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("ingested_at"),
    )


def read_electorate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``perfil_eleitorado_*.csv`` file directly in ``folder``, harmonised."""
    return harmonise_electorate_profiles(read_family_csv(spark, folder, "electorate"))


def electorate_by_municipality(profiles: DataFrame) -> DataFrame:
    """Registered voters per year and municipality, in total and by known gender."""
    gender = F.col("gender")
    return profiles.groupBy("year", "id_tse_state", "id_tse_muni").agg(
        F.sum("n_voters").alias("n_voters"),
        F.sum(F.when(gender == "FEMININO", F.col("n_voters"))).alias("n_voters_female"),
        F.sum(F.when(gender == "MASCULINO", F.col("n_voters"))).alias("n_voters_male"),
        F.count(F.lit(1)).alias("n_profile_rows"),
        F.count(F.when(F.col("n_voters").isNull(), 1)).alias("n_unparsed_counts"),
    )


def electorate_profiles_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harmonise every landed profile row, write the table partitioned by year and return it as written.

    ``out_dir`` defaults to a fresh folder under the checkpoint directory.
    """
    return written_by_year(harmonise_electorate_profiles(read_table(spark, base_dir, ELECTORATE)), out_dir, "electorate")


# Trait -> the column whose text is its level.
TRAITS = {"gender": "DS_GENERO", "age": "DS_FAIXA_ETARIA", "schooling": "DS_GRAU_ESCOLARIDADE"}
# Profile rows that one task sorts at a time.
TASK_ROWS = 250_000


def electorate_municipality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voters and their share by gender, age band and schooling, per year and municipality.

    Rows landed twice count once. Counts that aren't whole numbers are skipped.
    """
    place = ["year", "codigo_tse"]
    landed = read_table(spark, base_dir, ELECTORATE)
    # The rows move once, to their municipality. The number of tasks follows the number of rows:
    # by their compressed size, as Spark would choose it, a task could get any number of them.
    rows = landed.select(
        "src_file", "src_row", F.col("ANO_ELEICAO").alias("year"), numeric_code("CD_MUNICIPIO").alias("codigo_tse"),
        *TRAITS.values(), whole_number("QT_ELEITORES_PERFIL").alias("voters")) \
        .repartition(-(-landed.count() // TASK_ROWS) or 1, *place).dropDuplicates([*place, "src_file", "src_row"])
    traits = F.inline(F.array(*[F.struct(F.lit(trait).alias("trait"), F.col(column).alias("level"))
                                for trait, column in TRAITS.items()]))
    levels = rows.select(*place, "voters", traits).groupBy(*place, "trait", "level") \
        .agg(F.coalesce(F.sum("voters"), F.lit(0)).alias("voters"))
    # Every voter has one gender level, so those levels add up to the municipality's total.
    total = F.sum(F.when(F.col("trait") == "gender", F.col("voters"))).over(Window.partitionBy(*place))
    return levels.withColumn("__all", total).select(
        *place, "trait", "level", "voters", F.when(F.col("__all") > 0, F.col("voters") / F.col("__all")).alias("share"))
