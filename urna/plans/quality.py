"""Raw-data quality: file families, null tokens, unparsable counts and office selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.indicators import valid_candidacy
from urna.functions.text import (REGISTRY_NULL_TOKENS, TURNOUT_NULL_TOKENS, VOTES_NULL_TOKENS,
                                 WHOLE_NUMBER_PATTERN)
from urna.plans.ingest import REGISTRY_MAYOR, TURNOUT_MAYOR, VOTES_MAYOR, load_votes
from urna.sources.files import FAMILY_PATTERNS, family_of
from urna.sources.lake import REGISTRY, TURNOUT, VOTES, read_table

# Which landed table each family lands in, and the family's null tokens.
FAMILY_TABLES = {"votes": VOTES, "turnout": TURNOUT, "registry": REGISTRY}
FAMILY_TOKENS = {"votes": VOTES_NULL_TOKENS, "turnout": TURNOUT_NULL_TOKENS,
                 "registry": REGISTRY_NULL_TOKENS}
# Count columns checked for parse failures, per family.
COUNT_COLUMNS = {
    "votes": ["QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS"],
    "turnout": ["QT_APTOS", "QT_COMPARECIMENTO", "QT_ABSTENCOES", "QT_VOTOS_NOMINAIS",
                "QT_VOTOS_NOMINAIS_VALIDOS", "QT_VOTOS_BRANCOS", "QT_VOTOS_NULOS"],
}
MAYOR_TEXT = {"votes": VOTES_MAYOR, "turnout": TURNOUT_MAYOR}


def file_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed source file assigned to its family by name pattern, with its row count."""
    counts = None
    for table in FAMILY_TABLES.values():
        per_file = read_table(spark, base_dir, table).groupBy("src_file") \
            .agg(F.count(F.lit(1)).alias("n_rows"))
        counts = per_file if counts is None else counts.unionByName(per_file)
    totals = counts.groupBy("src_file").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    return totals.withColumn("family", family_of("src_file")) \
        .filter(F.col("family").isNotNull()).select("src_file", "family", "n_rows")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family and text column, how many values are exactly the family's null token."""
    parts = []
    for family, table in FAMILY_TABLES.items():
        raw = read_table(spark, base_dir, table)
        cols = _string_columns(raw)
        tokens = FAMILY_TOKENS[family]
        # One pass per table: a count per column, then unpivoted.
        counts = raw.agg(*[F.count(F.when(F.col(c).isin(*tokens), 1)).alias(c) for c in cols])
        stacked = counts.unpivot([], cols, "column_name", "n_tokens")
        parts.append(stacked.select(F.lit(family).alias("family"), "column_name",
                                    F.col("n_tokens").cast("bigint").alias("n_tokens")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_tokens") > 0)


def count_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family and count column: present, stored null, null token, bad text, whole number."""
    parts = []
    for family, cols in COUNT_COLUMNS.items():
        raw = read_table(spark, base_dir, FAMILY_TABLES[family]) \
            .filter(F.col("DS_CARGO") == MAYOR_TEXT[family])
        tokens = FAMILY_TOKENS[family]
        counts = []
        for c in cols:
            v = F.col(c)
            is_token = v.isin(*tokens)
            ok = v.rlike(WHOLE_NUMBER_PATTERN)
            counts.append(F.struct(
                F.lit(family).alias("family"), F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"), F.count(F.when(v.isNull(), 1)).alias("n_null"),
                F.count(F.when(is_token, 1)).alias("n_token"),
                F.count(F.when(~is_token & ~ok, 1)).alias("n_bad"),
                F.count(F.when(~is_token & ok, 1)).alias("n_ok")))
        # One scan per family; its one aggregate row becomes a row per column.
        parts.append(raw.agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_candidacies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: mayor vote rows, rows with a valid candidacy, and their votes."""
    votes = load_votes(spark, base_dir)
    valid = valid_candidacy("cand_status1")
    return votes.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("votes_won_z"))), F.lit(0)).cast("bigint")
        .alias("votes_valid"))


def short_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selecting mayors by short ballot number versus by office text, per year."""
    raw = read_table(spark, base_dir, REGISTRY)
    short = F.coalesce(F.length("NR_CANDIDATO") < 3, F.lit(False))
    office = F.coalesce(F.col("DS_CARGO") == REGISTRY_MAYOR, F.lit(False))
    return raw.groupBy(F.col("ANO_ELEICAO").alias("year")).agg(
        F.count(F.when(short, 1)).alias("n_short"),
        F.count(F.when(office, 1)).alias("n_office"),
        F.count(F.when(short & office, 1)).alias("n_both"),
        F.count(F.lit(1)).alias("n_rows"))


__all__ = ["FAMILY_PATTERNS", "file_selection", "null_tokens", "count_parse_failures",
           "valid_candidacies", "short_ballots"]
