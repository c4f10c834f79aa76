"""Reports that set mayoral races side by side.

* a woman against a man: who won, by what margin, and what the next election looked like
* a supplementary election against the ordinary one it followed
* the first published counts against the republished ones
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.operators.regression import COEFFICIENT_SCHEMA, INTERCEPT, ModelSpec, coefficient_rows, fit
from urna.plans.current import VOTE_KEY, VOTE_VERSION, vote_versions
from urna.plans.ingest import load_registry
from urna.plans.models import MODEL_REGISTRY_COLUMNS, candidate_genders
from urna.plans.panel import RACE, mixed_gender_races, municipality_totals, period_lag_from, ratio
from urna.plans.races import race_results
from urna.session import checkpointed
from urna.sources.lake import ELECTIONS, VOTES, read_table

MAYOR_OFFICE_CODE = "11"
ORDINARY, SUPPLEMENTARY = "ORDINÁRIA", "SUPLEMENTAR"
# Municipal elections are held every four years.
TERM_YEARS = 4
CONTEST = ["year", "id_tse_elet", "id_tse_loca"]
CLOSE_RACE_TERMS = ["woman_won", "margin_female", "woman_won:margin_female"]


def deciding_rounds(results: DataFrame) -> DataFrame:
    """Of each election's rounds the last one, by its text."""
    rest = [c for c in results.columns if c not in CONTEST]
    return results.groupBy(*CONTEST).agg(F.max_by(F.struct(*rest), "round").alias("last")).select(*CONTEST, "last.*")


def woman_man_races_from(results: DataFrame, genders: DataFrame, mixed: DataFrame, wins: DataFrame) -> DataFrame:
    known = genders.filter(F.col("female").isNotNull())

    def gender_of(ballot: str, name: str) -> DataFrame:
        return known.select("year", "id_tse_loca", F.col("ballot_num").alias(ballot), F.col("female").alias(name))

    def next_term(table: DataFrame, column: str) -> DataFrame:
        return table.select((F.col("year").try_cast("int") - TERM_YEARS).alias("term"), "id_tse_loca",
                            F.col(column).alias(f"next_{column}"))

    races = deciding_rounds(results) \
        .join(gender_of("winner_ballot", "woman_won"), ["year", "id_tse_loca", "winner_ballot"]) \
        .join(gender_of("runner_up_ballot", "woman_lost"), ["year", "id_tse_loca", "runner_up_ballot"]) \
        .filter("woman_won != woman_lost") \
        .withColumn("term", F.col("year").try_cast("int")) \
        .join(next_term(mixed, "mixed_gender"), ["term", "id_tse_loca"], "left") \
        .join(next_term(wins, "elected_female"), ["term", "id_tse_loca"], "left")
    return races.select(
        *CONTEST, "round", "woman_won",
        F.when(F.col("woman_won") == 1, F.col("margin_share")).otherwise(-F.col("margin_share")).alias("margin_female"),
        "next_mixed_gender", "next_elected_female")


def woman_man_races(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mayoral races decided between a woman and a man, her margin, and the locality's next election."""
    registry = checkpointed(load_registry(spark, base_dir).select(*MODEL_REGISTRY_COLUMNS))
    return woman_man_races_from(race_results(spark, base_dir), candidate_genders(registry),
                                mixed_gender_races(spark, base_dir), period_lag_from(registry))


def close_race_effect_from(races: DataFrame) -> DataFrame:
    product = CLOSE_RACE_TERMS[-1]
    frame = races.select("next_mixed_gender", "woman_won", "margin_female",
                         (F.col("woman_won") * F.col("margin_female")).alias(product)).dropna()
    frame = checkpointed(frame, "close-races")
    if frame.isEmpty():
        rows = [(term, None, None, None, None, 0) for term in (INTERCEPT, *CLOSE_RACE_TERMS)]
    else:
        rows = coefficient_rows(fit(frame, ModelSpec("close_race_effect", "gaussian", "next_mixed_gender", CLOSE_RACE_TERMS)))
    return races.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA)


def close_race_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does electing a woman over a man make the next race mixed-gender, given her margin?

    Least squares with the margin's slope free on both sides of zero, so the
    coefficient of ``woman_won`` is the jump at a tie. Without any usable race
    the coefficients are null.
    """
    return close_race_effect_from(woman_man_races(spark, base_dir))


def supplementary_elections_from(results: DataFrame, totals: DataFrame, elections: DataFrame) -> DataFrame:
    calendar = elections.select(F.col("CD_ELEICAO").alias("id_tse_elet"), "NM_TIPO_ELEICAO", "DT_ELEICAO")
    turnout = totals.select(*RACE, ratio("t_turnoff_m", "t_electorate_m").alias("turnout"))
    races = checkpointed(deciding_rounds(results).join(calendar, "id_tse_elet").join(turnout, RACE, "left").select(
        *CONTEST, "NM_TIPO_ELEICAO", "DT_ELEICAO", "winner_ballot", "turnout"), "dated-races")
    before = races.filter(F.col("NM_TIPO_ELEICAO") == ORDINARY).select(
        "year", "id_tse_loca", F.col("id_tse_elet").alias("ordinary_elet"), F.col("DT_ELEICAO").alias("ordinary_date"),
        F.col("winner_ballot").alias("winner_before"), F.col("turnout").alias("turnout_before"))
    return races.filter(F.col("NM_TIPO_ELEICAO") == SUPPLEMENTARY).join(before, ["year", "id_tse_loca"], "left").select(
        "year", "id_tse_loca", "id_tse_elet", "ordinary_elet",
        F.date_diff("DT_ELEICAO", "ordinary_date").alias("days_between"),
        "winner_before", F.col("winner_ballot").alias("winner_after"),
        "turnout_before", F.col("turnout").alias("turnout_after"))


def supplementary_elections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplementary mayoral election beside the ordinary one of its year: date, winner and turnout."""
    return supplementary_elections_from(race_results(spark, base_dir), municipality_totals(spark, base_dir),
                                        read_table(spark, base_dir, ELECTIONS))


def recount_impact_from(versions: DataFrame) -> DataFrame:
    race = ["ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE"]
    order = F.struct(*VOTE_VERSION)
    counts = versions.groupBy(*VOTE_KEY).agg(
        F.min_by("votes", order).alias("first"), F.max_by("votes", order).alias("latest"))
    # One row per candidate first: it is summed before the shuffle by race.
    candidates = counts.groupBy(*race, "NR_CANDIDATO").agg(
        F.count_if(~F.col("first").eqNullSafe(F.col("latest"))).alias("changed"),
        *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in ("first", "latest")])

    def winner(votes: str):
        return F.min(F.struct(-F.col(votes), F.col("NR_CANDIDATO")))["NR_CANDIDATO"]

    races = candidates.groupBy(*race).agg(
        F.sum("changed").alias("n_changed"), F.sum("first").alias("votes_first"), F.sum("latest").alias("votes_latest"),
        winner("first").alias("winner_first"), winner("latest").alias("winner_latest"))
    return races.filter("n_changed > 0").select(
        F.col("ANO_ELEICAO").alias("year"), F.col("NR_TURNO").alias("round"), F.col("CD_ELEICAO").alias("id_tse_elet"),
        F.col("SG_UE").alias("id_tse_loca"), "n_changed", "votes_first", "votes_latest", "winner_first", "winner_latest",
        (F.col("winner_first") != F.col("winner_latest")).alias("winner_changed"))


def recount_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mayoral races in which a republished count differs from the first published one."""
    raw = read_table(spark, base_dir, VOTES).filter(F.col("CD_CARGO") == MAYOR_OFFICE_CODE)
    return recount_impact_from(vote_versions(raw))
