"""Race reports: winners, runoffs, turnout, reconciliation and candidate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.indicators import ELECTED, FEMALE, reelection
from urna.functions.text import TURNOUT_NULL_TOKENS, null_if_token, whole_number
from urna.operators.grouping import first_per_key
from urna.plans.ingest import TURNOUT_MAYOR, load_registry, load_turnout, load_votes
from urna.plans.panel import (RACE, first_turnout_per_zone, first_votes_per_key,
                              municipality_totals, period_lag, ratio)
from urna.sources.lake import TURNOUT, VOTES, read_table

SOURCE_ORDER = ["src_file", "src_row"]


def _candidate_votes(votes: DataFrame) -> DataFrame:
    """Votes per candidate and race round over the first row per vote key; nulls skipped."""
    return first_votes_per_key(votes, RACE + ["ballot_num", "votes_won_z"]) \
        .groupBy(*RACE, "ballot_num").agg(
        F.sum("votes_won_z").alias("__votes"))


def race_results_from(votes: DataFrame, totals: DataFrame) -> DataFrame:
    cand = _candidate_votes(votes)
    # Rank by votes (most first, unknown last), ties to the smaller ballot text.
    # A race holds one row per candidate here, so its ranking list is bounded
    # by the number of ballot numbers.
    races = cand.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.sort_array(F.collect_list(F.struct(
            F.col("__votes").isNull().alias("unknown"), (-F.col("__votes")).alias("neg"),
            F.col("ballot_num").alias("ballot"), F.col("__votes").alias("votes"))),
            asc=True).alias("__ranking"))
    top = races.select(
        *RACE, "n_candidates",
        F.get("__ranking", 0)["ballot"].alias("winner_ballot"),
        F.get("__ranking", 0)["votes"].alias("winner_votes"),
        F.get("__ranking", 1)["ballot"].alias("runner_up_ballot"),
        F.get("__ranking", 1)["votes"].alias("runner_up_votes"))
    out = top.join(totals.select(*RACE, "valid_votes_m"), RACE, "left")
    margin = F.when(F.col("runner_up_ballot").isNotNull(),
                    ratio(F.col("winner_votes") - F.col("runner_up_votes"), "valid_votes_m"))
    return out.select(*RACE, "n_candidates", "winner_ballot", "winner_votes",
                      "runner_up_ballot", "runner_up_votes", margin.alias("margin_share"))


def race_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per mayoral race and round: winner, runner-up and winning margin."""
    return race_results_from(load_votes(spark, base_dir), municipality_totals(spark, base_dir))


def runoff_races(spark: SparkSession, base_dir: str) -> DataFrame:
    """Races decided in a second round: first-round leader, final winner, did the leader win."""
    results = race_results(spark, base_dir)
    totals = municipality_totals(spark, base_dir)
    keys = ["year", "id_tse_elet", "id_tse_loca"]
    r1 = results.filter(F.col("round") == "1").join(
        totals.filter(F.col("round") == "1").select(*keys, "valid_votes_m"), keys, "left") \
        .select(*keys, F.col("winner_ballot").alias("leader_r1"),
                ratio("winner_votes", "valid_votes_m").alias("share_r1"))
    r2 = results.filter(F.col("round") == "2").select(*keys,
                                                      F.col("winner_ballot").alias("winner_r2"))
    out = r2.join(r1, keys, "left")
    return out.select(*keys, "leader_r1", "share_r1", "winner_r2",
                      F.when(F.col("leader_r1").isNotNull(),
                             F.col("leader_r1") == F.col("winner_r2")).alias("leader_won"))


def approx_winner_share_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles (percentile sketch) of first-round winners' vote shares per year."""
    results = race_results(spark, base_dir).filter(F.col("round") == "1")
    totals = municipality_totals(spark, base_dir).select(*RACE, "valid_votes_m")
    shares = results.join(totals, RACE, "left") \
        .select("year", ratio("winner_votes", "valid_votes_m").alias("share")) \
        .filter(F.col("share").isNotNull())
    q = F.percentile_approx("share", [0.25, 0.5, 0.75], 10_000)
    return shares.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")) \
        .select("year", "n", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"),
                F.col("__q")[2].alias("q75"))


def approx_distinct_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct candidacies per year and office (HyperLogLog++, 1% target error)."""
    votes = read_table(spark, base_dir, VOTES)
    return votes.groupBy(F.col("ANO_ELEICAO").alias("year"), F.col("DS_CARGO").alias("office")) \
        .agg(F.approx_count_distinct("SQ_CANDIDATO", 0.01).cast("double")
             .alias("approx_candidates"))


def turnout_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electorate, voters present and turnout rate per state, year and round."""
    raw = read_table(spark, base_dir, TURNOUT).filter(F.col("DS_CARGO") == TURNOUT_MAYOR)
    tok = TURNOUT_NULL_TOKENS
    zones = raw.select(
        F.concat_ws("_", *[F.coalesce(null_if_token(c, tok), F.lit("NA")) for c in
                           ("ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_ZONA")])
        .alias("id_area"),
        F.col("ANO_ELEICAO").alias("year"), F.col("NR_TURNO").alias("round"),
        F.col("SG_UF").alias("state"),
        whole_number(null_if_token("QT_APTOS", tok)).alias("electorate"),
        whole_number(null_if_token("QT_COMPARECIMENTO", tok)).alias("present"),
        "src_file", "src_row")
    first = first_per_key(zones, ["id_area"], SOURCE_ORDER)
    both = F.col("electorate").isNotNull() & F.col("present").isNotNull()
    agg = first.groupBy("year", "round", "state").agg(
        F.sum(F.when(both, F.col("electorate"))).alias("electorate"),
        F.sum(F.when(both, F.col("present"))).alias("present"),
        F.count(F.lit(1)).alias("n_zones"),
        F.sum(F.when(~both, 1).otherwise(0)).cast("bigint").alias("n_missing"))
    return agg.withColumn("turnout_rate", ratio("present", "electorate"))


def vote_turnout_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones where candidates' votes do not add up to the zone's nominal-vote total."""
    votes = first_votes_per_key(load_votes(spark, base_dir), ["id_area", "votes_won_z"]) \
        .groupBy("id_area").agg(F.sum("votes_won_z").alias("cand_votes"))
    zones = first_turnout_per_zone(load_turnout(spark, base_dir), ["t_nomi_votes_z"]) \
        .select("id_area", F.col("t_nomi_votes_z").alias("nominal"))
    joined = votes.join(zones, "id_area", "full")
    diff = F.col("cand_votes") - F.col("nominal")
    return joined.select("id_area", "cand_votes", "nominal", diff.alias("diff")) \
        .filter(F.col("diff").isNull() | (F.col("diff") != 0))


def _registry_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """load_registry with one row per candidate key, the first in source order."""
    return first_per_key(load_registry(spark, base_dir), ["id_cand"], SOURCE_ORDER)


def party_mayors_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mayors elected and women among them, per party ballot number and year."""
    reg = _registry_first(spark, base_dir).filter(F.col("cand_status4") == ELECTED)
    return reg.groupBy("year", "ballot_num").agg(
        F.count(F.lit(1)).alias("n_elected"),
        F.sum(F.when(F.col("gender") == FEMALE, 1).otherwise(0)).cast("bigint")
        .alias("n_female_elected"))


def reelection_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often mayors running for re-election win, by year and gender."""
    reg = _registry_first(spark, base_dir).filter(reelection("reelect") == 1)
    won = F.when(F.col("cand_status4") == ELECTED, 1).otherwise(0)
    out = reg.groupBy("year", "gender").agg(F.count(F.lit(1)).alias("n_running"),
                                            F.sum(won).cast("bigint").alias("n_won"))
    return out.withColumn("win_rate", F.col("n_won") / F.col("n_running"))


def candidate_profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mayoral candidates and winners per year, gender and education level."""
    reg = _registry_first(spark, base_dir)
    won = F.when(F.col("cand_status4") == ELECTED, 1).otherwise(0)
    return reg.groupBy("year", "gender", "cand_educ").agg(
        F.count(F.lit(1)).alias("n"), F.sum(won).cast("bigint").alias("n_elected"))


def female_win_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Localities by whether a woman won the previous and the current election."""
    lag = period_lag(spark, base_dir).filter(F.col("lag_elected_female").isNotNull())
    return lag.groupBy("year", "lag_elected_female", "elected_female") \
        .agg(F.count(F.lit(1)).alias("n"))
