"""Panel: candidate-level facts, totals, shares and the woman-elected lag.

Two readings of the analysis are available:

* ``literal``   - the panel exactly as first specified: zone totals summed once
  per joined candidate row, rounds pooled under one election code, the
  registry restricted to each candidate's last round, the lag taken from the
  previous joined row of the same year, and the first row kept per candidate.
* ``corrected`` - totals per round with each zone counted once, the registry
  of all rounds with one row per candidate key (valid status first), unknown
  gender kept unknown, and the lag taken from the locality's previous election.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.functions.indicators import (ELECTED, elected_female, female_known,
                                       female_or_zero, reelection, valid_candidacy)
from urna.functions.text import REGISTRY_NULL_TOKENS, null_if_token
from urna.operators.grouping import first_per_key, ordered_lag, strict_sum
from urna.operators.keys import join_on_keys
from urna.plans.audit import votes_with_registry
from urna.session import checkpointed
from urna.plans.ingest import (REGISTRY_MAYOR, load_registry, load_turnout, load_votes,
                               registry_mayor_rows, with_last_round_flag)
from urna.sources.lake import REGISTRY, read_table

SOURCE_ORDER = ["src_file", "src_row"]
JOINED_ORDER = ["src_file", "src_row", "registry_src_file", "registry_src_row"]
# Row order after both left joins: vote row, then its registry match, then its turnout match.
LITERAL_ORDER = JOINED_ORDER + ["turnout_src_file", "turnout_src_row"]
RACE = ["year", "round", "id_tse_elet", "id_tse_loca"]
CANDIDATE_ROUND = RACE + ["ballot_num"]
CANDIDATE = ["year", "id_tse_loca", "ballot_num"]
ZONE_COUNTS = ["t_electorate_z", "t_turnoff_z", "t_abstention_z", "t_nomi_votes_z",
               "t_whit_votes_z", "t_null_votes_z"]
MUNI_COUNTS = [c[:-2] + "_m" for c in ZONE_COUNTS]

PANEL_COLUMNS = [
    "id_cand", "id_area", "id_total", "year", "round", "id_tse_elet", "id_tse_loca",
    "id_tse_muni", "id_tse_zone", "ballot_num", "cand_status1", "cand_status2",
    "cand_status3", "cand_status4", *ZONE_COUNTS, "cand_prof", "cand_educ", "cand_mari",
    "votes_won_z", "votes_won_m", "last_run", "female", "reelection", "mixed_gender",
    *MUNI_COUNTS, "valid_votes_m", "p_turnoff_m", "p_nomi_votes_m", "p_cand_votes_m",
    "test1", "elected_female", "lag_elected_female",
]


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when either is null or the divisor is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def valid_votes(prefix: str = "t_", suffix: str = "_m") -> Column:
    return (F.col(f"{prefix}turnoff{suffix}") - F.col(f"{prefix}whit_votes{suffix}")
            - F.col(f"{prefix}null_votes{suffix}"))


def majority_flag(share: str | Column, round_col: str = "round",
                  outcome: str = "cand_status4") -> Column:
    """For a first-round winner, is the share at least half? Null for everyone else."""
    share = F.col(share) if isinstance(share, str) else share
    first_round_winner = (F.col(round_col) == "1") & (F.col(outcome) == ELECTED)
    return F.when(first_round_winner & share.isNotNull(), share >= 0.5)


# ---------------------------------------------------------------- totals

def candidate_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mayor candidate's vote total per year, locality and election over joined rows."""
    joined = votes_with_registry(load_votes(spark, base_dir), load_registry(spark, base_dir))
    return joined.groupBy("year", "id_tse_loca", "ballot_num", "id_tse_elet").agg(
        strict_sum("votes_won_z").alias("votes_won_m"),
        F.count(F.lit(1)).alias("n_rows"))


def _zone_facts_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote rows left-joined to the last-round registry, then to zone turnout."""
    votes = load_votes(spark, base_dir)
    joined = votes_with_registry(votes, load_registry(spark, base_dir))
    turnout = load_turnout(spark, base_dir).select(
        "id_area", *ZONE_COUNTS, F.col("src_row").alias("turnout_src_row"))
    return joined.join(turnout, "id_area", "left")


def municipality_totals_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locality turnout totals summed once per joined candidate row, rounds pooled."""
    facts = _zone_facts_literal(spark, base_dir)
    totals = facts.groupBy("year", "id_tse_loca", "id_tse_elet").agg(
        *[strict_sum(z).alias(m) for z, m in zip(ZONE_COUNTS, MUNI_COUNTS)])
    return totals.withColumn("valid_votes_m", valid_votes())


def _carrying(df: DataFrame, keys: list[str], columns) -> DataFrame:
    """Only the key, source position and ``columns``, so the scan reads no more.

    Rows that tie on source position are copies, so dropping other columns
    before picking one row per key changes no picked value.
    """
    if columns is None:
        return df
    extra = [c for c in columns if c not in keys and c not in SOURCE_ORDER]
    return df.select(*keys, *SOURCE_ORDER, *extra)


def first_turnout_per_zone(turnout: DataFrame, columns=None) -> DataFrame:
    """The first turnout row per zone key in source order (optionally only ``columns``)."""
    return first_per_key(_carrying(turnout, ["id_area"], columns), ["id_area"], SOURCE_ORDER)


def first_votes_per_key(votes: DataFrame, columns=None) -> DataFrame:
    """The first vote row per vote key in source order (optionally only ``columns``)."""
    return first_per_key(_carrying(votes, ["id_total"], columns), ["id_total"], SOURCE_ORDER)


def municipality_totals_from(turnout: DataFrame) -> DataFrame:
    zones = first_turnout_per_zone(turnout, RACE + ZONE_COUNTS)
    totals = zones.groupBy(*RACE).agg(
        *[strict_sum(z).alias(m) for z, m in zip(ZONE_COUNTS, MUNI_COUNTS)],
        F.count(F.lit(1)).alias("n_zones"))
    return totals.select(*RACE, *MUNI_COUNTS, valid_votes().alias("valid_votes_m"), "n_zones")


def municipality_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locality turnout totals per election round, each zone counted once."""
    return municipality_totals_from(load_turnout(spark, base_dir))


def vote_shares_from(votes: DataFrame, totals: DataFrame) -> DataFrame:
    cand = first_votes_per_key(votes, CANDIDATE_ROUND + ["votes_won_z"]) \
        .groupBy(*CANDIDATE_ROUND).agg(
        strict_sum("votes_won_z").alias("votes_won_m"))
    joined = cand.join(totals, RACE, "left")
    return joined.select(
        *CANDIDATE_ROUND, "votes_won_m", "valid_votes_m",
        ratio("votes_won_m", "valid_votes_m").alias("p_cand_votes_m"),
        ratio("t_turnoff_m", "t_electorate_m").alias("p_turnoff_m"),
        ratio("t_nomi_votes_m", "t_turnoff_m").alias("p_nomi_votes_m"))


def vote_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each candidate's share of valid votes per race and round, with turnout ratios."""
    return vote_shares_from(load_votes(spark, base_dir),
                            municipality_totals(spark, base_dir))


def majority_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round winners (by the registry): did they win at least half of the valid votes?"""
    shares = vote_shares(spark, base_dir)
    registry = load_registry(spark, base_dir).select("id_cand", "cand_status4")
    keyed = shares.withColumn("id_cand", F.concat_ws("_", *[F.coalesce(F.col(c), F.lit("NA"))
                                                            for c in CANDIDATE_ROUND]))
    joined = keyed.join(registry, "id_cand", "left")
    return joined.select(*CANDIDATE_ROUND, "cand_status4",
                         majority_flag("p_cand_votes_m").alias("test1"))


def majority_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many majority checks are true, false or null."""
    return majority_check(spark, base_dir).groupBy("test1").agg(F.count(F.lit(1)).alias("n"))


def first_round_winners_below_half(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round winners by the vote files' outcome who had less than half the valid votes."""
    votes = load_votes(spark, base_dir)
    winners = votes.filter((F.col("round") == "1") & (F.col("cand_status3") == ELECTED)) \
        .select(*CANDIDATE_ROUND).distinct()
    shares = vote_shares_from(votes, municipality_totals(spark, base_dir))
    return shares.filter((F.col("round") == "1") & (F.col("p_cand_votes_m") < 0.5)) \
        .join(winners, CANDIDATE_ROUND, "left_semi") \
        .select(*CANDIDATE_ROUND, "p_cand_votes_m")


# ---------------------------------------------------------------- races and lags

def mixed_gender_races(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and locality, whether the mayoral race had candidates of both known genders."""
    raw = read_table(spark, base_dir, REGISTRY).filter(F.col("DS_CARGO") == REGISTRY_MAYOR)
    gender = null_if_token("DS_GENERO", REGISTRY_NULL_TOKENS)
    # One row per ballot number first, so that plain counts give the distinct ones.
    ballots = raw.groupBy(F.col("ANO_ELEICAO").alias("year"), F.col("SG_UE").alias("id_tse_loca"), "NR_CANDIDATO") \
        .agg(F.count(F.when(gender == "FEMININO", 1)).alias("women"),
             F.count(F.when(gender == "MASCULINO", 1)).alias("men"))
    ballot = F.col("NR_CANDIDATO")
    races = ballots.groupBy("year", "id_tse_loca") \
        .agg(F.count(ballot).alias("n_candidates"),
             F.count(F.when(F.col("women") > 0, ballot)).alias("n_female"),
             F.count(F.when(F.col("men") > 0, ballot)).alias("n_male"))
    return races.withColumn(
        "mixed_gender", ((F.col("n_female") > 0) & (F.col("n_male") > 0)).cast("int"))


def row_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous joined row's woman-elected flag, within the same year, in row order."""
    joined = votes_with_registry(load_votes(spark, base_dir), load_registry(spark, base_dir)) \
        .select("id_total", "year", *JOINED_ORDER,
                elected_female("gender", "cand_status4").alias("elected_female"))
    lagged = ordered_lag(joined, ["year"], JOINED_ORDER, "elected_female", "lag_elected_female")
    return lagged.select("id_total", F.col("src_row").alias("vote_src_row"), "registry_src_row",
                         "elected_female", F.col("lag_elected_female").cast("int"))


def period_lag_from(registry: DataFrame, step: int = 4) -> DataFrame:
    """Woman-elected per year and locality, and the same flag ``step`` years earlier."""
    flags = registry.groupBy("year", "id_tse_loca").agg(
        F.max(elected_female("gender", "cand_status4")).alias("elected_female"))
    # A locality has one row per year here, so its window is bounded.
    year = F.col("year").try_cast("int")
    earlier = Window.partitionBy("id_tse_loca").orderBy(year).rangeBetween(-step, -step)
    lag = F.when(year.isNotNull() & F.col("id_tse_loca").isNotNull(), F.max("elected_female").over(earlier))
    return flags.select("year", "id_tse_loca", F.col("elected_female").cast("int"),
                        lag.cast("int").alias("lag_elected_female"))


def period_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a woman won the locality's mayoral election four years earlier."""
    return period_lag_from(load_registry(spark, base_dir))


def candidate_recodes_from(registry: DataFrame) -> DataFrame:
    return registry.select(
        "id_cand", "src_file", "src_row",
        female_or_zero("gender").alias("female"),
        reelection("reelect").alias("reelection"),
        elected_female("gender", "cand_status4").alias("elected_female"))


def candidate_recodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female, re-election and woman-elected indicators for every registry row."""
    return candidate_recodes_from(load_registry(spark, base_dir))


def indicator_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sd, min and max of the female and woman-elected indicators."""
    recodes = candidate_recodes(spark, base_dir)
    stats = []
    for name in ("female", "elected_female"):
        c = F.col(name)
        stats += [F.count(c).alias(f"{name}__n"), F.avg(c).alias(f"{name}__mean"),
                  F.stddev_samp(c).alias(f"{name}__sd"), F.min(c).alias(f"{name}__min"),
                  F.max(c).alias(f"{name}__max")]
    one = recodes.agg(*stats)
    parts = [one.select(F.lit(name).alias("indicator"),
                        F.col(f"{name}__n").alias("n"), F.col(f"{name}__mean").alias("mean"),
                        F.when(F.col(f"{name}__n") >= 2, F.col(f"{name}__sd")).alias("sd"),
                        F.col(f"{name}__min").cast("int").alias("min"),
                        F.col(f"{name}__max").cast("int").alias("max"))
             for name in ("female", "elected_female")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- panels

def panel_literal_from(votes: DataFrame, registry: DataFrame, turnout: DataFrame) -> DataFrame:
    zones = turnout.select("id_area", *ZONE_COUNTS, F.col("src_file").alias("turnout_src_file"),
                           F.col("src_row").alias("turnout_src_row"))
    # The zone counts add less to a row than the registry's texts, so they join first.
    # Every registry row is a last-round row, so last_run is 1 on matched rows
    # and unknown on unmatched ones, which the final filter drops.
    facts = votes_with_registry(votes.join(zones, "id_area", "left"), registry) \
        .withColumn("female", female_or_zero("gender")) \
        .withColumn("reelection", reelection("reelect")) \
        .withColumn("last_run", F.when(F.col("registry_src_row").isNotNull(), F.lit(1)))
    facts = checkpointed(facts)

    # The lag needs every joined row, but only its position and outcome.
    positions = facts.select(*CANDIDATE, "id_tse_elet", *LITERAL_ORDER, "last_run",
                             elected_female("gender", "cand_status4").alias("elected_female"))
    lagged = ordered_lag(positions, ["year"], LITERAL_ORDER, "elected_female", "lag_elected_female",
                         stable_input=True).filter(F.col("last_run") == 1)
    # Exact copies tie on every position. Only the first copy's lag comes from
    # the row before the pile; the others repeat the copies' own value. So a
    # tied row whose lag differs from its own value is the first copy.
    own_lag = F.col("lag_elected_female").eqNullSafe(F.col("elected_female")).cast("int")
    lags = first_per_key(lagged.withColumn("__own_lag", own_lag), CANDIDATE, LITERAL_ORDER + ["__own_lag"]) \
        .select(*CANDIDATE, "id_tse_elet", "elected_female", "lag_elected_female")
    first = first_per_key(facts.filter(F.col("last_run") == 1), CANDIDATE, LITERAL_ORDER)

    # Totals cover all joined rows and join the one row kept per candidate,
    # null-safely, so a group with a missing key part keeps its totals.
    cand = facts.groupBy(*CANDIDATE, "id_tse_elet").agg(strict_sum("votes_won_z").alias("votes_won_m"))
    muni = facts.groupBy("year", "id_tse_loca", "id_tse_elet").agg(
        *[strict_sum(z).alias(m) for z, m in zip(ZONE_COUNTS, MUNI_COUNTS)])
    race = facts.groupBy("year", "id_tse_loca").agg(
        (F.min("female") != F.max("female")).cast("int").alias("mixed_gender"))
    # First those with the candidate's own key, so the wide rows stay in place for the second,
    # then one table with all that holds for a race.
    candidate = [*CANDIDATE, "id_tse_elet"]
    of_race = join_on_keys(muni, race, ["year", "id_tse_loca"])
    panel = join_on_keys(join_on_keys(first, lags, candidate), cand, candidate)
    panel = join_on_keys(panel, of_race, ["year", "id_tse_loca", "id_tse_elet"]) \
        .withColumn("valid_votes_m", valid_votes()) \
        .withColumn("p_turnoff_m", ratio("t_turnoff_m", "t_electorate_m")) \
        .withColumn("p_nomi_votes_m", ratio("t_nomi_votes_m", "t_turnoff_m")) \
        .withColumn("p_cand_votes_m", ratio("votes_won_m", "valid_votes_m")) \
        .withColumn("test1", majority_flag("p_cand_votes_m"))
    return panel.select(*PANEL_COLUMNS).orderBy("year", "id_tse_loca", *LITERAL_ORDER)


def panel_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate panel exactly as first specified (inflated totals, row-order lag)."""
    return panel_literal_from(load_votes(spark, base_dir), load_registry(spark, base_dir),
                              load_turnout(spark, base_dir))


def registry_one_per_key(rows: DataFrame) -> DataFrame:
    """One registry row per candidate key: a valid candidacy first, then source order."""
    ranked = rows.withColumn("__invalid", (~valid_candidacy("cand_status2")).cast("int"))
    return first_per_key(ranked, ["id_cand"], ["__invalid", "src_file", "src_row"]) \
        .drop("__invalid")


def panel_corrected_from(votes: DataFrame, registry_rows: DataFrame, turnout: DataFrame,
                         step: int = 4) -> DataFrame:
    registry = registry_one_per_key(with_last_round_flag(registry_rows, stable_input=True))
    reg = registry.select(
        "id_cand", "cand_status2", "gender", "cand_educ", "cand_mari", "cand_prof",
        "cand_status4", "reelect", "last_run",
        F.col("src_file").alias("registry_src_file"), F.col("src_row").alias("registry_src_row"))
    votes1 = first_votes_per_key(votes)
    zones = first_turnout_per_zone(turnout, ZONE_COUNTS).select("id_area", *ZONE_COUNTS)
    totals = municipality_totals_from(turnout).drop("n_zones")
    facts = votes1.join(zones, "id_area", "left").join(reg, "id_cand", "left") \
        .withColumn("female", female_known("gender")) \
        .withColumn("reelection", reelection("reelect"))
    facts = checkpointed(facts)

    cand = facts.groupBy(*CANDIDATE_ROUND).agg(strict_sum("votes_won_z").alias("votes_won_m"))
    race = facts.groupBy("year", "id_tse_loca").agg(
        F.coalesce(((F.max("female") == 1) & (F.min("female") == 0)).cast("int"), F.lit(0))
        .alias("mixed_gender"),
        F.max(elected_female("gender", "cand_status4")).alias("__won"))
    prev = race.select((F.col("year").try_cast("int") + step).cast("string").alias("year"),
                       "id_tse_loca", F.col("__won").alias("lag_elected_female"))
    kept = facts.filter((F.col("last_run") == 1) & F.col("cand_status4").isNotNull())
    # The narrow tables join one another first, so the wide rows, one per candidate, move only once.
    race = race.drop("__won").join(prev, ["year", "id_tse_loca"], "left")
    shares = join_on_keys(join_on_keys(cand, totals, RACE, "left"), race, ["year", "id_tse_loca"])
    panel = join_on_keys(first_per_key(kept, CANDIDATE, JOINED_ORDER), shares, CANDIDATE_ROUND) \
        .withColumn("p_turnoff_m", ratio("t_turnoff_m", "t_electorate_m")) \
        .withColumn("p_nomi_votes_m", ratio("t_nomi_votes_m", "t_turnoff_m")) \
        .withColumn("p_cand_votes_m", ratio("votes_won_m", "valid_votes_m")) \
        .withColumn("test1", majority_flag("p_cand_votes_m")) \
        .withColumn("elected_female",
                    F.when((F.col("female") == 1) & (F.col("cand_status4") == ELECTED), 1)
                    .otherwise(0))
    return panel.select(*PANEL_COLUMNS).orderBy("year", "id_tse_loca", *JOINED_ORDER)


def panel_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate panel with per-round totals, all-round registry and previous-election lag."""
    return panel_corrected_from(load_votes(spark, base_dir),
                                registry_mayor_rows(read_table(spark, base_dir, REGISTRY)),
                                load_turnout(spark, base_dir))


def panel_literal_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The literal panel's flags and totals, one row per candidate, for checking against plain SQL."""
    return panel_literal(spark, base_dir).select(
        *CANDIDATE, "id_total", "id_tse_elet", "id_tse_muni", "round", "cand_status2", "cand_status4",
        *[F.col(c).cast("int") for c in ("female", "elected_female", "lag_elected_female", "mixed_gender")],
        "votes_won_m", *MUNI_COUNTS, "valid_votes_m")


def panel_corrected_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected panel's flags, totals and vote share, one row per candidate."""
    return panel_corrected(spark, base_dir).select(
        *CANDIDATE, "id_cand",
        *[F.col(c).cast("int") for c in ("female", "elected_female", "lag_elected_female", "mixed_gender")],
        "votes_won_m", "valid_votes_m", "p_cand_votes_m")


def panel(spark: SparkSession, base_dir: str, mode: str = "literal") -> DataFrame:
    if mode == "literal":
        return panel_literal(spark, base_dir)
    if mode == "corrected":
        return panel_corrected(spark, base_dir)
    raise ValueError(f"unknown panel mode {mode!r}")


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows (literal reading) with no null in any column."""
    return panel_literal(spark, base_dir).dropna(how="any")


def mixed_races_by_year_from(votes: DataFrame, registry: DataFrame) -> DataFrame:
    joined = votes_with_registry(votes, registry).select(
        "year", "id_tse_loca", female_or_zero("gender").alias("female"),
        elected_female("gender", "cand_status4").alias("won"))
    races = joined.groupBy("year", "id_tse_loca").agg(
        (F.min("female") != F.max("female")).cast("int").alias("mixed"),
        F.max("won").alias("woman_won"))
    return races.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_races"),
        F.avg("mixed").alias("share_mixed"),
        F.avg("woman_won").alias("share_female_win"))


def mixed_races_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per election year: races, share with both genders, share won by a woman."""
    return mixed_races_by_year_from(load_votes(spark, base_dir), load_registry(spark, base_dir))
