"""Audit: key uniqueness, join coverage and cross-source agreement.

Each check returns the offending rows, so an analyst can look at them, and
``join_audit`` reduces the seven checks to one count each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.operators.grouping import attach_group_stats, occurrence_number
from urna.plans.ingest import load_registry, load_turnout, load_votes, registry_mayor_rows, with_last_round_flag
from urna.session import checkpointed, scratch_dir, table_dir_or_scratch
from urna.sources.lake import REGISTRY, read_table

SOURCE_ORDER = ("src_file", "src_row")


def surplus_duplicates(df: DataFrame, key: str, stable_input: bool = False) -> DataFrame:
    """Rows whose ``key`` already occurred earlier in source order, with the occurrence number."""
    numbered = occurrence_number(df.select(key, *SOURCE_ORDER), [key], list(SOURCE_ORDER),
                                 stable_input=stable_input)
    return numbered.filter(F.col("occurrence") > 1).select(key, *SOURCE_ORDER, "occurrence")


def surplus_duplicates_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote rows repeating an earlier (year, round, election, locality, zone, ballot) key."""
    return surplus_duplicates(load_votes(spark, base_dir), "id_total", stable_input=True)


def surplus_duplicates_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnout rows repeating an earlier zone key."""
    return surplus_duplicates(load_turnout(spark, base_dir), "id_area", stable_input=True)


def surplus_duplicates_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows repeating an earlier candidate key."""
    return surplus_duplicates(load_registry(spark, base_dir), "id_cand")


def duplicate_groups(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every row whose ``key`` occurs more than once, first occurrence included, with group size."""
    sized = attach_group_stats(df.select(key, *columns), [key],
                               {"n_in_group": F.count(F.lit(1))})
    return sized.filter(F.col("n_in_group") > 1).select(key, *columns, "n_in_group")


def duplicate_groups_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows sharing their candidate key with another row (e.g. replaced candidacies)."""
    return duplicate_groups(load_registry(spark, base_dir), "id_cand",
                            ["src_file", "src_row", "cand_status2"])


def orphan_votes_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote rows with no registry row for their candidate key."""
    votes = load_votes(spark, base_dir)
    registry = load_registry(spark, base_dir).select("id_cand")
    return votes.join(registry, "id_cand", "left_anti") \
        .select("id_total", "id_cand", "src_file", "src_row")


def orphan_votes_turnout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote rows whose zone has no turnout row."""
    votes = load_votes(spark, base_dir)
    turnout = load_turnout(spark, base_dir).select("id_area")
    return votes.join(turnout, "id_area", "left_anti") \
        .select("id_total", "id_area", "src_file", "src_row")


def votes_with_registry(votes: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join of vote rows to registry rows on the candidate key; every match is a row.

    Columns both sides carry keep the vote side's name; the registry's source
    position becomes ``registry_src_file`` / ``registry_src_row``.
    """
    reg = registry.select(
        "id_cand", "cand_status2", "gender", "cand_educ", "cand_mari", "cand_prof",
        "cand_status4", "reelect",
        F.col("src_file").alias("registry_src_file"), F.col("src_row").alias("registry_src_row"))
    return votes.join(reg, "id_cand", "left")


def status_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined vote/registry rows whose candidacy statuses are both known and differ."""
    votes = load_votes(spark, base_dir)
    joined = votes_with_registry(votes, load_registry(spark, base_dir))
    # The check is defined on the rows after both joins, so a repeated turnout
    # row for the zone repeats the mismatch too.
    turnout = load_turnout(spark, base_dir).select("id_area")
    joined = joined.join(turnout, "id_area", "left")
    return joined.filter(F.col("cand_status1") != F.col("cand_status2")).select(
        "id_total", F.col("src_row").alias("vote_src_row"),
        F.col("registry_src_row"), "cand_status1", "cand_status2")


def outcome_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined vote/registry rows whose round outcomes are both known and differ."""
    joined = votes_with_registry(load_votes(spark, base_dir), load_registry(spark, base_dir))
    return joined.filter(F.col("cand_status3") != F.col("cand_status4")).select(
        "id_total", F.col("src_row").alias("vote_src_row"),
        F.col("registry_src_row"), "cand_status3", "cand_status4")


def matched_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote rows matched to both a registry row and a turnout row (every combination)."""
    votes = load_votes(spark, base_dir).select("id_total", "id_cand", "id_area", "src_row",
                                               "votes_won_z")
    registry = load_registry(spark, base_dir).select(
        "id_cand", "gender", F.col("src_row").alias("registry_src_row"))
    turnout = load_turnout(spark, base_dir).select(
        "id_area", "t_nomi_votes_z", F.col("src_row").alias("turnout_src_row"))
    joined = votes.join(registry, "id_cand").join(turnout, "id_area")
    return joined.select("id_total", F.col("src_row").alias("vote_src_row"), "registry_src_row",
                         "turnout_src_row", "votes_won_z", "gender", "t_nomi_votes_z")


def turnout_problems(turnout: DataFrame) -> DataFrame:
    """Turnout rows with missing counts or sums that do not add up, problems listed in order."""
    counts = ["t_electorate_z", "t_turnoff_z", "t_abstention_z", "t_nomi_votes_z",
              "t_whit_votes_z", "t_null_votes_z"]
    missing = F.greatest(*[F.col(c).isNull() for c in counts])
    present = F.col("t_turnoff_z") != (F.col("t_nomi_votes_z") + F.col("t_whit_votes_z")
                                       + F.col("t_null_votes_z"))
    electorate = F.col("t_electorate_z") != (F.col("t_turnoff_z") + F.col("t_abstention_z"))
    problem = F.concat_ws(",",
                          F.when(missing, F.lit("missing")),
                          F.when(F.coalesce(present, F.lit(False)), F.lit("present_sum")),
                          F.when(F.coalesce(electorate, F.lit(False)), F.lit("electorate_sum")))
    return turnout.select("id_area", "src_file", "src_row", problem.alias("problem")) \
        .filter(F.col("problem") != "")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write flagged rows to a quarantine table partitioned by problem."""
    df.write.mode("overwrite").partitionBy("problem").parquet(path)


def turnout_consistency(spark: SparkSession, base_dir: str,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine mayor turnout rows whose counts are missing or do not add up.

    The flagged rows are written to ``quarantine_dir`` (by default a fresh
    folder under the checkpoint directory) and returned as written.
    """
    flagged = turnout_problems(load_turnout(spark, base_dir))
    path = quarantine_dir or scratch_dir(spark, "quarantine")
    write_quarantine(flagged, path)
    return spark.read.schema(flagged.schema).parquet(path).select(*flagged.columns)


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(check).alias("check"), "n_rows")


def join_audit(spark: SparkSession, base_dir: str, record_dir: str | None = None) -> DataFrame:
    """The seven data-quality counts, also appended to an audit record with the run's date.

    ``record_dir`` defaults to the session's folder for lasting tables.
    """
    counts = checkpointed(join_audit_counts(spark, base_dir))
    write_audit_record(counts, record_dir or table_dir_or_scratch(spark, "audit"))
    return counts


def join_audit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven data-quality counts on keys and joins between votes, turnout and registry.

    One scan of the vote rows serves all four vote-side checks. Registry and
    turnout are first reduced to one row per key (row count, and for the
    registry the row count per status), so the vote rows join many-to-one:

    The registry's key table, read by two checks, is written once.

    * surplus keys = rows - distinct keys;
    * a vote row without registry or turnout rows finds no key row;
    * the status mismatches of the joined rows are, per vote row, the registry
      rows with a known, different status times the zone's turnout rows (at
      least one, as in a left join).
    """
    votes = load_votes(spark, base_dir).select("id_total", "id_cand", "id_area", "cand_status1")
    turnout = load_turnout(spark, base_dir).select("id_area")
    registry = load_registry(spark, base_dir).select("id_cand", "cand_status2")

    status = F.col("cand_status2")
    by_status = registry.groupBy("id_cand", "cand_status2").agg(F.count(F.lit(1)).alias("n"))
    reg_keys = checkpointed(by_status.groupBy("id_cand").agg(
        F.sum("n").alias("reg_rows"),
        F.sum(F.when(status.isNotNull(), F.col("n"))).alias("reg_known"),
        # One entry per distinct status of the key: a handful at most.
        F.map_from_entries(F.collect_list(F.when(status.isNotNull(), F.struct(status, "n"))))
        .alias("reg_by_status")))
    turn_keys = turnout.groupBy("id_area").agg(F.count(F.lit(1)).alias("turn_rows"))

    joined = votes.join(reg_keys, "id_cand", "left").join(turn_keys, "id_area", "left")
    same = F.coalesce(F.try_element_at("reg_by_status", F.col("cand_status1")), F.lit(0))
    differing = F.when(F.col("cand_status1").isNotNull() & F.col("reg_known").isNotNull(),
                       (F.col("reg_known") - same) * F.coalesce(F.col("turn_rows"), F.lit(1)))
    vote_side = joined.agg(
        (F.count(F.lit(1)) - F.count_distinct("id_total")).alias("surplus_vote_keys"),
        F.count(F.when(F.col("reg_rows").isNull(), 1)).alias("votes_without_registry"),
        F.count(F.when(F.col("turn_rows").isNull(), 1)).alias("votes_without_turnout"),
        F.coalesce(F.sum(differing), F.lit(0)).alias("status_mismatch"))
    registry_side = reg_keys.agg(
        (F.coalesce(F.sum("reg_rows"), F.lit(0)) - F.count(F.lit(1)))
        .alias("surplus_registry_keys"),
        F.coalesce(F.sum(F.when(F.col("reg_rows") > 1, F.col("reg_rows"))), F.lit(0))
        .alias("rows_in_duplicate_registry_groups"))
    turnout_side = turn_keys.agg(
        (F.coalesce(F.sum("turn_rows"), F.lit(0)) - F.count(F.lit(1)))
        .alias("surplus_turnout_keys"))

    def rows(one_row: DataFrame, position: dict[str, int]) -> DataFrame:
        names = list(position)
        stacked = one_row.select(*[F.col(c).cast("bigint") for c in names]) \
            .unpivot([], names, "check", "n_rows")
        order = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(position[c]))])
        return stacked.withColumn("__pos", order[F.col("check")])

    out = rows(vote_side, {"surplus_vote_keys": 0, "votes_without_registry": 3,
                           "votes_without_turnout": 4, "status_mismatch": 6}) \
        .unionByName(rows(turnout_side, {"surplus_turnout_keys": 1})) \
        .unionByName(rows(registry_side, {"surplus_registry_keys": 2,
                                          "rows_in_duplicate_registry_groups": 5}))
    return out.orderBy("__pos").select("check", F.col("n_rows").cast("bigint").alias("n_rows"))


def write_audit_record(audit: DataFrame, path: str) -> None:
    """Append the check counts with the run's date, one partition per run date."""
    audit.withColumn("run_date", F.current_date()) \
        .write.mode("append").partitionBy("run_date").parquet(path)


def orphan_votes_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why mayor vote rows lack a registry row: rows, candidates and votes per year and cause.

    A candidacy may have run on in a later round, have no known outcome, be
    registered for another round or under another election code, or be absent.
    """
    registered = with_last_round_flag(registry_mayor_rows(read_table(spark, base_dir, REGISTRY)), stable_input=True)
    keys = registered.groupBy("id_cand").agg(F.max((F.col("last_run") == 0).cast("int")).alias("__earlier"),
                                             F.lit(1).alias("__registered"))
    race = ["year", "id_tse_elet", "id_tse_loca", "ballot_num"]
    place = ["year", "id_tse_loca", "ballot_num"]
    orphans = load_votes(spark, base_dir).join(
        load_registry(spark, base_dir).select("id_cand"), "id_cand", "left_anti").join(keys, "id_cand", "left")
    orphans = orphans.join(registered.select(*race).distinct().withColumn("__race", F.lit(1)), race, "left") \
        .join(registered.select(*place).distinct().withColumn("__place", F.lit(1)), place, "left")
    cause = F.when(F.col("__earlier") == 1, "earlier_round") \
        .when(F.col("__registered").isNotNull(), "unknown_outcome") \
        .when(F.col("__race").isNotNull(), "missing_round") \
        .when(F.col("__place").isNotNull(), "other_election").otherwise("absent")
    return orphans.withColumn("cause", cause).groupBy("year", "cause").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id_cand").alias("n_candidates"),
        F.coalesce(F.sum("votes_won_z"), F.lit(0)).alias("votes"))
