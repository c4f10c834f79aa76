"""Council lists: the quota for women, and women who stood without getting a vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.plans.current import latest_votes, vote_versions
from urna.sources.lake import REGISTRY, VOTES, read_table

COUNCIL_OFFICE, COUNCIL_OFFICE_CODE = "VEREADOR", "13"
WOMAN = "FEMININO"
# Of each list's candidates at least three in ten must be women.
QUOTA_PERCENT = 30


def council_list_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per party list: its candidates and women, whether it meets the quota, and the votes of both.

    Many women without a single vote suggest candidacies that only fill the quota.
    Votes are those of the latest published version.
    """
    race = [F.col(c).alias(n) for c, n in (("ANO_ELEICAO", "year"), ("CD_ELEICAO", "id_tse_elet"), ("SG_UE", "id_tse_loca"))]
    key = ["year", "id_tse_elet", "id_tse_loca", "NR_CANDIDATO"]
    listed = read_table(spark, base_dir, REGISTRY).filter(F.col("DS_CARGO") == COUNCIL_OFFICE) \
        .groupBy(*race, "NR_CANDIDATO").agg(F.max(F.coalesce(F.col("DS_GENERO") == WOMAN, F.lit(False)).cast("int")).alias("woman"))
    versions = vote_versions(read_table(spark, base_dir, VOTES)).filter(F.col("CD_CARGO") == COUNCIL_OFFICE_CODE)
    votes = latest_votes(versions).groupBy(*race, "NR_CANDIDATO").agg(F.sum("votes").alias("votes"))
    counted = listed.join(votes, key, "left").withColumn("votes", F.coalesce("votes", F.lit(0)))
    women = F.sum("woman")
    return counted.groupBy("year", "id_tse_elet", "id_tse_loca", F.substring("NR_CANDIDATO", 1, 2).alias("party")).agg(
        F.count(F.lit(1)).alias("n_candidates"), women.alias("n_women"),
        (100 * women >= QUOTA_PERCENT * F.count(F.lit(1))).cast("int").alias("quota_met"),
        F.sum(F.when(F.col("votes") == 0, F.col("woman")).otherwise(0)).alias("n_women_no_votes"),
        F.sum(F.col("votes") * F.col("woman")).alias("women_votes"), F.sum("votes").alias("list_votes"))
