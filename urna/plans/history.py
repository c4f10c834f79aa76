"""How the published result of a mayoral race developed.

A vote row has versions: files are republished, and rows land late. Between two
versions a key keeps its value, so a race's standings can only change when one of
its keys does. Each change is turned into a gain or loss of votes, and running
sums of these per candidate give the standings at every moment, without
recomputing the race for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.operators.grouping import first_per_key
from urna.plans.current import VOTE_KEY, VOTE_VERSION, vote_versions
from urna.sources.lake import VOTES, read_table

MAYOR_OFFICE_CODE = "11"
RACE_COLUMNS = {"ANO_ELEICAO": "year", "NR_TURNO": "round", "CD_ELEICAO": "id_tse_elet", "SG_UE": "id_tse_loca"}
RACE = list(RACE_COLUMNS)
# Stands for an unknown moment, which lies before all others.
_UNKNOWN = -(2 ** 63)


def _moment(time: str) -> Column:
    return F.coalesce(F.unix_micros(time), F.lit(_UNKNOWN).cast("long"))


def standings_over_time(values: DataFrame) -> DataFrame:
    """The standings of every race at each ``moment`` (microseconds) of its ``values``.

    ``values`` holds, per vote key, the ``votes`` that count from a moment on. Most
    votes lead, ties go to the smaller ballot text, unknown counts are 0.
    """
    own = Window.partitionBy(*VOTE_KEY).orderBy("moment")
    count = F.coalesce("votes", F.lit(0))
    gains = values.withColumn("gain", count - F.coalesce(F.lag(count).over(own), F.lit(0))) \
        .groupBy(*RACE, "NR_CANDIDATO", "moment").agg(F.sum("gain").alias("gain"))
    # A race has a few candidates and as many moments as publications, so their grid stays small.
    moments = gains.select(*RACE, "moment").distinct()
    grid = moments.join(gains.select(*RACE, "NR_CANDIDATO").distinct(), RACE).join(gains, [*RACE, "NR_CANDIDATO", "moment"], "left")
    so_far = Window.partitionBy(*RACE, "NR_CANDIDATO").orderBy("moment")
    totals = grid.withColumn("total", F.sum("gain").over(so_far)).filter(F.col("total").isNotNull())
    leaders = totals.groupBy(*RACE, "moment").agg(
        F.min(F.struct((-F.col("total")).alias("behind"), F.col("NR_CANDIDATO").alias("ballot"))).alias("first"), F.sum("total").alias("total_votes"))
    zones = values.groupBy(*RACE, "NR_ZONA").agg(F.min("moment").alias("moment")) \
        .groupBy(*RACE, "moment").agg(F.count(F.lit(1)).alias("new_zones"))
    race = Window.partitionBy(*RACE).orderBy("moment")
    return leaders.join(zones, [*RACE, "moment"], "left").select(
        *RACE, "moment", F.col("first.ballot").alias("leader_ballot"), (-F.col("first.behind")).cast("long").alias("leader_votes"),
        F.col("total_votes").cast("long").alias("total_votes"), F.sum("new_zones").over(race).alias("zones_reported"))


def _named(*columns: str) -> list[Column]:
    return [*[F.col(c).alias(name) for c, name in RACE_COLUMNS.items()], *map(F.col, columns)]


def race_results_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was published for each mayoral race, and from when to when: leader, votes and zones reported.

    One row per race and publication time; rows without a time were there from the start.
    """
    versions = vote_versions(read_table(spark, base_dir, VOTES)).filter(F.col("CD_CARGO") == MAYOR_OFFICE_CODE)
    published = first_per_key(versions, [*VOTE_KEY, "published_at"], [c for c in VOTE_VERSION if c != "published_at"], latest=True)
    found = standings_over_time(published.withColumn("moment", _moment("published_at")))
    valid_from = F.when(F.col("moment") > _UNKNOWN, F.timestamp_micros("moment"))
    until = F.lead(F.timestamp_micros("moment")).over(Window.partitionBy(*RACE).orderBy("moment"))
    return found.withColumn("valid_to", until).withColumn("valid_from", valid_from).select(
        *_named("valid_from", "valid_to", "leader_ballot", "leader_votes", "total_votes", "zones_reported"))


def arrivals(versions: DataFrame) -> DataFrame:
    """Of each vote key's versions that arrived together, the latest one."""
    return first_per_key(versions, [*VOTE_KEY, "ingested_at"], [c for c in VOTE_VERSION if c != "ingested_at"], latest=True)


def lead_changes_of(arrived: DataFrame) -> DataFrame:
    """Each change of leader in the races of ``arrived``, in order of arrival; the first leader counts as one.

    A key counts with its latest published version so far, however late that came.
    """
    so_far = Window.partitionBy(*VOTE_KEY).orderBy("ingested_at")
    latest = F.max(F.struct(*VOTE_VERSION, "votes")).over(so_far)["votes"]
    standings = standings_over_time(arrived.withColumn("counted", latest).withColumn("moment", _moment("ingested_at"))
                                    .select(*VOTE_KEY, "moment", F.col("counted").alias("votes")))
    before = F.lag("leader_ballot").over(Window.partitionBy(*RACE).orderBy("moment"))
    return standings.withColumn("previous_ballot", before).withColumn("changed_at", F.timestamp_micros("moment")) \
        .filter(~F.col("previous_ballot").eqNullSafe(F.col("leader_ballot"))) \
        .select(*_named("changed_at", "previous_ballot", "leader_ballot", "leader_votes", "total_votes"))
