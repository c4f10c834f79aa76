"""Structured Streaming ingestion of landing vote rows into the current vote table.

Landing files (vote rows in the landed-table shape) are read as a file stream.
Each micro-batch is merged into the persistent current-votes table (see
``urna.plans.current``): the batch is reduced to one row per key and written
as that batch's slice of the table's log. The stream's checkpoint records
which files each batch took, so a stopped run restarts where it left off.
Slices are named after the rows they hold: a replayed batch rewrites its own,
and a stream with a new checkpoint never replaces those of an earlier one. Since the current value
of a key is the maximum version over all slices, late rows always apply and
the final table does not depend on arrival order.

After each merge, the standings of the mayoral races the batch touched are
recomputed from the current table and written as that batch's slice of the
standings log; the newest slice with a race holds its current standing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.operators.grouping import first_per_key
from urna.plans.current import (VOTE_COLUMNS, batch_name, latest_votes, merge_votes, read_batch,
                                read_current, read_log, vote_versions)

MAYOR_OFFICE_CODE = "11"
RACE_KEY = ["ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE"]


def race_standings(current: DataFrame) -> DataFrame:
    """Leader, leader votes, total votes and zones reported per mayoral race."""
    mayors = current.filter(F.col("CD_CARGO") == MAYOR_OFFICE_CODE)
    per_cand = mayors.groupBy(*RACE_KEY, "NR_CANDIDATO").agg(F.sum("votes").alias("__v"))
    # Most votes first (unknown last), ties to the smaller ballot text: the
    # minimum of (votes unknown, -votes, ballot).
    leader = per_cand.groupBy(*RACE_KEY).agg(
        F.min(F.struct(F.col("__v").isNull().alias("unknown"), (-F.col("__v")).alias("neg"),
                       F.col("NR_CANDIDATO").alias("ballot"))).alias("__top"),
        F.sum("__v").alias("total_votes"))
    zones = mayors.groupBy(*RACE_KEY).agg(F.count_distinct("NR_ZONA").alias("zones_reported"))
    out = leader.join(zones, RACE_KEY)
    return out.select(
        F.col("ANO_ELEICAO").alias("year"), F.col("NR_TURNO").alias("round"),
        F.col("CD_ELEICAO").alias("id_tse_elet"), F.col("SG_UE").alias("id_tse_loca"),
        F.col("__top.ballot").alias("leader_ballot"),
        (-F.col("__top.neg")).cast("bigint").alias("leader_votes"),
        F.col("total_votes").cast("bigint"), F.col("zones_reported").cast("bigint"))


def _standings_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/standings"


def process_batch(batch: DataFrame, table_dir: str) -> None:
    """Merge one micro-batch and refresh the standings of the races it touched."""
    spark = batch.sparkSession
    versions = vote_versions(batch)
    name = batch_name(versions)
    merge_votes(versions, table_dir, name)
    # The merged slice holds every key of the batch in fewer rows, and its text needs no parsing.
    touched = read_batch(versions, table_dir, name).filter(F.col("CD_CARGO") == MAYOR_OFFICE_CODE).select(*RACE_KEY).distinct()
    # Only the touched years' folders of the log are read (a handful of values).
    years = [r[0] for r in touched.select("ANO_ELEICAO").distinct().collect()]
    log = read_log(spark, table_dir, years)
    # The race columns are part of the vote key, so restricting the log to the
    # touched races before taking the latest version per key is exact.
    current = latest_votes(log.join(touched, RACE_KEY, "left_semi"))
    race_standings(current).withColumn("counted_at", F.current_timestamp()).write.mode("overwrite") \
        .parquet(f"{_standings_path(table_dir)}/batch={name}")


def stream_current_votes(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1,
                         schema=None) -> None:
    """Run the landing stream until every file present has been merged, then stop."""
    if schema is None:
        schema = spark.read.parquet(landing_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, _: process_batch(df, table_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_votes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current vote table built by the stream."""
    return read_current(spark, table_dir, latest_votes).select(*VOTE_COLUMNS)


def live_standings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current standings: each race's newest slice of the standings log."""
    log = spark.read.parquet(f"{_standings_path(table_dir)}/batch=*")
    return first_per_key(log, ["year", "round", "id_tse_elet", "id_tse_loca"], ["counted_at"],
                         latest=True).drop("counted_at")
