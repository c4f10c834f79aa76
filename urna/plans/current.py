"""Current-state tables: the latest published version of every vote row and candidacy.

Republished files repeat a key with a later publication time and a revised
count; rows also land late or twice. The current table keeps, per key, the
latest version. It is stored as a log of merged batches, each already reduced
to one row per key, plus a manifest of the source files each batch merged.
Reading the table reduces the log once more. Rewriting a batch's folder makes
a repeated merge idempotent, and because "latest" is a maximum, the result
does not depend on the order in which batches arrive. A batch is named after the
rows it holds, so different landings never replace one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.functions.text import VOTES_NULL_TOKENS, null_if_token, published_timestamp, whole_number
from urna.operators.grouping import first_per_key
from urna.plans.ingest import by_year, DEFAULT_VOTE_LAYOUT, VOTE_LAYOUTS
from urna.session import table_dir_or_scratch
from urna.sources.lake import REGISTRY, VOTES, read_table, require_columns

VOTE_KEY = ["ANO_ELEICAO", "NR_TURNO", "CD_ELEICAO", "SG_UE", "NR_ZONA", "CD_CARGO",
            "NR_CANDIDATO"]
VOTE_VERSION = ["published_at", "ingested_at", "src_file", "src_row"]
# What a landed vote row must tell.
VOTE_SOURCE = [*VOTE_KEY, "DT_GERACAO", "HH_GERACAO", "ingested_at", "src_file", "src_row", "QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS"]
VOTE_COLUMNS = VOTE_KEY + ["votes", "published_at", "src_file", "src_row"]

REGISTRY_KEY = ["SQ_CANDIDATO", "NR_TURNO"]
REGISTRY_VERSION = ["ingested_at", "src_file", "src_row"]
REGISTRY_COLUMNS = REGISTRY_KEY + ["ANO_ELEICAO", "SG_UE", "DS_CARGO", "NR_CANDIDATO",
                                   "DS_GENERO", "DS_SIT_TOT_TURNO", "src_file", "src_row"]


def vote_versions(raw: DataFrame) -> DataFrame:
    """Every landed vote row as a version: key, harmonised votes, publication time, lineage."""
    require_columns(raw, VOTE_SOURCE, "votes")
    votes = whole_number(null_if_token(
        by_year(F.col("ANO_ELEICAO"), VOTE_LAYOUTS, DEFAULT_VOTE_LAYOUT, "votes"),
        VOTES_NULL_TOKENS))
    return raw.select(*VOTE_KEY, votes.alias("votes"),
                      published_timestamp("DT_GERACAO", "HH_GERACAO").alias("published_at"),
                      "ingested_at", "src_file", F.col("src_row").cast("bigint").alias("src_row"))


def latest_votes(versions: DataFrame) -> DataFrame:
    """One row per vote key: greatest publication time, then ingestion time, file, row."""
    return first_per_key(versions, VOTE_KEY, VOTE_VERSION, latest=True)


def batch_name(versions: DataFrame) -> str:
    """A name for a batch by the landed rows it holds: the same rows give the same name in any order."""
    row = F.xxhash64("src_file", "src_row", "ingested_at").cast("decimal(38,0)")
    found = versions.agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("total")).first()
    return f"rows-{found.n}-{int(found.total or 0) % 2**64:016x}"


def votes_upsert_latest(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                        batch_id: str | None = None) -> DataFrame:
    """Merge the landed vote rows into the current-votes table and return the table.

    Each key keeps its latest published version; the merged files are recorded
    in the table's manifest. ``table_dir`` defaults to the session's folder for lasting
    tables; merging the same rows again changes nothing.
    """
    table = table_dir or table_dir_or_scratch(spark, "current-votes")
    versions = vote_versions(read_table(spark, base_dir, VOTES))
    merge_votes(versions, table, batch_id or batch_name(versions))
    return read_current_votes(spark, table).select(*VOTE_COLUMNS)


def registry_versions(raw: DataFrame) -> DataFrame:
    require_columns(raw, REGISTRY_COLUMNS + ["ingested_at"], "registry")
    return raw.select(*REGISTRY_COLUMNS, "ingested_at")


def latest_registry(versions: DataFrame) -> DataFrame:
    """One row per candidacy and round: greatest ingestion time, then file, then row."""
    return first_per_key(versions, REGISTRY_KEY, REGISTRY_VERSION, latest=True)


def registry_current(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                     batch_id: str | None = None) -> DataFrame:
    """Merge the landed candidacy rows into the current registry and return it.

    One row per candidacy and round, the latest landed version. Merging the same
    rows again rewrites their slice, so a rerun changes nothing.
    """
    table = table_dir or table_dir_or_scratch(spark, "current-registry")
    versions = registry_versions(read_table(spark, base_dir, REGISTRY))
    merge_registry(versions, table, batch_id or batch_name(versions))
    return read_current_registry(spark, table).select(*REGISTRY_COLUMNS)


# ---------------------------------------------------------------- persistent tables

def _batch_path(table_dir: str, part: str, batch_id: int | str) -> str:
    return f"{table_dir.rstrip('/')}/{part}/batch={batch_id}"


def merge_batch(versions: DataFrame, table_dir: str, batch_id: int | str, latest,
                partition_col: str) -> None:
    """Reduce ``versions`` to one row per key and write it as batch ``batch_id`` of the log.

    Writing the same batch again replaces its folder, so a retried merge
    neither loses nor repeats rows. The source files of the batch are recorded
    in the table's manifest.
    """
    # Partition by a copy of the column so the stored text (e.g. a year) is read
    # back exactly as written, not re-typed by partition discovery.
    reduced = latest(versions).withColumn("part", F.col(partition_col))
    reduced.sortWithinPartitions("part").write.mode("overwrite") \
        .partitionBy("part").parquet(_batch_path(table_dir, "log", batch_id))
    versions.select("src_file").distinct().withColumn("merged_at", F.current_timestamp()) \
        .write.mode("overwrite").parquet(_batch_path(table_dir, "manifest", batch_id))


def read_batch(versions: DataFrame, table_dir: str, batch_id: int | str) -> DataFrame:
    """What ``merge_batch`` wrote of these versions; no rows if there were none."""
    return versions.sparkSession.read.schema(versions.schema).parquet(_batch_path(table_dir, "log", batch_id))


def read_log(spark: SparkSession, table_dir: str, parts: list[str] | None = None) -> DataFrame:
    """Every batch slice of the table's log, with the helper partition columns removed.

    ``parts`` restricts the read to those partition values (e.g. years), which
    prunes whole folders before any file is opened.
    """
    log = spark.read.option("basePath", f"{table_dir.rstrip('/')}/log") \
        .parquet(f"{table_dir.rstrip('/')}/log/batch=*")
    if parts is not None:
        log = log.filter(F.col("part").cast("string").isin(parts))
    return log.drop("batch", "part")


def read_current(spark: SparkSession, table_dir: str, latest) -> DataFrame:
    """The current table: the log's batches reduced to one row per key."""
    return latest(read_log(spark, table_dir))


def merge_votes(versions: DataFrame, table_dir: str, batch_id: int | str) -> None:
    """Merge vote versions into the persistent current-votes table."""
    merge_batch(versions, table_dir, batch_id, latest_votes, "ANO_ELEICAO")


def read_current_votes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, latest_votes)


def merge_registry(versions: DataFrame, table_dir: str, batch_id: int | str) -> None:
    """Merge registry versions into the persistent current-registry table."""
    merge_batch(versions, table_dir, batch_id, latest_registry, "ANO_ELEICAO")


def read_current_registry(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, latest_registry)


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source files merged so far, with the batch that merged them."""
    return spark.read.option("basePath", f"{table_dir.rstrip('/')}/manifest") \
        .parquet(f"{table_dir.rstrip('/')}/manifest/batch=*")
