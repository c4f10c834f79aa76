"""Reporting changes of leader in mayoral races while vote rows arrive.

Each micro-batch is added to a log of arrivals, and the races it touches are
followed anew from the log. Their changes are written as one slice per batch; of
several slices with a race the newest holds all its changes. A slice is named
after the rows of its batch, so a batch that is processed again after a stop
replaces its own slice, and the way a stream is cut into batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.plans.current import batch_name, merge_batch, read_batch, read_log, vote_versions
from urna.plans.history import MAYOR_OFFICE_CODE, RACE, RACE_COLUMNS, arrivals, lead_changes_of


def _changes_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/changes"


def follow_batch(batch: DataFrame, table_dir: str) -> None:
    """Log one micro-batch and follow the races it touches."""
    spark = batch.sparkSession
    versions = vote_versions(batch.filter(F.col("CD_CARGO") == MAYOR_OFFICE_CODE))
    name = batch_name(versions)
    merge_batch(versions, table_dir, name, arrivals, "ANO_ELEICAO")
    # The merged slice holds every key of the batch, and its text needs no parsing.
    touched = read_batch(versions, table_dir, name).select(*RACE).distinct()
    years = [r[0] for r in touched.select("ANO_ELEICAO").distinct().collect()]
    log = read_log(spark, table_dir, years).join(touched, RACE, "left_semi")
    lead_changes_of(arrivals(log)).withColumn("followed_at", F.current_timestamp()) \
        .write.mode("overwrite").parquet(f"{_changes_path(table_dir)}/batch={name}")


def stream_lead_changes(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_batch: int, schema) -> None:
    """Follow the landing files until every one present has been read, then stop."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    stream.writeStream.foreachBatch(lambda batch, _: follow_batch(batch, table_dir)) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def lead_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """All changes reported so far, each once."""
    log = spark.read.parquet(f"{_changes_path(table_dir)}/batch=*")
    race = list(RACE_COLUMNS.values())
    newest = log.groupBy(*race).agg(F.max("followed_at").alias("followed_at"))
    return log.join(newest, [*race, "followed_at"]).drop("followed_at")
