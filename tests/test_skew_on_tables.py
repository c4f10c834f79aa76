"""Hot-group paths on the landed tables (one locality holds a tenth of the vote rows)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from urna.operators.grouping import attach_group_stats, occurrence_number, ordered_lag
from urna.plans.audit import votes_with_registry
from urna.plans.ingest import load_registry, load_votes


def _sorted(df, cols):
    return sorted(df.select(*cols).collect(), key=lambda r: tuple(str(v) for v in r))


def test_group_stats_with_a_hot_locality(spark, odd):
    votes = load_votes(spark, odd)
    aggs = {"n": F.count(F.lit(1)), "v": F.sum("votes_won_z"), "top": F.max("ballot_num")}
    plain = attach_group_stats(votes, ["year", "id_tse_loca"], aggs, hot_threshold=None)
    salted = attach_group_stats(votes, ["year", "id_tse_loca"], aggs, hot_threshold=40)
    hot = votes.groupBy("year", "id_tse_loca").count().filter("count > 40").count()
    assert hot > 0
    cols = ["src_file", "src_row", "id_total", "n", "v", "top"]
    assert _sorted(plain, cols) == _sorted(salted, cols)


def test_numbering_with_hot_keys(spark, odd):
    votes = load_votes(spark, odd).select("id_cand", "src_file", "src_row")
    plain = occurrence_number(votes, ["id_cand"], ["src_file", "src_row"], hot_threshold=None)
    ranged = occurrence_number(votes, ["id_cand"], ["src_file", "src_row"], hot_threshold=3,
                               hot_partitions=6)
    cols = ["id_cand", "src_file", "src_row", "occurrence"]
    assert _sorted(plain, cols) == _sorted(ranged, cols)


def test_row_lag_over_ranges(spark, odd):
    joined = votes_with_registry(load_votes(spark, odd), load_registry(spark, odd)).select(
        "year", "src_file", "src_row", "registry_src_file", "registry_src_row",
        F.when(F.col("gender") == "FEMININO", 1).otherwise(0).alias("v"))
    order = ["src_file", "src_row", "registry_src_file", "registry_src_row"]
    w = Window.partitionBy("year").orderBy(*order)
    plain = joined.withColumn("lag_v", F.lag("v").over(w))
    ranged = ordered_lag(joined, ["year"], order, "v", "lag_v", partitions=13)
    cols = ["year", *order, "v", "lag_v"]
    assert _sorted(plain, cols) == _sorted(ranged, cols)
