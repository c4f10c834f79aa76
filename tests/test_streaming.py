"""The vote stream ends with the same current table whatever the arrival order, and restarts cleanly."""

import os

from pyspark.sql import functions as F

from compare import diff, duckdb_result
from urna.plans.current import votes_upsert_latest
from urna.plans.plain_sql import LEAD_CHANGES_SQL, RACE_STANDINGS_SQL
from urna.sources.lake import VOTES, read_table
from urna.streaming.leads import lead_changes, stream_lead_changes
from urna.streaming.votes import current_votes, live_standings, stream_current_votes


def _land(df, folder, parts):
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={i:03d}"))


def test_stream_equals_batch_merge_in_reverse_arrival(spark, sf001, tmp_path):
    votes = read_table(spark, sf001, VOTES)
    # Land the newest rows first: late and early rows must both apply.
    cut = votes.select(F.percentile_approx(F.col("ingested_at").cast("double"), [0.3, 0.7])
                       .alias("q")).first().q
    t = F.col("ingested_at").cast("double")
    landing = str(tmp_path / "landing")
    _land(votes, landing, [t > cut[1], (t > cut[0]) & (t <= cut[1]), t <= cut[0]])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    stream_current_votes(spark, f"{landing}/arrival=*", table, ckpt, 1, votes.schema)
    expected = votes_upsert_latest(spark, sf001)
    assert diff(current_votes(spark, table), expected.toPandas()) is None
    leaders = live_standings(spark, table)
    assert diff(leaders, duckdb_result(sf001, RACE_STANDINGS_SQL)) is None

    # A restart with the same progress finds nothing new and changes nothing.
    stream_current_votes(spark, f"{landing}/arrival=*", table, ckpt, 1, votes.schema)
    assert diff(current_votes(spark, table), expected.toPandas()) is None
    assert len(os.listdir(os.path.join(table, "log"))) == 3

    # A stream that starts afresh over the newest rows alone adds to the table and replaces nothing in it.
    stream_current_votes(spark, f"{landing}/arrival=000", table, str(tmp_path / "fresh"), 1, votes.schema)
    assert diff(current_votes(spark, table), expected.toPandas()) is None
    assert diff(live_standings(spark, table), duckdb_result(sf001, RACE_STANDINGS_SQL)) is None


def test_lead_changes_however_the_stream_is_cut_or_stopped(spark, odd, tmp_path):
    # A few localities are enough to see races change hands.
    rows = read_table(spark, odd, VOTES).filter("SG_UE < '60020'")
    middle = rows.select(F.percentile_approx(F.col("ingested_at").cast("double"), 0.5).alias("q")).first().q
    early = F.col("ingested_at").cast("double") <= middle
    landing, table, progress = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "progress")
    data = tmp_path / "data"
    rows.coalesce(1).write.parquet(str(data / "written"))
    next((data / "written").glob("*.parquet")).rename(data / f"{VOTES}.parquet")
    expected = duckdb_result(str(data), LEAD_CHANGES_SQL, [VOTES])
    assert len(expected) > expected.groupby(["year", "round", "id_tse_elet", "id_tse_loca"]).ngroups
    # Late rows come first, and rows that landed together are split over two files.
    _land(rows, landing, [~early, early & (F.col("src_row") % 2 == 0)])
    stream_lead_changes(spark, f"{landing}/arrival=*", table, progress, 1, rows.schema)
    rows.filter(early & (F.col("src_row") % 2 == 1)).coalesce(1).write.parquet(f"{landing}/arrival=002")
    for _ in range(2):  # goes on after a stop; a further run finds nothing new
        stream_lead_changes(spark, f"{landing}/arrival=*", table, progress, 1, rows.schema)
        assert diff(lead_changes(spark, table), expected) is None
