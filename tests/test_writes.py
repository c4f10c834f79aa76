"""Jobs that write tables: ingest by year, audit record, quarantine and current-state merges."""

import os

from pyspark.sql import functions as F

from compare import diff
from urna.functions.text import published_timestamp
from urna.plans import audit, current, ingest


def _subfolders(path):
    return sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))


def test_ingest_writes_each_year_and_returns_the_table(spark, odd, tmp_path):
    for name, build, write in (("votes", ingest.load_votes, ingest.ingest_votes),
                               ("turnout", ingest.load_turnout, ingest.ingest_turnout),
                               ("registry", ingest.load_registry, ingest.ingest_registry)):
        out = str(tmp_path / name)
        written = write(spark, odd, out)
        expected = build(spark, odd)
        assert [(f.name, f.dataType) for f in written.schema] == \
            [(f.name, f.dataType) for f in expected.schema]
        assert diff(written, expected.toPandas()) is None, name
        years = {r.year for r in expected.select("year").distinct().collect()}
        folders = {f.split("=", 1)[1] for f in _subfolders(out)}
        assert folders == {y if y is not None else "__HIVE_DEFAULT_PARTITION__" for y in years}


def test_join_audit_appends_a_dated_record(spark, odd, tmp_path):
    record = str(tmp_path / "audit")
    counts = audit.join_audit(spark, odd, record)
    assert diff(counts, audit.join_audit_counts(spark, odd).toPandas()) is None
    audit.join_audit(spark, odd, record)
    stored = spark.read.parquet(record)
    assert stored.count() == 2 * counts.count()
    assert [f.split("=")[0] for f in _subfolders(record)] == ["run_date"]


def test_turnout_quarantine_is_written_by_problem(spark, odd, tmp_path):
    path = str(tmp_path / "quarantine")
    flagged = audit.turnout_consistency(spark, odd, path)
    expected = audit.turnout_problems(ingest.load_turnout(spark, odd))
    assert diff(flagged, expected.toPandas()) is None
    problems = {r.problem for r in expected.select("problem").distinct().collect()}
    assert len(_subfolders(path)) == len(problems) > 0


def test_merges_are_idempotent_and_record_their_files(spark, odd, tmp_path):
    votes_dir = str(tmp_path / "votes")
    merged = current.votes_upsert_latest(spark, odd, votes_dir)
    columns, first = merged.columns, merged.toPandas()
    again = current.votes_upsert_latest(spark, odd, votes_dir)
    assert diff(again, first) is None
    files = {r.src_file for r in current.merged_files(spark, votes_dir).collect()}
    landed = {r.src_file for r in spark.read.parquet(f"{odd}/cand_zone_votes.parquet")
              .select("src_file").distinct().collect()}
    assert files == landed

    # A second batch holding the same versions changes no current row.
    current.votes_upsert_latest(spark, odd, votes_dir, batch_id="replayed")
    assert diff(current.read_current_votes(spark, votes_dir).select(*columns), first) is None

    registry_dir = str(tmp_path / "registry")
    reg = current.registry_current(spark, odd, registry_dir).toPandas()
    assert diff(current.registry_current(spark, odd, registry_dir), reg) is None


def test_different_landings_add_up_under_default_arguments(spark, odd, tmp_path):
    landed = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in ("cand_zone_votes", "candidacies")}
    spark.conf.set("spark.urna.tables.dir", str(tmp_path / "tables"))
    try:
        for year in ("2000", "2004", "2004"):
            for name, table in landed.items():
                table.filter(F.col("ANO_ELEICAO") == year).write.mode("overwrite").parquet(f"{tmp_path}/{year}/{name}.parquet")
            votes = current.votes_upsert_latest(spark, f"{tmp_path}/{year}")
            registry = current.registry_current(spark, f"{tmp_path}/{year}")
    finally:
        spark.conf.unset("spark.urna.tables.dir")
    both = F.col("ANO_ELEICAO").isin("2000", "2004")
    expected = current.latest_votes(current.vote_versions(landed["cand_zone_votes"].filter(both)))
    assert diff(votes, expected.select(*votes.columns).toPandas()) is None
    expected = current.latest_registry(current.registry_versions(landed["candidacies"].filter(both)))
    assert diff(registry, expected.select(*registry.columns).toPandas()) is None


def test_publication_times_are_utc_in_any_session(spark):
    row = spark.createDataFrame([("05/10/2008", "23:59:58"), ("x", "00:00:00")], "d string, t string")
    seconds = []
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seconds.append([r.s for r in row.select(F.unix_timestamp(published_timestamp("d", "t")).alias("s")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == [[1223251198, None]] * 2


def test_reloading_a_year_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "by_year")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    ingest.write_by_year(spark.createDataFrame([("2000", 1), ("2004", 2)], "year string, v int"),
                         path)
    ingest.write_by_year(spark.createDataFrame([("2004", 3)], "year string, v int"), path)
    rows = sorted((r.year, r.v) for r in spark.read.schema("v int, year string").parquet(path)
                  .collect())
    assert rows == [("2000", 1), ("2004", 3)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
