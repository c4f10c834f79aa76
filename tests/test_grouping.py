"""Skew-aware operators give the same answers on their hot-key and cold-key paths."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from plans import moves, node_names
from urna.operators.grouping import (attach_group_stats, first_per_key, occurrence_number,
                                     ordered_lag)


def _rows(spark):
    # Made-up rows: key 'a' is hot, 'b' small, null is its own key; (f1, 3) is copied.
    data = ([("a", "f1", i, i % 3) for i in range(40)] + [("a", "f1", 3, 0)]
            + [("b", "f2", 5, 1), ("b", "f1", 9, None), (None, "f1", 1, 2), (None, "f1", 2, 2)])
    return spark.createDataFrame(data, "k string, src_file string, src_row long, v int")


def test_occurrence_number_same_on_both_paths(spark):
    df = _rows(spark)
    plain = occurrence_number(df, ["k"], ["src_file", "src_row"], hot_threshold=None)
    split = occurrence_number(df, ["k"], ["src_file", "src_row"], hot_threshold=3,
                              hot_partitions=5)
    cols = ["k", "src_file", "src_row", "occurrence"]
    assert sorted(plain.select(cols).collect(), key=str) == sorted(split.select(cols).collect(), key=str)
    assert split.filter("k = 'a'").agg(F.max("occurrence")).first()[0] == 41


def test_attach_group_stats_same_on_both_paths(spark):
    df = _rows(spark)
    aggs = {"n": F.count(F.lit(1)), "s": F.sum("v")}
    plain = attach_group_stats(df, ["k"], aggs, hot_threshold=None)
    split = attach_group_stats(df, ["k"], aggs, hot_threshold=3)
    cols = ["k", "src_row", "v", "n", "s"]
    assert sorted(plain.select(cols).collect(), key=str) == sorted(split.select(cols).collect(), key=str)
    assert split.count() == df.count()


def test_first_per_key_takes_earliest_and_latest(spark):
    df = _rows(spark)
    first = {r.k: (r.src_file, r.src_row) for r in
             first_per_key(df, ["k"], ["src_file", "src_row"]).collect()}
    last = {r.k: (r.src_file, r.src_row) for r in
            first_per_key(df, ["k"], ["src_file", "src_row"], latest=True).collect()}
    assert first == {"a": ("f1", 0), "b": ("f1", 9), None: ("f1", 1)}
    assert last == {"a": ("f1", 39), "b": ("f2", 5), None: ("f1", 2)}


def test_ordered_lag_matches_plain_window(spark):
    data = [(y, f"f{i % 4}", i, (i * 7) % 5) for y in ("2000", "2004") for i in range(60)]
    data += [("2008", "f0", 1, None)]
    df = spark.createDataFrame(data, "year string, src_file string, src_row long, v int")
    w = Window.partitionBy("year").orderBy("src_file", "src_row")
    expected = df.withColumn("lag_v", F.lag("v").over(w))
    got = ordered_lag(df, ["year"], ["src_file", "src_row"], "v", "lag_v", partitions=7)
    key = ["year", "src_file", "src_row", "v", "lag_v"]
    assert sorted(expected.select(key).collect(), key=str) == sorted(got.select(key).collect(), key=str)


def _checkpoint_tables(df, spark):
    """How many tables under the checkpoint directory ``df`` reads."""
    ckpt = spark.conf.get("spark.checkpoint.dir").rstrip("/").split("/")[-1]
    return len({f.split(ckpt, 1)[1].lstrip("/").split("/")[0]
                for f in df.inputFiles() if ckpt in f})


def _scans_checkpoint(df, spark):
    return _checkpoint_tables(df, spark) > 0


def test_shuffled_input_is_read_back_before_salting(spark):
    # Rows that went through a shuffle are written to the checkpoint directory
    # first, so salts and tiebreakers come from reproducible row positions.
    shuffled = _rows(spark).repartition(3, "v")
    order = ["src_file", "src_row"]
    unstable = occurrence_number(shuffled, ["k"], order, hot_threshold=3, hot_partitions=5)
    stable = occurrence_number(shuffled, ["k"], order, hot_threshold=3, hot_partitions=5,
                               stable_input=True)
    # The shuffled input and the range chunks, against the range chunks alone.
    assert _checkpoint_tables(unstable, spark) == 2 and _checkpoint_tables(stable, spark) == 1
    cols = ["k", "src_file", "src_row", "occurrence"]
    assert sorted(unstable.select(cols).collect(), key=str) == \
        sorted(stable.select(cols).collect(), key=str)
    lagged = ordered_lag(shuffled, ["k"], order, "v", "lag_v", partitions=4)
    assert _scans_checkpoint(lagged, spark)
    grouped = attach_group_stats(shuffled, ["k"], {"n": F.count(F.lit(1))}, hot_threshold=3)
    assert _scans_checkpoint(grouped, spark) and grouped.count() == shuffled.count()


def test_chunk_boundaries_agree_when_bounds_are_sampled(spark, tmp_path):
    # Partitions far larger than the range partitioner's sample, so its bounds
    # come from a sample. The payload column is read only by the in-chunk step,
    # so the chunk summary plans its own exchange; numbering and lag must still
    # equal the plain windows on every run, whatever the sampler's seed.
    spark.range(0, 18000, numPartitions=1).select(
        (F.lit(2000) + (F.col("id") % 6) * 4).cast("string").alias("year"),
        F.concat(F.lit("f"), (F.col("id") % 5).cast("string")).alias("src_file"),
        ((F.col("id") * 7919) % 18000).alias("src_row"),
        (F.col("id") % 3 == 0).cast("int").alias("v"),
        F.sha1(F.col("id").cast("string")).alias("payload")).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    order = ["src_file", "src_row"]
    w = Window.partitionBy("year").orderBy(*order)
    expected = df.withColumns({"lag_v": F.lag("v").over(w), "occurrence": F.row_number().over(w)})
    for _ in range(6):
        lagged = ordered_lag(df, ["year"], order, "v", "lag_v", stable_input=True)
        key = ["year", *order, "v", "payload", "lag_v"]
        assert lagged.select(key).exceptAll(expected.select(key)).count() == 0
        numbered = occurrence_number(df, ["year"], order, hot_threshold=100, stable_input=True)
        key = ["year", *order, "payload", "occurrence"]
        assert numbered.select(key).exceptAll(expected.select(key)).count() == 0


def test_first_per_key_moves_one_row_per_key_and_only_what_is_read(spark, tmp_path):
    _rows(spark).write.parquet(str(tmp_path / "rows"))
    first = first_per_key(spark.read.parquet(str(tmp_path / "rows")), ["k"], ["src_file", "src_row"])
    narrow = first.select("k", "src_row")
    assert moves(first, "v") == 1 and moves(narrow, "v") == 0
    # Once before the exchange and once after it.
    assert node_names(narrow).count("WindowGroupLimit") == 2
