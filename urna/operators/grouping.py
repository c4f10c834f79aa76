"""Skew-aware grouping operators.

Any key may be hot: one locality, one candidate key or one group of exact
copies can hold a large share of all rows. A window partitioned by such a key
sends the whole group to one task, so the operators here never do that for a
key whose groups are not known to be small:

* Whole-group aggregates are computed with a partially aggregated
  ``groupBy`` and joined back on (key, salt); a hot group (more than
  ``hot_threshold`` rows) is spread over several salts.
* Numbering and lagging in order range-partition the rows, so one group
  spans many tasks, and fix up chunk boundaries from a small table.
* Keeping one row per key numbers the rows and keeps number 1, which Spark
  also does on the map side.

Hot groups are found with a partially aggregated count. There are at most
``total_rows / hot_threshold`` of them, so the tables describing them are
broadcast with a proven size bound.

Salts and tiebreakers come from each row's position in its input split
(partition id and row number), which only a scan reproduces: after a shuffle a
re-run task may see its rows in another order, and a lost executor would then
send a copy to a different partition than the first attempt did, duplicating
or losing it. The operators therefore write their input under the checkpoint
directory first, unless the caller passes ``stable_input=True`` for rows read
straight from files (scans, narrow projections, unions and broadcast joins
keep positions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urna.operators.keys import join_on_keys
from urna.session import checkpointed

# Rows one task may hold for a single group before the group counts as hot.
DEFAULT_HOT_THRESHOLD = 2_000_000


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one summed value is null, as the panel's totals are defined."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def _as_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  latest: bool = False) -> DataFrame:
    """One row per key: the first row in ``order`` (or the last when ``latest``).

    Spark limits such a numbering on the map side too, where each task sends on
    one row per key, so a hot key costs no more than a cold one. Only columns
    read later are moved. Rows that tie on the order columns must be identical
    (copies), so the choice is exact.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() if latest else F.col(o) for o in order])
    return df.withColumn("__pos", F.row_number().over(w)).filter(F.col("__pos") == 1).drop("__pos")


def _tiebreak():
    """A per-row tiebreaker for range partitioning.

    Rows with equal order keys are copies of each other; ranking them by this
    value lets the range partitioner split a pile of copies over many tasks
    without changing any result. It is reproducible only on a stable input.
    """
    return F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())


def _stable(df: DataFrame, stable_input: bool) -> DataFrame:
    return df if stable_input else checkpointed(df)


def _range_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  parts: int) -> DataFrame:
    """Range-partition on (keys, order) and write each row with its chunk id ``__pid``.

    The numbering or lag inside chunks and the per-chunk summary must see the
    same chunk boundaries. Two reads of an unwritten range exchange each sample
    their own bounds (the sampler is seeded per RDD), so the chunks are fixed
    by writing them once.
    """
    ranged = df.repartitionByRange(parts, *[F.col(k) for k in keys], *order) \
        .withColumn("__pid", F.spark_partition_id())
    return checkpointed(ranged)


def _hot_keys(df: DataFrame, keys: Sequence[str], hot_threshold: int) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return counts.filter(F.col("__n") > hot_threshold).select(*keys)


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column],
                       hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                       stable_input: bool = False) -> DataFrame:
    """Add whole-group aggregates to every row, like an unordered window.

    With ``hot_threshold=None`` this is a plain window (for keys known to be
    bounded). Otherwise the aggregates are computed with a partial aggregation
    and joined back: hot keys through a broadcast of their few stat rows,
    cold keys through a shuffle join that no hot key can skew.
    """
    if hot_threshold is None:
        w = Window.partitionBy(*keys)
        return df.withColumns({name: agg.over(w) for name, agg in aggs.items()})
    df = _stable(df, stable_input)
    stats = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()],
                                  F.count(F.lit(1)).alias("__n"))
    return join_group_table(df, stats, keys, "__n", hot_threshold,
                            stable_input=True).drop("__n")


def join_group_table(df: DataFrame, stats: DataFrame, keys: Sequence[str], size_col: str,
                     hot_threshold: int = DEFAULT_HOT_THRESHOLD, how: str = "inner",
                     stable_input: bool = False) -> DataFrame:
    """Join rows to a one-row-per-group table whose ``size_col`` counts the group's rows.

    One shuffle join on (keys, salt). Rows of an ordinary group all get salt 0.
    A group above ``hot_threshold`` rows is spread over ceil(size / threshold)
    salts and only its stat row is repeated once per salt, so no task receives
    more than about ``hot_threshold`` rows of one group. The hot groups (at
    most rows / threshold of them) come from ``stats`` and are broadcast; the
    aggregation behind ``stats`` is planned once and its exchange reused.
    """
    df = _stable(df, stable_input)
    slices = F.ceil(F.col(size_col) / F.lit(hot_threshold)).cast("int")
    hot = F.broadcast(stats.filter(F.col(size_col) > hot_threshold)
                      .select(*keys, slices.alias("__slices")))
    tagged = join_on_keys(df, hot, keys, "left")
    # Deterministic per input split of a stable input, so a retried task salts its rows the same way.
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()),
                    F.col("__slices"))
    salted_rows = tagged.withColumn(
        "__salt", F.when(F.col("__slices").isNull(), F.lit(0)).otherwise(spread).cast("int")) \
        .drop("__slices")
    salted_stats = join_on_keys(stats, hot, keys, "left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__slices"), F.lit(1)) - 1))) \
        .drop("__slices")
    return join_on_keys(salted_rows, salted_stats, list(keys) + ["__salt"], how).drop("__salt")


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      name: str = "occurrence",
                      hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                      hot_partitions: int | None = None,
                      stable_input: bool = False) -> DataFrame:
    """Number every row 1, 2, ... within its key, in ``order``.

    Cold keys use ``row_number`` over a key window. Hot keys are range
    partitioned on (keys, order), numbered within each (key, range) chunk, and
    shifted by the sizes of the key's earlier chunks. The chunk table has at
    most (hot keys x partitions) rows and is broadcast.
    """
    order_cols = _as_cols(order)
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    if hot_threshold is None:
        return df.withColumn(name, F.row_number().over(w))
    df = _stable(df, stable_input)
    hot = F.broadcast(_hot_keys(df, keys, hot_threshold))
    cold_rows = join_on_keys(df, hot, keys, "left_anti").withColumn(name, F.row_number().over(w))
    hot_rows = join_on_keys(df, hot, keys, "left_semi")
    parts = hot_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = [*order_cols, F.col("__tie")]
    ranged = _range_chunks(hot_rows.withColumn("__tie", _tiebreak()), keys, ranked, parts)
    chunk_w = Window.partitionBy(*keys, "__pid").orderBy(*ranked)
    local = ranged.withColumn("__local", F.row_number().over(chunk_w))
    chunks = ranged.groupBy(*keys, "__pid").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*keys).orderBy("__pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("__off", F.coalesce(F.sum("__c").over(before), F.lit(0))) \
        .drop("__c")
    numbered = join_on_keys(local, F.broadcast(offsets), list(keys) + ["__pid"], "inner") \
        .withColumn(name, (F.col("__off") + F.col("__local")).cast("int")) \
        .drop("__pid", "__local", "__off", "__tie")
    return cold_rows.withColumn(name, F.col(name).cast("int")).unionByName(numbered)


def ordered_lag(df: DataFrame, partition_keys: Sequence[str], order: Sequence[str],
                value: str, name: str, partitions: int | None = None,
                stable_input: bool = False) -> DataFrame:
    """``lag(value, 1)`` within ``partition_keys`` in ``order``, without one task per key.

    A window partitioned by year alone would leave a handful of busy tasks at
    any scale. Rows are range-partitioned on (keys, order), lagged
    inside each (key, range) chunk, and each chunk's first row takes the last
    value of the key's previous non-empty chunk from a small broadcast table
    (at most partitions + distinct keys rows).
    """
    df = _stable(df, stable_input)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [*_as_cols(order), F.col("__tie")]
    ranged = _range_chunks(df.withColumn("__tie", _tiebreak()), partition_keys, order_cols, parts)
    chunk_w = Window.partitionBy(*partition_keys, "__pid").orderBy(*order_cols)
    local = ranged.withColumn(name, F.lag(value, 1).over(chunk_w)) \
        .withColumn("__first", F.row_number().over(chunk_w) == 1)
    last = ranged.groupBy(*partition_keys, "__pid").agg(
        F.max_by(F.col(value), F.struct(*order_cols)).alias("__last"))
    prev = last.withColumn(
        "__prev", F.lag("__last", 1).over(Window.partitionBy(*partition_keys).orderBy("__pid"))
    ).drop("__last")
    joined = join_on_keys(local, F.broadcast(prev), list(partition_keys) + ["__pid"], "left")
    return joined.withColumn(name, F.when(F.col("__first"), F.col("__prev")).otherwise(F.col(name))) \
        .drop("__pid", "__first", "__prev", "__tie")
