"""Scanning raw electoral files: ';'-separated, Latin-1, with a header, all text.

``read_family_csv`` turns a folder of published files into the landed-table
shape the jobs read: every field as text, plus ``src_file``, ``src_row`` (the
line number in the file; the header is line 1) and ``ingested_at``.

Files of different years have different column sets and orders, and one CSV
scan over all of them would align columns by position. Each year (vintage) is
therefore scanned on its own with ``enforceSchema=False``, which makes a header
that disagrees with the vintage's first file an error, and the vintages are
then combined by column name.

Line numbers come from the scan itself: every file split is numbered locally,
and a small table of split sizes (one row per split) gives each split's
offset within its file. Records are assumed to be one line each.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urna.sources.files import FAMILY_PATTERNS

# Text that never occurs in the files, so no published value is turned into
# null by the reader. An unquoted empty field still reads as null (the CSV
# reader always does that); a quoted empty field stays empty text.
_NO_NULL_TEXT = "\u0000\u0000"
YEAR_IN_NAME = re.compile(r"_(\d{4})(?:_|\.)")


def list_family_files(spark: SparkSession, folder: str, family: str) -> list[str]:
    """Paths of the family's files directly in ``folder``, in name order.

    The listing comes from a binary-file scan that selects only the path, so
    no file content is read; only the file list reaches the driver.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "false") \
        .load(folder).select("path")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    rows = listing.filter(name.rlike(FAMILY_PATTERNS[family])).select("path").collect()
    return sorted((r.path for r in rows), key=lambda p: p.rsplit("/", 1)[-1])


def vintage_of(path: str) -> str:
    m = YEAR_IN_NAME.search(path.rsplit("/", 1)[-1])
    return m.group(1) if m else "unknown"


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (spark.read
            .option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")
            .option("quote", '"').option("escape", '"').option("enforceSchema", False)
            .option("nullValue", _NO_NULL_TEXT).option("inferSchema", False)
            .option("mode", "FAILFAST")
            .csv(paths))


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``src_file`` and ``src_row`` (header = line 1) to a freshly scanned CSV frame."""
    tagged = df.withColumns({
        "src_file": F.col("_metadata.file_name"),
        "__block": F.col("_metadata.file_block_start"),
        "__mid": F.monotonically_increasing_id(),
    })
    chunks = tagged.groupBy("src_file", "__block").agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("src_file").orderBy("__block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    # One row per file split: a bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets.drop("__rows")), ["src_file", "__block"])
    src_row = F.col("__offset") + (F.col("__mid") - F.col("__first")) + 2
    return numbered.withColumn("src_row", src_row.cast("bigint")) \
        .drop("__block", "__mid", "__first", "__offset")


def read_family_csv(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """All files of ``family`` in ``folder`` as one landed-shape table of text columns."""
    files = list_family_files(spark, folder, family)
    if not files:
        raise FileNotFoundError(f"no {family} files in {folder}")
    by_vintage: dict[str, list[str]] = defaultdict(list)
    for path in files:
        by_vintage[vintage_of(path)].append(path)
    out = None
    for vintage in sorted(by_vintage):
        part = with_line_numbers(_scan(spark, by_vintage[vintage]))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.withColumn("ingested_at", F.current_timestamp())
