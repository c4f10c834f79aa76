"""Published files that landed whole: one row per file with its name and bytes.

Every field of every line is read as text. Files differ in columns and column
order, so fields are found by the names in each file's own header line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUBLISHED_FILES = "published_files"


def split_fields(line: str | Column, separator: str) -> Column:
    """The fields of a line; a quoted one may hold separators, and two quotes in it mean one."""
    line = F.col(line) if isinstance(line, str) else line
    pattern = f'{separator}("(?:[^"]++|"")*+"|[^{separator}]*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def read_lines(files: DataFrame, separator: str, encoding: str) -> DataFrame:
    """``src_file, src_row`` (the header is line 1), ``header`` and ``fields`` of every line after the header."""
    lines = files.select(F.col("file_name").alias("src_file"),
                         F.split(F.decode("content", encoding), "\r?\n").alias("lines")) \
        .withColumn("header", split_fields(F.get("lines", F.lit(0)), separator))
    each = lines.select("src_file", "header", F.posexplode("lines").alias("at", "line"))
    return each.filter("at > 0 and line <> ''").select(
        "src_file", (F.col("at") + 1).cast("long").alias("src_row"), "header",
        split_fields("line", separator).alias("fields"))


def named_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns as text, null in files whose header lacks them, with ``src_file`` and ``src_row``."""
    return lines.select("src_file", "src_row", *[
        F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns])


def require_headers(files: DataFrame, needed: Mapping[str, Sequence[str]], default: Sequence[str],
                    separator: str, encoding: str) -> None:
    """Fail when a file's header lacks a column that the layout of the year in its name needs.

    ``needed`` maps years to their columns, ``default`` holds those of all other years.
    """
    year = F.regexp_extract("file_name", r"_(\d{4})(?:_|\.)", 1)
    columns = F.array(*map(F.lit, default))
    for y, own in needed.items():
        columns = F.when(year == y, F.array(*map(F.lit, own))).otherwise(columns)
    header = split_fields(F.regexp_replace(F.substring_index(F.decode("content", encoding), "\n", 1), "\r$", ""), separator)
    lacking = files.select("file_name", F.array_except(columns, header).alias("missing")) \
        .filter(F.size("missing") > 0).orderBy("file_name").limit(5).collect()
    if lacking:
        raise ValueError("columns missing from published files: "
                         + "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in lacking))
