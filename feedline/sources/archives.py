"""Export archives: compressed CSV files read as numbered lines.

Spark picks the codec from the file extension (``.bz2`` files are even split
across tasks).  Line numbers are rebuilt without sorting the lines: each
task's slice of a file is a contiguous run of rows, so a line's number is
the count of lines in the file's earlier slices plus its position inside its
own slice.  Only one small row per slice is aggregated and joined back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.session import fresh_dir


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, without reading any.

    ``path`` names a file as ``read_archive_lines`` does, ``location`` is what
    readers open; ``archive`` is its path below ``root``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    below = re.sub(r"^[A-Za-z0-9]+:(//[^/]*)?", "", root).strip("/")
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("path").alias("location"),
        F.ltrim(F.substring_index("path", f"/{below}/", -1), F.lit("/")).alias("archive"),
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"),
    )


def read_archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the given files (header and empty lines included).

    Returns ``path``, ``file_name`` (base name), ``line_no`` (1-based per file)
    and ``line``.  Lines end at LF, CR or CRLF, as Spark's text reader splits
    them.  The lines are saved in the shared folder first, so each file is
    decompressed once.
    """
    rows = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    saved = fresh_dir(spark, "archive-lines")
    rows.write.parquet(saved)
    raw = spark.read.schema(rows.schema).parquet(saved)
    slices = raw.groupBy("path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["path", "_block"])
    return numbered.select(
        "path",
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
