"""Batch jobs over the crime CSV export files (table ``crime_export``: one row per line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import utf8_text
from feedline.functions.times import as_utc_ntz
from feedline.operators import crimes as C
from feedline.session import read_table, use_utc

HEADER_PREFIX = "ID,Case Number,"
REPLAY_PASSES = 9


def clock(now) -> Column:
    return as_utc_ntz(F.current_timestamp()) if now is None else F.lit(now).cast("timestamp_ntz")


def export_records(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Every export line parsed as one crime message, with ``now`` as the clock."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "crime_export").select("file_name", "line_no", "line")
    return C.parse_crime_lines(lines, "line", clock(now))


def crimes_archive_backfill(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Accepted export lines as crimes-table rows keyed by (file_name, line_no)."""
    recs = C.accepted(export_records(spark, tables_dir, now))
    return recs.select("file_name", "line_no", *C.CRIMES_TABLE_COLUMNS)


def crime_export_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, header lines, empty lines, rejected lines, header first."""
    recs = export_records(spark, tables_dir)
    line = F.col("line")
    header = line.startswith(HEADER_PREFIX)
    return recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(header, 1)).alias("headers"),
        F.count(F.when((line == "") | (line == "\r"), 1)).alias("empty"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, header)), F.lit(False)).alias("first_line_header"),
    )


def replay_messages(lines: DataFrame, passes: int = REPLAY_PASSES) -> DataFrame:
    """Each line as ``passes`` keyless messages (its UTF-8 bytes, unchanged)."""
    return lines.select(
        "file_name",
        "line_no",
        F.explode(F.sequence(F.lit(1), F.lit(int(passes)))).alias("pass"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
    )


def replay_crime_archive(spark: SparkSession, tables_dir: str, passes: int = REPLAY_PASSES) -> DataFrame:
    """Messages that backfill the crime topic: every export line ``passes`` times."""
    lines = read_table(spark, tables_dir, "crime_export").select("file_name", "line_no", "line")
    return replay_messages(lines, passes)


def crime_replay_equivalence(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Load the replayed messages and summarise each distinct accepted line.

    The replay is decoded exactly as topic messages are and grouped by line
    text first (map-side combined, so a line repeated a million times costs one
    partial row per task).  Parsing depends only on the text and the clock, so
    each distinct text is then parsed once.  ``copies`` must equal 9 times the
    export lines holding the text, and the crime columns must match the direct
    backfill of that line.
    """
    use_utc(spark)
    msgs = replay_crime_archive(spark, tables_dir).select(utf8_text(F.col("value")).alias("line"))
    texts = msgs.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    recs = C.accepted(C.parse_crime_lines(texts, "line", clock(now)))
    return recs.select("line", "copies", "id", "district", "updated_on")


# The same result in plain SQL (DuckDB, tables as views under their names):
# every export line as nine messages of its UTF-8 bytes.
REPLAYED_LINES_SQL = """
SELECT file_name, line_no, CAST(pass AS INTEGER) AS pass, encode(line) AS value
FROM crime_export, range(1, 10) AS passes(pass)
"""


def archive_file_records(spark: SparkSession, paths, now=None) -> DataFrame:
    """Parse lines read straight from compressed export files (see ``read_archive_lines``)."""
    from feedline.sources.archives import read_archive_lines

    use_utc(spark)
    return C.parse_crime_lines(read_archive_lines(spark, paths), "line", clock(now))
