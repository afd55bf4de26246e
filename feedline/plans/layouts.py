"""Jobs that write the crimes and logs tables in their stored layouts and read them back.

* time-partitioned tables in 7-day chunks (``chunk=`` folders), with range
  reads that prune chunks;
* the current-state crimes table keyed by id (``bucket=`` folders);
* dead-letter tables, backfill appends, CSV exports and message spools.

Every job writes into ``out_dir``, or a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import crimes as C
from feedline.operators import logs as L
from feedline.operators.ids import assign_ids
from feedline.plans import crime_export as E
from feedline.plans import crime_feed as CF
from feedline.plans import log_feed as LF
from feedline.plans import log_tree as LT
from feedline.session import output_dir, use_utc
from feedline.sinks.by_source import loaded_sources, read_sources, replace_sources
from feedline.sinks.log_ids import claim_ids
from feedline.sinks.retention import ChunkedTable
from feedline.sinks.spool import publish_to_spool
from feedline.sinks.tables import (
    CSV_EXACT,
    FIRST_LOAD,
    add_chunk,
    load_id,
    read_back,
    read_time_range,
    write_batch,
    write_csv_folder,
    write_keyed,
    write_time_partitioned,
)
from feedline.sources.archives import list_archives, read_archive_lines
from feedline.sources.messages import MESSAGE_KEY

# Default range for the range-read jobs: four weeks that straddle chunk edges.
DEFAULT_RANGE = ("2024-01-15 00:00:00", "2024-02-12 12:00:00")
KEY_BUCKETS = 64


def _logs_with_map(df: DataFrame) -> DataFrame:
    return df.withColumn("character_map", F.from_json("character_map", "map<string,int>"))


def crimes_time_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted crimes in 7-day chunks of created_at; return the stored rows with chunk."""
    out = output_dir(spark, "crimes_time_partitioned", out_dir)
    rows = C.crime_rows(CF.crime_message_records(spark, tables_dir))
    return write_time_partitioned(rows, out, "created_at", sort_within=["created_at"]).select("chunk", *C.CRIMES_TABLE_COLUMNS)


def crimes_range_read(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                      end: str = DEFAULT_RANGE[1], out_dir: str | None = None) -> DataFrame:
    """Crimes with start <= created_at < end, read from the chunked table."""
    out = output_dir(spark, "crimes_range_read", out_dir)
    stored = crimes_time_partitioned(spark, tables_dir, out)
    return read_time_range(spark, out, "created_at", start, end, schema=stored.schema).select(*C.CRIMES_TABLE_COLUMNS)


def log_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs-table rows (ids 1..n by message key) of the accepted distinct log messages."""
    acc = LF.accepted_logs(spark, tables_dir)
    with_ids = assign_ids(acc, MESSAGE_KEY)
    return with_ids.select(
        "id", "line", "ingested", "processed", "length", "source",
        F.to_json("character_map").alias("character_map"),
    )


def logs_time_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the logs table in 7-day chunks of processed, sorted by id and processed inside."""
    out = output_dir(spark, "logs_time_partitioned", out_dir)
    stored = write_time_partitioned(log_table_rows(spark, tables_dir), out, "processed", sort_within=["id", "processed"])
    return _logs_with_map(stored).select("chunk", *L.LOGS_TABLE_COLUMNS)


def logs_range_read(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                    end: str = DEFAULT_RANGE[1], out_dir: str | None = None) -> DataFrame:
    """Logs with start <= processed < end, read from the chunked table with their ids."""
    out = output_dir(spark, "logs_range_read", out_dir)
    stored = write_time_partitioned(log_table_rows(spark, tables_dir), out, "processed", sort_within=["id", "processed"])
    return _logs_with_map(read_time_range(spark, out, "processed", start, end, schema=stored.schema)).select(*L.LOGS_TABLE_COLUMNS)


def logs_table_retention(
    spark: SparkSession, tables_dir: str, keep_days: int = 30, batches: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Fill the logs table in several batches, expire its old chunks and merge its small files; return what is left."""
    out = output_dir(spark, "logs_table_retention", out_dir)
    table = ChunkedTable(spark, out, "processed", sort_within=["id", "processed"])
    rows = log_table_rows(spark, tables_dir).persist()
    for batch in range(batches):
        table.append(rows.where(F.col("id") % batches == batch), batch)
    rows.unpersist()
    table.expire(keep_days)
    table.merge_files()
    table.free_storage()
    return _logs_with_map(table.read()).select("chunk", *L.LOGS_TABLE_COLUMNS)


def crimes_latest_version(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current version of each incident as a table keyed by id and read it back."""
    out = output_dir(spark, "crimes_latest_version", out_dir)
    latest = CF.crimes_latest_version(spark, tables_dir)
    write_keyed(latest, out, "id", KEY_BUCKETS)
    return read_back(latest, out).select(*C.CRIME_COLUMNS, "versions", "first_seen")


def crime_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append rejected crime messages to a failures table and read it back."""
    out = output_dir(spark, "failures", out_dir)
    failures = CF.crime_dead_letters(spark, tables_dir)
    write_batch(failures, out, load_id(tables_dir))
    return read_back(failures, out).select("failure", "created_at")


def log_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append rejected log messages to a log-failures table and read it back."""
    out = output_dir(spark, "log_failures", out_dir)
    failures = LF.log_dead_letters(spark, tables_dir)
    write_batch(failures, out, load_id(tables_dir))
    return read_back(failures, out).select("failure", "created_at")


def crimes_archive_backfill(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Load the export files into crimes and failures tables.

    Reloading a file replaces its rows in both tables, so rerunning the same
    files adds no rows and a corrected file leaves none of its old ones.
    Returns the crimes rows with their source line keys.
    """
    out = output_dir(spark, "crimes_archive_backfill", out_dir)
    recs = E.export_records(spark, tables_dir, now).persist()
    tables = _crimes_and_failures(recs, ["file_name", "line_no"])
    replace_sources(tables, out, recs.select("file_name").distinct(), ["file_name"])
    recs.unpersist()
    return read_sources(spark, out, "crimes", ["file_name"], tables["crimes"].schema)


def _crimes_and_failures(recs: DataFrame, line_key: list[str]) -> dict[str, DataFrame]:
    return {
        "crimes": C.accepted(recs).select(*line_key, *C.CRIMES_TABLE_COLUMNS),
        "failures": C.rejected(recs).select(*line_key, F.col("line").alias("failure"), "created_at"),
    }


def refresh_crime_archives(spark: SparkSession, root: str, out: str, now=None) -> DataFrame:
    """Load the new and changed export archives of a folder tree into crimes and failures tables.

    An archive counts as changed when its size or modification time has.  Its
    rows then replace its old ones in both tables; archives that are gone lose
    theirs.  Returns both tables: ``archive`` (path below ``root``), ``line_no``,
    ``failure`` (the rejected line, null on accepted ones) and the crimes columns.
    """
    use_utc(spark)
    files, known = list_archives(spark, root), loaded_sources(spark, out, ["archive"])
    changed, noted = files, ["archive", "modified", "size"]
    if known is not None:
        changed = files.join(known.select(noted), noted, "left_anti")
    changed = changed.persist()
    sources = changed.select(noted)
    if known is not None:
        gone = known.where("size IS NOT NULL").join(files, "archive", "left_anti")
        sources = sources.unionByName(gone.select("archive"), allowMissingColumns=True)
    locations = [row.location for row in changed.select("location").collect()]  # one per archive
    names = changed.select("path", "archive")
    lines = read_archive_lines(spark, locations).join(names, "path") if locations else names.select(
        "archive", F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line"))
    recs = C.parse_crime_lines(lines.select("archive", "line_no", "line"), "line", E.clock(now)).persist()
    tables = _crimes_and_failures(recs, ["archive", "line_no"])
    if known is None or sources.limit(1).count():
        replace_sources(tables, out, sources, ["archive"])
    recs.unpersist()
    changed.unpersist()
    crimes, failures = (read_sources(spark, out, name, ["archive"], rows.schema) for name, rows in tables.items())
    both = crimes.unionByName(failures, allowMissingColumns=True)
    return both.select("archive", "line_no", "failure", *C.CRIMES_TABLE_COLUMNS)


def district_totals_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export district totals as CSV with a header; return the folder read back."""
    out = output_dir(spark, "district_totals_csv", out_dir)
    write_csv_folder(CF.district_totals(spark, tables_dir), out)
    back = spark.read.option("header", "true").options(**CSV_EXACT).schema("district string, crime_count string, ward_sum string").csv(out)
    return back.select(
        F.coalesce(F.col("district"), F.lit("")).alias("district"),
        F.col("crime_count").cast("bigint").alias("crime_count"),
        F.col("ward_sum").cast("bigint").alias("ward_sum"),
    )


def replay_crime_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spool every export line nine times as keyless messages; return the spool."""
    out = output_dir(spark, "crime_spool", out_dir)
    path = publish_to_spool(E.replay_crime_archive(spark, tables_dir), out, run_id=f"replay-{load_id(tables_dir)}")
    return spark.read.parquet(path).select("file_name", "line_no", "pass", "value")


def publish_log_files(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Spool one envelope message per log-tree line; return the spool."""
    out = output_dir(spark, "log_spool", out_dir)
    path = publish_to_spool(LT.publish_log_files(spark, tables_dir, now), out, run_id=f"files-{load_id(tables_dir)}")
    return spark.read.parquet(path).select("path", "line_no", "value")


def logs_files_backfill(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Append the log tree's lines to a logs table; return the table's rows.

    New ids follow those that other loads have claimed.
    """
    out = output_dir(spark, "logs_files_backfill", out_dir)
    batch = load_id(tables_dir)
    start = claim_ids(spark, out, batch, LT.read_log_tree(spark, tables_dir).count())
    rows = LT.logs_files_backfill(spark, tables_dir, now, start).withColumn("character_map", F.to_json("character_map"))
    write_batch(rows, out, batch, sort_within=["id"])
    return _logs_with_map(read_back(rows, out)).select(
        "id", "path", "line_no", "line", "ingested", "processed", "length", "source", "character_map"
    )


def append_log_folder(spark: SparkSession, root: str, logs_table: str, now=None) -> DataFrame:
    """Append every line of a real folder to a logs table; return the whole table.

    New ids follow those that other loads have claimed.  Loading the same folder
    again replaces its own rows only.  ``load`` tells rows of streams
    (``topic``) from those of folders.
    """
    batch = load_id(root)
    lines = LT.folder_records(spark, root, now).withColumn("character_map", F.to_json("character_map")).persist()
    start = claim_ids(spark, logs_table, batch, lines.count())
    rows = assign_ids(lines, ["path", "position"], start_after=start).select(*L.LOGS_TABLE_COLUMNS)
    chunked = add_chunk(rows, "processed")
    write_batch(chunked, logs_table, batch, partition_by=["chunk"], sort_within=["id", "processed"])
    lines.unpersist()
    stored = spark.read.schema(chunked.withColumn("batch", F.lit(0).cast("long")).schema).parquet(logs_table)
    load = F.when(F.col("batch") >= FIRST_LOAD, "folder").otherwise("topic")
    return _logs_with_map(stored).select(load.alias("load"), *L.LOGS_TABLE_COLUMNS)


def logs_dedup_by_key(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted logs once per envelope key to a logs table and read it back."""
    out = output_dir(spark, "logs_dedup", out_dir)
    rows = LF.logs_dedup_by_key(spark, tables_dir).withColumn("character_map", F.to_json("character_map"))
    write_batch(rows, out, load_id(tables_dir))
    return _logs_with_map(read_back(rows, out)).select(*LF.DEDUP_COLUMNS)
