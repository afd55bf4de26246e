"""Giving rejected lines another chance after a parsing rule has been relaxed.

A redrive reads the stored failures, not the topic.  Lines that pass go to the
crimes table; the rest is written as the failures table's new start, which stands
for all batches up to then once a small note says so.  Until that note appears a
redrive can be broken off and run again at any point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import crimes as C
from feedline.plans.stream_jobs import crimes_stream_ingest
from feedline.session import output_dir, use_utc
from feedline.sinks.notes import highest_note, publish_once, read_numbers
from feedline.sinks.tables import add_chunk, batch_path, list_versions, load_id, write_batch

FAILURES = "failure string, created_at timestamp_ntz"
_NOTE = "redrive-"


def _start(spark: SparkSession, failures_table: str) -> tuple[int, int]:
    """The number of the last finished redrive, and the last batch it read; -1 if there are none."""
    notes = f"{failures_table}/_redriven"
    last = highest_note(spark, notes, _NOTE)
    return last, read_numbers(spark, notes, f"{_NOTE}{last}")[0] if last >= 0 else -1


def read_failures(spark: SparkSession, failures_table: str) -> DataFrame:
    """The rejected lines that are still waiting: what the last redrive left, and later batches."""
    last, upto = _start(spark, failures_table)
    folders = [batch_path(failures_table, n) for n in list_versions(spark, failures_table, "batch=") if n > upto]
    if last >= 0:
        folders.append(f"{failures_table}/_redriven/rest={last}")
    return spark.read.schema(FAILURES).parquet(*folders) if folders else spark.createDataFrame([], FAILURES)


def redrive_crime_failures(
    spark: SparkSession, crimes_table: str, failures_table: str, boolean_words: Mapping[str, bool] = C.LENIENT_BOOLEAN_WORDS
) -> None:
    """Move the stored failures that pass with ``boolean_words`` into the crimes table.

    ``created_at`` of a failure is the clock for its line and stays as it is.
    Batches that a stream adds meanwhile wait for the next redrive.
    """
    use_utc(spark)
    batches = list_versions(spark, failures_table, "batch=")
    last, upto = _start(spark, failures_table)
    waiting = read_failures(spark, failures_table).withColumnRenamed("created_at", "_stored_at")
    recs = C.parse_crime_lines(waiting, "failure", F.col("_stored_at"), boolean_words=boolean_words).persist()
    if C.accepted(recs).limit(1).count():
        write_batch(add_chunk(C.crime_rows(recs), "created_at"), crimes_table, load_id(f"{_NOTE}{last + 1}"), partition_by=["chunk"])
        C.rejected(recs).select("failure", "created_at").write.mode("overwrite").parquet(f"{failures_table}/_redriven/rest={last + 1}")
        publish_once(spark, f"{failures_table}/_redriven", f"{_NOTE}{last + 1}", str(max(batches, default=upto)))
    recs.unpersist()


def crime_failures_redrive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the crime capture under the strict rules, then redrive its failures; return both tables.

    ``stored_in`` tells the table of a row; ``failure`` is null for crimes.
    """
    out = output_dir(spark, "crime_failures_redrive", out_dir)
    schema = crimes_stream_ingest(spark, tables_dir, out).schema
    redrive_crime_failures(spark, f"{out}/crimes", f"{out}/failures")
    crimes = spark.read.schema(schema).parquet(f"{out}/crimes").withColumn("stored_in", F.lit("crimes"))
    failures = read_failures(spark, f"{out}/failures").withColumn("stored_in", F.lit("failures"))
    both = crimes.unionByName(failures, allowMissingColumns=True)
    return both.select("stored_in", "failure", *C.CRIMES_TABLE_COLUMNS)
