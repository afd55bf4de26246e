"""A word index over log lines, and searches that read only a small part of it."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans.log_feed import accepted_logs
from feedline.session import output_dir
from feedline.sinks.tables import read_back

#: Rows of the index are skipped in blocks of about this size.
BLOCK_BYTES = 8 << 20
#: Letters of a word kept beside it.  File statistics leave out very long words, but never these.
START_LETTERS = 16


def words_of(text: Column) -> Column:
    """Distinct runs of letters and digits in a text, with A to Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def write_word_index(logs: DataFrame, path: str) -> DataFrame:
    """Store how many messages of each source and hour hold each word; return the stored index.

    ``logs`` has ``line, source, ingested``.  The index is ordered by word over
    all files, so a search skips the files and blocks without its words.  Frequent
    words are spread by source and hour.
    """
    hits = logs.select(F.explode(words_of(F.col("line"))).alias("word"), "source", F.date_trunc("hour", "ingested").cast("timestamp_ntz").alias("hour"))
    order = ["word", "source", "hour"]
    index = hits.groupBy(*order).agg(F.count(F.lit(1)).alias("messages")).withColumn("word_start", F.substring("word", 1, START_LETTERS))
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").option("parquet.block.size", BLOCK_BYTES).parquet(path)
    return read_back(index, path)


def find_source_hours(index: DataFrame, text: str) -> DataFrame:
    """``source, hour`` in which every word of ``text`` occurs, with the least count of messages as ``at_most``.

    Only these need to be read to find the lines themselves.  A text without
    words finds nothing.
    """
    spark = index.sparkSession
    words = spark.range(1).select(words_of(F.lit(text)).alias("words")).first().words
    found = index.where(F.col("word_start").isin([w[:START_LETTERS] for w in words]) & F.col("word").isin(words))
    hours = found.groupBy("source", "hour").agg(F.count(F.lit(1)).alias("words"), F.min("messages").alias("at_most"))
    return hours.where(F.col("words") == len(words)).drop("words")


def log_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the word index over all accepted log messages and return it."""
    out = output_dir(spark, "log_search_index", out_dir)
    return write_word_index(accepted_logs(spark, tables_dir), out).select("word", "source", "hour", "messages")
