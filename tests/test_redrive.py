"""Failures that pass after a rule is relaxed, moved once however often the job runs."""

import os

import pytest
from pyspark.sql import functions as F

from feedline.operators import crimes as C
from feedline.plans import redrive
from feedline.sources.messages import distinct_messages


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def both_tables(spark, out):
    crimes = spark.read.parquet(f"{out}/crimes").select(*C.CRIMES_TABLE_COLUMNS)
    return rows_of(crimes), rows_of(redrive.read_failures(spark, f"{out}/failures").select("failure", "created_at"))


def full_load(spark, tables):
    """Both tables as a load of the whole feed under the lenient rules would fill them."""
    messages = distinct_messages(spark.read.parquet(f"{tables}/crime_feed.parquet"))
    lines = messages.select(F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("wat")).alias("raw"), F.col("msg_ts").cast("timestamp_ntz").alias("at"))
    recs = C.parse_crime_lines(lines, "raw", F.col("at"), boolean_words=C.LENIENT_BOOLEAN_WORDS)
    return rows_of(C.crime_rows(recs)), rows_of(C.dead_letters(recs))


def test_redrive_equals_a_full_load(spark, sf001, scratch_dir):
    got = redrive.crime_failures_redrive(spark, sf001, scratch_dir)
    crimes, failures = full_load(spark, sf001)
    assert rows_of(got.where("stored_in = 'crimes'").select(*C.CRIMES_TABLE_COLUMNS)) == crimes
    assert rows_of(got.where("stored_in = 'failures'").select("failure", "created_at")) == failures
    redrive.redrive_crime_failures(spark, f"{scratch_dir}/crimes", f"{scratch_dir}/failures")
    assert both_tables(spark, scratch_dir) == (crimes, failures)


def test_a_stopped_redrive_runs_again(spark, sf0001, scratch_dir, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(redrive, "publish_once", stop)
        with pytest.raises(KeyboardInterrupt):
            redrive.crime_failures_redrive(spark, sf0001, scratch_dir)
    assert os.path.isdir(f"{scratch_dir}/failures/_redriven/rest=0")
    for _ in range(2):
        redrive.redrive_crime_failures(spark, f"{scratch_dir}/crimes", f"{scratch_dir}/failures")
        assert both_tables(spark, scratch_dir) == full_load(spark, sf0001)
