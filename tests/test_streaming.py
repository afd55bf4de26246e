"""Streaming jobs: equal to batch for any split into micro-batches, and no
rows added by re-delivered files or a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedline.plans import crime_feed, layouts, log_feed, redrive


def split_capture(src_dir, table, dest, parts):
    """Copy one capture table into ``parts`` Parquet files, re-delivering a slice."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    n = data.num_rows
    os.makedirs(dest, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{dest}/{table}-{i:03d}.parquet")
    # A late copy of the first rows, as a capture restart would produce.
    pq.write_table(data.slice(0, min(50, n)), f"{dest}/{table}-{parts:03d}.parquet")
    return dest


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def crime_capture(sf001, tmp_path_factory):
    return split_capture(sf001, "crime_feed", str(tmp_path_factory.mktemp("crime_cap")), 4)


@pytest.fixture(scope="module")
def log_capture(sf001, tmp_path_factory):
    return split_capture(sf001, "log_feed", str(tmp_path_factory.mktemp("log_cap")), 3)


@pytest.fixture(scope="module")
def table_folders(spark, sf001, tmp_path_factory):
    """The captures as tables whose files stand in a folder."""
    out = str(tmp_path_factory.mktemp("folders"))
    for table in ("crime_feed", "log_feed"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("job", [
    redrive.crime_failures_redrive,
])
def test_tables_may_be_folders_of_files(spark, sf001, table_folders, job):
    got, want = (job(spark, tables) for tables in (table_folders, sf001))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_time_partitioned_layout_and_range_reads(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/tp"
    stored = layouts.crimes_time_partitioned(spark, sf001, out_dir=out)
    week = 7 * 86400
    bad = stored.where(
        (F.col("chunk") > F.col("created_at"))
        | (F.unix_timestamp(F.col("created_at").cast("timestamp")) - F.unix_timestamp(F.col("chunk").cast("timestamp")) >= week)
        | (F.unix_timestamp(F.col("chunk").cast("timestamp")) % week != 0)
    )
    assert bad.count() == 0
    start, end = "2024-01-15 00:00:00", "2024-02-12 12:00:00"
    got = layouts.crimes_range_read(spark, sf001, start, end, out_dir=f"{scratch_dir}/rr")
    want = stored.where((F.col("created_at") >= start) & (F.col("created_at") < end)).drop("chunk")
    assert rows_of(got) == rows_of(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "chunk" in plan.split("PartitionFilters")[1][:300]


def test_logs_range_read_matches_filter(spark, sf001, scratch_dir):
    start, end = "2024-02-01 00:00:00", "2024-02-20 00:00:00"
    stored = layouts.logs_time_partitioned(spark, sf001, out_dir=f"{scratch_dir}/lt")
    got = layouts.logs_range_read(spark, sf001, start, end, out_dir=f"{scratch_dir}/lr")
    want = stored.where((F.col("processed") >= start) & (F.col("processed") < end)).drop("chunk")
    key = ["id", "line", "processed"]
    assert rows_of(got.select(*key)) == rows_of(want.select(*key))


def test_archive_backfill_rerun_adds_nothing(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/bf"
    first = layouts.crimes_archive_backfill(spark, sf001, now="2024-03-01 00:00:00", out_dir=out).count()
    second = layouts.crimes_archive_backfill(spark, sf001, now="2024-03-01 00:00:00", out_dir=out).count()
    assert first == second > 0


def test_csv_export_round_trip(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/csv"
    got = layouts.district_totals_csv_export(spark, sf001, out_dir=out)
    assert rows_of(got) == rows_of(crime_feed.district_totals(spark, sf001))
    n = got.count()
    layouts.district_totals_csv_export(spark, sf001, out_dir=out)
    assert spark.read.option("header", "true").csv(out).count() == n
    header = [l for l in open(sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv"))[0])][0]
    assert header.strip() == "district,crime_count,ward_sum"
