"""Expiry and merging of chunked tables, whole and broken off."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from feedline.plans import layouts
from feedline.sinks.retention import ChunkedTable

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 4)  # a chunk begins here


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_kept_chunks_keep_all_rows(spark, sf001, scratch_dir):
    stored = layouts.logs_time_partitioned(spark, sf001, out_dir=f"{scratch_dir}/whole").drop("character_map")
    out = f"{scratch_dir}/kept"
    got = layouts.logs_table_retention(spark, sf001, out_dir=out).drop("character_map")
    cutoff = stored.agg(F.max("processed")).first()[0] - 30 * DAY
    want = [r for r in rows_of(stored) if r[0] + 7 * DAY > cutoff]
    assert rows_of(got) == want and len(want) < stored.count()
    files = glob.glob(f"{out}/**/*.parquet", recursive=True)
    assert len(files) == len({r[0] for r in want})  # one small file for each chunk left
    for path in files:
        ids = [r.id for r in spark.read.parquet(path).collect()]
        assert ids == sorted(ids)


def table_of(spark, path):
    return ChunkedTable(spark, path, "t", sort_within=["n"])


def batch_of(spark, n, days):
    return spark.createDataFrame([(n, START + d * DAY) for d in days] * 2, "n int, t timestamp_ntz")


def test_a_broken_off_merge_changes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    table = table_of(spark, path)
    for n in range(3):
        table.append(batch_of(spark, n, range(0, 40, 3)), n)
    before = rows_of(table.read())
    assert len(before) == 3 * 14 * 2
    table.merge_files()
    os.remove(f"{path}/_merged/batch=2/_SUCCESS")  # as if writing had stopped before the end
    assert rows_of(table.read()) == before
    table.merge_files()
    assert rows_of(table.read()) == before  # merged, and the old folders are still there
    table.free_storage()
    assert rows_of(table.read()) == before and not glob.glob(f"{path}/batch=*/chunk=*")
    table.append(batch_of(spark, 3, [39]), 3)
    table.merge_files()
    assert len(glob.glob(f"{path}/_merged/batch=3/chunk=*")) == 1  # only the chunk that grew is written again
    assert len(rows_of(table.read())) == len(before) + 2


def test_a_chunk_goes_once_all_of_it_is_too_old(spark, scratch_dir):
    table = table_of(spark, f"{scratch_dir}/t")
    table.append(batch_of(spark, 0, [0, 6, 7, 13, 21]), 0)
    table.expire(8)
    assert {r.t for r in table.read().collect()} == {START + d * DAY for d in (7, 13, 21)}
    table.expire(7)
    assert {r.t for r in table.read().collect()} == {START + 21 * DAY}


def test_folders_of_earlier_runs_stay_on_disk(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    table_of(spark, path).append(batch_of(spark, 0, [0, 30]), 0)
    later = table_of(spark, path)
    later.expire(7)
    later.free_storage()
    assert [r.t for r in later.read().collect()] == [START + 30 * DAY] * 2
    assert [os.path.isdir(f) for f in later.left_over] == [True]
    empty = table_of(spark, f"{scratch_dir}/empty")
    empty.append(spark.createDataFrame([], "n int, t timestamp_ntz"), 0)
    empty.expire(1)
    empty.merge_files()
    assert empty.read().count() == 0
