"""Jobs compared with plain SQL run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from feedline.plans import crime_export, crime_feed, layouts, log_feed

CASES = [
    (crime_feed.crime_feed_recaptures, crime_feed.RECAPTURED_MESSAGES_SQL),
    (crime_feed.crime_feed_offset_gaps, crime_feed.CRIME_OFFSET_GAPS_SQL),
    (crime_feed.crime_message_replays, crime_feed.REPEATED_BODIES_SQL),
    (log_feed.log_feed_offset_gaps, log_feed.LOG_OFFSET_GAPS_SQL),
    (log_feed.log_partition_throughput, log_feed.PARTITION_HOURLY_THROUGHPUT_SQL),
    (crime_export.replay_crime_archive, crime_export.REPLAYED_LINES_SQL),
    (layouts.replay_crime_archive, crime_export.REPLAYED_LINES_SQL),
    (crime_feed.district_totals, crime_feed.DISTRICT_TOTALS_SQL),
    (crime_feed.crime_reject_reasons, crime_feed.REJECT_REASON_COUNTS_SQL),
    (crime_feed.crime_type_year_counts, crime_feed.TYPE_YEAR_COUNTS_SQL),
    (crime_feed.arrest_rate_by_district_type, crime_feed.ARREST_RATE_SQL),
    (crime_feed.crime_partition_daily_volume, crime_feed.PARTITION_DAILY_VOLUME_SQL),
]


def normal(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("crime_feed", "crime_export", "log_feed", "log_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_job_matches_plain_sql(spark, sf001, job, sql):
    got = sorted(tuple(normal(v) for v in r) for r in job(spark, sf001).collect())
    want = sorted(tuple(normal(v) for v in r) for r in duck(sf001, sql))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_incident_parse_matches_plain_sql_on_other_tables(spark, folder):
    import os

    from conftest import data_root

    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip("table folder absent")
    for job, sql in ((crime_feed.district_totals, crime_feed.DISTRICT_TOTALS_SQL),
                     (crime_feed.crime_reject_reasons, crime_feed.REJECT_REASON_COUNTS_SQL),
                     (crime_feed.crime_type_year_counts, crime_feed.TYPE_YEAR_COUNTS_SQL),
                     (crime_feed.arrest_rate_by_district_type, crime_feed.ARREST_RATE_SQL)):
        got = sorted(tuple(r) for r in job(spark, tables).collect())
        assert got == sorted(duck(tables, sql))
