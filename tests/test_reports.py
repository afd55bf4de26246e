"""Reports over small made-up feeds, at the exact limits of their rules."""

import datetime as dt

from feedline.plans import crime_feed, log_feed
from test_history import crime_feed_of, incident, log_feed_of


def test_incident_reports(spark, scratch_dir):
    on_limit = "12/06/2023 12:00:00 AM"  # 30 days before the first message
    tables = crime_feed_of(spark, scratch_dir, [
        incident(1, date=on_limit), incident(1, date=on_limit, case="c1", updated="01/03/2024 01:00:00 AM", arrest="true"),
        incident(2, kind="FRAUD", district="002"), incident(3, x="0", y="0"), "no incident",
    ])

    def rows(job, *columns):
        return sorted(tuple(r) for r in job(spark, tables).select(*columns).collect())

    assert rows(crime_feed.crime_late_records, "msg_offset", "lag_days") == [(1, 30)]
    assert rows(crime_feed.case_number_conflicts, "id", "case_numbers", "messages") == [(1, ["C1", "c1"], 2)]
    assert rows(crime_feed.iucr_type_conflicts, "iucr", "pairs", "messages") == [("0820", ["FRAUD|06", "THEFT|06"], 4)]
    assert rows(crime_feed.beat_district_mismatches, "id", "district") == [(2, "002")]
    assert rows(crime_feed.crime_arrest_updates, "id", "revisions") == [(1, 2)]
    assert rows(crime_feed.district_monthly_counts, "district", "month", "crimes") == [
        ("001", dt.date(2023, 12, 1), 1), ("001", dt.date(2024, 1, 1), 1), ("002", dt.date(2024, 1, 1), 1),
    ]
    assert rows(crime_feed.crime_hotspot_grid, "lat_cell", "lon_cell", "crimes", "arrests") == [(4150, -8750, 3, 1)]
    assert rows(crime_feed.crime_location_defaults, "district", "crimes", "no_coordinates", "no_ward") == [("001", 2, 0, 0), ("002", 1, 0, 0)]
    assert rows(crime_feed.distinct_cases_approx, "district", "cases") == [("001", 2), ("002", 1)]


def test_log_reports(spark, scratch_dir):
    an_hour_before = 86_400 - 3600
    logs = [("a", an_hour_before, "x" * 256, "k1"), ("a", an_hour_before, "y" * 257, "k2"), ("b", 90_000, "z", "k3"), ("b", 90_000, "z", "k3")]
    logs += [("c", 90_000 + i, "ERROR x", f"c{i}") for i in range(20)] + [("d", 90_000 + i, "an error x", f"d{i}") for i in range(19)]
    tables = log_feed_of(spark, scratch_dir, logs)

    def rows(job, *columns):
        return sorted(tuple(r) for r in job(spark, tables).select(*columns).collect())

    assert rows(log_feed.late_log_messages, "msg_offset", "lag_seconds") == [(1, 3601)]
    assert rows(log_feed.truncated_log_lines, "source", "long_lines", "messages", "max_bytes_seen") == [("a", 1, 2, 257)]
    assert rows(log_feed.error_bursts_by_source, "source", "errors", "lines") == [("c", 20, 20)]
    assert rows(log_feed.resent_log_envelopes, "envelope_key", "copies") == [("k3", 2)]
    assert rows(log_feed.log_volume_by_source, "source", "messages", "text_bytes")[:2] == [("a", 2, 513), ("b", 2, 2)]
    assert rows(log_feed.corrupt_payload_report, "source", "ok", "corrupt", "empty")[0] == ("a", 2, 0, 0)
