"""Jobs over time and whole events, compared with plain Python over small feeds."""

import datetime as dt
import gzip
import itertools
import json
import math

import pytest

from feedline.operators.ordered import with_previous
from feedline.plans import crime_feed, crime_history, log_feed

FEED = "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary"
NIGHT = dt.datetime(2024, 1, 5)


def incident(id_, *, date="01/01/2024 01:00:00 AM", kind="THEFT", x="100", y="100", updated="01/02/2024 01:00:00 AM", arrest="false", case="C1", district="001"):
    """One made-up export line."""
    return f"{id_},{case},{date},B,0820,{kind},D,L,{arrest},false,0111,{district},1,1,06,{x},{y},2024,{updated},41.5,-87.5,P"


def crime_feed_of(spark, folder, lines):
    rows = [(0, i, NIGHT + dt.timedelta(seconds=i), bytearray(text.encode())) for i, text in enumerate(lines)]
    spark.createDataFrame(rows + rows[:1], FEED).write.parquet(f"{folder}/crime_feed.parquet")
    return folder


def test_previous_rows_match_brute_force_with_one_large_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", (i * 37) % 1000) for i in range(1000)] + [(None, 1), (None, 2)]
    got = with_previous(spark.createDataFrame(rows, "g string, v int"), "g", ["v"], ["v"]).collect()
    want = set()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r[0] or "", r[1])), key=lambda r: r[0]):
        before = None
        for place, (g, v) in enumerate(group, 1):
            want.add((g, v, place, before))
            before = v
    assert {(r.g, r.v, r.place, r.previous.v if r.previous else None) for r in got} == want and len(got) == len(rows)


def test_revisions_name_the_columns_they_changed(spark, scratch_dir):
    lines = [
        incident(1, updated="01/03/2024 01:00:00 AM", arrest="true"), incident(1), incident(1),
        incident(2, date="bad"), incident(2, date="bad", case="c1"), incident(3),
    ]
    rows = crime_history.crime_revision_history(spark, crime_feed_of(spark, scratch_dir, lines)).collect()
    assert {(r.id, r.revision): (r.msg_offset, r.changed) for r in rows} == {
        (1, 1): (1, []), (1, 2): (2, []), (1, 3): (0, ["arrest", "updated_on"]), (2, 1): (3, []), (2, 2): (4, ["case_number"]), (3, 1): (5, []),
    }


def test_near_repeats_match_brute_force(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1)
    lines = []
    for i in range(150):
        date = start + dt.timedelta(days=i * 7 % 40, hours=i % 2)
        lines.append(incident(i, date=date.strftime("%m/%d/%Y %I:%M:%S %p"), kind="AB"[i % 2], x=str(1 + i * 311 % 3000), y=str(500 * (i % 3))))
    lines += [incident(200 + i, x="-1e300", date=f"01/{15 * i + 1:02d}/2024 12:00:00 AM") for i in range(2)]
    lines += [incident(300, date="bad"), incident(301, x="5", y="5", date="01/01/2023 01:00:00 AM"), incident(302, x="5", y="1005", date="01/15/2023 01:00:00 AM")]
    tables = crime_feed_of(spark, scratch_dir, lines)
    got = {r.id: (r.forerunners, r.last_forerunner) for r in crime_history.crime_near_repeats(spark, tables).collect()}
    rows = [r for r in crime_feed.current_versions(spark, tables, extra=["date_defaulted"]).collect() if not r.date_defaulted and r.x_coordinate and r.y_coordinate]
    want = {}
    for a in rows:
        before = [b.date for b in rows if b.primary_type == a.primary_type and dt.timedelta(0) < a.date - b.date <= dt.timedelta(days=14)
                  and math.hypot(a.x_coordinate - b.x_coordinate, a.y_coordinate - b.y_coordinate) <= 1000]
        if before:
            want[a.id] = (len(before), max(before))
    assert got == want and len(got) > 50 and got[302][0] == 1


def test_crowded_places_give_the_same_near_repeats(spark, scratch_dir):
    """Made-up incidents at five places; from one that is compared singly to all of them as crowds."""
    start = dt.datetime(2024, 1, 1)
    spots = [(100 + 600 * (i % 5 if i % 3 else 0), start + dt.timedelta(hours=i * i * 7 % 960)) for i in range(120)]
    lines = [incident(i, date=date.strftime("%m/%d/%Y %I:%M:%S %p"), x=str(x)) for i, (x, date) in enumerate(spots)]
    tables = crime_feed_of(spark, scratch_dir, lines)
    want = {}
    for i, (x, date) in enumerate(spots):
        before = [d for q, d in spots if abs(x - q) <= 1000 and dt.timedelta(0) < date - d <= dt.timedelta(days=14)]
        if before:
            want[i] = (len(before), max(before))
    for crowd in (0, 5, 1000):
        rows = crime_history.crime_near_repeats(spark, tables, crowd=crowd).collect()
        assert {r.id: (r.forerunners, r.last_forerunner) for r in rows} == want and len(rows) == len(want) > 50


def test_years_are_compared_over_archive_and_feed(spark, scratch_dir):
    archive = [incident(1, date="01/09/2023 01:00:00 AM"), incident(2, date="02/09/2023 01:00:00 AM"), incident(3, date="01/01/2023 01:00:00 AM"), "header"]
    spark.createDataFrame([("f.csv", i, text) for i, text in enumerate(archive, 1)], "file_name string, line_no bigint, line string").write.parquet(f"{scratch_dir}/crime_export.parquet")
    crime_feed_of(spark, scratch_dir, [incident(3, date="01/31/2024 01:00:00 AM"), incident(4), incident(5, date="bad")])
    rows = crime_history.crime_year_over_year(spark, scratch_dir).collect()
    assert {(r.month.isoformat(), r.crimes, r.year_before, r.change) for r in rows} == {
        ("2023-01-01", 1, 0, None), ("2023-02-01", 1, 0, None), ("2024-01-01", 2, 1, 1.0),
    }


def log_feed_of(spark, folder, logs):
    """``logs``: (source, seconds after midnight, line, key); made up for the test."""
    rows = []
    for i, (source, second, line, key) in enumerate(logs):
        packed = [b - 256 if b > 127 else b for b in gzip.compress(line.encode())]
        time = (NIGHT + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        body = json.dumps({"key": key, "logEntry": packed, "timeIngested": time, "source": source})
        rows.append((0, i, NIGHT + dt.timedelta(days=1, seconds=i), bytearray(body.encode())))
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/log_feed.parquet")
    return folder


def test_silences_are_long_gaps_and_ongoing_ones(spark, scratch_dir):
    logs = [("a", s, "x", f"a{s}") for s in (0, 1, 2, 3, 13, 24)] + [("b", s, "x", f"b{s}") for s in (0, 10, 100)] + [("c", 0, "x", "c")]
    rows = log_feed.log_source_silences(spark, log_feed_of(spark, scratch_dir, logs)).collect()
    found = {(r.source, (r.silent_from - NIGHT).seconds, (r.silent_to - NIGHT).seconds, r.gap_ms, r.usual_gap_ms, r.ongoing) for r in rows}
    assert found == {("a", 13, 24, 11_000, 1000, False), ("a", 24, 100, 76_000, 1000, True)}


def test_requests_are_counted_once_per_endpoint(spark, scratch_dir):
    def request(path, status, size, rest=""):
        return f'10.0.0.1 - - [05/Jan/2024:00:00:00 +0000] "GET {path} HTTP/1.1" {status} {size}{rest}'

    lines = [("k1", request("/u/12/a?x=1", 200, 5)), ("k1", request("/u/12/a?x=1", 200, 5)), ("k2", request("/u/7/a", 503, "-", ' "agent"')),
             ("k3", request("/u/7b/4", 404, 1)), ("k4", request("/u/1/a", 200, "5x")), ("k5", "INFO started")]
    rows = log_feed.endpoint_traffic_hourly(spark, log_feed_of(spark, scratch_dir, [("s", 1, line, key) for key, line in lines])).collect()
    assert {(r.endpoint, r.requests, r.client_errors, r.server_errors, r.bytes_sent, r.error_rate) for r in rows} == {
        ("/u/{id}/a", 2, 0, 1, 5, 0.5), ("/u/7b/{id}", 1, 1, 0, 1, 0.0),
    }
