"""Series of incidents, compared with brute force over small feeds."""

import datetime as dt
import math
import random

import pytest

from feedline.operators.components import components
from feedline.plans import crime_feed
from feedline.plans.crime_series import crime_series, link_series

DAY = 86_400_000_000


def brute_force(rows, max_feet, max_days):
    """``rows``: id, type, x, y, microseconds.  Series id, size, first and last time by incident."""
    series = {r[0]: r[0] for r in rows}

    def root(i):
        while series[i] != i:
            i = series[i]
        return i

    for a in rows:
        for b in rows:
            if a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= max_feet**2 and abs(a[4] - b[4]) <= max_days * DAY:
                low, high = sorted((root(a[0]), root(b[0])))
                series[high] = low
    groups = {}
    for r in rows:
        groups.setdefault(root(r[0]), []).append(r)
    return {r[0]: (low, len(g), min(m[4] for m in g), max(m[4] for m in g)) for low, g in groups.items() if len(g) > 1 for r in g}


def linked(spark, rows, max_feet, max_days):
    found = link_series(spark.createDataFrame(rows, "id int, primary_type string, x double, y double, at long"), max_feet, max_days).collect()
    epoch = dt.datetime(1970, 1, 1)
    micros = dt.timedelta(microseconds=1)
    got = {r.id: (r.series_id, r.incidents, (r.first_date - epoch) // micros, (r.last_date - epoch) // micros) for r in found}
    assert len(got) == len(found)
    return got


@pytest.mark.parametrize(("max_feet", "max_days", "seed"), [(1000.0, 14, 1), (100.0, 1, 2), (0.0, 3, 3), (1000.0, 0, 4)])
def test_series_match_brute_force(spark, max_feet, max_days, seed):
    rng = random.Random(seed)
    step = max_feet or 500.0
    rows = []
    for i in range(260):
        x, y = (rng.choice([0.5, 1, 1.3, 2, 3.7, -2, -1.5]) * step * rng.choice([1, 2, 5]) for _ in range(2))
        rows.append((i * 3 + 1, rng.choice("AAB"), x, y, (rng.randrange(-60, 60) * DAY // 2 if max_days else rng.randrange(-2, 3) * DAY) + rng.choice([0, 0, 1])))
    # Links at the exact limits, just beyond them, and places off any map.
    rows += [(1000, "C", 1.0, 1.0, 0), (1001, "C", 1.0 + max_feet, 1.0, max_days * DAY), (1002, "C", 1.0 + max_feet, 1.0, 2 * max_days * DAY + 1)]
    rows += [(1003, "D", -1e300, 1.0, 0), (1004, "D", -1e300, 1.0, 0), (1005, "D", -2e300, 1.0, 0)]
    got = linked(spark, rows, max_feet, max_days)
    assert got == brute_force([r for r in rows if r[1] != "D"], max_feet, max_days) | {i: (1003, 2, 0, 0) for i in (1003, 1004)}
    assert len(got) > 10


def test_a_long_chain_through_a_crowded_place_is_one_series(spark):
    chain = [(i + 10, "A", 900.0 * i, 50.0, i * 13 * DAY) for i in range(60)]
    crowd = [(i + 1000, "A", 900.0 * 30, 50.0, 30 * 13 * DAY + i % 7) for i in range(3000)]
    got = linked(spark, chain + crowd, 1000.0, 14)
    assert set(got.values()) == {(10, 3060, 0, 59 * 13 * DAY)} and len(got) == 3060
    assert linked(spark, chain[:1], 1000.0, 14) == {} == linked(spark, [], 1000.0, 14)


def test_series_of_the_feed(spark, sf0001):
    rows = [r for r in crime_feed.current_versions(spark, sf0001, extra=["date_defaulted"]).collect()
            if not r.date_defaulted and r.x_coordinate and r.y_coordinate and math.isfinite(r.x_coordinate) and math.isfinite(r.y_coordinate)]
    micros = dt.timedelta(microseconds=1)
    want = brute_force([(r.id, r.primary_type, r.x_coordinate, r.y_coordinate, (r.date - dt.datetime(1970, 1, 1)) // micros) for r in rows], 5000.0, 60)
    got = crime_series(spark, sf0001, max_feet=5000.0, max_days=60).collect()
    assert {r.id: (r.series_id, r.incidents) for r in got} == {i: w[:2] for i, w in want.items()}


def test_components_of_a_path_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 62), (62, 61)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(i, 1) for i in range(2, 41)} | {(61, 60), (62, 60)}
