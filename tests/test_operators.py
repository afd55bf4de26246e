"""Distributed operators checked against brute-force versions on small inputs."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F
from feedline.operators.gaps import offset_gaps
from feedline.operators.percentiles import approx_percentiles, exact_percentiles
from feedline.operators.topk import top_k_with_ties
from feedline.operators.versions import latest_versions


def nearest_rank(values, p):
    s = sorted(values)
    k = max(1, math.ceil(p / 100 * len(s)))
    return s[k - 1]


def test_exact_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(-50, 500))) for _ in range(3000)]
    rows += [("cold", float(rnd.randint(0, 5))) for _ in range(7)]
    rows += [("one", 3.5), ("tie", 1.0), ("tie", 1.0), ("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", [50, 90, 99, 100]).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for p in (50, 90, 99, 100):
            assert got[g][f"p{p}"] == nearest_rank(vals, p), (g, p)


def test_approx_percentiles_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.random() for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = approx_percentiles(df, "g", "v", [50, 95]).first()
    s = sorted(vals)
    for p in (50, 95):
        exact = max(1, math.ceil(p / 100 * len(s)))
        rank = s.index(r[f"p{p}"]) + 1
        assert abs(rank - exact) <= max(1, 0.01 * len(s))


def test_offset_gaps_match_brute_force(spark):
    rnd = random.Random(11)
    present = defaultdict(set)
    rows = []
    for part in range(4):
        for off in range(0, 400):
            if rnd.random() < 0.9 or off in (0, 399):
                present[part].add(off)
                rows.append((part, off))
                if rnd.random() < 0.05:
                    rows.append((part, off))
    rows.append((9, 5))
    present[9].add(5)
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df).collect())
    expected = []
    for part, offs in present.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                expected.append((part, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_slices_hold_without_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
        got = {r.g: (r.n, r.p50, r.p99) for r in exact_percentiles(df, "g", "v", [50, 99]).collect()}
        gaps = {(r.gap_start, r.gap_end) for r in offset_gaps(spark.range(0, 5000, 2).select(F.lit(1).alias("msg_partition"), F.col("id").alias("msg_offset"))).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = {g: [i * 7919 % 5003 for i in range(g, 5000, 2)] for g in (0, 1)}
    assert got == {g: (2500, nearest_rank(v, 50), nearest_rank(v, 99)) for g, v in values.items()}
    assert gaps == {(i, i) for i in range(1, 4998, 2)}


def test_top_k_with_ties_matches_brute_force(spark):
    counts = [("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", 5), ("f", 5), ("g", 1)]
    df = spark.createDataFrame(counts, "s string, n bigint")
    got = {r["s"]: r["rank"] for r in top_k_with_ties(df, "n", 3).collect()}
    expected = {s: 1 + sum(1 for _, m in counts if m > n) for s, n in counts}
    assert got == {s: r for s, r in expected.items() if r <= 3}


def test_latest_versions_pick_greatest_order(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, 1, 1, "d"), (1, None, 99, "e")]
    df = spark.createDataFrame(rows, "id int, u int, t int, v string")
    got = {r["id"]: r for r in latest_versions(df, "id", ["u", "t"], ["id", "u", "t", "v"], count_as="n").collect()}
    assert got[1]["v"] == "b" and got[1]["n"] == 4
    assert got[2]["v"] == "d" and got[2]["n"] == 1


def test_archive_lines_are_numbered_per_file(spark, scratch_dir):
    import bz2
    import gzip as gz

    from feedline.sources.archives import read_archive_lines

    # Made-up export files for the test; the bz2 one is large enough to split.
    small = ["ID,Case Number", "1,A", "", "2,B\r", "3,C"]
    big = [f"{i},CASE{i:07d},some text with, commas and more text to fill the block" for i in range(60000)]
    with gz.open(f"{scratch_dir}/a.csv.gz", "wt") as fh:
        fh.write("\n".join(small) + "\n")
    with bz2.open(f"{scratch_dir}/b.csv.bz2", "wt") as fh:
        fh.write("\n".join(big) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_archive_lines(spark, [f"{scratch_dir}/a.csv.gz", f"{scratch_dir}/b.csv.bz2"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    assert by_file["a.csv.gz"] == {1: "ID,Case Number", 2: "1,A", 3: "", 4: "2,B", 5: "3,C"}
    assert by_file["b.csv.bz2"] == {i + 1: line for i, line in enumerate(big)}


def test_text_sent_to_databases_has_no_nul(spark):
    from feedline.sinks.tables import without_nul

    df = spark.createDataFrame([("a\u0000b", 1, "\u0000")], "x string, n int, y string")
    assert without_nul(df).first() == ("ab", 1, "")
