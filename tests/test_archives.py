"""Export files that are corrected and loaded again. The incidents are made up for the tests."""

import bz2
import os

from pyspark.sql.types import StructType

from feedline.plans import layouts
from feedline.sinks.by_source import read_sources
from tests.test_history import incident

NOW = "2024-04-01 00:00:00"


def write_archive(path, lines, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with bz2.open(path, "wb") as file:
        file.write("".join(line + end for line in lines).encode())


def stored(spark, root, out):
    rows = layouts.refresh_crime_archives(spark, root, out, NOW).collect()
    assert {str(r.created_at) for r in rows} <= {NOW}
    return sorted((r.archive, r.line_no, r.id, r.failure) for r in rows)


def test_corrected_archives_replace_their_rows(spark, scratch_dir):
    root, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    one, two = incident(1), incident(2)
    write_archive(f"{root}/a/x.csv.bz2", ["ID,Case", one, "", two])
    write_archive(f"{root}/b/x.csv.bz2", [two, "bad"], end="\r\n")
    first = [("a/x.csv.bz2", 1, None, "ID,Case"), ("a/x.csv.bz2", 2, 1, None), ("a/x.csv.bz2", 3, None, ""), ("a/x.csv.bz2", 4, 2, None),
             ("b/x.csv.bz2", 1, 2, None), ("b/x.csv.bz2", 2, None, "bad")]
    assert stored(spark, root, out) == first == stored(spark, root, out)
    write_archive(f"{root}/a/x.csv.bz2", [one, one])  # no rejects are left
    write_archive(f"{root}/c/y z.csv.bz2", [])
    second = [("a/x.csv.bz2", 1, 1, None), ("a/x.csv.bz2", 2, 1, None), *first[4:]]
    assert stored(spark, root, out) == second == stored(spark, root, out)
    os.remove(f"{root}/b/x.csv.bz2")
    write_archive(f"{root}/c/y z.csv.bz2", [two])
    assert stored(spark, root, out) == [*second[:2], ("c/y z.csv.bz2", 1, 2, None)]


def test_a_corrected_export_file_leaves_no_old_rows(spark, scratch_dir):
    out = f"{scratch_dir}/out"

    def load(edition, lines):
        rows = [("x.csv", n, line) for n, line in enumerate(lines, 1)] + [("y.csv", 1, "bad")]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/{edition}/crime_export.parquet")
        crimes = layouts.crimes_archive_backfill(spark, f"{scratch_dir}/{edition}", NOW, out)
        failures = read_sources(spark, out, "failures", ["file_name"], StructType.fromDDL("file_name string, line_no long, failure string"))
        return sorted((r.file_name, r.id) for r in crimes.collect()), sorted((r.file_name, r.failure) for r in failures.collect())

    assert load("wrong", [incident(1), "bad"]) == ([("x.csv", 1)], [("x.csv", "bad"), ("y.csv", "bad")])
    assert load("right", [incident(2)]) == ([("x.csv", 2)], [("y.csv", "bad")])
