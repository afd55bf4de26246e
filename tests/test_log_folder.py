"""Real log folders: hidden files, files cut into ranges, and ids that go on."""

import os
import re
import subprocess
import sys

import pytest

from feedline.plans import layouts

FILES = {
    "a/x.log": b"one\r\ntwo\rthree\n\nlast \xe9",
    "a/.hidden": b"\n\r\n\r\r\n",
    "_b/y": b"a" * 50 + b"\r\n" + b"b",
    "empty": b"",
}


@pytest.fixture()
def folder(scratch_dir):
    for name, content in FILES.items():
        path = os.path.join(scratch_dir, "logs", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)
    return os.path.join(scratch_dir, "logs")


def lines_of(content):
    parts = re.split("\r\n|\r|\n", content.decode("latin-1"))
    return parts[:-1] if parts[-1] == "" else parts


def test_loads_of_folders_go_on_with_the_ids(spark, folder, scratch_dir):
    table, lines = f"{scratch_dir}/table", sum(len(lines_of(c)) for c in FILES.values())
    first = layouts.append_log_folder(spark, folder, table, "2024-01-01 00:00:00")
    assert {r.id for r in first.collect()} == set(range(1, lines + 1))
    assert {r.source for r in first.collect()} == {"/a/x.log", "/a/.hidden", "/_b/y"}

    def ids_after_next_load():
        return sorted(r.id for r in layouts.append_log_folder(spark, f"{folder}/a", table, "2024-01-01 00:00:00").collect())

    ids = ids_after_next_load()
    assert ids == ids_after_next_load() == list(range(1, len(ids) + 1)) and len(ids) > lines


def test_backfills_go_on_with_the_ids(spark, scratch_dir):
    def load(name, lines):
        rows = [("/x.log", bytearray(b"line\n" * lines))]
        spark.createDataFrame(rows, "path string, content binary").write.mode("overwrite").parquet(f"{scratch_dir}/{name}/log_files.parquet")
        table = layouts.logs_files_backfill(spark, f"{scratch_dir}/{name}", "2024-01-01 00:00:00", f"{scratch_dir}/table")
        return sorted(r.id for r in table.collect())

    assert load("one", 3) == [1, 2, 3]
    assert load("two", 2) == [1, 2, 3, 4, 5]
    assert load("two", 2) == [1, 2, 3, 4, 5]
