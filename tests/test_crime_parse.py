"""Field rules of incident lines, one hand-made case per rule."""

import datetime as dt

from pyspark.sql import functions as F

from feedline.operators import crimes as C

NOW = dt.datetime(2024, 2, 1, 0, 0, 0)

# Made-up incident line used as the base of every case.
BASE = [
    "1001", "AB100001", "01/05/2020 11:30:00 PM", "001XX N EXAMPLE ST", "0486", "BATTERY", "SIMPLE",
    "STREET", "false", "true", "0111", "001", "42", "32", "08B", "1176000", "1901000", "2020",
    "01/12/2020 03:45:10 PM", "41.88", "-87.63", '"(41.88, -87.63)"',
]


def line(**changes):
    fields = list(BASE)
    for name, value in changes.items():
        fields[C.CRIME_COLUMNS.index(name)] = value
    return ",".join(fields)


def parse(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n int, line string")
    out = C.parse_crime_lines(df, "line", F.lit(NOW).cast("timestamp_ntz"))
    return {r["n"]: r for r in out.collect()}


def test_base_line_is_accepted_with_typed_values(spark):
    r = parse(spark, [line()])[0]
    assert r["reject_reason"] is None
    assert r["id"] == 1001 and r["date"] == dt.datetime(2020, 1, 5, 23, 30)
    assert r["district"] == "001" and r["beat"] == "0111" and r["ward"] == 42
    assert r["location"] == "(41.88, -87.63)"
    assert r["arrest"] is False and r["domestic"] is True
    assert r["updated_on"] == dt.datetime(2020, 1, 12, 15, 45, 10)
    assert r["latitude"] == 41.88 and r["created_at"] == NOW


DEFAULT_CASES = [
        ({"ward": ""}, "ward", -1),
        ({"ward": "x"}, "ward", -1),
        ({"ward": "99999999999"}, "ward", -1),
        ({"x_coordinate": ""}, "x_coordinate", 0.0),
        ({"latitude": "north"}, "latitude", 0.0),
        ({"longitude": ""}, "longitude", 0.0),
        ({"location": ""}, "location", ""),
        ({"date": "2020-01-05"}, "date", NOW),
        ({"date": "01/05/2020 11:30:00 pm"}, "date", NOW),
        ({"date": "02/30/2020 01:00:00 AM"}, "date", NOW),
        ({"date": "01/05/2020 12:00:00 AM"}, "date", dt.datetime(2020, 1, 5, 0, 0)),
        ({"date": "01/05/2020 12:00:00 PM"}, "date", dt.datetime(2020, 1, 5, 12, 0)),
        ({"description": '"A, ""B"""'}, "description", 'A, "B"'),
        ({"block": " 001XX  N EXAMPLE ST "}, "block", " 001XX  N EXAMPLE ST "),
        ({"block": "001XX\u0000 N"}, "block", "001XX N"),
        ({"id": "10\u000001"}, "id", 1001),
        ({"arrest": "TRUE"}, "arrest", True),
        ({"domestic": "False"}, "domestic", False),
        ({"id": "+7"}, "id", 7),
        ({"id": "0042"}, "id", 42),
        ({"block": "SÃO BENTO �"}, "block", "SÃO BENTO �"),
]


def test_defaults_and_text_rules(spark):
    rows = parse(spark, [line(**changes) for changes, _, _ in DEFAULT_CASES])
    for i, (changes, field, expected) in enumerate(DEFAULT_CASES):
        assert rows[i]["reject_reason"] is None, changes
        assert rows[i][field] == expected, changes


def test_extra_fields_are_ignored_and_crlf_ends_the_record(spark):
    rows = parse(spark, [line() + ",EXTRA", line() + "\r\n", line() + "\nmore,text"])
    assert all(r["reject_reason"] is None for r in rows.values())
    assert rows[1]["location"] == "(41.88, -87.63)"


REJECT_CASES = [
        (None, "null_body"),
        ("1001,AB,\"unclosed", "not_csv"),
        (line()[:-1], "not_csv"),
        ('1001,AB"X,' + ",".join(BASE[2:]), "not_csv"),
        ("", "too_few_fields"),
        (",".join(BASE[:21]), "too_few_fields"),
        (",".join(BASE[:21]) + "\r\n," + BASE[21], "too_few_fields"),
        (",".join(["ID", "Case Number", "Date"] + ["x"] * 19), "bad_id"),
        (line(id=""), "bad_id"),
        (line(id="1.0"), "bad_id"),
        (line(id="2147483648"), "bad_id"),
        (line(id=" 1001"), "bad_id"),
        (line(arrest="yes"), "bad_arrest"),
        (line(arrest="1"), "bad_arrest"),
        (line(arrest=" true"), "bad_arrest"),
        (line(domestic="Y"), "bad_domestic"),
        (line(year="2O24"), "bad_year"),
        (line(updated_on="2024-02-11 10:00:00"), "bad_updated_on"),
        (line(updated_on="13/45/2024 10:00:00 AM"), "bad_updated_on"),
        (line(updated_on="01/12/2020 03:45:10 pm"), "bad_updated_on"),
        (line(updated_on="01/12/2020 00:45:10 AM"), "bad_updated_on"),
        (line(ward="40000"), "ward_range"),
        (line(ward="-32769"), "ward_range"),
]


def test_rejects_by_first_broken_rule(spark):
    rows = parse(spark, [text for text, _ in REJECT_CASES])
    for i, (text, reason) in enumerate(REJECT_CASES):
        assert rows[i]["reject_reason"] == reason, text
        assert rows[i]["id"] is None and rows[i]["district"] is None


def test_ward_edges_of_smallint_are_kept(spark):
    rows = parse(spark, [line(ward="32767"), line(ward="-32768")])
    assert rows[0]["ward"] == 32767 and rows[1]["ward"] == -32768


def test_equal_lines_stay_separate_rows(spark):
    rows = parse(spark, [line(), line()])
    assert len(rows) == 2 and all(r["reject_reason"] is None for r in rows.values())


def test_message_records_decode_bytes_and_keep_raw(spark):
    body = line(block="AB\xffCD").encode("latin-1")
    df = spark.createDataFrame(
        [(0, 1, dt.datetime(2024, 1, 3, 4, 5, 6), bytearray(body)), (0, 2, dt.datetime(2024, 1, 3), None)],
        "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary",
    )
    rows = {r["msg_offset"]: r for r in C.crime_message_records(df).collect()}
    assert rows[1]["accepted"] and rows[1]["block"] == "ABÿCD".replace("ÿ", "�")
    assert rows[1]["created_at"] == dt.datetime(2024, 1, 3, 4, 5, 6)
    assert not rows[2]["accepted"] and rows[2]["raw"] == "wat" and rows[2]["reject_reason"] == "null_body"
    letters = C.dead_letters(C.crime_message_records(df)).collect()
    assert [(r["failure"], r["created_at"]) for r in letters] == [("wat", dt.datetime(2024, 1, 3))]


def test_location_can_mirror_the_description(spark):
    df = spark.createDataFrame([(0, line())], "n int, line string")
    r = C.parse_crime_lines(df, "line", F.lit(NOW).cast("timestamp_ntz"), location_from="location_description").first()
    assert r["location"] == "STREET"


def test_strict_loads_stop_on_the_first_reject(spark):
    import pytest

    good = spark.createDataFrame([(0, line())], "n int, line string")
    bad = spark.createDataFrame([(0, line()), (1, line(id="x"))], "n int, line string")
    clock = F.lit(NOW).cast("timestamp_ntz")
    assert C.fail_on_rejects(C.parse_crime_lines(good, "line", clock)).count() == 1
    with pytest.raises(ValueError, match="bad_id"):
        C.fail_on_rejects(C.parse_crime_lines(bad, "line", clock))


def test_export_archive_file_is_parsed_line_by_line(spark, scratch_dir):
    import gzip as gz

    from feedline.plans.crime_export import archive_file_records

    header = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest," \
             "Domestic,Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year," \
             "Updated On,Latitude,Longitude,Location"
    # Made-up export file for the test: a header, two incidents, one bad line.
    with gz.open(f"{scratch_dir}/export.csv.gz", "wt") as fh:
        fh.write("\n".join([header, line(), line(id="2002"), line(arrest="maybe")]) + "\n")
    recs = archive_file_records(spark, f"{scratch_dir}/export.csv.gz", now=NOW)
    got = sorted((r["line_no"], r["reject_reason"], r["id"]) for r in recs.collect())
    assert got == [(1, "bad_id", None), (2, None, 1001), (3, None, 2002), (4, "bad_arrest", None)]
