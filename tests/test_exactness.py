"""Edge cases of the parsers and sinks; all input rows are made up."""

from pyspark.sql import functions as F

from feedline.operators import crimes, logs
from feedline.plans import crime_feed, layouts

GOOD = ["1", "HX1", "01/02/2020 01:02:03 PM", "B", "0110", "THEFT", "D", "STREET", "true", "false", "0111", "001", "5", "7", "06",
        "1", "2", "2020", "01/03/2020 01:02:03 PM", "41.5", "-87.5", "L"]


def line(**changes):
    fields = list(GOOD)
    for place, value in changes.items():
        fields[int(place[1:])] = value
    return ",".join(fields)


def test_crime_fields_are_matched_in_full(spark):
    lines = {
        "good": line(), "bad_id": line(f0='"1\n"'), "bad_year": line(f17='"2020\n"'), "bad_updated_on": line(f18='"01/03/2020 01:02:03 PM\n"'),
    }
    rows = spark.createDataFrame([(k, v) for k, v in lines.items()], "name string, line string")
    got = {r.name: r.reject_reason for r in crimes.parse_crime_lines(rows).collect()}
    assert got == {k: None if k == "good" else k for k in lines}
    odd = spark.createDataFrame([(line(f18="01/03/0000 01:02:03 PM"),), (line(f19="NaN", f20="Infinity"),)], "line string")
    first, second = crimes.parse_crime_lines(odd).select("reject_reason", "latitude", "longitude").collect()
    assert first.reject_reason == "bad_updated_on"
    assert tuple(second) == (None, 0.0, 0.0)


def test_an_envelope_is_one_json_object(spark):
    body = '{"key":"k","logEntry":[1],"timeIngested":"2024-01-02T03:04:05.678Z","source":"/s"}'
    bodies = [body, body + " x", body + "," + body, body + body, body[:-1] + ',"x":1,"x":2}']
    rows = spark.createDataFrame([(b.encode(),) for b in bodies], "value binary")
    got = [r.reject_reason for r in logs.parse_log_envelopes(rows).collect()]
    assert got == [None, "not_json", "not_json", "not_json", None]


def feed(spark, folder, bodies, first):
    rows = spark.createDataFrame([(first + i, 0, b.encode()) for i, b in enumerate(bodies)], "msg_offset long, msg_partition int, value binary")
    rows.withColumn("msg_ts", F.timestamp_seconds(F.lit(1_700_000_000))).write.parquet(f"{folder}/crime_feed.parquet")


def test_loads_append_and_rejects_alone_can_be_read(spark, scratch_dir):
    feed(spark, f"{scratch_dir}/a", ["bad one"], 1)
    feed(spark, f"{scratch_dir}/b", ["bad two"], 2)
    out = f"{scratch_dir}/failures"
    for source in ("a", "b", "b"):
        stored = layouts.crime_dead_letters(spark, f"{scratch_dir}/{source}", out)
    assert sorted(r.failure for r in stored.collect()) == ["bad one", "bad two"]
    assert layouts.crimes_latest_version(spark, f"{scratch_dir}/a", f"{scratch_dir}/latest").count() == 0
    chunks = layouts.crimes_time_partitioned(spark, f"{scratch_dir}/a", f"{scratch_dir}/chunks")
    assert chunks.count() == 0 and dict(chunks.dtypes)["chunk"] == "timestamp_ntz"


def test_csv_export_keeps_blanks_and_line_ends(spark, scratch_dir):
    feed(spark, f"{scratch_dir}/c", [line(f11=" 001 "), line(f0="2", f11='"0\n1"')], 1)
    back = layouts.district_totals_csv_export(spark, f"{scratch_dir}/c", f"{scratch_dir}/csv").collect()
    want = crime_feed.district_totals(spark, f"{scratch_dir}/c").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, want)) and len(back) == 2
