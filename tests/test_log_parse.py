"""Envelope rules, payload unpacking and byte profiles, with hand-made messages."""

import datetime as dt
import gzip
import json
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from feedline.functions.bytes_profile import RUN_ROWS, all_byte_counts, profile_batch, profile_runs
from feedline.functions.gzip_codec import gunzip_text, pack_text, unpack_payload
from feedline.operators import logs as L

# gzip of b"hello" with a zero mtime and best compression, as signed bytes.
HELLO = [31, -117, 8, 0, 0, 0, 0, 0, 2, -1, -53, 72, -51, -55, -55, 7, 0, -122, -90, 16, 54, 5, 0, 0, 0]
TS = "2024-01-01T00:00:07.179Z"
KEY = "00000000-0000-4000-8000-000000000001"  # made up for the test


def signed(data: bytes) -> list[int]:
    return [b - 256 if b > 127 else b for b in data]


def envelope(payload, *, ts=TS, source="/var/log/app/a.log", key=KEY, **extra) -> bytes:
    doc = {"key": key, "logEntry": payload, "timeIngested": ts, "source": source, **extra}
    return json.dumps(doc).encode()


def records(spark, bodies, max_bytes=1 << 20):
    rows = [(0, i, dt.datetime(2024, 1, 2), None if b is None else bytearray(b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary")
    return {r["msg_offset"]: r for r in L.log_message_records(df, max_bytes).collect()}


def test_hello_envelope(spark):
    r = records(spark, [envelope(HELLO)])[0]
    assert r["accepted"] and r["line"] == "hello" and r["length"] == 25
    assert r["character_map"] == {str(k): v for k, v in Counter(HELLO).items()}
    assert r["character_map"]["0"] == 9 and r["character_map"]["-55"] == 2 and len(r["character_map"]) == 16
    assert r["ingested"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert r["processed"] == dt.datetime(2024, 1, 2) and r["payload_status"] == "ok"
    assert r["envelope_key"] == KEY and r["source"] == "/var/log/app/a.log"


def test_payload_cases(spark):
    long_a = "a" * 255 + "é"
    bodies = [
        envelope(signed(gzip.compress(b"x" * 256))),
        envelope(signed(gzip.compress(b"y" * 300))),
        envelope(signed(gzip.compress(long_a.encode()))),
        envelope([1, 2, 2]),
        envelope([]),
        envelope(signed(gzip.compress(b""))),
        envelope(HELLO, extra_member={"a": 1}),
        envelope(signed(gzip.compress(b"hello"))[:-4]),
        envelope(signed(gzip.compress(b"hi") + gzip.compress(b"there"))),
    ]
    full = records(spark, bodies)
    assert full[0]["line"] == "x" * 256 and not full[0]["truncated"]
    assert full[1]["line"] == "y" * 300 and not full[1]["truncated"]
    assert full[2]["line"] == long_a
    assert full[3]["line"] == "" and full[3]["length"] == 3 and full[3]["character_map"] == {"1": 1, "2": 2}
    assert full[3]["payload_status"] == "corrupt" and full[3]["accepted"]
    assert full[4]["line"] == "" and full[4]["length"] == 0 and full[4]["character_map"] == {}
    assert full[4]["payload_status"] == "empty"
    assert full[5]["line"] == "" and full[5]["length"] > 0 and full[5]["payload_status"] == "ok"
    assert full[6]["accepted"] and full[6]["line"] == "hello"
    assert full[7]["payload_status"] == "corrupt" and full[7]["line"] == ""
    assert full[8]["payload_status"] == "corrupt"
    cut = records(spark, bodies, max_bytes=256)
    assert cut[0]["line"] == "x" * 256 and not cut[0]["truncated"]
    assert cut[1]["line"] == "y" * 256 and cut[1]["truncated"]
    assert cut[2]["line"] == "a" * 255 + "�" and cut[2]["truncated"]


def test_reject_reasons(spark):
    pretty = json.dumps({"key": KEY, "logEntry": HELLO, "timeIngested": TS, "source": "/a"}, indent=2).encode()
    cases = [
        (None, "null_body"),
        (b"", "not_json"),
        (b"{}", "missing_field"),
        (b'{"key": "k", "logEntry": [1,2', "not_json"),
        (b"[1, 2]", "not_json"),
        (b"not json at all", "not_json"),
        (envelope(HELLO, source=None), "missing_field"),
        (json.dumps({"logEntry": HELLO, "timeIngested": TS}).encode(), "missing_field"),
        (envelope(HELLO, source=17), "missing_field"),
        (envelope("H4sIAAAAAAAA/8tIzcnJBwCGphA2BQAAAA=="), "bad_payload"),
        (envelope([1, 200]), "bad_payload"),
        (envelope([1, None]), "bad_payload"),
        (envelope(HELLO, ts=1704067207179), "bad_time"),
        (envelope(HELLO, ts="2024-01-01 00:00:07"), "bad_time"),
        (envelope(HELLO, ts="2024-02-30T00:00:07.179Z"), "bad_time"),
        (pretty, None),
        (envelope(HELLO, key=None), None),
    ]
    got = records(spark, [b for b, _ in cases])
    for i, (body, reason) in enumerate(cases):
        r = got[i]
        assert (r["accepted"], r["line"] if reason else "ok") == (reason is None, None if reason else "ok"), body
    rej = L.rejected(
        L.log_message_records(
            spark.createDataFrame(
                [(0, i, dt.datetime(2024, 1, 2), None if b is None else bytearray(b)) for i, (b, _) in enumerate(cases)],
                "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary",
            )
        )
    ).select("msg_offset", "reject_reason", "body").collect()
    reasons = {r["msg_offset"]: (r["reject_reason"], r["body"]) for r in rej}
    for i, (body, reason) in enumerate(cases):
        if reason is None:
            assert i not in reasons
        else:
            assert reasons[i][0] == reason, body
    assert reasons[0][1] == "wat" and reasons[1][1] == ""
    assert got[16]["envelope_key"] is None


def test_gunzip_helper_edges():
    assert gunzip_text(b"") == ("", "empty", False)
    assert gunzip_text(b"\x01\x02\x02") == ("", "corrupt", False)
    assert gunzip_text(gzip.compress(b"abc")) == ("abc", "ok", False)
    assert gunzip_text(gzip.compress(b"abcd"), 2) == ("ab", "ok", True)
    assert gunzip_text(gzip.compress("é".encode()), 1) == ("�", "ok", True)
    assert gunzip_text(gzip.compress(b"abc") + b"junk")[1] == "corrupt"
    assert gunzip_text(gzip.compress(b"abc")[:-3])[1] == "corrupt"


def test_log_rows_store_profile_as_json(spark):
    df = spark.createDataFrame(
        [(0, 0, dt.datetime(2024, 1, 2), bytearray(envelope([1, 2, 2])))],
        "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary",
    )
    row = L.log_rows(L.log_message_records(df)).first()
    assert json.loads(row["character_map"]) == {"1": 1, "2": 2}
    assert row["line"] == "" and row["length"] == 3


def test_small_payloads_that_unpack_to_gigabytes(spark):
    # A compressed line of 1 MiB takes about 1 KB, so a single input batch holds all of them.
    line = spark.range(1).select(pack_text(F.repeat(F.lit("a"), 1 << 20)).alias("payload"))
    payloads = line.select(F.explode(F.array_repeat("payload", 2100)).alias("payload"))
    got = payloads.select(unpack_payload(F.col("payload")).alias("u")).agg(F.count("*"), F.sum(F.length("u.line")), F.count_if("u.truncated"))
    assert tuple(got.first()) == (2100, 2100 << 20, 0)


def test_profiles_are_handed_back_in_short_runs():
    payloads = pa.array([[i % 5, 1] for i in range(2 * RUN_ROWS + 1)], pa.list_(pa.int8()))
    parts = list(profile_runs(payloads))
    assert [len(part) for part in parts] == [RUN_ROWS, RUN_ROWS, 1]
    assert pa.concat_arrays(parts).to_pylist() == profile_batch(payloads).to_pylist()


def test_profiles_of_many_rows_take_little_memory():
    rows = [None if i % 7 == 0 else [(i * j) % 256 - 128 for j in range(i % 90)] for i in range(12_000)]
    payloads = pa.array([[5], *rows, []], pa.list_(pa.int8())).slice(1, len(rows))
    tracemalloc.start()
    got = profile_batch(payloads)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [None if m is None else dict(m) for m in got.to_pylist()] == [None if r is None else {str(k): n for k, n in Counter(r).items()} for r in rows]
    assert peak < 10 << 20
    assert profile_batch(payloads.slice(0, 0)).to_pylist() == []


def test_all_byte_counts(spark):
    rows = [({"-128": 2, "0": 1, "127": 3},), ({},), (None,)]
    got = spark.createDataFrame(rows, "profile map<string,int>").select(all_byte_counts(F.col("profile"))).collect()
    assert [r[0] for r in got] == [[2, *[0] * 127, 1, *[0] * 126, 3], [0] * 256, [0] * 256]
