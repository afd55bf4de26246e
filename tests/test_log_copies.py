"""The word index and the pseudonymised copy, compared with plain Python."""

import collections
import hashlib
import re

import regex
from pyspark.sql import functions as F

from feedline.plans import log_feed, log_search
from feedline.plans.log_sharing import hide_people, logs_pseudonymised_copy

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_word_index_matches_a_plain_count(spark, sf0001, scratch_dir):
    index = log_search.log_search_index(spark, sf0001, out_dir=f"{scratch_dir}/index")
    want, lines = collections.Counter(), log_feed.accepted_logs(spark, sf0001).select("line", "source", "ingested").collect()
    for row in lines:
        hour = row.ingested.replace(minute=0, second=0, microsecond=0)
        want.update((word, row.source, hour) for word in set(regex.findall(r"[\p{L}\p{N}]+", (row.line or "").translate(LOWER))))
    got = index.collect()
    assert {(r.word, r.source, r.hour): r.messages for r in got} == want and len(got) == len(want)

    stored = spark.read.parquet(f"{scratch_dir}/index")
    words = ["error", "timeout"] if any(w == "timeout" for w, _, _ in want) else ["error"]
    hours = {(r.source, r.hour) for r in log_search.find_source_hours(stored, " ".join(words).upper()).collect()}
    assert hours == set.intersection(*[{k[1:] for k in want if k[0] == w} for w in words]) and hours
    assert log_search.find_source_hours(stored, "... !").count() == 0


def test_index_words_keep_accents_and_length(spark, scratch_dir):
    long_word = "x" * 10_000
    lines = ["É é e9 E9", f"{long_word}A-{long_word}a", "", None, "𝒳1 ١٢ a_b"]
    logs = spark.createDataFrame([(line, "s") for line in lines], "line string, source string").withColumn("ingested", F.lit("2024-01-01 05:59:59").cast("timestamp_ntz"))
    index = log_search.write_word_index(logs, f"{scratch_dir}/index")
    assert {(r.word, r.messages) for r in index.collect()} == {(w, 1) for w in ("É", "é", "e", "e9", f"{long_word}a", "𝒳1", "١٢", "a", "b")} - {("e", 1)}
    assert log_search.find_source_hours(index, f"{long_word}A").count() == 1


def code(kind, text, secret="example"):
    return f"{kind}-{hashlib.sha256((secret + text).encode()).hexdigest()[:16]}"


def hidden(line):
    """The copy's rule in plain Python."""
    def addresses(text):
        def one(match):
            run = match[0].strip(".")
            parts = run.split(".")
            good = len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) <= 255 for p in parts)
            return match[0].replace(run, code("ip", run)) if good else match[0]
        return re.sub("[0-9.]+", one, text)

    request = re.match(r'([^ ]+ [^ ]+ )([^ ]+)( \[[^\]]*\] "[A-Z]+ [^ "]+ [^ "]+" [0-9]{3} (?:[0-9]{1,15}|-)(?: .*)?)\Z', line, re.S)
    if request and request[2] != "-":
        return addresses(request[1]) + code("user", request[2]) + addresses(request[3])
    return addresses(line)


def test_people_are_hidden_by_the_rule(spark):
    # Made-up lines.
    rest = '[05/Jan/2024:00:00:00 +0000] "GET /a?ip=10.0.0.2 HTTP/1.1" 200 5'
    lines = [
        f"10.0.0.1 - eve {rest}", f"10.0.0.1 - - {rest}", f"10.0.0.1 - 10.0.0.9 {rest} by 10.0.0.9.", f"10.0.0.1 eve {rest}", f"h - Éve {rest}x",
        "..1.2.3.4... 1.2.3.4.5 256.1.1.1 1..2.3.4 001.02.3.255 1.2.3.0004 v1.2.3.4-5 1.2.3.4,1.2.3.4", "١.2.3.4 1.2.3.4\n5.6.7.8", "", "....", "no one",
        f"1.1.1.1 - eve {rest}\nnext 1.1.1.1",
    ]
    rows = spark.createDataFrame(list(enumerate([*lines, None])), "n int, line string").select("n", hide_people(F.col("line"), "example").alias("line"))
    assert {r.n: r.line for r in rows.collect()} == dict(enumerate([*map(hidden, lines), None]))


def test_the_copy_holds_every_message(spark, sf0001):
    before = {(r.msg_partition, r.msg_offset): r for r in log_feed.accepted_logs(spark, sf0001).select("msg_partition", "msg_offset", "source", "processed", "line").collect()}
    after = logs_pseudonymised_copy(spark, sf0001).collect()
    assert len(after) == len(before)
    changed = 0
    for row in after:
        old = before[row.msg_partition, row.msg_offset]
        assert (row.source, row.processed, row.line) == (old.source, old.processed, None if old.line is None else hidden(old.line))
        changed += row.line != old.line
    assert changed
