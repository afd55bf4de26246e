"""Corpus operators against brute force, over small rows made up for these tests."""

import collections
import gzip
import hashlib
import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm import decontamination, exact_duplicates, jobs, line_runs, near_duplicates, packing, quality, repeated_spans, secret_scan, token_files, tokens, warc
from feedline.llm.tokens import WordEncoder, read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, id long"  # extra columns with names that operators use


def made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = say(40), say(150).split()
    texts = [None, "", "", " \n\t ", "one", "One", "a\n\n b ", f"{say(30)}  {passage}\n{say(9)}", f"{say(5)} {passage}", passage, "x " * 300, say(30000)]
    for _ in range(12):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    return texts + [f"Shared Line \n{say(12)}\n shared line" for _ in range(11)] + [texts[8]] * 5


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 7) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_duplicates(docs, nothing):
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[lower(t)].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_duplicates.exact_duplicate_groups(docs, keep="largest").collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(g) for g in groups.values())
    assert exact_duplicates.exact_duplicate_groups(nothing).count() == 0


def test_repeated_rows_keep_one(spark):
    twice = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (None, None)], "doc_id long, text string")
    got = exact_duplicates.exact_duplicate_groups(twice).collect()
    assert sorted((str(r.keep_id), r.group_size, r.kept) for r in got) == [("1", 3, False), ("1", 3, False), ("1", 3, True), ("None", 1, True)]


def test_common_lines(docs):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    seen = collections.Counter(k for t in TEXTS for k in {key(x) for x in (t or "").split("\n")})
    got = {r.doc_id: r for r in line_runs.drop_common_lines([docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")]).collect()}
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_runs_are_compacted(spark, docs):
    runs = line_runs.LineRuns(spark, fan_in=2, min_docs=3)
    for _ in range(3):
        runs.add(docs.where("doc_id < 7"))
    assert [len(level) for level in runs.levels] == [1, 1]
    # Two texts hold "one", so it is settled once the first two runs are merged.
    assert [sorted(r.docs for r in level[0].collect()) for level in runs.levels] == [[1, 1], [2, 2, 4]]
    assert runs.common().count() == 3


def test_settled_lines_are_not_stored_again(spark):
    runs = line_runs.LineRuns(spark, min_docs=1)
    for lines in ("a\nb", "b\nc", "A \nc", None):
        runs.add(spark.createDataFrame([(lines,)], "text string"))
    assert [r.docs for r in runs.levels[1][0].collect()] == [1, 1, 1]


def test_near_duplicates(docs, nothing):
    sets = []
    for t in TEXTS:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links, root = collections.Counter(), list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (root[i], links[i]) for i in range(len(sets))}
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_pairs_at_the_threshold_share_a_prefix(spark):
    rng = random.Random(12)
    rows, similar = [], 0
    for pair in range(300):  # texts of 200 words that differ in a few places
        text = [f"w{rng.randrange(5000)}" for _ in range(200)]
        near = list(text)
        for at in rng.sample(range(5, 195), 4):
            near[at] = "changed"
        a, b = ({tuple(w[k : k + 5]) for k in range(196)} for w in (text, near))
        similar += len(a & b) / len(a | b) >= 0.8
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(near))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).where("n_links > 0").count()
    assert similar > 200 and 0.99 * similar <= found / 2 <= similar
    depths = [near_duplicates.path_length(recall=r) for r in (0.5, 0.9, 0.995, 0.99999)]
    assert depths == sorted(depths, reverse=True) and len(set(depths)) > 2


def test_repeated_spans(docs):
    seen, want = set(), {}
    for i, t in enumerate(TEXTS):
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - 19):
            span = tuple(w[k : k + 20])
            gone |= set(range(k, k + 20)) if span in seen else set()
            seen.add(span)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_spans.remove_repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_benchmark_passages(spark, docs):
    item = TEXTS[9].replace(" ", ", ", 5).upper()
    edited = TEXTS[9][:50] + "zz" + TEXTS[9][53:]
    benchmark = spark.createDataFrame([(1, item), (2, edited), (3, None), (4, "short")], "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    holders = {i for i, t in enumerate(TEXTS) if TEXTS[9] in (t or "")}
    assert {r.doc_id for r in got if r.item_id == 2} == holders
    assert {r.doc_id for r in got} == holders
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(TEXTS))) - holders


def test_a_table_in_one_file_arrives_in_batches(spark, docs, tmp_path, monkeypatch):
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    added, add = [], line_runs.LineRuns.add
    monkeypatch.setattr(line_runs.LineRuns, "add", lambda self, batch, **how: (added.append(batch.count()), add(self, batch, **how)))
    got = jobs.common_line_removal(spark, str(tmp_path))
    assert len(added) == 4 and all(added) and sum(added) == len(TEXTS)
    whole = line_runs.drop_common_lines([docs], min_docs=10)
    assert {(r.doc_id, r.n_lines, r.n_dropped) for r in got.collect()} == {(r.doc_id, r.n_lines, r.n_dropped) for r in whole.collect()}


def test_neighbouring_short_copies_of_a_benchmark_text(spark):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abcdefghij klm") for _ in range(n)).replace("  ", " a")
    question, long_text = "how many apples are left in the red basket now", say(599)
    docs = spark.createDataFrame([(i, question) for i in range(10)] + [(10, question[2:]), (11, "now")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, question), (2, long_text)], "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in got if r.doc_id < 10) == [(i, 1, 0, len(question), 0) for i in range(10)]
    assert [(r.item_id, r.edits) for r in got if r.doc_id >= 10] == [(1, 2)]


def test_short_benchmark_texts_match_whole_documents(spark):
    docs = spark.createDataFrame([(1, "word"), (2, " É two!\n"), (3, "é two three"), (4, ""), (5, None), (6, "...")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, "é, TWO"), (8, "!"), (9, "é two")], "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    assert sorted(tuple(r) for r in got) == [(2, 7, 1, 6, 0), (2, 9, 1, 6, 0)]
    assert decontamination.benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_excerpts_of_benchmark_texts(spark):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 9))) for _ in range(n))[:n]
    texts = {1: say(1200), 2: say(599), 3: say(90)}
    spans = [(1, 100, 700), (2, 0, 479), (3, 0, 72), *((i, a, a + 64) for i in texts for a in range(0, len(texts[i]) - 63, 13))]
    quotes = [texts[i][a:b].strip() for i, a, b in spans]
    docs = spark.createDataFrame([(k, f"{say(200)} ... {q} ... {say(80)}") for k, q in enumerate(quotes)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert {k: r.item_id for k, r in got.items()} == {k: i for k, (i, _, _) in enumerate(spans)}
    bodies = {r.doc_id: r.text for r in docs.collect()}
    assert all(quotes[k] in bodies[k][r.start : r.end] for k, r in got.items() if r.edits == 0)
    assert all(r.edits == 0 for r in got.values())


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return read_tokenizer()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(tokenizer, name, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_CHARS", 900)  # so that some texts are cut and some share a piece
    rng = random.Random(2)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.encode_special_tokens = True
    parts = [" ", "  ", "\n", "a", "The", "é", "12", "'s", "!", "　", "\x1c", "<|endoftext|>", "漢", "ΑΣ", "\u0301", "İ", " the", "\r\n", "_"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    texts += ["", " ".join(texts), "x" * 2000 + " y", "a", None]
    want = [e.ids + [9] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoder = WordEncoder(read_tokenizer(name=name), 9)
    assert [x.tolist() for x in encoder.encode_batch(pa.array(texts))] == want
    assert list(encoder.encode_batch(pa.array([], pa.string()))) == []


def test_token_files_and_packing(docs, nothing, tokenizer):
    ids = {i: x for i, x in enumerate(WordEncoder(tokenizer, 0).encode_batch(pa.array(TEXTS)))}
    files = token_files.write_token_files(docs, tokenizer, end_id=0)
    start = 0
    for i, r in enumerate(sorted(token_files.read_token_files(files).collect())):
        assert (r.doc_id, r.start, r.ids) == (i, start, bytearray(ids[i].astype("<u4").tobytes()))
        start += len(ids[i])
    reader = token_files.TokenFileReader(files.first().path)
    some = int(reader.doc_ids[-1])
    assert reader.document(some).tolist() == ids[some].tolist()

    pieces, sequences = collections.defaultdict(list), collections.defaultdict(int)
    for r in sorted(packing.pack_documents(docs, tokenizer, capacity=256, end_id=0).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert sequences[r.sequence_id] == r.offset
        sequences[r.sequence_id] += r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    assert max(sequences.values()) <= 256
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces.items()} == {i: x.astype("<u4").tobytes() for i, x in ids.items()}
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_differencing_is_even():
    sizes = np.random.default_rng(1).integers(1, 100, 400)
    sums = np.bincount(packing.deal_evenly(sizes, 20), sizes, 20)
    assert sums.sum() == sizes.sum() and np.ptp(sums) <= 5


def test_archives(spark):
    large = "é" * 600
    pages = spark.createDataFrame([(1, "http://a.example/x y", large), (5, None, large), (2, "http://[bad", "small"), (3, "u", "small"), (4, "u", None)], "page_id long, url string, html string")
    files = warc.write_archives(pages)
    got = {r.metadata.page_id: r for r in warc.read_captures(files).collect()}
    assert {i: (r.capture.record_type, r.metadata.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("response", None)}
    assert bytes(got[5].capture.payload).decode() == large and got[1].capture.payload_bytes == 1200 and got[4].capture.payload_bytes == 0
    assert all(r.request.record_id for r in got.values())
    with pytest.raises(ValueError, match="WARC record"):
        list(warc.read_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(b"no archive\n"))))))


def test_archives_of_many_equal_pages(spark):
    large, empty = "x" * 1000, None
    rows = [(i, "u", large if i % 3 else empty) for i in range(3000)] + [(None, "u", large), (None, None, "small"), (9000, "u", "y" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit("another column")).withColumn("same", F.lit(1))
    captures = warc.read_captures(warc.write_archives(pages), payloads=False)
    got = sorted((-1 if r.page_id is None else r.page_id, r.record_type, r.refers_to) for r in captures.select("metadata.page_id", "capture.record_type", "metadata.refers_to").collect())
    newest = max(i for i, _, html in rows if i is not None and html == large)
    want = [(-1 if i is None else i, "revisit", newest) if html == large and i != newest else (-1 if i is None else i, "response", None) for i, _, html in rows]
    assert got == sorted(want, key=lambda r: r[:2])
    assert warc.write_archives(pages.limit(0)).count() == 0


def test_secrets_in_configuration():
    # Invented credentials.
    text = "DB = 'q8Zr!t2Lw9xK'\nadmin_password = DB\npwd := changeme123\nname = 'Long-Value-77x'\ntoken: abc\napi_key=AB12cd34EF\n"
    found = [(s.kind, text[s.start : s.end], s.name) for s in secret_scan.find_secrets(text)]
    assert found == [("literal", "q8Zr!t2Lw9xK", "admin_password"), ("assign", "api_key=AB12cd34EF", "api_key")]


def test_far_names_and_comparisons():
    # Invented credentials.
    far = "admin_password" + " " * 170 + "= 'q8Zr!t2Lw9xK'"
    assert [s.name for s in secret_scan.find_secrets(far)] == ["admin_password"]
    compared = "DB = 'q8Zr!t2Lw9xK'\nif DB == other and DB != third:\n    admin_password = DB\n"
    assert [(s.name, compared[s.start : s.end]) for s in secret_scan.find_secrets(compared)] == [("admin_password", "q8Zr!t2Lw9xK")]
    assert secret_scan.find_secrets("w" * 300_000 + " " * 300_000) == []


def test_secret_report_against_plain_patterns(spark, tmp_path):
    # Invented credentials between random characters.
    rng = random.Random(9)
    parts = ["password", "Token", "api_key", "apikey", "'", '"', " ", ": ", "=", "==", "é", "\n", "AKIA", "ABCD1234" * 2, "0123456789abcdef" * 2, "a1", "hunter-22.x/", "\t"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)), "secret=" + "x" * 100_000]
    spark.createDataFrame(list(enumerate(texts)) + [(1, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rules = {
        "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    for r in jobs.secret_spans(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        found = [(m.start(), k, m.end(), kind) for k, (kind, (rule, part, least)) in enumerate(rules.items()) for m in re.finditer(rule, text) if len(m[part]) >= least]
        plain = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(f[3] == kind for f in found) for kind in rules)
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert set(plain) <= set(r.spans.split(",")) | {""}


def test_quality_model_learns_shape(spark, docs):
    x = np.random.default_rng(3).random((4000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # only a pair of features tells
    model = quality.fit_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    described = quality.describe_texts(docs)
    scores = quality.score_texts(described, quality.fit_on_labels(described, spark.createDataFrame([], "doc_id long, quality int")))
    assert {r.score for r in scores.collect()} == {0.5} and scores.count() == len(TEXTS)
