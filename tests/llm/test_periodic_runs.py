"""Repeating stretches against a search of every period and place."""

import random
import re

import numpy as np
import pytest

from feedline.llm import periodic_runs
from feedline.llm.periodic_runs import RunLengthGrammar, collapse_repetitions, find_runs


def runs_by_search(words, least):
    """Runs as (start, end, smallest period)."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(least, 2 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_words(rng):
    letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += part * rng.randint(1, 6) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("step", [1, -1])
def test_agreement_of_places(step):
    rng = random.Random(3)
    for _ in range(60):
        symbols = np.array([99, *(ord(c) - 97 for c in made_up_words(rng)), 98])
        pairs = [(a, b) for a in range(1, len(symbols)) for b in range(a)]
        a, b = np.array(pairs).T

        def common(x, y):
            n = 0
            while symbols[x] == symbols[y]:
                x, y, n = x + step, y + step, n + 1
            return n

        assert RunLengthGrammar(symbols).agreement(a, b, step).tolist() == [common(x, y) for x, y in pairs]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_full_search(least, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", 50)
    rng = random.Random(least)
    for _ in range(60):
        texts = sorted((made_up_words(rng) for _ in range(rng.randint(0, 5))), key=len, reverse=True)
        flat = np.array([ord(w) - 97 for t in texts for w in t], dtype=np.int64)
        want, before = [], 0
        for t in texts:
            want += [(s + before, e + before, p) for s, e, p in runs_by_search(t, least)]
            before += len(t)
        got = find_runs(flat, np.array([len(t) for t in texts], dtype=np.int64), least)
        assert list(zip(*(x.tolist() for x in got), strict=True)) == sorted(want, key=lambda r: (r[0], r[2]))


def test_texts_are_collapsed(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "é " * 40, "\x0b" + "a b\nc  " * 9 + "a b d", "w x " * 20, "x" * 5000 + " y" * 5000]
    texts += [rng.choice([" ", "\n", "\r\n"]).join(made_up_words(rng)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], "doc_id long, text string, runs int, n_words string").repartition(3)
    got = {r.doc_id: r for r in collapse_repetitions(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = runs_by_search(words, 12) if len(words) < 1000 else [(1, 5001, 1)]
        gone = {k for s, e, p in runs for k in range(s + p, e)}
        assert [(r.start, r.start + r.length, r.period) for r in got[i].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert (got[i].n_words, got[i].text) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert collapse_repetitions(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in collapse_repetitions(twice).collect()) == ["1", "1", "None"]
