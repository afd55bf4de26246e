"""The corpus pipeline and the quality job, from stored tables to their results."""

import os
import random

import pytest

import corpus_pipeline
from conftest import data_root
from feedline.llm import jobs

DOCUMENTS = "doc_id long, text string, id string"  # an extra column with a name that operators use


def test_pipeline_drops_what_it_should_and_keeps_clean_texts(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    # All texts are made up for this test.
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    junk = lambda: " ".join(rng.choice(["$$$", "!!!", "WIN", "@@", "999"]) + str(rng.randrange(99)) for _ in range(60))
    clean = {i: say(100) for i in range(60)}
    clean[60] = say(6000)
    near = clean[0].split()
    near[40] = "changed"
    item = say(40)
    dropped = {
        100: clean[1].upper(), 101: clean[1], 102: " ".join(near), 103: f"{say(50)} {item} {say(50)}",
        **{200 + i: junk() for i in range(60)},
    }
    rows = [(i, t, "x") for i, t in (clean | dropped).items()] + [(300, None, "x"), (301, "", None)]
    # Half of the junk and of the clean texts have labels; the model judges the others.
    labels = [(i, 1) for i in range(0, 60, 2)] + [(i, 0) for i in range(200, 260, 2)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    # The upper-case copy may already go for its looks; of the empty texts at most one can stay.
    assert {r.doc_id for r in pieces} - {300, 301} == set(clean)
    assert len({r.doc_id for r in pieces} & {300, 301}) <= 1
    assert all(sum(r.length for r in pieces if r.doc_id == i) == next(r.doc_tokens for r in pieces if r.doc_id == i) for i in clean)


def test_quality_of_texts_never_learnt_from(spark):
    tables = os.path.join(data_root(), "sf0.1")
    scored = jobs.quality_scores(spark, tables)
    marks = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    held = scored.where("held_out").join(marks, "doc_id").select("score", "predicted", "quality").toPandas()
    rank, good = held["score"].rank(), held["quality"] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98 and (held["predicted"] == held["quality"]).mean() > 0.97
