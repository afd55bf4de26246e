"""Packing planned on lengths, against best-fit decreasing over single pieces."""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from feedline.llm.length_packing import pack_whole_documents, place_pieces, plan_best_fit
from feedline.llm.tokens import WordEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, part int, place string, ids int"  # extra columns with names that the operator uses


def rooms_of_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return collections.Counter(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_over_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = [min(capacity, int(rng.paretovariate(0.7))) if seed % 2 else rng.randint(1, capacity) for _ in range(rng.randint(0, 300))]
    plan, filled = plan_best_fit(collections.Counter(lengths), capacity), collections.defaultdict(list)
    for length, number in collections.Counter(lengths).items():
        own = sorted(s for s in plan if s.length == length)
        assert own[0].first_rank == 0
        for slot, end in zip(own, [*(s.first_rank for s in own[1:]), number], strict=True):
            for nth in range(end - slot.first_rank):
                sequence, place = divmod(nth, slot.per_sequence)
                filled[slot.first_sequence + sequence].append((slot.first_offset + place * length, length))
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1].tolist()]
    assert collections.Counter(capacity - sum(n for _, n in p) for p in filled.values()) == rooms_of_best_fit(lengths, capacity)


def test_many_equal_pieces_need_few_slots():
    plan = plan_best_fit({n: 10**9 + n for n in range(1, 2049)}, 2048)
    assert len(plan) < 3 * 2048 * 11


def check_pieces(pieces, ids, capacity):
    rows, ends = collections.defaultdict(list), collections.defaultdict(int)
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset and r.length * 4 == len(r.ids)
        ends[r.sequence_id] += r.length
        rows[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    assert max(ends.values()) <= capacity
    for doc_id, own in rows.items():
        assert [(p, s) for p, s, _ in sorted(own)] == [(i, i * capacity) for i in range(len(own))]
    assert {i: b"".join(x for _, _, x in sorted(p)) for i, p in rows.items()} == ids
    return ends


def test_documents_come_back_whole(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    rng = random.Random(4)
    texts = [None, "", " ", "é", "Same text.", "Same text.", "w " * 128, "w " * 127, "w " * 3000] + ["".join(rng.choice("ab, c\n") for _ in range(rng.randint(0, 400))) for _ in range(200)]
    tokenizer = read_tokenizer(name="word_bpe_49k.json")
    ids = {i: x.astype("<u4").tobytes() for i, x in enumerate(WordEncoder(tokenizer, 0).encode_batch(pa.array(texts)))}
    docs = spark.createDataFrame([(i, t, 1, "p", 2) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    ends = check_pieces(pack_whole_documents(docs, tokenizer, capacity=128), ids, 128)
    lengths = [min(128, len(x) // 4 - at) for x in ids.values() for at in range(0, len(x) // 4, 128)]
    assert len(ends) == sum(rooms_of_best_fit(lengths, 128).values())
    assert pack_whole_documents(docs.limit(0), tokenizer).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in pack_whole_documents(twice, tokenizer).collect()) == ["1", "1", "None"]


def test_pieces_are_placed_by_length_alone(spark):
    rows = [(i, 3 if i % 3 else 5, i % 4, None) for i in range(400)]
    met = collections.Counter()
    for k, (i, length, part, _) in enumerate(rows):
        rows[k] = (i, length, part, met[length, part])
        met[length, part] += 1
    placed = place_pieces(spark.createDataFrame(rows, "doc_id int, length long, part int, place long"), 10).collect()
    sequences = collections.defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(placed) == 400 and len(sequences) == sum(rooms_of_best_fit([r[1] for r in rows], 10).values())
