"""Best-fit packing of whole documents, planned on counts of lengths.

Best-fit decreasing puts each piece, longest first, into the fullest sequence
that still has room for it.  Pieces of one length are alike, so the plan is
made on the number of pieces of each length (a histogram of at most
``capacity`` rows) and never sees a document.  It comes out as runs of slots:
so many pieces of a length, side by side in so many sequences.  The pieces then
take the slots by their rank among those of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.tokens import word_encoder
from feedline.sinks.tables import save_table

_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, place long"
_SLOTS = "slot_length long, first_rank long, per_sequence long, first_sequence long, first_offset long"
#: Bytes of token ids in one batch that a task hands back.
BATCH_BYTES = 4 << 20


class Slots(NamedTuple):
    """Slots for the pieces of one length from ``first_rank`` on.

    Each sequence from ``first_sequence`` on takes ``per_sequence`` of them,
    the first at ``first_offset``.
    """

    length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Slots for ``counts[length]`` pieces of each length, as best-fit decreasing would place them.

    Sequences with equal room stand in runs that are filled together.  A run
    that takes pieces of a length has less than half its room left, and a length
    splits at most one run, so there are at most about ``3 * capacity`` runs
    and ``log2(capacity)`` times as many slots, whatever the number of pieces.
    """
    slots, rooms, runs, opened = [], [], defaultdict(list), 0

    def keep(room: int, first: int, number: int) -> None:
        if room and number:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = room // length
            slots.append(Slots(length, rank, each, first, capacity - room))
            full = min(number, left // each)
            rest = left - full * each if full < number else 0
            keep(room - each * length, first, full)
            if full < number:
                keep(room - rest * length, first + full, 1)
                keep(room, first + full + 1, number - full - 1)
            left -= full * each + rest
            rank += full * each + rest
    return slots


def _cutter(tokenizer_json: str, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_json, end_id), TaskContext.get().partitionId()
        met, rows, held = np.zeros(capacity + 1, dtype=np.int64), [], 0
        names = ["doc_id", "piece", "start", "length", "ids", "part", "place"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder.encode_batch(batch["text"]), strict=True):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), own.astype("<u4").tobytes(), part, int(met[len(own)])))
                    met[len(own)] += 1
                    held += 4 * len(own)
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return cut


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length``, ``part`` and ``place``.

    ``place`` numbers the pieces of one length within a part from 0 on.  Their
    rank in the whole table follows from the pieces counted in the parts
    before, so even a length that most pieces share is never sorted or
    gathered.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = save_table(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # At most ``capacity`` lengths.
    totals = {r.length: r.n for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame([tuple(s) for s in plan_best_fit(totals, capacity)], _SLOTS)
    later = Window.partitionBy("slot_length").orderBy("first_rank")
    plan = plan.withColumn("end_rank", F.coalesce(F.lead("first_rank").over(later), F.lit((1 << 63) - 1)))
    ranked = pieces.join(before.select("length", "part", "before"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # The plan's size depends on the capacity alone (see plan_best_fit), so it can go to every task.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("part", "place")],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_whole_documents(
    docs: DataFrame, tokenizer_json: str, *, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents' token ids in few sequences of at most ``capacity``, cutting only longer ones.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (gapless from 0).  A document of more than
    ``capacity`` ids is cut into full pieces and a rest.  Null texts are empty
    and hold the end id alone; repeated rows and rows without an id are packed
    like any other; no documents give no rows.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    pieces = save_table(rows.mapInArrow(_cutter(tokenizer_json, capacity, end_id), _PIECES), "pieces", compression="zstd")
    return place_pieces(pieces, capacity)
