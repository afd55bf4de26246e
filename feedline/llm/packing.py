"""Packing documents into training sequences by multiway differencing.

Each task packs the documents of its partition, so nothing is shuffled.  Full
stretches of a long document become sequences of their own.  The remaining
pieces are gathered into pools and dealt to windows with the Karmarkar-Karp
method: of two partial dealings, the fullest windows of one are merged with
the emptiest of the other, always taking the two most uneven dealings first.
The windows come out near-equal, the little that exceeds a window is cut off
and joins the next pool, and the last pool opens as many windows as it needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.tokens import word_encoder

#: Windows filled from one pool.
POOL_WINDOWS = 128

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def deal_evenly(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, with near-equal sums (multiway differencing)."""
    heap = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = sizes[i]
        heap.append((-int(sizes[i]), i, sums, np.array([i]), np.array([0])))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a_sums, a_items, a_slots = heapq.heappop(heap)
        _, _, b_sums, b_items, b_slots = heapq.heappop(heap)
        sums = a_sums + b_sums[::-1]
        order = np.argsort(-sums, kind="stable")
        rank = np.empty(windows, dtype=np.int64)
        rank[order] = np.arange(windows)
        sums = sums[order] - sums[order[-1]]
        slots = np.concatenate([rank[a_slots], rank[windows - 1 - b_slots]])
        heapq.heappush(heap, (-int(sums[0]), tie, sums, np.concatenate([a_items, b_items]), slots))
    out = np.zeros(len(sizes), dtype=np.int64)
    if heap:
        out[heap[0][3]] = heap[0][4]
    return out


class _Piece:
    """Part of a document: its ids from ``start`` on."""

    __slots__ = ("doc_id", "doc_tokens", "ids", "start")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, at: int) -> tuple[_Piece, _Piece]:
        return _Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens), _Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens)


def fill_windows(pieces: list[_Piece], capacity: int, windows: int) -> tuple[list[list[_Piece]], list[_Piece]]:
    """Windows of at most ``capacity`` ids, and what did not fit.

    A window over capacity is cut there; the cut ends fill windows with room
    left, and stay over only once every window is full.
    """
    slots = deal_evenly(np.array([len(p.ids) for p in pieces], dtype=np.int64), windows)
    filled, room, over = [[] for _ in range(windows)], [capacity] * windows, []

    def put(piece: _Piece, w: int) -> None:
        if len(piece.ids) > room[w]:
            piece, rest = piece.cut(room[w])
            over.append(rest)
        if len(piece.ids):
            filled[w].append(piece)
            room[w] -= len(piece.ids)

    for piece, w in sorted(zip(pieces, slots.tolist(), strict=True), key=lambda x: -len(x[0].ids)):
        put(piece, w)
    for w in range(windows):
        while room[w] and over:
            put(over.pop(), w)
    return filled, over


def _packer(tokenizer_json: str, capacity: int, end_id: int) -> Callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, end_id)
        next_id = TaskContext.get().partitionId() << 40
        pool, pooled, ready, held = [], 0, [], 0

        def close(window: list[_Piece]) -> None:
            nonlocal next_id, held
            offset = 0
            for p in window:
                ready.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, next_id, offset, p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            next_id, held = next_id + 1, held + 4 * offset

        def rows() -> pa.RecordBatch:
            nonlocal held
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*ready, strict=True), kinds, strict=True)]
            ready.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            texts = encoder.encode_batch(batch["text"])
            for doc_id, ids in zip(batch["id"].to_pylist(), texts, strict=True):
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    close([_Piece(doc_id, start, ids[start : start + capacity], len(ids))])
                if whole < len(ids):
                    pool.append(_Piece(doc_id, whole, ids[whole:], len(ids)))
                    pooled += len(ids) - whole
                if pooled >= POOL_WINDOWS * capacity:
                    filled, pool = fill_windows(pool, capacity, pooled // capacity)
                    for window in filled:
                        close(window)
                    pooled = sum(len(p.ids) for p in pool)
                if held > 4 << 20:
                    yield rows()
        if pool:
            filled, _ = fill_windows(pool, capacity, -(-pooled // capacity))
            for window in filled:
                close(window)
        if ready:
            yield rows()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_json: str, *, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every id of every document, in sequences of at most ``capacity`` ids.

    One row per piece of a document: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and ``ids`` (little-endian unsigned 32-bit).  Each task
    leaves at most one sequence short.  Null texts are empty and hold the end
    id alone; repeated rows and rows without an id are packed like any other;
    no documents give no rows.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(_packer(tokenizer_json, capacity, end_id), _PIECES)
