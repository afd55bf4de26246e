"""Passages of 20 words or more that occur before, removed exactly.

Every 20 consecutive words are an edge of the corpus's De Bruijn graph.  Only
edges that can repeat are built: a few 8-word anchors are chosen in each text
by their hash alone, at least one in every 20 words, and edges away from
repeated anchors are unique.  Edges that follow each other without a junction
are compacted into one path, a junction being an edge chosen by its hash, and
joins settle a repeated path as a whole: all its occurrences but the first go.
Edges of the paths that are left are compared one by one, and the coordinates
of each edge's first occurrence say which words stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.words import Words, mixed, split_words, window_hashes
from feedline.sinks.tables import save_table

SPAN, ANCHOR = 20, 8
#: One edge in so many is a junction, so paths have about as many edges.
JUNCTION_EVERY = np.uint64(16)
_REACH = SPAN - ANCHOR + 1

_ANCHORS = "id long, anchor long, place int"
_PATHS = "p1 long, p2 long, id long, place int, edges binary"
_EDGES = "e1 long, e2 long, id long, place int"
_KEPT = "id long, n_words long, n_removed long, kept string"


def _edge_starts(words: Words) -> np.ndarray:
    """Whether 20 words of one text begin at each word."""
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(counts.sum())
    return left >= SPAN


def _running(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` values in a row."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def anchor_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Chosen words and the hash of the 8 words there; every edge has one, chosen by content."""
    hashes, starts = words.hashes(), _edge_starts(words)
    if len(hashes) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = window_hashes(hashes, ANCHOR)
    lowest = np.where(starts[: len(grams) - _REACH + 1], _running(grams, _REACH, np.minimum), np.uint64(0))
    edge = np.zeros(_REACH - 1, dtype=np.uint64)
    highest = _running(np.concatenate([edge, lowest, edge]), _REACH, np.maximum)
    chosen = np.flatnonzero((grams == highest) & (highest > 0))
    return chosen, grams[chosen]


def _find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        at, grams = anchor_places(words)
        text = np.searchsorted(words.first, at, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(text)), pa.array(grams.view(np.int64)), pa.array((at - words.first[text]).astype(np.int32))],
            names=["id", "anchor", "place"],
        )


def _global(words: Words, lists: pa.ListArray) -> np.ndarray:
    """Word numbers in the batch of each text's listed places."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(words.first[:-1], counts) + lists.flatten().to_numpy(zero_copy_only=False)


def _suspects(words: Words, anchors: np.ndarray) -> np.ndarray:
    """Whether an edge begins at each word and holds one of the repeated anchors."""
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(anchors - _REACH + 1, 0), 1)
    np.add.at(change, np.minimum(anchors + 1, len(words.starts)), -1)
    return (np.cumsum(change)[:-1] > 0) & _edge_starts(words)


def _compact_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        at = np.flatnonzero(_suspects(words, _global(words, batch["anchors"])))
        if not len(at):
            continue
        hashes = words.hashes()
        e1, e2 = window_hashes(hashes, SPAN)[at], window_hashes(hashes, SPAN, lane=1)[at]
        text = np.searchsorted(words.first, at, "right") - 1
        begins = e1 % JUNCTION_EVERY == 0
        begins[0] = True
        begins[1:] |= (np.diff(at) != 1) | (np.diff(text) != 0)
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(at)))
        step = mixed((np.arange(len(at)) - np.repeat(starts, lengths)).astype(np.uint64) + np.uint64(1))
        p1, p2 = np.add.reduceat(mixed(e1 ^ step), starts), np.add.reduceat(mixed(e2 ^ step), starts)
        both = np.column_stack([e1, e2]).astype("<u8").tobytes()
        edges = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((16 * np.append(starts, len(at))).astype(np.int32)), pa.py_buffer(both)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(p1.view(np.int64)), pa.array(p2.view(np.int64)), batch["id"].take(pa.array(text[starts])),
             pa.array((at[starts] - words.first[text[starts]]).astype(np.int32)), edges],
            names=["p1", "p2", "id", "place", "edges"],
        )


def _open_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array([len(x) // 16 for x in batch["edges"].to_pylist()], dtype=np.int64)
        if not len(lengths):
            continue
        pairs = np.frombuffer(b"".join(batch["edges"].to_pylist()), dtype="<i8").reshape(-1, 2)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = batch["place"].to_numpy()[owner] + step
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(pairs[:, 0])), pa.array(np.ascontiguousarray(pairs[:, 1])), batch["id"].take(pa.array(owner)), pa.array(place.astype(np.int32))],
            names=["e1", "e2", "id", "place"],
        )


def _joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text joined by one space."""
    kept = np.flatnonzero(keep)
    sizes = words.ends[kept] - words.starts[kept] + 1
    upto = np.cumsum(sizes)
    total = int(upto[-1]) if len(kept) else 0
    source = np.repeat(words.starts[kept] - upto + sizes, sizes) + np.arange(total)
    out = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))] if total else np.zeros(0, np.uint8)
    if total:
        out[upto - 1] = 0x20
    ends = np.concatenate([[0], upto])[np.searchsorted(kept, words.first)]
    begins, stops = ends[:-1], np.maximum(ends[1:] - 1, ends[:-1])  # without the last space
    mask = np.ones(total, dtype=bool)
    mask[stops[ends[1:] > ends[:-1]]] = False
    offsets = np.concatenate([[0], np.cumsum(stops - begins)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(out[mask])])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        again = _suspects(words, _global(words, batch["anchors"]))
        firsts = _global(words, batch["firsts"])
        again[firsts[firsts < len(again)]] = False
        change = np.zeros(len(again) + SPAN + 1, dtype=np.int64)
        at = np.flatnonzero(again)
        change[at] += 1
        change[at + SPAN] -= 1
        removed = np.cumsum(change)[: len(again)] > 0
        counts = np.diff(words.first)
        gone = np.bincount(np.repeat(np.arange(len(counts)), counts), removed, len(counts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts), pa.array(gone), _joined_words(words, ~removed)], names=["id", "n_words", "n_removed", "kept"])


def remove_repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept``.

    A word goes if 20 consecutive words around it also start earlier: in a
    document of smaller id, or before in the same one.  ``kept`` has the other
    words joined by one space.  Null texts have no words.  Rows without an id
    keep all their words and take none from others; rows repeated with one id
    are one document.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    anchors = rows.where("id is not null").mapInArrow(_find_anchors, _ANCHORS)
    repeated = save_table(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    # At most one document's places in each list.
    places = anchors.join(repeated, "anchor", "left_semi").groupBy("id").agg(F.collect_set("place").alias("anchors"))
    places = save_table(places, "anchor-places")
    paths = rows.join(places, "id").mapInArrow(_compact_paths, _PATHS)
    first_paths = paths.groupBy("p1", "p2").agg(F.min(F.struct("id", "place", "edges")).alias("first")).select("first.*")
    edges = first_paths.mapInArrow(_open_paths, _EDGES)
    first_edges = edges.groupBy("e1", "e2").agg(F.min(F.struct("id", "place")).alias("first")).select("first.*")
    firsts = first_edges.groupBy("id").agg(F.collect_list("place").alias("firsts"))
    known = save_table(places.join(firsts, "id", "left"), "first-places")
    return rows.join(known, "id", "left").mapInArrow(_remove, _KEPT).withColumnRenamed("id", id_col)
