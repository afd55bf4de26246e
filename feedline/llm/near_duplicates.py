"""Near-duplicate texts: word 5-grams with a Jaccard similarity of 0.8 or more.

A forest of prefix tries over MinHash signatures finds candidates.  Each trie is
the sorted list of all texts' signatures, ``LONGEST_PATH`` minima each, so texts
that share a prefix of any length stand together.  Matches start with whole
signatures and are shortened, minimum by minimum, until pairs at the threshold
share a prefix in some trie with the wanted recall.  Texts under one such prefix
are linked to the first of them, never pair by pair.

Linked candidates are then compared exactly.  A large group is cut into blocks
and every pair of blocks is one matrix product, which yields counts and links
to a representative instead of rows per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.words import mixed, split_words, window_hashes
from feedline.operators.components import components
from feedline.sinks.tables import save_table

SHINGLE = 5
THRESHOLD = 0.8
TREES, LONGEST_PATH, RECALL = 24, 12, 0.995
#: Texts, and bytes of text, in one block of a group's exact comparison.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 8 << 20
_CHUNK = 1 << 16

_SIGNED = "id long, f1 long, f2 long, bytes long, signatures array<binary>"
_FOUND = "a long, b long, prefix binary"
_COMPARED = "node long, links long, head long"


def path_length(trees: int = TREES, longest: int = LONGEST_PATH, similarity: float = THRESHOLD, recall: float = RECALL) -> int:
    """How many minima of a signature must match: the most that still find ``recall`` of the pairs at ``similarity``."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word 5-grams of each text, their text's number, and words per text.

    Words are compared without the case of A-Z.  A text of fewer words is one
    shingle; one without words has none.
    """
    words = split_words(texts)
    hashes, counts = words.hashes(lower=True), np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    grams = window_hashes(hashes, SHINGLE)
    inside = np.flatnonzero(owner[SHINGLE - 1 :] == owner[: len(grams)]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = _sequence_prints(hashes, words.first)[0][short]
    values, owners = np.concatenate([grams[inside], whole]), np.concatenate([owner[inside], short])
    if len(short):
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    return values, owners, words


def _sequence_prints(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each text's words in order; 0 without words."""
    counts = np.diff(first)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(first[:-1], counts).astype(np.uint64)
    filled, out = np.flatnonzero(counts), []
    for salt in (np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)):
        prints = np.zeros(len(counts), dtype=np.uint64)
        if len(filled):
            prints[filled] = np.add.reduceat(mixed(hashes + mixed(place ^ salt)), first[filled])
        out.append(prints)
    return out[0], out[1]


def _signer(trees: int, depth: int = LONGEST_PATH) -> Callable:
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, trees * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, trees * depth, dtype=np.uint32)

    def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.empty((trees * depth, len(starts)), dtype=np.uint32)
        scratch = np.empty_like(values)
        for i in range(trees * depth):
            np.bitwise_xor(values, masks[i], out=scratch)
            np.multiply(scratch, factors[i], out=scratch)
            np.minimum.reduceat(scratch, starts, out=out[i])
        return out

    def signatures_of(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts with shingles, and for each its signature in every trie as bytes that sort."""
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        high = (values >> np.uint64(32)).astype(np.uint32)
        parts, at = [], 0
        while at < len(starts):  # a few texts at a time, to stay in the processor's cache
            upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _CHUNK)))
            end = starts[upto] if upto < len(starts) else len(values)
            parts.append(minima(high[starts[at] : end], starts[at:upto] - starts[at]))
            at = upto
        # The lower half of a minimum tells it apart well enough.
        found = np.concatenate(parts, axis=1).astype(">u2").reshape(trees, depth, len(starts))
        out = np.empty((len(starts), trees, 1 + 2 * depth), dtype=np.uint8)
        out[:, :, 0] = np.arange(trees)
        out[:, :, 1:] = np.ascontiguousarray(found.transpose(2, 0, 1)).view(np.uint8).reshape(len(starts), trees, 2 * depth)
        return owners[starts], out

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, owners, words = shingles(batch["text"])
            if not len(values):
                continue
            texts, signatures = signatures_of(values, owners)
            f1, f2 = _sequence_prints(words.hashes(lower=True), words.first)
            flat = pa.Array.from_buffers(pa.binary(1 + 2 * depth), trees * len(texts), [None, pa.py_buffer(signatures)]).cast(pa.binary())
            lists = pa.FixedSizeListArray.from_arrays(flat, trees)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(texts)), pa.array(f1[texts].view(np.int64)), pa.array(f2[texts].view(np.int64)),
                 pa.array(np.diff(words.offsets)[texts]), lists.cast(pa.list_(pa.binary()))],
                names=["id", "f1", "f2", "bytes", "signatures"],
            )

    return sign


def _linker(depth: int) -> Callable:
    width = 1 + 2 * depth

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link texts under one prefix in a sorted partition to the first of them.

        The first and the last prefix of the partition may go on in another one,
        so their first text is returned with the prefix itself.
        """
        head, last, started = None, None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, signatures = batch["node"].to_numpy(), batch["signature"].cast(pa.binary(1 + 2 * LONGEST_PATH))
            prefixes = np.frombuffer(signatures.buffers()[1], dtype=np.uint8).reshape(-1, 1 + 2 * LONGEST_PATH)
            prefixes = prefixes[signatures.offset : signatures.offset + len(nodes), :width]
            new = np.ones(len(nodes), dtype=bool)
            new[1:] = (prefixes[1:] != prefixes[:-1]).any(axis=1)
            new[0] = prefixes[0].tobytes() != last
            run = np.cumsum(new) - 1 + (not new[0])
            heads = nodes[new] if new[0] else np.concatenate([[head], nodes[new]])
            own = heads[run]
            linked = np.flatnonzero(nodes != own)
            yield _edges(nodes[linked], own[linked], None)
            if not started:
                yield _edges(nodes[:1], nodes[:1], prefixes[0].tobytes())
                started = True
            head, last = own[-1], prefixes[-1].tobytes()
        if started:
            yield _edges(np.array([head]), np.array([head]), last)

    return link


def _edges(a: np.ndarray, b: np.ndarray, prefix: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([prefix] * len(a), pa.binary())], names=["a", "b", "prefix"])


def candidate_links(texts: DataFrame, depth: int) -> DataFrame:
    """Links (a, b) between ``node``s whose ``signatures`` share ``depth`` minima in some trie."""
    rows = texts.select(F.explode("signatures").alias("signature"), "node")
    ordered = rows.repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    found = save_table(ordered.mapInArrow(_linker(depth), _FOUND), "prefix-links")
    ends = found.where("prefix is not null")  # two rows per partition
    first = ends.groupBy("prefix").agg(F.min("a").alias("b"))
    across = ends.select("a", "prefix").join(F.broadcast(first), "prefix").select("a", "b")
    return found.where("prefix is null").select("a", "b").unionAll(across)


def _overlaps(texts: pa.Array) -> np.ndarray:
    """Jaccard similarity of every text with every other."""
    values, owners, _ = shingles(texts)
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[fresh], owners[fresh]
    n, sizes = len(texts), np.bincount(owners, minlength=len(texts)).astype(np.float32)
    column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    column, owners = np.unique(column[shared], return_inverse=True)[1], owners[shared]
    common = np.zeros((n, n), dtype=np.float32)
    width, at = 4096, 0
    while at < len(column):
        upto = int(np.searchsorted(column, column[at] + width))
        holds = np.zeros((n, int(column[upto - 1] - column[at]) + 1), dtype=np.float32)
        holds[owners[at:upto], column[at:upto] - column[at]] = 1
        common += holds @ holds.T
        at = upto
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links of each text in one cell, and a link to the first text it hangs together with."""
    nodes, blocks = rows["node"].to_numpy(), rows["block"].to_numpy()
    similar = _overlaps(rows["text"].combine_chunks()) >= threshold
    if rows["cell_a"][0].as_py() != rows["cell_b"][0].as_py():
        similar &= blocks[:, None] != blocks[None, :]  # pairs within a block belong to its own cell
    np.fill_diagonal(similar, False)
    links, heads, waiting = similar @ rows["copies"].to_numpy(), np.full(len(nodes), -1), np.ones(len(nodes), dtype=bool)
    for i in range(len(nodes)):
        edge = np.array([i]) if waiting[i] else np.zeros(0, np.int64)
        while len(edge):
            waiting[edge], heads[edge] = False, i
            edge = np.flatnonzero(similar[edge].any(axis=0) & waiting)
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64)), pa.array(nodes[heads])], names=["node", "links", "head"])


def _comparer(threshold: float) -> Callable:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("root", "cell_a", "cell_b")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if end == start:
                    continue
                own = tuple(keys[:, start])
                if own != key and held:
                    yield _compare(pa.Table.from_batches(held), threshold)
                    held = []
                held.append(batch.slice(start, end - start))
                key = own
        if held:
            yield _compare(pa.Table.from_batches(held), threshold)

    return compare


def near_duplicate_classes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    Documents linked directly or through others share a class, named by its
    smallest id; ``n_links`` counts the other documents with a similarity of at
    least ``threshold``, copies included.  Texts without words and rows without
    an id resemble nothing: they are their own class with no links.  Rows with
    one id are one document.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    signed = save_table(rows.where("id is not null").mapInArrow(_signer(TREES), _SIGNED), "signatures")
    # Texts with the same words are one node from here on, however many there are.
    first = F.min(F.struct("id", "bytes", "signatures")).alias("first")
    grouped = signed.groupBy("f1", "f2").agg(first, F.countDistinct("id").alias("copies"))
    nodes = save_table(grouped.select("f1", "f2", F.col("first.id").alias("node"), "first.bytes", "first.signatures", "copies"), "distinct-texts")
    roots = components(candidate_links(nodes, path_length(similarity=threshold)))
    every = roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
    members = every.join(nodes.select("node", "bytes", "copies"), "node")
    sizes = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("long").alias("blocks")
    )
    placed = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    with_text = placed.join(rows.withColumnRenamed("id", "node"), "node")
    cells = with_text.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("cell_a"), F.greatest("block", "other").alias("cell_b"), "block", "node", "copies", "text"
    )
    dealt = cells.repartition("root", "cell_a", "cell_b").sortWithinPartitions("root", "cell_a", "cell_b", "node")
    compared = save_table(dealt.mapInArrow(_comparer(threshold), _COMPARED), "compared")
    classes = components(compared.select(F.col("node").alias("a"), F.col("head").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(classes, "node", "left").select(
        "f1", "f2", F.coalesce("root", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = signed.select("id", "f1", "f2").join(named, ["f1", "f2"]).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    out = rows.select("id").join(found, "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without those that a document of smaller id in their class stands for."""
    classes = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, threshold=threshold)
    dropped = classes.where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
