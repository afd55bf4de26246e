"""Benchmark passages in documents, found with a bounded number of edits.

By the q-gram lemma, a passage that differs from a benchmark text of m bytes
by at most k edits still shares m + 1 - (k + 1) q of its q-grams, and all of
them lie within k diagonals of each other.  So shared q-grams are counted in
overlapping bands of diagonals, only bands that reach that number are kept,
and those are aligned within the band.

Each benchmark text is looked for as a whole, which allows the most edits, and
in short parts that overlap, so that a quote of any stretch of it is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.words import split_words

GRAM = 10
EDIT_SHARE = 0.08
#: A whole text much longer than this is looked for in pieces of about this size.
PIECE_BYTES = 400
#: Short parts begin this far apart.  Any excerpt of 63 bytes or more holds a whole one.
PART_BYTES, PART_STEP = 48, 16
#: Benchmark text sent along with one pass over the documents.
BLOCK_BYTES = 1 << 20

_HITS = "id long, item long, start long, end long, edits int"
_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _c in b"abcdefghijklmnopqrstuvwxyz0123456789":
    _FOLD[_c] = _c
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes in lower case with one space for whatever is no letter or digit, and where each was."""
    out = _FOLD[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # upper-case Latin letters with accents
    upper = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[upper] += 0x20
    keep = out != 0x20
    keep[1:] |= keep[:-1].copy()  # the first space after a word
    source = np.flatnonzero(keep)
    return out[source], source


def _grams(data: np.ndarray) -> np.ndarray:
    """A number for the ten bytes at each place."""
    if len(data) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)).copy()
    return eights[:-2] * _SPREAD + eights[2:]


def aligned(pattern: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits and the end of the best match of ``pattern`` in ``text``, if at most ``most``.

    The match may begin at any of the first ``len(text) - len(pattern) + 1`` places.
    """
    width = len(text) - len(pattern) + 1
    if width < 1:
        return None
    lanes = np.arange(width)
    row = np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(pattern):
        best = row + (text[i : i + width] != byte)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - lanes) + lanes
        if row.min() > most:
            return None
    at = int(row.argmin())
    return int(row[at]), len(pattern) + at


class PassageIndex:
    """Q-grams of a bounded block of benchmark texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        wholes, cuts = [], []
        for item, text in items:
            whole = folded(np.frombuffer(text.encode(), dtype=np.uint8))[0]
            wholes.append((item, whole[:-1] if len(whole) and whole[-1] == 0x20 else whole))
        #: Texts too short for a q-gram, by their bytes.
        self.short: dict[bytes, list[int]] = {}
        for item, whole in wholes:
            if 0 < len(whole) < GRAM:
                self.short.setdefault(whole.tobytes(), []).append(item)
            edges = np.linspace(0, len(whole), max(1, round(len(whole) / PIECE_BYTES)) + 1).astype(int).tolist()
            cuts += [(item, whole, a, b) for a, b in zip(edges, edges[1:], strict=False) if b - a >= GRAM]
        self.pieces = len(cuts)
        for item, whole in wholes:
            last = len(whole) - PART_BYTES
            if last > 0:
                cuts += [(item, whole, a, a + PART_BYTES) for a in [*range(0, last, PART_STEP), last]]
        #: Item, whole text, start and end of each pattern: first the pieces, then the short parts.
        self.cuts = cuts
        self.patterns = [whole[a:b] for _, whole, a, b in cuts]
        sizes = np.array([len(p) for p in self.patterns], dtype=np.int64)
        # A short text gets the most edits that still leave it a shared q-gram.
        self.edits = np.minimum((edit_share * sizes).astype(np.int64), sizes // GRAM - 1)
        self.needed = sizes + 1 - (self.edits + 1) * GRAM
        self.bands = 2 * self.edits + 1
        grams = [_grams(p) for p in self.patterns] or [np.zeros(0, np.uint64)]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)

    def _shared(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pattern, place in the text and place in the pattern of every q-gram that the text shares."""
        grams = _grams(text)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        times = self.times[found]
        each = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return self.owner[each], np.repeat(at, times), self.place[each]

    def _verbatim(self, which: int, start: int, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
        """How far the benchmark text goes on unchanged around a pattern found at ``start``."""
        _, whole, a, b = self.cuts[which]
        end = start + b - a
        before, after = min(a, start - first), min(len(whole) - b, last - end)
        left = np.flatnonzero(whole[a - before : a] != text[start - before : start])
        right = np.flatnonzero(whole[b : b + after] != text[end : end + after])
        return start - (before - 1 - int(left[-1]) if len(left) else before), end + (int(right[0]) if len(right) else after)

    def search(self, text: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int, int]]:
        """Pattern, start, end and edits of the best passage in folded text, by document and item.

        Document i is the text from ``bounds[i]`` to ``bounds[i + 1]``, and is searched by itself.
        """
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        if not len(self.grams) or len(text) < GRAM:
            return best
        pattern, at, place = self._shared(text)
        doc = np.searchsorted(bounds, at, "right") - 1
        inside = at + GRAM <= bounds[doc + 1]
        pattern, at, place, doc = pattern[inside], at[inside], place[inside], doc[inside]
        if not len(pattern):
            return best
        longest = max(map(len, self.patterns))
        span = np.int64(len(text) + longest + 2)
        band = (at - place + longest) // self.bands[pattern] + 1
        key = (pattern * (len(bounds) - 1) + doc) * span + band
        cells, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # each band overlaps the next by half
        owners = cells // span
        good = counts >= self.needed[owners // (len(bounds) - 1)]
        for owner, band in zip(owners[good].tolist(), (cells[good] % span).tolist(), strict=True):
            which, doc = divmod(owner, len(bounds) - 1)
            key = (doc, self.cuts[which][0])
            known = best.get(key)
            if known and (known[3] == 0 or known[0] < self.pieces <= which):
                continue
            own, most, width = self.patterns[which], int(self.edits[which]), int(self.bands[which])
            first, last = int(bounds[doc]), int(bounds[doc + 1])
            low = (band - 1) * width - longest - most
            # Zeros, which no folded text has, stand for what lies outside the document.
            window = np.zeros(2 * (width + most) + len(own), dtype=np.uint8)
            begin, stop = max(low, first), min(low + len(window), last)
            window[begin - low : stop - low] = text[begin:stop]
            exact = window.tobytes().find(own.tobytes())
            if exact >= 0:
                best[key] = (which, *self._verbatim(which, low + exact, text, first, last), 0)
            elif (match := aligned(own, window, most)) and (not known or match[0] < known[3]):
                end = low + match[1]
                best[key] = (which, max(first, end - len(own)), min(last, end), match[0])
        return best


    def short_documents(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int, int, int]]]:
        """Documents that consist of one of the short texts, in the form of ``search``."""
        for doc in np.flatnonzero(np.diff(bounds) <= GRAM + 1).tolist() if self.short else ():
            own = text[bounds[doc] : bounds[doc + 1]].tobytes()
            start = int(bounds[doc]) + len(own) - len(own.lstrip(b" "))
            for item in self.short.get(own.strip(b" "), ()):
                yield (doc, item), (0, start, start + len(own.strip(b" ")), 0)


def _finder(items: list[tuple[int, str]], edit_share: float) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items, edit_share)
        for batch in batches:
            words = split_words(batch["text"])
            text, source = folded(words.data)
            bounds = np.searchsorted(source, words.offsets)
            best = index.search(text, bounds) | dict(index.short_documents(text, bounds))
            if not best:
                continue
            ids, rows = batch["id"], []
            for (doc, item), (_, start, end, edits) in best.items():
                text_start = words.offsets[doc]
                points = [int(np.count_nonzero((words.data[text_start : source[b] + extra] & 0xC0) != 0x80)) for b, extra in ((start, 0), (end - 1, 1))]
                rows.append({"id": ids[doc].as_py(), "item": item, "start": points[0], "end": points[1], "edits": edits})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("id", pa.int64()), ("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    return find


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", edit_share: float = EDIT_SHARE
) -> DataFrame:
    """One row per document and benchmark text found in it, whole or in part.

    A text is found as a whole with up to ``edit_share`` of its bytes edited,
    and so is any excerpt that holds one of its short parts: every verbatim
    excerpt of 63 bytes or more does, punctuation and repeated spaces not counted.

    Columns: ``id_col``, ``item_col``, ``start`` and ``end`` of the best match
    (code points) and ``edits``.  Case, punctuation and spacing do not count
    as edits.  The benchmark is taken in blocks of bounded size, one pass over
    the documents each.  A benchmark text of fewer than ten bytes is found only
    where it is the whole document.  Null texts hold and match nothing, and neither
    do texts without letters or digits; documents in which nothing is found have
    no row; repeated rows each have their own.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    items = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    found = None
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        part = rows.mapInArrow(_finder(own, edit_share), _HITS)
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text."""
    found = benchmark_passages(docs, benchmark, id_col=id_col, text_col=text_col)
    return docs.join(found.select(F.col(id_col).alias("_found")).distinct(), docs[id_col] == F.col("_found"), "left_anti")
