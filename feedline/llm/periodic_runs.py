"""Stretches of words that repeat themselves, found with a run-length grammar.

A run is a stretch of consecutive words that repeats with its smallest period
at least twice and can't be extended.  The texts of a batch are compressed level
by level: equal neighbours become blocks, then pairs of neighbours become single
symbols, until one symbol is left.  Equal stretches compress alike but for their
ends, so the grammar tells how far two places agree in a few steps up and down
its levels.  Every run with period p covers two neighbouring points of the grid
0, p, 2p, ...; where such points hold the same word, the grammar gives the
exact stretch around them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text

_RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
#: Pairs of grid points compared at once.
PAIRS_AT_ONCE = 1 << 20


class _Level(NamedTuple):
    """Symbols and the groups that become the symbols of the next level."""

    symbols: np.ndarray
    group: np.ndarray
    first: np.ndarray  # of each group, and one past the last
    blocks: bool

    def left(self, at: np.ndarray, step: int) -> np.ndarray:
        """Symbols from ``at`` to the end of its group, going by ``step``."""
        group = self.group[at]
        return self.first[group + 1] - at if step > 0 else at - self.first[group] + 1

    def edge(self, group: np.ndarray, step: int) -> np.ndarray:
        """The symbol of a group that is met first, going by ``step``."""
        return self.first[group] if step > 0 else self.first[group + 1] - 1


class RunLengthGrammar:
    """Block and pair compression of a sequence whose first and last symbols occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        rng, self.levels = np.random.default_rng(0), []
        while len(symbols) > 1:
            symbols = self._grouped(symbols, symbols[1:] == symbols[:-1], blocks=True)
            side = rng.integers(0, 2, int(symbols.max()) + 1).astype(bool)[symbols]
            pairs, reverse = ~side[:-1] & side[1:], side[:-1] & ~side[1:]
            symbols = self._grouped(symbols, max(pairs, reverse, key=np.count_nonzero), blocks=False)

    def _grouped(self, symbols: np.ndarray, joined: np.ndarray, *, blocks: bool) -> np.ndarray:
        """The next level's symbols, where ``joined`` tells which ones share a group with their successor."""
        if not joined.any():
            return symbols
        opens = np.concatenate([[True], ~joined])
        first = np.append(np.flatnonzero(opens), len(symbols))
        self.levels.append(_Level(symbols, np.cumsum(opens) - 1, first, blocks))
        sizes = np.diff(first)
        rest = sizes if blocks else np.where(sizes > 1, symbols[first[1:] - 1] + 1, 0)
        return pd.factorize(symbols[first[:-1]].astype(np.int64) << 32 | rest)[0]

    def agreement(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on (``step`` 1), or back from them (-1)."""
        at, to = a.copy(), b.copy()
        height, climbing = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for level in self.levels:
            x, y = at[climbing], to[climbing]
            same = level.symbols[x] == level.symbols[y]
            climbing, x, y = climbing[same], x[same], y[same]
            if not len(climbing):
                break
            x_left, y_left = level.left(x, step), level.left(y, step)
            x_group, y_group = level.group[x], level.group[y]
            whole = (level.edge(x_group, step) == x) & (level.edge(y_group, step) == y)
            # What is left of a group begun before agrees; if one side has more of a block left, they part after it.
            up = whole | (x_left == y_left)
            past = np.where(whole, 0, step)
            least = step * np.minimum(x_left, y_left)
            at[climbing] = np.where(up, x_group + past, x + least)
            to[climbing] = np.where(up, y_group + past, y + least)
            climbing = climbing[up]
            height[climbing] += 1
        for n in range(int(height.max(initial=0)) - 1, -1, -1):
            level, high = self.levels[n], np.flatnonzero(height > n)
            x, y = level.edge(at[high], step), level.edge(to[high], step)
            agreeing = np.minimum(level.left(x, step), level.left(y, step)) if level.blocks else 1
            move = np.where(level.symbols[x] == level.symbols[y], agreeing, 0) * step
            at[high], to[high] = x + move, y + move
        return np.abs(at - a)


def find_runs(words: np.ndarray, counts: np.ndarray, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period.

    ``words`` holds the word numbers of all texts one after the other, the
    longest text first; places count from its start.  ``counts`` holds the
    number of words of each text.
    """
    # A mark of its own before each text and at the end keeps runs inside the texts.
    ends = np.cumsum(counts)
    marks = int(words.max(initial=-1)) + 1 + np.arange(len(counts) + 1)
    symbols = np.insert(words.astype(np.int64), np.concatenate([[0], ends]), marks)
    grammar, found, pairs, held = RunLengthGrammar(symbols), [], [], 0

    def extend() -> None:
        at = np.concatenate([a for a, _ in pairs])
        period = np.repeat([p for _, p in pairs], [len(a) for a, _ in pairs])
        back = grammar.agreement(at, at + period, -1)
        length = back + grammar.agreement(at, at + period, 1) - 1 + period
        start = at - back + 1
        long = length >= np.maximum(least_length, 2 * period)
        found.append(np.stack([start[long], (start + length)[long], period[long]]))
        pairs.clear()

    fitting = np.searchsorted(-counts, -2 * np.arange(1, int(counts.max(initial=0)) // 2 + 1), "right")
    for period, texts in enumerate(fitting.tolist(), 1):
        if counts[texts - 1] < least_length:
            texts = int(np.searchsorted(-counts, -least_length, "right"))
            if not texts:
                break
        grid = symbols[: ends[texts - 1] + texts : period]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(at):
            pairs.append((at, period))
            held += len(at)
        if held > PAIRS_AT_ONCE:
            extend()
            held = 0
    if pairs:
        extend()
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, end, period = np.concatenate(found, axis=1)
    # A run is met at many grid points, and at multiples of its period; the least one stands first.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    shift = np.searchsorted(ends + np.arange(len(ends)), start, "right") + 1
    order = np.lexsort([period, start])
    return (start - shift)[order], (end - shift)[order], period[order]


def _collapse(least_length: int):
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_trim_whitespace(batch["text"])
            split = pc.ascii_split_whitespace(texts)
            counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
            order = np.argsort(-counts, kind="stable")
            counts = counts[order]
            words = split.take(pa.array(order)).flatten()[: int(counts.sum())]  # empty texts come last
            numbers = words.dictionary_encode().indices.to_numpy()
            start, end, period = find_runs(numbers, counts, least_length)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change[:-1]) == 0
            bounds = np.concatenate([[0], np.cumsum(counts)])
            left = np.concatenate([[0], np.cumsum(kept)])[bounds]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            holder = np.searchsorted(bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - bounds[holder]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(order)), pa.array(counts, pa.int64()), runs, text], names=["doc_id", "n_words", "runs", "text"])

    return collapse


def collapse_repetitions(docs: DataFrame, *, least_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of each text, and the text with each run cut down to its first period.

    Words are whatever space and the characters 0x09 to 0x0D part.  ``runs`` has
    ``start`` (word number from 0), ``length`` and smallest ``period`` of each
    run of at least ``least_length`` words, by start, then period.  ``text``
    holds the words left, joined by single spaces.  Texts that are null or blank
    have no words and no runs; repeated rows and rows without an id are handled
    like any other; no documents give no rows.  A text must fit in a task's
    memory some fifty times over.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(_collapse(least_length), _RUNS)
