"""A text quality score from an additive model with pairwise interactions.

Each text is described by a few shape features.  The model is a lookup table
per feature and per chosen pair of features: boosting goes round the features
again and again, fits a shallow tree to what the others leave unexplained and
adds its steps to that feature's table.  Scoring a text means finding its bins
and adding up their table entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text
from feedline.sinks.tables import save_table
from feedline.llm.words import mixed, split_words, window_hashes

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "shout_share", "stop_share",
    "line_share", "distinct_words", "same_as_previous", "top_word_share", "distinct_triples",
)
#: Labelled rows that a model is fitted on at most; a hash of the id chooses them.
MAX_TRAINING_ROWS = 60_000

_UPPER, _LETTER, _DIGIT, _SYMBOL, _SHOUT, _STOP, _LINE = range(7)
_CLASSES = np.zeros((7, 256), dtype=np.uint8)
for _row, _chars in (
    (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_LETTER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (_DIGIT, b"0123456789"), (_SYMBOL, b"#$%&*+/<=>@[\\]^_`{|}~"), (_SHOUT, b"!?"), (_STOP, b".,;:"), (_LINE, b"\n"),
):
    _CLASSES[_row, list(_chars)] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; an empty text has all zeros."""
    words = split_words(texts)
    docs, size = len(texts), np.diff(words.offsets)
    filled = np.flatnonzero(size)
    counts = np.zeros((7, docs))
    if len(filled):
        for k in range(7):
            counts[k, filled] = np.add.reduceat(_CLASSES[k][words.data], words.offsets[filled], dtype=np.int64)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(docs), n_words)
    hashes = words.hashes(lower=True)
    distinct, top = _distinct(hashes, owner, docs)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    triples = window_hashes(hashes, 3)
    inside = owner[2:] == owner[: len(triples)]
    threes, _ = _distinct(triples[inside], owner[: len(triples)][inside], docs)
    some, w = np.maximum(size, 1), np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), np.bincount(owner, words.ends - words.starts, docs) / w,
        counts[_UPPER] / np.maximum(counts[_LETTER], 1), counts[_DIGIT] / some, counts[_SYMBOL] / some, counts[_SHOUT] / some,
        counts[_STOP] / some, counts[_LINE] / some, distinct / w, np.bincount(owner, again, docs) / w, top / w,
        threes / np.maximum(n_words - 2, 1),
    ])


def _distinct(hashes: np.ndarray, owner: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how many different hashes it has, and how often its commonest occurs."""
    _, first, times = np.unique(mixed(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True, return_counts=True)
    top = np.zeros(docs, dtype=np.int64)
    np.maximum.at(top, owner[first], times)
    return np.bincount(owner[first], minlength=docs), top


def _featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.FixedSizeListArray.from_arrays(pa.array(text_features(batch["text"]).ravel()), len(FEATURES))
        yield pa.RecordBatch.from_arrays([batch["id"], values.cast(pa.list_(pa.float64()))], names=["id", "features"])


def describe_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``features`` of every whole text, saved for fitting and scoring."""
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_text(text_col).alias("text"))
    return save_table(rows.mapInArrow(_featurise, "id long, features array<double>"), "text-features")


@dataclass
class AdditiveModel:
    """Bin edges per feature and the lookup tables that a score adds up."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[a] // COARSE, bins[b] // COARSE]
        return 1 / (1 + np.exp(-total))


#: Bins of a feature, and how many of them make one bin of a pair's table.
BINS, COARSE = 32, 4
SMOOTHING = 2.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Along the last axis: the gain of the best cut and the bins before it."""
    left_g, left_h = np.cumsum(g, -1)[..., :-1], np.cumsum(h, -1)[..., :-1]
    gains = _gain(left_g, left_h) + _gain(g.sum(-1, keepdims=True) - left_g, h.sum(-1, keepdims=True) - left_h)
    at = gains.argmax(-1)
    return np.take_along_axis(gains, at[..., None], -1)[..., 0], at + 1


def _tree_steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a shallow tree over one feature's bins."""
    if depth and len(g) > 1:
        gain, at = _best_cut(g, h)
        if gain > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree_steps(g[:at], h[:at], depth - 1), _tree_steps(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SMOOTHING))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first feature once and the second on either side."""
    best, steps = -1.0, np.zeros_like(g)
    up_g, up_h = np.cumsum(g, 0)[:-1], np.cumsum(h, 0)[:-1]
    low_g, low_h = g.sum(0) - up_g, h.sum(0) - up_h
    (upper, cut_up), (lower, cut_low) = _best_cut(up_g, up_h), _best_cut(low_g, low_h)
    at = int((upper + lower).argmax())
    best = float((upper + lower)[at] - _gain(g.sum(), h.sum()))
    for rows, cut in ((slice(0, at + 1), cut_up[at]), (slice(at + 1, None), cut_low[at])):
        for cols in (slice(0, cut), slice(cut, None)):
            steps[rows, cols] = g[rows, cols].sum() / (h[rows, cols].sum() + SMOOTHING)
    return best, steps


def fit_model(x: np.ndarray, y: np.ndarray, *, rounds: int = 150, rate: float = 0.15, pairs: int = 6) -> AdditiveModel:
    """Boost the tables of single features first, then those of the best pairs."""
    model = AdditiveModel()
    if not len(y):
        return model
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model.base = float(np.log(share / (1 - share)))
    model.edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(x.shape[1])]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(x), np.full(len(y), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for own, table in zip(bins, model.tables, strict=True):
            g, h = residuals()
            steps = rate * _tree_steps(np.bincount(own, g, BINS), np.bincount(own, h, BINS))
            table += steps
            total += steps[own]
    side = BINS // COARSE
    cells = {(a, b): bins[a] // COARSE * side + bins[b] // COARSE for a, b in combinations(range(len(bins)), 2)}

    def histogram(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        g, h = residuals()
        return np.bincount(cell, g, side * side).reshape(side, side), np.bincount(cell, h, side * side).reshape(side, side)

    gains = {pair: _pair_tree(*histogram(cell))[0] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=lambda p: -gains[p])[:pairs]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            steps = rate * _pair_tree(*histogram(cells[pair]))[1]
            table += steps
            total += steps.ravel()[cells[pair]]
    return model


def fit_on_labels(described: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality", usable: Column | None = None) -> AdditiveModel:
    """Fit on at most :data:`MAX_TRAINING_ROWS` labelled texts.

    ``usable`` restricts which rows (by ``id``) may be learnt from.  Rows
    without an id or label are skipped.  Without any labels every score is 0.5.
    """
    marks = labels.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("double").alias("label"))
    marks = marks.where("id is not null and label is not null")
    rows = described.join(marks if usable is None else marks.where(usable), "id")
    sample = rows.orderBy(F.xxhash64("id"), "id", "label").limit(MAX_TRAINING_ROWS).select("features", "label").toArrow()
    x = np.array(sample["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit_model(x, sample["label"].to_numpy())


def score_texts(described: DataFrame, model: AdditiveModel, *, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for label 1) of every described text."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            values = model.score(x) if model.edges else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values)], names=["id", "score"])

    return described.select("id", "features").mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)
