"""Words of a batch of texts as arrays: where they are, and a hash of each.

Words are runs of bytes other than space and 0x09-0x0D, unchanged.  All of a
batch is worked on at once, without a Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TAIL = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``starts``/``ends`` are byte places in ``data``; text i has the words from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, *, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        data = _LOWER[self.data] if lower else self.data
        padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
        eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        left = self.ends - self.starts
        out = left.astype(np.uint64) * _ODD[0]
        at, who = self.starts, None
        while len(at):
            value = eights[at] & _TAIL[np.minimum(left, 8)]
            if who is None:
                out = mixed(out ^ value)
            else:
                out[who] = mixed((out[who] + _ODD[1]) ^ value)
            more = np.flatnonzero(left > 8)
            who = more if who is None else who[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def split_words(texts: pa.Array) -> Words:
    """The words of each text; null texts have none."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A text's first and last bytes bound their words whatever the next text holds.
    held = offsets[:-1][offsets[1:] > offsets[:-1]]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    begins[held] = inside[held]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """A hash of every ``size`` words in a row; entry i starts at word i, ends included.

    Windows that run past the last word are left out; those that cross from
    one text into the next are for the caller to skip.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    base = _ODD[lane]
    total, covered, power, step, left = None, 0, hashes, 1, size
    factor = base
    while left:
        if left & 1:
            n = len(hashes) - covered - step + 1
            if total is None:
                total = power[:n]
            else:
                total = total[:n] * factor + power[covered : covered + n]
            covered += step
        left >>= 1
        if left:
            power = power[: len(power) - step] * factor + power[step:]
            factor = np.uint64(int(factor) ** 2 & 0xFFFFFFFFFFFFFFFF)
            step *= 2
    return mixed(total[: len(hashes) - size + 1])
