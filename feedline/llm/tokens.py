"""Subword ids over large corpora, encoding each distinct word once.

Both kinds of tokenizer read here cut a text before every space that a visible
character follows, and never merge across a cut.  So a text's ids are the ids
of its words put together.  Arrow splits the texts and numbers their distinct
words, and a task needs the tokenizer only for words it has not met before.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words a worker remembers; the first ones it meets are the common ones. Beyond so many ids it starts afresh.
MAX_WORDS = 900_000
MAX_IDS = 12_000_000
#: New words encoded in one go.
WORDS_AT_ONCE = 100
#: Characters looked up at once; longer texts are cut between two words.
PIECE_CHARS = 1_000_000

_BEFORE_WORD = re.compile(r" (?=\S)")


def read_tokenizer(path: str | None = None, *, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content, small enough to travel with the tasks.

    ``path`` defaults to the file ``name`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _cuts_at_spaces(spec: dict) -> bool:
    """Whether words can be encoded apart: a plain byte-level tokenizer, or one that drops white space first."""
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel":
        return spec.get("normalizer") is None and not pre.get("add_prefix_space") and pre.get("use_regex", True)
    first = (pre.get("pretokenizers") or [{}])[0]
    pattern = (first.get("pattern") or {}).get("Regex", " ")
    return first.get("behavior") == "Removed" and bool(first.get("invert")) and " " not in pattern and r"\s" not in pattern.replace(r"[^\s", "")


class WordEncoder:
    """Encodes texts to ids, each text followed by ``end_id``.

    The names of special tokens are ordinary text where a document holds them,
    so no document can smuggle in a control id.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not _cuts_at_spaces(json.loads(tokenizer_json)):
            raise ValueError("the tokenizer may merge across spaces, so its words can't be encoded apart")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.opens_word = self._opening_ids()
        self.end_id = end_id
        self._forget()

    def _opening_ids(self) -> np.ndarray | None:
        """For a byte-level tokenizer, which ids begin with a space; others don't keep spaces."""
        if self.tokenizer.normalizer is not None:
            return None
        opens = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        return opens

    def _forget(self) -> None:
        self.index: defaultdict[str | None, int] = defaultdict(count().__next__)
        self.index[None]  # stands for the end of a text
        self.ids = _Column(np.uint32, [self.end_id])
        self.starts = _Column(np.int64, [0])
        self.lengths = _Column(np.int32, [1])
        self.inner_blanks = _Column(bool, [False])

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Each word's number; words not met before are encoded."""
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        fresh = len(self.index) - self.starts.size
        if fresh:
            new = list(islice(reversed(self.index), fresh))[::-1]
            ids, lengths = self._encode_words(new)
            self.starts.extend(self.ids.size + np.cumsum(lengths, dtype=np.int64) - lengths)
            self.lengths.extend(lengths)
            self.ids.extend(ids)
            self.inner_blanks.extend(np.fromiter((not w or (w[0] != " " and w[0].isspace()) for w in new), bool, fresh))
        return at

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has."""
        ids, lengths = [], []
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            if self.opens_word is not None and " " not in "".join(some):
                own = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, dtype=np.uint32)
                bounds = np.flatnonzero(self.opens_word[own])
                ids.append(own)
                lengths.append(np.diff(bounds, append=len(own)))
                continue
            # A key that begins with a space is the first word of a text, which has no space before it.
            spelt = [w[1:] if w[:1] == " " else " " + w for w in some]
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(spelt, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _trim(self) -> None:
        """Forget the words met last, once there are too many."""
        if self.ids.size > MAX_IDS:
            self._forget()
        elif self.starts.size > MAX_WORDS:
            for _ in range(self.starts.size - MAX_WORDS):
                self.index.popitem()
            self.index.default_factory = count(MAX_WORDS).__next__
            self.ids.size = int(self.starts.data[MAX_WORDS])
            self.starts.size = self.lengths.size = self.inner_blanks.size = MAX_WORDS

    def _encode_some(self, texts: pa.Array, *, ended: bool = True) -> list[np.ndarray]:
        """Ids of each text, with the end id if ``ended``."""
        self._trim()
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        at = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        firsts = coded.dictionary.take(coded.indices.take(pa.array(bounds[:-1]))).to_pylist()
        at[bounds[:-1]] = self._look_up([" " + w for w in firsts])
        odd = np.logical_or.reduceat(self.inner_blanks.values()[at], bounds[:-1])
        if odd.any():  # two blanks in a row somewhere
            parts = np.split(at, bounds[1:-1])
            for i in np.flatnonzero(odd).tolist():
                own = _BEFORE_WORD.split(texts[i].as_py())
                own[0] = " " + own[0]
                parts[i] = self._look_up(own)
            at, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        if ended:
            at = np.insert(at, bounds[1:], 0)
            bounds = bounds + np.arange(len(bounds))
        lengths = self.lengths.values()[at]
        upto = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids.values()[np.repeat(self.starts.values()[at] - upto + lengths, lengths) + np.arange(upto[-1])]
        return np.split(ids, upto[bounds[1:-1] - 1])

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each whole text (null: empty), its ids and the end id as unsigned 32-bit integers."""
        texts = texts.cast(pa.string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        group = np.cumsum(sizes, dtype=np.int64) // PIECE_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)] if len(texts) else [0]
        for begin, end in zip(cuts, cuts[1:]):
            # The text that crosses into a group's stretch comes first in it and may be very long.
            if sizes[begin] > PIECE_CHARS:
                yield self._encode_long(texts[begin].as_py())
                begin += 1
            if begin < end:
                yield from self._encode_some(texts[begin:end])

    def _encode_long(self, text: str) -> np.ndarray:
        parts = []
        while len(text) > PIECE_CHARS and (cut := _BEFORE_WORD.search(text, PIECE_CHARS)):
            parts += self._encode_some(pa.array([text[: cut.start()]]), ended=False)
            text = text[cut.start() :]
        return np.concatenate(parts + self._encode_some(pa.array([text])))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return WordEncoder(tokenizer_json, end_id)


class _Column:
    """A growing array."""

    def __init__(self, dtype: type, first: list):
        self.data, self.size = np.array(first, dtype=dtype), len(first)

    def extend(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.data):
            self.data = np.resize(self.data, 2 * (self.size + len(more)))
        self.data[self.size : self.size + len(more)] = more
        self.size += len(more)

    def values(self) -> np.ndarray:
        return self.data[: self.size]
