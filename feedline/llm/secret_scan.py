"""Secrets in text, source code and configuration.

Three plain patterns find secrets by their shape.  Beyond them, every ``name =
literal`` or ``name: literal`` is lexed into a pair, names used as values are
replaced by the literals assigned to them earlier, and a literal is reported
when the name it ends up in is sensitive and the literal looks like a secret.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import bounded_batches, whole_text

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "literal")

#: Parts of names that hold secrets, with how strongly they say so.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 0.9, "auth": 0.6, "private": 0.5, "access": 0.3, "api": 0.3, "client": 0.2,
    "signing": 0.4, "encryption": 0.4, "key": 0.4, "pass": 0.6, "bearer": 0.8, "dsn": 0.5,
}
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|redacted|your[_-]|dummy|^(none|null|true|false|undefined)$|^[x*.]+$|^[$<{%]")
MIN_LITERAL, REPORTED_SCORE = 8, 0.55

# A name with the operator after it. Names are taken whole, so a text is searched in linear time.
_TARGET = re.compile(r"(?<![\w.-])([\w.-]++)[\"']?\]?[ \t]*+([=!<>]=+|=>|:=|[:=])")
_NAME_START = re.compile(r"[A-Za-z_]")
_VALUE = re.compile(r"[ \t]*(?:[brufBRUF]{0,2}(?:\"(?P<dq>(?:[^\"\\\n]|\\.)*)\"|'(?P<sq>(?:[^'\\\n]|\\.)*)')|(?P<bare>[^\s\"'#;,(){}\[\]]+))")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Span(NamedTuple):
    """A finding; ``start`` and ``end`` are code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


def name_score(name: str) -> float:
    """How sensitive an assignment's target is, from 0 to 1."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in set(parts)))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret: varied characters, no placeholder."""
    if len(value) < MIN_LITERAL or PLACEHOLDER.search(value) or any(c.isspace() for c in value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    mixed = any(c.isdigit() for c in value) + any(c.isalpha() for c in value) + any(not c.isalnum() for c in value)
    return min(1.0, entropy / 4 * (0.6 + 0.2 * mixed))


def assignments(text: str) -> Iterator[tuple[str, int, int]]:
    """Each target name with the span of the literal it holds, constants resolved."""
    constants: dict[str, tuple[int, int]] = {}
    for target in _TARGET.finditer(text):
        begin = _NAME_START.search(target[1])
        compares = target[2][0] in "=!<>" and target[2][1:2] == "="
        value = _VALUE.match(text, target.end()) if begin and not compares else None
        if value is None:
            continue
        name = target[1][begin.start() :]
        if value["bare"] is not None:
            span = constants.get(value["bare"], value.span("bare"))
        else:
            span = value.span("dq" if value["dq"] is not None else "sq")
        constants[name] = span
        yield name, *span


def find_secrets(text: str) -> list[Span]:
    """All findings of a text by start, then kind."""
    assigns = ":" in text or "=" in text
    found = [Span("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if assigns else []
    found += [Span("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    taken = _merged(found)
    added: dict[tuple[int, int], Span] = {}
    for name, start, end in assignments(text) if assigns else ():
        score = name_score(name)
        if score and (score := score * literal_score(text[start:end])) >= REPORTED_SCORE and not _meets(taken, start, end):
            if (start, end) not in added or added[start, end].score < score:
                added[start, end] = Span("literal", start, end, name, score)
    return sorted([*found, *added.values()], key=lambda s: (s.start, KINDS.index(s.kind)))


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that the spans cover, apart and in order."""
    out: list[tuple[int, int]] = []
    for s in sorted(spans, key=lambda s: s.start):
        if out and s.start < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s.end))
        else:
            out.append((s.start, s.end))
    return out


def _meets(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    before = bisect_left(taken, (end, 0))
    return before > 0 and taken[before - 1][1] > start


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[s._asdict() for s in find_secrets(text)] for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(_SPAN))], names=["id", "spans"])


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of findings.

    Kinds are ``assign``, ``access`` and ``hex`` for the plain patterns and
    ``literal`` for what lexing adds; added spans never overlap the others.
    Null texts count as empty and have no spans.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = "array<struct<kind:string,start:bigint,end:bigint,name:string,score:double>>"
    return rows.mapInArrow(_scan, f"id {kind}, spans {fields}").withColumnRenamed("id", id_col)
