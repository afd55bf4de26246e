"""gzip packing and unpacking of byte payloads, as Arrow-batched UDFs.

Spark SQL has no gzip function, so these two helpers run in Python workers.
They receive whole Arrow batches: a payload column of ``array<tinyint>``
arrives as one contiguous int8 buffer plus offsets, so no per-element
Python objects are built.  Only the zlib call itself is per row.
"""

from __future__ import annotations

import gzip
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Ship this module's code with the UDFs, so Python workers need only the
# standard library, NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default cap on decompressed bytes kept per payload (1 MiB).
DEFAULT_MAX_BYTES = 1 << 20
# The cap of the legacy single-read decoder (256 bytes).
LEGACY_MAX_BYTES = 256

_CHUNK = 1 << 16
# Characters of unpacked text handed back at once.
OUTPUT_CHARS = 16 << 20

UNPACKED_TYPE = "line string, status string, truncated boolean"


def gunzip_text(data: bytes, max_bytes: int = DEFAULT_MAX_BYTES) -> tuple[str, str, bool]:
    """Decode one gzip payload.

    Returns ``(line, status, truncated)``.  ``status`` is ``empty`` for no
    bytes, ``corrupt`` unless the payload is exactly one complete gzip stream,
    else ``ok``.  ``line`` is the first ``max_bytes`` decompressed bytes as
    UTF-8 with each invalid sequence replaced by U+FFFD ('' unless ok), and
    ``truncated`` tells whether more bytes followed.  The rest of the stream is
    still inflated, in bounded chunks, to check that it is complete.
    """
    if not data:
        return "", "empty", False
    inflater = zlib.decompressobj(wbits=31)
    try:
        head = inflater.decompress(data, max_bytes + 1)
        total = len(head)
        while not inflater.eof:
            more = inflater.decompress(inflater.unconsumed_tail, _CHUNK)
            if not more and not inflater.unconsumed_tail:
                break
            total += len(more)
    except zlib.error:
        return "", "corrupt", False
    if not inflater.eof or inflater.unused_data:
        return "", "corrupt", False
    return head[:max_bytes].decode("utf-8", errors="replace"), "ok", total > max_bytes


def gzip_bytes(data: bytes, level: int = 6) -> bytes:
    """gzip ``data`` with a zero modification time, so output is repeatable."""
    return gzip.compress(data, compresslevel=level, mtime=0)


def _rows_of(payload: pa.Array):
    """Yield each row of an ``array<tinyint>`` Arrow column as bytes (or None)."""
    if isinstance(payload, pa.ChunkedArray):
        payload = payload.combine_chunks()
    offsets = payload.offsets.to_numpy(zero_copy_only=False)
    values = payload.values
    raw = values.buffers()[1]
    base = values.offset
    view = memoryview(raw)[base : base + len(values)] if raw is not None else memoryview(b"")
    valid = payload.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(payload)):
        if not valid[i]:
            yield None
        else:
            yield view[offsets[i] : offsets[i + 1]].tobytes()


def _unpacked_array(rows: list[tuple]) -> pa.Array:
    lines, states, cut = zip(*rows, strict=True)
    return pa.StructArray.from_arrays(
        [pa.array(lines, pa.string()), pa.array(states, pa.string()), pa.array(cut, pa.bool_())],
        names=["line", "status", "truncated"],
    )


def unpack_payload(payload: Column, max_bytes: int = DEFAULT_MAX_BYTES) -> Column:
    """Struct ``(line, status, truncated)`` of a gzip payload column (array<tinyint>)."""
    cap = int(max_bytes)
    if cap < 1:
        raise ValueError("max_bytes must be positive")

    @arrow_udf(UNPACKED_TYPE)
    def _unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, held = [], 0
            for data in _rows_of(batch):
                rows.append((None, None, None) if data is None else gunzip_text(data, cap))
                held += len(rows[-1][0] or "")
                # A small payload may unpack to a thousand times its size, so the text decides where to cut.
                if held >= OUTPUT_CHARS:
                    yield _unpacked_array(rows)
                    rows, held = [], 0
            if rows:
                yield _unpacked_array(rows)

    return _unpack(payload)


def pack_text(text: Column, level: int = 6) -> Column:
    """gzip of a string column's UTF-8 bytes, as ``array<tinyint>`` (signed bytes)."""

    @arrow_udf("array<tinyint>")
    def _pack(t: pa.Array) -> pa.Array:
        if isinstance(t, pa.ChunkedArray):
            t = t.combine_chunks()
        blobs = [None if s is None else gzip_bytes(s.encode("utf-8"), level) for s in t.to_pylist()]
        sizes = np.fromiter((0 if b is None else len(b) for b in blobs), dtype=np.int64, count=len(blobs))
        offsets = np.zeros(len(blobs) + 1, dtype=np.int32)
        np.cumsum(sizes, out=offsets[1:])
        flat = np.frombuffer(b"".join(b for b in blobs if b is not None), dtype=np.int8)
        mask = pa.array([b is None for b in blobs], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int8()), mask=mask)

    return _pack(text)
