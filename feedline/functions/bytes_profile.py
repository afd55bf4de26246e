"""Byte-value profiles of payload arrays.

A profile maps each distinct signed byte value of a payload, as decimal text,
to its number of occurrences.  The counting is vectorised with NumPy over short
runs of rows: one ``bincount`` over (row, byte) pairs, then the non-zero
cells become the map entries.  It runs beside the gzip helper, which already
receives the payload column, so the payload crosses to Python once.
(A pure SQL version needs a lambda per element that re-sorts the payload on
every call inside Spark's higher-order functions, which is quadratic.)
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_TYPE = "map<string,int>"
# Rows and payload bytes counted at once, which bound the memory of a worker.
RUN_ROWS = 1000
RUN_BYTES = 1 << 20


def profile_batch(payload: pa.Array) -> pa.Array:
    """Byte profiles of an Arrow ``list<int8>`` array (null rows stay null)."""
    return pa.concat_arrays(profile_runs(payload))


def profile_runs(payload: pa.Array) -> Iterator[pa.Array]:
    """The profiles of ``payload`` in parts, one per run of rows; an empty array gives one empty part."""
    if isinstance(payload, pa.ChunkedArray):
        payload = payload.combine_chunks()
    offsets, start = payload.offsets.to_numpy(zero_copy_only=False), 0
    while start < len(payload) or not start:
        fitting = int(np.searchsorted(offsets, int(offsets[start]) + RUN_BYTES, "right")) - 1 if len(payload) else 0
        end = max(start + 1, min(start + RUN_ROWS, fitting))
        yield _profile_run(payload.slice(start, end - start))
        start = end


def _profile_run(payload: pa.Array) -> pa.Array:
    n = len(payload)
    key_text = pa.array([str(v) for v in range(-128, 128)], pa.string())
    offsets = payload.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    values = payload.values.to_numpy(zero_copy_only=False)
    valid = payload.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    keep = np.repeat(valid, lengths)
    picked = values[offsets[0]:offsets[-1]][keep] if n else np.zeros(0, dtype=np.int8)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)[keep]
    cells = np.bincount(rows * 256 + (picked.astype(np.int64) + 128), minlength=n * 256).reshape(n, 256)
    nz_rows, nz_vals = np.nonzero(cells)
    counts = cells[nz_rows, nz_vals].astype(np.int32)
    per_row = np.bincount(nz_rows, minlength=n)
    map_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(per_row, out=map_offsets[1:])
    keys = key_text.take(pa.array(nz_vals, pa.int64()))
    return pa.MapArray.from_arrays(
        pa.array(map_offsets, pa.int32()), keys, pa.array(counts, pa.int32()), mask=pa.array(~valid)
    )


def byte_counts(payload: Column) -> Column:
    """``map<string,int>`` profile of an ``array<tinyint>`` payload column.

    Keys are signed byte values as decimal text, in ascending order; values sum
    to the payload length; an empty payload gives an empty map.  Profiles, larger
    than their payloads, are handed back run by run, so a worker never holds those
    of a whole batch.
    """

    @arrow_udf(PROFILE_TYPE)
    def _profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from profile_runs(batch)

    return _profile(payload)


def all_byte_counts(profile: Column) -> Column:
    """A profile as an array of 256 counts, from byte value -128 to 127."""

    @arrow_udf("array<int>")
    def _spread(p: pa.Array) -> pa.Array:
        if isinstance(p, pa.ChunkedArray):
            p = p.combine_chunks()
        offsets = p.offsets.to_numpy(zero_copy_only=False)
        used = slice(offsets[0], offsets[-1])
        cells = np.zeros((len(p), 256), dtype=np.int32)
        rows = np.repeat(np.arange(len(p)), np.diff(offsets))
        cells[rows, p.keys.cast(pa.int16()).to_numpy(zero_copy_only=False)[used] + 128] = p.items.to_numpy(zero_copy_only=False)[used]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * 256), pa.array(cells.reshape(-1)))

    return _spread(profile)
