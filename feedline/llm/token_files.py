"""Token-id files that can be read one document at a time.

A file holds one zstandard frame per document, in ascending order of document
id, each with its own checksum.  Two skippable frames close it, which ordinary
zstandard readers pass over: the document ids, and the seek table of the
zstandard seekable format (compressed size, plain size and checksum per
frame).  A reader fetches the end of the file, then only the frames it needs.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared_files import open_existing, open_new
from feedline.llm.tables import bounded_batches, whole_text
from feedline.llm.tokens import word_encoder
from feedline.session import fresh_dir
from feedline.sinks.tables import save_table

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min
#: A document's ids are kept in 16 bits where all of them fit.
WIDTHS = {2: np.dtype("<u2"), 4: np.dtype("<u4")}

_FILES = "part long, path string, docs long, tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class TokenFileWriter:
    """Appends documents to one file."""

    def __init__(self, out, level: int = 1):
        self.out, self.compress = out, zstandard.ZstdCompressor(level=level, write_checksum=False).compress
        self.entries, self.doc_ids, self.tokens = [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        wide = 4 if len(ids) and int(ids.max()) > 0xFFFF else 2
        plain = bytes([wide]) + ids.astype(WIDTHS[wide]).tobytes()
        frame = self.compress(plain)
        self.out.write(frame)
        self.entries.append(struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids)

    def close(self) -> None:
        own = np.array(self.doc_ids, dtype="<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(own)) + own)
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Reads chosen documents of one file; only their frames are decompressed."""

    def __init__(self, path: str):
        self.file, self.path = open_existing(path), path
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError(f"no seek table at the end of {path}")
        table = size - 9 - 12 * count
        self.entries = np.frombuffer(self.file.read_at(12 * count, table), dtype="<u4").reshape(count, 3)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * count, table - 8 - 8 * count), dtype="<i8")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.decompress = zstandard.ZstdDecompressor().decompress

    def ids(self, frame: int) -> np.ndarray:
        packed, plain_size, checksum = (int(x) for x in self.entries[frame])
        plain = self.decompress(self.file.read_at(packed, int(self.offsets[frame])), max_output_size=plain_size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"checksum of frame {frame} does not match in {self.path}")
        return np.frombuffer(plain, dtype=WIDTHS[plain[0]], offset=1).astype("<u4")

    def document(self, doc_id: int) -> np.ndarray:
        """Ids of the first document with this id."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.ids(at)

    def close(self) -> None:
        self.file.close()


def _writer(folder: str, tokenizer_json: str, end_id: int) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = word_encoder(tokenizer_json, end_id), None, None
        for batch in batches:
            if batch.num_rows and writer is None:
                out, path = open_new(folder, "tokens", ".zst")
                writer = TokenFileWriter(out)
            texts = encoder.encode_batch(batch["text"])
            for doc_id, ids in zip(batch["id"].to_pylist(), texts, strict=True):
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": len(writer.doc_ids), "tokens": writer.tokens}])

    return write


def write_token_files(docs: DataFrame, tokenizer_json: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids in ascending document order.

    Returns one row per file: ``part`` (its place in the order), ``path``,
    ``docs``, ``tokens`` and ``first_token`` (tokens in all files before it).
    Null texts are empty and hold the end id alone; rows without an id come
    first; repeated ids stay side by side.  No documents, no files.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    folder = fresh_dir(spark, "token-files")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = save_table(ordered.mapInArrow(_writer(folder, tokenizer_json, end_id), _FILES), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            reader, start, out, held = TokenFileReader(row["path"]), row["first_token"], [], 0
            for n, doc_id in enumerate(reader.doc_ids.tolist()):
                ids = reader.ids(n)
                out.append({"doc_id": None if doc_id == NO_ID else doc_id, "start": start, "n_tokens": len(ids), "ids": ids.tobytes()})
                start, held = start + len(ids), held + ids.nbytes
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out)
            reader.close()


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens and its ids as little-endian unsigned 32-bit integers."""
    count = max(1, files.count())
    return files.repartitionByRange(count, "part").mapInArrow(_read, _DOCUMENTS)
