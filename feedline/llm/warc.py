"""Web archives: writing captures as WARC files and assembling them again.

A capture is three records: the request, the response (or a revisit, when an
equal payload is archived elsewhere) and metadata.  Request and metadata name
the capture they belong to in WARC-Concurrent-To, which is what the reader
groups by to give one nested row per capture.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared_files import open_existing, open_new
from feedline.llm.tables import bounded_batches
from feedline.session import fresh_dir
from feedline.sinks.tables import save_table

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_FILES = "path string, captures long"
_RECORDS = (
    "record_type string, record_id string, concurrent_to string, target_uri string, warc_date string, "
    "payload_bytes long, payload_digest string, page_id long, refers_to long, payload binary"
)


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, fields: dict[str, str]) -> bytes:
    """One record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "Content-Type": content_type, **fields}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _capture(page_id: int | None, url: str, payload: bytes, sha1: bytes, original: dict | None, date: str) -> Iterator[bytes]:
    """The records of one capture; ``original`` is the page whose response holds the same payload."""
    main, at = f"<urn:uuid:{uuid.uuid4()}>", {"WARC-Target-URI": url}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = {"WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode()}
    ours = {} if page_id is None else {"page-id": page_id}
    if original is None:
        yield _record("response", main, date, "application/http; msgtype=response", http + payload, at | digest)
    else:
        same = {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": _safe(original["url"]), "WARC-Refers-To-Date": date}
        yield _record("revisit", main, date, "application/http; msgtype=response", http, at | digest | same)
        ours["refers-to-page-id"] = original["page_id"]
    parts = urlsplit(url) if "[" not in url and "]" not in url else urlsplit("")
    asked = f"GET {parts.path or '/'} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
    yield _record("request", f"<urn:uuid:{uuid.uuid4()}>", date, "application/http; msgtype=request", asked, at | {"WARC-Concurrent-To": main})
    about = "".join(f"{k}: {v}\r\n" for k, v in ours.items()).encode()
    yield _record("metadata", f"<urn:uuid:{uuid.uuid4()}>", date, "application/warc-fields", about, at | {"WARC-Concurrent-To": main})


def _safe(url: str | None) -> str:
    return _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown")


def _writer(folder: str, date: str, file_bytes: int) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, captures, size = None, None, 0, 0
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    (out, path), captures, size = open_new(folder, "pages", ".warc.gz"), 0, 0
                payload = row["html"].encode("utf-8")
                for record in _capture(row["page_id"], _safe(row["url"]), payload, bytes.fromhex(row["sha1"]), row["original"], date):
                    out.write(record)
                    size += len(record)
                captures += 1
                if size >= file_bytes:
                    out.close()
                    done.append({"path": path, "captures": captures})
                    out = None
        if out is not None:
            out.close()
            done.append({"path": path, "captures": captures})
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return write


def write_archives(pages: DataFrame, *, revisit_bytes: int = 1000, file_bytes: int = 64 << 20) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html); returns one row per file.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the largest page_id is archived as a response and the others as revisits
    of it.  Null html is an empty payload.  Rows repeated with that largest
    page_id are each archived as responses; a null page_id is the smallest.
    """
    spark = pages.sparkSession
    bounded_batches(spark)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    large = F.octet_length("html") >= revisit_bytes
    newest = rows.where(large).groupBy("sha1").agg(F.max(F.struct("page_id", "url")).alias("newest"), F.count(F.lit(1)).alias("copies"))
    # Saved, so that it is either small enough to send to all tasks or a plain shuffle, whose hot payloads Spark splits.
    copied = save_table(newest.where("copies > 1").select(F.col("sha1").alias("same"), "newest"), "copied-payloads")
    # Small pages match nothing; their own numbers spread them.
    key = F.when(large, F.col("sha1")).otherwise(F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    marked = rows.join(copied, key == F.col("same"), "left")
    original = F.when(~F.col("newest.page_id").eqNullSafe(F.col("page_id")), F.col("newest"))
    folder, date = fresh_dir(spark, "archives"), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = marked.select("page_id", "url", "html", "sha1", original.alias("original")).mapInArrow(_writer(folder, date, file_bytes), _FILES)
    return save_table(written, "archive-list")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("the archive ends inside a record")
        yield fields, block


def _number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines())
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    kind = fields["warc-type"]
    row = {
        "record_type": kind, "record_id": fields["warc-record-id"], "concurrent_to": fields.get("warc-concurrent-to"),
        "target_uri": fields.get("warc-target-uri"), "warc_date": fields.get("warc-date"),
        "payload_bytes": None, "payload_digest": None, "page_id": None, "refers_to": None, "payload": None,
    }
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        row["payload_digest"] = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if kind == "revisit":
            row["payload_bytes"] = _number(_fields(head), "content-length")
        else:
            row["payload_bytes"] = len(payload)
            if hashlib.sha1(payload).hexdigest() != row["payload_digest"]:
                raise ValueError(f"the payload of {row['record_id']} does not match its digest")
            row["payload"] = payload if payloads else None
    elif kind == "metadata":
        about = _fields(block)
        row |= {"page_id": _number(about, "page-id"), "refers_to": _number(about, "refers-to-page-id")}
    return row


def _reader(payloads: bool) -> Callable:
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in _RECORDS.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with open_existing(path) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) as stream:
                    for fields, block in read_records(stream):
                        rows.append(_row(fields, block, payloads))
                        held += 500 + len(block) * payloads
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read


def read_captures(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """One nested row per capture of the archives: ``capture``, ``request`` and ``metadata``.

    Records are matched by WARC-Concurrent-To.  A capture without a request or
    metadata record has null there; of several, the first by record id is
    taken.  ``payloads=False`` checks payloads against their digests but
    leaves them out.
    """
    count = max(1, files.count())
    records = files.repartition(count, "path").mapInArrow(_reader(payloads), _RECORDS)
    is_main = F.col("record_type").isin("response", "revisit")
    main = F.struct("record_id", "record_type", "target_uri", "warc_date", "payload_bytes", "payload_digest", "payload")
    request = F.struct("record_id", "target_uri", "warc_date")
    metadata = F.struct("record_id", "page_id", "refers_to")
    grouped = records.groupBy(F.when(is_main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id")).agg(
        F.min(F.when(is_main, main)).alias("capture"),
        F.min(F.when(F.col("record_type") == "request", request)).alias("request"),
        F.min(F.when(F.col("record_type") == "metadata", metadata)).alias("metadata"),
    )
    return grouped.where("capture is not null").drop("capture_id")
