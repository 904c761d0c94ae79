"""Web archives: a writer with revisit records and a splittable reader.

Each record is a gzip member of its own, so an archive can be read from any
record on. The reader cuts the files into byte ranges. A task looks in its range
for the bytes that open a gzip member, and takes a place for a record only if it
unpacks to a WARC header, since the same bytes also occur inside compressed
data. It owns the records that start in its range and reads the last one past
the end. No index and no pass over whole files is needed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored
from learnlytics.llm.hashing import blocks
from learnlytics.sources.tables import read_table
from learnlytics.sources.workspace import fresh_dir

#: Payloads of fewer bytes are stored each time.
LEAST_REVISIT = 1000
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2026-01-01T00:00:00Z"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def header_value(text: str) -> str:
    """A text that stays on its header line."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the headers of the response, with its length, but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {header_value(url)}")
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    squeeze = zlib.compressobj(wbits=31)
    return squeeze.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parsed(raw: bytes) -> dict[str, Any]:
    """The fields of one unpacked record; the digest of a stored payload is taken from its bytes."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    named = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page_of(fields.get("warc-refers-to")),
        "payload_bytes": int(headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": named if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def member(file: BinaryIO, data: bytes, at: int) -> tuple[bytes | None, bytes]:
    """The record whose gzip member opens ``data`` at ``at`` and the bytes after it; None if there is none.

    More is read from ``file`` as far as the member reaches.
    """
    unpack, out, given = zlib.decompressobj(wbits=31), [], data[at:]
    while True:
        try:
            out.append(unpack.decompress(given))
        except zlib.error:
            return None, b""
        start = b"".join(out) if len(out) < 3 else b"WARC/"
        if not start[:5] == b"WARC/"[: len(start)]:
            return None, b""
        if unpack.eof:
            return (b"".join(out), unpack.unused_data) if start else (None, b"")
        given = file.read(CHUNK)
        if not given:
            return None, b""


def records_in(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The records that start in ``[start, end)`` of an archive."""
    file.seek(start)
    data, at = file.read(min(CHUNK, end - start + 2)), start
    while at < end:
        found = data.find(GZIP_MAGIC)
        if found < 0 or at + found >= end:
            keep = data[-2:]
            more = file.read(CHUNK) if found < 0 else b""
            if not more:
                return
            at += len(data) - len(keep)
            data = keep + more
            continue
        raw, rest = member(file, data, found)
        if raw is None:
            # Not a record: look on behind this place, with the file back where ``data`` ends.
            file.seek(at + len(data))
            data, at = data[found + 1 :], at + found + 1
            continue
        yield raw
        at = file.tell() - len(rest)
        data = rest or file.read(CHUNK)


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` and ``size`` of each archive.

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one with
    the largest id is stored as response and the others refer to it; rows that
    repeat this id are all responses. A null ``html`` is an empty payload. Rows
    without an id are stored as responses.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= least_revisit
    repeated = (
        rows.where(large)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "latest")
    )
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, size = None, 0
        for batch in batches:
            for part in blocks(batch, "html"):
                if file is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                for page_id, url, html, refers_to in zip(*(part[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                    size += file.write(record(page_id, url, html.encode(), refers_to))
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size}])

    return stored(rows.mapInArrow(write, "path string, size long"), "archives-manifest")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """The records of ``archives`` (``path``, ``size``), read in ranges of about ``split_bytes``."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.where("size > 0").withColumn("start", start)
    ranges = ranges.withColumn("end", F.least("size", F.col("start") + split_bytes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for raw in records_in(file, row["start"], row["end"]):
                        fields = parsed(raw)
                        held.append(fields if payloads else fields | {"payload": None})
                        size += len(raw) if payloads else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    # With a stated number, Spark doesn't merge the short list of ranges into one task.
    return ranges.repartition(max(ranges.count(), 1), "path", "start").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what each record holds."""
    archives = write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(archives, payloads=False).drop("payload")
