"""Web archives (WARC) written and read as streams of payload chunks.

A payload never has to fit one buffer on its way through Python: it travels as rows of a
record, a chunk number and some bytes, each with the SHA-1 of the payload up to there.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.llm.storage import stored
from moodring.session import fresh_dir

CHUNK = 1 << 15

CHUNKS = ("page_id long, url string, record_type string, refers_to long, declared_digest string, declared_bytes long, "
          "chunk int, data binary, payload_bytes long, payload_digest string, is_last boolean")


def _head(row: dict, date: str) -> bytes:
    """The record's header and the HTTP header that starts its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(row['page_id'])}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['size'])}",
    ]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _writer(folder: str, date: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A lost task is run again under another name; only files that a finished task lists are ever read.
        path, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk"] == 0:
                        member, records = zlib.compressobj(wbits=31), records + 1
                        out.write(member.compress(_head(row, date)))
                    out.write(member.compress(row["data"]))
                    if row["is_last"]:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return write


def write_archives(pages: DataFrame, html: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to gzipped WARC files in the shared folder; returns ``path``, ``records``.

    The payload is the page's HTML in UTF-8, empty for null.  Of pages with equal payloads of
    at least ``min_revisit_bytes`` bytes, the one with the smallest ``page_id`` is written in
    full and the others as revisits of it.  Rows that repeat that ``page_id``, and those
    without one, are written in full.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1 AND first IS NOT NULL").select("digest", "first"))
    rows = rows.join(stored(repeated, "repeated-payloads"), "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
    last = F.when(F.col("refers_to").isNull(), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / CHUNK)).otherwise(F.lit(0)).cast("int")
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).otherwise(F.lit(b""))
    chunks = (rows.withColumn("last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), "last")))
              .select("page_id", "url", "digest", "size", "refers_to", "chunk", data.alias("data"), (F.col("chunk") == F.col("last")).alias("is_last")))
    folder = fresh_dir(pages.sparkSession, "archives")
    return stored(chunks.mapInArrow(_writer(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}", date), "path string, records long"), "archive-files")


def _members(source: pa.NativeFile) -> Iterator[Iterator[bytes]]:
    """The decompressed gzip members of a file, each as a stream."""
    rest = source.read(1 << 18)

    def member() -> Iterator[bytes]:
        nonlocal rest
        unpack = zlib.decompressobj(wbits=31)
        while not unpack.eof:
            if not rest and not (rest := source.read(1 << 18)):
                raise EOFError("the archive ends inside a record")
            yield unpack.decompress(rest, CHUNK)
            rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
        rest = rest or source.read(1 << 18)

    while rest:
        yield member()


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _records(source: pa.NativeFile) -> Iterator[dict]:
    for member in _members(source):
        buffer = b""
        while buffer.count(b"\r\n\r\n") < 2:
            buffer += next(member)
        head, http, buffer = buffer.split(b"\r\n\r\n", 2)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        url = fields.get("WARC-Target-URI")
        left = int(fields["Content-Length"]) - len(http) - 4
        row = {
            "page_id": _page(fields["WARC-Record-ID"]), "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "declared_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        }
        seen, size, chunk = sha1(), 0, 0
        while True:
            data, buffer = buffer[:left], buffer[left:]
            left -= len(data)
            size += len(data)
            seen.update(data)
            if data or not left:
                yield row | {"chunk": chunk, "data": data, "payload_bytes": size, "payload_digest": b32encode(seen.digest()).decode(), "is_last": not left}
                chunk += 1
            if not left:
                break
            buffer = next(member)
        for _ in member:  # the blank lines that end a record
            pass


def read_archives(files: DataFrame) -> DataFrame:
    """The archives' records as chunk rows, one file per task at most, streamed.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and including the chunk, so
    the row with ``is_last`` has those of the whole payload.  A revisit has one empty chunk; what
    it stands for is in ``declared_bytes`` and ``declared_digest``.
    """
    names = ["page_id", "url", "record_type", "refers_to", "declared_digest", "declared_bytes", "chunk", "data", "payload_bytes", "payload_digest", "is_last"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as source:
                    rows: list[dict] = []
                    for row in _records(source):
                        rows.append(row)
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.where("records > 0").select("path").repartition(max(1, files.count()), "path").mapInArrow(read, CHUNKS)


def page_records(chunks: DataFrame) -> DataFrame:
    """One row per record: ``page_id``, the full payload's size and digest, ``record_type`` and ``refers_to``."""
    revisit = F.col("record_type") == "revisit"
    return chunks.where("is_last").select(
        "page_id", F.when(revisit, F.col("declared_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
