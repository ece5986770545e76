"""WARC archives: written from a table of pages, read back record by record.

Each record is a gzip member of its own. Pages with equal payloads are stored
once: the first is a ``response``, the others are ``revisit`` records that name
it and keep only the HTTP header. The reader goes through an archive in order
with bounded memory: it inflates a piece at a time, frames blocks by their
content length, and checks each payload against the digest in its header.

Tasks write through Arrow's file systems, to a folder that all executors share.
A file counts only if the task that wrote it succeeded: the list of archives is
stored as a table, and the reader takes its paths from there.

Defined cases: a null payload is an empty one; a null URL becomes an empty
target. Among rows with the least id of a group of equal payloads, all are
responses; rows without an id are responses too. An empty table gives no archives.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import with_group_first
from ledgerline.llm.tables import column, shared_folder, stored

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
LEAST_REVISIT = 100
PAGE = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, digest_ok boolean"


class DamagedArchive(ValueError):
    """An archive that ends inside a record or breaks the format."""


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop-style path (``file:/x``, ``hdfs://…``, ``s3://…`` or a plain path)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=''':/?#[]@!$&'()*+,;=~-._''')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <{PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip_member("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write one record for each row (``page_id``, ``url``, ``html``); returns the archives as ``path, records``."""
    target = folder or shared_folder(pages.sparkSession, "warc")
    payload = F.coalesce(column("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    same = F.when(F.octet_length("html") >= least_revisit, F.col("digest"))
    first = with_group_first(rows.withColumn("_same", same), ["_same"], F.col("page_id"), "first")
    marked = first.select("page_id", "url", "html", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done, count, path = None, [], 0, ""
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if out is None:
                    files, base = file_system(target)
                    files.create_dir(base)
                    name = f"part-{uuid.uuid4().hex}.warc.gz"
                    out, path, count = files.open_output_stream(f"{base}/{name}", compression=None), f"{target}/{name}", 0
                out.write(record(page_id, url, html.encode(), digest, refers_to, date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return stored(marked.mapInArrow(write, "path string, records long"), "warc-list")


def inflate(stream) -> Iterator[bytes | None]:
    """The content of each gzip member in pieces of bounded size; None ends a member."""
    data = stream.read(CHUNK)
    while data:
        member = zlib.decompressobj(31)
        while not member.eof:
            if not data:
                data = stream.read(CHUNK)
                if not data:
                    raise DamagedArchive("the archive ends inside a record")
            piece = member.decompress(data, CHUNK)
            data = member.unconsumed_tail or member.unused_data
            if piece:
                yield piece
        yield None
        data = member.unused_data or stream.read(CHUNK)


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def page_number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(PAGE)
    return int(digits) if digits else None


def read_records(stream) -> Iterator[tuple]:
    """Rows of ``RECORD_SCHEMA``, one for each record of an open archive."""
    pieces = inflate(stream)
    for piece in pieces:
        buffer = b""
        while piece is not None and b"\r\n\r\n" not in buffer:
            buffer += piece
            if b"\r\n\r\n" not in buffer:
                piece = next(pieces, None)
        top, found, rest = buffer.partition(b"\r\n\r\n")
        if not found or not top.startswith(b"WARC/"):
            raise DamagedArchive("a member does not start with a WARC header")
        head = headers(top)
        left = int(head["content-length"])
        # The HTTP header comes first in the block; what follows it is the payload.
        http, digest, size = b"", hashlib.sha256(), None
        piece = rest
        while piece is not None:
            part, left = piece[:left], left - min(left, len(piece))
            if size is None:
                http += part
                if b"\r\n\r\n" in http:
                    http, _, part = http.partition(b"\r\n\r\n")
                    size = 0
            if size is not None:
                digest.update(part)
                size += len(part)
            piece = next(pieces, None)
        if left or size is None:
            raise DamagedArchive("a block is shorter than its content length")
        stated = head["warc-payload-digest"].removeprefix("sha256:")
        revisit = head["warc-type"] == "revisit"
        length = int(headers(http)["content-length"])
        ok = None if revisit else (digest.hexdigest() == stated and size == length)
        yield page_number(head["warc-record-id"]), unquote(head["warc-target-uri"]), head["warc-type"], page_number(head.get("warc-refers-to")), length, stated if revisit else digest.hexdigest(), ok


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in ``path``, as ``RECORD_SCHEMA`` has them.

    ``payload_bytes`` and ``payload_digest`` of a response are measured; a
    revisit's are those that its header states for the payload it refers to.
    ``digest_ok`` tells whether a response's payload has the stated digest and length.
    """
    names = [part.strip().split()[0] for part in RECORD_SCHEMA.split(",")]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(n, types[part.split()[1]]) for n, part in zip(names, RECORD_SCHEMA.split(","), strict=True)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, base = file_system(path)
                rows = []
                with files.open_input_stream(base, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(dict(zip(names, row, strict=True)))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # One archive is read in order by one task, so each gets a place of its own.
    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORD_SCHEMA)
