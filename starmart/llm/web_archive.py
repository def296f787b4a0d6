"""Writes pages to WARC files and reads the files back as a table of chunks.

A payload is handled in chunks: it is hashed, written and read piece by piece,
so no record has to fit into memory as a whole. The table read back has one
row for each chunk, with the digest and size of the payload up to there.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved
from starmart.llm.token_files import open_store
from starmart.session import scratch_path, ship_package

CHUNK_BYTES = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http; msgtype=response"


def _chunks(payload: memoryview) -> Iterator[memoryview]:
    for at in range(0, len(payload), CHUNK_BYTES):
        yield payload[at: at + CHUNK_BYTES]


def _payloads(column: pa.Array) -> Iterator[memoryview]:
    """The bytes of each value in place; NULL is empty."""
    for value in column.cast(pa.large_binary()):
        yield memoryview(value.as_buffer()) if value.is_valid else memoryview(b"")


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def payload_digests(pages: DataFrame) -> DataFrame:
    """page_id, payload_bytes and payload_digest (base32 SHA-1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for payload in _payloads(batch.column("html")):
                digest = hashlib.sha1()
                for chunk in _chunks(payload):
                    digest.update(chunk)
                sizes.append(len(payload))
                digests.append(_base32(digest))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                             names=["page_id", "payload_bytes", "payload_digest"])

    return pages.select("page_id", "html").mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string")


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def _http_header(size: int) -> bytes:
    """What a web server sends before a page of so many bytes."""
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for each page and return the paths of the files, in a saved table.

    ``pages`` has page_id (unique integers), url and html; further columns are
    ignored. Of pages with equal payloads of at least ``least_bytes`` bytes, the
    one with the largest id is stored as response, and the others as revisits
    that refer to it. A response holds an HTTP header and the payload; digests
    and sizes are those of the payload. NULL html is an empty payload; a NULL url is left out.
    Rows with a NULL page_id are responses without a number. ``date`` is the
    capture time of the records. ``folder`` must be reachable from all executors.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    digests = saved(payload_digests(pages), "payload-digests")
    key = ["payload_digest", "payload_bytes"]
    repeated = digests.where(F.col("payload_bytes") >= least_bytes).groupBy(*key).agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(digests.join(repeated, key).where("page_id != refers_to"), "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = f"{uuid.uuid4().hex}.warc", None
        for batch in batches:
            if out is None:
                store, path = open_store(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to", "payload_bytes", "payload_digest")]
            for page, url, refers, size, known, payload in zip(*columns, _payloads(batch.column("html"))):
                fields = {"WARC-Type": "response" if refers is None else "revisit",
                          "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page is None else f"<urn:page:{page}>",
                          "WARC-Date": date, "WARC-Target-URI": url, "Content-Type": _HTTP}
                if refers is None:
                    digest = hashlib.sha1()
                    for chunk in _chunks(payload):
                        digest.update(chunk)
                    http = _http_header(len(payload))
                    out.write(_header(fields | {"WARC-Payload-Digest": f"sha1:{_base32(digest)}",
                                                "Content-Length": len(http) + len(payload)}))
                    out.write(http)
                    for chunk in _chunks(payload):
                        out.write(chunk)
                else:
                    out.write(_header(fields | {
                        "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers}>",
                        "WARC-Payload-Digest": f"sha1:{known}", "Payload-Length": size, "Content-Length": 0}))
                out.write(b"\r\n\r\n")
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

    return saved(pages.join(revisits, "page_id", "left").mapInArrow(run, "path string"), "archive-list")


CHUNK_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("last", pa.bool_())])


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def read_records(source: io.BufferedIOBase) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` of one file. A record without payload has one row."""
    while line := source.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("not a WARC record")
        fields = {}
        while (line := source.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        page, kind, refers = _page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))
        size = int(fields["Content-Length"])
        if size and fields.get("Content-Type", "").startswith("application/http"):
            while (line := source.readline()) != b"\r\n":
                if not line:
                    raise ValueError("a record is cut off")
                size -= len(line)
            size -= len(line)
        left = size
        digest, number = hashlib.sha1(), 0
        while left or not number:
            chunk = source.read(min(left, CHUNK_BYTES))
            if left and not chunk:
                raise ValueError("a record is cut off")
            left -= len(chunk)
            digest.update(chunk)
            so_far = _base32(digest)
            if kind == "revisit":
                so_far, done = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"])
            else:
                done = size - left
                if not left and "sha1:" + so_far != fields["WARC-Payload-Digest"]:
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
            yield page, number, chunk, done, so_far, kind, refers, not left
            number += 1
        if source.read(4) != b"\r\n\r\n":
            raise ValueError("a record doesn't end where it should")


def read_archives(files: DataFrame) -> DataFrame:
    """One row for each chunk of each record: page_id, chunk_no, chunk, size and
    digest of the payload so far (of a revisit: of the full payload), record_type,
    refers_to, and whether it is the record's last chunk."""
    ship_package(files.sparkSession)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK_SCHEMA)], schema=CHUNK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("path").to_pylist():
                folder, _, name = file.rpartition("/")
                store, path = open_store(folder)
                rows, held = [], 0
                with io.BufferedReader(store.open_input_file(f"{path}/{name}"), 1 << 20) as source:
                    for row in read_records(source):
                        rows.append(row)
                        held += len(row[2])
                        if held >= 4 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(
        run, "page_id bigint, chunk_no bigint, chunk binary, payload_bytes bigint, payload_digest string, "
             "record_type string, refers_to bigint, last boolean")


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives in the session's shared folder."""
    return scratch_path(pages.sparkSession, "web-archives")
