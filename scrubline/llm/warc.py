"""WARC archives of web pages: one gzip member per record, written and read as streams.

Pages with equal payloads are stored once; the others become revisit records that refer to
the stored one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.corpus import corpus_table, staged
from scrubline.session import fresh_path

CHUNK = 1 << 14
ARCHIVE_BYTES = 256 << 20
# Record ids are made from the page id, so that a reader gets it back.
PAGE_URN = "urn:x-page:"

RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"


def _digest(hashed) -> str:
    return base64.b32encode(hashed.digest()).decode()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one WARC record per page below ``folder`` and return the files: ``(path, records)``.

    ``folder`` is a path or URI that all executors reach. The payload is the page in UTF-8,
    empty for null. Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others revisit it. A null url is replaced by
    the record id. Each task writes files of its own, and only files of tasks that ended well
    are returned, so a repeated task leaves no record twice.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    named = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"))
    named = named.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copies = named.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("head"), F.count("*").alias("n"))
    named = named.join(copies.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(F.col("head") != F.col("page_id"), F.col("head"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(named.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(_writer(folder, now), "path string, records long"), "archives")


def _record(page_id: int, url: str | None, html: bytes, refers_to: int | None, now: str) -> bytes:
    name = f"<{PAGE_URN}{page_id}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else name[1:-1]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    payload = _digest(hashlib.sha1(html))
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name}", f"WARC-Date: {now}", f"WARC-Target-URI: {target}"]
    if refers_to is None:
        block += html
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    head += [
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload}",
        f"WARC-Block-Digest: sha1:{_digest(hashlib.sha1(block))}", f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, now: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        paths, counts, out, size = [], [], None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz"), counts.append(0)
                    out, size = store.open_output_stream(paths[-1], compression=None), 0
                record = _record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py(), now)
                out.write(record)
                size, counts[-1] = size + len(record), counts[-1] + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        scheme = folder.partition("://")[0] + "://" if "://" in folder else ""
        yield pa.RecordBatch.from_arrays([pa.array([scheme + p for p in paths], pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    return run


class _Frame:
    """One record, taken in as inflated pieces; the payload is hashed, not kept."""

    def __init__(self):
        self.head, self.fields, self.http, self.left, self.tail = b"", None, None, 0, b""
        self.block, self.payload, self.payload_bytes = hashlib.sha1(), hashlib.sha1(), 0

    def feed(self, data: bytes) -> None:
        if self.fields is None:
            self.head += data
            head, found, data = self.head.partition(b"\r\n\r\n")
            if not found:
                return
            self.fields = _fields(head)
            self.left, self.head = int(self.fields["content-length"]), b""
        body, rest = data[: self.left], data[self.left :]
        self.left -= len(body)
        self.tail += rest
        self.block.update(body)
        if self.http is None:
            self.head += body
            head, found, body = self.head.partition(b"\r\n\r\n")
            if not found:
                return
            self.http = _fields(head)
        self.payload.update(body)
        self.payload_bytes += len(body)

    def row(self) -> tuple:
        if self.fields is None or self.left or self.tail != b"\r\n\r\n":
            raise ValueError("a record's content length does not match its block")
        get = self.fields.get
        kind, digest = get("warc-type"), get("warc-payload-digest", "").removeprefix("sha1:")
        intact = get("warc-block-digest") == f"sha1:{_digest(self.block)}"
        if kind == "response":
            intact = intact and digest == _digest(self.payload)
        page_id = int(get("warc-record-id").strip("<>").removeprefix(PAGE_URN))
        refers_to = get("warc-refers-to")
        refers_to = int(refers_to.strip("<>").removeprefix(PAGE_URN)) if refers_to else None
        return page_id, get("warc-target-uri"), int(self.http["content-length"]), digest, kind, refers_to, intact


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """Read the records of one archive from front to back, holding one chunk at a time."""
    data = stream.read(CHUNK)
    while data:
        member, frame = zlib.decompressobj(31), _Frame()
        while True:
            frame.feed(member.decompress(data))
            if member.eof:
                break
            data = stream.read(CHUNK)
            if not data:
                raise ValueError("the archive ends inside a record")
        yield frame.row()
        data = member.unused_data or stream.read(CHUNK)


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives named in ``path``; one row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits that of
    the record they refer to. ``intact`` is false when a digest does not match the bytes. A
    cut-off archive or a wrong content length fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows = []
                    for row in read_records(stream):
                        rows.append(row)
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages on shared storage and read the archives back."""
    return read_archives(write_archives(corpus_table(spark, data_dir, "pages"), fresh_path(spark, "warc")))
