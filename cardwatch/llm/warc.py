"""Web archives: write pages as WARC records with an index, and read selected records back.

Each record is a gzip member of its own, so that a byte range holds one record.
Writing gives an index first: file, offset, length, URL and digest of every
record. Reading sorts the wanted records by place, joins neighbouring ranges
into one read, and cuts the records out of it. Files go to a folder that all
executors reach, through the file system that its URI names; the index lists
only files that finished tasks wrote, so lost tasks leave nothing that is read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import broadcast_if_small, text_bytes, whole_text

#: Payloads below this many bytes are stored each time.
REVISIT_BYTES = 1000
#: A file is closed once it has this many bytes.
FILE_BYTES = 1 << 30
#: Records at most GAP apart are read together, up to SPAN bytes; a task reads stripes of STRIPE bytes.
GAP, SPAN, STRIPE = 1 << 16, 1 << 23, 1 << 24

INDEX = "page_id long, url string, file string, offset long, length long, digest string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a folder's URI, and its path there."""
    return FileSystem.from_uri(path if "://" in path or path.startswith("/") else re.sub(r"^(\w+):/+", r"\1:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the response's headers and names the record with the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload if refers_to is None else http
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, min_revisit_bytes: int = REVISIT_BYTES, level: int = 2) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and give the saved index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with
    the largest id is stored and the others refer to it. Null html is an empty
    payload. Pages with a null id, and rows that repeat the stored page's id,
    are stored whole. An empty table gives an empty index.
    """
    html = whole_text("html")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = pages.filter(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = large.join(stored, "digest").filter("page_id != refers_to").distinct()
    pages = pages.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        out, name = None, ""
        try:
            for batch in batches:
                rows = []
                values = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, digest, refers_to, payload in zip(*values, text_bytes(batch.column("html")), strict=True):
                    if out is None:
                        system.create_dir(path, recursive=True)
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    data = gzip.compress(record(page_id, url, payload, digest, refers_to), level, mtime=0)
                    rows.append((page_id, url, name, out.tell(), len(data), digest, "response" if refers_to is None else "revisit"))
                    out.write(data)
                    if out.tell() >= FILE_BYTES:
                        out.close()
                        out = None
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
        finally:
            if out is not None:
                out.close()

    names = [c.split()[0] for c in INDEX.split(", ")]
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in INDEX.split(", ")])
    pages.mapInArrow(archive, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def parse(data: bytes) -> dict:
    """A record's fields, from its gzip member. A stored payload that is not what its headers say raises an error."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x[10:-1]) if len(x) > 11 else None
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload does not match its length and digest")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To", "")), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if stored else None}


def read(wanted: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Read the records that ``wanted``, rows of an index, names.

    Sizes and digests are those of the full payload, also for revisits, whose
    ``payload`` is null. Without ``payload`` only the other columns are given.
    """
    columns = RECORD + ", payload binary" * payload
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            spans: list[list] = []  # file, start, end, records
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if spans and spans[-1][0] == file and offset - spans[-1][2] <= GAP and offset + length - spans[-1][1] <= SPAN:
                    spans[-1][2] = max(spans[-1][2], offset + length)
                    spans[-1][3].append((offset, length))
                else:
                    spans.append([file, offset, offset + length, [(offset, length)]])
            for file, start, end, records in spans:
                if file != name:
                    name, source = file, system.open_input_file(f"{path}/{file}")
                data = source.read_at(end - start, start)
                rows = [parse(data[o - start:o - start + n]) for o, n in records]
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in schema.names} for r in rows], schema)

    places = wanted.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / STRIPE))
    return places.sortWithinPartitions("file", "offset").mapInArrow(fetch, columns)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages below the shared folder, read every record back, and report on each page."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read(write(pages, folder), folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
