"""Web archives: pages written as WARC files with an index, and read back through it.

A task writes its pages as one archive file of gzip members, one for each
record, and returns an index row for each: file, offset, length, URL, digest.
The index is stored before anything is read. Readers take the selected index
rows in the order of file and offset and fetch neighbouring records with one
byte-range read. A payload that another page has too is stored once; the other
pages have revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = (
    "page_id long, url string, payload_digest string, record_type string, refers_to long, "
    "file string, offset long, length long"
)
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
#: Pages of a file: about this many bytes of html are written to one archive.
FILE_BYTES = 256 << 20
#: Records with at most this many bytes between them are fetched by one read of at most READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: A stretch of records stays together, and a task reads about so many bytes.
STRETCH_BYTES, TASK_BYTES = 1 << 20, 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _one_line(url: str | None) -> str | None:
    return re.sub(r"[\r\n]+", " ", url) if url is not None else None


def _record(place: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, other_url: str | None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP headers and leaves the payload out.

    ``place`` is the record's file and offset: pages can be repeated or lack an id, places can't.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _one_line(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To-Target-URI": _one_line(other_url) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "X-Page": page_id,
        "X-Refers-To-Page": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)


def parse_record(member: bytes) -> dict:
    """Page, URL, payload and payload facts of a record as ``write_archive`` makes them."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    number = lambda name: int(warc[name]) if name in warc else None
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of page {warc.get('X-Page')} does not have its digest {digest}")
    return {
        "page_id": number("X-Page"),
        "url": warc.get("WARC-Target-URI"),
        "payload_bytes": int(_headers(http)["Content-Length"]),
        "payload_digest": digest,
        "record_type": warc["WARC-Type"],
        "refers_to": number("X-Refers-To-Page"),
        "payload": None if revisit else payload.decode(),
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path inside it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri) if re.match(r"\w+:", uri) else (fs.LocalFileSystem(), uri)


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in ``folder``; the stored index.

    ``folder`` is a path or URI that all executors share. Of pages with equal
    payloads of at least ``min_bytes``, the one with the largest ``page_id`` is a
    response and the others revisit it; smaller payloads are stored each. A null
    html is an empty payload, a null url leaves the header out, and repeated
    rows are written each, as responses if they have the largest ``page_id``.
    Files of failed or repeated task attempts are not in the index.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_sha1"))
    stored = pages.groupBy("_sha1").agg(F.max("page_id").alias("_stored"), F.max_by("url", "page_id").alias("_url"))
    other = (F.octet_length("html") >= min_bytes) & (F.col("page_id") < F.col("_stored"))
    records = pages.join(stored, "_sha1").select(
        "page_id", "url", "html", F.when(other, F.col("_stored")).alias("refers_to"), F.when(other, F.col("_url")).alias("other_url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, at = _storage(folder)
        storage.create_dir(at)
        name, out, offset = "", None, 0
        for batch in batches:
            rows = []
            for page_id, url, text, refers_to, other_url in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output_stream(f"{at}/{name}", compression=None)
                payload = text.encode()
                digest = _digest(payload)
                record = _record(f"{name}:{offset}", page_id, url, payload, digest, refers_to, other_url)
                out.write(record)
                kind = "response" if refers_to is None else "revisit"
                rows.append((page_id, url, digest, kind, refers_to, name, offset, len(record)))
                offset += len(record)
            if rows:
                types = [pa.int64(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.int64(), pa.int64()]
                names = [column.split()[0] for column in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if out:
            out.close()

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, payloads: bool = True, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records that the rows of ``index`` point to, parsed from the archives in ``folder``.

    Returns page, URL, size and digest of the full payload, record type, the page
    that a revisit refers to, and the payload (null for revisits, and with
    ``payloads=False``). A task reads about ``task_bytes``. A response whose payload does not match its digest raises an error.
    """
    # A file's records can be many, so its parts go to different tasks. Their number follows the archives' bytes;
    # left to itself, Spark would go by the few bytes of the index and read everything in one task.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // task_bytes
    stretch = F.floor(F.col("offset") / F.lit(STRETCH_BYTES))
    chosen = index.select("file", "offset", "length").withColumn("stretch", stretch)
    chosen = chosen.repartition(tasks, "file", "stretch").sortWithinPartitions("file", "offset").drop("stretch")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, at = _storage(folder)
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def fetch(file: str, run: list[tuple[int, int]]) -> pa.RecordBatch:
            start = run[0][0]
            with storage.open_input_file(f"{at}/{file}") as source:
                data = source.read_at(run[-1][0] + run[-1][1] - start, start)
            found = [parse_record(data[o - start : o - start + n]) for o, n in run]
            if not payloads:
                found = [record | {"payload": None} for record in found]
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)

        file, run = None, []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                near = run and name == file and offset - sum(run[-1]) <= GAP_BYTES
                if run and not (near and offset + length - run[0][0] <= READ_BYTES):
                    yield fetch(file, run)
                    run = []
                file = name
                run.append((offset, length))
        if run:
            yield fetch(file, run)

    return chosen.mapInArrow(read, RECORDS)
