"""Web archives (WARC) with an index that comes before any reading.

Each task writes its pages to archives of its own and notes for every record
where it lies.  Readers pick records from that index, sort them by place and
fetch neighbouring ones with one ranged read.  Each record is a gzip member, so
any of them can be read alone.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Payloads below this size are always stored: a reference would save nothing.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# A ranged read skips gaps up to GAP_BYTES and ends at READ_BYTES.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                    ("refers_to", pa.int64()), ("archive", pa.string()),
                    ("offset", pa.int64()), ("length", pa.int64())])
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()),
                     ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the response's headers but no payload."""
    payload = page["payload"]
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    again = page["refers_to"] is not None
    url = re.sub(r"\s", "%20", page["url"] or "urn:none")
    head = {"WARC-Type": "revisit" if again else "response", "WARC-Date": date,
            "WARC-Record-ID": _record_id(page["page_id"], page["digest"]), "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response"}
    if again:
        head |= {"WARC-Refers-To": _record_id(page["refers_to"], page["digest"]),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def parse_record(data: bytes) -> dict:
    """Type, payload and what the headers say of the payload of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"\r\nContent-Length: (\d+)", http)
    return {"record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(size[1]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _shared_payloads(marked: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload an earlier
    page has."""
    known = (marked.where(F.col("page_id").isNotNull() & (F.col("size") >= LEAST_SHARED_BYTES))
             .select("page_id", "digest"))
    first = (known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return known.join(first, "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` below ``folder``; return the index.

    ``folder`` is a URI of a store that all executors reach.  Reads ``page_id``,
    ``url`` and ``html`` (null: empty).  Of equal payloads of at least
    ``LEAST_SHARED_BYTES``, only the one with the smallest ``page_id`` is stored;
    the others become revisits of it.  Rows without a ``page_id`` are stored in
    full, as are repeated rows of the smallest one.  A task that runs again
    writes new archives; the index names only those of the run that succeeded.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    rows = marked.join(_shared_payloads(marked), ["page_id", "digest"], "left") \
        .select("page_id", "url", "digest", "refers_to", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(record(page, date), 4, mtime=0)
                out.write(member)
                index.append(page | {"archive": name, "offset": at, "length": len(member)})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, schema=_INDEX)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, _ddl(_INDEX)), "warc-index")


def byte_ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """(offset, length) pairs in rising order, grouped to be read at once."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` (all or some of it) point to.

    Returns ``page_id``, ``url``, ``refers_to``, ``record_type``, and the payload
    with its digest and size; a revisit's payload is null, its digest and size are
    those of the response that it refers to.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = -(-total // READ_BYTES) or 1
    stretch = F.floor(F.col("offset") / READ_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = batch.to_pylist()
            start = 0
            while start < len(rows):
                name = rows[start]["archive"]
                end = next((i for i in range(start, len(rows)) if rows[i]["archive"] != name), len(rows))
                with store.open_input_file(f"{root}/{name}") as archive:
                    for run in byte_ranges([(r["offset"], r["length"]) for r in rows[start:end]]):
                        data = archive.read_at(sum(run[-1]) - run[0][0], run[0][0])
                        found = [rows[start + i] | parse_record(gzip.decompress(
                            data[at - run[0][0]:at - run[0][0] + length]))
                            for i, (at, length) in enumerate(run)]
                        start += len(run)
                        yield pa.RecordBatch.from_pylist(found, schema=_RECORD)

    return (index.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
            .mapInArrow(read, _ddl(_RECORD)))
