"""Web archives (WARC 1.1) written and read by byte range.

Writing returns an index with each record's file, offset, length, URL and
digest.  Whoever needs some records filters the index first; the reader
then fetches only their bytes, in order and with neighbours in one read.
Pages with equal payloads are stored once: one is a response, the others
are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.llm.files import create, new_folder, read_ranges
from kibble.llm.tables import spread_join, stored

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, file string, at long, size long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the response's headers but not its payload."""
    http = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(headers("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes) -> tuple:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields(http)["Content-Length"])
    if warc["WARC-Type"] == "revisit":
        payload = None
    elif (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} is damaged")
    return page_of(warc["WARC-Record-ID"]), warc["WARC-Type"], page_of(warc.get("WARC-Refers-To")), size, digest, payload


def write_archive(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page and return the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is the response.  Null pages count as empty.  Rows
    that share the largest id are each a response, as are equal pages that
    all lack an id.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    equal = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    equal = stored(equal.where("n > 1").select("sha1", "last"), "equal_payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    rows = spread_join(pages, equal, ["sha1"], "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))
    folder, date = new_folder(pages.sparkSession, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = out = None
        at = 0
        for b in batches:
            if out is None:
                file, out = create(folder, ".warc.gz")
            found = []
            for page, link, payload, sha1, refers in zip(*(c.to_pylist() for c in b.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page, link, payload, digest, refers, date)
                out.write(data)
                found.append((digest, "response" if refers is None else "revisit", file, at, len(data)))
                at += len(data)
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            columns = [b.column(0), b.column(1), *(pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, kinds))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "digest", "record_type", "file", "at", "size"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc_index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, with the payload of responses; payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for b in batches:
            found = [parse(data) for data in read_ranges(zip(*(b.column(i).to_pylist() for i in (1, 2, 3))))]
            page, *rest = (pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 6, kinds))
            yield pa.RecordBatch.from_arrays([page, b.column(0), *rest], names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return index.select("url", "file", "at", "size").sortWithinPartitions("file", "at").mapInArrow(read, RECORD)
