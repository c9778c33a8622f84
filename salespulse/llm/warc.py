"""Web pages as WARC archives: written as one gzip member for each record, and read back in sequence."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.tables import saved

#: Payloads that repeat are stored once if they have at least this many bytes.
REVISIT_BYTES = 1000
#: Table of repeated payloads up to this many rows, of under 100 bytes each, that every task may hold.
BROADCAST_ROWS = 100_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 5000) -> None:
    """Writes a record for every row of ``pages(page_id, url, html)`` into archives in the new folder ``folder``.

    The payload is the html in UTF-8; null is empty. Of equal payloads of at least ``REVISIT_BYTES`` bytes the one
    with the largest page_id is a response, and the others revisit it. ``date`` is the time of the crawl,
    which the table doesn't have. A page without a url has no target address.

    Spark's text writer puts the archives into any store that Spark can write to, safely also if tasks are repeated. It
    ends each row with a separator. As a gzip member ends with the upper byte of its length, which
    is 0 below 16 MB, that byte serves as the separator. A larger record is followed by a small one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = saved(pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.max("page_id").alias("original"), F.count("*").alias("times")).where("times > 1").drop("times"))
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated
    (pages.join(repeated, "digest", "left")
     .withColumn("refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original")))
     .select("page_id", "url", "payload", "digest", "refers_to")
     .mapInArrow(_writer(date), "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder))


def read_archives(pages: DataFrame) -> DataFrame:
    """``page_id, record_type, payload_bytes, payload_digest, refers_to`` for every page record in the archives of
    ``pages(content)``, as Spark's ``binaryFile`` source reads them. Size and digest are those of the full payload also for
    revisits. A record whose length or digest doesn't agree with its content raises an error."""
    return pages.select("content").mapInArrow(
        _reader, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long")


def member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": str(len(block))}.items()]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def records(archive: memoryview | bytes) -> Iterator[Record]:
    """The records of an archive in sequence, unpacked a little at a time. Raises ValueError where the archive is cut
    short or a record isn't framed by its length."""
    archive, at = memoryview(archive), 0
    while at < len(archive):
        unpacker, text, size = zlib.decompressobj(wbits=31), bytearray(), None
        while not unpacker.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            text += unpacker.decompress(archive[at: at + _CHUNK])
            at += min(_CHUNK, len(archive) - at) - len(unpacker.unused_data)
            if size is None and (end := text.find(b"\r\n\r\n")) >= 0:
                first, *lines = text[:end].decode().split("\r\n")
                headers = dict(line.split(": ", 1) for line in lines)
                if not first.startswith("WARC/"):
                    raise ValueError("not a WARC record")
                size = int(headers["Content-Length"])
        if size is None or len(text) != end + 4 + size + 4 or text[-4:] != b"\r\n\r\n":
            raise ValueError("a record's length doesn't agree with its content")
        yield Record(headers, bytes(memoryview(text)[end + 4: end + 4 + size]))


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _page(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _writer(date: str):
    def write(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                found = []
                for page_id, url, payload, digest, refers_to in zip(*[c for c in batch.slice(begin, 200).columns], strict=True):
                    payload = payload.as_buffer()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload.size}\r\n\r\n".encode()
                    headers = {"WARC-Type": "revisit" if refers_to.is_valid else "response", "WARC-Record-ID": _page(page_id.as_py()), "WARC-Date": date}
                    if url.is_valid:
                        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url.as_py())
                    headers |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": _base32(digest.as_py())}
                    if refers_to.is_valid:
                        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _page(refers_to.as_py())}
                    one = member(headers, http if refers_to.is_valid else http + payload.to_pybytes())
                    if one[-1]:
                        one += member({"WARC-Type": "metadata", "WARC-Record-ID": f"<urn:after:{page_id.as_py()}>", "WARC-Date": date}, b"")
                    found.append(one[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["member"])

    return write


def _reader(batches):
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    for batch in batches:
        for content in batch.column("content"):
            found = [_checked(r) for r in records(content.as_buffer()) if r.headers["WARC-Type"] != "metadata"]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)


def _number(urn: str | None) -> int | None:
    return int(urn.rstrip(">").rpartition(":")[2]) if urn else None


def _checked(record: Record) -> tuple:
    headers, (http, payload) = record.headers, record.block.split(b"\r\n\r\n", 1)
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} isn't what its digest says")
    return _number(headers["WARC-Record-ID"]), headers["WARC-Type"], size, digest, _number(headers.get("WARC-Refers-To"))
