"""Web archives (WARC 1.1): writing pages as records, and reading the files back.

Every record is a gzip member of its own.  Spark's text sink writes the
members as they are; between two rows it puts an empty gzip member, which any
gzip reader passes over.  So the archives lie wherever Spark can write, and
lost tasks are repeated by Spark's own commit protocol.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha1
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMPTY_MEMBER = gzip.compress(b"", mtime=0)
READ_BYTES, GROUP_BYTES = 64 << 10, 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One archived record; `payload` is None where the record only refers to an earlier one."""

    kind: str
    headers: dict[str, str]
    http_length: int
    payload: bytes | None


class DamagedArchive(ValueError):
    """A record that is cut short, badly framed or not what its digest says."""


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _member(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a gzipped record: a response, or a revisit that leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _in_groups(items: Iterable, size: Callable[[Any], int]) -> Iterator[list]:
    """Lists of items of about `GROUP_BYTES` together."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total > GROUP_BYTES:
            yield held
            held, total = [], 0
    if held:
        yield held


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record for each page with an id into archives in a new folder.

    The payload is the page in UTF-8; NULL is empty.  Of pages with equal
    payloads of at least `least_bytes` bytes the smallest id becomes the
    response and the others revisit it.  Rows that repeat an id give a record
    each, and an id never revisits itself.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).where("id IS NOT NULL")
    # Only ids and digests are grouped: a page that fills a third of the crawl moves no payloads.
    rows = rows.withColumn("mark", F.unhex(F.sha2("payload", 256)))
    marks = rows.where(F.length("payload") >= least_bytes).select("id", "mark")
    first = marks.groupBy("mark").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("refers_to < last")
    revisits = marks.join(first.drop("last"), "mark").where("id > refers_to").distinct()

    def records(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to")))
            members = (_member(*(x.as_py() for x in row)) for row in rows)
            for held in _in_groups(members, len):
                yield pa.record_batch({"value": pa.array(held, pa.binary())})

    members = rows.join(revisits, ["id", "mark"], "left").mapInArrow(records, "value binary")
    sink = members.select(F.col("value").cast("string").alias("value")).write.option("encoding", "ISO-8859-1")
    sink.option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder)


def _unzipped(archive: memoryview) -> Iterator[bytes]:
    """The content of each gzip member in pieces, with b"" after a member's end."""
    at, rest = 0, b""
    while rest or at < len(archive):
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not rest:
                rest, at = archive[at : at + READ_BYTES], at + READ_BYTES
                if not len(rest):
                    raise DamagedArchive("the archive ends within a record")
            piece = member.decompress(rest, READ_BYTES)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            if piece:
                yield piece
        yield b""


def read_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Read an archive from front to back, with one record in memory at a time.

    The archive is decompressed in small steps.  Each record is framed by its
    Content-Length, and its block's and payload's digests are verified.
    """
    pieces = _unzipped(memoryview(archive))
    for piece in pieces:
        if not piece:
            continue
        held = bytearray(piece)
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not (piece := next(pieces)):
                raise DamagedArchive("a record ends within its headers")
            held += piece
        version, *lines = held[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise DamagedArchive("a record begins without a WARC version")
        headers = dict(line.split(": ", 1) for line in lines)
        length, start = int(headers["Content-Length"]), end + 4
        while piece := next(pieces):
            held += piece
        if held[start + length :] != b"\r\n\r\n":
            raise DamagedArchive("a record's length differs from its Content-Length")
        block = bytes(held[start : start + length])
        if headers["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
            raise DamagedArchive("a block differs from its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = headers["WARC-Type"]
        http_length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        if kind == "response" and headers["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}":
            raise DamagedArchive("a payload differs from its digest")
        yield Record(kind, headers, http_length, payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (id, url, kind, payload_bytes, payload_digest, refers_to, payload), one for each record.

    `payload_bytes` and `payload_digest` describe the full payload, also of
    revisits, whose own `payload` is NULL.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        number = lambda text: int(text.rpartition(":")[2].rstrip(">")) if text else None
        for batch in batches:
            for archive in batch.column("content"):
                for held in _in_groups(read_records(archive.as_buffer()), lambda r: r.http_length + 1000):
                    yield pa.record_batch(
                        {
                            "id": pa.array([number(r.headers["WARC-Record-ID"]) for r in held], pa.int64()),
                            "url": pa.array([r.headers["WARC-Target-URI"] for r in held], pa.string()),
                            "kind": pa.array([r.kind for r in held], pa.string()),
                            "payload_bytes": pa.array([r.http_length for r in held], pa.int64()),
                            "payload_digest": pa.array([r.headers["WARC-Payload-Digest"].removeprefix("sha1:") for r in held], pa.string()),
                            "refers_to": pa.array([number(r.headers.get("WARC-Refers-To")) for r in held], pa.int64()),
                            "payload": pa.array([r.payload for r in held], pa.binary()),
                        }
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(read, "id long, url string, kind string, payload_bytes long, payload_digest string, refers_to long, payload binary")
