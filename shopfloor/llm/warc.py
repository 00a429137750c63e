"""Writing crawled pages to WARC archives, and salvaging records from damaged ones.

Archives are standard: one gzip member per record, so that every record can be
checked and read by itself. Pages with equal payloads are stored once; the
others become revisit records that name the stored one.

The reader takes members with several records too, and trusts nothing. A record
counts when its member inflates with the right checksum, its version line and
headers parse, and its block has the stated length and digest. After a failed
check the reader looks for the next place where a valid member or version line
begins, goes on from there, and reports the bytes it passed over as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import scratch_location

START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI = "urn:page:"
BATCH_ROWS = 1000
PIECE_BYTES = 1 << 14

RECORDS = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("fault", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ("inner_start", pa.int64()), ("inner_length", pa.int64())])
RECORD_TYPE = "archive string, start long, length long, fault string, record_id string, record_type string, " \
    "refers_to string, url string, payload_bytes long, payload_digest string, payload binary, " \
    "inner_start long, inner_length long"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None,
                 date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record; with ``refers_to`` a revisit that leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and PROFILE,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends with a zero byte (an empty member follows if need be)."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + gzip_member(b"")


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: pages to gzip members without their last byte, which the text writer adds."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            members = []
            for row in batch.slice(at, BATCH_ROWS).to_pylist():
                refers_to = None if row["response"] is None else f"{URI}{row['response']}"
                record = record_bytes(f"{URI}{row['page_id']}", row["url"], row["html"] or b"", refers_to)
                members.append(gzip_member(record)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for every page into gzip archives under ``path``, one per task.

    ``pages`` has page_id, url and html (NULL html is an empty payload). Of
    pages with equal payloads the one with the largest page_id is stored as a
    response, the others as revisits of it. Rows that repeat that page_id, or
    whose payload no page with an id has, are responses too.
    """
    own = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), own.alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("response"))
    revisited = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("response")), F.col("response"))
    rows.join(stored, "digest").select("page_id", "url", "html", revisited.alias("response")) \
        .mapInArrow(_members, "member binary").select(F.col("member").cast("string")) \
        .write.option("lineSep", "\0").text(path)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    """End of the record at ``at`` and its fields; ValueError names the failed check."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    first, last = data.find(b"\r\n", at) + 2, data.find(b"\r\n\r\n", at)
    if last < 0:
        raise ValueError("headers do not end")
    head = _headers(data[first:last])
    size = head.get("content-length", "")
    end = last + 4 + int(size) if size.isdecimal() else -1
    if end < 0 or data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[last + 4:end]
    if head.get("warc-block-digest", "").removeprefix("sha1:") not in ("", sha1_base32(block)):
        raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n") if b"application/http" in data[first:last] else (b"", b"", block)
    stated, kind = head.get("warc-payload-digest", "").removeprefix("sha1:"), head.get("warc-type")
    if kind == "revisit":
        length = _headers(http).get("content-length", "")
        digest, n_bytes, payload = stated or None, int(length) if length.isdecimal() else None, None
    else:
        digest, n_bytes = sha1_base32(payload), len(payload)
        if stated not in ("", digest):
            raise ValueError("wrong payload digest")
    return end + 4, {
        "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "url": head.get("warc-target-uri"), "payload_bytes": n_bytes, "payload_digest": digest, "payload": payload}


def _passes(data: bytes, read: Callable[[bytes, int], tuple], begins: re.Pattern) -> Iterator[tuple]:
    """Yield (start, end, fault, found) for whatever ``read`` finds and for each gap, where nothing is found."""
    at, gap, fault = 0, None, None
    while at < len(data):
        try:
            end, found = read(data, at)
        except ValueError as error:
            if gap is None:
                gap, fault = at, str(error)
            following = begins.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, fault, None
            gap = None
        yield at, end, None, found
        at = end
    if gap is not None:
        yield gap, len(data), fault, None


def _held_at(data: bytes, at: int) -> tuple[int, Iterable[tuple[str | None, dict]]]:
    """End of the gzip member or plain record at ``at``, and (fault, fields) of all that it holds.

    An empty member holds nothing; one with text but no valid record fails.
    """
    if data[at:at + 3] != b"\x1f\x8b\x08":
        end, fields = _parse(data, at)
        return end, [(None, fields)]
    inflater, parts, end = zlib.decompressobj(31), [], at
    try:
        while end < len(data) and not inflater.eof:     # in pieces, as the inflater copies what follows the member
            parts.append(inflater.decompress(data[end:end + PIECE_BYTES]))
            end += PIECE_BYTES
    except zlib.error as error:
        raise ValueError("damaged gzip member") from error
    if not inflater.eof:
        raise ValueError("gzip member does not end")
    end = min(end, len(data)) - len(inflater.unused_data)
    inside = _passes(b"".join(parts), _parse, VERSION)
    first = list(islice(inside, 2))     # gaps never follow each other
    if first and all(fault for _, _, fault, _ in first):
        raise ValueError(first[0][2])
    return end, (
        (fault, (fields or {}) | {"inner_start": start, "inner_length": end - start})
        for start, end, fault, fields in chain(first, inside))


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """Yield (start, end, fault, fields) for each valid record and each gap of an archive.

    What lies in a gzip member has the member's start and end; its own place
    in the inflated member is among the fields.
    """
    for start, end, gap, held in _passes(data, _held_at, START):
        for fault, fields in [(gap, {})] if gap else held:
            yield start, end, fault, fields


def _salvage_files(with_payload: bool):
    """Task function: archives to records and gaps."""

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                name = path.as_py()
                for start, end, fault, fields in salvage(content.as_py()):
                    rows.append({"archive": name, "start": start, "length": end - start, "fault": fault} | fields)
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if len(rows) == BATCH_ROWS:
                        yield batch_of(rows)
                        rows = []
        yield batch_of(rows)

    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read all archives under ``path``, plain or gzipped, past any damage.

    Returns a row per valid record, and a row per gap with ``fault`` set to
    the first check that failed there; ``start`` and ``length`` count bytes of
    the archive. A gzip member may hold any number of records: they and the
    gaps between them have the member's ``start`` and ``length``, and
    ``inner_start`` and ``inner_length`` count bytes of the inflated member.
    A member that does not inflate whole is a gap. A task holds one archive at a time, so archives should stay
    below some hundred megabytes. Empty archives hold nothing.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_salvage_files(with_payload), RECORD_TYPE)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    path = scratch_location(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = read_archives(spark, path, with_payload=False).where("fault is null")
    number = {c: F.expr(f"try_cast(substring({c}, {len(URI) + 1}) as bigint)") for c in ("record_id", "refers_to")}
    return records.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number["refers_to"].alias("refers_to"))
