"""WARC archives of web pages: write one record per page, read archives back and reassemble segments.

A page's response is an HTTP message with chunked framing.  A long one is split into segments: the
first record and continuation records that name it as their origin.  Of pages with equal payloads one
is kept as the response and the others are written as revisits of it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrow import as_bytes, small_batches

# Bytes in one record's block and in one HTTP chunk, and records in one archive file.
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 32_768, 8_192, 2_000
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 without padding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode().rstrip("=")


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of at most ``size`` bytes that never split a UTF-8 character."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in cut(payload, size)) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; a broken frame is an error."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(parts)
        parts.append(body[at:at + size])
        at += size + 2
        if len(parts[-1]) < size or body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is shorter than its stated size")


def record(kind: str, name: str, date: str, block: bytes, **fields: object) -> str:
    """One record without the two line ends that close it.  A continuation has the content type of the record it continues."""
    if kind != "continuation":
        fields["Content_Type"] = "application/http; msgtype=response"
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", date),
            *((k.replace("_", "-"), v) for k, v in fields.items() if v is not None), ("Content-Length", len(block))]
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n" + block.decode()


def page_records(page: str, url: str | None, payload: bytes, response: str | None, date: str, segment: int = SEGMENT_BYTES) -> Iterator[str]:
    """The records of one page: a revisit of the page ``response``, or a response in as many segments as it needs.

    Records are named by page and payload digest, so that two texts under one page id stay apart.
    ``date`` is the time of capture, such as ``2024-05-01T12:00:00Z``.
    """
    digest = payload_digest(payload)
    name = f"{page}:{digest}"
    shared = {"WARC_Target_URI": "".join((url or "").split()), "WARC_Payload_Digest": f"sha1:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if response is not None:
        yield record("revisit", name, date, head + b"Content-Length: %d\r\n\r\n" % len(payload),
                     WARC_Refers_To=f"<urn:page:{response}:{digest}>", WARC_Profile=REVISIT_PROFILE, **shared)
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = list(cut(block, segment))
    yield record("response", name, date, parts[0], WARC_Segment_Number=1 if len(parts) > 1 else None, **shared)
    for number, part in enumerate(parts[1:], 2):
        yield record("continuation", f"{name}:{number}", date, part, WARC_Segment_Origin_ID=f"<urn:page:{name}>",
                     WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", html: str = "html",
                   captured: dt.datetime | None = None) -> None:
    """Write gzip archives of all pages into the new folder ``path``.

    ``captured`` (UTC) dates all records; without it they carry the time of writing.
    A null page is an empty payload.  Of equal payloads the one with the largest id is the response.
    Rows that repeat both id and text are read back as one page; other texts under the same id are pages of
    their own.  Whatever a group of equal pages weighs, only its digest and largest id meet.
    """
    small_batches(pages.sparkSession)
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = rows.groupBy("digest").agg(F.max("key").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    typed = rows.join(repeated, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "html",
        F.when(F.col("response") != F.col("key"), F.col("response").cast("string")).alias("response"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column("key").to_pylist(), batch.column("url").to_pylist(), as_bytes(batch.column("html")),
                       batch.column("response").to_pylist())
            yield pa.RecordBatch.from_pydict({"value": pa.array([r for row in zip(*columns) for r in page_records(*row, date)], pa.string())})

    (typed.mapInArrow(records, "value string").write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        lines = archive[at:end].decode().split("\r\n")[1:]
        head = {k.lower(): v for k, v in (line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)}
        start = end + len(END)
        at = start + int(head["content-length"])
        yield head, archive[start:at]
        at += len(END)


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(END)
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _name(value: str | None) -> str | None:
    return value and value.removeprefix("<urn:page:").removesuffix(">")


SEGMENT = "record string, type string, refers_to string, digest string, number int, total bigint, payload_bytes bigint, block binary"
PAGE = "record string, type string, refers_to string, payload_digest string, payload_bytes bigint, problem string"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record, whole responses already reduced to digest and length."""
    schema = pa.schema([("record", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                        ("number", pa.int32()), ("total", pa.int64()), ("payload_bytes", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for head, block in records_of(gzip.decompress(content.as_py())):
                kind, number = head["warc-type"], head.get("warc-segment-number")
                row = {"record": _name(head.get("warc-segment-origin-id") or head["warc-record-id"]), "type": kind,
                       "refers_to": _name(head.get("warc-refers-to")), "number": int(number or 0),
                       "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                       "total": int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None}
                if kind == "revisit":
                    row["payload_bytes"] = int(block.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
                elif number:
                    row["block"] = block
                else:
                    payload = payload_of(block)
                    row |= {"payload_bytes": len(payload), "total": -1 if payload_digest(payload) != row["digest"] else None}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)


def joined(parts: list[dict], total: int | None, digest: str) -> tuple[int | None, str | None]:
    """Payload length and problem of a response from its segments, which may come in any order."""
    parts = sorted({p["number"]: p for p in parts}.values(), key=lambda p: p["number"])  # a page may have been written twice
    block = b"".join(p["block"] for p in parts)
    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or total != len(block):
        return None, "segments are missing"
    payload = payload_of(block)
    return len(payload), None if payload_digest(payload) == digest else "the digest differs"


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.to_pydict()
        lengths, problems = [], []
        for parts, total, digest, length in zip(columns["parts"], columns["total"], columns["payload_digest"], columns["payload_bytes"]):
            length, problem = joined(parts, total, digest) if parts else (length, "the digest differs" if total == -1 else None)
            lengths.append(length)
            problems.append(problem)
        yield pa.RecordBatch.from_pydict({k: batch.column(k) for k in ("record", "type", "refers_to", "payload_digest")} | {
            "payload_bytes": pa.array(lengths, pa.int64()), "problem": pa.array(problems, pa.string())})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives in ``path``: ``record, type, refers_to, payload_digest, payload_bytes, problem``.

    Segments are grouped by the record they continue, ordered by number and checked against the stated
    total length; chunked framing is taken off and the payload's digest is compared.  ``problem`` is
    null, or says that segments are missing or that the digest differs.
    """
    small_batches(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    pages = files.mapInArrow(_segments, SEGMENT).groupBy("record").agg(
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("payload_digest"), F.max("payload_bytes").alias("payload_bytes"), F.max("total").alias("total"),
        F.collect_list(F.when(F.col("block").isNotNull(), F.struct("number", "block"))).alias("parts"))
    page_of = {c: F.regexp_extract(c, "(?s)^(.*):", 1) for c in ("record", "refers_to")}
    return pages.mapInArrow(_join, PAGE).withColumns(page_of)
