"""Store web pages in WARC archives and read them back.

A response is framed in HTTP chunks.  One that is longer than a segment continues in
further records, which name the first by its id; readers group these by that id,
order them by segment number and check the total length.  Pages whose payload another
page already has are stored as revisits without it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.session import job_dir
from domusight.sources.tables import read_table

SEGMENT_BYTES = 65_536
FILE_RECORDS = 2_000  # with the segment length this bounds a file, which one task reads whole
CHUNK_BYTES = 16_384
CAPTURED_AT = "2024-01-31T00:00:00Z"

_END = b"\r\n\r\n"
_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.M)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = (payload[k:k + size] for k in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; a broken frame is an error."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk length doesn't match its data")
        parts.append(body[line + 2:at])
        at += 2


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as in the field WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(number: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    name, digest = f"<urn:capture:{number}>", payload_digest(payload)
    common = {"WARC-Date": CAPTURED_AT, "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
              "WARC-Payload-Digest": f"sha1:{digest}", "Source-ID": page_id, "Content-Type": "application/http; msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": name, **common, "WARC-Profile": profile, "Refers-To-Source-ID": refers_to}
        yield _record(fields, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    cuts = range(0, len(block), SEGMENT_BYTES)
    for segment, start in enumerate(cuts, 1):
        fields = {"WARC-Type": "response", "WARC-Record-ID": name, **common}
        if len(cuts) > 1:
            fields["WARC-Segment-Number"] = segment
        if segment > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:capture:{number}:{segment}>", "WARC-Date": CAPTURED_AT,
                      "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": segment,
                      "WARC-Segment-Total-Length": len(block) if segment == len(cuts) else None}
        yield _record(fields, block[start:start + SEGMENT_BYTES])


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row, task = 0, TaskContext.get().partitionId()
    for batch in batches:
        records = []
        for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
            records.extend(page_records(f"{task}-{row}", page_id, url, payload, refers_to))
            row += 1
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed WARC files in the new folder ``path``.

    Of equal payloads the one with the smallest id is stored; null counts as empty.
    Repeated rows with that id, and payloads that only rows without an id have, are all stored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copy = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    records = pages.join(first, "digest", "left").select("page_id", "url", "payload", F.when(copy, F.col("first")).alias("refers_to"))
    # The line separator is the end mark of a record, so the text files are WARC files.
    (records.mapInArrow(_write, "record binary").select(F.col("record").cast("string"))
     .write.option("compression", "gzip").option("lineSep", _END.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(path))


_PARSED = pa.schema([
    ("type", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("source_id", pa.int64()),
    ("url", pa.string()), ("digest", pa.string()), ("refers_to", pa.int64()), ("block", pa.binary()),
])


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one uncompressed WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(_END, at)
        fields = {name.decode().lower(): value.decode() for name, value in _FIELD.findall(archive, at, end)}
        number = {k: int(fields[f]) if f in fields else None for k, f in (
            ("segment", "warc-segment-number"), ("total", "warc-segment-total-length"), ("source_id", "source-id"), ("refers_to", "refers-to-source-id"))}
        start, at = end + 4, end + 4 + int(fields["content-length"])
        if archive[at:at + 4] != _END:
            raise ValueError("record length doesn't match its data")
        yield number | {
            "type": fields["warc-type"], "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "block": archive[start:at]}
        at += 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            data = archive.as_py()
            if data[:2] == b"\x1f\x8b":
                data = gzip.decompress(data)
            yield pa.RecordBatch.from_pylist(list(parse_records(data)), _PARSED)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, sizes = [], []
        for kind, digest, block in zip(*(batch.column(name).to_pylist() for name in ("type", "digest", "block"))):
            head, _, body = block.partition(_END)
            fields = {name.lower(): value for name, value in _FIELD.findall(head)}
            payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            if kind == "response" and payload_digest(payload) != digest:
                raise ValueError("payload doesn't match its digest")
            payloads.append(None if kind == "revisit" else payload)
            sizes.append(int(fields[b"content-length"]) if kind == "revisit" else len(payload))
        rest = [batch.column(name) for name in ("type", "source_id", "url", "digest", "refers_to")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())],
            ["type", "source_id", "url", "digest", "refers_to", "payload", "payload_bytes"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all WARC files in a folder, plain or in gzip; segments are joined and chunks decoded.

    Returns ``type`` (response or revisit), ``source_id``, ``url``, ``digest``, ``refers_to``,
    ``payload`` (null for revisits) and ``payload_bytes``.  A missing segment, a wrong length
    or a wrong digest is an error.
    """
    kinds = "type string, origin string, segment int, total long, source_id long, url string, digest string, refers_to long, block binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(_parse, kinds)
    columns = ["type", "source_id", "url", "digest", "refers_to", "block"]
    parts = F.array_sort(F.collect_list(F.struct("segment", "block", "type", "source_id", "url", "digest", "refers_to")))
    block = F.aggregate("parts", F.lit("").cast("binary"), lambda whole, part: F.concat(whole, part["block"]))
    joined = (
        records.where("segment is not null").groupBy("origin").agg(parts.alias("parts"), F.max("total").alias("total"))
        .withColumn("block", block)
        .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
            F.raise_error(F.concat(F.lit("segments missing of "), "origin"))))
        .select(*(F.col("parts")[0][c].alias(c) for c in columns[:-1]), "block")
    )
    whole = records.where("segment is null").select(*columns)
    return whole.unionByName(joined).mapInArrow(
        _decode, "type string, source_id long, url string, digest string, refers_to long, payload binary, payload_bytes long")


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold."""
    path = job_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("source_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
