"""Web archives (WARC) of pages: writing them, and reading their records back whole.

Large records are stored in segments: the first part, then continuation records
that name it as their origin and count up. Reading puts segments together by origin
and number, checks the total length, and undoes the chunked transfer framing of
the HTTP message inside. A page whose payload equals that of an earlier one is
stored as a revisit, without the payload. Each stored row has a record id of its own;
the page's key is a header besides, so it may repeat or be missing.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgap.sources.storage import fresh_dir, remove_stage, store_parquet

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISITED = 100

_ID = "urn:x-page:"
_KEY = "X-Page-Key"
_REFERS_TO_KEY = "X-Refers-To-Page-Key"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1"]
    for name, value in (headers | {"Content-Length": len(block)}).items():
        if value is not None:
            lines.append(f"{name}: {' '.join(str(value).split())}".encode())
    return b"\r\n".join([*lines, b"", block, b"", b""])


def _chunked(payload: bytes, size: int) -> bytes:
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def page_records(
    record: str,
    key: object,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: str | None,
    refers_to_key: object,
    date: str,
    segment: int,
    chunk: int,
) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations.

    ``record`` and ``refers_to`` name records, the keys are those of their pages.
    """
    common = {_KEY: key, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
    http = {"Content-Type": "application/http;msgtype=response"}
    own = f"<{_ID}{record}>"
    if refers_to is not None:
        kind = {"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Profile": _REVISIT}
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
        first = {"WARC-Refers-To": f"<{_ID}{refers_to}>", _REFERS_TO_KEY: refers_to_key}
        yield _record(kind | first | common | http, head)
        return
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + _chunked(payload, chunk)
    kind = {"WARC-Type": "response", "WARC-Record-ID": own}
    if len(block) <= segment:
        yield _record(kind | common | http, block)
        return
    yield _record(kind | {"WARC-Segment-Number": 1} | common | http, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{_ID}{record}:{number}>",
            "WARC-Segment-Origin-ID": own,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if start + segment >= len(block) else None,
            "WARC-Date": date,
        }
        yield _record(more, block[start : start + segment])


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    segment: int = 8192,
    chunk: int = 4096,
) -> None:
    """Store each row as a record in gzip-compressed archives under a new ``folder``.

    Of rows with equal payloads of ``LEAST_REVISITED`` bytes or more, one with the
    smallest key is a response and the others revisit it. NULL payloads are empty.
    Rows whose key is NULL or repeats are stored like all others.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.concat(F.lit(f"{uuid.uuid4()}:"), F.monotonically_increasing_id()).alias("record"),
        pages[key].alias("key"),
        pages[url].alias("url"),
        F.coalesce(pages[payload], F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    numbered = fresh_dir(spark, "numbered-pages")
    rows = store_parquet(rows, numbered)  # so that a row keeps its record id
    large = rows.filter(F.octet_length("payload") >= LEAST_REVISITED)
    smallest = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "record")).alias("first")
    first = large.groupBy("digest").agg(smallest, F.count("*").alias("n")).filter("n > 1")
    other = F.col("first.record") != F.col("record")
    rows = rows.join(first.drop("n"), "digest", "left").select(
        "record",
        "key",
        "url",
        "payload",
        "digest",
        F.when(other, F.col("first.record")).alias("refers_to"),
        F.when(other, F.col("first.key")).alias("refers_to_key"),
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                record[:-1]  # the text writer adds the last line feed
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for record in page_records(*row, date=date, segment=segment, chunk=chunk)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    stored = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    stored.write.option("compression", "gzip").option("maxRecordsPerFile", 50_000).text(folder)
    remove_stage(spark, numbered)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, compressed or not; names in lower case."""
    file = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()) and b":" in line:
            name, value = line.decode(errors="replace").split(":", 1)
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def decode_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of an HTTP message, without its chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    pairs = (line.split(":", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    headers = {name.strip().lower(): value.strip() for name, value in pairs}
    if headers.get("transfer-encoding", "").lower() != "chunked":
        return headers, body
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0] or b"0", 16)):
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return headers, b"".join(parts)


_RESULT = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string, valid boolean"


def _page(headers: dict[str, str], record: str, key: str) -> str | None:
    """The key of the page that a header names by its record; the record's id if it is not from here."""
    name = headers.get(record.lower(), "").strip("<>")
    return headers.get(key.lower()) if name.startswith(_ID) else name or None


def _result(headers: dict[str, str], block: bytes, whole: bool, with_payload: bool) -> dict[str, object]:
    """A row of the result from a record's headers and its whole block."""
    http, payload = decode_http(block)
    promised = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    revisit = headers.get("warc-type") == "revisit"
    digest = promised if revisit else hashlib.sha256(payload).hexdigest()
    return {
        "record_id": _page(headers, "WARC-Record-ID", _KEY),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": _page(headers, "WARC-Refers-To", _REFERS_TO_KEY),
        "payload": payload if with_payload and not revisit else None,
        "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
        "payload_digest": digest,
        "valid": whole and promised in ("", digest),
    }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per response and revisit in the archives of a folder, segments put together.

    ``record_id`` and ``refers_to`` are the keys of pages that ``write_archives`` stored,
    NULL for pages without one; for other archives, they are the ids of the records.
    ``payload`` is NULL for revisits, whose length and digest are those of the payload
    they refer to. ``valid`` is false where segments are missing, their lengths do not
    add up, or the payload does not have the stored digest. An archive is read into
    memory as a file, so it should not be over some hundred MB.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = spark.createDataFrame([], _RESULT).schema
    names = schema.names
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def result(rows: list[dict[str, object]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds, strict=True))))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for batch in batches for c in batch.column(0)):
            rows = []
            for headers, block in parse_records(content):
                if headers.get("warc-type") in ("response", "revisit") and "warc-segment-number" not in headers:
                    rows.append(_result(headers, block, True, with_payload))
                    if len(rows) == 1000:
                        yield result(rows)
                        rows = []
            yield result(rows)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for batch in batches for c in batch.column(0)):
            rows = [
                (h.get("warc-segment-origin-id", h.get("warc-record-id")), int(h["warc-segment-number"]), list(h.items()), block)
                for h, block in parse_records(content)
                if "warc-segment-number" in h
            ]
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 4
            types = [pa.string(), pa.int32(), pa.map_(pa.string(), pa.string()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["origin", "number", "headers", "block"]
            )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for parts in batch.column(0).to_pylist():
                blocks = {p["number"]: p["block"] for p in parts}
                block = b"".join(blocks[n] for n in sorted(blocks))
                total = dict(parts[-1]["headers"]).get("warc-segment-total-length")
                whole = sorted(blocks) == list(range(1, len(blocks) + 1)) and total == str(len(block))
                rows.append(_result(dict(parts[0]["headers"]), block, whole, with_payload))
            yield result(rows)

    parts = files.mapInArrow(segments, "origin string, number int, headers map<string,string>, block binary")
    by_origin = parts.groupBy("origin").agg(F.collect_list(F.struct("number", "block", "headers")).alias("parts"))
    in_order = F.array_sort("parts", lambda a, b: a["number"] - b["number"]).alias("parts")
    return files.mapInArrow(single, schema).unionByName(by_origin.select(in_order).mapInArrow(joined, schema))
