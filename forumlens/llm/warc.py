"""Write web captures as WARC archives and assemble them from archives again.

A capture is a transaction of several records: the request, the response (or a revisit, when an
earlier page has the same payload) and metadata. Request and metadata name the response in
``WARC-Concurrent-To``; the reader brings the records of one capture together through that id.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, MapType, StringType, StructField, StructType

from forumlens.session import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = StructType([*(StructField(n, StringType()) for n in ("record_id", "type", "concurrent_to", "refers_to", "uri", "date", "digest")),
                     StructField("payload_bytes", LongType()), StructField("payload", BinaryType()),
                     StructField("fields", MapType(StringType(), StringType())), StructField("error", StringType())])
#: The header behind each text column of a record.
HEADERS = {"record_id": "warc-record-id", "type": "warc-type", "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to",
           "uri": "warc-target-uri", "date": "warc-date", "digest": "warc-payload-digest"}


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page_id: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws(" ", F.lit(kind), page_id.cast("string"))),
                    "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, str | Column], block: Column) -> Column:
    """One record without the two line breaks that end it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captures_per_file: int = 2_000) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) to new gzipped WARC files in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest page_id is
    written in full and the others as revisits of it. Null html is an empty payload; a null url has no target
    header; line breaks in a url are percent-encoded. Rows that repeat a page_id and its payload are written
    alike, all in full or all as revisits.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
                          html.alias("html"), payload_digest(html).alias("digest"))
    first = stored(marked.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "first-captures")
    rows = marked.join(first, "digest", "left").withColumn("revisit", F.expr("coalesce(page_id <> first_id, first_id is not null)"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    response_id = _record_id("response", F.col("page_id"))
    target = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    when = lambda value: F.when(F.col("revisit"), value)
    response = _record({"WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": response_id, **target,
                        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "WARC-Profile": when(F.lit(REVISIT_PROFILE)),
                        "WARC-Refers-To": when(_record_id("response", F.col("first_id"))),
                        "Content-Type": "application/http;msgtype=response"},
                       F.concat(head, F.when(F.col("revisit"), "").otherwise(F.col("html"))))
    path = F.coalesce(F.regexp_extract("url", "^[^/]*//[^/]*(/.*)$", 1), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", "^[^/]*//([^/]*)", 1), F.lit(""))
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("page_id")), **target,
                       "WARC-Concurrent-To": response_id, "Content-Type": "application/http;msgtype=request"},
                      F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("page_id")), **target,
                        "WARC-Concurrent-To": response_id, "Content-Type": "application/warc-fields"},
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")))
    end = "\r\n\r\n"
    (rows.select(F.concat_ws(end, request, response, metadata).alias("value"))
     .write.option("compression", "gzip").option("lineSep", end).option("maxRecordsPerFile", captures_per_file).text(folder))


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _read_http(row: dict, block: bytes, with_payload: bool) -> None:
    """Fill in the payload of a request, response or revisit from its HTTP message."""
    head, end, payload = block.partition(b"\r\n\r\n")
    if not end:
        row["error"] = "no end of the HTTP headers" if block else None
        return
    row["payload_bytes"] = len(payload)
    if row["type"] == "revisit":
        # A revisit has the headers of the full response but not its payload.
        length = _fields(head.split(b"\r\n")).get("content-length", "")
        row["payload_bytes"] = int(length) if length.isdecimal() else None
    elif row["type"] == "response":
        found = "sha1:" + b32encode(sha1(payload).digest()).decode()
        if (row["digest"] or "").startswith("sha1:") and row["digest"] != found:
            row["error"] = "payload does not match its digest"
        row |= {"digest": row["digest"] or found, "payload": payload if with_payload else None}


def parse_records(archive: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped, unpacked one at a time.

    A record that is cut short, has no valid length or does not match its digest is given with an
    ``error``; reading goes on at the next line that starts a record. Where the compressed data
    themselves are damaged, the record being read there carries the ``error`` and is the last one.
    """
    source = BytesIO(archive)
    lines = gzip.open(source) if archive[:2] == b"\x1f\x8b" else source
    row = dict.fromkeys(RECORD.names)
    try:
        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _fields(iter(lambda: lines.readline().rstrip(b"\r\n"), b""))
            row = dict.fromkeys(RECORD.names) | {name: headers.get(header) for name, header in HEADERS.items()}
            length = headers.get("content-length", "")
            if not length.isdecimal():
                yield row | {"error": "no valid length"}
                row = dict.fromkeys(RECORD.names)
                continue
            block = lines.read(int(length))
            if len(block) < int(length):
                row["error"] = "cut short"
            elif "application/http" in headers.get("content-type", ""):
                _read_http(row, block, with_payload)
            elif row["type"] == "metadata":
                row["fields"] = list(_fields(block.split(b"\r\n")).items())
            yield row
            row = dict.fromkeys(RECORD.names)
    except (EOFError, OSError, zlib.error) as damage:
        yield row | {"error": f"damaged archive: {damage}"}


def _in_batches(records: Iterable[dict], max_rows: int = 500, max_bytes: int = 16 << 20) -> Iterator[list[dict]]:
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += len(row["payload"] or b"")
        if len(rows) == max_rows or size >= max_bytes:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files in ``folder``, each file read by one task.

    Payloads are checked against their SHA-1 digests. ``error`` tells what is wrong with a broken
    record and is null for all others.
    """
    schema = to_arrow_schema(RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                for rows in _in_batches(parse_records(archive.as_py(), with_payload)):
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def read_captures(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One nested row per capture: its response or revisit, its requests and its metadata records.

    Records meet through ``WARC-Concurrent-To``, whichever of them names the other. Requests and metadata without
    a response, and records without an id, are left out. A broken response keeps its row, with the reason in
    ``response.error``. ``page_id`` is the page-id field of the metadata, null in archives that have none, and
    ``revisited`` is the page_id of the response that a revisit refers to.
    """
    records = read_records(spark, folder, with_payload)
    record = F.struct(*records.columns)
    of = lambda *kinds: F.collect_list(F.when(F.col("type").isin(*kinds), record))
    captures = (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
                    of("response", "revisit").alias("responses"), of("request").alias("requests"), of("metadata").alias("metadata"))
                .where("capture_id is not null")
                .select("capture_id", F.explode("responses").alias("response"), "requests", "metadata",
                        F.get("metadata", F.lit(0))["fields"]["page-id"].try_cast("long").alias("page_id")))
    captures = stored(captures, "captures")
    targets = captures.groupBy(F.col("response.record_id").alias("target")).agg(F.min("page_id").alias("revisited"))
    return captures.join(stored(targets, "capture-targets"), F.col("response.refers_to") == F.col("target"), "left").drop("target")
