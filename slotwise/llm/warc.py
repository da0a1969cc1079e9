"""WARC archives of pages that store each payload once.

Of the pages with the same payload, the one with the smallest id is written as a
response; the others are revisit records that refer to it.  Only headers (id,
digest, length) are shuffled to find them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.words import filled
from slotwise.session import write_and_read

# Mean bytes of payload in an archive file.
FILE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload string")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header fields that have a value, each on its own line."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value), F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def resolve_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages that revisit another one's payload.
    ``headers`` has ``page_id``, ``digest`` and ``n_bytes``."""
    first = write_and_read(
        headers.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("digest").alias("of"), "refers_to"), "original-responses")
    return (headers.join(first, F.col("digest") == F.col("of"))
            .where(F.col("page_id") > F.col("refers_to"))
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as compressed WARC files into the new folder ``path``.

    Payloads are UTF-8; a null one is empty.  Payloads under ``min_revisit_bytes`` are
    always written.  Rows that repeat an id and its payload are all responses or all
    revisits.  Rows without an id are responses.
    """
    payload = filled(F.col(payload_col))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    headers = write_and_read(
        rows.select("page_id", "digest", F.octet_length("payload").alias("n_bytes")), "payload-headers")
    n_rows, n_bytes = headers.agg(F.count("*"), F.sum("n_bytes")).first()
    revisits = write_and_read(resolve_revisits(headers, min_revisit_bytes), "revisits").select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    rows = rows.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")),
                     "left")

    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", F.octet_length("payload").cast("string"))), F.lit("\r\n"))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")  # a header value is one line
    record = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("refers_to")))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string"))), F.lit("\r\n"), F.col("block"))
    # A record ends with two line ends, which is the writer's line separator.
    (rows.withColumn("block", block).select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, (n_rows or 1) * FILE_BYTES // max(n_bytes or 1, 1))).text(path))


FIELD = re.compile(rb"^([\w-]+): *([^\r]*)\r\n", re.MULTILINE)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive.  A revisit has no payload of its own; its
    length is that of the response it refers to."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(FIELD.findall(archive, at, body - 2))
        end = body + int(fields[b"Content-Length"])
        start = archive.index(b"\r\n\r\n", body) + 4
        http = dict(FIELD.findall(archive, body, start - 2))
        kind = fields[b"WARC-Type"].decode()
        revisit = kind == "revisit"

        def page(name: bytes) -> int | None:
            number = fields.get(name, b"").removeprefix(b"<urn:page:").removesuffix(b">")
            return int(number) if number else None

        payload = archive[start:end]
        yield {
            "page_id": page(b"WARC-Record-ID"), "record_type": kind, "refers_to": page(b"WARC-Refers-To"),
            "url": fields[b"WARC-Target-URI"].decode() if b"WARC-Target-URI" in fields else None,
            "payload_bytes": int(http[b"Content-Length"]) if revisit else len(payload),
            "payload_digest": fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:") if revisit
            else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload.decode()}
        at = end + 4


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records in the WARC files of the folder ``path``, one row each (``RECORD_SCHEMA``).
    The digest of a response is taken from the payload read."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.string())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = parse_records(zlib.decompress(content.as_py(), wbits=31))
                yield pa.RecordBatch.from_pylist(
                    [r if with_payload else r | {"payload": None} for r in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)
