"""Write crawled pages as WARC archives in which equal payloads are stored once.

Only the headers (page, payload digest, length) are shuffled to find equal
payloads. Payloads themselves move only if so many of them have copies that the
table of originals is too large to broadcast. The record with the smallest
page_id is the response; the others become revisit records that refer to it. An archive is a text file whose
records end in two line breaks, so Spark's text writer produces it on any file
system and a lost task is simply written again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables

_NEW_LINE = "\r\n"
_RECORDS_PER_FILE = 5000
_RECORD_ID = "urn:page:"
#: Unlike hexadecimal digits, base32 digits start with the letters.
_BASE32_FROM, _BASE32_TO = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it."""
    sha1 = F.sha1(payload.cast("binary"))
    # 10 hexadecimal digits are 8 base32 digits.
    groups = [F.lpad(F.upper(F.conv(F.substring(sha1, at, 10), 16, 32)), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), _BASE32_FROM, _BASE32_TO)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, payload) with digest, length and ``refers_to``, the page with the same payload.

    ``refers_to`` is null for responses, and for all payloads under ``min_bytes``.
    """
    headed = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).select(
        "page_id", "url", "payload",
        payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("n_bytes"),
    )
    originals = (
        headed.filter(F.col("n_bytes") >= min_bytes)
        .groupBy("digest", "n_bytes")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("__last"))
        .filter("original < __last")
        .drop("__last")
    )
    resolved = headed.join(tables.stored(originals), ["digest", "n_bytes"], "left")
    return resolved.withColumn("refers_to", F.when(F.col("page_id") > F.col("original"), F.col("original"))).drop("original")


def _record(date: Column) -> Column:
    """One record of an archive without the two line breaks that end it."""
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_NEW_LINE}Content-Type: text/html; charset=utf-8{_NEW_LINE}Content-Length: "),
        F.col("n_bytes"), F.lit(_NEW_LINE * 2),
    )
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_NEW_LINE)), F.lit(""))
    named = lambda page: F.concat(F.lit(f"<{_RECORD_ID}"), page.cast("string"), F.lit(">"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    return F.concat(
        F.lit(f"WARC/1.1{_NEW_LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", named(F.col("page_id"))),
        line("WARC-Date", date),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", named(F.col("refers_to"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit(_NEW_LINE), http, F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, payload) to gzipped archives in ``path``.

    A null payload is empty, a null URL has no header line. Rows with the same
    page_id and payload are all responses: none of them could refer to another.
    """
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = resolve_revisits(pages, min_bytes).select(_record(date).alias("value"))
    records.write.option("lineSep", _NEW_LINE * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    ).text(path)


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive as ``RECORD_SCHEMA`` says."""

    def headers(source: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while (line := source.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    def page(value: str | None) -> int | None:
        return int(value.removeprefix(f"<{_RECORD_ID}").rstrip(">")) if value else None

    while archive.readline():
        head = headers(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        archive.read(2 * len(_NEW_LINE))
        block.readline()
        http = headers(block)
        own = (page(head.get("warc-record-id")), head["warc-type"], page(head.get("warc-refers-to")), head.get("warc-target-uri"))
        if own[1] == "revisit":
            yield own[0], int(http["content-length"]), head["warc-payload-digest"].partition(":")[2], *own[1:], None
        else:
            payload = block.read()
            yield own[0], len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), *own[1:], payload


def read_archives(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``RECORD_SCHEMA`` for each record of the archives in ``path``.

    Length and digest of a response are taken anew from its payload; those of a
    revisit are the ones its headers give for the payload it refers to.
    """
    names = [field.strip().split(" ")[0] for field in RECORD_SCHEMA.split(",")]
    wanted = [names.index(c) for c in columns]
    schema = spark.createDataFrame([], RECORD_SCHEMA).select(columns).schema
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(c, kinds[RECORD_SCHEMA.split(",")[i].strip().split(" ")[1]]) for c, i in zip(columns, wanted)])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    rows = []
                    for record in _parse(archive):
                        rows.append([record[i] for i in wanted])
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), arrow.types)], schema=arrow)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), arrow.types)], schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records that the archives hold."""
    path = tables.new_folder(spark)
    write_archives(tables.pages(spark, data_dir).select("page_id", "url", F.col("html").alias("payload")), path)
    return read_archives(spark, path, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
