"""Write web pages as WARC archives without repeated payloads, and read them back.

Only headers (ids, digests, lengths) are shuffled by payload digest to find the
first page with each payload. Later ones become revisit records that refer to it,
and their payloads are dropped before pages and headers meet again by page.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardlens.llm.common import numbered, prepare, stored

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Records in an archive at most, and bytes of payload that a reader hands on at once.
FILE_RECORDS, READ_BYTES = 20_000, 4 << 20
_BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written: five hex digits make four characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), *_BASE_32)


def originals(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """(row, original) of each of ``pages`` (row, page_id, digest, bytes) that repeats the payload of the page ``original``.

    Of equal payloads of at least ``min_payload`` bytes, the smallest page_id is the
    original. Rows that repeat this very page_id are originals too. Where no page with
    a payload has an id, nothing can be referred to.
    """
    heads = pages.where(F.col("bytes") >= min_payload)
    repeated = heads.groupBy("digest", "bytes").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    return heads.join(repeated, ["digest", "bytes"]).where("page_id is null or page_id <> original").select("row", "original")


def write_archives(pages: DataFrame, folder: str, date: str, min_payload: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    Repeated payloads of at least ``min_payload`` bytes are written once (see
    ``originals``). A null html is an empty payload; a null url or page_id is left empty.
    Spark's text writer commits the files, so a lost task leaves nothing behind, and each
    archive is one gzip stream of FILE_RECORDS records at most. ``date`` is the WARC-Date of all.
    """
    rows = numbered(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), "page_id")
    payload = {"digest": base32_sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")}
    revisits = stored(originals(stored(rows.withColumns(payload).select("row", "page_id", *payload), "page-heads"), min_payload), "page-revisits")
    rows = rows.join(revisits, "row", "left").withColumn("digest", payload["digest"])
    revisit = F.col("original").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("html"))
    kind = F.when(revisit, F.concat(F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                          "\r\nWARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))).otherwise("response")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(body) + len(HTTP_HEAD)).cast("string"), F.lit("\r\n\r\n" + HTTP_HEAD), body)
    record_end = "\r\n\r\n"
    rows.select(record.alias("value")).write.option("lineSep", record_end).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _id(head: dict[str, str], key: str) -> int | None:
    """Number in a record name such as <urn:page:5>; None if the record has no such name or the page no id."""
    number = head.get(key, "")[len("<urn:page:"):-1]
    return int(number) if number else None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "record_type", "url", "refers_to", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each archive, unpacked and handed on piece by piece."""
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                while version := archive.readline():
                    if not version.startswith(b"WARC/"):
                        raise ValueError(f"not the beginning of a WARC record: {version[:80]!r}")
                    head = {}
                    while (line := archive.readline().decode().rstrip("\r\n")):
                        key, _, value = line.partition(":")
                        head[key] = value.strip()
                    _, _, payload = archive.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
                    archive.read(len("\r\n\r\n"))
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append((_id(head, "WARC-Record-ID"), head["WARC-Type"], head["WARC-Target-URI"], _id(head, "WARC-Refers-To"),
                                 head["WARC-Payload-Digest"][len("sha1:"):] if revisit else b32encode(sha1(payload).digest()).decode(),
                                 None if revisit else payload.decode()))
                    held += len(payload)
                    if held >= READ_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
            yield _batch(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that ``write_archives`` made.

    The digest of a response is computed from its payload as read. A revisit has no payload of its own.
    """
    prepare(spark)
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
            .mapInArrow(_records, "page_id long, record_type string, url string, refers_to long, payload_digest string, payload string"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record's page_id, payload_bytes, payload_digest, record_type and refers_to; revisits take their original's payload."""
    heads = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url")
    originals = (heads.join(heads.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes")).distinct())
    return heads.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
