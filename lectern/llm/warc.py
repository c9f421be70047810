"""WARC archives in which repeated payloads are stored once.

Records are written with Spark's text writer and read back with its text reader,
so archives live wherever Spark can write and large files are read in splits.
Every page's record names the archive set's random WARC-Warcinfo-ID right after its
version line; that line is what separates records on reading, and no payload can
contain it by accident.  The warcinfo record itself has a file of its own.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary payload, as WARC headers give it."""
    digest = F.sha1(payload)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]  # first hex digit, hex digits, base32 digits
    digits = [F.lpad(F.conv(F.substring(digest, at, n), 16, 32), width, "0") for at, n, width in parts]
    return F.translate(F.upper(F.concat(*digits)), _HEX_DIGITS, _BASE32_DIGITS)


def _boundary(archive_id: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def _write_warcinfo(spark: SparkSession, path: str, archive_id: str, date: str) -> None:
    fields = f"format: WARC File Format 1.1{CRLF}"
    lines = [
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <urn:uuid:{archive_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(fields)}",
    ]
    record = spark.range(1).coalesce(1).select(F.lit(CRLF.join(lines) + CRLF * 2 + fields))
    record.write.mode("append").text(path, compression="gzip", lineSep=CRLF * 2)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    written_at: datetime | None = None,
) -> str:
    """Write one record per page to the new folder `path`; returns the archive id.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    largest id is a response and the others are revisit records that refer to it.
    Shorter payloads are always stored.  A null payload counts as empty.  Pages
    without an id are revisits where an equal page has one, else responses.

    Record ids are unique, but for responses of a page that is given several times.
    """
    archive_id = str(uuid.uuid4())
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    headers = pages.select(F.col(id_col).cast("bigint").alias("id"), payload.alias("payload"))
    headers = headers.select("id", payload_digest(F.col("payload")).alias("digest"), F.length("payload").alias("size"))
    originals = headers.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("original"))

    records = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    )
    records = records.withColumn("digest", payload_digest(F.col("payload"))).join(originals, "digest", "left")
    revisit = F.coalesce(F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original")), F.lit(False))
    revisit = revisit & (F.length("payload") >= min_revisit_bytes)
    name = lambda page, *more: F.concat(F.lit(f"<urn:page:{archive_id}:"), F.coalesce(page, F.lit("")), *more, F.lit(">"))
    id_text = F.col("id").cast("string")
    own_name = F.when(revisit | F.col("id").isNull(), name(id_text, F.lit(":"), F.expr("uuid()"))).otherwise(name(id_text))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "%20")
    lines = [
        (F.lit("WARC-Type"), F.when(revisit, "revisit").otherwise("response")),
        (F.lit("WARC-Record-ID"), own_name),
        (F.lit("WARC-Date"), F.lit(date)),
        (F.lit("WARC-Target-URI"), url),
        (F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha1:"), "digest")),
        (F.when(revisit, "WARC-Profile"), F.lit(REVISIT_PROFILE)),
        (F.when(revisit, "WARC-Refers-To"), name(F.col("original").cast("string"))),
        (F.lit("Content-Type"), F.lit("text/html; charset=utf-8")),
        (F.lit("Content-Length"), F.when(revisit, 0).otherwise(F.length("payload")).cast("string")),
    ]
    header = F.concat_ws(CRLF, *[F.concat(k, F.lit(": "), v) for k, v in lines])
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    record = F.concat(F.lit(_boundary(archive_id)), header, F.lit(CRLF * 2), body)
    records.select(record).write.text(path, compression="gzip", lineSep=CRLF * 2)
    _write_warcinfo(pages.sparkSession, path, archive_id, date)
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The pages' records of an archive set: record_type, page_id, refers_to, header_digest, payload.

    The payload ends where Content-Length says; that of a revisit record is empty.
    """
    raw = spark.read.text(path, lineSep=CRLF * 2 + _boundary(archive_id)).select(F.col("value").cast("binary").alias("raw"))
    first = F.lit(_boundary(archive_id)).cast("binary")
    size = len(_boundary(archive_id))
    record = F.when(F.substring("raw", 1, size) == first, F.expr(f"substring(raw, {size + 1})")).otherwise(F.col("raw"))
    text = F.col("record").cast("string")
    parts = raw.select(record.alias("record")).select("record", F.substring_index(text, CRLF * 2, 1).alias("header"))
    value = lambda field: F.regexp_extract("header", f"(?m)^{field}: (.*?)\\r?$", 1)
    number = lambda field: F.regexp_extract("header", f"(?m)^{field}: <urn:page:{archive_id}:(-?[0-9]+)[:>]", 1)
    start = F.octet_length("header") + F.lit(len(CRLF * 2) + 1)
    return parts.where(value("WARC-Type") != "warcinfo").select(
        value("WARC-Type").alias("record_type"),
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast("bigint").alias("page_id"),
        F.nullif(number("WARC-Refers-To"), F.lit("")).cast("bigint").alias("refers_to"),
        F.substring_index(value("WARC-Payload-Digest"), ":", -1).alias("header_digest"),
        F.substring(F.col("record"), start, value("Content-Length").cast("int")).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record with the size and digest of its full payload.

    Responses are measured on the payload that was read; revisit records take the
    measures of the response they refer to, found by digest.
    """
    measured = records.select(
        "page_id",
        "record_type",
        "refers_to",
        "header_digest",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    responses = measured.where("record_type = 'response'").select("payload_digest", "payload_bytes").distinct()
    own = measured.where("record_type = 'response'")
    others = measured.where("record_type = 'revisit'").drop("payload_digest", "payload_bytes")
    others = others.join(responses, others["header_digest"] == responses["payload_digest"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return own.select(columns).unionByName(others.select(columns))
