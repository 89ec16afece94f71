"""A content-addressed web archive: record headers kept exactly, each payload stored once under its digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 100


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one WARC record per row of ``pages`` as two tables under ``path``.

    ``payloads`` has every distinct body once, under its SHA-256; bodies that share
    a digest are compared in full and a difference stops the job. ``headers`` has
    each record's header block, byte by byte. Of equal bodies of at least 100
    bytes, the row with the smallest id is a response and the others are revisits
    that refer to it; shorter ones are all responses. A null body is empty, a null
    URL is an empty one, and line breaks in URLs are percent-encoded. Rows that repeat the
    smallest id are all responses; rows with a null id are responses with an unnamed record.
    """
    body = F.coalesce(F.encode(body_col, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    verified = F.when(F.min("payload") == F.max("payload"), F.min("payload")).otherwise(F.raise_error(F.lit("two payloads share a digest")).cast("binary"))
    payloads = rows.groupBy("digest").agg(F.min("id").alias("first_id"), verified.alias("payload"))
    payloads.write.parquet(f"{path}/payloads")

    first = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    heads = rows.select("id", "url", "digest", F.octet_length("payload").alias("size")).join(first, "digest")
    again = (F.col("size") >= SMALLEST_SHARED) & (F.col("id") != F.col("first_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda c: F.format_string("<urn:page:%s>", F.coalesce(F.col(c).cast("string"), F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name("first_id"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(http) + F.when(again, 0).otherwise(F.col("size"))),
    ]
    head = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), http)
    heads.select("digest", F.encode(head, "UTF-8").alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive, rebuilt by joining headers with payloads.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    the payload, and the record's exact bytes. Size and digest are computed from
    the stored payload; one that doesn't match its key stops the job.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    stored = stored.select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("payload_digest"))
    header = F.decode("header", "UTF-8")
    field = lambda name, value: F.nullif(F.regexp_extract(header, rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    heads = spark.read.parquet(f"{path}/headers").select(
        "digest", "header", field("WARC-Record-ID", r"<urn:page:(-?\d*)>").cast("long").alias("page_id"), field("WARC-Target-URI", "([^\r]*)").alias("url"),
        field("WARC-Type", r"(\w+)").alias("record_type"), field("WARC-Refers-To", r"<urn:page:(-?\d*)>").cast("long").alias("refers_to"))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return heads.join(stored, "digest").select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload",
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))
