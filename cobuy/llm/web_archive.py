"""Content-addressed web archive: each payload is stored once, record headers apart from it.

An archive is a folder of two Parquet tables. ``payloads`` holds the bytes of
every distinct payload under its SHA-256 digest. ``headers`` holds one row per
captured page with the exact WARC and HTTP header text and the digest of its
payload. Joining the two gives back the original records; reading recomputes
each digest and fails on bytes that do not match theirs.

Defined results: a null page is an empty payload; the response of equal
payloads is the record with the smallest page id (null ids last, then arrival
order), the others are revisits of it; line breaks in an address are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import table
from cobuy.workspace import run_dir

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits are four base32 digits."""
    digest = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def page_captures(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))


def _record_uri(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"), row.cast("string"), F.lit(">"))


def _header(captured_at: str) -> Column:
    """Header text of a record, up to where the payload begins."""
    revisit = F.col("row_no") != F.col("original.row_no")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Length: "), F.col("n_bytes").cast("string"), F.lit(CRLF * 2))
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"), "\n", "%0A")
    stored = F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("page_id"), F.col("row_no"))),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("original.page_id"), F.col("original.row_no")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), stored.cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), http)


def write_archive(captures: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Store captures (page_id, url, payload) as an archive in the new folder ``path``."""
    spark = captures.sparkSession
    digests = captures.select(
        "page_id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"),
        F.length("payload").cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row_no"),
    )
    digests.write.parquet(f"{path}/captures")
    captures.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    rows = spark.read.parquet(f"{path}/captures")
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row_no")).alias("original")
    originals = rows.groupBy("digest").agg(first)
    rows.join(originals, "digest").select("digest", _header(captured_at).alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Original records: header text, verified payload bytes and what both say of the capture."""
    stored = spark.read.parquet(f"{path}/payloads")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))).cast("binary")
    )
    payloads = stored.select("digest", verified.alias("payload")).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    page = lambda field: F.expr(f"try_cast(regexp_extract(header, '{field}: <urn:page:([^:]*):', 1) AS BIGINT)")
    headers = spark.read.parquet(f"{path}/headers").select(
        "digest", "header", page("WARC-Record-ID").alias("page_id"),
        F.regexp_extract("header", "WARC-Type: (\\w+)", 1).alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
    )
    return headers.join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "header", "payload"
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as standard WARC files, compressed, by Spark's text writer (revisits carry no payload)."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", body).alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    path = run_dir(spark, "web_archive")
    write_archive(page_captures(table(spark, source_dir, "pages")), path)
    return read_archive(spark, path).drop("header", "payload")
