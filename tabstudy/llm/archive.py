"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256.  Each page has a record: the
exact text of its WARC and HTTP headers, and the digest of its payload.  Joining
the two gives the original records back.  The first page with a payload has it
as a response; later pages with the same payload revisit that one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.tables import Scratch

EOL = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits, as WARC headers have it: ten hex digits are eight base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass
class Archive:
    """records: (id, refers_to, head, content); payloads: (content, payload), one row for each digest."""

    records: DataFrame
    payloads: DataFrame


def _head(kind: Column, crawled_at: str) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(EOL))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "), F.col("size").cast("string"), F.lit(EOL * 2)
    )
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.concat(
        line("WARC-Refers-To", name("refers_to")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    )
    return F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.lit(crawled_at)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(kind == "revisit", revisit).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(kind == "revisit", 0).otherwise(F.col("size"))).cast("string")),
        F.lit(EOL),
        http,
    )


def write_archive(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    revisit_from: int = 0,
    crawled_at: str = "1970-01-01T00:00:00Z",
) -> Archive:
    """Archive every page.  Payloads of fewer than ``revisit_from`` bytes are always responses.

    Null bodies are empty, null URLs too.  Among pages with equal payloads the one
    with the smallest id is the response; rows that repeat its id are responses as well.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    body = F.coalesce(F.col(body_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("content", F.sha2("payload", 256))
    payloads = scratch.keep(rows.groupBy("content").agg(F.first("payload").alias("payload")))
    sizes = F.octet_length("payload").cast("long").alias("size")
    listed = scratch.keep(rows.select("id", "url", "content", sizes, base32_sha1(F.col("payload")).alias("sha1")))
    first = listed.groupBy("content").agg(F.min("id").alias("first"))
    again = (F.col("size") >= revisit_from) & ~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    linked = listed.join(first, "content").withColumn("refers_to", F.when(again, F.col("first")))
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    records = linked.select("id", "refers_to", _head(kind, crawled_at).alias("head"), "content")
    return Archive(scratch.keep(records), payloads)


def header(name: str) -> Column:
    return F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def verified(payloads: DataFrame) -> DataFrame:
    """The payloads; reading one whose bytes don't have the digest it is stored under is an error."""
    right = F.sha2("payload", 256) == F.col("content")
    return payloads.where(F.when(right, True).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("content")))))


def read_index(archive: Archive) -> DataFrame:
    """(id, refers_to, record_type, payload_bytes, payload_digest) of every record, digests taken from the stored bytes."""
    stored = verified(archive.payloads).select(
        "content", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return archive.records.join(stored, "content").select(
        "id", "refers_to", header("WARC-Type").alias("record_type"), "payload_bytes", "payload_digest"
    )


def read_records(archive: Archive) -> DataFrame:
    """(id, head, payload): the original records, revisits with the payload that they share."""
    return archive.records.join(verified(archive.payloads), "content").select("id", "head", "payload")


def write_warc_files(archive: Archive, path: str) -> None:
    """Write all records as WARC files below a new folder; revisits have headers only."""
    whole = archive.records.where("refers_to is null").join(verified(archive.payloads), "content")
    text = whole.select(F.concat("head", F.decode("payload", "UTF-8")).alias("value"))
    text.unionByName(archive.records.where("refers_to is not null").select(F.col("head").alias("value"))).write.option("lineSep", EOL * 2).text(path)
