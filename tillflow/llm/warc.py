"""Web archives in which a payload is stored once and later copies refer to it.

Archives are text files of WARC/1.1 records that Spark's own writer compresses and commits, so
they land whole on any file system and a lost task leaves nothing behind. Payloads are never
grouped: only the header rows (id, digest, size) meet by digest, where each group of equal
payloads elects its original response; the others become revisit records that name it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.common import join_groups, stored

#: Ends a record; Spark's text writer puts it after every row.
RECORD_END = "\r\n\r\n"
#: The date of all records, so that the same pages give the same archives; callers may pass their own.
DATE = "1970-01-01T00:00:00Z"
_FIELDS = {
    "WARC-Type": "record_type", "WARC-Record-ID": "page_id", "WARC-Target-URI": "url", "WARC-Payload-Digest": "payload_digest",
    "X-Payload-Length": "payload_bytes", "WARC-Refers-To": "refers_to", "Content-Length": "length",
}


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes as archives write it: 32 upper-case base32 letters."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, payload_bytes, refers_to): one row per row of `pages`.

    Among pages with equal payloads of at least `least_bytes` bytes, that with the largest page_id
    is the original and has no `refers_to`; smaller payloads are all originals. A null html is an
    empty payload. Repeated rows are one page met twice: both are originals, as none has a larger
    id; a null page_id never is the original of others.
    """
    html = F.coalesce("html", F.lit(""))
    headers = stored(pages.select("page_id", base32_sha1(html).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes")), "warc-headers")
    grouped = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    groups = grouped.agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    found = join_groups(headers, stored(groups, "warc-originals"), "payload_digest", "copies", headers.count())
    refers = F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return found.select("page_id", "payload_digest", "payload_bytes", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = DATE) -> None:
    """Write one record per page to gzip-compressed archives in the new folder `folder`.

    `pages` has page_id, url and html; other columns are not read. A revisit record has no
    payload, but the digest and size of the one it refers to. Line ends in a url become spaces, as they
    would end its header. An empty table gives a folder without records.
    """
    decided = stored(resolve_revisits(pages, least_bytes), "warc-decisions").distinct()
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    rows = pages.select(F.col("page_id"), url.alias("url"), html.alias("html")).join(
        decided.withColumnRenamed("page_id", "decided_id"), F.col("page_id").eqNullSafe(F.col("decided_id")) & (base32_sha1(F.col("html")) == F.col("payload_digest")))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("html"))
    identifier = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", identifier("page_id")), ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), ("X-Payload-Length", F.col("payload_bytes").cast("string")),
        ("WARC-Refers-To", F.when(revisit, identifier("refers_to"))), ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("") for name, value in fields]
    record = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), body)
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in `folder`: page_id, url, record_type, payload_digest,
    payload_bytes, refers_to and, for responses, the payload.

    A payload may hold anything, a record's end included: it is as long as its header says, and the
    next record begins after the line ends that follow it.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, stream, fields, found = RECORD_END.encode(), bytearray(), None, []
        for batch in batches:
            for piece in batch.column("value").cast(pa.binary()).to_pylist():
                stream += piece + end
                while True:
                    if fields is None:
                        stream = stream.lstrip(b"\r\n")
                        head, ended, rest = stream.partition(end)
                        if not ended:
                            break
                        fields, stream = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line), rest
                    length = int(fields["Content-Length"])
                    if len(stream) < length:
                        break
                    payload = stream[:length].decode() if fields["WARC-Type"] == "response" else None
                    found.append({name: fields.get(field) for field, name in _FIELDS.items()} | {"payload": payload})
                    fields, stream = None, stream[length:]
                    if len(found) == 256:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
        if fields or stream:
            raise ValueError("an archive ends within a record")
        yield pa.RecordBatch.from_pylist(found, schema)

    names = [*_FIELDS.values(), "payload"]
    schema = pa.schema([(name, pa.string()) for name in names])
    records = spark.read.option("lineSep", RECORD_END).text(folder).mapInArrow(parse, ", ".join(f"{n} string" for n in names))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("page_id").alias("page_id"), "url", "record_type", F.substring("payload_digest", 6, 32).alias("payload_digest"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"), number("refers_to").alias("refers_to"), "payload",
    )
