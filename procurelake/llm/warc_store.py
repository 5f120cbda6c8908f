"""A content-addressed web archive: exact record headers in one table, each payload once in another.

Payloads are stored under their SHA-1, in the base32 form that WARC files use. The record that holds a
payload first is a response; later ones are revisits that refer to it. Joining both tables by digest gives
the original records back, and every payload is checked against its digest on the way.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices

LINE = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: bytes) -> str:
    """SHA-1 as 32 upper-case base32 characters."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _payloads(pages: DataFrame, packed: bool) -> DataFrame:
    """(id, url, length, digest, packed) of pages (id, url, html); compressed only if the payloads are ``packed``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress if packed else lambda page: None
        for batch in slices(batches, "html"):
            pages = [html or b"" for html in batch["html"].to_pylist()]
            yield pa.record_batch({
                "id": batch["id"], "url": batch["url"],
                "length": pa.array(map(len, pages), pa.int64()), "digest": pa.array(map(digest_of, pages), pa.string()),
                "packed": pa.array(map(pack, pages), pa.binary()),
            })

    return pages.mapInArrow(work, "id long, url string, length long, digest string, packed binary")


def _header(kind: str, date: str) -> Column:
    """All of a record before its payload: the WARC header and, for a response, that of HTTP."""
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    length = F.col("length").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), length, F.lit(LINE * 2))
    block = F.lit("0") if kind == "revisit" else (F.length(http) + F.col("length")).cast("string")
    fields = [
        ("WARC-Type", F.lit(kind)),
        ("WARC-Record-ID", record_id(F.col("id"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        *([("WARC-Refers-To", record_id(F.col("first_id"))), ("WARC-Profile", F.lit(SAME_PAYLOAD))] if kind == "revisit" else []),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{LINE}"), *lines, F.lit(LINE), *([] if kind == "revisit" else [http]))


def write_archive(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    archived_at: dt.datetime | None = None,
) -> None:
    """Archive every row of ``pages`` under the new folder ``path``, as tables ``payloads`` and ``headers``.

    Payloads are the UTF-8 bytes of the html; null counts as empty. Of records with equal payloads of at
    least ``least_bytes``, the one with the smallest id is the response and the others revisit it; smaller
    ones are all responses. Rows that repeat an id and its payload have equal records. Line breaks in a url
    become spaces. ``archived_at``, by default now, is the date of all records, in UTC. An empty table gives an empty archive, and other columns are not archived.
    """
    date = (archived_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").cast("binary").alias("html"),
    )
    # Equal payloads are combined before the shuffle, so a page copied a million times moves a few times.
    once = _payloads(pages, True).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.any_value("length").alias("length"), F.any_value("packed").alias("packed")
    )
    once.write.parquet(f"{path}/payloads")
    first = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    revisit = (F.col("length") >= least_bytes) & (F.col("id") != F.col("first_id"))
    headers = _payloads(pages, False).select("id", "url", "length", "digest").join(first, "digest")
    headers.select(
        "id", "digest", F.when(revisit, _header("revisit", date)).otherwise(_header("response", date)).alias("header")
    ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(id, header, payload, digest) of every archived record, its payload checked against its digest.

    A revisit comes with the payload of the record that it refers to. A damaged payload fails the read.
    """
    joined = spark.read.parquet(f"{path}/headers").join(
        spark.read.parquet(f"{path}/payloads").select("digest", "packed"), "digest"
    )

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, "packed", 2 << 20):
            payloads = [unpack(packed) for packed in batch["packed"].to_pylist()]
            for payload, digest in zip(payloads, batch["digest"].to_pylist()):
                if digest_of(payload) != digest:
                    raise ValueError(f"payload {digest} is damaged")
            yield pa.record_batch({
                "id": batch["id"], "header": batch["header"],
                "payload": pa.array(payloads, pa.binary()), "digest": batch["digest"],
            })

    return joined.mapInArrow(work, "id long, header string, payload binary, digest string")


def header_field(name: str) -> Column:
    """The value of a field in column ``header``; null where the record has no such field."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r", 1)
    return F.when(F.col("header").contains(f"{LINE}{name}: "), value)


def export_warc(records: DataFrame, path: str) -> None:
    """Write records from ``read_archive`` as gzip-compressed WARC files that other tools read."""
    body = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    # A record ends with two line breaks, which the text writer puts after every row.
    records.select(F.concat("header", body)).write.option("lineSep", LINE * 2).text(path, compression="gzip")
