"""Web archives: writing pages as WARC records and reading them back in sequence.

Each record is one gzip member. A page whose payload an earlier page already has is written as a
revisit, which keeps the HTTP header but not the payload. The reader inflates a file piece by
piece, ends a record by its Content-Length and checks its digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.llm.files import create, new_folder, open_stream
from incumbency.session import materialize
from incumbency.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One record as a gzip member; ``date`` as ``YYYY-MM-DDThh:mm:ssZ``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or "").split()),
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}",
                 f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream, chunk: int = CHUNK) -> Iterator[bytes]:
    """The contents of the gzip members of a stream, one after another."""
    data, inflate, parts = b"", None, []
    while data or (data := stream.read(chunk)):
        inflate = inflate or zlib.decompressobj(31)
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = None, []
    if inflate is not None:
        raise ValueError("the archive ends inside a record")


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record; ValueError where length or digest don't match."""
    head, _, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    size = int(fields["content-length"])
    block = rest[:size]
    if not first.startswith("WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length does not match its content")
    if fields["warc-block-digest"] != "sha1:" + digest(block):
        raise ValueError("a record does not match its digest")
    return fields, block


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, n = None, None, 0
        for batch in batches:
            if file is None and len(batch):
                path, file = create(folder, ".warc.gz")
            for i in range(len(batch)):
                page_id, url, html, refers_to, revisit = (c[i].as_py() for c in batch.columns)
                file.write(record_bytes(page_id, url, html.encode(), refers_to, revisit, date))
                n += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
    return run


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return ``path`` and
    ``records`` of each archive.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id (then url) is a response and the others revisit it; all other pages are responses.
    A null payload is empty, a null url is written as empty, null page_ids come last. Rows that
    repeat page_id, url and payload are one response and revisits of it. Records are dated with the
    time of the call. An empty table gives no archive. Other columns are not read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    own = F.struct(F.col("page_id").isNull(), F.col("page_id").cast("bigint").alias("page_id"),
                   F.coalesce("url", F.lit("")).alias("url"))
    # equal rows become one row with a count, so that any two rows left differ in page_id, url or payload
    rows = pages.select(own.alias("own"), html.alias("html")).groupBy("own", "html").agg(
        F.count(F.lit(1)).alias("times")).withColumn("key", F.sha1("html"))
    firsts = (pages.filter(F.octet_length(html) >= least_bytes)
              .select(own.alias("own"), F.sha1(html).alias("key"))
              .groupBy("key").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    joined = rows.join(materialize(firsts), "key", "left").withColumn(
        "nth", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))))
    revisit = F.col("first").isNotNull() & ((F.col("own") != F.col("first")) | (F.col("nth") > 1))
    records = joined.select("own.page_id", "own.url", "html", F.col("first.page_id").alias("refers_to"),
                            F.coalesce(revisit, F.lit(False)).alias("revisit"))
    return materialize(records.mapInArrow(_write(new_folder(pages.sparkSession, "archives"), date),
                                          "path string, records long"))


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def table(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows, size = [], 0
            with open_stream(path) as stream:
                for fields, block in map(parse, members(stream)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    revisit = fields["warc-type"] == "revisit"
                    wanted = fields["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and (len(payload) != length or digest(payload) != wanted):
                        raise ValueError("a payload does not match its digest")
                    rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"],
                                 fields["warc-type"], wanted, length,
                                 _page(fields["warc-refers-to"]) if revisit else None,
                                 None if revisit else payload))
                    size += len(payload)
                    if len(rows) == 1000 or size > 16 * CHUNK:
                        yield table(rows)
                        rows, size = [], 0
            if rows:
                yield table(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives: page_id, url, record_type, payload_digest, payload_bytes,
    refers_to and payload (null for revisits). One task reads an archive from start to end."""
    spread = archives.select("path").repartition(max(1, min(archives.count(), 100_000)))
    return spread.mapInArrow(_read, "page_id long, url string, record_type string, payload_digest string, "
                                    "payload_bytes long, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web pages as their archives hold them: digest, size and what each revisit refers to."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
