"""Web archives (WARC 1.1) written and read through Spark's own file sources.

Long records are cut into segments: a first record and continuations that name it as their
origin.  Reading groups continuations by origin, puts them in order, checks the total length and
removes the chunked transfer framing.  A page whose payload another page already holds becomes a
revisit record that refers to that response.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.session import scratch_path
from civiq.sources.tables import read_table

#: Payloads under this many bytes are stored each time.
REVISIT_FROM = 1000
#: A record's block is cut into segments of this size, and a file takes so many records; a
#: reading task holds one file at a time.
SEGMENT_BYTES, FILE_RECORDS = 1 << 15, 1000
_CHUNK = 8192
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id bigint, record_type string, refers_to bigint, origin string, segment int, total bigint, block binary"


def record_id(page: int, segment: int = 1) -> str:
    """A record's identifier; it spells the page's id and the segment's number."""
    return f"<urn:uuid:{uuid.UUID(int=(segment - 1 << 64) + (page & (1 << 64) - 1))}>"


def _page(identifier: str) -> int:
    low = uuid.UUID(identifier[10:-1]).int & (1 << 64) - 1
    return low - (low >> 63 << 64)


def frame(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i: i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2: end + 2 + size])
        at = end + 4 + size


def _head(fields: dict[str, object]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode()


def _records(date: str, segment_bytes: int):
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page, url, payload, first in batch.itertuples(index=False):
                url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
                fields = {"WARC-Record-ID": record_id(page), "WARC-Date": date, "WARC-Target-URI": url}
                if first == first and first is not None:
                    out.append(_head({"WARC-Type": "revisit", **fields, "WARC-Profile": _REVISIT,
                                      "WARC-Refers-To": record_id(int(first)), "Content-Length": 0}))
                    continue
                digest = b32encode(hashlib.sha1(payload).digest()).decode()
                block = _HTTP + frame(payload)
                cuts = range(0, len(block), segment_bytes)
                for number, at in enumerate(cuts, 1):
                    part = block[at: at + segment_bytes]
                    if number == 1:
                        head = {"WARC-Type": "response", **fields, "WARC-Payload-Digest": f"sha1:{digest}",
                                "Content-Type": "application/http;msgtype=response",
                                "WARC-Segment-Number": 1 if len(cuts) > 1 else None}
                    else:
                        head = {"WARC-Type": "continuation", **fields, "WARC-Record-ID": record_id(page, number),
                                "WARC-Segment-Origin-ID": record_id(page), "WARC-Segment-Number": number,
                                "WARC-Segment-Total-Length": len(block) if number == len(cuts) else None}
                    out.append(_head({**head, "Content-Length": len(part)}) + part)
            yield pd.DataFrame({"record": out})
    return records


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes one record per page (and its continuations) into a new folder of gzip archives.

    The payload is the page's text in UTF-8; null is empty.  Of the pages with equal payloads of
    at least ``REVISIT_FROM`` bytes, the one with the largest id is the response and the others
    revisit it.  Rows that repeat an id are written once; rows with a null id have no identifier
    to be found by and are left out.  Other columns are ignored.
    """
    rows = (pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
            .filter("page_id is not null"))
    # digests alone are compared; payloads move once, by page id
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).filter(
        F.col("size") >= REVISIT_FROM)
    held = (digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    revisits = digests.join(held, "digest").filter("page_id <> first").select("page_id", "first").dropDuplicates(["page_id"])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.dropDuplicates(["page_id"]).join(revisits, "page_id", "left").mapInPandas(_records(date, segment_bytes), "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive's bytes."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        yield fields, data[end + 4: end + 4 + size]
        at = end + 8 + size


def _parsed(segments: bool):
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for f, block in parse_records(gzip.decompress(content)):
                    if ("warc-segment-number" in f) != segments:
                        continue
                    refers = f.get("warc-refers-to")
                    origin = f.get("warc-segment-origin-id", f["warc-record-id"])
                    if f["warc-type"] == "response" and not segments:
                        block = unframe(block.partition(b"\r\n\r\n")[2])
                    rows.append((_page(origin), f["warc-type"], refers and _page(refers), origin,
                                 int(f.get("warc-segment-number", 1)),
                                 int(f.get("warc-segment-total-length", 0)), block))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _READ.split(", ")])
                yield frame.astype({"refers_to": "Int64"})
    return parsed


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """One page's segments in order, without framing; no payload if any part is missing."""
    rows = rows.drop_duplicates("segment").sort_values("segment")
    block = b"".join(rows["block"])
    whole = len(block) == rows["total"].max() and rows["segment"].tolist() == list(range(1, len(rows) + 1))
    payload = unframe(block.partition(b"\r\n\r\n")[2]) if whole else None
    return pd.DataFrame({"page_id": rows["page_id"].iloc[:1], "payload": [payload]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, record_type, refers_to, payload)`` of the archives in a folder.

    ``payload`` is null for revisits, and for a response of which a segment is missing or the
    total length is wrong.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    single = files.mapInPandas(_parsed(False), _READ).select(
        "page_id", "record_type", "refers_to", F.when(F.col("record_type") == "response", F.col("block")).alias("payload"))
    joined = files.mapInPandas(_parsed(True), _READ).groupBy("origin").applyInPandas(
        _joined, "page_id bigint, payload binary")
    return single.unionByName(joined.select(
        "page_id", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to"), "payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ``pages`` table to archives and reports what reading them back gives."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    read = read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("bytes"),
        F.sha1("payload").alias("digest")).checkpoint()
    held = read.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("bytes").alias("held_bytes"), F.col("digest").alias("held_digest"))
    return read.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("digest", "held_digest").alias("payload_digest"), "record_type", "refers_to")
