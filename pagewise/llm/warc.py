"""Web pages in WARC archives: writing with deduplicated payloads, and reading in parallel.

Archives are read in byte ranges. A range may begin inside a record, and a payload may
itself hold something that looks like a record, so the text ``WARC/1.0`` proves nothing.
Each task therefore lists, for every candidate in its range, where the chain of records
that would begin there leaves the range. Following these links from the start of each
file, doubling the distance every round, marks the candidates that are records.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.tables import partitions, read, saved, shared_folder, union_all

MAGIC = b"WARC/1.0\r\n"
RANGE_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def payload_digest(payload: Column) -> Column:
    @F.arrow_udf("bytes bigint, digest string")
    def summary(payloads: pa.Array) -> pa.Array:
        payloads = pc.fill_null(payloads.cast(pa.binary()), b"")
        return pa.StructArray.from_arrays([pc.binary_length(payloads).cast(pa.int64()), pa.array([digest(p.as_py()) for p in payloads], pa.string())], ["bytes", "digest"])

    return summary(payload)


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``revisit`` and ``original`` for every page whose payload an earlier page (smaller id) has too.

    Only payloads of at least ``least_bytes`` count.
    """
    facts = saved(pages.select("page_id", payload_digest(F.col("html")).alias("p")).select("page_id", "p.*"), "payloads")
    first = facts.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    # saved, so that the join below shuffles both sides anew and a payload of many pages can be split
    first = saved(first.filter("n > 1").select(F.col("digest").alias("d"), "original"), "originals")
    return saved(facts.join(first, F.col("digest") == F.col("d")).filter("page_id > original").select(F.col("page_id").alias("revisit"), "original"), "revisits")


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {REVISIT_PROFILE}"] if original is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return b"".join((MAGIC, "\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); return ``path`` and ``size`` of each archive.

    The payload is the html in UTF-8, null being empty. Of pages with equal payloads of
    at least ``least_bytes``, the one with the smallest id is a response and the others are
    revisits that refer to it. Rows that share even the id are all responses. Each
    attempt of a task writes its own file, and only files in the returned manifest count.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, size = f"{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{base}/{name}", buffer_size=1 << 20) as out:
            for batch in batches:
                payloads = batch["html"].cast(pa.binary())
                for page, url, payload, original in zip(batch["page_id"], batch["url"], payloads, batch["original"], strict=True):
                    data = record(page.as_py(), url.as_py(), payload.as_py() or b"", original.as_py(), date)
                    out.write(data)
                    size += len(data)
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    # the table of revisits is read from files, so Spark knows its size and broadcasts it only if it is small
    joined = pages.select("page_id", "url", "html").join(repeated_payloads(pages, least_bytes), F.col("page_id") == F.col("revisit"), "left")
    return saved(joined.select("page_id", "url", "html", "original").mapInArrow(write, "path string, size bigint"), "archives")


def _reader(path: str, window: int = 4 << 20) -> Callable[[int, int], bytes]:
    """read(start, length) of a file, keeping a window of it in memory."""
    store, base = fs.FileSystem.from_uri(path)
    file, held = store.open_input_file(base), [0, b""]

    def get(start: int, length: int) -> bytes:
        at = start - held[0]
        if at < 0 or at + length > len(held[1]):
            file.seek(start)
            held[:] = [start, file.read(max(length, window))]
            at = 0
        return held[1][at : at + length]

    return get


def _header(get: Callable[[int, int], bytes], at: int) -> tuple[dict[str, str], int, int] | None:
    """Fields, start of the block and start of the next record, if what begins at ``at`` can be a record."""
    size = 4096
    while (end := (head := get(at, size)).find(b"\r\n\r\n")) < 0:
        if len(head) < size or size > 1 << 24:
            return None
        size *= 4
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[len(MAGIC) : end].decode("utf-8", "replace").split("\r\n"))}
    length = fields.get("content-length", "")
    if not head.startswith(MAGIC) or not re.fullmatch("[0-9]{1,18}", length):
        return None
    return fields, at + end + 4, at + end + 4 + int(length) + 4


def record_starts(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path``, ``at`` and ``until``: the first record in each byte range that a chain of records from the file's start reaches."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                get, end = _reader(row["path"]), min(row["begin"] + range_bytes, row["size"])
                data, found = _reader(row["path"])(row["begin"], end - row["begin"] + len(MAGIC) - 1), []
                at = data.find(MAGIC)
                while at >= 0:
                    if header := _header(get, row["begin"] + at):
                        found.append((row["begin"] + at, header[2]))
                    at = data.find(MAGIC, at + 1)
                leaves: dict[int, int] = {}
                for at, after in reversed(found):
                    # a chain that meets no candidate before the range ends is broken
                    leaves[at] = after if after >= end else leaves.get(after, -1)
                links = [(row["path"], at, after) for at, after in leaves.items() if after > 0]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links, strict=True)], ["path", "at", "after"])

    ranges = archives.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("begin"))
    spread = ranges.repartition(partitions(archives.sparkSession), "path", "begin")
    links = saved(spread.mapInArrow(candidates, "path string, at bigint, after bigint"), "record-links")
    reached = archives.select("path", F.lit(0).cast("long").alias("at"))
    longest = archives.agg(F.max("size")).first()[0] or 0
    for _ in range(math.ceil(math.log2(max(1, math.ceil(longest / range_bytes))))):
        # places known to be records, and one jump from them; then every jump doubles
        jumps = reached.join(links, ["path", "at"]).select("path", F.col("after").alias("at"))
        reached = union_all([reached, jumps]).distinct().checkpoint()
        further = links.select("path", F.col("at").alias("after"), F.col("after").alias("beyond"))
        links = links.join(further, ["path", "after"]).select("path", "at", F.col("beyond").alias("after")).checkpoint()
    until = (F.floor(F.col("at") / range_bytes) + 1) * range_bytes
    return reached.join(archives, "path").filter("at < size").select("path", "at", F.least("size", until).alias("until"))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record: page, url, size and digest of the full payload, type, and the page a revisit refers to.

    What a payload holds is never taken for a record. Behind a damaged record the
    rest of its file is left out. Digests of payloads that are present are computed anew.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda field: int(m[1]) if field and (m := re.search(r"urn:page:(-?\d+)", field)) else None
        for batch in batches:
            for row in batch.to_pylist():
                get, at, found = _reader(row["path"]), row["at"], []
                while at < row["until"] and (header := _header(get, at)):
                    fields, start, after = header
                    http, _, payload = get(start, after - 4 - start).partition(b"\r\n\r\n")
                    if fields["warc-type"] == "revisit":
                        size, sha = int(re.search(rb"(?i)content-length: *(\d+)", http)[1]), fields["warc-payload-digest"].removeprefix("sha1:")
                    else:
                        size, sha = len(payload), digest(payload)
                    found.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), size, sha, fields["warc-type"], page(fields.get("warc-refers-to"))))
                    at = after
                types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    starts = record_starts(archives, range_bytes).repartition(partitions(archives.sparkSession), "path", "at")
    return starts.mapInArrow(scan, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared folder and read back."""
    archives = write_archives(read(spark, folder, "pages"), shared_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
