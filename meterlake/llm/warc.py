"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own. Tasks of the reader scan byte ranges of a file for the gzip magic,
accept a candidate only if it decodes to a WARC header, and own the records that start in their range; the
last one may end behind it. So one large archive is read by many tasks, without an index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tables import text_table
from meterlake.session import run_folder

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
_DATE = "1970-01-01T00:00:00Z"
SCHEMA = ("record_id string, type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    """The payload digest as WARC headers state it: upper-case base32 of SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One response record as a gzip member, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    revisit = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {_DATE}", "WARC-Target-URI: " + " ".join(uri.split()), f"WARC-Payload-Digest: sha1:{digest(payload)}",
            *(revisit if refers_to else []), "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, uris, payloads, firsts = batch.columns
        for k in range(0, len(ids), 256):
            part = slice(k, k + 256)
            members = [record(i, u or "", (p or "").encode(), f if f != i else None) for i, u, p, f in
                       zip(*(c[part].to_pylist() for c in (ids, uris, payloads, firsts)))]
            # A member ends with the high byte of its payload size, 0 below 16 MB: the writer's line end puts it
            # back. Behind a larger member that byte is padding, which gzip readers skip.
            yield pa.record_batch({"value": pa.array([m[:-1] if m[-1] == 0 else m for m in members], pa.binary())})


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) to new WARC files in ``folder``, one per partition.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the smallest id becomes a
    response and the others revisits of it. A null html is an empty payload. The files are written by Spark's
    own committer, so that repeated tasks leave no doubles, to any storage that Spark reaches.
    """
    name = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    shared = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(shared, "sha", "left")
    rows = rows.select(name.alias("id"), "url", "html", F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("first"))
    members = rows.mapInArrow(_members, "value binary").select(F.col("value").cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("compression", "none").text(folder)


def _open(path: str):
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    files, name = fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def _parsed(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    stated = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    whole = kind != "revisit"
    return (fields["WARC-Record-ID"].strip("<>"), kind, fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To", "").strip("<>") or None,
            digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            len(payload) if whole or not stated else stated[0], payload if whole else None)


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The decompressed WARC records whose gzip member starts in bytes ``start`` to ``end`` of ``file``."""
    size = file.size()
    held, base = b"", start  # bytes of the file from ``base`` on

    def more() -> bool:
        nonlocal held
        file.seek(base + len(held))
        fresh = file.read(READ_BYTES) if base + len(held) < size else b""
        held += fresh
        return bool(fresh)

    while True:
        at = held.find(MAGIC)
        if at < 0:
            keep = min(len(held), len(MAGIC) - 1)
            held, base = held[len(held) - keep :], base + len(held) - keep
            if base >= end or not more():
                return
            continue
        held, base = held[at:], base + at
        if base >= end:
            return
        unpack, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not unpack.eof:
                if used == len(held) and not more():
                    raise zlib.error("truncated member")
                parts.append(unpack.decompress(held[used:]))
                used = len(held)
                if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                    raise zlib.error("another gzip member")
            data = b"".join(parts)
            if not data.startswith(b"WARC/"):
                raise zlib.error("another gzip member")
        except zlib.error:
            held, base = held[1:], base + 1
            continue
        yield data
        used -= len(unpack.unused_data)
        held, base = held[used:], base + used


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.int64() if "long" in x else pa.binary() if "binary" in x else pa.string() for x in SCHEMA.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            rows, held = [], 0
            with _open(path) as file:
                for data in records_in(file, start, end):
                    rows.append(_parsed(data))
                    held += len(data)
                    if held > 8 << 20:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)


def read_archive(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the WARC files (one gzip member per record) in ``folder``; an empty one gives no rows.

    ``payload_digest`` and ``payload_bytes`` are taken from the payload; for revisits, which have none, from
    the headers. Bytes that are no WARC record are passed over.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.expr(f"sequence(0, length - 1, {split_bytes})")).alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + split_bytes)
    count = max(1, ranges.count())
    return ranges.repartition(count, "path", "start").mapInArrow(_read, SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC and return the index of the archive, read back from its files."""
    folder = run_folder(spark, "warc")
    write_archive(text_table(spark, tables_dir, "pages"), folder)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archive(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
