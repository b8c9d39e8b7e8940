"""Web archive bundles in seekable Zstandard: records in frames that decompress on their own.

A bundle is one file: frames of whole records, a skippable frame with the record
map (record id, its frame, and its place within the frame's content), and the
seek table of the public seekable format, which lists the frames' sizes. To read
one record, the map and a single frame are enough.

Spark's own text writer puts the bundles down, so that files appear in the
shared folder only when their task has succeeded, on any file system Spark
knows. Each file holds a single "line", the bundle without its last three
bytes. These, EA 92 8F, close every seek table, and are also a character's
UTF-8 form; the writer adds that character as its line separator.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.staging import chunks, stage
from manaflow.session import new_run_folder
from manaflow.sources.tables import scan_table

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20
LEAST_REVISIT_BYTES = 100
SEEK_TABLE, RECORD_MAP, SEEK_END = 0x184D2A5E, 0x184D2A5D, 0x8F92EAB1
LINE_END = "\uA48F"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit has the response's headers but no payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if refers_to is not None else payload)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        head += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Frames of records, closed by their map and seek table."""

    def __init__(self) -> None:
        self.frames, self.sizes, self.map = io.BytesIO(), [], []
        self.open: list[bytes] = []
        self.held = 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, data: bytes) -> None:
        self.map.append((page_id, len(self.sizes), self.held))
        self.open.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.frames.write(frame)
            self.sizes.append((len(frame), self.held))
            self.open, self.held = [], 0

    def closed(self) -> bytes:
        self.end_frame()
        entries = self.compressor.compress(json.dumps(self.map).encode())
        self.frames.write(struct.pack("<II", RECORD_MAP, len(entries)) + entries)
        self.sizes.append((len(entries) + 8, 0))
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        self.frames.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.sizes), 0, SEEK_END))
        return self.frames.getvalue()


def frames(bundle: bytes) -> list[tuple[int, int, int]]:
    """(offset, compressed size, content size) of each frame, from the seek table at the end."""
    count, _, end = struct.unpack("<IBI", bundle[-9:])
    if end != SEEK_END:
        raise ValueError("not a seekable bundle")
    out, at = [], 0
    for k in range(count):
        packed, size = struct.unpack_from("<II", bundle, len(bundle) - 9 - 8 * (count - k))
        out.append((at, packed, size))
        at += packed
    return out


def record_map(bundle: bytes) -> list[tuple[int | None, int, int]]:
    """(page id, frame, place in the frame's content) of each record."""
    at, packed, _ = frames(bundle)[-1]
    return [tuple(x) for x in json.loads(zstandard.decompress(bundle[at + 8:at + packed]))]


def parse(data: bytes, at: int = 0) -> dict:
    """The record that starts at ``at``: its headers by name, ``payload`` and ``payload_bytes``."""
    end = data.index(b"\r\n\r\n", at)
    out = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(out["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return out | {"payload": payload, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def read_record(bundle: bytes, page_id: int) -> dict | None:
    """One record by its id, decompressing only its frame; None if the bundle lacks it."""
    for found, frame, at in record_map(bundle):
        if found == page_id:
            start, packed, _ = frames(bundle)[frame]
            return parse(zstandard.decompress(bundle[start:start + packed]), at)
    return None


def with_first_copies(spark: SparkSession, pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with payload, digest, and for later copies ``refers_to``, the smallest id of that payload."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    copies = pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written first, so that a payload with very many copies can be split over tasks when joined.
    return pages.join(stage(spark, copies, "payload-copies"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def write_archive(spark: SparkSession, pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to bundles under ``path``.

    Of pages with the same payload of at least ``least_bytes`` bytes, that with
    the smallest id is stored as a response, and the others as revisits that refer
    to it; without any id all are responses. A null html is an empty payload, a null
    url leaves its header out. Rows that repeat an id get a record each; if the id is
    the smallest of its payload, they are all responses. An empty table makes no bundle.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        def line() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bundle.closed()[:-3]], pa.binary())], ["bundle"])
        for batch in chunks(batches, "payload"):
            for row in batch.to_pylist():
                bundle.add(row["page_id"], record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                  row["refers_to"], date))
                if bundle.frames.tell() >= BUNDLE_BYTES:
                    yield line()
                    bundle = Bundle()
        if bundle.map:
            yield line()

    rows = with_first_copies(spark, pages, least_bytes)
    (rows.mapInArrow(pack, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
     .write.option("lineSep", LINE_END).option("maxRecordsPerFile", 1).text(path))


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row for each record of the bundles under ``path``, and where it stands.

    The digest of a response is computed from its payload, that of a revisit is the
    one recorded. ``payloads`` adds the payload (null for revisits).
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                bundle = content.as_py()
                ranges, data, held = frames(bundle), b"", None
                rows = []
                for page_id, frame, at in record_map(bundle):
                    if frame != held:
                        start, packed, _ = ranges[frame]
                        if payloads and rows:
                            yield batch_of(rows)
                            rows = []
                        data, held = zstandard.decompress(bundle[start:start + packed]), frame
                    r = parse(data, at)
                    revisit = r["WARC-Type"] == "revisit"
                    digest = r["WARC-Payload-Digest"].removeprefix("sha256:") if revisit \
                        else hashlib.sha256(r["payload"]).hexdigest()
                    refers_to = int(r["WARC-Refers-To"][10:-1]) if revisit else None
                    rows.append((page_id, r["payload_bytes"], digest, r["WARC-Type"], refers_to, file.as_py(),
                                 frame, at, *([None if revisit else r["payload"]] if payloads else [])))
                if rows:
                    yield batch_of(rows)

    kinds = [("page_id", "long", pa.int64()), ("payload_bytes", "long", pa.int64()),
             ("payload_digest", "string", pa.string()), ("record_type", "string", pa.string()),
             ("refers_to", "long", pa.int64()), ("bundle", "string", pa.string()), ("frame", "int", pa.int32()),
             ("frame_offset", "long", pa.int64())] + [("payload", "binary", pa.binary())] * payloads

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k[2]) for c, k in zip(zip(*rows), kinds)],
                                          [k[0] for k in kinds])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(unpack, ", ".join(f"{k} {t}" for k, t, _ in kinds))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report what the archive holds."""
    path = new_run_folder(spark, "web-archive")
    write_archive(spark, scan_table(spark, folder, "pages"), path)
    return read_archive(spark, path)
