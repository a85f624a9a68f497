"""Web archives in seekable Zstandard bundles: independent frames, a seek table at the end, and an index of records.

A bundle is a file of Zstandard frames, each holding some whole WARC records,
followed by a skippable frame with the sizes of all frames (the Zstandard
seekable format). ``zstd -d`` unpacks it as it is; a reader that knows a
record's frame and its offset there fetches that frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import join_groups, written

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# A frame is closed once its records reach this size; so is a bundle.
FRAME, BUNDLE = 1 << 20, 1 << 30
INDEX = "id long, bundle string, frame int, offset long, length long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    # White space and control characters in an address would end its header line.
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record: ids, type, digest, size of the full payload, and the payload (null for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(re.fullmatch(r"<urn:page:(-?\d+)>", fields[name])[1]) if name in fields else None
    response = fields["WARC-Type"] == "response"
    return {"id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": page("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if response else None}


class BundleWriter:
    """Writes records into one bundle and tells where each lies."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.path, self.out = path, files.open_output_stream(path, compression=None)
        self.records, self.sizes, self.size, self.written = [], [], 0, 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, offset in the frame, and length."""
        if self.size and self.size + len(data) > FRAME:
            self._end_frame()
        place = len(self.sizes), self.size, len(data)
        self.records.append(data)
        self.size += len(data)
        return place

    def _end_frame(self) -> None:
        frame = zstandard.compress(b"".join(self.records), 3)
        self.out.write(frame)
        self.sizes.append((len(frame), self.size))
        self.records, self.size, self.written = [], 0, self.written + len(frame)

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def frames(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of a bundle, from its seek table."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    file.seek(file.size() - 9 - 8 * count)
    at, found = 0, []
    for size, _ in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((at, size))
        at += size
    return found


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page under ``folder``, a path or address that all tasks reach, and returns the index.

    The index has ``id``, ``bundle`` (its file), ``frame``, ``offset`` in the
    unpacked frame and ``length``. Of pages whose payloads (the html in UTF-8;
    null: empty) are equal and have at least ``least`` bytes, the one with the
    largest id is a response; the others revisit it. Repeats of that page's own
    row are responses too. ``date`` is the time of capture.

    A task writes files with names of its own. Those of a task that failed or
    ran twice are in no index and can be removed at any time.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    hashed = pages.where(F.octet_length("html") >= least).select("id", F.unhex(F.sha2("html", 256)).alias("hash"))
    groups = hashed.groupBy("hash").agg(F.max("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    revisits = join_groups(hashed, groups, "hash", "size", F.xxhash64("id")).where("id != first").select(
        "id", F.col("first").alias("refers_to")).distinct()
    files, root = fs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (fs.LocalFileSystem(), folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = fs.FileSystem.from_uri(folder)[0] if re.match(r"\w+:", folder) else fs.LocalFileSystem()
        bundle = None
        for batch in batches:
            rows = []
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle is None or bundle.written > BUNDLE:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(files, f"{root}/{uuid.uuid4().hex}.warc.zst")
                rows.append((page, bundle.path, *bundle.add(record(page, url, html.encode(), first, date))))
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((
                pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))], ["id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return written(pages.join(revisits, "id", "left").select("id", "url", "html", "refers_to").mapInArrow(write, INDEX), "index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each taken from its frame: ``id``, ``url``, ``record_type``,
    ``payload_digest``, ``refers_to``, ``payload_bytes`` and ``payload`` (null for revisits)."""
    schema = ("id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = fs.FileSystem.from_uri(folder)[0] if re.match(r"\w+:", folder) else fs.LocalFileSystem()
        path = file = at = None
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["bundle"] != path:
                    path, at = place["bundle"], None
                    file = files.open_input_file(path)
                    table = frames(file)
                if place["frame"] != at:
                    at = place["frame"]
                    file.seek(table[at][0])
                    data = zstandard.decompress(file.read(table[at][1]))
                rows.append(parsed(data[place["offset"]: place["offset"] + place["length"]]))
                size += place["length"]
                if size > 1 << 24:
                    yield _rows(rows)
                    rows, size = [], 0
            yield _rows(rows)

    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    _rows = lambda rows: pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)
    near = index.repartition("bundle", F.floor(F.col("frame") / 16)).sortWithinPartitions("bundle", "frame", "offset")
    return near.mapInArrow(read, schema)
