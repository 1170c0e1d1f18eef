"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own.  A bundle ends in a
seek table (the skippable frame of the Zstandard seekable format) with the sizes of
all frames, and an index maps each record to its bundle, frame and place within the
frame, so that one record can be read without the rest.

Payloads that occur more than once are stored once: one page keeps the response and
the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, saved, table
from eddyline.session import run_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, start long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest(payload: bytes) -> str:
    """Base-32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = http + payload if refers_to is None else http
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(body)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of a record; size and digest of a revisit are those its headers state."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None,
        "payload": None if revisit else payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for frames of the given (compressed, plain) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def frame_starts(file) -> np.ndarray:
    """Where each frame of a bundle starts, and at last where they end, from its seek table."""
    size = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    sizes = np.frombuffer(file.read_at(8 * n, size - 9 - 8 * n), "<u4").reshape(n, 2)
    return np.concatenate([[0], np.cumsum(sizes[:, 0], dtype=np.int64)])


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        pack = zstandard.ZstdCompressor(level=3)
        out, name, frames, held, index = None, "", [], [], []

        def close_frame() -> None:
            plain = b"".join(held)
            data = pack.compress(plain)
            out.write(data)
            frames.append((len(data), len(plain)))
            held.clear()

        def close_bundle() -> pa.RecordBatch:
            if held:
                close_frame()
            out.write(seek_table(frames))
            out.close()
            rows = pa.RecordBatch.from_pylist([dict(zip(("page_id", "frame", "start", "length"), r)) | {"bundle": name} for r in index], schema=pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]))
            frames.clear()
            index.clear()
            return rows

        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = make_record(page_id, url, (html or "").encode(), refers_to, date)
                index.append((page_id, len(frames), size, len(record)))
                held.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    close_frame()
                    size = 0
                    if sum(f[0] for f in frames) >= BUNDLE_BYTES:
                        yield close_bundle()
                        out = None
        if out is not None:
            yield close_bundle()

    return write


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger id has too.

    Payloads shorter than ``min_bytes`` never count as repeated; null ones are empty.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(html).alias("key"), F.length(html).alias("size")).where(F.col("size") >= min_bytes)
    last = keys.groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(last, "key").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles in ``folder``; returns the index.

    Every run of a task writes files of its own, and the index names only those of
    the run that succeeded, so a repeated task leaves at most files that nothing
    refers to.  An empty table makes no bundle.
    """
    again = revisits(pages, min_bytes)
    rows = pages.join(again, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return saved(arrow_map(rows, _writer(folder, date), INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, reading only the frames that hold them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        now, file, starts, data = (None, -1), None, None, b""
        kept = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payload]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            rows, size = [], 0
            for r in batch.to_pylist():
                if now != (r["bundle"], r["frame"]):
                    if now[0] != r["bundle"]:
                        file = store.open_input_file(f"{root}/{r['bundle']}")
                        starts = frame_starts(file)
                    at, end = int(starts[r["frame"]]), int(starts[r["frame"] + 1])
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(end - at, at))
                    now = (r["bundle"], r["frame"])
                rows.append(read_record(data[r["start"]:r["start"] + r["length"]]))
                size += r["length"]
                if size >= 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in rows], k) for c, k in zip(kept, kinds)], kept)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in rows], k) for c, k in zip(kept, kinds)], kept)

    bundles = index.select("bundle").distinct().count()
    rows = index.repartition(max(bundles, 1), "bundle").sortWithinPartitions("bundle", "frame", "start")
    return arrow_map(rows, read, RECORD if payload else RECORD.rpartition(",")[0])


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page of ``pages`` to archives, then report the records read back from them."""
    path = run_folder(spark, "archives")
    index = write_archives(table(spark, folder, "pages").select("page_id", "url", "html"), path)
    return read_archives(index, path, payload=False)
