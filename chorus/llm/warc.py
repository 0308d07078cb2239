"""WARC archives of web pages, one Zstandard frame per record.

An archive begins with a skippable frame that holds the dictionary of all its
records. Every record is a frame of its own, so a reader can begin at any record
whose offset it knows, and a damaged one costs no other. Writers and readers
stream: a task holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers, small_side, stored
from chorus.session import work_path

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 2 << 20
READ_BYTES = 1 << 20
_PAGE = "urn:page:"


def _open(path: str, mode: str) -> BinaryIO:
    where, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    if mode == "r":
        return where.open_input_stream(name)
    where.create_dir(name.rpartition("/")[0], recursive=True)
    return where.open_output_stream(name)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for short texts like ``samples``; empty if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data.decode().split("\r\n") if line)}


def parse_record(record: bytes) -> dict:
    """Read one record; ValueError if a header is missing or a length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    headers = _headers(fields)
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - headers.keys()
    if not gap or not version.startswith(b"WARC/1.") or missing:
        raise ValueError(f"not a complete WARC header: missing {sorted(missing)}")
    if len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the record's length is not the one its header states")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_headers(http.partition(b"\r\n")[2])["content-length"])
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    revisit = headers["warc-type"] == "revisit"
    if not gap or (payload if revisit else len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError("the payload is not the one its headers describe")
    number = lambda name: int(x) if (x := headers.get(name, "").strip("<>").removeprefix(_PAGE)) else None
    return {"page_id": number("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest.hex(),
            "refers_to": number("warc-refers-to")}


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary's; ValueError if the last one is cut short."""
    data = stream.read(8)
    options = {}
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        held = stream.read(size)
        if len(held) != size:
            raise ValueError("the dictionary is cut short")
        if held[:4] == struct.pack("<I", 0xFD2FB528):  # a dictionary may itself be compressed
            held = zstandard.ZstdDecompressor().decompress(held)
        options, data = {"dict_data": zstandard.ZstdCompressionDict(held)}, b""
    decompressor = zstandard.ZstdDecompressor(**options)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("the last record is cut short")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, root: str, dedupe_bytes: int = 1000, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``root``.

    Of equal payloads of at least ``dedupe_bytes``, the one with the largest
    page_id is written as a response and the others as revisits of it. Each task
    writes its own archives and begins another after ``archive_bytes``. Returns
    the archives: path and records. Files of failed attempts are not listed.
    """
    python_workers(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    last = stored(rows.where(F.octet_length("payload") >= dedupe_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "copies")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    rows = rows.join(small_side(last), "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, compressor, done = None, None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    samples, size = [], 0
                    for x in batch.column("payload"):
                        samples.append(x.as_py())
                        if (size := size + len(samples[-1])) >= SAMPLE_BYTES:
                            break
                    held = train_dictionary(samples)
                    done.append([f"{root}/{uuid.uuid4().hex}.warc.zst", 0])
                    out = _open(done[-1][0], "w")
                    if held:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
                    compressor = zstandard.ZstdCompressor(
                        level=3, dict_data=zstandard.ZstdCompressionDict(held) if held else None)
                out.write(compressor.compress(record_bytes(page_id, url, payload, refers_to, date)))
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "records"])

    return stored(rows.mapInArrow(written, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the archives at ``path``: one row each, with its payload.

    A revisit has no payload of its own; its size and digest are those of the
    page it refers to. A damaged record fails the job with the archive's path.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path, "r") as stream:
                    rows, size = [], 0
                    try:
                        for record in read_frames(stream):
                            rows.append(parse_record(record))
                            size += len(record)
                            if size >= 8 << 20:
                                yield pa.RecordBatch.from_pylist(rows, shape)
                                rows, size = [], 0
                    except (ValueError, zstandard.ZstdError) as error:
                        raise ValueError(f"{path}: {error}") from error
                    yield pa.RecordBatch.from_pylist(rows, shape)

    shape = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_root(pages: DataFrame) -> str:
    """A new folder for archives on the cluster's shared storage."""
    return work_path(pages.sparkSession, "warc")
