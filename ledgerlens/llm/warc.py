"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

An archive is one file: a skippable frame with the dictionary, then one
Zstandard frame per record, so a reader can start at any record. Spark's text
writer stores the archives, with an empty skippable frame as its line
separator; files are thus committed only when their task succeeds, on any file
system Spark can write, and every WARC reader that knows the format skips the
separators.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text as tx

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary()), ("problem", pa.string())])
_DDL = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary, problem string")


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _uri(page_id), "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    if url is not None:
        headers["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if revisit:
        headers |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": _uri(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}


def parse(data: bytes) -> dict:
    """Fields of one record; ``problem`` says which header or length is wrong, if any."""
    row = dict.fromkeys(_RECORDS.names)
    try:
        head, _, rest = data.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/1."):
            raise ValueError("no WARC version line")
        fields = _headers(head)
        row |= {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to"))}
        length = int(fields["content-length"])
        if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
            raise ValueError(f"Content-Length is {length}, the block has {len(rest) - 4} bytes")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        row["payload_bytes"] = int(_headers(http)["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        if fields["warc-type"] == "response":
            if len(payload) != row["payload_bytes"]:
                raise ValueError(f"payload has {len(payload)} bytes, not {row['payload_bytes']}")
            if hashlib.sha1(payload).digest() != digest:
                raise ValueError("payload does not match its digest")
            row["payload"] = payload
        row["payload_digest"] = digest.hex()
    except (KeyError, ValueError) as error:
        row["problem"] = f"{type(error).__name__}: {error}"
    return row


def records(archive: bytes) -> Iterator[bytes]:
    """Each frame's decompressed bytes, using the dictionary at the archive's start, if it has one."""
    unpack, at, view = zstandard.ZstdDecompressor(), 0, memoryview(archive)
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError(f"archive ends within a frame at byte {at}")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME and at == 0:
                known = view[8:8 + size]
                if known[:4] == zstandard.FRAME_HEADER:
                    known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(known)))
            at += 8 + size
            continue
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("archive ends within a frame")
            piece = view[at:at + 65_536]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, sample_pages: int = 400, size: int = 32_768) -> bytes:
    """A dictionary from a bounded sample of pages; empty if they are too few or too alike to learn from."""
    sample = pages.where("html is not null").select("html").limit(sample_pages).toLocalIterator()
    try:
        return zstandard.train_dictionary(size, [r.html.encode() for r in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _pack(dictionary: bytes, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known)
        start = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        schema, frames, size = pa.schema([("archive", pa.binary())]), [], 0
        for b in batches:
            rest = (b.column(c).to_pylist() for c in ("page_id", "url", "refers_to", "revisit"))
            for raw, page_id, url, refers_to, revisit in zip(tx.texts(b.column("html")), *rest, strict=True):
                payload = b"" if raw is None else raw.tobytes()
                frames.append(pack.compress(record(page_id, url, payload, refers_to, revisit, date)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield tx.batch(schema, [start + b"".join(frames)])
                    frames, size = [], 0
        if frames:
            yield tx.batch(schema, [start + b"".join(frames)])
    return run


def write_archives(pages: DataFrame, path: str, min_payload: int = 1_000, date: str = "2000-01-01T00:00:00Z",
                   archive_bytes: int = 8 << 20) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives under ``path``.

    Of equal payloads of at least ``min_payload`` bytes, the one with the
    largest page_id is stored as a response and the others revisit it. Null
    html is an empty payload; rows without an id are always stored in full.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1("html").alias("digest"))
    large = F.octet_length("html") >= min_payload
    copies = (pages.where(large).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "refers_to"))
    planned = (pages.join(copies, "digest", "left")
               .withColumn("revisit", F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False))))
    (planned.select("page_id", "url", "html", "refers_to", "revisit")
     .mapInArrow(_pack(train_dictionary(pages), date, archive_bytes), "archive binary")
     .select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME)
     .option("maxRecordsPerFile", 1).text(path))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for content in b.column("content"):
            rows = []
            for data in records(content.as_py()):
                rows.append(parse(data))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; broken ones carry a ``problem``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_unpack, _DDL)


def fresh_folder(base: str) -> str:
    """A new folder name below the shared folder, so that runs never meet."""
    return f"{base}/archives/{uuid.uuid4().hex}"
