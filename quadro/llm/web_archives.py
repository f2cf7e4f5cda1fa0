"""Web archives: pages as WARC records in Zstandard files, one frame per record.

An archive starts with a skippable frame that holds the dictionary its records
are compressed with.  Each record follows as a frame of its own, so a reader can
start at any record.  Pages whose payload equals another's are stored as revisit
records, which have headers but no payload.

Writing and reading go through Spark's own text and binary-file sources, so
archives can lie in any store that Spark reaches.  An empty skippable frame
serves as the text source's line separator; readers pass over such frames.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.tables import with_labels, written

#: Payloads from this many bytes on are stored once.
LEAST_SHARED_BYTES = 1000
#: The dictionary of an archive is trained on its first pages, up to this many bytes of them.
TRAINING_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 14
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"

#: First bytes of frames: the dictionary's, other skippable ones (sixteen numbers from the first on), and compressed data.
DICTIONARY_FRAME, SKIPPABLE_FRAME, DATA_FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
SEPARATOR = SKIPPABLE_FRAME.to_bytes(4, "little") + bytes(4)
VERSION = b"WARC/1.1"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
BATCH_BYTES = 4 << 20


class BadRecord(ValueError):
    """A record whose headers or lengths do not fit."""


def _one_line(value: str) -> str:
    """A header value cannot hold control characters; they are percent-encoded, as in addresses."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 0x21 or ord(c) == 0x7F else c for c in value)


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the page's payload, or a revisit of page ``refers_to`` without it."""
    own = f"<{PAGE_URN}{page_id}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own,
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(url) if url else own.strip("<>"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    found = {}
    for line in lines.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon or not name.strip():
            raise BadRecord("a header line has no name")
        found[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    return found


def parse_record(record: bytes) -> dict:
    """Take a record apart, checking its version, headers, lengths and payload digest.

    ``payload_bytes`` and ``payload_digest`` are the full payload's, for a
    revisit too; its ``payload`` is None.
    """
    head, end, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not end or not version.startswith(b"WARC/"):
        raise BadRecord("not a record")
    headers = _headers(lines)
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        raise BadRecord(f"no {missing[0]}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise BadRecord("the content length is not the block's")
    kind, block = headers["warc-type"], rest[:-4]
    http, split, payload = block.partition(b"\r\n\r\n")
    if not split:
        raise BadRecord("the block has no HTTP headers")
    told = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
    digest = headers.get("warc-payload-digest", "")
    digest = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") and len(digest) == 37 else None
    if kind == "revisit":
        payload = None
        if not digest or not told.isdecimal() or not headers.get("warc-refers-to"):
            raise BadRecord("a revisit does not describe its payload")
    elif told and told != str(len(payload)):
        raise BadRecord("the payload's length is not the one told")
    elif (own := hashlib.sha1(payload).hexdigest()) != (digest or own):
        raise BadRecord("the payload's digest is not the one told")
    return {
        "record_id": headers["warc-record-id"],
        "record_type": kind,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_bytes": int(told) if payload is None else len(payload),
        "payload_digest": digest or own,
        "payload": payload,
    }


def _frame_end(data: memoryview, start: int) -> int:
    """Where the compressed frame at ``start`` ends: its header, its blocks and its checksum."""
    head = bytes(data[start : start + 18])
    at = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last, repeated = block & 1, (block >> 1) & 3 == 1
        at += 3 + (1 if repeated else block >> 3)
        if at > len(data):
            raise zstandard.ZstdError("the last frame is cut off")
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each compressed frame, with the dictionary that the archive starts with, if any."""
    data, at = memoryview(archive), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic & ~0xF == SKIPPABLE_FRAME:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(data[8:end])
                if content[:4] == DATA_FRAME.to_bytes(4, "little"):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == DATA_FRAME:
            end = _frame_end(data, at)
            yield reader.decompressobj().decompress(data[at:end])
        else:
            raise zstandard.ZstdError(f"no frame at byte {at}")
        at = end


def _train(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=256, d=8)
    except zstandard.ZstdError:  # too few pages to learn from
        return None


def _write(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The frames of one archive. Its first records wait until the dictionary is trained on them."""
    records = (build_record(**page, date=date) for batch in batches for page in batch.to_pylist())
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    dictionary = _train(first)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary) if dictionary else zstandard.ZstdCompressor()
    frames, size = [], 0
    if dictionary:
        content = dictionary.as_bytes()
        frames.append(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
    for record in chain(first, records):
        frames.append(compressor.compress(record))
        size += len(frames[-1])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` into archives under ``path``.

    A null or empty page has an empty payload, a null ``url`` is replaced by the
    page's own name.  Of pages with equal payloads of ``least_shared_bytes`` or
    more, the one with the largest id holds the payload and the others refer to
    it; a row without an id, or that repeats the largest, holds its own.  An
    empty table gives no archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where(F.octet_length("payload") >= least_shared_bytes).select("page_id", "digest")
    copies = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("members")).where("members > 1")
    labelled = with_labels(rows, written(copies, "equal-payloads"), "digest")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")
    # Spark splits and joins the rebalanced rows to archives of its advisory partition size.
    spread = labelled.select("page_id", "url", "payload", "digest", refers_to).hint("rebalance")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = spread.mapInArrow(partial(_write, date=date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode("ascii")).text(path)


_FIELDS = {
    "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "date": pa.string(), "refers_to": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "problem": pa.string(),
}


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(_FIELDS.items()))
    for batch in batches:
        for archive in batch["content"]:
            rows, size = [], 0
            for content in read_frames(archive.as_py()):
                try:
                    rows.append(parse_record(content))
                except BadRecord as problem:
                    rows.append({"problem": str(problem), "payload": content})
                size += len(content)
                if not payloads:
                    del rows[-1]["payload"]
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the Zstandard archives under ``path``, from any writer that gives each record its frame.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, for revisits too), ``payload`` (null for revisits, and if
    ``payloads`` is false) and ``problem``: what is wrong with a record whose
    headers or lengths do not fit, which then has no other field but its
    content as ``payload``.  A file that is no archive fails.  A task holds one
    archive at a time, still compressed.
    """
    schema = "record_id string, record_type string, target_uri string, date string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    return files.select("content").mapInArrow(partial(_read, payloads=payloads), schema)


def page_number(reference: str) -> Column:
    """The page id in a record's name, as written by :func:`write_archives`."""
    return F.regexp_extract(reference, f"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")
