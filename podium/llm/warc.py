"""Web pages as WARC archives, compressed record by record with a dictionary.

An archive starts with a Zstandard skippable frame that holds a dictionary
trained on its own records; every record follows as a frame of its own, so a
reader can start at any record.  The frames are separated by empty skippable
frames, which decompressors pass over.  A payload that several pages share is
stored once, as a response; the other pages become revisit records, which keep
the HTTP header and refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.arrays import text_slices
from podium.llm.files import read_files, write_frames

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20
LEVEL = 6
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(url: str, page_id, payload: bytes, digest: str, refers_to, is_revisit: bool, written_at: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {written_at}", f"WARC-Target-URI: {''.join((url or 'about:blank').split())}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if is_revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {name(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(records: list[bytes]) -> bytes:
    """A dictionary from the records, or none where they are too few for one."""
    sample, size = [], 0
    for one in records:
        sample += [one[a:a + 8192] for a in range(0, len(one), 8192)]
        size += len(one)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 10), sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   written_at: datetime | None = None) -> None:
    """Write one archive per partition of pages.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest ID is the response.  Rows that repeat that ID are responses too.
    Null payloads are empty; pages without an ID count as the largest ID and
    are always responses.
    """
    stamp = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    given = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(body_col).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    shared = (given.where((F.octet_length("text") >= LEAST_SHARED) & F.col("id").isNotNull())
              .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("many")).where("many > 1").drop("many"))
    marked = given.join(shared, "digest", "left").withColumn("is_revisit", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))

    def archive(batches):
        held, held_bytes, compress = [], 0, None

        def opened():
            raw = _train(held)
            content = zstandard.ZstdCompressionDict(raw) if raw else None
            return struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw, zstandard.ZstdCompressor(level=LEVEL, dict_data=content).compress

        def frames(rows: list[bytes]):
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["frame"])

        for rows in text_slices(batches):
            records = [record(r["url"], r["id"], r["text"].encode(), r["digest"], r["first"], r["is_revisit"], stamp)
                       for r in rows.to_pylist()]
            if compress is None:  # the first records are held back until there are enough to train on
                held += records
                held_bytes += sum(map(len, records))
                if held_bytes < TRAINING_BYTES:
                    continue
                head, compress = opened()
                yield frames([head])
                records, held = held, []
            yield frames([compress(r) for r in records])
        if held:
            head, compress = opened()
            yield frames([head, *map(compress, held)])

    write_frames(marked.select("id", "url", "text", "digest", "first", "is_revisit").mapInArrow(archive, "frame binary"),
                 path, EMPTY_FRAME.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``.

    A response's size and digest are taken from its payload, a revisit's from its headers.
    """

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)

    def records(content: memoryview):
        decompress, at = zstandard.ZstdDecompressor().decompressobj, 0
        while at < len(content):
            magic, size = struct.unpack_from("<II", content, at)
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                if magic == DICTIONARY_FRAME and size:
                    decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[at + 8:at + 8 + size])).decompressobj
                at += 8 + size
                continue
            one, end = decompress(), at
            parts = []
            while not one.eof:  # fed in steps, as only the decompressor knows where a frame ends
                parts.append(one.decompress(content[end:end + 16384]))
                end = min(end + 16384, len(content))
            at = end - len(one.unused_data)
            yield b"".join(parts)

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for raw in records(memoryview(content.as_buffer())):
                    head, block = raw.split(b"\r\n\r\n", 1)
                    warc = fields(head)
                    block = block[:int(warc["Content-Length"])]
                    http, payload = block.split(b"\r\n\r\n", 1)
                    revisit = warc["WARC-Type"] == "revisit"
                    page, refers = warc.get("X-Page-ID"), warc.get("X-Refers-To-Page-ID")
                    rows.append({
                        "page_id": page and int(page), "url": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
                        "payload_bytes": int(fields(http)["Content-Length"]) if revisit else len(payload),
                        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                        "refers_to": refers and int(refers), "payload": None if revisit else payload})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return read_files(spark, path).select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")
