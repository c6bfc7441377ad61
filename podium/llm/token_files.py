"""Token ids of a corpus as compressed binary files in document order.

Ids are stored with one canonical Huffman code, built from their counts over
the whole corpus.  Its codes have at most 15 bits, or more where a corpus uses
so many ids that 15 bits leave little room.  A folder holds ``codebook`` (the code
length of every id, which defines the code) and ``documents`` (part files in
ascending ID order).  A document's record is::

    "TOKD" | null ID 0/1 (1) | ID (8) | ids (4) | bytes of code (4) | checkpoints (2 each) | code

Checkpoints give the bits taken by every full stretch of 256 ids, so that all
stretches of all documents are decoded side by side, each table lookup
yielding one id of every stretch.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.arrays import bounds_of, ragged_take, text_slices
from podium.llm.files import read_files, staged, write_frames
from podium.llm.tokens import with_end, word_tokenizer

MOST_BITS = 15
STRETCH = 256
HEADER = "<4s?qII"
DECODE_IDS = 1 << 21


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Huffman code length of every id that occurs, 0 for the rest, none over ``most_bits``.

    The limit rises to one bit more than it takes to number the ids that occur.
    Lengths beyond the limit are cut to it; the codes that no longer fit are
    made up for by lengthening the rarest ids that still have room.
    """
    lengths = np.zeros(len(counts), np.uint8)
    order = count()
    heap = [(int(n), next(order), int(i)) for i, n in enumerate(counts) if n]
    if len(heap) < 2:
        lengths[[i for _, _, i in heap]] = 1
        return lengths
    most_bits = max(most_bits, (len(heap) - 1).bit_length() + 1)
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, (a[0] + b[0], next(order), (a[2], b[2])))
    stack = [(heap[0][2], 0)]
    while stack:
        node, depth = stack.pop()
        if isinstance(node, tuple):
            stack += [(node[0], depth + 1), (node[1], depth + 1)]
        else:
            lengths[node] = min(depth, most_bits)
    used = np.flatnonzero(lengths)
    rarest = used[np.argsort(counts[used], kind="stable")]
    over = int((1 << most_bits >> lengths[used].astype(int)).sum()) - (1 << most_bits)
    while over > 0:
        for i in rarest:
            if over > 0 and lengths[i] < most_bits:
                lengths[i] += 1
                over -= 1 << most_bits >> int(lengths[i])
    return lengths


def longest_code(lengths: np.ndarray) -> int:
    """Bits of the longest code of a codebook, which is also what a decoder looks at."""
    return int(lengths.max(initial=1))


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; each is the one before plus one, shifted to its length."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    spare = longest_code(lengths) - lengths[used].astype(np.int64)
    step = np.int64(1) << spare
    codes = np.zeros(len(lengths), np.uint64)
    codes[used] = (np.cumsum(step) - step) >> spare
    return codes


def encode_documents(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
    """Code bytes, checkpoints, and the bounds of both for documents that each start at a whole 32-bit word."""
    bits = lengths[ids].astype(np.int64)
    total = bounds_of(bits)
    words = -(-(total[bounds[1:]] - total[bounds[:-1]]) // 32)
    word_at = bounds_of(words)
    at = total[:-1] + np.repeat(word_at[:-1] * 32 - total[bounds[:-1]], np.diff(bounds))
    # A code touches at most two 32-bit words: its upper part ends the first, the rest starts the next.
    spread = codes[ids] << (64 - bits - at % 32).astype(np.uint64)
    word = at // 32
    out = np.zeros(int(word_at[-1]) + 1, np.uint32)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(first):
        out[word[first]] = np.bitwise_or.reduceat((spread >> np.uint64(32)).astype(np.uint32), first)
        rest = (spread & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        crossing = np.flatnonzero(rest)
        out[word[crossing] + 1] |= rest[crossing]
    full = np.diff(bounds) // STRETCH
    starts = np.repeat(bounds[:-1], full) + ragged_take(np.zeros(len(full), np.int64), full) * STRETCH
    checkpoints = (total[starts + STRETCH] - total[starts]).astype(np.uint16)
    return out[:-1].astype(">u4").tobytes(), word_at * 4, checkpoints, bounds_of(full)


def decode_documents(code: bytes, starts: np.ndarray, sizes: np.ndarray, checkpoints: np.ndarray,
                     table: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of documents whose codes start at the byte positions ``starts``."""
    data, longest = np.frombuffer(code + bytes(8), np.uint8), longest_code(lengths)
    wide = longest > 17  # with up to 7 bits before it, a longer code can reach into a fourth byte
    stretches = -(-sizes // STRETCH)
    full, last = sizes // STRETCH, np.cumsum(stretches) - 1
    taken = np.zeros(int(stretches.sum()), np.int64)  # bits of the stretches before, within the document
    is_full = np.ones(len(taken), bool)
    is_full[last[(full < stretches)]] = False
    taken[is_full] = checkpoints
    ends = np.cumsum(taken)
    first = np.repeat(last + 1 - stretches, stretches)
    bit = np.repeat(starts * 8, stretches) + (ends - taken) - (ends - taken)[first]
    many = np.full(len(taken), STRETCH)
    many[~is_full] = (sizes % STRETCH)[full < stretches]
    out_at = bounds_of(many)[:-1]
    ids = np.zeros(int(many.sum()), np.uint32)
    order = np.argsort(-many, kind="stable")
    bit, out_at, active = bit[order], out_at[order], np.searchsorted(-many[order], -np.arange(STRETCH), side="left")
    for k in range(STRETCH):
        n = active[k]
        if not n:
            break
        at = bit[:n] >> 3
        window = data[at].astype(np.uint32) << 16 | data[at + 1].astype(np.uint32) << 8 | data[at + 2]
        if wide:
            window = window << 8 | data[at + 3]
        found = table[window >> (24 + 8 * wide - longest - (bit[:n] & 7)).astype(np.uint32) & (1 << longest) - 1]
        ids[out_at[:n] + k] = found
        bit[:n] += lengths[found]
    return ids


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id that every window of as many bits as the longest code starts with."""
    longest = longest_code(lengths)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    table = np.repeat(used, 1 << longest - lengths[used].astype(int))
    return np.concatenate([table, np.zeros((1 << longest) - len(table), int)]).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, ``end_id`` appended, and write the folder described above.

    A null text is an empty one; documents without an ID come first, and
    documents sharing an ID are all kept, side by side.
    """
    spark = docs.sparkSession

    def tokenise(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for rows in text_slices(batches):
            ids, bounds = with_end(*tokenizer.encode(rows["text"]), end_id)
            small = ids.astype(np.uint16 if tokenizer.size <= 1 << 16 else np.uint32)
            raw, width = small.tobytes(), small.itemsize
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array([raw[a * width:b * width] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()),
                 pa.array([width] * rows.num_rows, pa.int32())], names=["id", "ids", "width"])

    def ids_of(rows) -> np.ndarray:
        width = rows["width"][0].as_py()
        return np.frombuffer(b"".join(rows["ids"].to_pylist()), np.uint16 if width == 2 else np.uint32)

    def tally(batches):
        found = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(ids_of(batch))
                found, more = (found, more) if len(found) >= len(more) else (more, found)
                found[:len(more)] += more
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["id", "many"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with staged(given.mapInArrow(tokenise, "id long, ids binary, width int"), "token-ids") as encoded:
        totals = encoded.mapInArrow(tally, "id long, many long").groupBy("id").agg(F.sum("many").alias("many"))
        counts = {r.id: r.many for r in totals.collect()}  # at most one row for each id of the vocabulary
        lengths = code_lengths(np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)]))
        codes = canonical_codes(lengths)

        def compress(batches):
            for rows in text_slices(batches, "ids"):
                sizes = np.array([len(x) for x in rows["ids"].to_pylist()]) // rows["width"][0].as_py()
                code, at, checkpoints, some = encode_documents(ids_of(rows), bounds_of(sizes), lengths, codes)
                frames = [struct.pack(HEADER, b"TOKD", doc is None, doc or 0, n, at[i + 1] - at[i])
                          + checkpoints[some[i]:some[i + 1]].tobytes() + code[at[i]:at[i + 1]]
                          for i, (doc, n) in enumerate(zip(rows["id"].to_pylist(), sizes.tolist()))]
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(frames, pa.binary())], names=["id", "frame"])

        frames = encoded.mapInArrow(compress, "id long, frame binary")
        write_frames(frames.repartitionByRange(F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id")),
                     f"{path}/documents", "\n")
    write_frames(spark.createDataFrame([(lengths.tobytes(),)], "frame binary").coalesce(1), f"{path}/codebook", "\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``."""
    book = next(r.content for r in read_files(spark, f"{path}/codebook").collect() if len(r.content))
    lengths = np.frombuffer(bytes(book[:-1]), np.uint8)
    table, longest = decoding_table(lengths), longest_code(lengths)

    def records(content: bytes):
        """Position and header of each document's record, in stretches of bounded total size."""
        at, group, ids = 0, [], 0
        while at < len(content):
            _, missing, doc, n, size = struct.unpack_from(HEADER, content, at)
            at += struct.calcsize(HEADER)
            group.append((None if missing else doc, n, at, at + n // STRETCH * 2))
            at += n // STRETCH * 2 + size + 1
            ids += n
            if ids >= DECODE_IDS:
                yield group
                group, ids = [], 0
        if group:
            yield group

    def decode(batches):
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                content, before = content.as_buffer().to_pybytes(), 0
                for group in records(content):
                    docs, sizes, marks, starts = zip(*group)
                    checkpoints = np.frombuffer(b"".join(content[a:b] for a, b in zip(marks, starts)), np.uint16)
                    low = marks[0]
                    sizes = np.array(sizes)
                    high = starts[-1] + int(sizes[-1]) * longest // 8 + 4
                    ids = decode_documents(content[low:high], np.array(starts) - low, sizes, checkpoints, table, lengths)
                    bounds = bounds_of(sizes)
                    raw = memoryview(ids).cast("B")
                    each = [raw[a * 4:b * 4] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(docs)), pa.array(docs, pa.int64()), pa.array(bounds[:-1] + before),
                         pa.array(sizes, pa.int64()), pa.array(list(map(zlib.crc32, each)), pa.int64()),
                         pa.array(list(map(bytes, each)), pa.binary())],
                        names=["file", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                    before += int(bounds[-1])

    return read_files(spark, f"{path}/documents").mapInArrow(
        decode, "file string, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def number_documents(decoded: DataFrame) -> DataFrame:
    """Turn starts within files into starts within the corpus; keeps the digest columns only."""
    rows = decoded.select("file", "doc_id", "start", "n_tokens", "ids_crc32").checkpoint()
    # One row per file, and part numbers follow the order of IDs.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("many"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
