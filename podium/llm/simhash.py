"""Near-duplicate groups by SimHash fingerprints.

A fingerprint bit is set where more than half of the document's word shingles
have it set in their 64-bit hash.  Documents whose fingerprints differ in at
most a few bits are linked, directly or through others.

Candidates: the 64 bits are cut into blocks, two more than the radius, so that
fingerprints within the radius agree in at least two blocks.  For every pair of
blocks, fingerprints are brought together by their bits in these blocks.
Each set is compared bit-sliced: bit planes are stored vertically, one machine
word holding one bit of 64 comparisons, the planes' differences are added up by
carry-save counters for all comparisons together, and stretches in which every
comparison has passed the radius are given up.  Very large sets are cut into
parts, and every two parts are compared by a task of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrays import bounds_of, text_slices
from podium.llm.components import components

BITS = 64
PART = 4096
SEED = 42


def fingerprints_of(texts: list[str], shingle_words: int) -> np.ndarray:
    """SimHash of each text; a text without words has fingerprint zero."""
    hashes, sizes, digest = [], [], xxhash.xxh64_intdigest
    for text in texts:
        words = (text or "").encode().lower().split()  # on bytes: A-Z only, and ASCII white space only
        if len(words) <= shingle_words:
            own = [digest(b" ".join(words), SEED)] if words else []
        else:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[:-1] + 1).tolist()]
            own = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
        hashes += own
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    # Eight counters share a word, one per byte, for up to 255 hashes at a time.
    steps = -(-sizes // 255)
    step_at = np.concatenate([np.arange(a, b, 255) for a, b in zip(bounds_of(sizes)[:-1], bounds_of(sizes)[1:])] or [[]]).astype(np.int64)
    ones = np.zeros((len(sizes), BITS), np.int64)
    if len(step_at):
        h, lanes, full = np.array(hashes, np.uint64), np.uint64(0x0101010101010101), np.flatnonzero(sizes)
        for shift in range(8):
            packed = np.add.reduceat((h >> np.uint64(shift)) & lanes, step_at)
            counts = packed.view(np.uint8).reshape(-1, 8).astype(np.int64)
            ones[full, shift::8] = np.add.reduceat(counts, bounds_of(steps)[:-1][full])
    majority = ones * 2 > sizes[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, row b holding bit b of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Positions at which two lists of values differ in at most ``radius`` bits, from their bit planes."""
    alive = np.arange(left.shape[1])
    counters = np.zeros((radius.bit_length() + 1, len(alive)), np.uint64)
    over = np.zeros(len(alive), np.uint64)
    for low in range(0, BITS, 8):
        for plane in left[low:low + 8, alive] ^ right[low:low + 8, alive]:
            carry = plane
            for k in range(len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
        # Above the radius: compare the counters with it from the highest bit down.
        more, same = over.copy(), ~over
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                same &= counters[k]
            else:
                more |= same & counters[k]
                same &= ~counters[k]
        keep = np.flatnonzero(~more)
        if not len(keep):
            return np.zeros(0, np.int64)
        alive, counters, over, more = alive[keep], counters[:, keep], over[keep], more[keep]
    found = np.unpackbits((~more).view(np.uint8), bitorder="little").reshape(len(alive), 64)
    word, bit = np.nonzero(found)
    return alive[word] * 64 + bit


def link_sets(sets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each set, all values linked by the radius; ``sets`` is sorted.

    Each value is compared with the one ``lag`` places on, for all sets at once,
    until no set is that long.  Pairs already joined through others give no
    link, so links stay fewer than values.
    """
    size = np.diff(np.append(np.flatnonzero(np.diff(sets, prepend=sets[0] - 1)), len(sets)))
    to_end = np.repeat(np.cumsum(size), size) - np.arange(len(sets))
    root = np.arange(len(values))
    links = []
    order = np.arange(len(values))
    for lag in range(1, int(size.max())):
        order = order[to_end[order] > lag]
        for at in range(0, len(order), 1 << 18):
            i = order[at:at + (1 << 18)]
            near = within_radius(bit_planes(values[i]), bit_planes(values[i + lag]), radius)
            i = i[near[near < len(i)]]
            i = i[root[i] != root[i + lag]]
            while len(i):  # join the trees of both ends, the larger root under the smaller
                a, b = root[i], root[i + lag]
                high, low = np.maximum(a, b), np.minimum(a, b)
                high, first = np.unique(high, return_index=True)
                links.append((i[first], i[first] + lag))
                root[high] = low[first]
                while (root[root] != root).any():
                    root = root[root]
                i = i[root[i] != root[i + lag]]
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def fingerprint(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ID column as ``id`` and ``value``, the fingerprint as a signed long."""

    def run(batches):
        for rows in text_slices(batches):
            values = fingerprints_of(rows["text"].to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(values.view(np.int64))], names=["id", "value"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, value long")


def links(values: DataFrame, radius: int) -> DataFrame:
    """Links a, b between the distinct longs ``value`` that join all within ``radius`` bits, directly or in steps."""
    blocks = radius + 2
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for k in pair for b in range(cuts[k], cuts[k + 1])) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> 63 else m for m in masks]
    keyed = values.select("value", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in signed])).alias("pair", "bits"))
    sizes = keyed.groupBy("pair", "bits").agg(F.count("*").alias("many")).where("many > 1")
    parts = F.ceil(F.col("many") / PART).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    # Every two parts of a large set meet once; a set of one part meets itself.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, own).alias("one"), F.greatest(k, own).alias("two")))
    together = (keyed.join(sizes.withColumn("parts", parts), ["pair", "bits"])
                .select("value", "pair", "bits", F.explode(meets).alias("meet"))
                .select("value", F.xxhash64("pair", "bits", "meet.one", "meet.two").alias("set")))

    def compare(batches):
        kept = [np.zeros((0, 2), np.int64)]

        def linked(rows: np.ndarray):
            a, b = link_sets(rows[:, 0], rows[:, 1].view(np.uint64), radius) if len(rows) else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(rows[a, 1], pa.int64()), pa.array(rows[b, 1], pa.int64())], names=["a", "b"]) \
                if len(a) else None

        for batch in batches:
            kept.append(np.stack([batch["set"].to_numpy(), batch["value"].to_numpy()], axis=1))
            if sum(map(len, kept)) > 1 << 18:  # compare the sets that have ended, keep the last
                rows = np.concatenate(kept)
                end = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
                kept = [rows[end:]]
                if (out := linked(rows[:end])) is not None:
                    yield out
        if (out := linked(np.concatenate(kept))) is not None:
            yield out

    return together.repartition("set").sortWithinPartitions("set").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ID column, ``fingerprint`` (16 hex digits) and ``component_id`` (the group's smallest ID) per row.

    Null and empty texts share the fingerprint zero and so one group.  Repeated
    rows each give a row; a row without an ID gets the smallest ID of its group,
    null if there is none.  An empty table gives no rows.
    """
    rows = fingerprint(docs, shingle_words, id_col, text_col).checkpoint()
    values = rows.groupBy("value").agg(F.min("id").alias("low")).checkpoint()
    groups = components(links(values, radius))
    named = values.join(groups.withColumnRenamed("node", "value"), "value", "left").select(
        "value", "low", F.coalesce("component", "value").alias("component"))
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    of_value = named.join(smallest, "component").select("value", "component_id")
    return rows.join(of_value, "value").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ID (then text hash), with all its columns."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("text_hash"))
    groups = group_near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle_words, radius, "key", "text")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    kept = docs.select(F.struct("*").alias("document"), key.alias("key")).join(first, "key", "left_semi")
    # Rows equal in ID and text are one document; counting within a key needs no further shuffle.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("nth", nth).where("nth = 1").select("document.*")
