"""Remove word passages that occur more than once in a corpus.

A word goes when a window of ``span`` consecutive words around it also starts
anywhere else.  Seed and extend:

1. *Seeds.*  Of the short word sequences in a window, the one with the smallest
   hash is its anchor (winnowing).  Equal windows have equal anchors at equal
   places, and neighbouring windows mostly share one, so there are few anchors.
2. *Join.*  Only anchors that occur again elsewhere are kept.
3. *Extend.*  An anchor stands for a run of windows.  Where the whole run
   occurs again, all its windows are repeats.  At the edges of a repeat the
   runs differ; only there are single windows compared, with one copy of each
   different run, so a passage with very many copies isn't paired with itself.

Adjoining repeated windows make up the maximal repeats.  All comparisons use
128 bits of hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from podium.llm.arrays import SMALL_SLICE, bounds_of, ragged_take, text_slices
from podium.llm.files import stored

SEED_WORDS = 8
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and each text's bounds among the words."""
    raw = [b"" if t is None else t for t in pc.cast(texts, pa.binary()).to_pylist()]
    data = np.frombuffer(b" ".join([*raw, b" "]), np.uint8)
    is_word = ~_SPACES[data]
    starts = np.flatnonzero(is_word & np.concatenate([[True], ~is_word[:-1]]))
    ends_of_texts = np.cumsum([len(t) + 1 for t in raw])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    powers = np.full(int(lengths.max()), BASES[0], np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * powers[place] * is_word[starts[0]:]
    return _mixed(np.add.reduceat(values, starts - starts[0])), bounds


def sequence_hashes(words: np.ndarray, many: int, base: int) -> np.ndarray:
    """Hash of the ``many`` words from each place on, built from sequences of doubling length."""
    total, done, power, size = np.zeros(len(words), np.uint64), 0, words, 1
    while many:
        if many & 1:
            factor = np.uint64(pow(base, done, 1 << 64))
            total[:len(total) - done] += factor * power[done:]
            done += size
        factor = np.uint64(pow(base, size, 1 << 64))
        power = power + factor * np.append(power[size:], np.zeros(min(size, len(power)), np.uint64))
        many, size = many >> 1, size * 2
    return _mixed(total)


def smallest_places(h: np.ndarray, many: int) -> np.ndarray:
    """Place of the first smallest of the ``many`` values from each place on."""
    best, size = np.arange(len(h)), 1
    step = lambda places, by: np.append(places[by:], np.full(min(by, len(places)), len(h) - 1))
    while size < many:
        by = min(size, many - size)
        after = step(best, by)
        best = np.where(h[after] < h[best], after, best)
        size += by
    return best


def window_runs(words: np.ndarray, bounds: np.ndarray, span: int):
    """Runs of windows that share an anchor: text, first and last window, hash of the anchor and of the whole run."""
    whole = np.zeros(len(words), bool)
    counts = np.maximum(np.diff(bounds) - span + 1, 0)
    whole[ragged_take(bounds[:-1], counts)] = True
    starts = np.flatnonzero(whole)
    if not len(starts):
        return [np.zeros(0, np.int64)] * 5
    seeds = sequence_hashes(words, SEED_WORDS, BASES[0])
    anchor = smallest_places(seeds, span - SEED_WORDS + 1)[starts]
    text = np.searchsorted(bounds, starts, side="right") - 1
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(first[1:], len(starts)) - 1
    low, high, anchor = starts[first], starts[last], anchor[first]
    windows = sequence_hashes(words, span, BASES[1])
    run = _mixed(windows[low] * np.uint64(BASES[0]) + windows[high] + ((high - low) * 4096 + (anchor - low)).astype(np.uint64))
    text = text[first]
    return text, low - bounds[text], high - bounds[text], seeds[anchor].view(np.int64), run.view(np.int64)


def same_row(one: str, other: str):
    """Whether two aliased frames mean the same row; IDs may be null."""
    return F.col(f"{one}.id").eqNullSafe(F.col(f"{other}.id")) & (F.col(f"{one}.row") == F.col(f"{other}.row"))


def packed_texts(given: DataFrame) -> DataFrame:
    """``given`` with the column ``text`` as Zstandard frames in ``packed``, half of what a shuffle would write."""
    others = [c for c in given.columns if c != "text"]

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for rows in text_slices(batches):
            frames = [compress(t) for t in pc.cast(rows["text"], pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), pa.array(frames, pa.binary())], names=[*others, "packed"])

    return given.mapInArrow(pack, StructType([*(given.schema[c] for c in others), StructField("packed", BinaryType())]))


def unpacked(batches):
    """Slices of the batches, each of about ``SMALL_SLICE`` of text, with ``text`` in place of ``packed``."""
    restore = zstandard.ZstdDecompressor().decompress
    for rows in text_slices(batches, "packed", SMALL_SLICE // 3):
        texts = pa.array([restore(frame) for frame in rows["packed"].to_pylist()], pa.binary()).cast(pa.string())
        yield rows.drop_columns(["packed"]).append_column("text", texts)


def find_repeats(given: DataFrame, packed: DataFrame, span: int) -> DataFrame:
    """Runs of repeated windows (first, last) of every row that has any.

    ``given`` has columns id, row and text; ``packed`` has the text packed, for the way through a shuffle.
    """
    kind = given.schema["id"].dataType.simpleString()
    place = ["id", "row"]

    def runs(batches):
        for rows in text_slices(batches, most_bytes=SMALL_SLICE):
            text, first, last, anchor, run = window_runs(*word_hashes(rows["text"]), span)
            yield pa.RecordBatch.from_arrays(
                [rows["id"].take(pa.array(text)), rows["row"].take(pa.array(text)), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(anchor), pa.array(run)],
                names=[*place, "first", "last", "anchor", "run"])

    found = given.mapInArrow(runs, f"id {kind}, row long, first int, last int, anchor long, run long")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seeded = found.join(again, "anchor", "left_semi")
    seeded = stored(seeded, "anchors")

    per_run = seeded.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("one"))
    per_anchor = per_run.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", F.lit(True).alias("differs"))
    judged = (seeded.join(per_run.join(per_anchor, "anchor", "left"), ["anchor", "run"])
              .select(*place, "first", "last", (F.col("copies") > 1).alias("whole"),
                      (F.col("differs") & (F.col("one") == F.struct("row", "first"))).alias("compare")))
    judged = stored(judged.where("whole or compare"), "runs")

    def windows(batches):
        for rows in unpacked(batches):
            words, bounds = word_hashes(rows["text"])
            parts = rows["runs"]
            many = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
            first, last = (pc.struct_field(parts.flatten(), k).to_numpy().astype(np.int64) for k in (0, 1))
            text = np.repeat(np.repeat(np.arange(rows.num_rows), many), last - first + 1)
            start = ragged_take(first, last - first + 1)
            hashes = [sequence_hashes(words, span, b)[bounds[text] + start].view(np.int64) for b in BASES]
            yield pa.RecordBatch.from_arrays(
                [rows["id"].take(pa.array(text)), rows["row"].take(pa.array(text)), pa.array(start.astype(np.int32)), *map(pa.array, hashes)],
                names=[*place, "start", "one", "two"])

    to_compare = judged.where("compare").groupBy(*place).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    # Equal rows each send their windows, which are repeats of each other.
    single = (packed.alias("a").join(to_compare.alias("b"), same_row("a", "b"))
              .select("a.id", "a.row", "packed", "runs")
              .mapInArrow(windows, f"id {kind}, row long, start int, one long, two long"))
    single = stored(single, "windows")
    twice = single.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = (judged.where("whole").select(*place, "first", "last")
                .union(single.join(twice, ["one", "two"], "left_semi").select(*place, "start", "start")))
    return repeated.groupBy(*place).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def strip_repeats(docs: DataFrame, span: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with the text's remaining words joined by single spaces, plus ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space; null texts have none and become
    empty.  Rows sharing an ID are judged one by one, and equal rows are repeats
    of each other.  The two counts take the place of columns that have their
    names.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"),
                        F.struct(*[c for c in docs.columns if c != text_col]).alias("others"))

    def strip(batches):
        for rows in unpacked(batches):
            many, removed, kept = [], [], []
            for text, runs in zip(rows["text"], rows["runs"]):
                words = text.as_buffer().to_pybytes().split()
                many.append(len(words))
                if runs.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    low, high = (pc.struct_field(runs.values, k).to_numpy() for k in (0, 1))
                    np.add.at(cover, low, 1)
                    np.add.at(cover, high + span, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(many[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([rows["others"], pa.array(kept, pa.string()), pa.array(many, pa.int64()), pa.array(removed, pa.int64())],
                                             names=["others", "text", "n_words", "n_removed"])

    marks = find_repeats(given.select("id", "row", "text"), packed_texts(given.select("id", "row", "text")), span)
    out = (packed_texts(given).alias("a").join(marks.alias("b"), same_row("a", "b"), "left").select("others", "packed", "runs")
           .mapInArrow(strip, f"others {given.schema['others'].dataType.simpleString()}, text string, n_words long, n_removed long"))
    columns = [F.col("text").alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return out.select(*columns, "n_words", "n_removed")
