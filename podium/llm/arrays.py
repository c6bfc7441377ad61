"""Array helpers shared by the operators that work on Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
SMALL_SLICE = 2 << 20  # for steps that need many times a text's size


def text_slices(batches, column: str = "text", most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``most_bytes`` of text.

    A single longer text makes a slice of its own, so memory follows the
    longest text and not the number of rows that Spark puts in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def mark_rows(texts: Column, judge) -> Column:
    """True for the texts that ``judge()`` keeps; it makes a function from an array of texts to their marks.

    Only the texts go to Python and back comes a mark for each, so a filter
    leaves all other columns where they are.
    """

    @F.arrow_udf("boolean")
    def marked(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keeps = judge()
        for array in arrays:
            slices = text_slices([pa.RecordBatch.from_arrays([array], names=["text"])], most_bytes=SMALL_SLICE)
            yield pa.concat_arrays([pa.array([], pa.bool_()), *(pa.array(keeps(rows["text"]), pa.bool_()) for rows in slices)])

    return marked(texts.cast("string"))


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each (start, length), one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive groups: a zero, then the running total."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def split_words(texts: pa.Array, separator: str = " ") -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split at every separator: codes of the pieces, the distinct pieces, and each text's bounds.

    Text i consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """
    pieces = pc.split_pattern(pc.fill_null(texts, ""), separator)
    bounds = pieces.offsets.to_numpy().astype(np.int64)
    coded = pieces.values.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist(), bounds - bounds[0]
