"""Pack documents into token sequences of a fixed size, using as few as possible.

Documents are cut into pieces of at most ``capacity`` tokens and only the
number of pieces of each length (at most ``capacity`` numbers, whatever the
corpus size) decides the packing, in four steps:

1. *Linear grouping*: lengths over a third of the capacity are split into
   groups of equally many pieces and rounded up to the largest of their group.
2. *Configurations*: the ways to fill a sequence with those few sizes that
   need the fewest sequences are found by linear programming.
3. *Substitution*: the real pieces take the places of the rounded sizes.
4. *Best fit*: all pieces left over, longest first, go where the least room
   stays.

The outcome is a table of runs ("pieces number a to b of length n go to the
sequences from s on, at offset o").  Each piece finds its run by its length
and its number among the pieces of that length, counted per task and added up.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.arrays import SMALL_SLICE, text_slices
from podium.llm.tokens import with_end, word_tokenizer

GROUPS = 32
LARGE_SHARE = 3
PLAN_SCHEMA = "length int, number_from long, number_to long, sequence_from long, per_sequence long, at long"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece, with the CRC-32 of its ids and its number among its task's pieces of that length."""

    def pieces(batches):
        task, tokenizer = TaskContext.get().partitionId(), word_tokenizer(tokenizer_path)
        seen = np.zeros(capacity + 1, np.int64)
        for rows in text_slices(batches, most_bytes=SMALL_SLICE):
            ids, bounds = with_end(*tokenizer.encode(rows["text"]), end_id)
            raw, docs_at, piece, start, length, crc, number = memoryview(ids).cast("B"), [], [], [], [], [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                for k, at in enumerate(range(a, b, capacity)):
                    to = min(at + capacity, b)
                    docs_at.append(row)
                    piece.append(k)
                    start.append(at - a)
                    length.append(to - at)
                    crc.append(zlib.crc32(raw[at * 4:to * 4]))
                    number.append(seen[to - at])
                    seen[to - at] += 1
            yield pa.RecordBatch.from_arrays(
                [rows["id"].take(pa.array(docs_at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int32()), pa.array(crc, pa.int64()), pa.array([task] * len(piece), pa.int32()),
                 pa.array(number, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "number"])
        tokenizer.words.clear()  # workers stay for later steps, which need the memory
        pa.default_memory_pool().release_unused()

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(pieces, f"id {kind}, piece int, start long, length int, ids_crc32 long, task int, number long")


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of one sequence (how many of each size) and how often to use each, rounded down.

    The linear program is solved by column generation: prices of the sizes
    follow from the fillings in use, and a knapsack over the capacity finds a
    filling worth more than one sequence until there is none.
    """
    n = len(sizes)
    basis, one = np.diag([float(capacity // s) for s in sizes]), np.ones(n)
    for _ in range(40 * n):
        price = np.linalg.solve(basis.T, one)
        worth, taken = np.zeros(capacity + 1), []
        for k in np.argsort(-price / sizes):
            for _ in range(capacity // sizes[k] if price[k] > 1e-12 else 0):
                better = worth[:-sizes[k]] + price[k] if sizes[k] else worth
                take = np.zeros(capacity + 1, bool)
                take[sizes[k]:] = better > worth[sizes[k]:] + 1e-12
                if not take.any():
                    break
                worth = np.where(take, np.concatenate([worth[:sizes[k]], better]), worth)
                taken.append((k, take))
        if worth[capacity] <= 1 + 1e-7:
            break
        filling, room = np.zeros(n), capacity
        for k, take in reversed(taken):
            if take[room]:
                filling[k] += 1
                room -= sizes[k]
        used, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, filling)
        ratios = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = filling
    times = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(int)
    return [(basis[:, k].astype(int), int(t)) for k, t in enumerate(times) if t > 0]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, number_from, number_to, sequence_from, per_sequence, at) that place every piece once."""
    left, placed, plan = dict(counts), defaultdict(int), []
    sequences = 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
    free: list[int] = []

    def place(length: int, first: int, many: int, each: int, room: int) -> None:
        """Put ``each`` pieces of one length into each of ``many`` sequences that have ``room`` left."""
        plan.append((length, placed[length], placed[length] + many * each, first, each, capacity - room))
        placed[length] += many * each
        left[length] -= many * each

    def leave(first: int, many: int, room: int) -> None:
        if many and room:
            if not rooms[room]:
                insort(free, room)
            rooms[room].append((first, many))

    large = [n for n in sorted(left, reverse=True) if capacity // LARGE_SHARE < n < capacity and left[n]]
    if large:
        total, groups, passed = sum(left[n] for n in large), defaultdict(list), 0
        for n in large:
            groups[passed * GROUPS // total].append(n)
            passed += left[n]
        members = list(groups.values())
        found = configurations([g[0] for g in members], [sum(left[n] for n in g) for g in members], capacity)
        for filling, times in found:
            runs = [(sequences, times, capacity)]
            sequences += times
            for group in (members[k] for k, many in enumerate(filling) for _ in range(many)):
                after = []
                for first, many, room in runs:
                    for n in group:
                        some = min(many, left[n])
                        if some:
                            place(n, first, some, 1, room)
                            after.append((first, some, room - n))
                            first, many = first + some, many - some
                    if many:
                        after.append((first, many, room))
                runs = after
            for run in runs:
                leave(*run)
    for n in sorted(left, reverse=True):
        while left[n]:
            at = bisect_left(free, n)
            if at == len(free):
                first, many, room = sequences, -(-left[n] // (capacity // n)), capacity
                sequences += many
            else:
                room = free[at]
                first, many = rooms[room].pop()
                if not rooms[room]:
                    free.pop(at)
            each = min(room // n, left[n])
            some = min(many, left[n] // each)
            place(n, first, some, each, room)
            leave(first, some, room - each * n)
            leave(first + some, many - some, room)
    return plan


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens, ``end_id`` appended, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the ID column, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is the
    end token alone; rows that share an ID, or have none, are packed one by
    one; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    pieces = cut_into_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("many")).checkpoint()
    counts = {r.length: r.many for r in by_task.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    numbered = (pieces.join(before, ["length", "task"])
                .withColumn("number", F.col("number") + F.col("before")))
    # The plan has a few runs for each of at most `capacity` lengths, so it is small at any corpus size.
    runs = F.broadcast(plan.withColumnRenamed("length", "run_length"))
    within = F.col("number") - F.col("number_from")
    return (numbered.join(runs, (F.col("length") == F.col("run_length")) & (F.col("number") >= F.col("number_from"))
                          & (F.col("number") < F.col("number_to")))
            .select(F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("sequence_from") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("at") + within % F.col("per_sequence") * F.col("length")).alias("offset")))
