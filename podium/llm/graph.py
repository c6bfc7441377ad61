"""Nearest vectors by inner product through robust-pruned neighbour graphs.

Vectors are dealt to shards of a few thousand.  Each shard gets a directed
graph: greedy searches from a central vector propose neighbours for every
vector, and pruning keeps a proposed one only if no neighbour kept before is
clearly nearer to it, which leaves short and long edges.  A beam search walks
the graph of every shard for a block of queries, and the best of all shards
are kept.

One more coordinate brings all vectors to the same length, so that the largest
inner product is also the smallest distance.  Equal vectors are one point that
carries its smallest IDs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 4096
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
SLACK = 1.2
BLOCK = 1024
BATCH = 256


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The up to ``beam`` nearest points met from ``start``, nearest first, for all queries together; -1 fills up."""
    many, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((many, len(points) + 1), bool)
    seen[:, [start, -1]] = True  # the last column stands for missing edges
    ids = np.full((many, beam), -1)
    near = np.full((many, beam), -np.inf, points.dtype)
    ids[:, 0], near[:, 0] = start, queries @ points[start]
    open_ = np.zeros((many, beam), bool)
    open_[:, 0] = True
    while True:
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            return ids
        at = np.argmax(open_[active], axis=1)
        open_[active, at] = False
        next_ = edges[ids[active, at]]
        new = ~seen[active[:, None], next_]
        seen[active[:, None], next_] = True
        likeness = np.where(new, np.einsum("qed,qd->qe", points[next_], queries[active], optimize=False), -np.inf)
        all_near = np.concatenate([near[active], likeness], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        pick = rows[:len(active)]
        near[active] = all_near[pick, order]
        ids[active] = np.where(near[active] > -np.inf, np.concatenate([ids[active], next_], axis=1)[pick, order], -1)
        open_[active] = np.concatenate([open_[active], new], axis=1)[pick, order] & (near[active] > -np.inf)


def prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, slack: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each point in ``of``; a kept one rules out those clearly nearer to it."""
    proposed = np.sort(np.where(proposed == of[:, None], -1, proposed), axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    around = points[proposed]
    norm = float(points[of[0]] @ points[of[0]])
    distance = np.where(proposed >= 0, norm - np.einsum("ped,pd->pe", around, points[of], optimize=False), np.inf)
    kept, rows = np.full((len(of), DEGREE), -1), np.arange(len(of))
    for k in range(DEGREE):
        best = np.argmin(distance, axis=1)
        some = distance[rows, best] < np.inf
        if not some.any():
            break
        kept[some, k] = proposed[rows, best][some]
        to_best = norm - np.einsum("ped,pd->pe", around, around[rows, best], optimize=False)
        distance = np.where(some[:, None] & (slack * to_best <= distance), np.inf, distance)
        distance[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 7) -> tuple[np.ndarray, int]:
    """Edges of every point (-1 where there are fewer) and the central point to start from."""
    n, random = len(points), np.random.default_rng(seed)
    width = 2 * DEGREE
    start = int(np.argmax(points @ points.mean(axis=0)))
    edges = np.full((n, width), -1)
    if n <= width:
        edges[:, :n] = np.arange(n)
        return edges, start
    edges[:, :DEGREE] = random.integers(0, n, (n, DEGREE))
    for slack in (1.0, SLACK):
        order = random.permutation(n)
        for at in range(0, n, BATCH):
            of = order[at:at + BATCH]
            met = beam_search(points, edges, start, points[of], BUILD_BEAM)
            kept = prune(points, of, np.concatenate([met, edges[of]], axis=1), slack)
            edges[of] = -1
            edges[of, :DEGREE] = kept
            # Edges back; a point that has no room left is pruned anew together with the new ones.
            source, target = np.repeat(of, DEGREE)[kept.ravel() >= 0], kept[kept >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            ends, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            more = np.full((len(ends), int(place.max(initial=0)) + 1), -1)
            more[np.searchsorted(ends, target), place] = source
            joined = np.sort(np.concatenate([edges[ends], more], axis=1), axis=1)
            joined[:, 1:][joined[:, 1:] == joined[:, :-1]] = -1  # a search would meet the same point twice
            joined = -np.sort(-joined, axis=1)
            full = (joined >= 0).sum(axis=1) > width
            edges[ends[~full]] = joined[~full, :width]
            if full.any():
                edges[ends[full], DEGREE:] = -1
                edges[ends[full], :DEGREE] = prune(points, ends[full], joined[full], slack)
    return edges, start


def nearest(vectors: DataFrame, queries: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the ID column and ``score`` of the ``k`` nearest found for each query row.

    ``queries`` tells which rows are queries; candidates are all rows but those
    with the query's ID.  Equal scores go to the smaller ID.  Rows without an
    ID and vectors that are null, zero, or hold nulls or non-finite numbers take
    no part; vectors are compared with those of their own length only.  An ID
    that has several vectors keeps its best score.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col).cast("array<double>")
    usable = (vectors.withColumn("is_query", F.coalesce(queries, F.lit(False)))
              .select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), "is_query")
              .where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
                     & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    order = Window.partitionBy("vector").orderBy("id")
    points = (usable.select("id", "vector").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    groups = points.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("many"))
    # A row for each vector length that occurs; the number of shards follows the number of vectors.
    dealt = (points.join(F.broadcast(groups), F.size("vector") == F.col("length"))
             .withColumn("shards", F.ceil(F.col("many") / SHARD).cast("int"))
             .withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int")))

    def build(table: pa.Table) -> pa.Table:
        plain = np.stack(table["vector"].to_numpy())
        squares = (plain ** 2).sum(axis=1)
        # In double precision: beside one very long vector, all others are close together.
        edges, start = build_graph(np.column_stack([plain, np.sqrt(squares.max() - squares)]) / np.sqrt(squares.max()))
        ids = np.full((len(plain), k + 1), -1)
        own = table["ids"].to_pylist()
        for row, some in enumerate(own):
            ids[row, :len(some)] = some
        counts = np.array([len(some) for some in own], np.int32)
        blobs = [np.ascontiguousarray(x).tobytes() for x in (plain, edges.astype(np.int32), ids, counts)]
        return pa.table({"length": [table["length"][0].as_py()], "shard": [table["shard"][0].as_py()], "start": [start],
                         **{name: pa.array([b], pa.binary()) for name, b in zip(("plain", "edges", "ids", "counts"), blobs)}})

    graphs = dealt.groupBy("length", "shard").applyInArrow(
        build, "length long, shard long, start long, plain binary, edges binary, ids binary, counts binary").checkpoint()

    asked = usable.where("is_query").select("id", "vector").distinct().withColumn("length", F.size("vector"))
    per_length = groups.select("length", F.ceil(F.col("many") / SHARD).cast("int").alias("shards"))
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(asked.count() / BLOCK))).cast("int")
    asked = (asked.join(F.broadcast(per_length), "length")
             .groupBy("length", "shards", F.pmod(F.xxhash64("id"), blocks).alias("block"))
             .agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))))

    def search(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch[name][r] for name in batch.schema.names}
                read = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
                dims, start = row["length"].as_py(), row["start"].as_py()
                plain, edges = read("plain", np.float64).reshape(-1, dims), read("edges", np.int32).reshape(-1, 2 * DEGREE)
                ids, counts = read("ids", np.int64).reshape(-1, k + 1), read("counts", np.int32)
                asked = row["asked"].values
                names = asked.field("id").to_numpy()
                queries = asked.field("vector").flatten().to_numpy().reshape(-1, dims)
                scale = np.abs(plain).max()
                met = beam_search((plain / scale).astype(np.float32), edges, start,
                                  (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32), max(SEARCH_BEAM, 2 * k))
                query, place = np.nonzero(met >= 0)
                found = met[query, place]
                score = np.einsum("pd,pd->p", plain[found], queries[query], optimize=False)
                query, score, found = (np.repeat(x, counts[found]) for x in (query, score, found))
                each = np.arange(len(found)) - np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(query) != 0)))[
                    np.cumsum(np.append(True, (np.diff(found) != 0) | (np.diff(query) != 0))) - 1] if len(found) else found
                other = ids[found, each]
                keep = other != names[query]
                query, score, other = query[keep], score[keep], other[keep]
                by = np.lexsort([-score, other, query])  # an ID with several vectors counts once, with its best
                by = by[np.append(True, (np.diff(query[by]) != 0) | (np.diff(other[by]) != 0))[:len(by)]]
                by = by[np.lexsort([other[by], -score[by], query[by]])]
                query, score, other = query[by], score[by], other[by]
                top = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays([pa.array(names[query[top]]), pa.array(other[top]), pa.array(score[top])],
                                                 names=["query_id", "other", "score"])

    found = graphs.join(asked, ["length", "shard"]).mapInArrow(search, "query_id long, other long, score double")
    best = found.groupBy("query_id", "other").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "other"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(id_col), "score"))
