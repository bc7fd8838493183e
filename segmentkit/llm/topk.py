"""Exact nearest vectors by inner product, with the threshold algorithm.

Vectors are cut into blocks, and each block keeps one list per dimension with its vectors in
the order of that component. A search reads all lists from their best end at the same pace,
scores every vector it meets in full, and stops once no unseen vector can reach the k-th score:
what the last components read could add up to bounds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_DEPTH = 16
QUERY_BLOCK = 512
EXACT = 1 << 53  # whole numbers up to here are exact in floating point


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows with a null id, a null or empty vector, or a null or non-finite component are left out.
    """
    finite = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _blocks(vectors: DataFrame, prefix: str, lists: bool) -> DataFrame:
    """Vectors of equal length packed into one row for each Arrow batch."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == width))
                matrix = part.column(1).flatten().to_numpy().reshape(-1, width)
                order = np.argsort(matrix, axis=0, kind="stable").T.astype(np.int32) if lists else matrix[:0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32())]
                    + [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())
                       for x in (part.column(0).to_numpy(), matrix, order)],
                    [prefix + x for x in ("width", "ids", "matrix", "lists")])

    return vectors.mapInArrow(packed, ", ".join(
        f"{prefix}{x}" for x in ("width int", "ids binary", "matrix binary", "lists binary")))


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, matrix: np.ndarray,
                  lists: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a block for one query, ties to the smaller id; not ``own``."""
    n = len(ids)
    used = np.flatnonzero(query)
    # Each list from its best end: falling components for a positive weight, rising for a negative.
    ways = [lists[d][::-1] if query[d] > 0 else lists[d] for d in used]
    seen, scores, depth = np.zeros(n, bool), np.zeros(n, matrix.dtype), FIRST_DEPTH
    while True:
        depth = min(depth, n)
        met = np.zeros(n, bool)
        for way in ways:
            met[way[:depth]] = True
        new = np.flatnonzero(met & ~seen) if len(used) and depth < n else np.flatnonzero(~seen)
        scores[new] = matrix[new] @ query
        seen[new] = True
        known = np.flatnonzero(seen & (ids != own))
        if len(known) > k:
            least = np.partition(scores[known], len(known) - k)[len(known) - k]
            known = known[scores[known] >= least]
        if depth == n or not len(used):
            break
        bound = sum(query[d] * matrix[way[depth - 1], d] for d, way in zip(used, ways, strict=True))
        if len(known) >= k and bound < scores[known].min():
            break
        depth *= 4
    return sorted(((int(scores[i]), int(ids[i])) for i in known), key=lambda x: (-x[0], x[1]))[:k]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of highest inner product for each query.

    Both tables are (vec_id, vector) as ``whole_vectors`` makes them. A query never finds rows of
    its own id; vectors of another length are not compared; ties go to the smaller vec_id. With
    fewer than k candidates all are returned, and repeated candidate rows count one by one.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["q_width"]
                own, ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "v_ids"))
                queries, matrix = (np.frombuffer(row[x], np.int64).reshape(-1, width)
                                   for x in ("q_matrix", "v_matrix"))
                lists = np.frombuffer(row["v_lists"], np.int32).reshape(width, -1)
                largest = [int(np.abs(x).max(initial=0)) for x in (queries, matrix)]
                if largest[0] * largest[1] * max(1, width) < EXACT:
                    queries, matrix = queries.astype(np.float64), matrix.astype(np.float64)
                found = [(int(q), i, s) for q, query in zip(own, queries, strict=True)
                         for s, i in best_in_block(query, q, ids, matrix, lists, k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], []))],
                    ["query_id", "vec_id", "score"])

    # Blocks of queries against blocks of vectors. As a difference the widths are no join key, which
    # would bring all blocks of a width into one task; each pair of partitions is a task instead.
    queries = queries.dropDuplicates(["vec_id"])
    queries = queries.repartition(-(-queries.count() // QUERY_BLOCK) or 1)
    pairs = _blocks(queries, "q_", lists=False).crossJoin(
        _blocks(vectors, "v_", lists=True)).where("q_width - v_width = 0")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(searched, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
